"""Readers and writers: project tables, raw feed files, lookup files, exports."""
