"""Operators for preparing text corpora: language, duplicates, mixing, packing,
quality and encoding.  Every operator takes a DataFrame and returns one."""
