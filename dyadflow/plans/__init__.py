"""Named queries over the project tables.

Each query is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` and returns its result lazily.  Where SQL
can state the answer, a DuckDB query over the same tables sits beside the
function as a module constant ending in ``_SQL``; the tests compare both.
"""
