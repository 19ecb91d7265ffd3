"""Access-log lines of the report service in combined log format.

``host - user [time] "METHOD target PROTOCOL" status bytes ...``; anything
after the byte count (referrer, agent) is ignored.  Lines that do not match
are unparsed and every extracted field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_PATTERN = r'^(\S+) - (\S+) \[([^\]]*)\] "(\S+) (\S+) (\S+)" (\d+) (\d+)'


def parsed_log_fields(line: Column | str) -> list[Column]:
    """``parsed, host, user, method, target, path, query, status, bytes`` columns."""
    line = F.col(line) if isinstance(line, str) else line
    ok = line.rlike(LOG_PATTERN)

    def group(i: int) -> Column:
        return F.when(ok, F.regexp_extract(line, LOG_PATTERN, i))

    target = group(5)
    has_query = F.instr(target, "?") > 0
    return [
        ok.alias("parsed"),
        group(1).alias("host"),
        group(2).alias("user"),
        group(4).alias("method"),
        target.alias("target"),
        F.when(has_query, F.substring_index(target, "?", 1)).otherwise(target).alias("path"),
        F.when(has_query, F.substr(target, F.instr(target, "?") + 1)).otherwise(F.when(ok, F.lit(""))).alias("query"),
        group(7).cast("int").alias("status"),
        group(8).cast("long").alias("bytes"),
    ]


def query_param(query: Column | str, name: str) -> Column:
    """Value of ``name=`` in a query string, up to the next '&' (NULL if absent)."""
    query = F.col(query) if isinstance(query, str) else query
    pattern = rf"(?:^|&){name}=([^&]*)"
    return F.when(query.rlike(pattern), F.regexp_extract(query, pattern, 1))
