"""dyadflow: Spark jobs for coded political event data.

Raw event feeds and typed event archives become monthly counts per directed
country pair ("dyad") and event code, scored and labelled with lookup files,
and feed a family of relational, streaming, statistical, graph and
machine-learning jobs. Everything is expressed with DataFrames, Spark SQL and
Structured Streaming so that Catalyst plans the work and it scales out.
"""

__all__ = ["session"]
