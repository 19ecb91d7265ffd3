"""Command line: ``python -m dyadflow preaggregate|report|query ...``.

preaggregate  count raw feed files into monthly counts, rejects and a header tally
report        scored dyad report over stored counts and lookup files
query         run a named query over a folder of project tables and write its result
"""

from __future__ import annotations

import argparse
import sys

from dyadflow.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dyadflow")
    sub = parser.add_subparsers(dest="command", required=True)
    pre = sub.add_parser("preaggregate", help="count raw .tab feed files")
    pre.add_argument("input", help="folder or glob of feed files")
    pre.add_argument("output", help="output folder")
    pre.add_argument("--pattern", default="*.tab", help="file name pattern of feed files (default *.tab)")
    rep = sub.add_parser("report", help="scored dyad report")
    rep.add_argument("counts")
    rep.add_argument("scores")
    rep.add_argument("labels")
    rep.add_argument("--descriptions")
    rep.add_argument("--from", dest="start")
    rep.add_argument("--to", dest="end")
    rep.add_argument("--output", help="write the report here as Parquet (default: print)")
    qry = sub.add_parser("query", help="run a named query over a folder of tables")
    qry.add_argument("name")
    qry.add_argument("tables")
    qry.add_argument("output")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master) if args.master else build_session()
    if args.command == "preaggregate":
        from dyadflow.plans.feed import preaggregate_files

        for name, path in preaggregate_files(spark, args.input, args.output, args.pattern).items():
            print(f"{name}: {path}")
    elif args.command == "report":
        from dyadflow.plans.feed import report_from_files

        result = report_from_files(spark, args.counts, args.scores, args.labels, args.descriptions, args.start, args.end)
        if args.output:
            result.report.write.parquet(args.output)
            result.rejects.write.parquet(args.output.rstrip("/") + "_rejects")
        else:
            result.report.show(50, truncate=False)
    else:
        from dyadflow.catalog import QUERIES

        QUERIES[args.name](spark, args.tables).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
