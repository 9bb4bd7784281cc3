"""Command-line entry for the write jobs, for spark-submit or python -m.

    spark-submit --py-files roadrisk.zip -m roadrisk risk-report IN OUT
    python -m roadrisk rate-report IN OUT

IN is a folder with the input tables; OUT receives the written tables.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from roadrisk.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadrisk", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "rate-report", "risk-report"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
    p = sub.add_parser("map-layers")
    p.add_argument("input")
    p.add_argument("report", help="output folder of a finished risk-report")
    p.add_argument("output")
    p = sub.add_parser("population-workbooks")
    p.add_argument("workbooks", help="folder of .xlsx workbooks")
    p.add_argument("output", help="path of the county population table")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"roadrisk {args.command}").getOrCreate()
    if args.command == "ingest":
        paths = jobs.ingest_accidents(spark, args.input, args.output)
    elif args.command == "rate-report":
        paths = jobs.rate_report(spark, args.input, args.output)
    elif args.command == "risk-report":
        paths = jobs.risk_report(spark, args.input, args.output)
    elif args.command == "map-layers":
        paths = jobs.map_layers(spark, args.input, args.report, args.output)
    else:
        jobs.ingest_population_workbooks(spark, args.workbooks, args.output)
        paths = {"population": args.output}
    print(json.dumps(paths, indent=2))


if __name__ == "__main__":
    main()
