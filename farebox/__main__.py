"""Command line: ``python -m farebox list`` or ``python -m farebox run JOB TABLES_DIR [--out DIR] [--show N]``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from farebox.catalog import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farebox")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a tables folder")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this folder (replaced)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(jobs()):
            print(name)
        return
    spark = SparkSession.builder.appName(f"farebox {args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
