"""Command line: run the four catalog jobs over a folder of raw tables.

    python -m stockroom SOURCE_DIR OUT_DIR [--master local[8]]

Writes the typed tables, the quarantine and the sixteen JSON reports under
OUT_DIR and prints the rows written per report.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from stockroom.jobs.run import run_catalog


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stockroom", description=__doc__.splitlines()[0])
    parser.add_argument("source_dir", help="folder holding the six raw tables as <name>.parquet")
    parser.add_argument("out_dir", help="folder for tables, quarantine and reports")
    parser.add_argument("--master", default=None, help="Spark master; the session default if omitted")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("stockroom")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    for report, rows in sorted(run_catalog(spark, args.source_dir, args.out_dir).items()):
        print(f"{report}\t{rows}")


if __name__ == "__main__":
    main()
