"""Command line: run one published trip job.

    python -m tripflow hourly-duration --trips IN --out OUT [--format parquet|csv|text]
    spark-submit --py-files tripflow.zip tripflow/__main__.py hourly-duration --trips IN --out OUT
    python -m tripflow fastest-trips --trips T --vendors V --out OUT [--format ...] [--after 2015-03-10] [-k 5] [--formula legacy|haversine]
    python -m tripflow csv-to-parquet --trips T --vendors V --trips-out A --vendors-out B
    python -m tripflow csv-to-typed-parquet --trips T --out OUT
    python -m tripflow trips-by-date --trips T --out OUT [--format ...]
    python -m tripflow stream-word-count --inbox DIR --out OUT --checkpoint CKPT [--watch]

Each command builds (or reuses) a SparkSession with the recommended settings,
runs the job and prints how many rows it published.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripflow.plans import jobs
from tripflow.session import apply_recommended_conf
from tripflow.streaming.files import start_batches, stream_lines, word_count_by_batch, word_count_of_batch

FORMATS = ("parquet", "csv", "text")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripflow", description="Run a trip analytics job on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    q1 = sub.add_parser("hourly-duration", help="mean trip minutes per start hour")
    q1.add_argument("--trips", required=True)
    q1.add_argument("--out", required=True)
    q1.add_argument("--format", choices=FORMATS, default="parquet")

    q2 = sub.add_parser("fastest-trips", help="the k fastest trips after a date, with vendors")
    q2.add_argument("--trips", required=True)
    q2.add_argument("--vendors", required=True)
    q2.add_argument("--out", required=True)
    q2.add_argument("--format", choices=FORMATS, default="parquet")
    q2.add_argument("--after", default="2015-03-10")
    q2.add_argument("-k", type=int, default=5)
    q2.add_argument("--formula", choices=("legacy", "haversine"), default="legacy")

    conv = sub.add_parser("csv-to-parquet", help="convert trip and vendor CSV to all-text Parquet")
    conv.add_argument("--trips", required=True)
    conv.add_argument("--vendors", required=True)
    conv.add_argument("--trips-out", required=True)
    conv.add_argument("--vendors-out", required=True)

    typed = sub.add_parser("csv-to-typed-parquet", help="convert trip CSV to typed Parquet")
    typed.add_argument("--trips", required=True)
    typed.add_argument("--out", required=True)

    layout = sub.add_parser("trips-by-date", help="store raw trips partitioned by start date")
    layout.add_argument("--trips", required=True)
    layout.add_argument("--out", required=True)
    layout.add_argument("--format", choices=FORMATS, default="parquet")

    stream = sub.add_parser("stream-word-count", help="count words per file of a folder, one file per batch")
    stream.add_argument("--inbox", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--watch", action="store_true", help="keep watching the folder until stopped")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if spark is None:
        spark = SparkSession.builder.appName(f"tripflow {args.command}").getOrCreate()
        apply_recommended_conf(spark)
    if args.command == "hourly-duration":
        result = jobs.hourly_duration_job(spark, args.trips, args.out, args.format)
    elif args.command == "fastest-trips":
        result = jobs.fastest_trips_job(
            spark, args.trips, args.vendors, args.out, args.format, after=args.after, k=args.k, formula=args.formula
        )
    elif args.command == "csv-to-parquet":
        result, _ = jobs.csv_to_parquet(spark, args.trips, args.vendors, args.trips_out, args.vendors_out)
    elif args.command == "csv-to-typed-parquet":
        result = jobs.csv_to_typed_parquet(spark, args.trips, args.out)
    elif args.command == "trips-by-date":
        result = jobs.trips_by_date_layout(spark, jobs.read_raw(spark, args.trips, "trips", args.format), args.out)
    elif args.command == "stream-word-count":
        if args.watch:
            start_batches(stream_lines(spark, args.inbox), args.out, args.checkpoint, word_count_of_batch,
                          available_now=False).awaitTermination()
            return 0
        result = word_count_by_batch(spark, args.inbox, args.out, args.checkpoint)
    else:
        raise SystemExit(f"unknown command {args.command}")
    print(f"{args.command}: {result.count()} rows published")
    return 0


if __name__ == "__main__":
    sys.exit(main())
