"""Command-line entry point for the batch jobs.

Examples::

    spark-submit --py-files postalytics.zip postalytics/__main__.py \
        locality-job --tables /data/postal --output /warehouse/postal/run-1
    python -m postalytics extracts-job --extracts /landing/postal --output /warehouse/postal/run-1

``locality-job`` reads ``localities.parquet`` from the tables folder and
writes refined localities, the department ranking and the distance
statistics under the output folder; ``extracts-job`` first ingests a folder
of ``;``-separated extract files.  ``ingest`` only turns such a folder into a
Parquet table, and ``function-rule-job`` refines and ranks with the per-row
department function.  Rerunning any of them with the same output
folder replaces the earlier outputs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from postalytics.plans import jobs
from postalytics.sources import files, tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postalytics")
    sub = parser.add_subparsers(dest="job", required=True)
    loc = sub.add_parser("locality-job", help="refine, rank and compute seat distance statistics")
    loc.add_argument("--tables", required=True, help="folder holding localities.parquet")
    loc.add_argument("--output", required=True, help="output root folder")
    ext = sub.add_parser("extracts-job", help="ingest extract files, then run the locality job")
    ext.add_argument("--extracts", required=True, help="folder of ';'-separated extract files")
    ext.add_argument("--output", required=True, help="output root folder")
    rule = sub.add_parser("function-rule-job", help="refine and rank with the per-row department function")
    rule.add_argument("--tables", required=True, help="folder holding localities.parquet")
    rule.add_argument("--output", required=True, help="output root folder")
    ingest = sub.add_parser("ingest", help="turn extract files into a Parquet table")
    ingest.add_argument("--extracts", required=True, help="folder of ';'-separated extract files")
    ingest.add_argument("--output", required=True, help="folder of the Parquet table")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"postalytics-{args.job}").getOrCreate()
    out = jobs.JobOutputs(args.output.rstrip("/"))
    if args.job == "ingest":
        rows = files.ingest_extracts(spark, args.extracts, args.output)
        print(f"wrote {args.output}: {rows.count()} rows")
        return
    if args.job == "function-rule-job":
        ranking = jobs.udf_rule_job(spark, tables.localities(spark, args.tables), out)
        print(f"wrote {out.refined}, {out.ranking}: {ranking.count()} departments")
        return
    if args.job == "locality-job":
        stats = jobs.locality_job(spark, tables.localities(spark, args.tables), out)
    else:
        stats = jobs.extracts_job(spark, args.extracts, out)
    print(f"wrote {out.refined}, {out.ranking}, {out.statistics}: {stats.count()} departments")


if __name__ == "__main__":
    main()
