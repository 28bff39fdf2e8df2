"""Command line for the batch alert jobs.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files ledgerlens.zip \\
        ledgerlens/__main__.py csv --invoices in/invoices/ --line-items in/line_items/ --out out/alerts_csv/
    python -m ledgerlens table --tables warehouse/ap/ --out warehouse/alerts/

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
resources and the checkpoint folder are whatever the submit configuration says.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerlens.plans.jobs import alert_feed_csv_job, alert_feed_table_job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Vendor-spend alert jobs on Spark")
    jobs = parser.add_subparsers(dest="job", required=True)

    csv_job = jobs.add_parser("csv", help="invoice and line-item CSV in, headered CSV folder of alerts out")
    csv_job.add_argument("--invoices", required=True, help="invoice CSV file or folder")
    csv_job.add_argument("--line-items", required=True, help="line-item CSV file or folder")
    csv_job.add_argument("--out", required=True, help="output folder, replaced on every run")
    csv_job.add_argument("--tiers", help="Parquet spike-tier table (default: the built-in tiers)")
    csv_job.add_argument(
        "--single-line", action="store_true", help="fields hold no line breaks: split large files across tasks"
    )

    table_job = jobs.add_parser("table", help="Parquet tables in, alert table partitioned by alert_type out")
    table_job.add_argument("--tables", required=True, help="folder holding invoices, line_items and spike_tiers")
    table_job.add_argument("--out", required=True, help="output table folder, replaced on every run")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerlens-{args.job}").getOrCreate()
    if args.job == "csv":
        tiers = spark.read.parquet(args.tiers) if args.tiers else None
        alert_feed_csv_job(
            spark, args.invoices, args.line_items, args.out, tiers=tiers, multi_line=not args.single_line
        )
    else:
        alert_feed_table_job(spark, args.tables, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
