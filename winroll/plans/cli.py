"""Command line for the incremental rollup job, for schedulers and ``spark-submit``.

    spark-submit --py-files winroll.zip winroll/plans/cli.py run --kind combination \\
        --source s3://bucket/txn_docs --results s3://bucket/rollups/combination \\
        --run-log s3://bucket/rollups/combination_runs [--now 2025-04-15T00:00:00Z]

    python -m winroll.plans.cli backfill --start 2025-03-10T00:00:00Z \\
        --end 2025-03-12T00:00:00Z (same table options)

``run`` processes every window closed since the last commit (``--now``
defaults to the current time) and prints what it did as one JSON line;
``backfill`` recomputes a past range without touching the run log.
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from winroll.functions.instants import DAY, MINUTE, micros_to_iso
from winroll.plans.jobs import RollupJob


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="winroll", description=__doc__.split("\n\n")[0])
    p.add_argument("command", choices=["run", "backfill"])
    p.add_argument("--kind", choices=["combination", "facet"], default="combination")
    p.add_argument("--source", required=True, help="stored transaction table")
    p.add_argument("--results", required=True, help="this job's document table")
    p.add_argument("--run-log", required=True, help="this job's run log")
    p.add_argument("--source-format", default="parquet")
    p.add_argument("--source-option", action="append", default=[], metavar="NAME=VALUE", help="option of the source's reader")
    p.add_argument("--results-format", default="parquet")
    p.add_argument("--results-option", action="append", default=[], metavar="NAME=VALUE", help="option of the documents' reader and writer")
    p.add_argument("--width-minutes", type=int, default=30)
    p.add_argument("--retention-days", type=int, default=30, help="0 keeps all source rows")
    p.add_argument("--closed", choices=["both", "left"], default="both")
    p.add_argument("--null-keys", choices=["split", "merge"], default="split")
    p.add_argument("--now", help="clock of the run (ISO-8601); default: the current time")
    p.add_argument("--start", help="backfill: first window start")
    p.add_argument("--end", help="backfill: last window end")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"winroll-{args.kind}").getOrCreate()
    job = RollupJob(
        args.source,
        args.results,
        args.run_log,
        kind=args.kind,
        width_us=args.width_minutes * MINUTE,
        retention_us=args.retention_days * DAY or None,
        closed=args.closed,
        null_keys=args.null_keys,
        source_format=args.source_format,
        source_options=dict(option.split("=", 1) for option in args.source_option),
        results_format=args.results_format,
        results_options=dict(option.split("=", 1) for option in args.results_option),
    )
    if args.command == "backfill":
        if not (args.start and args.end):
            parser().error("backfill needs --start and --end")
        documents = job.backfill(spark, args.start, args.end).count()
        report = {"command": "backfill", "start": args.start, "end": args.end, "documents": documents}
    else:
        now = args.now or datetime.now(timezone.utc).isoformat()
        result = job.run(spark, now)
        report = {
            "command": "run",
            "anchor": micros_to_iso(result.anchor_us),
            "end": micros_to_iso(result.end_us),
            "windows": result.windows,
            "purge_cutoff": None if result.purge_cutoff_us is None else micros_to_iso(result.purge_cutoff_us),
        }
    print(json.dumps(report))
    return report


if __name__ == "__main__":
    main(sys.argv[1:])
