"""Run one job from the command line.

    python -m churnwell plans.warehouse:load_staging_query /data/attrition
    python -m churnwell plans.analytics:monthly_churn_trend_query /data/attrition --output /out/trend

The job is ``<module>:<function>`` inside the package, a function of
(spark, data_dir).  Under spark-submit the submitted session is used; with
``--master`` a local session is built.  The result is shown, or written as
Parquet with ``--output``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="churnwell", description="Run one churnwell job.")
    p.add_argument("job", help="<module>:<function>, e.g. plans.warehouse:load_staging_query")
    p.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    p.add_argument("--master", help="build a session with this master (default: the active one)")
    p.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    p.add_argument("--output", help="write the result as Parquet to this new folder")
    args = p.parse_args(argv)
    module, _, name = args.job.partition(":")
    job = getattr(importlib.import_module(f"churnwell.{module}"), name)
    if args.master:
        from churnwell.session import build_session
        spark = build_session(args.master)
    else:
        spark = SparkSession.builder.getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
