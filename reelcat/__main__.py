"""Run one job from the command line and write its result.

    python -m reelcat JOB TABLES_DIR OUTPUT_DIR [--format parquet|json|csv]
    spark-submit --py-files reelcat.zip -m reelcat ...   (or a small launcher)

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
checkpoint folder and every other setting come from spark-submit or
spark-defaults; the job itself only pins the session time zone to UTC.
"""

import argparse
import inspect

from pyspark.sql import SparkSession

from reelcat.plans import jobs


def available_jobs() -> dict:
    """Public jobs of ``reelcat.plans.jobs``: functions taking (spark, tables_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv=None) -> str:
    parser = argparse.ArgumentParser(prog="reelcat", description="Run one catalog job and write its result.")
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("tables_dir", help="folder holding the landed and published Parquet tables")
    parser.add_argument("output_dir", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--replace", action="store_true", help="replace an existing output folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"reelcat-{args.job}").getOrCreate()
    result = available_jobs()[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite" if args.replace else "errorifexists")
    if args.format == "csv":
        from reelcat.sources.csv_handover import CSV_OPTIONS

        writer = writer.options(**CSV_OPTIONS)
    writer.format(args.format).save(args.output_dir)
    return args.output_dir


if __name__ == "__main__":
    main()
