"""Run one job over a folder of input tables and write its result as Parquet.

    python -m stockchain safety_stock_report_corrected \\
        --tables /data/stock --out /data/out/coverage --as-of 2024-06-30

The Spark session comes from ``SparkSession.builder.getOrCreate()``, so the
usual ``spark-submit`` or ``PYSPARK_SUBMIT_ARGS`` settings pick the cluster.

``--show N`` prints up to ``N`` rows instead of writing.  Jobs that store
tables of their own (merges, model tables, publishing, streams) write them
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from stockchain import jobs


def _job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stockchain", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("--tables", required=True, help="folder holding the input tables as Parquet")
    parser.add_argument("--out", help="Parquet folder to write the result to")
    parser.add_argument("--show", type=int, default=0, help="print up to this many rows instead of writing")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--history-months", dest="history_months", type=int)
    parser.add_argument("--fill-months", dest="fill_months", type=int)
    parser.add_argument("--mode", choices=["compat", "corrected"])
    parser.add_argument("--demand", type=float)
    parser.add_argument("--k", type=int, help="shortlist length of lowest_coverage_items")
    parser.add_argument("--lookback-months", dest="lookback_months", type=int)
    args = parser.parse_args(argv)
    if not args.out and not args.show:
        parser.error("give --out or --show")

    fn = getattr(jobs, args.job)
    accepted = inspect.signature(fn).parameters
    takes_options = any(p.kind is inspect.Parameter.VAR_KEYWORD for p in accepted.values())
    options = {}
    for key in ("as_of", "history_months", "fill_months", "mode", "demand", "k", "lookback_months"):
        value = getattr(args, key)
        if value is None:
            continue
        if key not in accepted and not takes_options:
            parser.error(f"{args.job} does not take --{key.replace('_', '-')}")
        options[key] = value

    spark = SparkSession.builder.appName(f"stockchain-{args.job}").getOrCreate()
    result = fn(spark, args.tables, **options)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
