"""Run one job from the command line.

    python -m frameweave orders.dedupe_order_feed /data/landing /data/clean/orders_dedup
    spark-submit --py-files frameweave.zip frameweave/__main__.py charges.provider_directory /data/in --show 20

The job is named ``<module>.<function>`` from ``frameweave.plans`` or
``frameweave.streaming`` (``streaming.orders.stream_order_upsert``).  Its
result is written as Parquet to the output path, or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def resolve_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function for ``orders.dedupe_order_feed`` or ``streaming.orders.stream_order_upsert``."""
    module_name, _, function = name.rpartition(".")
    if not module_name or not function:
        raise ValueError(f"name a job as <module>.<function>, not {name!r}")
    package = "frameweave." + module_name if module_name.startswith("streaming.") else "frameweave.plans." + module_name
    module = importlib.import_module(package)
    job = getattr(module, function, None)
    if job is None or not callable(job) or function.startswith("_"):
        raise ValueError(f"no job {function!r} in {package}")
    return job


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m frameweave", description="Run one frameweave job.")
    parser.add_argument("job", help="<module>.<function>, e.g. orders.dedupe_order_feed")
    parser.add_argument("data_dir", help="folder (or URI) holding one <table>.parquet per input table")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--show", type=int, metavar="N", help="print the first N rows instead of writing")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output (default: errorifexists)")
    args = parser.parse_args(argv)
    if args.output is None and args.show is None:
        parser.error("give an output path or --show N")
    spark = SparkSession.builder.appName(f"frameweave {args.job}").getOrCreate()
    result = resolve_job(args.job)(spark, args.data_dir)
    if args.show is not None:
        result.show(args.show, truncate=False)
    else:
        result.write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
