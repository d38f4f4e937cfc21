"""Command line: ``python -m skyledger refresh RAW_DIR WAREHOUSE_DIR`` loads all twelve tables in order;
``python -m skyledger run JOB RAW_DIR [--out PATH]`` runs one job and prints or writes its result;
``python -m skyledger land OUT_DIR --servers HOST:PORT`` lands the topics from Kafka (settings as ``--option name=value``), or
with ``--replay PATH`` from a saved topic log.

The Spark session comes from the environment (``spark-submit`` settings, or local mode when run
directly), with its web UI off; set ``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from skyledger import jobs
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.files import stream_parquet
from skyledger.streaming import landing


def available_jobs() -> dict[str, object]:
    """Job name -> function of (spark, raw_dir), from ``skyledger.jobs`` (``_job`` suffixes dropped)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            out[name.removesuffix("_job")] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skyledger")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load every silver and gold table in dependency order")
    refresh.add_argument("raw_dir")
    refresh.add_argument("warehouse_dir")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(available_jobs()))
    run.add_argument("raw_dir")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    land = sub.add_parser("land", help="land check-in and status messages as Parquet")
    land.add_argument("out_dir", help="gets the folders landed, refused and _checkpoints; a restart resumes there")
    source = land.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers")
    source.add_argument("--replay", help="Parquet files with topic, partition, offset, timestamp and value")
    land.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="setting of the Kafka source")
    land.add_argument("--keep-running", action="store_true", help="go on as messages arrive, instead of ending with what is there")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("skyledger").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "refresh":
        Warehouse(spark, args.raw_dir, args.warehouse_dir).refresh().show(truncate=False)
    elif args.command == "land":
        options = dict(option.split("=", 1) for option in args.option)
        messages = stream_parquet(spark, args.replay) if args.replay else landing.read_topics(spark, args.servers, options=options)
        folders = (f"{args.out_dir}/{name}" for name in ("landed", "refused", "_checkpoints"))
        for query in landing.land_topics(messages, *folders, available_now=not args.keep_running):
            query.awaitTermination()
    else:
        df = available_jobs()[args.job](spark, args.raw_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
