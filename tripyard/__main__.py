"""Command line for the jobs: ``spark-submit -m tripyard <job> ...`` or ``python -m tripyard <job> ...``.

The session comes from the environment (``spark-submit`` options or
``spark-defaults.conf``); storage credentials and ``spark.checkpoint.dir``
belong there too.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from tripyard.plans import cleansing, landing_analytics, landing_reports, maintenance, products, yellow
from tripyard.streaming import landing as landing_stream
from tripyard.streaming import yellow as yellow_stream

# Reports over a folder of tables: every plans function named run_<report>(spark, root).
REPORT_MODULES = (cleansing, landing_reports, landing_analytics, products, yellow)


def reports() -> dict:
    found = {}
    for module in REPORT_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_") :]] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripyard", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    c = sub.add_parser("cleanse", help="landing CSV files -> partitioned trip table (append)")
    c.add_argument("src")
    c.add_argument("dest")
    c.add_argument("--city", default="shanghai")

    y = sub.add_parser("load-yellow", help="monthly yellow-cab files -> monthly partitioned table (append)")
    y.add_argument("files")
    y.add_argument("dest")
    y.add_argument("--periods", nargs="*")
    y.add_argument("--max-files", type=int, default=maintenance.MONTHLY_MAX_FILES)
    y.add_argument("--modern-parquet", action="store_true", help="skip the legacy Hive-compatible layout")

    i = sub.add_parser("incremental-yellow", help="load monthly files not loaded before")
    i.add_argument("files")
    i.add_argument("root")
    i.add_argument("--max-periods", type=int)

    r = sub.add_parser("replace-period", help="reload one monthly file, replacing exactly its rows")
    r.add_argument("files")
    r.add_argument("root")
    r.add_argument("period")

    k = sub.add_parser("compact", help="rewrite a snapshot table to one file per partition folder")
    k.add_argument("root")

    s = sub.add_parser("stream-landing", help="cleanse new landing files once, then stop")
    s.add_argument("src")
    s.add_argument("dest")
    s.add_argument("checkpoint")

    w = sub.add_parser("stream-yellow", help="load new monthly files once, then stop")
    w.add_argument("src")
    w.add_argument("dest")
    w.add_argument("checkpoint")

    o = sub.add_parser("report", help="run a report over a folder of tables and write it as Parquet")
    o.add_argument("name", choices=sorted(reports()))
    o.add_argument("tables")
    o.add_argument("out")
    return p


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tripyard-{args.job}").getOrCreate()
    result: dict = {"job": args.job}
    if args.job == "cleanse":
        cleansing.run_cleansing(spark, args.src, args.dest, args.city)
    elif args.job == "load-yellow":
        rows = yellow.load_yellow_trips(spark, args.files, args.periods)
        maintenance.append_yellow_monthly(rows, args.dest, args.max_files, legacy_format=not args.modern_parquet)
    elif args.job == "incremental-yellow":
        result["loaded"] = maintenance.incremental_load(spark, args.root, args.files, args.max_periods)
    elif args.job == "replace-period":
        maintenance.replace_period(spark, args.root, args.files, args.period)
    elif args.job == "compact":
        result["snapshot"] = maintenance.compact_snapshot(spark, args.root)
    elif args.job == "stream-landing":
        landing_stream.run_until_caught_up(landing_stream.start_cleansing_stream(spark, args.src, args.dest, args.checkpoint))
    elif args.job == "stream-yellow":
        landing_stream.run_until_caught_up(yellow_stream.start_yellow_stream(spark, args.src, args.dest, args.checkpoint))
    elif args.job == "report":
        reports()[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
