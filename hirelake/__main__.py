"""Command line: ``spark-submit -m hirelake <command> ...`` or ``python -m hirelake <command> ...``.

Commands:

* ``rebuild BASE DATABASE [--from-files] [--buckets N]`` - load the exports into DATABASE.
* ``refresh DATABASE [--tables DIR]`` - recompute and store the five dashboard tables.
* ``job NAME TABLES_DIR [--show N] [--out PATH]`` - run a named job from ``hirelake.plans.jobs``.
* ``ingest KIND SOURCE TABLE CHECKPOINT [--quarantine PATH] [--continuous]`` - run an ingest
  stream (KIND: postings, job_industries, headcount).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hirelake", description="Job-market analytics on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("rebuild", help="load export files into a database")
    r.add_argument("base")
    r.add_argument("database")
    r.add_argument("--from-files", action="store_true", help="BASE holds <kind>/*.csv|json or <kind>.csv|json files")
    r.add_argument("--buckets", type=int, default=None)
    r.add_argument("--json-layout", choices=["lines", "file"], default="lines",
                   help="with --from-files: one JSON document per line or per file")
    f = sub.add_parser("refresh", help="recompute and store the dashboard tables")
    f.add_argument("database")
    f.add_argument("--tables", default=None, help="folder of {name}.parquet tables (default: DATABASE)")
    j = sub.add_parser("job", help="run a named job")
    j.add_argument("name")
    j.add_argument("tables_dir")
    j.add_argument("--show", type=int, default=20)
    j.add_argument("--out", default=None, help="write the result as Parquet here instead of showing it")
    i = sub.add_parser("ingest", help="run an ingest stream")
    i.add_argument("kind", choices=["postings", "job_industries", "headcount"])
    i.add_argument("source")
    i.add_argument("table")
    i.add_argument("checkpoint")
    i.add_argument("--quarantine", default=None)
    i.add_argument("--continuous", action="store_true", help="keep running (default: take what is there, stop)")
    i.add_argument("--max-files", type=int, help="files per micro-batch (default: all that wait)")
    return p


def main(argv=None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"hirelake-{args.command}").getOrCreate()
    if args.command == "rebuild":
        from hirelake.plans import rebuild
        if args.from_files:
            done = rebuild.rebuild_from_files(spark, args.base, args.database, args.buckets, args.json_layout)
        else:
            done = rebuild.rebuild_all_tables(spark, args.base, args.database, args.buckets)
        done.show(truncate=False)
    elif args.command == "refresh":
        from hirelake.plans import rebuild
        rebuild.dashboard_refresh(spark, args.tables, args.database).show(truncate=False)
    elif args.command == "job":
        from hirelake.plans import jobs
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            print(f"unknown job: {args.name}", file=sys.stderr)
            return 2
        df = job(spark, args.tables_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "ingest":
        from hirelake.streaming import ingest
        now = not args.continuous
        if args.kind == "postings":
            q = ingest.start_postings_ingest(spark, args.source, args.table, args.checkpoint, now, args.max_files)
        elif args.kind == "headcount":
            q = ingest.start_headcount_latest(spark, args.source, args.table, args.checkpoint, now, args.max_files)
        else:
            quarantine = args.quarantine or f"{args.table.rstrip('/')}_quarantine"
            q = ingest.start_json_ingest(spark, args.source, args.table, quarantine, args.checkpoint,
                                         "job_industries", now, args.max_files)
        q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
