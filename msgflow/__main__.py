"""Run one job from the command line and write its result as Parquet.

    python -m msgflow daily_volume /data/tables /data/out/daily_volume
    spark-submit --py-files msgflow.zip -m msgflow minute_deliveries /data/tables /data/out/minutes

Job names are the functions of ``msgflow.jobs``; ``--list`` prints them.
Parameters of a job (``grace_ms``, ``zone``, ``start_hour``, ...) are passed as
``--param name=value`` and converted to int when they look like one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from msgflow import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="msgflow", description="Run a msgflow job and write its result as Parquet.")
    ap.add_argument("job", nargs="?", help="job name")
    ap.add_argument("tables_dir", nargs="?", help="folder of landed tables")
    ap.add_argument("out", nargs="?", help="output folder for the result; must not exist yet")
    ap.add_argument("--master", default=None, help="Spark master (default: from spark-submit or local[*])")
    ap.add_argument("--param", action="append", default=[], help="job parameter name=value")
    ap.add_argument("--list", action="store_true", help="list the job names")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir or not args.out:
        ap.error("need a known job, a tables folder and an output folder")
    from pyspark.sql import SparkSession

    from msgflow.session import BASE_CONF, build_session
    if args.master:
        spark = build_session(args.master)
    else:
        builder = SparkSession.builder.appName(f"msgflow-{args.job}")
        for k, v in BASE_CONF.items():
            builder = builder.config(k, v)
        spark = builder.getOrCreate()
    params = dict(p.split("=", 1) for p in args.param)
    df = getattr(jobs, args.job)(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    # The output folder must be new: a job never replaces what is there.
    df.write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
