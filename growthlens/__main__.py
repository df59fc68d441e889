"""Command line: run one job over a data folder.

    python -m growthlens JOB DATA_DIR [--set name=value ...] [--out PATH] [--show N]

``JOB`` is any job of ``growthlens.plans`` (for example ``growth_backfill``,
``growth_daily_step``, ``growth_balance``); ``--set`` passes keyword parameters
(dates as YYYY-MM-DD, numbers, text); ``--out`` writes the result as Parquet,
partitioned by ``date`` when the result has that column.
"""

import argparse
import datetime as dt
import inspect
import os
import sys

from pyspark.sql import SparkSession

from growthlens.plans import churn, estimates, growth, quality, reports, stages, tables
from growthlens.session import local_session

MODULES = [growth, stages, tables, reports, quality, estimates, churn]


def jobs() -> dict:
    """Functions of the job modules that take a session and a data folder."""
    out = {}
    for m in MODULES:
        for name, f in vars(m).items():
            if inspect.isfunction(f) and f.__module__ == m.__name__ and not name.startswith("_"):
                if list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]:
                    out.setdefault(name, f)
    return out


def parse_value(job, name: str, text: str):
    """``text`` as the type of the parameter's default; parameters without one take text."""
    known = inspect.signature(job).parameters
    if name not in known:
        raise SystemExit(f"{job.__name__} has no parameter {name!r}; it takes {', '.join(list(known)[2:])}")
    default = known[name].default
    if isinstance(default, bool):
        return text.lower() in ("true", "yes", "1")
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(text)
    return type(default)(text) if isinstance(default, (int, float)) else text


def session() -> SparkSession:
    """The session that spark-submit configured, or else a local one."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.appName("growthlens").getOrCreate()
    return local_session()


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="growthlens")
    ap.add_argument("job", help="job name, or 'list'")
    ap.add_argument("data_dir", nargs="?")
    ap.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    ap.add_argument("--out")
    ap.add_argument("--show", type=int, default=20)
    args = ap.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        ap.error("unknown job or missing data folder; try 'list'")
    params = dict(kv.split("=", 1) for kv in args.set)
    job = available[args.job]
    df = job(session(), args.data_dir, **{k: parse_value(job, k, v) for k, v in params.items()})
    if args.out:
        writer = df.write.mode("errorifexists")
        if "date" in df.columns:
            writer = writer.partitionBy("date")
        writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
