"""Run one job from the command line.

    python -m cinemetry overview.view_movie_overview /data/catalogue --out /data/reports/overview
    python -m cinemetry catalogue.find_movies_by_title_ci /data/catalogue --param title_upper=HEAT

The job is named as ``<module of cinemetry.plans>.<function>``; it receives the
session, the folder of tables and any ``--param name=value`` (values that look
like integers are passed as integers). Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from cinemetry.session import build_session


def _value(text: str):
    return int(text) if text.lstrip("-").isdigit() else text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cinemetry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under cinemetry.plans, e.g. overview.view_movie_overview")
    parser.add_argument("folder", help="folder holding <table>.parquet files or the raw feeds")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"cinemetry.plans.{module_name}"), function_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = job(spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
