"""Run one job from the command line.

    python -m blotter <job> <tables_dir> [--out PATH] [--show N]
        [--first-year Y] [--last-year Y] [--boro NAME] [--location-type LABEL]
    spark-submit blotter/__main__.py <job> <tables_dir> --out PATH
    python -m blotter fetch_and_load <store> --url URL
    python -m blotter fetch_and_refresh <store> --url URL

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (replacing PATH).  The filter options choose what the dashboard
reports cover; other jobs don't take them.  The last two forms fetch the
records API at URL and load a new store, or refresh a loaded one.  The session comes from ``getOrCreate`` so the
settings given to spark-submit apply.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from blotter.operators.views import DashboardFilter
from blotter.plans import etl, jobs

_FETCHES = {"fetch_and_load": etl.fetch_and_load, "fetch_and_refresh": etl.fetch_and_refresh}
_HELPERS = {"raw_records", "clean_table", "numbered_clean", "view", "filtered", "feed_pages", "refresh_records"}


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _HELPERS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter", description="Run an incident-records job.")
    parser.add_argument("job", choices=[*job_names(), *_FETCHES])
    parser.add_argument("tables_dir", help="folder holding the <table>.parquet inputs, or the store to fill")
    parser.add_argument("--url", help="records API to fetch from")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--first-year", type=int, help="first year that a report covers")
    parser.add_argument("--last-year", type=int, help="last year that a report covers")
    parser.add_argument("--boro", help="borough that a report covers (default all)")
    parser.add_argument("--location-type", help="location type as displayed, such as Outdoors (default all)")
    args = parser.parse_args(argv)
    if (args.job in _FETCHES) != (args.url is not None):
        parser.error("fetching jobs need --url, and other jobs don't take it")
    job = _FETCHES.get(args.job) or getattr(jobs, args.job)
    chosen = {k: v for k in ("first_year", "last_year", "boro", "location_type") if (v := getattr(args, k)) is not None}
    if chosen and "flt" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no filter")
    options = {"flt": DashboardFilter(**chosen)} if chosen else {"url": args.url} if args.url else {}
    spark = SparkSession.builder.appName(f"blotter {args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
