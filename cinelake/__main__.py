"""Run one job from the command line: ``python -m cinelake JOB RAW_FOLDER [options]``.

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings given to ``spark-submit`` apply. The result is shown, or written as
Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cinelake.jobs import audience, dashboard, insights, listings, streams, titles, videos, warehouse

MODULES = (warehouse, dashboard, insights, titles, audience, listings, videos, streams)


def jobs() -> dict:
    """Every job: public functions of the job modules taking (spark, root, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="cinelake", description="Run one cinelake job over a folder of raw tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding the raw tables (<name>.parquet)")
    parser.add_argument("--as-of", help="run date (YYYY-MM-DD) for jobs that stamp one")
    parser.add_argument("--platform", help="dashboard platform choice")
    parser.add_argument("--rating", help="dashboard rating choice")
    parser.add_argument("--year-lo", type=int)
    parser.add_argument("--year-hi", type=int)
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    fn = available[args.job]
    accepted = inspect.signature(fn).parameters
    given = {"as_of": args.as_of, "platform": args.platform, "rating": args.rating, "year_lo": args.year_lo, "year_hi": args.year_hi}
    kwargs = {k: v for k, v in given.items() if v is not None and k in accepted}
    spark = SparkSession.builder.appName(f"cinelake-{args.job}").getOrCreate()
    result = fn(spark, args.root, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
