"""Run one job from the command line (for spark-submit or a scheduler).

    python -m chirpflow search_trend /data/tweets by=text query=good --output /data/out/trend
    spark-submit --py-files chirpflow.zip chirpflow/__main__.py top_users /data/tweets k=50

Without ``--output`` the first rows are shown; with it the result is written
as Parquet.  Parameters are ``name=value``; a parameter with a whole number as
its default is passed as one.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from chirpflow.plans import history, ingest, live, requests, snapshots, store

MODULES = [store, history, ingest, snapshots, requests, live]


def jobs() -> dict:
    """Every job of ``chirpflow.plans`` by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _value(job, name: str, text: str):
    """The text of a parameter, as a number where the job's default is one."""
    known = inspect.signature(job).parameters.get(name)
    return int(text) if known and isinstance(known.default, int) else text


def main(argv: list[str] | None = None) -> int:
    catalog = jobs()
    parser = argparse.ArgumentParser(prog="chirpflow", description="Run one chirpflow job over a tables folder.")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("tables_dir")
    parser.add_argument("params", nargs="*", help="name=value arguments of the job")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)
    params = {}
    for item in args.params:
        name, sep, value = item.partition("=")
        if not sep:
            parser.error(f"parameter {item!r} is not name=value")
        params[name] = _value(catalog[args.job], name, value)
    spark = SparkSession.builder.appName(f"chirpflow-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.tables_dir, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
