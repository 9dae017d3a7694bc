"""Run a job by name: ``python -m linkrank NAME --data DIR [--set key=value ...]``.

The result is written as Parquet to ``--out`` when given, otherwise its
first rows are printed.  Parameters are the job function's keyword
arguments, e.g. ``--set as_of=2009-01-01T00:00:00Z --set rounds=5``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from linkrank.jobs import JOBS


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m linkrank", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="job name; --list shows them")
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--set", action="append", default=[], metavar="KEY=VALUE", help="job parameter")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    if argv is None and len(sys.argv) > 1 and sys.argv[1] == "--list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    args = parser.parse_args(argv)
    params = {}
    for item in args.set:
        key, _, val = item.partition("=")
        params[key] = _value(val)
    spark = SparkSession.builder.appName(f"linkrank-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
