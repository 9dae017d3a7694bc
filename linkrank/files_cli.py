"""Command line for the jobs over text files.

    python -m linkrank.files_cli pagerank INPUT OUTPUT ROUNDS CUTOFF
    python -m linkrank.files_cli wordcount [--skip FILE]... [--icase] INPUT OUTPUT
    python -m linkrank.files_cli linekeys [--buckets N] INPUT OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from linkrank.plans import file_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m linkrank.files_cli")
    sub = parser.add_subparsers(dest="job", required=True)
    pr = sub.add_parser("pagerank", help="rank the link graph of dump files at a cutoff")
    pr.add_argument("input")
    pr.add_argument("output")
    pr.add_argument("rounds", type=int)
    pr.add_argument("cutoff", help="e.g. 2009-01-01T00:00:00Z")
    wc = sub.add_parser("wordcount", help="count words of text files")
    wc.add_argument("--skip", action="append", default=[], help="file of patterns to delete first")
    wc.add_argument("--icase", action="store_true", help="lower-case lines before counting")
    wc.add_argument("input")
    wc.add_argument("output")
    lk = sub.add_parser("linekeys", help="count lines per leading key of tab-separated records")
    lk.add_argument("--buckets", type=int, default=4)
    lk.add_argument("input")
    lk.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"linkrank-{args.job}").getOrCreate()
    if args.job == "pagerank":
        file_jobs.pagerank_dump_files(spark, args.input, args.output, args.rounds, args.cutoff)
    elif args.job == "wordcount":
        file_jobs.word_count_files(spark, args.input, args.output, args.skip, args.icase)
    else:
        file_jobs.line_key_count_files(spark, args.input, args.output, args.buckets)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
