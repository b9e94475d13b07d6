"""Command line: ``python -m tallyframe JOB INPUT OUTPUT``.

Jobs read text files at INPUT (a file, folder or glob; ``.gz`` files are
decompressed, hidden files skipped) and write text output to OUTPUT:

* ``word-count``: non-blank word counts; refuses an existing OUTPUT;
* ``word-count-files``: the same over stored files, decoded and decompressed;
* ``word-count-raw``: all raw tokens, the empty one included; replaces OUTPUT;
* ``word-count-combiner``: as ``word-count-raw``;
* ``key-totals``: ``key amount`` totals in four key-sorted bucket folders;
* ``key-totals-flat``: the same in four flat part files.

The session comes from ``spark-submit`` or the environment's Spark settings.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tallyframe.plans import jobs

JOBS = {
    "word-count": jobs.word_count,
    "word-count-files": jobs.word_count_from_files,
    "word-count-raw": jobs.word_count_raw,
    "word-count-combiner": jobs.word_count_combiner,
    "key-totals": jobs.partitioned_key_totals,
    "key-totals-flat": jobs.partitioned_key_totals_flat,
}


def main(argv: list[str] | None = None) -> int:
    """Run one job named on the command line; returns the exit status."""
    parser = argparse.ArgumentParser(
        prog="tallyframe", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("job", choices=sorted(JOBS), help="the job to run")
    parser.add_argument("input", help="text file, folder or glob to read")
    parser.add_argument("output", help="folder to write")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyframe {args.job}").getOrCreate()
    JOBS[args.job](spark, args.input, args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
