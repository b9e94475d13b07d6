"""End-to-end batch jobs: read an input, compute, write text output.

Each job exists in two forms: one taking a DataFrame of lines (so it runs on
any table with a string column) and one taking an input path of text files,
as a command-line job would. Outputs are ``word TAB count`` or
``key TAB total`` lines, ascending by the UTF-8 bytes of the word or key.

Write modes:

* :func:`word_count` refuses an existing output and leaves it untouched;
* the raw and combiner word counts and the key totals jobs replace their
  output folder, but refuse a folder that holds one of their own inputs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.files import is_hidden_path
from tallyframe.operators import deliveries
from tallyframe.operators.counting import count_raw_tokens, count_words, merge_counts
from tallyframe.operators.keyed import parse_key_value, sum_by_key
from tallyframe.operators.routing import (
    FIXED_BUCKETS,
    FIXED_DEFAULT_BUCKET,
    FIXED_ROUTES,
    route_by_key,
    route_by_table,
)
from tallyframe.session import file_system
from tallyframe.sinks.buckets import write_bucket_files, write_bucket_folders
from tallyframe.sinks.text import APPEND, ERROR_IF_EXISTS, OVERWRITE, write_kv_text
from tallyframe.sinks.versions import read_current, write_version
from tallyframe.sources.files import file_inventory_of, file_lines, read_text_files, read_whole_files


def word_count_lines(lines: DataFrame, output: str, line: str = "line") -> DataFrame:
    """Count non-blank words of ``lines`` and write them; refuses an existing
    output. Returns the counts (``word``, ``cnt``) as computed."""
    counts = count_words(lines, line)
    write_kv_text(counts, output, key="word", value="cnt", mode=ERROR_IF_EXISTS)
    return counts


def word_count(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Word count of the text files at ``input_path`` into ``output``."""
    return word_count_lines(read_text_files(spark, input_path), output)


def word_count_raw_lines(lines: DataFrame, output: str, line: str = "line") -> DataFrame:
    """Count all raw tokens, the empty one included; replaces ``output``."""
    counts = count_raw_tokens(lines, line)
    write_kv_text(counts, output, key="word", value="cnt", mode=OVERWRITE)
    return counts


def word_count_raw(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Raw token count of the text files at ``input_path`` into ``output``."""
    return word_count_raw_lines(read_text_files(spark, input_path), output)


def word_count_combiner_lines(lines: DataFrame, output: str, line: str = "line") -> DataFrame:
    """The raw token count with counts merged inside each map task first.

    Spark plans every ``count`` as a partial aggregation in the map task
    (the combiner) followed by a final one after the shuffle; the result is
    the same table as :func:`word_count_raw_lines`, whatever the split.
    """
    return word_count_raw_lines(lines, output, line)


def word_count_combiner(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Raw token count with map-side merging, text files in, text out."""
    return word_count_combiner_lines(read_text_files(spark, input_path), output)


def word_count_from_files(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Word count of stored files of any kind of text into ``output``: bytes
    are decoded, gzip files decompressed and hidden files left out. Refuses an
    existing output."""
    return word_count_lines(file_lines(read_whole_files(spark, input_path, recursive=True)), output)


def merge_word_counts(lines: DataFrame, table: str, line: str = "line") -> str:
    """Add the raw token counts of ``lines`` to the stored table at ``table``.

    The merged counts replace the previous ones as a new version, so readers
    and a run that fails still find the old table. Returns the new folder.
    """
    return merge_into_counts(count_raw_tokens(lines, line), table)


def merge_into_counts(fresh: DataFrame, table: str, key: str = "word", value: str = "cnt") -> str:
    """Add counts or totals per key to those of the stored table at ``table``,
    which they start if there is none. Sums beyond 64 bits fail and leave the
    stored table as it was."""
    stored = read_current(fresh.sparkSession, table)
    return write_version(fresh if stored is None else merge_counts(stored, fresh, word=key, cnt=value), table)


def validate_routes(routes: Mapping[str, int], default: int, buckets: int) -> None:
    """Check, before writing, that every route and the default fit the layout."""
    for key, bucket in list(routes.items()) + [("<default>", default)]:
        if not isinstance(bucket, int) or not 0 <= bucket < buckets:
            raise ValueError(f"route {key!r} -> {bucket!r} is outside buckets 0..{buckets - 1}")


def routed_key_totals(
    lines: DataFrame,
    line: str = "line",
    routes: Mapping[str, int] = FIXED_ROUTES,
    default: int = FIXED_DEFAULT_BUCKET,
) -> DataFrame:
    """``(bucket, key, total)``: exact totals per key, then routed.

    Routing after aggregation keeps the default bucket from receiving every
    line of every unlisted key.
    """
    totals = sum_by_key(parse_key_value(lines, line))
    return route_by_key(totals, "key", routes, default).select("bucket", "key", "total")


def partitioned_key_totals_lines(
    lines: DataFrame,
    output: str,
    line: str = "line",
    routes: Mapping[str, int] = FIXED_ROUTES,
    default: int = FIXED_DEFAULT_BUCKET,
    buckets: int = FIXED_BUCKETS,
) -> DataFrame:
    """Key totals written as one key-sorted folder per bucket; replaces output."""
    validate_routes(routes, default, buckets)
    routed = routed_key_totals(lines, line, routes, default)
    write_bucket_folders(routed, output)
    return routed


def partitioned_key_totals(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Key totals of the amount files at ``input_path``, one folder per bucket."""
    return partitioned_key_totals_lines(read_text_files(spark, input_path), output)


def partitioned_key_totals_flat_lines(
    lines: DataFrame,
    output: str,
    line: str = "line",
    routes: Mapping[str, int] = FIXED_ROUTES,
    default: int = FIXED_DEFAULT_BUCKET,
    buckets: int = FIXED_BUCKETS,
) -> DataFrame:
    """Key totals with bucket ``n`` in flat part file ``n``; replaces output."""
    validate_routes(routes, default, buckets)
    routed = routed_key_totals(lines, line, routes, default)
    write_bucket_files(routed, output, buckets)
    return routed


def partitioned_key_totals_flat(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Key totals of the amount files at ``input_path``, one part file per bucket."""
    return partitioned_key_totals_flat_lines(read_text_files(spark, input_path), output)


def key_totals_by_route_table(
    lines: DataFrame, routes: DataFrame, output: str, line: str = "line"
) -> DataFrame:
    """Key totals routed by a route table, one key-sorted folder per bucket."""
    totals = sum_by_key(parse_key_value(lines, line))
    routed = route_by_table(totals, routes).select("bucket", "key", "total")
    write_bucket_folders(routed, output)
    return routed


def merge_deliveries(inbox: DataFrame, file_totals: str, quarantine: str) -> str:
    """Merge a batch of deliveries into the versioned per-file totals table
    at ``file_totals`` and append its malformed lines to ``quarantine``.
    Returns the folder of the new table version."""
    spark = inbox.sparkSession
    updates, bad = deliveries.latest_file_totals(inbox)
    bad.write.mode(APPEND).parquet(quarantine)
    stored = read_current(spark, file_totals)
    merged = updates if stored is None else deliveries.upsert_file_totals(stored, updates)
    return write_version(merged, file_totals)


def load_whole_deliveries(inbox: DataFrame, output: str) -> DataFrame:
    """Load each delivery whole or not at all; ``output`` must be new.

    ``<output>/log`` tells for each delivery whether it was loaded, and
    ``<output>/totals`` holds the key totals of the loaded ones. The log is
    written first and decides what enters the totals. A key's total within one
    delivery may exceed 64 bits where other keys offset it, so totals are
    decimals. Returns the log.
    """
    totals = deliveries.whole_delivery_totals(inbox)
    deliveries.load_log(totals).write.parquet(f"{output}/log")
    log = inbox.sparkSession.read.schema(LOAD_LOG_SCHEMA).parquet(f"{output}/log")
    loaded = totals.join(log.where("loaded"), ["delivery_id", "path"], "left_semi")
    loaded.drop("bad_lines").write.parquet(f"{output}/totals")
    return log


LOAD_LOG_SCHEMA = "delivery_id bigint, path string, loaded boolean, lines bigint, total bigint"


def list_stored_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """List the data files below ``folder`` into a table at ``output``.

    ``(path, length, modification_time)`` for each file of any depth; ``path``
    starts with '/' at the folder and is spelled as in storage. Empty files and
    those with a name or subfolder starting with '_' or '.' are left out. No
    file is opened. ``output`` must be new. Returns the listing.
    """
    fs, root = file_system(spark, folder)
    start = len(fs.makeQualified(root).toString().rstrip("/"))
    below = F.expr(f"substr(path, {start + 1})")
    listing = file_inventory_of(spark, folder, recursive=True).withColumn("path", below)
    listing.where(~is_hidden_path("path") & (F.col("length") > 0)).write.parquet(output)
    return spark.read.schema("path string, length bigint, modification_time timestamp").parquet(output)
