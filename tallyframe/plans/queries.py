"""Ready-made reports over a folder of Parquet tables.

Every function takes a session and the folder holding the tables
(``<folder>/<name>.parquet``) and returns a DataFrame. Tables used:

* ``text_lines(path, offset, line)``: lines of text files;
* ``amount_lines(path, offset, line, file_time)``: ``key amount`` lines;
* ``amount_inbox(delivery_id, arrived, path, offset, line)``: deliveries;
* ``raw_files(path, modification_time, length, content)``: whole files;
* ``fs_listing``: file-system status entries;
* ``count_shards(path, line)``: ``word TAB count`` outputs of earlier runs;
* ``key_routes(key, bucket)``: a route table;
* ``documents(doc_id, text, ...)``: a document table.

Reports that write output use a fresh folder under the session's shared
checkpoint folder and return what they read back, so the written bytes are
what the caller sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyframe.operators import (
    amount_checks,
    counting,
    deliveries,
    files,
    keyed,
    listing,
    quality,
    ranking,
    routing,
    tokens,
    trends,
)
from tallyframe.plans import jobs
from tallyframe.session import fresh_folder
from tallyframe.sinks.buckets import read_bucket_files, read_bucket_folders
from tallyframe.sinks.merged import merge_text_by_folder as write_merged_text
from tallyframe.sinks.merged import read_merged_text
from tallyframe.sinks.versions import read_current
from tallyframe.sinks.text import (
    APPEND,
    ERROR_IF_EXISTS,
    OVERWRITE,
    read_kv_text,
    read_lines,
    write_kv_text,
    write_lines,
)
from tallyframe.sources.files import data_files, file_lines
from tallyframe.sources.tables import read_table

TOP_K = 100


def _text_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def _amount_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "amount_lines")


def _inbox(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "amount_inbox")


def _raw_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_files")


def _listing(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fs_listing")


def _parsed_amounts(spark: SparkSession, base: str, keep=()) -> DataFrame:
    return keyed.parse_key_value(_amount_lines(spark, base), "line", keep=keep)


# ---------------------------------------------------------------- text files


def scan_text_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of every readable stored file: ``(path, line_no, line)``."""
    return file_lines(_raw_files(spark, base))


def scan_whole_files(spark: SparkSession, base: str) -> DataFrame:
    """Every data file with its bytes intact: ``(path, length, content)``."""
    return data_files(_raw_files(spark, base)).select(
        "path", F.octet_length("content").cast("bigint").alias("length"), "content"
    )


def file_checksums(spark: SparkSession, base: str) -> DataFrame:
    """MD5 fingerprint of every data file's stored bytes: ``(path, length, md5)``."""
    return files.file_checksums(_raw_files(spark, base))


def duplicate_file_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of data files with identical bytes: ``(md5, files, length, first_path)``."""
    return files.duplicate_file_groups(_raw_files(spark, base))


def line_count_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Lines and non-blank words of every readable stored file: ``(path, lines, words)``."""
    return files.line_count_by_file(_raw_files(spark, base))


def word_count_from_files(spark: SparkSession, base: str) -> DataFrame:
    """Word count straight from stored files (decoded, gzip expanded)."""
    out = fresh_folder(spark, "word-count-from-files")
    jobs.word_count_lines(file_lines(_raw_files(spark, base)), out)
    return read_kv_text(spark, out, "word", "cnt")


def merge_text_by_folder(spark: SparkSession, base: str) -> DataFrame:
    """The stored files of each directory merged into large text files, read
    back as ``(directory, line_no, line)``."""
    out = fresh_folder(spark, "merged-text")
    write_merged_text(_raw_files(spark, base), out)
    return read_merged_text(spark, out)


# ------------------------------------------------------------------- sinks


def sink_kv_text(spark: SparkSession, base: str) -> DataFrame:
    """Key totals written as ``key TAB total`` lines and read back raw."""
    out = fresh_folder(spark, "key-totals-text")
    write_kv_text(keyed.sum_by_key(_parsed_amounts(spark, base)), out, "key", "total")
    return read_lines(spark, out)


def sink_error_if_exists(spark: SparkSession, base: str) -> DataFrame:
    """A second write to the same path is refused; the first stays intact."""
    out = fresh_folder(spark, "error-if-exists")
    lines = _text_lines(spark, base)
    write_lines(lines, out, mode=ERROR_IF_EXISTS)
    try:
        write_lines(lines, out, mode=ERROR_IF_EXISTS)
    except AnalysisException as refusal:
        if refusal.getCondition() != "PATH_ALREADY_EXISTS":
            raise
    else:
        raise RuntimeError(f"a second write to {out} was not refused")
    return read_lines(spark, out)


def sink_overwrite(spark: SparkSession, base: str) -> DataFrame:
    """Text lines written, then replaced by the amount lines."""
    out = fresh_folder(spark, "overwrite")
    write_lines(_text_lines(spark, base), out)
    write_lines(_amount_lines(spark, base), out, mode=OVERWRITE)
    return read_lines(spark, out)


def sink_text_lines(spark: SparkSession, base: str) -> DataFrame:
    """Text lines written as a text dataset and read back unchanged."""
    out = fresh_folder(spark, "text-lines")
    write_lines(_text_lines(spark, base), out)
    return read_lines(spark, out)


def sink_append(spark: SparkSession, base: str) -> DataFrame:
    """Text lines written, then the amount lines appended as new part files."""
    out = fresh_folder(spark, "append")
    write_lines(_text_lines(spark, base), out)
    write_lines(_amount_lines(spark, base), out, mode=APPEND)
    return read_lines(spark, out)


# ------------------------------------------------------------- word counts


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """The word count job over ``text_lines``, read back from its output."""
    out = fresh_folder(spark, "word-count")
    jobs.word_count_lines(_text_lines(spark, base), out)
    return read_kv_text(spark, out, "word", "cnt")


def word_count_raw(spark: SparkSession, base: str) -> DataFrame:
    """The raw token count job (empty token included), read back from its output."""
    out = fresh_folder(spark, "word-count-raw")
    jobs.word_count_raw_lines(_text_lines(spark, base), out)
    return read_kv_text(spark, out, "word", "cnt")


def word_count_combiner(spark: SparkSession, base: str) -> DataFrame:
    """The raw token count job with map-side merging of partial counts."""
    out = fresh_folder(spark, "word-count-combiner")
    jobs.word_count_combiner_lines(_text_lines(spark, base), out)
    return read_kv_text(spark, out, "word", "cnt")


def documents_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Non-blank words over the ``text`` column of ``documents``."""
    return counting.count_words(read_table(spark, base, "documents"), "text")


def word_count_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Non-blank word counts per text file: ``(path, word, cnt)``."""
    return counting.count_words(_text_lines(spark, base), "line", by=["path"])


def top_words(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent non-blank words, ties by word bytes: ``(rank, word, cnt)``."""
    return counting.top_by_count(counting.count_words(_text_lines(spark, base)), TOP_K)


def vocabulary_size(spark: SparkSession, base: str) -> DataFrame:
    """One row: lines, non-blank tokens, blank tokens and distinct words."""
    return counting.vocabulary_summary(_text_lines(spark, base))


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct words per file and overall (``path`` null), within 5%."""
    return counting.approx_distinct_words(_text_lines(spark, base))


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    """Words holding at least a thousandth of all words, with estimated counts."""
    return counting.heavy_hitters(tokens.words(_text_lines(spark, base)))


def tokenize_whitespace(spark: SparkSession, base: str) -> DataFrame:
    """Raw tokens of every line: ``(path, offset, pos, word)``."""
    return tokens.tokenize_whitespace(_text_lines(spark, base))


def filter_blank_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Non-blank tokens with their position among all tokens of the line."""
    return tokens.filter_blank_tokens(tokens.tokenize_whitespace(_text_lines(spark, base)))


def merge_partial_counts(spark: SparkSession, base: str) -> DataFrame:
    """One count table from stored ``word TAB count`` shards."""
    return counting.merge_counts(counting.parse_count_lines(read_table(spark, base, "count_shards")))


def merge_counts_with_new_text(spark: SparkSession, base: str) -> DataFrame:
    """A table of the stored raw counts, replaced by one that has the raw token
    counts of ``text_lines`` too."""
    table = fresh_folder(spark, "merged-counts")
    jobs.merge_into_counts(merge_partial_counts(spark, base), table)
    jobs.merge_into_counts(counting.count_raw_tokens(_text_lines(spark, base)), table)
    return read_current(spark, table)


def words_used_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of words that a thousandth of the lines hold: ``(word_a, word_b, lines, lift)``."""
    return trends.words_used_together(_text_lines(spark, base))


def word_trends(spark: SparkSession, base: str) -> DataFrame:
    """Words of the stored files compared from each month to the next:
    ``(month, word, cnt, previous_cnt, growth)``."""
    lines = file_lines(_raw_files(spark, base), keep=("modification_time",))
    months = lines.withColumn("month", F.trunc(quality.utc_day("modification_time"), "month"))
    return trends.word_trends(counting.count_words(months, by=["month"]))


# ------------------------------------------------------------- key amounts


def parse_key_value(spark: SparkSession, base: str) -> DataFrame:
    """Typed ``(path, offset, key, value)`` of every amount line; malformed lines fail."""
    return _parsed_amounts(spark, base, keep=("path", "offset"))


def count_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Amount lines per exact key: ``(key, cnt)``."""
    return keyed.count_by_key(_parsed_amounts(spark, base))


def sum_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Exact 64-bit amount total per key: ``(key, total)``."""
    return keyed.sum_by_key(_parsed_amounts(spark, base))


def key_count_and_total(spark: SparkSession, base: str) -> DataFrame:
    """Line count and amount total per key in one pass: ``(key, cnt, total)``."""
    return keyed.key_count_and_total(_parsed_amounts(spark, base))


def key_totals_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Lines and amount total per file and key, to reconcile each file."""
    return keyed.key_count_and_total(
        _parsed_amounts(spark, base, keep=("path",)), key=["path", "key"], count_name="lines"
    )


def daily_key_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals per UTC day of file modification and key, written partitioned
    by day and read back."""
    parsed = _parsed_amounts(spark, base, keep=("file_time",)).withColumn(
        "day", quality.utc_day("file_time")
    )
    totals = keyed.key_count_and_total(parsed, key=["day", "key"], count_name="lines")
    out = fresh_folder(spark, "daily-key-totals")
    # Range partitioning on (day, key) gives each task a contiguous slice of
    # days, so every day folder gets a few files instead of one per task,
    # and a busy day still spreads over several tasks.
    (
        totals.repartitionByRange("day", "key")
        .write.mode(OVERWRITE)
        .option("partitionOverwriteMode", "static")
        .partitionBy("day")
        .parquet(out)
    )
    return spark.read.schema("key string, lines bigint, total bigint, day string").parquet(out).select(
        F.col("day").cast("date").alias("day"), "key", "lines", "total"
    )


def daily_bucket_totals(spark: SparkSession, base: str) -> DataFrame:
    """Routed totals per UTC day of file modification and bucket, written
    partitioned by day and bucket and read back: ``(day, bucket, keys,
    lines, total)``.

    Totals are taken per day and key first, so routing and the per-bucket
    sums see one row per day and key, never the lines themselves.
    """
    parsed = _parsed_amounts(spark, base, keep=("file_time",)).withColumn(
        "day", quality.utc_day("file_time")
    )
    per_key = keyed.key_count_and_total(parsed, key=["day", "key"], count_name="lines")
    routed = routing.route_by_key(per_key)
    per_bucket = routed.groupBy("day", "bucket").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("lines").alias("lines"),
        keyed.exact_sum("total").alias("__exact"),
    ).select("day", "bucket", "keys", "lines", keyed.checked_long("__exact").alias("total"))
    out = fresh_folder(spark, "daily-bucket-totals")
    (
        per_bucket.repartitionByRange("day", "bucket")
        .write.mode(OVERWRITE)
        .option("partitionOverwriteMode", "static")
        .partitionBy("day", "bucket")
        .parquet(out)
    )
    return spark.read.schema("keys bigint, lines bigint, total bigint, day string, bucket int").parquet(out).select(
        F.col("day").cast("date").alias("day"),
        F.col("bucket").cast("int").alias("bucket"),
        F.col("keys").cast("bigint").alias("keys"),
        F.col("lines").cast("bigint").alias("lines"),
        "total",
    )


def distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    """The distinct keys of the amount lines (malformed lines fail)."""
    return _parsed_amounts(spark, base).select("key").distinct()


def route_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Distinct keys with their bucket; partition ``n`` holds bucket ``n``."""
    routed = routing.route_by_key(distinct_keys(spark, base))
    return routing.place_by_bucket(routed, routing.FIXED_BUCKETS).select("bucket", "key")


def sort_within_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Routed keys ranked by key bytes within their bucket: ``(bucket, key, pos)``.

    The ranking runs over many tasks (the default bucket holds most keys);
    each bucket is written to its own folder in ``pos`` order and the rows
    are read back.
    """
    routed = routing.route_by_key(distinct_keys(spark, base))
    ranked = ranking.rank_within_groups(routed, "bucket", "key")
    out = fresh_folder(spark, "sorted-buckets")
    (
        ranked.sortWithinPartitions("bucket", "pos")
        .write.mode(OVERWRITE)
        .option("partitionOverwriteMode", "static")
        .partitionBy("bucket")
        .parquet(out)
    )
    return spark.read.schema("key string, pos bigint, bucket int").parquet(out).select(F.col("bucket").cast("int").alias("bucket"), "key", "pos")


def partitioned_key_totals(spark: SparkSession, base: str) -> DataFrame:
    """The four-bucket key totals job, read back from its bucket folders."""
    out = fresh_folder(spark, "partitioned-key-totals")
    jobs.partitioned_key_totals_lines(_amount_lines(spark, base), out)
    return read_bucket_folders(spark, out)


def partitioned_key_totals_flat(spark: SparkSession, base: str) -> DataFrame:
    """The four-bucket key totals job in the flat four-file layout."""
    out = fresh_folder(spark, "partitioned-key-totals-flat")
    jobs.partitioned_key_totals_flat_lines(_amount_lines(spark, base), out)
    return read_bucket_files(spark, out)


def balanced_routes(spark: SparkSession, base: str) -> DataFrame:
    """A route table that gives four buckets similar numbers of lines, written
    for :func:`route_by_table` and read back: ``(key, bucket, lines)``."""
    out = fresh_folder(spark, "balanced-routes")
    counts = keyed.count_by_key(_parsed_amounts(spark, base), name="lines")
    routing.balanced_routes(counts).write.parquet(out)
    return spark.read.schema("key string, bucket int, lines bigint").parquet(out)


def amount_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 95th percentile of each key's amounts by month, answered from
    stored daily summaries: ``(month, key, lines, median, p95)``."""
    out = fresh_folder(spark, "daily-summaries")
    amount_checks.write_daily_summaries(_parsed_amounts(spark, base, keep=("file_time",)), out)
    month = F.trunc("day", "month").alias("month")
    return amount_checks.percentiles_from_summaries(spark, out, month, {"median": 0.5, "p95": 0.95})


def suspicious_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Amount lines a thousand times larger than is usual for their key:
    ``(path, offset, key, amount, usual_size)``."""
    once = _amount_lines(spark, base).groupBy("path", "offset").agg(F.any_value("line").alias("line"))
    return amount_checks.suspicious_amounts(keyed.parse_key_value(once, keep=("path", "offset")))


def mistyped_route_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys within two edits of a key of the route table that it does not list:
    ``(key, route_key, distance, lines, total)``."""
    totals = keyed.key_count_and_total(_parsed_amounts(spark, base), count_name="lines")
    return amount_checks.mistyped_keys(totals, read_table(spark, base, "key_routes"))


def route_by_table(spark: SparkSession, base: str) -> DataFrame:
    """Key totals routed by the ``key_routes`` table, written one folder per bucket."""
    out = fresh_folder(spark, "route-by-table")
    jobs.key_totals_by_route_table(_amount_lines(spark, base), read_table(spark, base, "key_routes"), out)
    return read_bucket_folders(spark, out)


def bucket_summary(spark: SparkSession, base: str) -> DataFrame:
    """Keys, lines and amount total per routed bucket, empty buckets as zeros."""
    per_key = keyed.key_count_and_total(_parsed_amounts(spark, base))
    routed = routing.route_by_key(per_key)
    per_bucket = routed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("cnt").alias("lines"),
        keyed.exact_sum("total").alias("__exact"),
    )
    all_buckets = spark.range(routing.FIXED_BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    return all_buckets.join(per_bucket, "bucket", "left").select(
        "bucket",
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(keyed.checked_long("__exact"), F.lit(0)).cast("bigint").alias("total"),
    )


# -------------------------------------------------------------- deliveries


def validate_amount_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered line that does not parse, with its reason."""
    return deliveries.quarantined(deliveries.classify_deliveries(_inbox(spark, base)))


def malformed_lines_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Bad lines per delivery, path and reason: ``(delivery_id, path, reason, bad_lines)``."""
    return deliveries.malformed_by_file(deliveries.classify_deliveries(_inbox(spark, base)))


def key_totals_with_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Totals over every delivered valid line; bad lines go to a quarantine
    table beside the totals."""
    classified = deliveries.classify_deliveries(_inbox(spark, base))
    out = fresh_folder(spark, "totals-with-quarantine")
    deliveries.quarantined(classified).write.mode(OVERWRITE).parquet(f"{out}/quarantine")
    totals = keyed.key_count_and_total(
        classified.where(F.col("reason").isNull()), count_name="lines"
    )
    totals.write.mode(OVERWRITE).parquet(f"{out}/totals")
    return spark.read.parquet(f"{out}/totals")


def upsert_delivery_key_totals(spark: SparkSession, base: str) -> DataFrame:
    """Key totals where each file counts only in its latest delivery.

    The inbox is merged into a stored per-file totals table (replacing a
    path's earlier delivery), malformed lines are quarantined, and the key
    totals are computed from the stored table.
    """
    out = fresh_folder(spark, "delivery-upsert")
    jobs.merge_deliveries(_inbox(spark, base), f"{out}/file_totals", f"{out}/quarantine")
    return deliveries.totals_from_file_totals(read_current(spark, f"{out}/file_totals"))


def redelivered_files(spark: SparkSession, base: str) -> DataFrame:
    """Paths delivered more than once, with arrival range and latest delivery id."""
    return deliveries.redelivered_files(_inbox(spark, base))


def key_totals_history(spark: SparkSession, base: str) -> DataFrame:
    """Each key's lines and total on every day they changed, as deliveries
    arrived; the history is written and read back."""
    out = fresh_folder(spark, "key-totals-history")
    deliveries.key_totals_history(_inbox(spark, base)).write.parquet(out)
    return spark.read.schema("day date, key string, lines bigint, total bigint").parquet(out)


def load_whole_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries loaded whole or refused, as the load log tells."""
    return jobs.load_whole_deliveries(_inbox(spark, base), fresh_folder(spark, "whole-deliveries"))


def merge_key_totals(spark: SparkSession, base: str) -> DataFrame:
    """A table of the loaded amount files' totals, replaced by one that has those
    of the latest inbox deliveries too."""
    loaded = keyed.sum_by_key(_parsed_amounts(spark, base))
    latest, _ = deliveries.latest_file_totals(_inbox(spark, base))
    delivered = deliveries.totals_from_file_totals(latest).select("key", "total")
    table = fresh_folder(spark, "merged-key-totals")
    jobs.merge_into_counts(loaded, table, "key", "total")
    jobs.merge_into_counts(delivered, table, "key", "total")
    return read_current(spark, table)


# ---------------------------------------------------------------- listings


def file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Data files of the listing with size and replication: ``(path, length, replication)``."""
    return listing.file_inventory(_listing(spark, base))


def directory_usage(spark: SparkSession, base: str) -> DataFrame:
    """Files, bytes, replicated bytes and small files directly in each directory."""
    return listing.directory_usage(_listing(spark, base))


def replication_summary(spark: SparkSession, base: str) -> DataFrame:
    """Files, bytes and replicated bytes per replication factor."""
    return listing.replication_summary(_listing(spark, base))


def owner_usage(spark: SparkSession, base: str) -> DataFrame:
    """Files, directories, bytes and replicated bytes per owner."""
    return listing.owner_usage(_listing(spark, base))


def largest_files(spark: SparkSession, base: str) -> DataFrame:
    """The 100 largest data files, ties by path bytes: ``(rank, path, length)``."""
    return listing.largest_files(_listing(spark, base), TOP_K)


# ----------------------------------------------------------------- quality


def late_amount_files(spark: SparkSession, base: str) -> DataFrame:
    """Amount files modified days after their folder's business date."""
    return quality.late_files(_amount_lines(spark, base))


def late_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Inbox deliveries that landed days after their folder's business date."""
    return quality.late_deliveries(_inbox(spark, base))


def repeated_text_rows(spark: SparkSession, base: str) -> DataFrame:
    """Text files whose lines were read more than once."""
    return quality.repeated_rows_by_file(_text_lines(spark, base))
