"""Incremental, restartable counting jobs on Structured Streaming.

Every job reads a stream, keeps its progress (source offsets and operator
state) in a checkpoint folder, and writes each micro-batch into a
batch-keyed output table (:mod:`tallyframe.streaming.tables`). Stopping a
job and starting it again with the same checkpoint continues where it
stopped: no input row is lost or counted twice.

* word and key totals: a streaming aggregation whose state store holds the
  running count or total per word or key; each batch writes the rows that
  changed (update mode), and the table is the latest value per key;
* deliveries: repeated rows are dropped with streaming deduplication, each
  batch writes its per-file totals and quarantined lines, and the key totals
  keep only the latest delivery of every path;
* files: each batch decodes its new files and writes partial word counts,
  merged on read;
* hourly totals: event-time windows with a watermark; a window is written
  once, when the watermark passes its end, and rows that arrive after that
  are dropped.

The ``(spark, folder)`` functions at the end run a job over a table of the
folder read as a stream until all of it is consumed and return the result
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators import counting, deliveries, keyed, routing
from tallyframe.session import file_system, fresh_folder, table_path
from tallyframe.sources.files import file_lines
from tallyframe.streaming.tables import compact_log, latest_per_key, read_log, write_batch


def start_batches(df: DataFrame, checkpoint: str, handler, mode: str, available_now: bool, interval: str | None) -> StreamingQuery:
    """Start a query that hands each micro-batch and its number to ``handler``."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


# ------------------------------------------------------------- word counts


def start_word_count(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    line: str = "line",
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Running non-blank word counts of a stream of lines."""
    counts = counting.count_words(lines, line)
    return start_batches(counts, checkpoint, lambda df, bid: write_batch(df, bid, table), "update", available_now, interval)


WORD_COUNT_SCHEMA = "word string, cnt bigint"


def read_word_count(spark: SparkSession, table: str) -> DataFrame:
    """Current ``(word, cnt)`` of a running word count table."""
    return latest_per_key(read_log(spark, table, WORD_COUNT_SCHEMA), ["word"], ["cnt"])


def compact_word_count(spark: SparkSession, table: str) -> str | None:
    """Snapshot a running word count table so reads skip its old batches."""
    return compact_log(spark, table, WORD_COUNT_SCHEMA, lambda log: latest_per_key(log, ["word"], ["cnt"]))


# -------------------------------------------------------------- key totals


def start_key_totals(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    line: str = "line",
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Running routed totals per key of a stream of ``key amount`` lines.

    A malformed line or a total beyond 64 bits stops the stream with an
    error; the checkpoint keeps everything before the failing batch.
    """
    parsed = keyed.parse_key_value(lines, line)
    state = parsed.groupBy("key").agg(keyed.exact_sum("value").alias("__exact"))
    totals = state.select(
        routing.bucket_of("key").alias("bucket"), "key", keyed.checked_long("__exact").alias("total")
    )
    return start_batches(totals, checkpoint, lambda df, bid: write_batch(df, bid, table), "update", available_now, interval)


def read_key_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current ``(bucket, key, total)`` of a running key totals table."""
    log = read_log(spark, table, "bucket int, key string, total bigint")
    return latest_per_key(log, ["key"], ["bucket", "total"]).select("bucket", "key", "total")


# -------------------------------------------------------------- deliveries


def start_inbox_totals(
    inbox: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Key totals of delivered amount files, latest delivery per path.

    Repeated rows are dropped by a streaming deduplication on
    ``(delivery_id, offset)``. Each batch appends its quarantined lines to
    ``<root>/quarantine`` and its totals per file and key to
    ``<root>/file_totals``. What is already stored is not touched: readers add
    up the parts of a delivery and pick the latest delivery of every path.
    """
    unique = inbox.dropDuplicates(["delivery_id", "offset"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        classified = deliveries.classify_deliveries(batch)
        write_batch(deliveries.quarantined(classified), batch_id, f"{root}/quarantine")
        totals = deliveries.file_key_totals(classified.where(F.col("reason").isNull()))
        write_batch(totals.unionByName(deliveries.delivery_marks(batch)), batch_id, f"{root}/file_totals")
        batch.unpersist()

    return start_batches(unique, checkpoint, handle, "append", available_now, interval)


FILE_TOTALS_SCHEMA = "path string, delivery_id bigint, arrived timestamp, key string, lines bigint, total decimal(38,0)"
QUARANTINE_SCHEMA = "delivery_id bigint, path string, offset bigint, line string, reason string"


def read_inbox_totals(spark: SparkSession, root: str) -> DataFrame:
    """``(key, lines, total)`` over the latest delivery of every path."""
    parts = read_log(spark, f"{root}/file_totals", FILE_TOTALS_SCHEMA)
    return deliveries.totals_from_file_totals(deliveries.resolve_file_totals(parts))


def compact_inbox_totals(spark: SparkSession, root: str) -> str | None:
    """Snapshot the current per-file totals so reads skip earlier deliveries."""
    return compact_log(spark, f"{root}/file_totals", FILE_TOTALS_SCHEMA, deliveries.resolve_file_totals)


def read_inbox_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every quarantined delivery line written so far."""
    return read_log(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


# ------------------------------------------------------------------- files


def start_file_word_count(
    files: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Word counts over files as they arrive, each file read once.

    ``files`` is a stream with ``path`` and ``content``, such as
    :func:`tallyframe.sources.files.stream_whole_files`; the file
    source remembers which files it has read in the checkpoint.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(counting.count_words(file_lines(batch)), batch_id, table)

    return start_batches(files.select("path", "content"), checkpoint, handle, "append", available_now, interval)


def read_file_word_count(spark: SparkSession, table: str) -> DataFrame:
    """Current ``(word, cnt)``: the partial counts of all batches merged."""
    return counting.merge_counts(read_log(spark, table, WORD_COUNT_SCHEMA))


def compact_file_word_count(spark: SparkSession, table: str) -> str | None:
    """Snapshot the merged partial counts so reads skip old batches."""
    return compact_log(spark, table, WORD_COUNT_SCHEMA, counting.merge_counts)


# ------------------------------------------------------------ hourly totals


def start_hourly_key_totals(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    event_time: str = "file_time",
    lateness: str = "1 hour",
    line: str = "line",
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Hourly per-key totals; an hour closes ``lateness`` after the latest
    event time seen, and rows of closed hours are dropped."""
    parsed = keyed.parse_key_value(lines.withWatermark(event_time, lateness), line, keep=(event_time,))
    hourly = parsed.groupBy(F.window(event_time, "1 hour").alias("w"), "key").agg(
        F.count(F.lit(1)).alias("lines"), keyed.exact_sum("value").alias("__exact")
    )
    out = hourly.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "key",
        "lines",
        keyed.checked_long("__exact").alias("total"),
    )
    return start_batches(out, checkpoint, lambda df, bid: write_batch(df, bid, table), "append", available_now, interval)


def read_hourly_key_totals(spark: SparkSession, table: str) -> DataFrame:
    """Closed hours written so far: ``(window_start, window_end, key, lines, total)``."""
    schema = "window_start timestamp, window_end timestamp, key string, lines bigint, total bigint"
    return read_log(spark, table, schema).drop("batch_id")


# ------------------------------------------------- runs over table folders


def _stream_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of the folder as a file stream, each of its files read once.

    A table may be a folder of part files or a single file; file streams
    watch folders, so for a single file that is the folder around it.
    """
    path = table_path(base, name)
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    fs, hadoop_path = file_system(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return stream.parquet(path)
    return stream.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(base)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Running word count over ``text_lines`` read as a stream, to the end."""
    root = fresh_folder(spark, "streaming-word-count")
    _run(start_word_count(_stream_table(spark, base, "text_lines"), f"{root}/table", f"{root}/checkpoint", available_now=True))
    return read_word_count(spark, f"{root}/table")


def streaming_key_totals(spark: SparkSession, base: str) -> DataFrame:
    """Routed key totals over ``amount_lines`` read as a stream, to the end."""
    root = fresh_folder(spark, "streaming-key-totals")
    _run(start_key_totals(_stream_table(spark, base, "amount_lines"), f"{root}/table", f"{root}/checkpoint", available_now=True))
    return read_key_totals(spark, f"{root}/table")


def streaming_inbox_key_totals(spark: SparkSession, base: str) -> DataFrame:
    """Latest-delivery key totals over ``amount_inbox`` read as a stream."""
    root = fresh_folder(spark, "streaming-inbox")
    _run(start_inbox_totals(_stream_table(spark, base, "amount_inbox"), f"{root}/tables", f"{root}/checkpoint", available_now=True))
    return read_inbox_totals(spark, f"{root}/tables")


def streaming_file_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word counts over ``raw_files`` read as a stream of arriving files."""
    root = fresh_folder(spark, "streaming-files")
    files = _stream_table(spark, base, "raw_files")
    _run(start_file_word_count(files, f"{root}/table", f"{root}/checkpoint", available_now=True))
    return read_file_word_count(spark, f"{root}/table")


def windowed_key_totals_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Hourly key totals over ``amount_lines`` read as a stream, by file time."""
    root = fresh_folder(spark, "hourly-key-totals")
    _run(start_hourly_key_totals(_stream_table(spark, base, "amount_lines"), f"{root}/table", f"{root}/checkpoint", available_now=True))
    return read_hourly_key_totals(spark, f"{root}/table")
