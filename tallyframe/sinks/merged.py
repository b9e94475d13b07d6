"""Many small text files of a folder rewritten as a few large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.files import parent_directory, text_lines_of
from tallyframe.sources.files import file_lines


def merge_text_by_folder(files: DataFrame, path: str, max_lines: int = 500_000) -> None:
    """Write the lines of all readable files to ``<path>/folder=.../part-*``.

    ``folder`` is the MD5 of the directory, since a directory can be longer than
    the name of one folder may be; ``<path>/_directories`` tells which is which.

    The files of a directory are joined in ascending order of their paths and
    every line keeps its place, so its part files read in name order hold the
    whole text. All lines are range-partitioned in that order: small directories
    share a task, and a large one is split over several. Adaptive execution
    sets the number of tasks by the volume of text, and ``max_lines`` bounds a
    file. ``path`` must be new; the source files are only read.
    """
    directory = F.coalesce(parent_directory("path"), F.lit("/"))
    order = ["folder", "path", "line_no"]
    (
        file_lines(files)
        .withColumn("directory", directory)
        .withColumn("folder", F.md5("directory"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("folder", "line")
        .write.option("maxRecordsPerFile", max_lines)
        .partitionBy("folder")
        .text(path)
    )
    names = files.select(directory.alias("directory")).distinct()
    names.select(F.md5("directory").alias("folder"), "directory").write.parquet(f"{path}/_directories")


def read_merged_text(spark: SparkSession, path: str) -> DataFrame:
    """``(directory, line_no, line)`` of merged text; lines count from 1 through
    the whole directory."""
    stored = spark.read.format("binaryFile").load(path)
    if "folder" not in stored.columns:  # nothing was merged
        stored = stored.withColumn("folder", F.lit(None).cast("string"))
    # part-<task>-<id>.c<file of the task>.txt
    # The random id may hold a "-c1" too, so the last one in the name counts.
    number = [F.regexp_extract("path", p, 1).cast("int") for p in (r"/part-([0-9]+)-[^/]*\z", r"/[^/]*[.-]c([0-9]+)[^/]*\z")]
    # Written from checked text, so a byte-order mark here is part of a line.
    lines = stored.select(
        "folder", F.struct(*number).alias("part"),
        F.posexplode(text_lines_of(F.col("content").cast("string"))).alias("pos", "line"),
    )
    sizes = lines.groupBy("folder", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("folder").orderBy("part")
    starts = sizes.select("folder", "part", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    names = spark.read.schema("folder string, directory string").parquet(f"{path}/_directories")
    return lines.join(starts, ["folder", "part"]).join(names, "folder").select(
        "directory", (F.col("before") + F.col("pos") + 1).alias("line_no"), "line"
    )
