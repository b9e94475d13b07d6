"""Split large groups into blocks so that every pair of rows still meets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_blocks(df: DataFrame, group: list[str], member: str, size: int, settled: str | None = None) -> DataFrame:
    """Copy the rows of each group into pairs of blocks, ``(block_a, block_b)``.

    A group of up to ``size`` rows stays whole, in the pair (0, 0). A larger
    one is dealt by the hash of ``member`` into blocks of about ``size`` rows,
    and each pair of blocks becomes a group of its own, so no task holds more
    than about two blocks. ``own_block`` tells the block a row belongs to: rows
    of different blocks meet once, in their pair; rows of one block meet in
    (block, block).

    Rows for which the column ``settled`` is true need not meet each other, only
    the rest of their group. They get blocks of their own, which are not paired
    with each other; a group of settled rows alone is left out.
    """
    done = F.col(settled) if settled else F.lit(False)
    rest, all_rows = F.count_if(~done), F.count("*")
    blocks = df.groupBy(*group).agg(
        F.when((all_rows <= size) & (rest > 0), 1).otherwise(F.ceil(rest / F.lit(size))).alias("n_blocks"),
        F.when(all_rows <= size, 0).otherwise(F.ceil((all_rows - rest) / F.lit(size))).alias("n_settled"),
    ).where("n_blocks > 0")
    apart = done & (F.col("n_settled") > 0)
    place = F.xxhash64(F.lit(7), member)
    own = F.when(apart, F.col("n_blocks") + F.pmod(place, F.greatest("n_settled", F.lit(1)))).otherwise(F.pmod(place, F.col("n_blocks")))
    others = F.col("n_blocks") + F.when(apart, 0).otherwise(F.col("n_settled"))
    return (
        df.join(blocks, group)
        .withColumn("own_block", own.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), others.cast("int") - 1)))
        .withColumn("block_a", F.least("own_block", "other"))
        .withColumn("block_b", F.greatest("own_block", "other"))
        .drop("other", "n_blocks", "n_settled")
    )
