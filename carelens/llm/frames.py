"""DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from carelens.workspace import cut_lineage

BROADCAST_ROWS = 500_000


def join_keys(table: DataFrame, keys: DataFrame, on: str, how: str = "left_semi") -> DataFrame:
    """Join ``table`` to ``keys``, a narrow and already materialised table.

    ``keys`` is broadcast only when it counts at most ``BROADCAST_ROWS`` rows;
    else both sides are shuffled.
    """
    few = keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return table.join(F.broadcast(keys) if few else keys, on, how)


def ascii_lower(text: str | Column) -> Column:
    """Lower-case A to Z only; null counts as empty."""
    return F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def partitions(table: DataFrame) -> int:
    """The session's number of shuffle partitions, which is sized for the input."""
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``: each row's position, from 0, in the order of these columns (nulls first).

    Rows are sorted in range partitions and written once, so that no task
    sorts them all and the positions stay as they are if an executor is lost.
    Only one count per partition is gathered to find where each one starts.
    """
    ranged = rows.repartitionByRange(partitions(rows), *order).sortWithinPartitions(*order)
    placed = cut_lineage(ranged.withColumn("_at", F.monotonically_increasing_id()))
    block = F.shiftright("_at", 33)
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(block.alias("_block")).agg(F.count("*").alias("_n"))
    starts = sizes.select("_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = F.col("_at") - F.shiftleft(block, 33)
    return placed.withColumn("_block", block).join(F.broadcast(starts), "_block").withColumn("place", F.col("_start") + within).drop("_block", "_at", "_start")
