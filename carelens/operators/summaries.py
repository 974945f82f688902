"""Counts, shares, means, sums and top-k over report tables.

Group keys are filtered to non-NULL first: the reports count only rows that
have a value.  Totals for shares are a window over the aggregated counts
(one row per category), so the input is scanned once; only those few
aggregated rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str, by=()) -> DataFrame:
    """Rows per non-NULL value of ``column`` as (column, n), within each group ``by``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def with_share(counts: DataFrame, count_col: str = "n", pct_col: str = "pct", by=()) -> DataFrame:
    """Add ``pct = 100 * n / sum(n)``, the sum being over each group ``by``."""
    return counts.select(
        *[F.col(c) for c in counts.columns],
        (F.lit(100.0) * F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*by))).alias(pct_col),
    )


def value_shares(df: DataFrame, column: str, by=()) -> DataFrame:
    """(column, n, pct) for each non-NULL value; empty input gives no rows."""
    return with_share(value_counts(df, column, by), by=by)


def fold_small_shares(counts: DataFrame, column: str, min_pct: int = 5, other_label: str = "Others", by=()) -> DataFrame:
    """Keep values with ``100 * n >= min_pct * total``; sum the rest into one row.

    The folded row carries ``is_other = true`` so that a real value with the
    same name stays separate.  It appears only when something was folded.
    """
    tagged = counts.withColumn("_total", F.sum("n").over(Window.partitionBy(*by))).withColumn(
        "_keep", F.lit(100) * F.col("n") >= F.lit(min_pct) * F.col("_total")
    )
    kept = tagged.filter("_keep").select(*by, column, F.lit(False).alias("is_other"), "n", "_total")
    folded = (
        tagged.filter(~F.col("_keep"))
        .groupBy(*by)
        .agg(F.sum("n").alias("n"), F.first("_total").alias("_total"))
        .filter(F.col("n").isNotNull())
        .select(*by, F.lit(other_label).alias(column), F.lit(True).alias("is_other"), "n", "_total")
    )
    out = kept.unionByName(folded)
    return out.select(*by, column, "is_other", "n", (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct"))


def top_k(df: DataFrame, k: int, *order, by=()) -> DataFrame:
    """The first ``k`` rows by ``order``, of each group ``by``; both forms keep only ``k`` rows while sorting."""
    if not by:
        return df.orderBy(*order).limit(k)
    return df.withColumn("_rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("_rank") <= k).drop("_rank")


def top_counts(df: DataFrame, column: str, k: int, by=()) -> DataFrame:
    """The ``k`` most frequent non-NULL values; ties go to the smaller value."""
    return top_k(value_counts(df, column, by), k, F.desc("n"), F.asc(column), by=by)
