"""Approximate summaries for very large inputs, and sampling.

Quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna summaries,
rank error at most n / accuracy) and distinct counts ``approx_count_distinct``
(HyperLogLog++).  Frequent items use mergeable Misra-Gries summaries: each
partition keeps at most ``k`` counters while it streams through its rows,
and the per-partition summaries are merged with the same rule.  Every
estimate is a lower bound that is at most N / (k + 1) below the true count.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.workspace import cut_lineage


def approx_quartiles(df: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """(group, n, q1, median, q3): n exact; quartiles are data values with rank error <= n / accuracy."""
    rows = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
    agg = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_distinct(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per non-NULL ``group``."""
    return (
        df.filter(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.approx_count_distinct(value, rsd).cast("bigint").alias("distinct_estimate"))
    )


def _reduce_counters(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: keep at most ``k`` counters by subtracting the (k+1)-th largest."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _partition_summary(column: str, k: int):
    def run(batches):
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf[column].value_counts()
            summary = _reduce_counters(summary.add(batch, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({column: summary.index.astype(object), "n": summary.to_numpy(dtype="int64")})

    return run


def frequent_items(df: DataFrame, column: str, k: int = 2000) -> DataFrame:
    """Misra-Gries estimates (column, n) of the most frequent non-NULL values.

    Memory per task is bounded by ``k`` counters.  Per-partition summaries are
    merged by summing counters and subtracting the (k+1)-th largest sum.
    """
    vals = df.select(column).filter(F.col(column).isNotNull())
    parts = vals.mapInPandas(_partition_summary(column, k), schema=f"{column} string, n long")
    # At most k counters per partition: small, and read twice (cut and result).
    merged = cut_lineage(parts.groupBy(column).agg(F.sum("n").alias("n")))
    cut = merged.orderBy(F.desc("n")).limit(k + 1).agg(
        F.when(F.count(F.lit(1)) > k, F.min("n")).otherwise(F.lit(0)).alias("cut")
    ).scalar()
    return merged.select(column, (F.col("n") - cut).alias("n")).filter(F.col("n") > 0)


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Bernoulli sampling)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
