"""Append-only batch logs written from ``foreachBatch`` and resolved at read time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.workspace import read_if_present


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch's changed rows, tagged with its batch id."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def _keys_match(left: DataFrame, right: DataFrame, keys):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_k_{k}"]) for k in keys])


def latest_per_key(log: DataFrame, keys) -> DataFrame:
    """Rows of the latest batch for each key (NULL keys match); replays repeat identical rows."""
    keys = list(keys)
    newest = log.groupBy(*keys).agg(F.max("batch_id").alias("_last"))
    newest = newest.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_last")
    picked = log.join(newest, _keys_match(log, newest, keys)).filter(F.col("batch_id") == F.col("_last"))
    picked = picked.select(*log.columns)
    return picked.dropDuplicates(keys + ["batch_id"]).drop("batch_id")


def latest_group_rows(log: DataFrame, group: str) -> DataFrame:
    """All rows of the latest batch that wrote ``group`` (whole-group replacement)."""
    newest = log.groupBy(group).agg(F.max("batch_id").alias("_last"))
    picked = log.join(newest, group).filter(F.col("batch_id") == F.col("_last")).drop("_last")
    return picked.dropDuplicates().drop("batch_id")


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """The log at ``path``, or an empty frame before the first batch has written."""
    return read_if_present(spark, path, schema)
