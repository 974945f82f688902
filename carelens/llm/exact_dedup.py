"""Exact deduplication: which documents have the same text, and which one stays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from carelens.llm.frames import ascii_lower, join_keys
from carelens.workspace import cut_lineage


def exact_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    keep: str = "smallest",
    normalise: Callable[[str], Column] = ascii_lower,
    content_hash: Callable[[Column], Column] = lambda text: F.unhex(F.md5(text)),
) -> DataFrame:
    """One row per document: ``key, keep_id, group_size, kept, text_sha256``.

    Documents are grouped by a 128-bit hash of the normalised text; within the
    groups of more than one, the texts themselves are then compared, so that a
    hash collision never joins two texts.  Of each group the document with the
    smallest (or largest) key stays.

    Null texts count as empty, and empty texts are equal to each other.  Keys
    are unique and not null; extra columns are ignored.  An empty table gives
    no rows.  Every aggregate combines its rows before the shuffle, so a text
    with very many copies costs each task one row.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(key).alias("_id"), normalise(text).alias("_text"))
    hashed = cut_lineage(rows.select("_id", content_hash(F.col("_text")).alias("_hash"), F.sha2("_text", 256).alias("_sha")))
    groups = hashed.groupBy("_hash").agg(F.count("*").alias("_n"), best("_id").alias("_keep"))
    repeated = groups.filter("_n > 1").select("_hash")

    members = cut_lineage(hashed.join(repeated, "_hash", "left_semi").select("_id"))
    texts = join_keys(rows, members, "_id").withColumn("_hash", content_hash(F.col("_text")))
    compared = texts.groupBy("_hash", "_text").agg(F.count("*").alias("_n"), best("_id").alias("_keep"))
    collisions = cut_lineage(compared.groupBy("_hash").agg(F.count("*").alias("_texts")).filter("_texts > 1").select("_hash"))

    if collisions.isEmpty():
        found = hashed.join(groups, "_hash")
    else:
        apart = join_keys(compared, collisions, "_hash")
        split = join_keys(texts, collisions, "_hash").join(apart, ["_hash", "_text"]).select("_id", "_n", "_keep")
        found = (
            hashed.join(collisions, "_hash", "left_anti").join(groups, "_hash").select("_id", "_sha", "_n", "_keep")
            .unionByName(hashed.select("_id", "_sha").join(split, "_id"))
        )
    return found.select(
        F.col("_id").alias(key),
        F.col("_keep").alias("keep_id"),
        F.col("_n").alias("group_size"),
        (F.col("_id") == F.col("_keep")).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal ``documents``; the newest document (largest id) of each stays."""
    return exact_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep="largest")
