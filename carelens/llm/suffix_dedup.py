"""Suffix deduplication: removal of every byte in a long string that occurs more than once."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from carelens.llm.frames import join_keys
from carelens.llm.shared_keys import among, hit_lists, shared_keys
from carelens.llm.substring_dedup import runs
from carelens.llm.text_arrays import BYTE_CODES, SpanHashes, by_text_group, covered, spread, window_starts
from carelens.workspace import cut_lineage

#: A perfect difference cover: every distance modulo PERIOD is a difference of two of its members.
PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
RESULT = "row long, n_bytes long, spans array<struct<start:int,length:int>>, kept binary, kept_sha256 string"


class Suffixes:
    """Suffixes of a group of texts, compared by their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.offsets, self.length, self.size = offsets, length, len(data)
        self.spans = SpanHashes(BYTE_CODES[data])

    def cover_sample(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, text and rank of the suffixes at cover positions.

        A rank stands for the part that two suffixes equal over ``length``
        bytes still share from their common cover position on.
        """
        rest = self.length - PERIOD + 1
        counts = np.maximum(np.diff(self.offsets) - rest + 1, 0)
        inside = np.zeros(PERIOD, bool)
        inside[list(COVER)] = True
        at = spread(np.zeros(len(counts), np.int64), counts)
        rows = np.repeat(np.arange(len(counts)), counts)
        chosen = np.flatnonzero(inside[at % PERIOD])
        rows, at = rows[chosen], at[chosen] + self.offsets[rows[chosen]]
        return at, rows, self.spans.of(at, at + rest)

    def tied(self, ranks: np.ndarray, rank_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, text and sort key of the suffixes that these repeated ranks leave undecided."""
        at, rows, own = self.cover_sample()
        at = at[among(own, rows, ranks, rank_rows)]
        first = self.offsets[np.searchsorted(self.offsets, at, side="right") - 1]
        near = covered(self.size, np.maximum(at - PERIOD + 1, first), at + 1)
        starts, counts = window_starts(self.offsets, self.length)
        rows = np.repeat(np.arange(len(counts)), counts)
        open_ = near[starts]
        starts, rows = starts[open_], rows[open_]
        return starts, rows, self.spans.of(starts, starts + self.length)


def without_repeated_strings(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text", with_text: bool = True) -> DataFrame:
    """``key, n_bytes, spans, kept, kept_sha256`` of every document.

    Removes each byte covered by a string of ``length`` bytes that also starts
    anywhere else, in the same document or another one; matches don't cross
    documents.  ``spans`` are the removed runs (start, length in bytes) and
    ``kept`` the other bytes, which may split a character; it is null without
    ``with_text``.

    Suffixes are sorted in buckets that each fit one task.  The suffixes at
    the positions of a difference cover are ranked first.  Two suffixes equal
    over ``length`` bytes have a common cover position with equal ranks, so
    only suffixes near a rank that occurs twice go to the buckets at all.
    Of documents with the same text one takes part, and all are removed.

    Null texts count as empty; ``length`` must be at least ``PERIOD``; keys
    are unique 64-bit integers.
    """
    texts = docs.select(F.col(key).cast("long").alias("row"), F.col(text).alias("text"))
    long = texts.filter(F.octet_length("text") >= length)
    digests = cut_lineage(long.select("row", F.unhex(F.md5("text")).alias("digest")))
    first = digests.groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = cut_lineage(digests.join(first, "digest").select("row", (F.col("row") != F.col("first")).alias("later")))
    single = join_keys(long, cut_lineage(copies.filter("later").select("row")), "row", "left_anti")

    def ranks(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, owner, keys = Suffixes(data, offsets, length).cover_sample()
        return keys, rows.column("row").to_numpy()[owner]

    def ties(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, owner, keys = Suffixes(data, offsets, length).tied(*hit_lists(rows.column("ranks")))
        return keys, rows.column("row").to_numpy()[owner]

    repeated = cut_lineage(shared_keys(single, ranks, within=True).withColumnRenamed("hits", "ranks"))
    affected = cut_lineage(repeated.select("row"))
    undecided = join_keys(single, affected, "row").join(repeated, "row")
    unique = shared_keys(undecided, ties, within=True, alone=True).withColumnRenamed("hits", "unique")

    def cut(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        gone = np.zeros(len(data), bool)
        if "ranks" in rows.schema.names:
            starts, owner, keys = Suffixes(data, offsets, length).tied(*hit_lists(rows.column("ranks")))
            starts = starts[~among(keys, owner, *hit_lists(rows.column("unique")))]
            gone = covered(len(data), starts, starts + length)
        gone |= np.repeat(rows.column("copied").to_numpy(zero_copy_only=False), np.diff(offsets))
        begin, size, counts = runs(gone, offsets)
        span = pa.StructArray.from_arrays([pa.array(begin, pa.int32()), pa.array(size, pa.int32())], ["start", "length"])
        spans = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), span)
        stay, stop = data[~gone], np.append(0, np.cumsum(~gone))[offsets]
        kept = [stay[a:b].tobytes() for a, b in zip(stop, stop[1:])]
        columns = [rows.column("row"), pa.array(np.diff(offsets)), spans, pa.array(kept, pa.binary()) if with_text else pa.nulls(len(kept), pa.binary())]
        return pa.RecordBatch.from_arrays([*columns, pa.array([hashlib.sha256(x).hexdigest() for x in kept])], ["row", "n_bytes", "spans", "kept", "kept_sha256"])

    copied = lambda table: join_keys(table, copies, "row", "left").withColumn("copied", F.col("later").isNotNull()).drop("later")
    others = copied(join_keys(texts, affected, "row", "left_anti"))
    parts = others, copied(undecided.join(unique, "row", "left"))
    done = [part.mapInArrow(by_text_group(cut), RESULT) for part in parts]
    return done[0].unionByName(done[1]).withColumnRenamed("row", key)


def deduplicated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    found = without_repeated_strings(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_text=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
