"""Substring deduplication: long word sequences that an earlier document already has."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from carelens.llm.frames import join_keys
from carelens.llm.shared_keys import among, hit_lists, shared_keys
from carelens.llm.text_arrays import BYTE_CODES, NOT_SPACE, SpanHashes, by_text_group, covered, spread, window_starts, word_spans
from carelens.workspace import cut_lineage

#: Words of an anchor.
ANCHOR = 5


class Words:
    """The words of a group of texts and the hashes of their windows."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.starts, self.ends, self.first = word_spans(data, offsets, NOT_SPACE)
        self.spans = SpanHashes(SpanHashes(BYTE_CODES[data]).of(self.starts, self.ends))
        self.windows, counts = window_starts(self.first, length)
        self.rows = np.repeat(np.arange(len(counts)), counts)
        self.length = length

    def keys(self) -> np.ndarray:
        return self.spans.of(self.windows, self.windows + self.length)

    def anchors(self) -> np.ndarray:
        """Each window's anchor, its group of ``ANCHOR`` words with the smallest hash."""
        size = min(ANCHOR, self.length)
        at = np.arange(max(len(self.spans.sums) - size, 0))
        best, reach = self.spans.of(at, at + size), 1
        wanted = self.length - size + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            best[: len(best) - step] = np.minimum(best[: len(best) - step], best[step:])
            reach += step
        return best[self.windows]


def repeated_passages(docs: DataFrame, length: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, text, repeats``: per document the maximal runs of words that repeat an earlier document.

    A word is part of a repeat when ``length`` consecutive words around it also
    stand in a document with a smaller key.  ``repeats`` lists runs as word
    index and length.  Words are separated by ASCII white space and compared
    as they are.

    Seeds come first: documents are joined on winnowed anchors, of which each
    window has one wherever it stands.  Anchors that two documents share are
    extended both ways to every window of ``length`` words around them, and
    windows that an earlier document shares are merged to maximal repeats.

    Null texts have no words; keys are unique 64-bit integers.
    """
    texts = docs.select(F.col(key).cast("long").alias("row"), F.col(text).alias("text"))

    def seeds(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = Words(data, offsets, length)
        anchors = words.anchors()
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (words.rows[1:] != words.rows[:-1])
        return anchors[new], rows.column("row").to_numpy()[words.rows[new]]

    def extended(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = Words(data, offsets, length)
        seeded = among(words.anchors(), words.rows, *hit_lists(rows.column("hits")))
        return words.keys()[seeded], rows.column("row").to_numpy()[words.rows[seeded]]

    def merged(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        words = Words(data, offsets, length)
        found = words.windows[among(words.keys(), words.rows, *hit_lists(rows.column("hits")))]
        begin, size, counts = runs(covered(len(words.starts), found, found + length), words.first)
        span = pa.StructArray.from_arrays([pa.array(begin, pa.int32()), pa.array(size, pa.int32())], ["start", "length"])
        repeats = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), span)
        return pa.RecordBatch.from_arrays([rows.column("row"), rows.column("text"), repeats], ["row", "text", "repeats"])

    seeded = texts.join(shared_keys(texts, seeds), "row")
    hits = cut_lineage(shared_keys(seeded, extended, later=True))
    affected = cut_lineage(hits.select("row"))
    others = join_keys(texts, affected, "row", "left_anti").withColumn("hits", F.lit(None).cast("binary"))
    found = join_keys(texts, affected, "row").join(hits, "row").unionByName(others)
    return found.mapInArrow(by_text_group(merged), "row long, text string, repeats array<struct<start:int,length:int>>").withColumnsRenamed({"row": key, "text": text})


def runs(flags: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true flags inside each text: start from the text's own first item, length; and runs per text."""
    edge = np.zeros(len(flags) + 1, bool)
    edge[first] = True
    before, after = np.append(False, flags[:-1]), np.append(flags[1:], False)
    begin = np.flatnonzero(flags & (~before[: len(flags)] | edge[:-1]))
    end = np.flatnonzero(flags & (~after[: len(flags)] | edge[1:])) + 1
    owner = np.searchsorted(first, begin, side="right") - 1
    return begin - first[owner], end - begin, np.bincount(owner, minlength=len(first) - 1)


def without_repeats(passages: DataFrame, key: str = "doc_id", text: str = "text", with_text: bool = True) -> DataFrame:
    """``key, n_words, n_removed, kept_sha256, kept``: the texts of :func:`repeated_passages` without the repeats.

    ``kept`` joins the remaining words by one space; it is null without ``with_text``.
    """

    def work(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        starts, ends, first = word_spans(data, offsets, NOT_SPACE)
        repeats = rows.column("repeats")
        spans, owner = repeats.flatten(), np.repeat(np.arange(len(repeats)), repeats.value_lengths().to_numpy(zero_copy_only=False))
        begin = first[owner] + spans.field("start").to_numpy()
        stay = ~covered(len(starts), begin, begin + spans.field("length").to_numpy())
        total = np.append(0, np.cumsum(stay))[first]
        sizes = (ends - starts)[stay] + 1
        # each word with the byte after it, which then becomes the space between two words
        at = spread(starts[stay], sizes)
        out = np.append(data, np.uint8(32))[at]
        stop = np.append(0, np.cumsum(sizes))
        out[stop[1:] - 1] = 32
        kept = [bytes(out[stop[a] : max(stop[b] - 1, stop[a])]) for a, b in zip(total, total[1:])]
        counts = np.diff(first)
        columns = [rows.column("row"), pa.array(counts), pa.array(counts - np.diff(total)), pa.array([hashlib.sha256(x).hexdigest() for x in kept])]
        texts = pa.array(kept, pa.binary()).cast(pa.string()) if with_text else pa.nulls(len(kept), pa.string())
        return pa.RecordBatch.from_arrays([*columns, texts], ["row", "n_words", "n_removed", "kept_sha256", "kept"])

    rows = passages.select(F.col(key).alias("row"), F.col(text).alias("text"), "repeats")
    return rows.mapInArrow(by_text_group(work), "row long, n_words long, n_removed long, kept_sha256 string, kept string").withColumnRenamed("row", key)


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 13 or more words that earlier documents have."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return without_repeats(repeated_passages(docs), with_text=False).drop("kept")
