"""Benchmark decontamination: verbatim passages of test items in training documents."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from carelens.llm.text_arrays import LOWER, by_text_group, byte_set, covered, spread, text_bytes, word_hashes

#: Letters, digits and all non-ASCII characters, after lower-casing A to Z.
WORD = byte_set(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
#: Bytes of test text that one pass over the documents takes.
BLOCK_BYTES = 16 << 20
MATCHES = "row long, n_words long, spans array<struct<start:int,length:int>>, items array<string>, longest int, longest_at int, longest_item string"


class TestSuffixes(NamedTuple):
    """Every distinct window of the test items, and where each occurs in them."""

    size: int
    vocabulary: np.ndarray  # hashes of the items' words; a word's id is its index here plus one
    keys: np.ndarray  # the windows as byte strings of word ids
    lengths: np.ndarray  # words in each window
    first: np.ndarray  # index of each window's first occurrence in the next two (one more at the end)
    items: np.ndarray
    places: np.ndarray
    names: list[str | None]


def suffix_keys(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """The next words from each start, ``size`` at most, as byte strings that sort as the word ids do."""
    at = starts[:, None] + np.arange(size)
    words = np.where(np.arange(size) < lengths[:, None], ids[np.minimum(at, len(ids) - 1)] if len(ids) else 0, 0)
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * size}").ravel()


def test_suffixes(names: list[str | None], texts: pa.Array, size: int, short: bool) -> TestSuffixes:
    """Windows of ``size`` words of every item; with ``short``, also each shorter item as a whole."""
    data, offsets = text_bytes(texts)
    words, first = word_hashes(LOWER[data], offsets, WORD)
    vocabulary, ids = np.unique(words, return_inverse=True)
    counts = np.diff(first)
    lengths = np.minimum(counts, size)
    windows = np.where(counts >= size, counts - size + 1, np.where(short, np.minimum(counts, 1), 0))
    starts, items = spread(first[:-1], windows), np.repeat(np.arange(len(counts)), windows)
    keys = suffix_keys(ids.astype(np.uint32) + 1, starts, lengths[items], size)
    order = np.argsort(keys, kind="stable")
    distinct, begin = np.unique(keys[order], return_index=True)
    return TestSuffixes(size, vocabulary, distinct, lengths[items][order][begin], np.append(begin, len(order)), items[order], (starts - first[items])[order], names)


def search(tests: TestSuffixes, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of test windows in a shard of documents: window index and word position of each.

    The shard's suffix array holds the positions from which enough words of
    the tests' vocabulary follow, sorted by those words; each test window is
    found in it by binary search.
    """
    none = np.zeros(0, np.int64)
    if not len(words) or not len(tests.keys):
        return none, none
    at = np.searchsorted(tests.vocabulary, words)
    ids = np.where(tests.vocabulary[np.minimum(at, len(tests.vocabulary) - 1)] == words, at + 1, 0).astype(np.uint32)
    position = np.arange(len(ids))
    stops = np.flatnonzero(ids == 0)
    stop = np.append(stops, len(ids))[np.searchsorted(stops, position)]
    follow = np.minimum(stop, np.repeat(first[1:], np.diff(first))) - position
    starts = np.flatnonzero(follow >= tests.lengths.min())
    suffixes = suffix_keys(ids, starts, follow[starts], tests.size)
    order = np.argsort(suffixes, kind="stable")
    suffixes, starts = suffixes[order], starts[order]
    last = tests.keys.copy().view(np.uint8).reshape(len(tests.keys), -1)
    last[np.arange(last.shape[1]) >= 4 * tests.lengths[:, None]] = 255
    low = np.searchsorted(suffixes, tests.keys, side="left")
    high = np.searchsorted(suffixes, last.reshape(-1).view(tests.keys.dtype), side="right")
    return np.repeat(np.arange(len(low)), high - low), starts[spread(low, high - low)]


def shard_matches(tests: TestSuffixes, rows: pa.Array, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    """Hit words, items and the longest verbatim match of each document of a shard."""
    words, first = word_hashes(LOWER[data], offsets, WORD)
    window, position = search(tests, words, first)
    spans: list[list] = [[] for _ in range(len(rows))]
    items: list[list] = [[] for _ in range(len(rows))]
    longest: list[tuple] = [(0, None, None)] * len(rows)
    if len(window):
        hit = np.concatenate([[False], covered(len(words), position, position + tests.lengths[window]), [False]])
        edge = np.zeros(len(hit), bool)
        edge[first + 1] = True
        begin = np.flatnonzero(hit[1:-1] & (~hit[:-2] | edge[1:-1]))
        end = np.flatnonzero(hit[1:-1] & (~hit[2:] | edge[2:])) + 1
        for doc, start, length in zip(np.searchsorted(first, begin, side="right") - 1, begin, end - begin):
            spans[doc].append({"start": int(start - first[doc]), "length": int(length)})

        places = np.diff(tests.first)[window]
        at = spread(tests.first[window], places)
        position, size = np.repeat(position, places), np.repeat(tests.lengths[window], places)
        item, doc = tests.items[at], np.searchsorted(first, position, side="right") - 1
        for d, i in np.unique(np.stack([doc, item], 1), axis=0):
            if tests.names[i] is not None:
                items[d].append(tests.names[i])
        shift = position - tests.places[at]
        order = np.lexsort((position, shift, item, doc))
        doc, item, shift, position, size = (x[order] for x in (doc, item, shift, position, size))
        new = np.ones(len(doc), bool)
        new[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(position) != 1)
        run = np.flatnonzero(new)
        length = np.diff(np.append(run, len(doc))) - 1 + size[run]
        for r, n in zip(run, length):
            if n > longest[doc[r]][0]:
                longest[doc[r]] = (int(n), int(position[r] - first[doc[r]]), tests.names[item[r]])
    span = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
    return pa.RecordBatch.from_arrays(
        [rows, pa.array(np.diff(first)), pa.array(spans, span), pa.array([sorted(set(x)) for x in items], pa.list_(pa.string()))]
        + [pa.array([x[i] for x in longest], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.string()))],
        ["row", "n_words", "spans", "items", "longest", "longest_at", "longest_item"],
    )


def verbatim_matches(
    docs: DataFrame, tests: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", test_text: str = "text", size: int = 10, short: bool = True
) -> DataFrame:
    """Passages of the test items in each document, one row per document.

    ``spans`` are the maximal runs of words (start, length) covered by any
    ``size`` consecutive words of an item, ``items`` the ids of those items as
    strings, and ``longest``, ``longest_at`` and ``longest_item`` describe the
    longest verbatim match.  With ``short``, an item of fewer words counts as
    one window.

    The tests are a stated query set: they are taken in blocks of at most
    ``BLOCK_BYTES`` (or one longer item), each block against all documents.
    Null texts have no words; an item whose id is null marks words but has no
    name in ``items``; items that share an id count once.
    """
    texts = docs.select(F.col(key).alias("row"), F.col(text).alias("text"))
    items = tests.select(F.col(item).cast("string").alias("name"), F.coalesce(test_text, F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    found = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).toArrow()
        suffixes = test_suffixes(part["name"].to_pylist(), part["text"].combine_chunks(), size, short)
        shared = docs.sparkSession.sparkContext.broadcast(suffixes)
        work = by_text_group(lambda rows, data, offsets, shared=shared: shard_matches(shared.value, rows.column("row"), data, offsets))
        found.append(texts.mapInArrow(work, MATCHES))
    if blocks == 1:
        return found[0].withColumnRenamed("row", key)
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    best = F.max_by(F.struct("longest", "longest_at", "longest_item"), "longest")
    merged = every.groupBy(F.col("row").alias(key)).agg(
        F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), best.alias("_best")
    )
    return merged.select(key, "n_words", "spans", "items", "_best.*")


def covered_words(spans: str) -> Column:
    """Number of words under spans that may overlap."""
    step = lambda done, s: F.struct(
        F.greatest(done["end"], s["start"] + s["length"]).alias("end"),
        (done["words"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(done["end"], s["start"]))).alias("words"),
    )
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), step, lambda done: done["words"].cast("long"))


def without_test_passages(docs: DataFrame, tests: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents, all columns, in which no passage of a test item occurs."""
    affected = verbatim_matches(docs, tests, key, **options).filter(F.size("spans") > 0).select(key)
    return docs.join(affected, key, "left_anti").select(docs.columns)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that are hit by passages of ``benchmark``."""
    found = verbatim_matches(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        covered_words("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "longest",
        "longest_at",
        "longest_item",
    )
