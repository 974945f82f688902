"""N-gram Jaccard join: documents whose sets of word n-grams overlap, exactly and without all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from carelens.llm.components import components
from carelens.llm.frames import join_keys
from carelens.llm.shared_keys import shared_keys
from carelens.llm.text_arrays import LOWER, SpanHashes, binaries, by_text_group, from_binaries, spread, word_hashes
from carelens.workspace import cut_lineage

#: Two sets are similar when 100 * intersection >= PERCENT * union.
PERCENT = 75
WORDS = 5
#: Lists are compared with one leader each, then with up to so many times more in every further round.
MORE_LEADERS = 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word n-grams in ascending order, and their number per text.

    A text of fewer words has its whole word sequence as one n-gram.  A to Z
    are lower-cased; words are separated by ASCII white space.
    """
    hashes, first = word_hashes(LOWER[data], offsets)
    counts = np.diff(first)
    grams = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    starts, rows = spread(first[:-1], grams), np.repeat(np.arange(len(counts)), grams)
    keys = SpanHashes(hashes).of(starts, starts + np.minimum(counts, words)[rows])
    bits = np.uint64(max(len(counts) - 1, 1).bit_length())
    order = np.argsort((rows.astype(np.uint64) << (np.uint64(64) - bits)) | (keys >> bits))
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return keys[new], np.bincount(rows[new], minlength=len(counts))


def needed(size: np.ndarray, percent: int) -> np.ndarray:
    """The least number of elements that a set of this size shares with any similar set."""
    return -(-percent * size // 100)


def spare(size: np.ndarray) -> np.ndarray:
    """Elements by which a set's prefix is longer than one shared element needs."""
    return np.maximum(1, size // 10)


def sets_digest(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set."""
    ends = np.cumsum(counts)
    return SpanHashes(keys).of(ends - counts, ends).view(np.int64)


def set_profiles(texts: DataFrame, words: int) -> DataFrame:
    """``row, n, digest`` of each text's set of n-grams."""

    def work(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        keys, counts = shingle_sets(data, offsets, words)
        return pa.RecordBatch.from_arrays([rows.column("row"), pa.array(counts), pa.array(sets_digest(keys, counts))], ["row", "n", "digest"])

    return texts.mapInArrow(by_text_group(work), "row long, n long, digest long")


def likely_sets(texts: DataFrame, profiles: DataFrame, words: int, percent: int) -> DataFrame:
    """Digests of the sets that can have a similar one, judged by a part of their elements.

    Of two similar sets, the elements with the smallest hashes are largely
    the same.  So every set gives a prefix of them, and a set stays only if
    as many of its prefix occur in other sets' prefixes as a similar set would
    make it share.  No similar pair is lost.
    """

    def prefixes(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = shingle_sets(data, offsets, words)
        size = np.minimum(counts, counts - needed(counts, percent) + spare(counts))
        return keys[spread(np.cumsum(counts) - counts, size)], np.repeat(sets_digest(keys, counts), size)

    shared = shared_keys(texts, prefixes).select(F.col("row").alias("digest"), (F.octet_length("hits") / 8).alias("shared"))
    least = F.ceil(F.col("n") * percent / 100)
    return profiles.select("digest", "n").distinct().join(shared, "digest").filter(F.col("shared") >= F.greatest(F.lit(1), F.floor(least / 10))).select("digest")


def rare_elements(sets: DataFrame, percent: int) -> DataFrame:
    """The index: for each set its rarest elements that occur elsewhere, ``key, owner, n, at``.

    ``at`` is the element's position in the set, rarest first.  Similar sets
    share an element among the first ``n - needed + 1`` positions.
    """

    def explode(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                keys, counts = from_binaries(part.column("keys"), np.int64)
                rows = np.repeat(np.arange(part.num_rows), counts)
                yield pa.RecordBatch.from_arrays([pa.array(keys), part.column("owner").take(pa.array(rows)), pa.array(counts[rows])], ["key", "owner", "n"])

    elements = sets.mapInArrow(explode, "key long, owner long, n long")
    often = elements.groupBy("key").agg(F.count("*").alias("often")).filter("often > 1")
    shared = elements.join(often, "key").groupBy("owner", "n").agg(F.array_sort(F.collect_list(F.struct("often", "key"))).alias("keys"))
    alone = F.col("n") - F.size("keys")
    first = F.greatest(F.lit(0), F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone).cast("int")
    listed = shared.select("owner", "n", alone.alias("alone"), F.posexplode(F.slice("keys", F.lit(1), first)).alias("at", "element"))
    return listed.select("element.key", "owner", "n", (F.col("at") + F.col("alone")).alias("at"))


def most_shared() -> Column:
    """The most elements that a set can share with its list's leader if they share none before this list's.

    That holds for one of the lists that two similar sets have in common, the
    first one, and in that list they are compared.
    """
    return F.least(F.col("n") - F.col("at"), F.col("leader.n") - F.col("leader.at"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose whole sets ``a`` and ``b`` are similar; other columns are kept."""

    def work(batches):
        for batch in batches:
            similar = []
            for a, b in zip(batch.column("a_keys"), batch.column("b_keys")):
                x, y = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(pairs_columns).filter(pa.array(similar, pa.bool_()))

    pairs_columns, schema = pairs.columns, pairs.schema
    side = lambda name: sets.select(F.col("owner").alias(name), F.col("keys").alias(f"{name}_keys"))
    rows = pairs.join(side("a"), "a").join(side("b"), "b").select(*pairs_columns, "a_keys", "b_keys")
    return rows.mapInArrow(work, schema)


def linked_sets(index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` of every set in the index: the smallest set that links reach.

    Every list of the index is compared with one leader first.  Sets that are
    similar to the leader are in its component and need no comparison among
    each other; a list whose sets are all in one component is done.  Other
    lists drop their leader, which all have been compared with, and go on with
    more leaders, until none is left.
    Comparisons that the element's positions rule out are skipped.  Each round
    only merges the components that its own links join.
    """
    lists, leaders = cut_lineage(index.withColumn("component", F.col("owner"))), 1
    labels = lists.select(F.col("owner").alias("node"), "component").distinct()
    while True:
        open_lists = lists.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).filter("_low < _high").select("key")
        lists = cut_lineage(lists.join(open_lists, "key", "left_semi"))
        if lists.isEmpty():
            return labels
        group = F.pmod(F.xxhash64("owner"), F.lit(leaders))
        leader = F.min(F.struct("owner", "n", "at", "component")).alias("leader")
        chosen = cut_lineage(lists.groupBy("key", group.alias("_group")).agg(leader).select("key", "leader"))
        pair = [f("owner", "leader.owner").alias(name) for f, name in ((F.least, "a"), (F.greatest, "b"))]
        joined = [f("component", "leader.component").alias(name) for f, name in ((F.least, "low"), (F.greatest, "high"))]
        possible = most_shared() * 100 >= (F.col("n") + F.col("leader.n") - most_shared()) * percent
        pairs = lists.join(chosen, "key").filter((F.col("component") != F.col("leader.component")) & possible)
        found = similar_pairs(cut_lineage(pairs.select(*pair, *joined).distinct()), sets, percent)
        links = cut_lineage(found.select(F.col("low").alias("a"), F.col("high").alias("b")).distinct())
        if not links.isEmpty():
            merged = components(links).select(F.col("node").alias("component"), F.col("component").alias("_merged"))
            lists, labels = (relabelled(table, merged) for table in (lists, labels))
        lists = lists.join(chosen.select("key", F.col("leader.owner").alias("owner")), ["key", "owner"], "left_anti")
        leaders *= MORE_LEADERS


def relabelled(table: DataFrame, merged: DataFrame) -> DataFrame:
    """``table`` with each ``component`` replaced by the one that it was merged into."""
    return join_keys(table, merged, "component", "left").withColumn("component", F.coalesce("_merged", "component")).drop("_merged")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``key, n_shingles, component_id`` of every document.

    Two documents are linked when their sets of word n-grams are similar;
    ``component_id`` is the smallest key that links reach, the document's own
    included.  Documents with the same set are one to the join, however many
    there are.  Null texts and texts without words have no n-grams and no
    links.  Keys are unique 64-bit integers.
    """
    texts = docs.select(F.col(key).cast("long").alias("row"), F.col(text).alias("text"))
    profiles = cut_lineage(set_profiles(texts, words))
    filled = profiles.filter("n > 0")
    same = cut_lineage(filled.groupBy("digest").agg(F.min("row").alias("owner")))
    owners = cut_lineage(likely_sets(texts, filled, words, percent).join(same, "digest").select(F.col("owner").alias("row")))

    def pack(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows.column("row"), binaries(*shingle_sets(data, offsets, words))], ["owner", "keys"])

    sets = cut_lineage(join_keys(texts, owners, "row").mapInArrow(by_text_group(pack), "owner long, keys binary"))
    linked = linked_sets(rare_elements(sets, percent), sets, percent)
    owner = filled.select("row", "digest").join(same, "digest").select("row", "owner")
    component = owner.join(linked, F.col("owner") == F.col("node"), "left").select("row", F.coalesce("component", "owner").alias("component_id"))
    return profiles.join(component, "row", "left").select(F.col("row").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "row").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
