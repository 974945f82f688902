"""Group the spellings of a corpus: which words are one edit away from a much more frequent one."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carelens.llm.frames import ascii_lower, join_keys, partitions
from carelens.llm.letter_trie import Letters, LetterTrie
from carelens.workspace import cut_lineage

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
#: Words with the same letter counts on so many upper levels of the trie form a cell, which one task searches.
UPPER_LEVELS = 3
VISIT_COLUMNS = ["cell", "asks", "word", "n"]
#: Words that one trie holds at most; larger blocks are split, and searched in each part.
TRIE_WORDS = 100_000
#: Words that a trie looks up at a time.
LOOKUPS = 50_000


def word_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, word``: every run of Latin letters of every text, A to Z lower-cased; a null text has none."""
    return docs.select(F.col(key), F.explode(F.regexp_extract_all(ascii_lower(text), F.lit(LETTER_RUN), F.lit(0))).alias("word"))


def _cells(counts: np.ndarray) -> np.ndarray:
    """One number per combination of upper letter counts."""
    return counts[:, 0].astype(np.int64) << 42 | counts[:, 1].astype(np.int64) << 21 | counts[:, 2]


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once in the cell that holds it, and once in each cell that the search budget lets it look into."""
    steps = [np.array(s) for s in product((-1, 0, 1), repeat=UPPER_LEVELS) if s.count(1) <= 1 and s.count(-1) <= 1]
    for batch in batches:
        counts = Letters(batch.column("word").to_pylist()).counts[:, :UPPER_LEVELS]
        yield pa.RecordBatch.from_arrays([pa.array(_cells(counts)), pa.array(np.zeros(len(batch), bool)), *batch.columns], VISIT_COLUMNS)
        for step in steps:
            there = (counts + step >= 0).all(axis=1)
            rows = batch.filter(pa.array(there))
            yield pa.RecordBatch.from_arrays([pa.array(_cells(counts[there] + step)), pa.array(np.ones(len(rows), bool)), *rows.columns], VISIT_COLUMNS)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, sorted so that its own words come first: look up the others in a trie of these."""
    block, held, asked, trie = None, [], [], None

    def answers() -> pa.RecordBatch:
        words = [w for w, _ in asked]
        found = list(trie.near(words))
        i, j = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        near = np.bincount(i, minlength=len(words))
        best = np.full(len(words), len(held))
        np.minimum.at(best, i, j)  # held words are sorted by rank
        has = [k if k < len(held) else None for k in best.tolist()]
        return pa.RecordBatch.from_pydict({
            "word": pa.array(words, pa.string()),
            "n": pa.array([n for _, n in asked], pa.int64()),
            "n_near": pa.array(near, pa.int64()),
            "form": pa.array([None if k is None else held[k][0] for k in has], pa.string()),
            "form_n": pa.array([None if k is None else held[k][1] for k in has], pa.int64()),
        })

    for batch in batches:
        for cell, part, asks, word, n in zip(*(batch.column(c).to_pylist() for c in ("cell", "part", "asks", "word", "n"))):
            if (at := (cell, part)) != block:
                if asked:
                    yield answers()
                block, held, asked, trie = at, [], [], None
            if not asks:
                held.append((word, n))
                continue
            if trie is None:
                held.sort(key=lambda x: (-x[1], x[0]))
                trie = LetterTrie([w for w, _ in held])
            asked.append((word, n))
            if len(asked) == LOOKUPS:
                yield answers()
                asked = []
    if asked:
        yield answers()


def near_words(words: DataFrame, trie_words: int = TRIE_WORDS) -> DataFrame:
    """For each of ``words`` (word, n): how many others are one edit away, and the most frequent of them.

    One edit is one code point inserted, deleted or replaced.  Gives
    ``word, n, n_near, form, form_n``; of equally frequent forms the smallest
    in code-point order.  The words are dealt by the trie's upper levels; a
    cell of more than ``trie_words`` is held in parts, each of which answers
    every word that looks into the cell.
    """
    words = cut_lineage(words.select("word", "n"))
    visits = words.mapInArrow(_visits, "cell long, asks boolean, word string, n long")
    cells = cut_lineage(visits.filter("not asks").groupBy("cell").agg(F.ceil(F.count("*") / trie_words).alias("parts")))
    part = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.xxhash64("word"), "parts")))
    blocks = join_keys(visits, cells, "cell", "inner").select(*VISIT_COLUMNS, F.explode(part).alias("part"))
    dealt = blocks.repartition(partitions(words), "cell", "part").sortWithinPartitions("cell", "part", "asks")
    answers = dealt.mapInArrow(_search, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("minus_n"), "form")))
    merged = answers.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.minus_n")).alias("form_n"))


def _roots(links: DataFrame) -> DataFrame:
    """``word, root``: the end of each chain of ``links`` (word, root), whose length halves in each round."""
    links = cut_lineage(links)
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = cut_lineage(links.join(further, "root", "left"))
        links = joined.select("word", F.coalesce("_next", "root").alias("root"))
        if joined.filter("_next is not null").isEmpty():
            return links


def spelling_variants(occurrences: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Group the distinct words of ``occurrences`` (``word``, a row each) by spelling.

    Words with fewer letters or occurrences are left out, null words too.  A word's form
    is the most frequent word one edit away, if that is at least ``times`` as
    frequent; its root is the last word along the forms.  Gives ``word, form,
    root, n, n_near, form_n``; form and form_n are null where there is none,
    and the word is then its own root.  No words give no rows.
    """
    counts = occurrences.filter(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)
    found = near_words(counts)
    is_form = F.col("form_n") >= times * F.col("n")
    found = cut_lineage(found.select("word", "n", "n_near", F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")))
    roots = _roots(found.filter("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
