"""Mixing to target weights: document rates that give each domain its share of the tokens."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from carelens.llm.subword_model import Model, fit, predict
from carelens.llm.text_arrays import LOWER, NOT_SPACE, byte_set, word_hashes
from carelens.workspace import cut_lineage

BITS = 17
LETTERS = byte_set(b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
SYMBOLS = NOT_SPACE & ~LETTERS
#: Share of all tokens that each domain should have.
TARGETS = {"good": 0.9, "poor": 0.1, "toxic": 0.0}
#: Texts of each domain that are learnt from, at most (about).
PER_DOMAIN = 1_500


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for every word and for every run of digits and symbols."""
    low = LOWER[data]
    parts = [word_hashes(low, offsets, kind) for kind in (LETTERS, SYMBOLS)]
    owner = np.concatenate([np.repeat(np.arange(len(offsets) - 1), np.diff(first)) for _, first in parts])
    order = np.argsort(owner, kind="stable")
    buckets = (np.concatenate([hashes for hashes, _ in parts]) >> np.uint64(64 - BITS)).astype(np.uint32)
    return buckets[order], np.searchsorted(owner[order], np.arange(len(offsets)))


def learn_domains(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", per_domain: int = PER_DOMAIN) -> Model:
    """Learn good, poor and toxic text from the labelled part of the documents.

    Which texts to learn from is settled on keys and labels alone, so that no
    text but those is moved.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    # The worst of several labels counts; the names happen to be in that order.
    named = labels.select(key, domain.alias("_domain")).filter("_domain is not null").groupBy(key).agg(F.max("_domain").alias("_domain"))
    texts = docs.select(key, text).filter(F.col(text).isNotNull())
    known = cut_lineage(named.join(texts.select(key), key, "left_semi"))
    return fit(known, word_features, 1 << BITS, per_domain, text, "_domain", key, priors=True, texts=texts)


def fit_rates(memberships: DataFrame, targets: list[float], steady: float = 0.01, steps: int = 50) -> tuple[Column, np.ndarray]:
    """Nonnegative document rates whose expected tokens per domain match the targets, by least squares.

    Minimises the squared gaps between the domains' expected shares and
    ``targets``, plus ``steady`` times the token-weighted squared distance of
    the rates from 1, so that a target that soft memberships cannot reach does
    not empty the corpus.  Every rate is the projection to 0 or more of a step
    from 1 along its document's ``posteriors``; the step is common to all
    documents, so an iteration is one sum over the table and nothing is kept
    per document.  Returns the column of rates and the shares that they give;
    rates that do not settle within ``steps`` raise an error.
    """
    k = len(targets)
    p = [F.element_at("posteriors", i + 1) for i in range(k)]
    whole = float(memberships.agg(F.sum("tokens")).first()[0] or 0)

    def rates(step: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), F.lit(1.0) - sum((x * float(s) for x, s in zip(p, step)), F.lit(0.0)))

    def measured(step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rate, weight = rates(step), F.col("tokens") / whole
        sums = [F.sum(rate * weight * x) for x in p]
        curve = [F.sum(F.when(rate > 0, weight * p[i] * p[j]).otherwise(0.0)) for i in range(k) for j in range(k)]
        values = np.array(memberships.agg(*(x.alias(f"v{i}") for i, x in enumerate(sums + curve))).first(), float)
        return values[:k], values[k:].reshape(k, k)

    step = np.zeros(k)
    if not whole or not k:
        return rates(step), np.zeros(k)
    shares, curve = measured(step)
    for _ in range(steps):
        slope = shares - np.array(targets) - steady * step
        if np.abs(slope).max() < 1e-6:
            break
        move = np.linalg.solve(curve + steady * np.eye(k), slope)
        size = 1.0
        while True:  # shorter moves where many rates would change sides at once
            tried = measured(step + size * move)
            if size < 0.01 or np.linalg.norm(tried[0] - np.array(targets) - steady * (step + size * move)) < np.linalg.norm(slope):
                break
            size /= 2
        step, (shares, curve) = step + size * move, tried
    else:
        raise RuntimeError(f"the rates did not settle within {steps} steps; the expected shares are {shares.round(4).tolist()}")
    return rates(step), shares


def copies(rate: Column, key: str) -> Column:
    """Whole copies of a document: the rate rounded up or down, by a hash of the key, so that the mean is kept."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    return F.floor(rate + chance).cast("long")


def mix_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, tokens, posteriors, rate, copies`` for every document.

    Tokens are counted as words.  The total stays the same; domains that no
    labelled text has are left out and the other targets scaled up; without
    any labelled text every rate is 1.  Null and
    empty texts have no tokens; their rate follows from the prior alone.
    """
    model = learn_domains(docs, labels, key, text)
    goals = np.array([targets.get(name, 0.0) for name in model.labels])
    goals = goals / goals.sum() if goals.sum() else goals
    words = F.size(F.split(F.trim(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"))
    sized = docs.select(F.struct(F.col(key).alias("id"), F.when(F.length(F.trim(text)) > 0, words).otherwise(0).cast("long").alias("tokens")).alias("_row"), text)
    table = cut_lineage(predict(sized, model, word_features, "_row", text).select(F.col("_row.id").alias(key), "_row.tokens", "posteriors"))
    rate, _ = fit_rates(table, goals.tolist())
    return table.withColumn("rate", rate).withColumn("copies", copies(F.col("rate"), key))


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates and copies of every document under the default targets."""
    return mix_to_targets(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
