"""A text classifier for Arrow tasks: averaged hashed n-gram embeddings under a linear softmax."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from carelens.llm.frames import join_keys
from carelens.llm.text_arrays import by_text_group, from_binaries

#: Maps text bytes and offsets to feature buckets and the index of each text's first one (one more at the end).
Features = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Model(NamedTuple):
    """``table`` is the product of embeddings and softmax weights: a score per bucket and label."""

    labels: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float  # calibrated on examples that training did not see
    usual: np.ndarray | None = None  # log frequency of each bucket in each label's examples
    least_usual: float = -np.inf  # below it, a text is less like its label than examples of any label are


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def averages(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean of the rows of each text; 0 for a text without any."""
    sums = np.zeros((len(first), values.shape[1]))
    whole = np.cumsum(values, axis=0, dtype=np.float64)
    sums[first > 0] = whole[first[first > 0] - 1]
    return np.diff(sums, axis=0) / np.maximum(np.diff(first), 1)[:, None]


def train(
    buckets: np.ndarray, counts: np.ndarray, first: np.ndarray, labels: np.ndarray, size: int, dim: int = 16, epochs: int = 10, rate: float = 0.3, common: int = 3, seed: int = 5, rejects: bool = False
) -> Model:
    """Stochastic gradient descent text by text, then calibration on every tenth text.

    With ``rejects``, the model also learns to tell texts of labels that it has never seen.

    Text ``i`` has the distinct ``buckets`` from ``first[i]`` to
    ``first[i + 1]``, each occurring ``counts`` times.  Steps are scaled by each parameter's past gradients, as hashed features
    differ greatly in how often they occur; features of fewer than ``common``
    texts say nothing about other texts and keep a score of 0.
    """
    names, target = np.unique(labels, return_inverse=True)
    rng = np.random.default_rng(seed)
    embed, weights, bias = rng.normal(0, 0.1, (size, dim)), rng.normal(0, 0.1, (dim, len(names))), np.zeros(len(names))
    embed[np.bincount(buckets, minlength=size) < common] = 0
    embed_sq, weights_sq = np.full(size, 1e-6), np.full(weights.shape, 1e-6)
    held = np.arange(len(target)) % 10 == 9
    share = len(target) / (len(names) * np.bincount(target))
    known = np.bincount(buckets, minlength=size) >= common
    sets = [(buckets[a:b][known[buckets[a:b]]], (counts[a:b] / counts[a:b].sum())[known[buckets[a:b]]]) for a, b in zip(first, first[1:])]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(np.flatnonzero(~held)):
            at, part = sets[i]
            if not len(at):
                continue
            hidden = part @ embed[at]
            error = softmax((hidden @ weights + bias)[None])[0]
            error[target[i]] -= 1
            error *= min(share[target[i]], 10)
            down = weights @ error
            up = np.outer(hidden, error)
            weights_sq += up * up
            weights -= step * up / np.sqrt(weights_sq)
            bias -= 0.01 * step * error
            embed_sq[at] += part * part * (down @ down) / dim
            embed[at] -= step * (part / np.sqrt(embed_sq[at]))[:, None] * down
    table = embed @ weights
    check = np.flatnonzero(held & (np.diff(first) > 0))
    if not len(check):
        return Model(names.tolist(), table.astype(np.float32), bias, 1.0)
    scores = np.stack([sets[i][1] @ table[sets[i][0]] + bias for i in check])
    loss = lambda sharpness: -np.log(softmax(scores * sharpness)[np.arange(len(check)), target[check]] + 1e-9).mean()
    sharpness = float(min(np.geomspace(0.05, 20, 60), key=loss))
    model = Model(names.tolist(), table.astype(np.float32), bias, sharpness)
    if not rejects:
        return model
    usual = usual_buckets(buckets, counts, first, target, ~held, size)
    texts = [(buckets[a:b], counts[a:b]) for a, b in zip(first[check], first[check + 1])]
    return model._replace(usual=usual, least_usual=least_usual(usual, scores, target[check], texts))


def usual_buckets(buckets: np.ndarray, counts: np.ndarray, first: np.ndarray, target: np.ndarray, learnt: np.ndarray, size: int) -> np.ndarray:
    """Log frequency of each bucket in the learnt texts of each label."""
    text = np.repeat(np.arange(len(target)), np.diff(first))
    found = np.zeros((size, target.max() + 1))
    for label in range(found.shape[1]):
        some = ((target == label) & learnt)[text]
        found[:, label] = np.bincount(buckets[some], counts[some], size) + 0.5
    return np.log(found / found.sum(0)).astype(np.float32)


def least_usual(usual: np.ndarray, scores: np.ndarray, target: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]]) -> float:
    """The limit between texts of known labels and of unknown ones.

    Each label is left out in turn: its texts then show how a text looks whose
    true label the model doesn't know.  The limit lies between the least usual
    of the known texts and the most usual of these.
    """
    means = np.stack([n @ usual[at] / n.sum() for at, n in texts])
    every = np.arange(len(target))
    known = np.quantile(means[every, scores.argmax(1)], 0.002)
    if scores.shape[1] == 1:
        return float(known) - 1.0
    others = scores.copy()
    others[every, target] = -np.inf
    return float(known + np.quantile(means[every, others.argmax(1)], 0.95)) / 2


def fit(examples: DataFrame, features: Features, size: int, per_label: int, text: str = "text", label: str = "label", key: str = "doc_id", priors: bool = False, texts: DataFrame | None = None, **options) -> Model:
    """Train on about ``per_label`` texts of each label, chosen by a hash of the key.

    Labels weigh the same in training; with ``priors``, the posteriors then
    follow how common each label is among all the examples.  Without any
    example the model has no labels.

    This is the only bound on what is learnt from; the chosen texts are read
    whole, and one task learns from their feature buckets.  With ``texts``,
    the examples need no text of their own: the chosen ones are looked up there.
    """
    counts = {r[label]: r["count"] for r in examples.groupBy(label).count().collect()}
    if not counts:
        return Model([], np.zeros((size, 0), np.float32), np.zeros(0), 1.0)
    place = F.pmod(F.xxhash64(key, F.lit("examples")), F.lit(1_000_000))
    limit = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, int(1_000_000 * min(1, per_label / n)))))
    chosen = examples.filter(place < limit[F.col(label)])
    if texts is not None:
        chosen = join_keys(texts, chosen, key, "inner")
    chosen = chosen.select(F.col(label).cast("string").alias("label"), F.col(text).alias("text"), F.col(key).alias("key"))

    def work(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        found, first = features(data, offsets)
        parts = []
        for a, b in zip(first, first[1:]):
            at, n = np.unique(found[a:b], return_counts=True)
            parts.append(np.stack([at, n], 1).astype(np.uint32).tobytes())
        return pa.RecordBatch.from_arrays([rows.column("label"), rows.column("key"), pa.array(parts, pa.binary())], ["label", "key", "buckets"])

    def learn(batches):
        table = pa.Table.from_batches(batches, found_schema).sort_by("key")
        pairs, n = from_binaries(table["buckets"].combine_chunks(), np.uint32)
        pairs = pairs.reshape(-1, 2)
        first = np.append(0, np.cumsum(n // 2))
        model = train(pairs[:, 0], pairs[:, 1], first, np.array(table["label"].to_pylist()), size, **options)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    found = chosen.mapInArrow(by_text_group(work), f"label string, key {dict(chosen.dtypes)['key']}, buckets binary")
    found_schema = to_arrow_schema(found.schema)
    # The chosen texts' buckets are few enough for one task; only the model reaches the driver.
    model = pickle.loads(found.repartition(1).mapInArrow(learn, "model binary").first()["model"])
    if not priors:
        return model
    common = {str(name): n for name, n in counts.items()}
    return model._replace(bias=model.bias + np.log([common[name] for name in model.labels]) / model.sharpness)


def predict(docs: DataFrame, model: Model, features: Features, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, posteriors, usual`` of every whole text, the posteriors in the order of ``model.labels``.

    ``usual`` is true unless the model knows rejection and the text is unlike all its labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        model = shared.value
        if not model.labels:
            return pa.RecordBatch.from_arrays([rows.column("row"), pa.array([[]] * rows.num_rows, pa.list_(pa.float64())), pa.array([True] * rows.num_rows)], names)
        found, first = features(data, offsets)
        scores = softmax((averages(model.table[found], first) + model.bias) * model.sharpness)
        values = pa.ListArray.from_arrays(np.arange(0, scores.size + 1, scores.shape[1], dtype=np.int32), scores.ravel())
        usual = np.ones(len(scores), bool)
        if model.usual is not None:
            means = averages(model.usual[found], first)[np.arange(len(scores)), scores.argmax(1)]
            usual = (means >= model.least_usual) | (np.diff(first) == 0)
        return pa.RecordBatch.from_arrays([rows.column("row"), values, pa.array(usual)], names)

    names = ["row", "posteriors", "usual"]
    rows = docs.select(F.col(key).alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(by_text_group(work, limit=1 << 20), f"row {dict(rows.dtypes)['row']}, posteriors array<double>, usual boolean").withColumnRenamed("row", key)


def best_label(model: Model, posteriors: str | Column) -> Column:
    names = F.array(*map(F.lit, model.labels)) if model.labels else F.array().cast("array<string>")
    return F.get(names, F.array_position(posteriors, F.array_max(posteriors)).cast("int") - 1)
