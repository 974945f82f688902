"""Language identification from the sound of words: hashed letter groups under a linear softmax."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from carelens.llm.subword_model import Model, best_label, fit, predict
from carelens.llm.text_arrays import LOWER, window_starts

BITS = 15
UNKNOWN = "und"
#: Texts of each language that are learnt from, at most (about).
PER_LANGUAGE = 500


def letter_groups(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for every four consecutive bytes of each text, white space included."""
    starts, counts = window_starts(offsets, 4)
    low = LOWER[data].astype(np.uint32)
    code = low[:-3] | low[1:-2] << np.uint32(8) | low[2:-1] << np.uint32(16) | low[3:] << np.uint32(24)
    buckets = (code * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    return buckets[starts], np.append(0, np.cumsum(counts))


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = PER_LANGUAGE) -> Model:
    """Train on texts with a known language; rows with a null text or language are passed over."""
    known = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    return fit(known, letter_groups, 1 << BITS, per_language, text, lang, key, rejects=True)


def identify(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score, rejected`` for every whole text.

    ``score`` is the calibrated probability of the predicted language.  Texts
    that are null or have no letter get ``und`` and score 0.  ``rejected`` marks
    these and the texts in none of the languages that the model knows: their
    letter groups are rarer in the predicted language than those of texts in a
    known one.  Equally likely languages go to the first by name.  A model that
    knows no language calls every text ``und`` and rejects only those without a letter.
    """
    letters = docs.select(key, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letters"), text)
    found = predict(letters.withColumn("_key", F.struct(key, "_letters")), model, letter_groups, "_key", text)
    score = F.when(F.col("_key._letters"), F.coalesce(F.array_max("posteriors"), F.lit(0.0))).otherwise(0.0)
    return found.select(
        F.col("_key")[key].alias(key),
        F.coalesce(F.when(F.col("_key._letters"), best_label(model, "posteriors")), F.lit(UNKNOWN)).alias("lang_pred"),
        score.alias("score"),
        (~F.col("_key._letters") | ~F.col("usual")).alias("rejected"),
    )


def learnable(key: str = "doc_id"):
    """Rows set aside for learning: two thirds, by a checksum of the id."""
    return F.crc32(F.col(key).cast("string")) % 3 != 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them never took part in learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(docs.filter(learnable()))
    return identify(docs, model).select("doc_id", (~learnable()).alias("held_out"), "lang_pred", "score", "rejected")
