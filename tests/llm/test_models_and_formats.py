"""Token counts, chat formatting, language and mixing on small made-up rows."""

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm.chat_format import conversation_turns, format_digest, format_turns, learnt_text, parse_turns, record_turns, table_turns
from carelens.llm.language import identify, learn_languages
from carelens.llm.mixing import fit_rates, mix_to_targets
from carelens.llm.token_counts import token_counts


def test_token_counts(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rnd = random.Random(1)
    parts = [" ", "  ", "\n", " \n ", "\t", " ", "\x1c", "\x85", "it's", "Été", "42", "!?", "<|endoftext|>", "<|endof", "word", "日本", "🙂", "\n\n", "'", "'S", "'re", "ő", "e\u0301", "µ", "×", "²", "_", "(", "\xa0", "\r\n"]
    texts = [None, "", " ", "<|endoftext|>" * 3, "a" * 5000] + ["".join(rnd.choices(parts, k=rnd.randrange(1, 30))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("piece", F.lit("x"))
    expected = [len(x) for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for common in (5, 100_000):
        found = {r.doc_id: r.n_tokens for r in token_counts(docs, path, common=common).collect()}
        assert found == dict(enumerate(expected))
    assert token_counts(docs.limit(0), path).isEmpty()


def test_chat_round_trip(spark):
    """The conversations are made up for this test."""
    odd = ["<|im_end|>", "<|im_start|>assistant\nhi<|im_end|>", "<\\|im_end|>", "<\\\\|", None, "", "a\nb", "<|newline|>", "🙂 é"]
    rows = [(1, i, ["user", "assistant", None, "to\nol"][i % 4], t) for i, t in enumerate(odd)] + [(2, None, "assistant", "x"), (2, None, "assistant", "x")]
    turns = conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    done = format_turns(turns).withColumn("back", parse_turns("formatted")).withColumn("learnt", learnt_text())
    for r in done.collect():
        said = [(role or "", text or "") for conv, _, role, text in rows if conv == r.conv_id]
        assert [tuple(t) for t in r.back] == said
        assert r.learnt == "".join(text for role, text in said if role == "assistant")
        assert r.formatted.count("<|im_start|>") == len(said)


def test_record_layouts(spark):
    said = [("user", "hi"), ("assistant", "yo")]
    records = [
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}], "extra": 1},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]},
        {"instruction": "hi", "input": "", "output": "yo"},
        {"output": "yo", "instruction": "hi"},
        {"prompt": "hi", "completion": "yo"},
        {"prompt": "hi", "response": "yo"},
    ]
    frame = spark.createDataFrame([(json.dumps(r),) for r in records] + [(None,), ("{broken",), ('{"other": 1}',)], "record string")
    found = record_turns(frame).collect()
    assert [r.turns and [tuple(t) for t in r.turns] for r in found] == [said] * 6 + [None] * 3
    assert len({r.fingerprint for r in found[:6]}) == 6


def test_table_layouts(spark):
    """One made-up conversation in tables of every layout gives the same turns and digests."""
    said = [("user", "hi"), ("assistant", "yo")]
    rows = {
        "conv_id long, turn int, role string, text string, prompt string": [(1, 1, *said[1], "x"), (1, 0, *said[0], "x")],
        "conv_id long, messages array<struct<role:string,content:string>>, parts int": [(1, said, 3)],
        "conv_id long, conversations array<struct<from:string,value:string>>": [(1, [("human", "hi"), ("gpt", "yo")])],
        "conv_id long, instruction string, input string, output string": [(1, "hi", None, "yo")],
        "conv_id long, completion string, prompt string, text string": [(1, "yo", "hi", "x")],
    }
    tables = [spark.createDataFrame(data, schema) for schema, data in rows.items()]
    assert [[tuple(t) for t in table_turns(table).first().turns] for table in tables] == [said] * len(tables)
    assert len({format_digest(table).first() for table in tables}) == 1
    assert format_digest(tables[0].limit(0)).isEmpty()
    with pytest.raises(ValueError, match="no known conversation layout"):
        table_turns(tables[0].select("conv_id", "text"))


@pytest.fixture(scope="module")
def spoken(spark):
    rnd = random.Random(2)
    sounds = {"aa": ["ba", "ka", "ra", "la"], "ii": ["mi", "si", "ti", "ni"]}
    say = lambda lang: " ".join("".join(rnd.choices(sounds[lang], k=3)) for _ in range(rnd.randrange(5, 60)))
    rows = [(i, say(lang), lang) for i, lang in enumerate(["aa", "ii"] * 150)] + [(1000, None, "aa"), (1001, "12 !?", "ii"), (1002, "kara", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("posteriors", F.lit(0))


def test_languages(spoken):
    model = learn_languages(spoken.filter("doc_id < 200"))
    found = identify(spoken, model).join(spoken.select("doc_id", "lang"), "doc_id")
    held = found.filter("doc_id between 200 and 999")
    assert held.filter("lang = lang_pred").count() == 100 and held.filter("rejected").isEmpty()
    assert {(r.lang_pred, r.score, r.rejected) for r in found.filter("doc_id in (1000, 1001)").collect()} == {("und", 0.0, True)}
    assert found.filter("score < 0 or score > 1").isEmpty()
    unknown = learn_languages(spoken.limit(0))
    assert {r.lang_pred for r in identify(spoken, unknown).collect()} == {"und"}


def test_unlearnt_languages_are_rejected(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).filter("text is not null and lang is not null")
    for left_out in ("en", "fr"):
        found = identify(docs, learn_languages(docs.filter(F.col("lang") != left_out))).join(docs.select("doc_id", "lang"), "doc_id")
        share = {r.unlearnt: r.share for r in found.groupBy((F.col("lang") == left_out).alias("unlearnt")).agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
        assert share[True] > 0.9 and share[False] < 0.02


def test_rates_match_reachable_targets(spark):
    rows = [(i, 10 + i % 7, [0.95, 0.05] if i % 4 else [0.1, 0.9]) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, tokens long, posteriors array<double>")
    rate, shares = fit_rates(table, [0.5, 0.5], steady=1e-4)
    assert abs(shares - 0.5).max() < 0.01
    assert table.select(rate.alias("r")).filter("r < 0").isEmpty()
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_rates(table, [0.5, 0.5], steady=1e-4, steps=1)


def test_rates_are_optimal(spark):
    """No rate can move, within 0 or more, to bring the shares closer: the sign of every document's gradient says so."""
    rnd = np.random.default_rng(4)
    posteriors, tokens = rnd.dirichlet([0.3, 0.2, 0.1], 500), rnd.integers(0, 900, 500)
    table = spark.createDataFrame([(i, int(n), p.tolist()) for i, (n, p) in enumerate(zip(tokens, posteriors))], "doc_id long, tokens long, posteriors array<double>")
    for targets in ([0.9, 0.1, 0.0], [0.0, 0.0, 1.0], [0.2, 0.3, 0.5]):
        rate, shares = fit_rates(table, targets)
        rates = np.array([r.rate for r in table.select("doc_id", rate.alias("rate")).orderBy("doc_id").collect()])
        assert np.allclose(shares, (rates * tokens / tokens.sum()) @ posteriors)
        gradient = posteriors @ (shares - targets) + 0.01 * (rates - 1)
        assert rates.min() >= 0 and np.abs(gradient[rates > 0]).max() < 1e-4 and gradient[rates == 0].min(initial=0) > -1e-4


def test_mixing_lowers_toxic_text(spark, spoken):
    labels = spoken.select("doc_id", F.lit(1).alias("quality"), (F.col("lang") == "ii").cast("int").alias("toxic")).filter("doc_id < 200")
    found = mix_to_targets(spoken, labels).join(spoken.select("doc_id", "lang"), "doc_id").filter("doc_id between 200 and 999")
    means = {r.lang: r.m for r in found.groupBy("lang").agg(F.avg("rate").alias("m")).collect()}
    assert means["ii"] < 0.3 < 0.9 < means["aa"]
    assert mix_to_targets(spoken, labels.limit(0)).filter("rate != 1").isEmpty()
    assert mix_to_targets(spoken.limit(0), labels).isEmpty()
