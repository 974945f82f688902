"""Spelling groups against a plain comparison of all words."""

import random
from collections import Counter

import pytest

from carelens.llm.letter_trie import LetterTrie
from carelens.llm.spelling_variants import near_words, spelling_variants, word_runs


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(n, letters="aeiéntsÿ"):
    rnd = random.Random(5)
    words = set()
    while len(words) < n:
        word = "".join(rnd.choice(letters) for _ in range(rnd.choice([1, 2, 4, 5, 6, 7, 9])))
        words |= {word, word[1:] or "e", word + "e", word[::-1]}
    return sorted(words | {"a" * 3000, "a" * 3001, "𝒳y𝒳", "𝒳y"})


def test_trie_finds_every_word_one_edit_away():
    words = made_up_words(1500)
    found = {(words[i], words[j]) for a, b in LetterTrie(words).near(words) for i, j in zip(a, b)}
    assert found == {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and one_edit(a, b)}


@pytest.mark.parametrize("trie_words", [40, 100_000])
def test_variants(spark, trie_words):
    words = made_up_words(400)
    counts = {w: 3 + (i * 37) % 90 for i, w in enumerate(words)}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    near = {w: sorted((-counts[v], v) for v in words if one_edit(w, v)) for w in words}
    found = {r.word: r for r in near_words(frame, trie_words).collect()}
    assert found.keys() == counts.keys()
    for w, r in found.items():
        best = near[w][0] if near[w] else (None, None)
        assert (r.n, r.n_near, r.form) == (counts[w], len(near[w]), best[1]) and (r.form_n or 0) == -(best[0] or 0)


def test_groups_of_texts(spark):
    # Made-up texts: "words" is 8 times as frequent as "wordz", and "wordz" twice as frequent as "wardz".
    texts = ["Words " * 48 + "wordz! " * 6, "wardz_wardz.wardz few few few few", None, "", "Élans élans Élans élans", "rare1rares"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = word_runs(docs)
    assert Counter(r.word for r in runs.collect())["rares"] == 1
    found = {r.word: tuple(r[1:]) for r in spelling_variants(runs).collect()}
    assert found == {
        "words": (None, "words", 48, 1, None),
        "wordz": ("words", "words", 6, 2, 48),
        "wardz": ("wordz", "words", 3, 1, 6),
    }
    assert spelling_variants(runs.limit(0)).count() == 0
