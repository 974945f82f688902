"""Deduplication and matching operators against brute force, on small made-up texts with odd rows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from carelens.llm.components import components
from carelens.llm.exact_dedup import exact_groups
from carelens.llm.jaccard_join import near_duplicates
from carelens.llm.line_dedup import without_boilerplate
from carelens.llm.substring_dedup import repeated_passages, without_repeats
from carelens.llm.suffix_dedup import COVER, PERIOD, without_repeated_strings
from carelens.llm.verbatim import covered_words, verbatim_matches, without_test_passages

A_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, row int, keys string, hits string, n int"


@pytest.fixture(scope="module")
def texts():
    """Random words with shared passages, near and exact copies, and odd texts."""
    rnd = random.Random(3)
    words = lambda n: [rnd.choice(["Été", "the", "of"]) if rnd.random() < 0.3 else f"w{rnd.randrange(3000)}" for _ in range(n)]
    shared = [words(90) for _ in range(4)]
    found = [None, "", "  \n\t ", "one", "one", "ONE", "a b c d", "É", "é", "x " * 3000, "x " * 2000, "\x1f  a b"]
    for _ in range(25):
        base = words(rnd.randrange(5, 300))
        found.append(" ".join(base))
        for _ in range(rnd.randrange(4)):
            copy = list(base)
            for _ in range(rnd.randrange(6)):
                copy[rnd.randrange(len(copy))] = "edited"
            found.append(rnd.choice([" ", "\n"]).join(copy + rnd.choice([[], rnd.choice(shared)])))
    order = list(range(len(found)))
    rnd.shuffle(order)
    return dict(zip(order, found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "k", "h", 2) for i, t in texts.items()], SCHEMA).repartition(5)


def rows_by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("weak", [False, True])
def test_exact_groups(docs, texts, weak):
    options = {"content_hash": lambda text: F.length(text) % 7} if weak else {}
    found = rows_by_id(exact_groups(docs, keep="largest", **options))
    same = {}
    for i, text in texts.items():
        same.setdefault((text or "").translate(A_Z), []).append(i)
    for text, ids in same.items():
        for i in ids:
            r = found.pop(i)
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert not found


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = words_of((text or "").translate(A_Z))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(len(w) - 4, 1))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    found = rows_by_id(near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), label[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 101)], "a long, b long"))
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}


def test_repeated_passages(docs, texts):
    found, seen = rows_by_id(without_repeats(repeated_passages(docs))), {}
    for i in sorted(texts):
        w = words_of(texts[i])
        windows = [tuple(w[j : j + 13]) for j in range(len(w) - 12)]
        gone = {k for j, window in enumerate(windows) if window in seen for k in range(j, j + 13)}
        for window in windows:
            seen.setdefault(window, i)
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(w), len(gone), kept)
        assert found[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_repeated_strings(docs, texts):
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))
    found, count = rows_by_id(without_repeated_strings(docs, length=200)), {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for b in data.values():
        for j in range(len(b) - 199):
            count[b[j : j + 200]] = count.get(b[j : j + 200], 0) + 1
    for i, b in data.items():
        gone = {k for j in range(len(b) - 199) if count[b[j : j + 200]] > 1 for k in range(j, j + 200)}
        assert bytes(found[i].kept) == bytes(x for k, x in enumerate(b) if k not in gone)
        assert sum(s.length for s in found[i].spans) == len(gone) and found[i].n_bytes == len(b)


def test_verbatim_matches(spark, docs, texts, monkeypatch):
    longest = max((t for t in texts.values() if t and "w1" in t), key=len).split()
    items = [("7", " ".join(longest[20:45]).upper()), ("11", "a B"), ("11", "x x"), ("5", None), ("6", "..."), (None, "one")]
    tests = spark.createDataFrame(items, "item_id string, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = {}
    for i, text in texts.items():
        w, hit, names = re.findall(pattern, (text or "").translate(A_Z)), set(), set()
        for name, item in items:
            v = re.findall(pattern, (item or "").translate(A_Z))
            for window in {tuple(v[j : j + 10]) for j in range(max(len(v) - 9, 1))} if v else ():
                for j in range(len(w) - len(window) + 1):
                    if tuple(w[j : j + len(window)]) == window:
                        hit |= set(range(j, j + len(window)))
                        names |= {name} - {None}
        expected[i] = (len(w), len(hit), sorted(names))
    for block in (1 << 20, 30):  # the second takes the items in several passes
        monkeypatch.setattr("carelens.llm.verbatim.BLOCK_BYTES", block)
        found = verbatim_matches(docs, tests).withColumn("n_hit", covered_words("spans"))
        assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in found.collect()} == expected
    clean = without_test_passages(docs, tests)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, x in expected.items() if not x[1]}


def test_boilerplate_lines(spark):
    own = lambda i: f"own line {i}\ncookies are used here \n\nanother {i}"
    copied = "a story\nthat was copied\nto many sites"
    rows = [(i, own(i), f"site{i % 9}") for i in range(18)] + [(i, copied, f"site{i % 9}") for i in range(20, 40)] + [(50, None, None), (51, "", "site1")]
    found = rows_by_id(without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert found[0].text == own(0)
    assert all(found[i].text == own(i).replace("cookies are used here \n", "") and found[i].n_removed_lines == 1 for i in range(1, 18))
    assert all(found[i].text == copied for i in range(20, 40))
    assert found[50].text is None and found[51].text == ""
    few = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), sites=10)
    assert few.filter("n_removed_lines > 0").isEmpty()


def test_boilerplate_of_several_lines(spark):
    """A footer of three lines, a paragraph between blank lines, and an article whose copies were edited."""
    rnd = random.Random(4)
    words = lambda n: " ".join(f"w{rnd.randrange(9000)}" for _ in range(n))
    notice, footer = "\n\nwe value your privacy\n\n", "\nabout us\nterms of use\nall rights reserved"
    own = {i: (words(12), words(12)) for i in range(16)}
    article = [words(20) for _ in range(12)]
    edited = {i: "\n".join(article[: i % 12] + [f"{article[i % 12]} edit{i}"] + article[i % 12 + 1 :]) for i in range(20, 60)}
    rows = [(i, a + notice + b + footer, f"site{i % 8}") for i, (a, b) in own.items()] + [(i, t, f"site{i % 10}") for i, t in edited.items()]
    rows += [(i, f"{words(12)}\nonly on seven sites", f"site{i % 7}") for i in range(70, 90)]
    found = rows_by_id(without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert found[0].text == rows[0][1]
    assert all((found[i].text, found[i].n_removed_lines) == (f"{a}\n\n\n{b}", 4) for i, (a, b) in own.items() if i)
    assert all(found[i].text == text for i, text, _ in rows[16:])


def test_boilerplate_on_short_pages(spark):
    """A long notice over a few own words is cut; short articles whose copies were edited stay."""
    rnd = random.Random(6)
    words = lambda n: " ".join(f"w{rnd.randrange(9000)}" for _ in range(n))
    notice, article = words(60), [words(25) for _ in range(3)]
    own = {i: words(rnd.choice([5, 10])) for i in range(30)}
    copies = {i: "\n".join(a.replace(a.split()[12], f"edit{i}") if k == i % 3 else a for k, a in enumerate(article)) for i in range(30, 60)}
    rows = [(i, f"{notice}\n{a}", f"site{i}", "n", 1) for i, a in own.items()] + [(i, t, f"site{i}", "n", 1) for i, t in copies.items()]
    rows.append((99, "\n".join([notice] + [words(9) for _ in range(20_000)]), "site99", "n", 1))
    found = rows_by_id(without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string, line string, at int")))
    assert found[0].text == rows[0][1] and found[99].text == rows[-1][1].partition("\n")[2]
    assert all(found[i].text == a for i, a in own.items() if i)
    assert all(found[i].text == text for i, text in copies.items())


@pytest.mark.parametrize("sites", [3, 8])
def test_boilerplate_equals_counting_sites(spark, sites):
    """Pages with mostly own lines: a line goes exactly when it stands on enough sites."""
    rnd = random.Random(sites)
    shared = [f"shared line {i} {rnd.random()}" for i in range(12)]
    rows = []
    for i in range(150):
        lines = [f"own {i} {k} {rnd.random()} text" for k in range(6)] + rnd.sample(shared[: 1 + i % 12], min(3, 1 + i % 12))
        rnd.shuffle(lines)
        rows.append((i, "\n".join(lines), rnd.choice([None, *"abcdefghij"])))
    on, first = {}, {}
    for i, text, site in rows:
        for line in text.split("\n"):
            on.setdefault(line, set()).add(site)
            first.setdefault(line, i)
    found = rows_by_id(without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), sites=sites))
    for i, text, _ in rows:
        assert found[i].text == "\n".join(x for x in text.split("\n") if len(on[x]) < sites or first[x] == i)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA + ", source string")
    tests = spark.createDataFrame([], "item_id long, text string")
    for found in (
        exact_groups(none), near_duplicates(none), without_repeats(repeated_passages(none)), without_repeated_strings(none), verbatim_matches(none, tests), without_boilerplate(none)
    ):
        assert found.isEmpty()
