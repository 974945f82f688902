"""The Merkle manifest against a plain Python version, on small made-up documents."""

import hashlib

import pytest

from carelens.llm.manifest import build, verify

COLUMNS = ("doc_id", "lang", "text")


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def fold(nodes, at, changed):
    """The last node, the siblings met from node ``at``, and the last node if that one were ``changed``."""
    siblings = []
    while len(nodes) > 1:
        run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
        siblings += run[: at % 8] + run[at % 8 + 1 :]
        changed = digest(run[: at % 8] + [changed] + run[at % 8 + 1 :])
        nodes, at = [digest(nodes[i : i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], siblings, changed


def expected(rows, now):
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted(r for r in rows if r[1] == g) for g in groups}
    subroots = [fold([leaf(r) for r in trees[g]], 0, "")[0] for g in groups]
    for i, g in enumerate(groups):
        leaves = [leaf(r) for r in trees[g]]
        for at, row in enumerate(trees[g]):
            new = leaf(now[row[0]]) if row[0] in now else None
            subroot, low, changed = fold(leaves, at, new or "")
            root, high, changed = fold(subroots, i, changed)
            yield row[0], (leaves[at], subroot, root, digest(low + high), changed if new else None, new is not None and changed == root)


@pytest.mark.parametrize("broadcast_runs", [12, 50_000])
def test_proofs_equal_plain_python(spark, broadcast_runs):
    langs = [None, "", "de", "É"] + ["en"] * 9 + [f"x{i}" for i in range(9)]
    rows = [(i * 7 % 601, langs[i % len(langs)], None if i % 50 == 3 else f"Tex́t {i}" * (i % 4)) for i in range(600)]
    rows.append((700, "alone", "x" * 100_000))
    now = {r[0]: (r[0], r[1], "altered" if r[0] % 5 == 0 else r[2]) for r in rows if r[0] != 14}
    schema = "doc_id long, lang string, text string"
    frame = spark.createDataFrame([(*r, "extra") for r in rows], f"{schema}, digest string").repartition(5)
    current = spark.createDataFrame(list(now.values()), schema)
    found = {r[0]: tuple(r[1:]) for r in verify(build(frame, COLUMNS), current, COLUMNS, broadcast_runs=broadcast_runs).collect()}
    assert found == dict(expected(rows, now))


@pytest.mark.parametrize("n", [0, 1, 8, 9])
def test_few_documents(spark, n):
    rows = [(i, "en", "text") for i in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    manifest = build(frame, COLUMNS)
    found = {r[0]: tuple(r[1:]) for r in verify(manifest, frame, COLUMNS).collect()}
    assert found == dict(expected(rows, {r[0]: r for r in rows}))
    assert manifest.root is None if n == 0 else all(r[-1] for r in found.values())
