"""Shuffled shards: whole rows, equal counts, gapless slots, and an order unrelated to the input's."""

from collections import Counter

from carelens.llm.sharding import write_shards

SCHEMA = "doc_id long, text string, slot string, _key int"


def test_shards_hold_every_row_once(spark, tmp_path):
    texts = ["same"] * 300 + [None, "", "x" * 200_000] + [f"Té{i}" for i in range(700)]
    rows = [(i, t, "replaced", i % 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    shards = lambda name, **options: [tuple(r) for r in write_shards(docs, str(tmp_path / name), bucket_bytes=20_000, **options).collect()]
    found = shards("a", shards=5)
    assert sorted(r[:3] for r in found) == [(i, t, k) for i, t, _, k in rows]
    counts = Counter(r[3] for r in found)
    assert sorted(counts) == list(range(5)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r[4] for r in found if r[3] == shard) == list(range(n))
    assert sorted(found) == sorted(shards("b", shards=5)) != sorted(shards("c", shards=5, seed=1))
    order = [r[0] for r in sorted(found, key=lambda r: (r[3], r[4]))]
    rising = sum(a < b for a, b in zip(order, order[1:]))
    assert 0.4 * len(order) < rising < 0.6 * len(order)
    # Equal texts spread over all shards.
    assert min(Counter(r[3] for r in found if r[1] == "same").values()) > 30


def test_fewer_rows_than_shards(spark, tmp_path):
    schema = "doc_id long, text string"
    one = write_shards(spark.createDataFrame([(7, None)], schema), str(tmp_path / "one"))
    assert [tuple(r) for r in one.collect()] == [(7, None, 0, 0)]
    assert write_shards(spark.createDataFrame([], schema), str(tmp_path / "none")).count() == 0
