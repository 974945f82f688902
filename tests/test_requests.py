"""Request-log jobs against brute-force Python over the same rows."""

import os

import pytest
from pyspark.sql import functions as F

from carelens.functions.labels import NSE_GROUPS
from carelens.plans import catchments, requests
from carelens.plans.base import current_facilities
from carelens.sources import tables

MAP = "dashboard6"
TABS = {f"dashboard{i}" for i in range(1, 7)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tdir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _requests(spark, tdir):
    seen = {}
    for r in tables.dashboard_requests(spark, tdir).collect():
        seen[r.request_id] = r
    return list(seen.values())


def _served(tab):
    return tab if tab in TABS else "dashboard1"


def _on(v):
    return v if v not in (None, "", "Todos") else None


def test_cache_replay_brute_force(spark, tdir):
    reqs = [r for r in _requests(spark, tdir) if _served(r.tab) != MAP]
    by_key = {}
    for r in reqs:
        by_key.setdefault((r.state_filter, r.nse_filter, r.specialty_filter), []).append(r)
    want = {}
    for rs in by_key.values():
        rs.sort(key=lambda r: (r.requested_at, r.request_id))
        last_miss = None
        for r in rs:
            if last_miss is None or (r.requested_at - last_miss).total_seconds() >= 600:
                want[r.request_id] = False
                last_miss = r.requested_at
            else:
                want[r.request_id] = True
    got = {r.request_id: r.cache_hit for r in requests.request_cache_misses(spark, tdir).collect()}
    assert got == want


def test_cache_hits_by_key(spark, tdir):
    for lifetime in (600, 60):
        last, want = {}, {}
        for r in sorted(_requests(spark, tdir), key=lambda r: (r.requested_at, r.request_id)):
            if _served(r.tab) == MAP:
                continue
            key = (r.state_filter, r.nse_filter, r.specialty_filter)
            hit = key in last and (r.requested_at - last[key]).total_seconds() < lifetime
            if not hit:
                last[key] = r.requested_at
            hits, misses = want.get(key, (0, 0))
            want[key] = hits + hit, misses + (not hit)
        rows = requests.request_cache_misses_by_key(spark, tdir, lifetime).collect()
        assert {tuple(r[:3]): (r.hits, r.misses) for r in rows} == want
        assert len(rows) == len(want)
        assert all(r.requests == r.hits + r.misses and r.hit_rate == r.hits / r.requests for r in rows)


def test_facility_counts_brute_force(spark, tdir):
    cur = current_facilities(spark, tdir).select("state", "nse", "specialty").collect()
    rows = [(c.state, NSE_GROUPS.get(c.nse) if c.nse is not None else None, c.specialty) for c in cur]
    got = {r.request_id: r.n_facilities for r in requests.request_facility_counts(spark, tdir).collect()}
    want = {}
    for r in _requests(spark, tdir):
        if _served(r.tab) == MAP:
            continue
        f = (_on(r.state_filter), _on(r.nse_filter), _on(r.specialty_filter))
        want[r.request_id] = sum(all(v is None or v == x for v, x in zip(f, row)) for row in rows)
    assert got == want


def test_requested_radius_scores_match_single_radius(spark, sf0001):
    got = requests.requested_radius_scores(spark, sf0001)
    radii = [r.radius_km for r in got.select("radius_km").distinct().collect()]
    maps = [r for r in _requests(spark, sf0001) if _served(r.tab) == MAP and r.radius_km is not None and r.radius_km > 0]
    assert sorted(radii) == sorted({r.radius_km for r in maps})
    for radius in sorted(radii)[:3]:
        one = catchments.catchment_scores(spark, sf0001, radius_km=radius).select("facility_id", "zone_count", "weighted_score")
        mine = got.filter(F.col("radius_km") == radius).select("facility_id", "zone_count", "weighted_score")
        assert one.exceptAll(mine).count() == 0 and mine.exceptAll(one).count() == 0
        n = got.filter(F.col("radius_km") == radius).select("n_requests").first()[0]
        assert n == sum(1 for r in maps if r.radius_km == radius)


def test_cache_replay_busy_key_across_partitions(spark):
    # Made-up request log: one key requested every 1 to 400 seconds for hours,
    # so its timeline never pauses and spans every partition; plus other keys.
    import datetime as dt
    import random

    from carelens.operators import requests as R
    from carelens.schemas import DASHBOARD_REQUESTS

    rnd = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows, t, rid = [], 0.0, 0
    for _ in range(3000):
        t += rnd.choice([1, 5, 30, 120, 250, 400, 599, 600, 601])
        rid += 1
        at = start + dt.timedelta(seconds=t)
        rows.append((rid, 1, at, at, "dashboard2", "Todos", "Todos", "Todos", None, None))
    for i in range(400):
        rid += 1
        at = start + dt.timedelta(seconds=rnd.uniform(0, t))
        key = rnd.choice([(None, "Bajo", "Dental"), ("", "Todos", None), ("Nuevo León", "Todos", "Todos")])
        rows.append((rid, 2, at, at, "dashboard1", *key, None, None))
    df = spark.createDataFrame(rows, DASHBOARD_REQUESTS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        got = {r.request_id: r.cache_hit for r in R.cache_replay(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    by_key = {}
    for r in rows:
        by_key.setdefault(r[5:8], []).append(r)
    want = {}
    for rs in by_key.values():
        rs.sort(key=lambda r: (r[2], r[0]))
        last = None
        for r in rs:
            miss = last is None or (r[2] - last).total_seconds() >= 600
            want[r[0]] = not miss
            if miss:
                last = r[2]
    assert got == want
