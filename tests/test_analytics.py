"""Approximate summaries, sampling and clustering checked against exact answers."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelens.functions.labels import overloaded
from carelens.operators import sketches
from carelens.plans import analytics
from carelens.plans.base import current_facilities


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tdir(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_approx_quartiles_rank_error(spark, tdir):
    cur = current_facilities(spark, tdir).filter(F.col("specialty").isNotNull() & F.col("consultations").isNotNull())
    values = {}
    for r in cur.select("specialty", "consultations").collect():
        values.setdefault(r.specialty, []).append(r.consultations)
    got = analytics.approx_consultation_quantiles(spark, tdir).collect()
    assert {r.specialty for r in got} == set(values)
    for r in got:
        vs = values[r.specialty]
        n = len(vs)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in vs
            assert sum(v <= q for v in vs) >= (p - 0.01) * n
            assert sum(v >= q for v in vs) >= (1 - p - 0.01) * n


def test_approx_distinct_cities(spark, tdir):
    cur = current_facilities(spark, tdir)
    exact = {r.state: r.e for r in cur.filter(F.col("state").isNotNull()).groupBy("state").agg(F.countDistinct("city").alias("e")).collect()}
    got = {r.state: r.cities for r in analytics.approx_distinct_cities(spark, tdir).collect()}
    assert set(got) == set(exact)
    for s, e in exact.items():
        assert abs(got[s] - e) <= max(1, 0.05 * e)


def test_top_overloaded_cities_bounds(spark, tdir):
    cur = current_facilities(spark, tdir)
    over = cur.filter(overloaded(F.col("size_class"), F.col("consultations"), F.col("staff")) & F.col("city").isNotNull())
    c = Counter(r.city for r in over.select("city").collect())
    total = sum(c.values())
    got = analytics.approx_top_overloaded_cities(spark, tdir).collect()
    assert len(got) == min(10, len(c))
    for r in got:
        assert c[r.city] - 0.001 * total <= r.n <= c[r.city]
    tenth = sorted(c.values(), reverse=True)[min(9, len(c) - 1)]
    must = {x for x, v in c.items() if v > tenth + 0.002 * total}
    assert must <= {r.city for r in got}


def test_misra_gries_with_a_hot_value(spark):
    # Made-up city names: one holds a third of the rows, the rest are spread thin.
    rows = [("Hot",)] * 3000 + [(f"city{i % 3000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "city string").repartition(7)
    est = {r.city: r.n for r in sketches.frequent_items(df, "city", k=50).collect()}
    n = len(rows)
    assert 3000 - n / 51 <= est["Hot"] <= 3000
    for city, v in est.items():
        true = 3000 if city == "Hot" else 2
        assert v <= true


def test_sample_is_a_subset_of_plausible_size(spark, tdir):
    base = current_facilities(spark, tdir)
    n = base.count()
    got = analytics.facility_points_sample(spark, tdir)
    k = got.count()
    p = 0.01
    assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    assert got.select("facility_id").distinct().count() == k
    cols = ["facility_id", "lat", "lon", "size_class", "consultations"]
    assert got.exceptAll(base.select(*cols)).count() == 0


def test_standardized_features_moments(spark, tdir):
    z = analytics.standardized_features(spark, tdir)
    for c in ["z_consultations", "z_staff", "z_low_income_pct", "z_age_years"]:
        m, v = z.agg(F.avg(c), F.var_pop(c)).first()
        assert abs(m) < 1e-9
        assert abs(v - 1) < 1e-9 or abs(v) < 1e-12


def test_clusters_are_stable(spark, sf0001):
    z = analytics.standardized_features(spark, sf0001)
    cl = analytics.facility_clusters(spark, sf0001, k=5)
    cols = ["z_consultations", "z_staff", "z_low_income_pct", "z_age_years"]
    rows = z.join(cl, "facility_id").collect()
    assert len(rows) == z.count()
    groups = {}
    for r in rows:
        groups.setdefault(r.cluster, []).append([r[c] for c in cols])
    assert len(groups) == 5
    centres = {g: [sum(v[i] for v in vs) / len(vs) for i in range(4)] for g, vs in groups.items()}
    for r in rows:
        p = [r[c] for c in cols]
        d = {g: sum((a - b) ** 2 for a, b in zip(p, ctr)) for g, ctr in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-6
