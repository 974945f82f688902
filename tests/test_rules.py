"""Small hand-built tables for the rules that the obvious Spark call gets wrong."""

import pytest
from pyspark.sql import functions as F

from carelens.functions.cleaning import MISSING_TOKENS, normalize_missing
from carelens.functions.filters import apply_filters
from carelens.functions.labels import nse_group, overloaded, staff_load
from carelens.operators import distributions as dist
from carelens.operators import summaries as S
from carelens.operators.current import clinic_current, extremes_by_facility
from carelens.operators.enrich import enrich_facilities
from carelens.schemas import CLINIC_ROWS, MUNICIPAL_STATS


def test_overload_rule(spark):
    rows = [
        ("Micro", 100.0, 1.0, False), ("Micro", 101.0, 1.0, True), ("Micro", 1.0, 0.0, True),
        ("Micro", 0.0, 0.0, False), ("Micro", None, 1.0, False), ("Large", 9999.0, 1.0, False),
        (None, 1.0, 0.0, False), ("Small", 151.0, 1.0, True), ("Medium", 200.0, 1.0, False),
        ("Micro", 5.0, -1.0, False), ("Micro", 5.0, None, False), ("micro", 500.0, 1.0, False),
    ]
    df = spark.createDataFrame(rows, "size_class string, c double, s double, want boolean")
    for r in df.select(overloaded(F.col("size_class"), F.col("c"), F.col("s")).alias("got"), "want").collect():
        assert r.got is r.want
    loads = df.select(staff_load(F.col("c"), F.col("s")).alias("l")).collect()
    assert loads[2].l is None and loads[0].l == 100.0


def test_nse_recoding(spark):
    df = spark.createDataFrame([("Medio",), ("Bajo-Alto",), ("Bajo-Medio",), ("ND",), (None,), ("Alto",)], "nse string")
    got = [r.g for r in df.select(nse_group(F.col("nse")).alias("g")).collect()]
    assert got == ["Medio-Alto", "Medio-Bajo", "Bajo", None, None, "Alto"]


def test_missing_tokens_and_nan(spark):
    df = spark.createDataFrame([("N/A", float("nan")), (" NA", 1.0), ("", None), ("nan", 2.0)], "s string, d double")
    got = [(r.s, r.d) for r in normalize_missing(df).collect()]
    assert got == [(None, None), (" NA", 1.0), (None, None), (None, 2.0)]


def test_only_whole_tokens_are_missing(spark):
    kept = ["ná", "Na", "NULL ", "None1", "Nané", "0", " ", "Nuevo León", "NA,N/A"]
    df = spark.createDataFrame([(s, s) for s in kept] + [(s, None) for s in [*MISSING_TOKENS, None]], "s string, want string")
    assert [r.s for r in normalize_missing(df.select("s")).collect()] == [r.want for r in df.collect()]


def test_merge_packs_the_values_of_a_row_once(spark, capsys):
    extremes_by_facility(spark.createDataFrame([], CLINIC_ROWS)).explain()
    assert capsys.readouterr().out.count("struct(state") == 1


def test_value_shares_drop_null_keys(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("a",), ("b",), ("c",)], "k string")
    got = {r.k: (r.n, r.pct) for r in S.value_shares(df, "k").collect()}
    assert got == {"a": (2, 40.0), "b": (2, 40.0), "c": (1, 20.0)}
    assert S.value_shares(df.filter("false"), "k").count() == 0


def test_fold_small_shares(spark):
    counts = spark.createDataFrame([("A", 91), ("B", 5), ("C", 3), ("D", 1)], "specialty string, n long")
    got = sorted((r.specialty, r.is_other, r.n) for r in S.fold_small_shares(counts, "specialty").collect())
    assert got == [("A", False, 91), ("B", False, 5), ("Others", True, 4)]
    none_small = spark.createDataFrame([("A", 50), ("B", 50)], "specialty string, n long")
    assert S.fold_small_shares(none_small, "specialty").count() == 2
    real_others = spark.createDataFrame([("Others", 60), ("B", 38), ("C", 2)], "specialty string, n long")
    got = sorted((r.specialty, r.is_other, r.n) for r in S.fold_small_shares(real_others, "specialty").collect())
    assert got == [("B", False, 38), ("Others", False, 60), ("Others", True, 2)]


def test_hazen_box_and_outliers(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 100]] + [("h", 3.0)], "g string, v double")
    box = {r.g: r for r in dist.box_summary(df, "g", "v").collect()}
    r = box["g"]
    assert (r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high) == (8, 2.5, 4.5, 6.5, 1.0, 7.0)
    h = box["h"]
    assert (h.n, h.q1, h.median, h.q3) == (1, 3.0, 3.0, 3.0)
    out = dist.box_outliers(df.withColumn("id", F.monotonically_increasing_id()), "g", "v", ["g", "v"]).collect()
    assert [(o.g, o.v) for o in out] == [("g", 100.0)]


def test_hazen_matches_brute_force_on_a_big_group(spark):
    import random

    rnd = random.Random(5)
    vals = [round(rnd.gauss(50, 20), 1) for _ in range(5000)] + [7.0] * 300
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double").repartition(5)
    r = dist.box_summary(df, "g", "v").first()
    xs = sorted(vals)
    n = len(xs)

    def hazen(p):
        h = min(max(n * p + 0.5, 1), n)
        lo = int(h)
        hi = min(lo + 1, n)
        return xs[lo - 1] + (h - lo) * (xs[hi - 1] - xs[lo - 1])

    assert r.q1 == pytest.approx(hazen(0.25)) and r.median == pytest.approx(hazen(0.5)) and r.q3 == pytest.approx(hazen(0.75))


def test_histogram_width_and_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in range(80)], "v double")
    bins = dist.histogram(df, "v").orderBy("bin_start").collect()
    assert len(bins) == 16 and bins[0].bin_start == 0.0 and bins[0].bin_end == 5.0
    assert sum(b.n for b in bins) == 80
    gap = spark.createDataFrame([(0.0,), (0.0,), (40.0,)], "v double")
    b2 = dist.histogram(gap, "v").orderBy("bin_start").collect()
    assert [b.n for b in b2 if b.n] == [2, 1] and len(b2) == 9, "width 5: strictly above 40 / 20"
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    b3 = dist.histogram(const, "v").collect()
    assert [(b.bin_start, b.bin_end, b.n) for b in b3] == [(3.0, 4.0, 2)]
    assert dist.histogram(const.filter("false"), "v").count() == 0


def test_null_safe_name_join(spark):
    base = [None] * len(CLINIC_ROWS.fields)
    idx = {f.name: i for i, f in enumerate(CLINIC_ROWS.fields)}

    def clinic(fid, state, muni):
        r = list(base)
        r[idx["facility_id"]], r[idx["state"]], r[idx["municipality"]] = fid, state, muni
        import datetime as dt

        r[idx["snapshot_at"]] = r[idx["loaded_at"]] = dt.datetime(2024, 1, 1)
        r[idx["source_file"]] = "f.csv"
        return tuple(r)

    left = spark.createDataFrame([clinic("1", "S", "x"), clinic("2", None, None)], CLINIC_ROWS)
    right = spark.createDataFrame(
        [("S", "x", "01", "001", 1.0, 1.0, 1.0, 1.0), (None, None, "02", "002", 1.0, 1.0, 1.0, 1.0),
         (None, None, "03", "003", 1.0, 1.0, 1.0, 1.0), ("S ", "x", "04", "004", 1.0, 1.0, 1.0, 1.0)],
        MUNICIPAL_STATS,
    )
    out = enrich_facilities(clinic_current(left), right)
    assert out.count() == 3


def test_filters_off_values(spark):
    df = spark.createDataFrame([("A", "Bajo", "Dental"), ("B", "Alto", "General")], "state string, nse_group string, specialty string")
    assert apply_filters(df, "Todos", "", None).count() == 2
    assert apply_filters(df, "A").count() == 1
    assert apply_filters(df, "a").count() == 0


def _hazen_box(values):
    xs, n = sorted(values), len(values)

    def at(p):
        h = min(max(n * p + 0.5, 1), n)
        low = int(h)
        return xs[low - 1] + (h - low) * (xs[min(low + 1, n) - 1] - xs[low - 1])

    q1, median, q3 = at(0.25), at(0.5), at(0.75)
    reach = 1.5 * (q3 - q1)
    return n, q1, median, q3, min(x for x in xs if x >= q1 - reach), max(x for x in xs if x <= q3 + reach)


def test_boxes_with_one_dominant_group(spark):
    import random

    rnd = random.Random(11)
    groups = {
        "big": [rnd.lognormvariate(3, 2) for _ in range(30_000)] + [5.0] * 4000,
        "far apart": [10.0**e for e in range(-300, 300)],
        "few": [3.0, 1.0, 2.0, 2.0],
        "two": [1.0, 2.0],
        "infinite": [1.0, 2.0, float("inf")],
    }
    rows = [(g, v) for g, values in groups.items() for v in values] + [(None, 1.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    counts = dist.counted_values(df, "g", "v")
    picked = dist.values_at_ranks(counts, "g", "v", lambda n: F.array(F.lit(1).cast("long"), n)).select("g", F.explode("ranks").alias("r"), "v")
    want = {(g, r, sorted(values)[r - 1]) for g, values in groups.items() for r in (1, len(values))}
    assert set(map(tuple, picked.collect())) == want
    del groups["infinite"]
    boxes = {r.g: tuple(r)[1:] for r in dist.box_summary(df.filter("g != 'infinite'"), "g", "v").collect()}
    assert boxes.keys() == groups.keys()
    for g, values in groups.items():
        assert boxes[g] == pytest.approx(_hazen_box(values)), g


def test_boxes_do_not_shuffle_values_on_the_group(spark, sf0001):
    """Only counting shuffles values; quartiles and fences reach them by broadcast."""
    from carelens.plans import reports

    for job in (reports.age_box, reports.age_box_outliers):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    from carelens.plans import facilities

    jobs = [facilities.late_row_report, facilities.clinic_as_of, facilities.facility_churn]
    utc = [sorted(map(tuple, j(spark, sf0001).collect())) for j in jobs]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        other = [sorted(map(tuple, j(spark, sf0001).collect())) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert other == utc
