"""Catchment geometry: projection points, rings, containment against brute force, scoring rules."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.functions.geometry import catchment_ring, unproject_points
from carelens.functions.projection import forward, inverse
from carelens.operators import catchment as C
from carelens.plans import catchments
from carelens.schemas import ZONE_SHAPES


def test_projection_known_points(spark):
    df = spark.createDataFrame([(-102.0, 12.0), (-100.3, 25.7)], "lon double, lat double")
    x, y = forward(F.col("lon"), F.col("lat"))
    got = df.select(x.alias("x"), y.alias("y")).collect()
    assert got[0].x == pytest.approx(2500000.0, abs=1e-6) and got[0].y == pytest.approx(0.0, abs=1e-6)
    assert got[1].x == pytest.approx(2669816.297, abs=1e-3) and got[1].y == pytest.approx(1517766.823, abs=1e-3)


def test_inverse_round_trip(spark):
    pts = [(-117.0, 32.5), (-86.7, 21.1), (-100.3, 25.7), (-92.1, 14.6)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    x, y = forward(F.col("lon"), F.col("lat"))
    lon2, lat2 = inverse(x, y)
    for r in df.select("lon", "lat", lon2.alias("lon2"), lat2.alias("lat2")).collect():
        assert abs(r.lon - r.lon2) < 1e-9 and abs(r.lat - r.lat2) < 1e-9


def test_ring_points_are_converted_once_and_exactly(spark):
    points = spark.createDataFrame([(2.6e6, 1.5e6), (1.2e6, 2.3e6), (2.5e6, 0.0)], "x double, y double")
    lon, lat = inverse(F.col("x"), F.col("y"))
    got = points.select(unproject_points(F.array(F.struct("x", "y")))[0].alias("p"), lon.alias("lon"), lat.alias("lat")).collect()
    assert all((r.p.x, r.p.y) == (r.lon, r.lat) for r in got)
    ring = points.select(catchment_ring(F.col("x"), F.col("y"), F.lit(5000.0)).alias("ring"))
    plan = ring._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count("atan2(") == 1 and plan.count("atan(") == 1


def test_ring_shape_and_area(spark):
    fac = spark.createDataFrame([("F1", 25.7, -100.3), ("F0", 0.0, 0.0)], "facility_id string, lat double, lon double")
    poly = C.catchment_polygons(C.with_radius(fac, 5)).orderBy("facility_id").collect()
    assert len(poly) == 2, "coordinates (0, 0) still get a ring"
    r = poly[1]
    assert len(r.ring) == 65
    assert r.area_km2 == pytest.approx(78.413712, abs=1e-6)
    assert r.ring[0].x > r.lon and abs(r.ring[0].y - r.lat) < 1e-3, "starts due east"
    assert r.ring[16].y < r.lat, "runs clockwise (a quarter turn goes south)"
    assert abs(r.ring[0].x - r.ring[64].x) < 1e-9 and abs(r.ring[0].y - r.ring[64].y) < 1e-9


@pytest.mark.parametrize("radius", [None, 0, -1])
def test_invalid_radius_gives_empty_typed_results(spark, sf0001, radius):
    for job in (catchments.catchment_polygons, catchments.catchment_scores, catchments.catchment_zone_pairs):
        df = job(spark, sf0001, radius_km=radius)
        assert df.count() == 0
    assert catchments.catchment_scores(spark, sf0001, radius_km=None).columns == [
        "facility_id", "lat", "lon", "zone_count", "population", "weighted_score"
    ]


def _brute_force_pairs(polys, zones, tol=1e-7):
    """All (facility, zone) pairs by an exact test with every edge; returns (sure, possible)."""
    sure, possible = set(), set()
    zone_pts = {}
    for z in zones:
        if z.coords is None:
            continue
        pts = [(p.x, p.y) for poly in z.coords for ring in poly for p in ring]
        if pts:
            zone_pts[z.zone_code] = np.array(pts)
    for f in polys:
        ring = np.array([(p.x, p.y) for p in f.ring])
        a, b = ring[:-1], ring[1:]
        d = b - a
        norm = np.hypot(d[:, 0], d[:, 1])
        for code, pts in zone_pts.items():
            cross = d[None, :, 0] * (pts[:, None, 1] - a[None, :, 1]) - d[None, :, 1] * (pts[:, None, 0] - a[None, :, 0])
            dist = cross / norm[None, :]
            if (dist <= -tol).all():
                sure.add((f.facility_id, code))
            if (dist <= tol).all():
                possible.add((f.facility_id, code))
    return sure, possible


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("radius", [1.0, 5.0, 20.0])
def test_grid_join_equals_all_pairs(spark, folder, radius):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    polys = catchments.catchment_polygons(spark, tables_dir, radius_km=radius).collect()
    zones = spark.read.parquet(f"{tables_dir}/zone_shapes.parquet").dropDuplicates(["zone_code"]).collect()
    got = {(r.facility_id, r.zone_code) for r in catchments.catchment_zone_pairs(spark, tables_dir, radius_km=radius).collect()}
    sure, possible = _brute_force_pairs(polys, zones)
    assert sure <= got <= possible
    assert len(got) == catchments.catchment_zone_pairs(spark, tables_dir, radius_km=radius).count(), "no duplicates"


def test_very_large_catchments(spark, sf0001):
    # Edges of such a ring are up to 150 km long and bend by hundreds of metres in the projection.
    fac = spark.createDataFrame([("north", 31.0, -115.0), ("south", 16.0, -92.0)], "facility_id string, lat double, lon double")
    fac = C.with_radius(fac, 1500)
    zones = spark.read.parquet(f"{sf0001}/zone_shapes.parquet").dropDuplicates(["zone_code"])
    ring_points = C.catchment_polygons(fac).select(F.explode("ring").alias("p")).select("p.*").collect()
    # Small made-up zones all along the rings, beside the real ones.
    near = [(f"r{i}", 1.0, 1.0, "Bajo", "Polygon", _square(p.x + dx, p.y, 0.001)) for i, p in enumerate(ring_points) for dx in (-0.003,)]
    mid = [(f"m{i}", 1.0, 1.0, "Bajo", "Polygon", _square((a.x + b.x) / 2 - 0.001, (a.y + b.y) / 2, 0.001)) for i, (a, b) in enumerate(zip(ring_points, ring_points[1:])) if i % 65 != 64]
    zones = zones.unionByName(spark.createDataFrame(near + mid, ZONE_SHAPES))
    got = {(r.facility_id, r.zone_code) for r in C.zone_pairs(fac, zones).collect()}
    sure, possible = _brute_force_pairs(C.catchment_polygons(fac).collect(), zones.collect())
    assert len(sure) > 60 and sure <= got <= possible


def _square(x0, y0, s):
    return [[[{"x": x0, "y": y0}, {"x": x0 + s, "y": y0}, {"x": x0 + s, "y": y0 + s}, {"x": x0, "y": y0 + s}, {"x": x0, "y": y0}]]]


def test_containment_edge_cases(spark):
    fac = spark.createDataFrame([("A", 25.7, -100.3), ("B", 25.7, -100.29)], "facility_id string, lat double, lon double")
    zones = spark.createDataFrame(
        [
            ("inside_both", 10.0, 2.0, "Bajo", "Polygon", _square(-100.296, 25.699, 0.002)),
            ("crossing", 10.0, 2.0, "Bajo", "Polygon", _square(-100.36, 25.69, 0.02)),
            ("multi_part_out", 10.0, 2.0, "Bajo", "MultiPolygon", _square(-100.301, 25.699, 0.002) + _square(-100.5, 25.7, 0.002)),
            ("empty", 10.0, 2.0, "Bajo", "Polygon", []),
            ("null_geom", 10.0, 2.0, "Bajo", None, None),
        ],
        ZONE_SHAPES,
    )
    pairs = C.zone_pairs(C.with_radius(fac, 5), zones).collect()
    got = sorted((r.facility_id, r.zone_code) for r in pairs)
    assert got == [("A", "inside_both"), ("B", "inside_both")]
    covered = C.covered_zones(C.covered_codes(C.with_radius(fac, 5), zones, [5]), zones).collect()
    assert [r.zone_code for r in covered] == ["inside_both"]


def test_weighted_score_rules(spark):
    # Zones placed right at the facility so that containment is certain.
    fac = spark.createDataFrame(
        [("a", 25.7, -100.3), ("b", 26.7, -100.3), ("c", 27.7, -100.3), ("d", 28.7, -100.3), ("e", 29.7, -100.3)],
        "facility_id string, lat double, lon double",
    )
    rows = [
        ("a1", 100.0, 2.0, -100.3, 25.7), ("a2", 300.0, 6.0, -100.3005, 25.7005),
        ("b1", 100.0, 2.0, -100.3, 26.7), ("b2", 300.0, None, -100.3005, 26.7005),
        ("c1", 100.0, 2.0, -100.3, 27.7), ("c2", None, 6.0, -100.3005, 27.7005),
        ("d1", 0.0, 2.0, -100.3, 28.7),
    ]
    zones = spark.createDataFrame(
        [(code, pop, score, "Bajo", "Polygon", _square(x, y, 0.0004)) for code, pop, score, x, y in rows], ZONE_SHAPES
    )
    out = {r.facility_id: r for r in C.catchment_scores(C.with_radius(fac, 5), zones).collect()}
    assert out["a"].weighted_score == pytest.approx(5.0)
    assert out["b"].weighted_score == pytest.approx(0.5)
    assert out["c"].weighted_score == pytest.approx(2.0)
    assert out["d"].weighted_score == 0.0 and out["d"].zone_count == 1
    assert out["e"].weighted_score == 0.0 and out["e"].zone_count == 0 and out["e"].population == 0.0


def test_radius_sweep_never_loses_zones(spark, sf0001):
    rows = catchments.catchment_radius_sweep(spark, sf0001).collect()
    by = {}
    for r in rows:
        by.setdefault(r.facility_id, {})[r.radius_km] = r.zone_count
    assert by
    for counts in by.values():
        assert counts[1.0] <= counts[5.0] <= counts[20.0]


def test_contributions_sum_to_score(spark, sf0001):
    contrib = catchments.zone_contributions(spark, sf0001).groupBy("facility_id").agg(
        F.coalesce(F.sum("contribution"), F.lit(0.0)).alias("s")
    )
    scores = catchments.catchment_scores(spark, sf0001)
    for r in scores.join(contrib, "facility_id").collect():
        assert r.s == pytest.approx(r.weighted_score, abs=1e-9)


def test_zone_area_of_unit_square(spark):
    zones = spark.createDataFrame(
        [("sq", 1.0, 1.0, "Bajo", "Polygon", _square(-100.3, 25.7, 0.01)), ("none", 1.0, 1.0, "Bajo", None, None),
         ("empty", 1.0, 1.0, "Bajo", "Polygon", [])],
        ZONE_SHAPES,
    )
    from carelens.functions.geometry import polygons_area, project_points

    projected = F.transform("coords", lambda poly: F.transform(poly, lambda ring: project_points(ring)))
    got = {r.zone_code: r.a for r in zones.select("zone_code", (polygons_area(projected) / 1e6).alias("a")).collect()}
    # 0.01 degree square near 25.7 N on GRS80 is 1.00371 km by 1.10784 km on the
    # ellipsoid; the conic's scale there is 0.99525, so the planar area shrinks by its square.
    assert got["sq"] == pytest.approx(1.00371 * 1.10784 * 0.99525**2, rel=2e-3)
    assert got["none"] is None and got["empty"] == 0.0
    assert math.isfinite(got["sq"])


def test_uncovered_population_against_all_pairs(spark, sf0001):
    polys = catchments.catchment_polygons(spark, sf0001, state=None).collect()
    zones = spark.read.parquet(f"{sf0001}/zone_shapes.parquet").dropDuplicates(["zone_code"]).collect()
    sure, possible = _brute_force_pairs(polys, zones)
    got = {(r.state_code, r.municipality_code): r for r in catchments.uncovered_population(spark, sf0001).collect()}
    placed = [z for z in zones if z.coords is not None and any(len(ring) for poly in z.coords for ring in poly)]
    assert sum(r.zones for r in got.values()) == len(placed)
    covered_sure = {code for _, code in sure}
    covered_possible = {code for _, code in possible}
    for (st, mu), r in got.items():
        mine = [z for z in placed if z.zone_code[:2] == st and z.zone_code[2:5] == mu]
        assert r.zones == len(mine)
        lo = sum(1 for z in mine if z.zone_code not in covered_possible)
        hi = sum(1 for z in mine if z.zone_code not in covered_sure)
        assert lo <= r.uncovered_zones <= hi
        assert r.uncovered_population <= r.population + 1e-9


def test_coverage_by_radius(spark, sf0001):
    rows = catchments.coverage_by_radius(spark, sf0001).collect()
    got = {(r.state_code, r.radius_km): r for r in rows}
    zones = spark.read.parquet(f"{sf0001}/zone_shapes.parquet").dropDuplicates(["zone_code"]).collect()
    people = {z.zone_code: z.population or 0 for z in zones}
    states = {code[:2] for code in people}
    assert len(rows) == len(got) and set(got) == {(state, radius) for state in states for radius in (1.0, 5.0, 20.0)}
    sure, possible = _brute_force_pairs(catchments.catchment_polygons(spark, sf0001, state=None, radius_km=5).collect(), zones)
    for state in states:
        low, high = (sum(people[code] for code in {c for _, c in pairs} if code[:2] == state) for pairs in (sure, possible))
        r = got[state, 5.0]
        assert abs(r.population - sum(n for code, n in people.items() if code[:2] == state)) < 1e-6
        assert low - 1e-6 <= r.covered_population <= high + 1e-6
        assert got[state, 1.0].covered_population <= r.covered_population <= got[state, 20.0].covered_population
        assert r.covered_share == (r.covered_population / r.population if r.population else None)
