"""Access jobs against plain Python over all facilities and zones."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.operators import access
from carelens.operators import catchment as C
from carelens.plans import access as plans
from carelens.plans import catchments
from carelens.plans.base import current_facilities
from carelens.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_nearest_by_specialty(spark, folder):
    centres = access.zone_centres(tables.zone_shapes(spark, folder)).collect()
    kinds = {r.facility_id: r.specialty for r in current_facilities(spark, folder).collect()}
    places = defaultdict(list)
    for r in sorted(catchments.project_facility_points(spark, folder).collect(), key=lambda r: r.facility_id):
        if kinds[r.facility_id] is not None:
            places[kinds[r.facility_id]].append(r)
    found = {(r.zone_code, r.specialty): r for r in plans.nearest_by_specialty(spark, folder).collect()}
    assert len(found) == len(centres) * len(places)
    for kind, near in places.items():
        at = np.array([(r.x, r.y) for r in near])
        for z in centres:
            km = np.hypot(at[:, 0] - z.zx, at[:, 1] - z.zy) / 1000
            r = found[z.zone_code, kind]
            assert r.distance_km == pytest.approx(km.min(), rel=1e-9) and r.population == z.population
            assert r.facility_id in {near[i].facility_id for i in np.flatnonzero(km <= km.min() * (1 + 1e-9))}


def test_nearest_facility_may_be_on_another_continent(spark):
    square = [[[{"x": x, "y": y} for x, y in [(-100.0, 20.0), (-99.0, 20.0), (-99.0, 21.0)]]]]
    zones = spark.createDataFrame([("z", None, square), ("none", 1.0, [])], "zone_code string, population double, coords array<array<array<struct<x:double,y:double>>>>")
    rows = [("b", "Dental", 0.0, 0.0), ("a", "Dental", 0.0, 0.0), ("c", "General", 20.5, -99.5), ("d", None, 20.5, -99.5)]
    found = access.nearest_by_specialty(spark.createDataFrame(rows, "facility_id string, specialty string, lat double, lon double"), zones)
    assert {r.specialty: (r.facility_id, round(r.distance_km)) for r in found.collect()} == {"Dental": ("a", pytest.approx(12000, rel=0.3)), "General": ("c", 0)}


def pairs_and_facilities(spark, folder):
    facilities = C.catchment_facilities(current_facilities(spark, folder), None)
    pairs = C.zone_pairs(C.with_radius(facilities, 5), tables.zone_shapes(spark, folder)).collect()
    return pairs, {r.facility_id: r for r in facilities.collect()}


def test_rollout_equals_plain_greedy(spark, folder):
    pairs, facilities = pairs_and_facilities(spark, folder)
    zones, people = defaultdict(set), {}
    for p in pairs:
        zones[p.facility_id].add(p.zone_code)
        people[p.zone_code] = p.population or 0
    reached, expected = set(), []
    while len(expected) < 6:
        gain, who = min(((-sum(people[z] for z in codes - reached), f) for f, codes in zones.items()), default=(0, None))
        if gain == 0:
            break
        new = zones[who] - reached
        reached |= new
        expected.append((len(expected) + 1, who, facilities[who].state, len(new), -gain, sum(people[z] for z in reached)))
    found = plans.service_rollout_plan(spark, folder, k=6).collect()
    assert [tuple(r) for r in found] == expected
    assert plans.service_rollout_plan(spark, folder, radius_km=0).count() == 0


def test_rollout_leaves_out_only_facilities_that_no_step_can_choose(spark):
    """Towns 40 km apart, each with a facility in its centre and one that reaches fewer people."""
    corner = lambda x, y: [[[{"x": x + dx, "y": y + dy} for dx, dy in [(0, 0), (0.001, 0), (0.001, 0.001), (0, 0)]]]]
    zones, facilities = [], []
    for i in range(64):
        lon, lat = -104 + i % 8 * 0.4, 20 + i // 8 * 0.4
        zones += [(f"near{i}", 10.0 + i, corner(lon, lat)), (f"far{i}", 500.0, corner(lon + 0.03, lat))]
        facilities += [(f"centre{i}", "S", lat, lon), (f"edge{i}", "S", lat, lon - 0.03)]
    zones = spark.createDataFrame(zones, "zone_code string, population double, coords array<array<array<struct<x:double,y:double>>>>").withColumn("nse_score", F.lit(1.0))
    rows = C.with_radius(spark.createDataFrame(facilities, "facility_id string, state string, lat double, lon double"), 5)
    reach = C.catchment_scores(rows, zones, C.param_levels([5]), keep=("lat", "lon"))
    least = access.surely_added(reach, 2)
    found = access.rollout_plan(rows, zones, 2, C.param_levels([5])).collect()
    assert [(r.facility_id, r.added_population) for r in found] == [("centre63", 573.0), ("centre62", 572.0)]
    assert 500 < least <= 572 and reach.filter(F.col("population") >= least).count() < 64


def test_access_index_shares_out_all_consultations(spark, folder):
    pairs, facilities = pairs_and_facilities(spark, folder)
    residents = defaultdict(float)
    for p in pairs:
        residents[p.facility_id] += p.population or 0
    counting = {f for f, n in residents.items() if n > 0 and (facilities[f].consultations or 0) > 0}
    index, count = defaultdict(float), defaultdict(int)
    for p in pairs:
        if p.facility_id in counting:
            index[p.zone_code] += facilities[p.facility_id].consultations / residents[p.facility_id]
            count[p.zone_code] += 1
    found = plans.zone_access_index(spark, folder).collect()
    assert len(found) == tables.zone_shapes(spark, folder).select("zone_code").distinct().count()
    for r in found:
        assert r.n_facilities == count[r.zone_code] and r.access_index == pytest.approx(index[r.zone_code])
    total = sum(facilities[f].consultations for f in counting)
    assert sum((r.population or 0) * r.access_index for r in found) == pytest.approx(total)


def test_map_center_is_the_first_facility(spark, folder):
    state = C.catchment_facilities(current_facilities(spark, folder))
    first = min(state.collect(), key=lambda r: r.facility_id)
    assert [tuple(r) for r in catchments.catchment_map_center(spark, folder).collect()] == [(first.facility_id, first.lat, first.lon)]
