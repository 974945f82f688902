"""Zone geometry checks and areas against plain Python."""

import os

import pytest

from carelens.functions.projection import MEXICO_LCC as P
from carelens.plans import catchments, facilities
from carelens.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tdir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _signed(ring):
    s = 0.0
    x0, y0 = ring[0]
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        s += (ax - x0) * (by - y0) - (bx - x0) * (ay - y0)
    return s / 2 if len(ring) >= 3 else 0.0


def _issue(z, seen):
    if z.coords is None:
        return "null_geometry"
    rings = [[(p.x, p.y) for p in ring] for poly in z.coords for ring in poly]
    if sum(len(r) for r in rings) == 0:
        return "empty"
    if any(len(r) < 4 or r[0] != r[-1] for r in rings):
        return "open_ring"
    if any(len(poly) > 0 and _signed([(p.x, p.y) for p in poly[0]]) < 0 for poly in z.coords):
        return "clockwise"
    key = repr(tuple(z))
    if key in seen:
        return "repeat"
    seen.add(key)
    return None


def test_zone_geometry_validate(spark, tdir):
    zones = tables.zone_shapes(spark, tdir).collect()
    want, seen = [], set()
    for z in sorted(zones, key=repr):
        want.append((z.zone_code, _issue(z, seen)))
    got = [(r.zone_code, r.issue) for r in facilities.zone_geometry_validate(spark, tdir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _forward(lon, lat):
    import math

    e, n = P.e, P.n
    phi = math.radians(lat)
    es = e * math.sin(phi)
    t = math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)
    rho = P.a_f * t**n
    th = n * math.radians(lon - P.lon0)
    return P.false_easting + rho * math.sin(th), P.rho0 - rho * math.cos(th)


def test_zone_areas(spark, tdir):
    got = {r.zone_code: r.area_km2 for r in catchments.zone_areas(spark, tdir).collect()}
    for z in tables.zone_shapes(spark, tdir).dropDuplicates(["zone_code"]).collect():
        if z.coords is None:
            assert got[z.zone_code] is None
            continue
        total = 0.0
        for poly in z.coords:
            rings = [[_forward(p.x, p.y) for p in ring] for ring in poly]
            if rings:
                total += abs(_signed(rings[0])) - sum(abs(_signed(r)) for r in rings[1:])
        assert got[z.zone_code] == pytest.approx(total / 1e6, rel=1e-9, abs=1e-12)
