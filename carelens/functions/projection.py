"""Lambert conformal conic (two standard parallels, ellipsoidal) as Spark columns.

Formulas follow Snyder, *Map Projections: A Working Manual* (USGS 1987),
chapter 15, with the inverse latitude from the conformal-latitude series of
equation 3-5.  Everything is plain arithmetic on columns, so projection runs
inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LambertConic:
    """Parameters of a two-parallel Lambert conformal conic on an ellipsoid."""

    a: float
    inv_f: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float
    false_northing: float

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self.e
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        es = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

    @property
    def n(self) -> float:
        p1, p2 = math.radians(self.lat1), math.radians(self.lat2)
        return (math.log(self._m(p1)) - math.log(self._m(p2))) / (math.log(self._t(p1)) - math.log(self._t(p2)))

    @property
    def a_f(self) -> float:
        p1 = math.radians(self.lat1)
        return self.a * self._m(p1) / (self.n * self._t(p1) ** self.n)

    @property
    def rho0(self) -> float:
        return self.a_f * self._t(math.radians(self.lat0)) ** self.n


# Mexico's national conic (EPSG:6362): GRS80 ellipsoid, parallels 17.5 N and
# 29.5 N, origin 12 N 102 W, false easting 2,500,000 m, false northing 0.
MEXICO_LCC = LambertConic(
    a=6378137.0,
    inv_f=298.257222101,
    lat1=17.5,
    lat2=29.5,
    lat0=12.0,
    lon0=-102.0,
    false_easting=2500000.0,
    false_northing=0.0,
)


def forward(lon: Column, lat: Column, p: LambertConic = MEXICO_LCC):
    """(x, y) metres for longitude and latitude in degrees."""
    e, n = p.e, p.n
    phi = F.radians(lat)
    es = F.lit(e) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(e / 2))
    rho = F.lit(p.a_f) * F.pow(t, F.lit(n))
    theta = F.lit(n) * F.radians(lon - F.lit(p.lon0))
    x = F.lit(p.false_easting) + rho * F.sin(theta)
    y = F.lit(p.false_northing + p.rho0) - rho * F.cos(theta)
    return x, y


def polar(x: Column, y: Column, p: LambertConic = MEXICO_LCC):
    """(theta, chi) of projected metres: the angle on the cone and the conformal latitude, in radians."""
    dx = x - F.lit(p.false_easting)
    dy = F.lit(p.rho0) - (y - F.lit(p.false_northing))
    rho = F.sqrt(dx * dx + dy * dy)
    t = F.pow(rho / F.lit(p.a_f), F.lit(1.0 / p.n))
    return F.atan2(dx, dy), F.lit(math.pi / 2) - 2 * F.atan(t)


def from_polar(theta: Column, chi: Column, p: LambertConic = MEXICO_LCC):
    """(lon, lat) degrees for the values that :func:`polar` gives."""
    e = p.e
    lon = F.degrees(theta / F.lit(p.n)) + F.lit(p.lon0)
    e2, e4, e6, e8 = e**2, e**4, e**6, e**8
    c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
    c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
    c6 = 7 * e6 / 120 + 81 * e8 / 1120
    c8 = 4279 * e8 / 161280
    phi = (
        chi
        + F.lit(c2) * F.sin(2 * chi)
        + F.lit(c4) * F.sin(4 * chi)
        + F.lit(c6) * F.sin(6 * chi)
        + F.lit(c8) * F.sin(8 * chi)
    )
    return lon, F.degrees(phi)


def inverse(x: Column, y: Column, p: LambertConic = MEXICO_LCC):
    """(lon, lat) degrees for projected metres (cone constant n > 0)."""
    return from_polar(*polar(x, y, p), p)
