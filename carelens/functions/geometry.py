"""Geometry on nested-array columns: catchment rings, areas and containment.

A point is ``struct<x, y>`` (x is longitude or easting), a ring is an array of
points, and a zone is ``array<array<ring>>`` (polygons, then rings with the
exterior first).  All functions return Spark columns; higher-order functions
(``transform``, ``forall``, ``aggregate``) stay on the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.functions.projection import MEXICO_LCC, LambertConic, forward, from_polar, polar

# Segments of the polygon that stands in for a circular catchment.
CIRCLE_SEGMENTS = 64


def point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def circle_area_km2(radius_m: Column, segments: int = CIRCLE_SEGMENTS) -> Column:
    """Area of the regular polygon with vertices on the circle: (k/2) sin(2π/k) r²."""
    return F.lit(segments / 2 * math.sin(2 * math.pi / segments)) * radius_m * radius_m / F.lit(1e6)


def catchment_ring(
    cx: Column, cy: Column, radius_m: Column, segments: int = CIRCLE_SEGMENTS, proj: LambertConic = MEXICO_LCC
) -> Column:
    """Ring of ``segments + 1`` lon/lat points around projected centre (cx, cy).

    Point i is the centre plus r·(cos(-2πi/k), sin(-2πi/k)) in the projected
    plane, converted back to degrees: it starts due east and runs clockwise.
    """
    step = -2 * math.pi / segments

    def vertex(i):
        ang = i.cast("double") * F.lit(step)
        return point(cx + radius_m * F.cos(ang), cy + radius_m * F.sin(ang))

    return unproject_points(F.transform(F.sequence(F.lit(0), F.lit(segments)), vertex), proj)


def all_vertices(coords: Column) -> Column:
    """Every vertex of every ring of every polygon, as one array of points."""
    return F.flatten(F.flatten(coords))


def project_points(points: Column, proj: LambertConic = MEXICO_LCC) -> Column:
    """Project an array of lon/lat points to an array of (x, y) metres."""

    def one(p):
        x, y = forward(p["x"], p["y"], proj)
        return point(x, y)

    return F.transform(points, one)


def unproject_points(points: Column, proj: LambertConic = MEXICO_LCC) -> Column:
    """Convert an array of (x, y) metres back to lon/lat points.

    Spark works out every mention of an expression inside a higher-order
    function anew, so the polar form that the result refers to several times
    gets a pass of its own.
    """

    def cone(p):
        theta, chi = polar(p["x"], p["y"], proj)
        return F.struct(theta.alias("theta"), chi.alias("chi"))

    return F.transform(F.transform(points, cone), lambda p: point(*from_polar(p["theta"], p["chi"], proj)))


def polygon_slack(px: Column, py: Column, cx: Column, cy: Column, radius_m: Column, segments: int = CIRCLE_SEGMENTS) -> Column:
    """How far (metres) a projected point lies outside the projected regular polygon.

    With δ = 2π/k the polygon edge in the direction θ of the point is at
    distance r·cos(δ/2) / cos(pmod(θ, δ) - δ/2) from the centre, so the point
    is inside when d·cos(pmod(θ, δ) - δ/2) - r·cos(δ/2) <= 0.
    """
    delta = 2 * math.pi / segments
    dx, dy = px - cx, py - cy
    d = F.sqrt(dx * dx + dy * dy)
    theta = F.atan2(dy, dx)
    return d * F.cos(F.pmod(theta, F.lit(delta)) - F.lit(delta / 2)) - radius_m * F.lit(math.cos(delta / 2))


def inside_lonlat_ring(points: Column, cx: Column, cy: Column, radius_m: Column, segments: int = CIRCLE_SEGMENTS) -> Column:
    """Exact test: every projected point lies inside the catchment ring, edges straight in lon/lat.

    A point is inside when a line from it due east crosses the ring an odd
    number of times; this also holds for very large rings, which need not be
    convex in lon/lat.  The ring is rebuilt from the projected centre, as only
    the few zones close to its edge get here.
    """
    ring = catchment_ring(cx, cy, radius_m, segments)
    edges = F.zip_with(F.slice(ring, 1, segments), F.slice(ring, 2, segments), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def inside(p, edges):
        def crossed(e):
            a, b = e["a"], e["b"]
            spans = (a["y"] > p["y"]) != (b["y"] > p["y"])
            return spans & (p["x"] < a["x"] + (b["x"] - a["x"]) * (p["y"] - a["y"]) / F.nullif(b["y"] - a["y"], F.lit(0.0)))

        return F.size(F.filter(edges, crossed)) % 2 == 1

    # As an element of an array, the edges are built once and not for every point.
    return F.forall(F.array(edges), lambda e: F.forall(unproject_points(points), lambda p: inside(p, e)))


def inside_ring(points: Column, ring: Column) -> Column:
    """Every point inside or on a clockwise convex ring (right of, or on, every edge)."""

    def inside(p):
        def right_of_edge(i):
            a = F.element_at(ring, i + 1)
            b = F.element_at(ring, i + 2)
            return (b["x"] - a["x"]) * (p["y"] - a["y"]) - (b["y"] - a["y"]) * (p["x"] - a["x"]) <= F.lit(0.0)

        return F.forall(F.sequence(F.lit(0), F.size(ring) - 2), right_of_edge)

    return F.forall(points, inside)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace signed area of a ring (closed implicitly), relative to its first vertex."""
    n = F.size(ring)
    x0 = F.get(ring, 0)["x"]
    y0 = F.get(ring, 0)["y"]

    def term(acc, i):
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, F.pmod(i + 1, n) + 1)
        return acc + (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0)

    total = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), term)
    return F.when(n >= 3, total / 2).otherwise(F.lit(0.0))


def polygons_area(coords: Column) -> Column:
    """Sum over polygons of |exterior| minus |holes|; NULL coords give NULL."""

    def poly_area(poly):
        ext = F.when(F.size(poly) > 0, F.abs(ring_signed_area(F.get(poly, 0)))).otherwise(F.lit(0.0))
        holes = F.aggregate(
            F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0))),
            F.lit(0.0),
            lambda acc, r: acc + F.abs(ring_signed_area(r)),
        )
        return ext - holes

    return F.aggregate(F.transform(coords, poly_area), F.lit(0.0), lambda acc, a: acc + a)
