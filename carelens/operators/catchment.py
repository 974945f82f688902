"""Catchment analysis: a radius around each facility and the census zones inside it.

Plan of the containment join (zones wholly inside a 64-sided catchment):

1. Zones are de-duplicated, empty or NULL geometry is dropped, and every
   vertex is projected once to metres (the zone table has a fixed size).
2. Each zone is filed under the square grid cell of its first vertex.  This
   index is sent to every executor, after a check of its size, so facilities,
   which grow with the data, stay where they are: each one looks into the few
   cells that its circle touches.  The cell side is a power of two metres, at
   least the radius.
3. Candidates are cut by a cheap test of the zone's box, then by a closed-form
   test of every vertex against the projected polygon.  Only zones with a
   vertex close to an edge get the exact test against the ring with straight
   edges in lon/lat.

Radii travel as a column, so one plan serves one radius, a fixed list of
radii, or radii taken from data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.geometry import (
    CIRCLE_SEGMENTS,
    all_vertices,
    catchment_ring,
    circle_area_km2,
    inside_lonlat_ring,
    polygon_slack,
    project_points,
)
from carelens.functions.projection import forward
from carelens.workspace import cut_lineage

# State whose facilities get catchments unless another is asked for.
DEFAULT_STATE = "Nuevo León"
DEFAULT_RADIUS_KM = 5.0


#: Vertices of all zones that are sent to every executor at most (about 50 bytes each).
BROADCAST_VERTICES = 2_000_000


def edge_margin(radius_m):
    """Metres within which the projected polygon test defers to the exact lon/lat test.

    An edge that is straight in lon/lat bends in the projection by a distance
    that grows with the square of its length.
    """
    return 1.0 + radius_m * 1e-4 + radius_m * radius_m * 1e-9


def grid_level(radius_m: Column) -> Column:
    """About the smallest k with 2^k metres >= radius plus twice the margin (Spark form)."""
    return F.ceil(F.log2(radius_m + edge_margin(radius_m) * 2)).cast("int")


def grid_level_of(radius_km: float) -> int:
    """Smallest k with 2^k metres >= radius plus twice the margin (exact, for parameters)."""
    r = radius_km * 1000.0
    need = r + 2 * edge_margin(r)
    k = max(0, math.ceil(math.log2(need)))
    while 2.0**k < need:
        k += 1
    while k > 0 and 2.0 ** (k - 1) >= need:
        k -= 1
    return k


def valid_radius(radius_km) -> bool:
    return radius_km is not None and not (isinstance(radius_km, float) and math.isnan(radius_km)) and radius_km > 0


def catchment_facilities(current: DataFrame, state=DEFAULT_STATE) -> DataFrame:
    """Facilities of ``state`` (exact match; ``None`` for every state) with usable coordinates."""
    df = current
    if state is not None:
        df = df.filter(F.col("state") == F.lit(state))
    return df.filter(F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0))


def with_radius(facilities: DataFrame, radius_km) -> DataFrame:
    """Add ``radius_km`` and its grid ``level`` for one radius; an invalid radius gives no rows."""
    if not valid_radius(radius_km):
        return (
            facilities.filter(F.lit(False))
            .withColumn("radius_km", F.lit(None).cast("double"))
            .withColumn("level", F.lit(None).cast("int"))
        )
    return facilities.withColumn("radius_km", F.lit(float(radius_km))).withColumn(
        "level", F.lit(grid_level_of(float(radius_km)))
    )


def with_radii(facilities: DataFrame, radii_km) -> DataFrame:
    """One row per facility and valid radius of a fixed parameter list, with grid levels."""
    radii = sorted({float(r) for r in radii_km if valid_radius(r)})
    if not radii:
        return with_radius(facilities, None)
    pairs = F.array(*[F.struct(F.lit(r).alias("radius_km"), F.lit(grid_level_of(r)).alias("level")) for r in radii])
    return facilities.withColumn("_r", F.explode(pairs)).select("*", "_r.radius_km", "_r.level").drop("_r")


def with_radius_column(facilities: DataFrame, radii: DataFrame) -> DataFrame:
    """One row per facility and radius of a radii table (radius_km), with grid levels.

    The radii come as an array built by a scalar subquery over the (small)
    distinct-radius table, so the facility side is not shuffled for it.
    """
    radius_list = radii.agg(F.collect_set("radius_km")).scalar()
    out = facilities.withColumn("radius_km", F.explode(radius_list))
    return out.withColumn("level", grid_level(F.col("radius_km") * F.lit(1000.0)))


def param_levels(radii_km) -> list:
    """Grid levels of the valid radii of a parameter list."""
    return sorted({grid_level_of(float(r)) for r in radii_km if valid_radius(r)})


def levels_of(facilities_r: DataFrame, radii: DataFrame = None) -> Column:
    """Array of grid levels in use: from the radii table when given, else from the facility rows."""
    src = radii.select(grid_level(F.col("radius_km") * F.lit(1000.0)).alias("level")) if radii is not None else facilities_r
    return src.agg(F.collect_set("level")).scalar()


def project_centres(facilities: DataFrame) -> DataFrame:
    """Add projected centre (cx, cy) and radius in metres."""
    cx, cy = forward(F.col("lon"), F.col("lat"))
    return facilities.withColumn("cx", cx).withColumn("cy", cy).withColumn(
        "radius_m", F.col("radius_km") * F.lit(1000.0)
    )


def catchment_polygons(facilities_r: DataFrame, segments: int = CIRCLE_SEGMENTS, keep=()) -> DataFrame:
    """facility_id, lat, lon, radius_km, area_km2 and the lon/lat ring of each catchment."""
    p = project_centres(facilities_r)
    return p.select(
        "facility_id",
        "lat",
        "lon",
        "radius_km",
        circle_area_km2(F.col("radius_m"), segments).alias("area_km2"),
        catchment_ring(F.col("cx"), F.col("cy"), F.col("radius_m"), segments).alias("ring"),
        *keep,
    )


def prepared_zones(zones: DataFrame) -> DataFrame:
    """Distinct zones with at least one vertex, their projected vertices and box.

    Rows that share a zone_code are copies, so one row per code is kept.
    """
    z = zones.dropDuplicates(["zone_code"]).withColumn("pts", all_vertices(F.col("coords")))
    z = z.filter(F.col("pts").isNotNull() & (F.size("pts") > 0))
    z = z.withColumn("ppts", project_points(F.col("pts")))
    by_x = F.transform("ppts", lambda q: F.struct(q["x"].alias("a"), q["y"].alias("b")))
    by_y = F.transform("ppts", lambda q: F.struct(q["y"].alias("a"), q["x"].alias("b")))
    west, east = F.array_min(by_x), F.array_max(by_x)
    south, north = F.array_min(by_y), F.array_max(by_y)
    return z.select(
        "zone_code",
        "population",
        "nse_score",
        "ppts",
        F.get(F.col("ppts"), 0)["x"].alias("zx"),
        F.get(F.col("ppts"), 0)["y"].alias("zy"),
        # Bounding box and the four real vertices that attain it.
        west["a"].alias("zxmin"),
        east["a"].alias("zxmax"),
        south["a"].alias("zymin"),
        north["a"].alias("zymax"),
        F.array(
            F.struct(west["a"].alias("x"), west["b"].alias("y")),
            F.struct(east["a"].alias("x"), east["b"].alias("y")),
            F.struct(south["b"].alias("x"), south["a"].alias("y")),
            F.struct(north["b"].alias("x"), north["a"].alias("y")),
        ).alias("zext"),
    )


def zone_index(prepared: DataFrame, levels: Column) -> DataFrame:
    """Each prepared zone under the grid cell of its first vertex, per grid level.

    Marked for broadcast unless the zones have more than ``BROADCAST_VERTICES``
    vertices; a larger index is joined by a shuffle.
    """
    size = prepared.agg(F.sum(F.size("ppts"))).first()[0] or 0
    z = prepared.withColumn("zlevel", F.explode(levels))
    side = F.pow(F.lit(2.0), F.col("zlevel"))
    z = z.withColumn("zgx", F.floor(F.col("zx") / side)).withColumn("zgy", F.floor(F.col("zy") / side))
    return F.broadcast(z) if size <= BROADCAST_VERTICES else z


def _candidate_condition() -> Column:
    """Cheap join condition: whole-zone tests that need no per-vertex work.

    The zone's box lies within reach of the centre, and its first vertex
    and the four vertices attaining its box are within r + margin (any vertex
    farther out is certainly outside the polygon).
    """
    r = F.col("radius_m")
    reach = r + edge_margin(r)
    cx, cy = F.col("cx"), F.col("cy")
    in_box = (
        (F.col("zxmin") >= cx - reach)
        & (F.col("zxmax") <= cx + reach)
        & (F.col("zymin") >= cy - reach)
        & (F.col("zymax") <= cy + reach)
    )
    near = [(F.col("zext")[i]["x"], F.col("zext")[i]["y"]) for i in range(4)] + [(F.col("zx"), F.col("zy"))]
    within = [(x - cx) * (x - cx) + (y - cy) * (y - cy) <= reach * reach for x, y in near]
    out = in_box
    for w in within:
        out = out & w
    return out


def _with_inside(cand: DataFrame, segments: int) -> DataFrame:
    """Add ``_inside``: the zone lies wholly inside the catchment.

    A zone whose box corners lie inside the polygon's inscribed circle is
    inside outright.  Otherwise one pass over its projected vertices gives a
    status -- 0 all clearly inside, 1 some vertex within the margin of an
    edge, 2 some vertex clearly outside -- and only status 1 runs the exact
    test against the ring with straight lon/lat edges.  The whole test is one
    expression, so the optimizer cannot duplicate its parts when it moves it.
    """
    r = F.col("radius_m")
    margin = edge_margin(r)
    cx, cy = F.col("cx"), F.col("cy")
    inner = r * F.lit(math.cos(math.pi / segments)) - margin

    def d2(x, y):
        return (x - cx) * (x - cx) + (y - cy) * (y - cy)

    corners = [(F.col(a), F.col(b)) for a in ("zxmin", "zxmax") for b in ("zymin", "zymax")]
    box_inside = (inner > 0) & (F.greatest(*[d2(x, y) for x, y in corners]) <= inner * inner)

    def status(q):
        sl = polygon_slack(q["x"], q["y"], cx, cy, r, segments)
        return (
            F.when((inner > 0) & (d2(q["x"], q["y"]) <= inner * inner), F.lit(0))
            .when(sl <= -margin, F.lit(0))
            .when(sl <= margin, F.lit(1))
            .otherwise(F.lit(2))
        )

    def decide(worst):
        exact = inside_lonlat_ring(F.col("ppts"), cx, cy, r, segments)
        return F.when(worst == 0, F.lit(True)).when(worst == 2, F.lit(False)).otherwise(exact)

    refined = F.aggregate("ppts", F.lit(0), lambda acc, q: F.greatest(acc, status(q)), decide)
    return cand.withColumn("_inside", F.coalesce(box_inside | refined, F.lit(False)))


def _match(facilities_r: DataFrame, prepared: DataFrame, how: str, levels=None, keep=(), segments: int = CIRCLE_SEGMENTS):
    """Facilities (with radius_km and level) joined to candidate zones, with ``_inside``.

    ``how='inner'`` keeps only candidates; ``how='left'`` also keeps
    facilities with no candidate (zone columns NULL), so scores need only
    one pass over the facilities.  A facility has a row per grid cell that it
    looks into, and these stay in one partition.  Where zones have a column
    ``wanted_at``, only those radii look at them.
    """
    fac = project_centres(facilities_r).select("facility_id", "radius_km", "level", "radius_m", "cx", "cy", *keep)
    side = F.pow(F.lit(2.0), F.col("level"))
    reach = F.col("radius_m") + edge_margin(F.col("radius_m"))
    for cell, centre in (("gx", "cx"), ("gy", "cy")):
        cells = F.sequence(F.floor((F.col(centre) - reach) / side), F.floor((F.col(centre) + reach) / side))
        fac = fac.withColumn(cell, F.explode(cells))
    if levels is None:
        levels = levels_of(facilities_r)
    elif isinstance(levels, (list, tuple)):
        levels = F.array(*[F.lit(int(v)) for v in levels]).cast("array<int>")
    cond = (
        (F.col("level") == F.col("zlevel"))
        & (F.col("gx") == F.col("zgx"))
        & (F.col("gy") == F.col("zgy"))
        & _candidate_condition()
    )
    if "wanted_at" in prepared.columns:
        cond = cond & F.array_contains("wanted_at", F.col("radius_km"))
    return _with_inside(fac.join(zone_index(prepared, levels), cond, how), segments)


def pairs_of(facilities_r: DataFrame, prepared: DataFrame, levels=None, segments: int = CIRCLE_SEGMENTS, keep=()) -> DataFrame:
    """As :func:`zone_pairs`, over zones from :func:`prepared_zones`."""
    m = _match(facilities_r, prepared, "inner", levels, keep, segments)
    # Keep contained pairs with a generator (one or no output row per candidate)
    # rather than a filter: a filter would be pushed into the join condition,
    # where Spark evaluates the per-vertex test about three times slower.
    kept = m.select("*", F.explode(F.when(F.col("_inside"), F.array(F.lit(1))).otherwise(F.array())).alias("_k"))
    return kept.select("facility_id", "radius_km", *keep, "zone_code", "population", "nse_score")


def zone_pairs(facilities_r: DataFrame, zones: DataFrame, levels=None, segments: int = CIRCLE_SEGMENTS, keep=()) -> DataFrame:
    """(facility_id, radius_km, zone_code, population, nse_score) for every zone wholly inside.

    ``facilities_r`` has facility_id, lat, lon, radius_km and level.  A zone
    inside two catchments gives two rows.  Columns in ``keep`` are carried
    from the facility rows.
    """
    return pairs_of(facilities_r, prepared_zones(zones), levels, segments, keep)


def covered_codes(facilities_r: DataFrame, zones: DataFrame, radii_km, levels=None) -> DataFrame:
    """(radius_km, zone_code) of every zone wholly inside at least one catchment.

    One facility per small square of the map goes first and finds most
    covered zones; all facilities then look only at zones that are still
    open.  So the work follows the map's area where facilities are dense, not
    the number of facility and zone pairs.
    """
    radii = sorted({float(r) for r in radii_km if valid_radius(r)})
    prepared = cut_lineage(prepared_zones(zones))
    placed = project_centres(facilities_r)
    square = [F.floor(F.col(c) / (F.col("radius_m") / 4)) for c in ("cx", "cy")]
    one = F.min(F.struct("facility_id", "lat", "lon", "level")).alias("one")
    first = placed.groupBy("radius_km", square[0].alias("sx"), square[1].alias("sy")).agg(one).select("radius_km", "one.*")
    codes = lambda rows, over: pairs_of(rows, over, levels).select("radius_km", "zone_code").distinct()
    found = cut_lineage(codes(first, prepared))
    done = found.groupBy("zone_code").agg(F.collect_set("radius_km").alias("_done"))
    all_radii = F.array(*map(F.lit, radii)).cast("array<double>")
    left = F.array_except(all_radii, F.coalesce("_done", F.array().cast("array<double>")))
    still_open = cut_lineage(prepared.join(done, "zone_code", "left").withColumn("wanted_at", left).filter(F.size("wanted_at") > 0).drop("_done"))
    return found.unionByName(codes(facilities_r, still_open))


def catchment_scores(facilities_r: DataFrame, zones: DataFrame, levels=None, keep=("lat", "lon")) -> DataFrame:
    """One row per catchment, including those with no zone inside.

    weighted_score = Σ population·score (both present) / Σ population
    (present); 0.0 with no zones or zero population.  A zone with no score
    keeps its population in the divisor.  Columns in ``keep`` are carried
    from the facility rows.
    """
    return scores_of(facilities_r, prepared_zones(zones), levels, keep)


def scores_of(facilities_r: DataFrame, prepared: DataFrame, levels=None, keep=("lat", "lon")) -> DataFrame:
    """As :func:`catchment_scores`, over zones from :func:`prepared_zones`."""
    m = _match(facilities_r, prepared, "left", levels, keep=keep)
    inside = F.col("_inside")
    pop_ok = inside & F.col("population").isNotNull()
    both = pop_ok & F.col("nse_score").isNotNull()
    agg = m.groupBy("facility_id", "radius_km", *keep).agg(
        F.count(F.when(inside, F.lit(1))).alias("zone_count"),
        F.sum(F.when(pop_ok, F.col("population"))).alias("_pop"),
        F.sum(F.when(both, F.col("population") * F.col("nse_score"))).alias("_num"),
    )
    pop = F.coalesce(F.col("_pop"), F.lit(0.0))
    score = F.when(pop != 0, F.coalesce(F.col("_num"), F.lit(0.0)) / pop).otherwise(F.lit(0.0))
    return agg.select(
        "facility_id",
        *keep,
        "radius_km",
        F.col("zone_count").cast("bigint").alias("zone_count"),
        pop.alias("population"),
        score.alias("weighted_score"),
    )


def scores_from_pairs(facilities_r: DataFrame, pairs: DataFrame, keep=("lat", "lon")) -> DataFrame:
    """Scores from already materialised pairs (same rules as :func:`catchment_scores`)."""
    pop_ok = F.col("population").isNotNull()
    both = pop_ok & F.col("nse_score").isNotNull()
    agg = pairs.groupBy("facility_id", "radius_km").agg(
        F.count(F.lit(1)).alias("zone_count"),
        F.sum(F.when(pop_ok, F.col("population"))).alias("_pop"),
        F.sum(F.when(both, F.col("population") * F.col("nse_score"))).alias("_num"),
    )
    out = facilities_r.select("facility_id", "radius_km", *keep).join(agg, ["facility_id", "radius_km"], "left")
    pop = F.coalesce(F.col("_pop"), F.lit(0.0))
    score = F.when(pop != 0, F.coalesce(F.col("_num"), F.lit(0.0)) / pop).otherwise(F.lit(0.0))
    return out.select(
        "facility_id",
        *keep,
        "radius_km",
        F.coalesce(F.col("zone_count"), F.lit(0)).cast("bigint").alias("zone_count"),
        pop.alias("population"),
        score.alias("weighted_score"),
    )


def covered_zones(codes: DataFrame, zones: DataFrame) -> DataFrame:
    """The zone rows, one per zone_code, of the covered ``zone_code`` values in ``codes``."""
    codes = codes.select("zone_code")
    return zones.dropDuplicates(["zone_code"]).join(codes, "zone_code", "left_semi").select(
        "zone_code", "population", "nse_score", "nse_label", "geom_type", "coords"
    )


def ring_vertices(polygons: DataFrame) -> DataFrame:
    """(facility_id, pos, lon, lat) for every ring point, in ring order."""
    return polygons.select("facility_id", F.posexplode("ring").alias("pos", "pt")).select(
        "facility_id", F.col("pos").cast("int").alias("pos"), F.col("pt.x").alias("lon"), F.col("pt.y").alias("lat")
    )


def map_center(facilities_r: DataFrame) -> DataFrame:
    """The catchment facility with the smallest facility_id, with its coordinates."""
    return facilities_r.select("facility_id", "lat", "lon").orderBy("facility_id").limit(1)


def zone_contributions(pairs: DataFrame) -> DataFrame:
    """Each contained zone's population share of its catchment and share × score."""
    # Pairs of a facility are already in one partition, so the window needs no shuffle.
    j = pairs.withColumn("_tot", F.sum("population").over(Window.partitionBy("facility_id", "radius_km")))
    share = F.when(F.col("population").isNotNull() & (F.col("_tot") != 0), F.col("population") / F.col("_tot"))
    return j.select(
        "facility_id",
        "radius_km",
        "zone_code",
        share.alias("share"),
        (share * F.col("nse_score")).alias("contribution"),
    )
