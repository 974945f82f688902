"""Access to care: the nearest facility of each kind, consultations per resident, and where to add a service first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.projection import forward
from carelens.operators import catchment as C
from carelens.workspace import cut_lineage, run_dir

#: Side in metres of the grid cells of the first search round, and how much wider the next round's are.
FIRST_SIDE, WIDER = 1024.0, 8
#: Zones that are sent to every executor at most.
BROADCAST_ZONES = 500_000


def zone_centres(zones: DataFrame) -> DataFrame:
    """zone_code, population and the projected midpoint (zx, zy) of each distinct zone's lon/lat box."""
    points = F.flatten(F.flatten("coords"))
    z = zones.dropDuplicates(["zone_code"]).select("zone_code", "population", points.alias("p")).filter(F.size("p") > 0)
    middle = lambda c: (F.array_min(F.col("p")[c]) + F.array_max(F.col("p")[c])) / 2
    x, y = forward(middle("x"), middle("y"))
    return z.select("zone_code", "population", x.alias("zx"), y.alias("zy"))


def nearest_by_specialty(facilities: DataFrame, zones: DataFrame) -> DataFrame:
    """The nearest facility of every specialty to every zone's centre, however far away.

    Each round, facilities look for zones in their own grid cell and the eight
    around it.  A facility found within one cell side is certainly the nearest,
    since all nearer ones lie in those cells too; the zone then no longer
    looks for that specialty.  The next round has wider cells, but only for
    zones and specialties that are still open.  Of equally near facilities the
    smallest id counts.  Facilities stay in their partitions; the zones, a
    table of fixed size, are sent to them.
    """
    x, y = forward(F.col("lon"), F.col("lat"))
    placed = facilities.filter(F.col("specialty").isNotNull()).select("facility_id", "specialty", x.alias("x"), y.alias("y"))
    placed = cut_lineage(placed.filter((F.abs("x") < 1e15) & (F.abs("y") < 1e15)))  # a pole has no place on the map
    kinds = F.array_sort(F.lit(placed.agg(F.collect_set("specialty")).first()[0])).cast("array<string>")
    still_open = cut_lineage(zone_centres(zones).withColumn("wanted", kinds))
    result = still_open.sparkSession.createDataFrame([], "zone_code string, specialty string, facility_id string, distance_km double, population double")
    side = FIRST_SIDE
    while (n := still_open.filter(F.size("wanted") > 0).count()) > 0:
        cell = lambda c, step=0: F.floor(F.col(c) / side) + step
        around = F.sequence(F.lit(-1), F.lit(1))
        looking = placed.withColumn("i", F.explode(around)).withColumn("j", F.explode(around))
        looking = looking.select("facility_id", "specialty", "x", "y", cell("x", F.col("i")).alias("gx"), cell("y", F.col("j")).alias("gy"))
        there = still_open.filter(F.size("wanted") > 0).withColumn("gx", cell("zx")).withColumn("gy", cell("zy"))
        near = looking.join(F.broadcast(there) if n <= BROADCAST_ZONES else there, ["gx", "gy"]).filter(F.array_contains("wanted", F.col("specialty")))
        distance = F.hypot(F.col("x") - F.col("zx"), F.col("y") - F.col("zy"))
        best = near.groupBy("zone_code", "specialty").agg(F.min(F.struct(distance.alias("m"), "facility_id")).alias("best"), F.first("population").alias("population"))
        sure = cut_lineage(best.filter(F.col("best.m") <= side))
        result = result.unionByName(sure.select("zone_code", "specialty", "best.facility_id", (F.col("best.m") / 1000).alias("distance_km"), "population"))
        done = sure.groupBy("zone_code").agg(F.collect_set("specialty").alias("done"))
        left = F.when(F.col("done").isNull(), F.col("wanted")).otherwise(F.array_except("wanted", "done"))
        still_open = cut_lineage(still_open.join(done, "zone_code", "left").withColumn("wanted", left).drop("done"))
        side *= WIDER
    return result


def zone_access(facilities_r: DataFrame, zones: DataFrame, levels=None) -> DataFrame:
    """Consultations within reach per resident of each zone, in two passes over the catchments.

    A facility's consultations are shared equally among the residents of all
    zones in its catchment; a zone adds up the shares of the catchments that
    hold it.  Facilities without consultations or residents count for none.
    """
    busy = facilities_r.filter(F.col("consultations") > 0)
    pairs = C.zone_pairs(busy, zones, levels, keep=("consultations",))
    residents = F.sum("population").over(Window.partitionBy("facility_id", "radius_km"))
    ratios = pairs.withColumn("_residents", residents).filter(F.col("_residents") > 0)
    reach = ratios.groupBy("zone_code").agg(F.count("*").alias("n"), F.sum(F.col("consultations") / F.col("_residents")).alias("index"))
    return zones.dropDuplicates(["zone_code"]).select("zone_code", "population").join(reach, "zone_code", "left").select(
        "zone_code", "population", F.coalesce("n", F.lit(0)).cast("long").alias("n_facilities"), F.coalesce("index", F.lit(0.0)).alias("access_index")
    )


def surely_added(reach: DataFrame, k: int) -> float:
    """Residents that each of the first ``k`` chosen facilities adds at least.

    The map is cut into squares as wide as a catchment.  Catchments centred in
    every other square share no zone, and a chosen facility can share zones
    with at most five of them.  So of 5 (k - 1) + 1 such catchments one is
    still untouched at step ``k``, and that step adds no less than the
    smallest of them.
    """
    width = 2 * (F.col("radius_m") + C.edge_margin(F.col("radius_m")))
    squares = C.project_centres(reach).groupBy(*(F.floor(F.col(c) / width).alias(s) for c, s in (("cx", "sx"), ("cy", "sy"))))
    apart = squares.agg(F.max("population").alias("most")).filter("sx % 2 = 0 AND sy % 2 = 0")
    least = apart.orderBy(F.desc("most")).offset(5 * max(k - 1, 0)).first()
    return least["most"] if least else 0.0


def rollout_plan(facilities_r: DataFrame, zones: DataFrame, k: int, levels=None) -> DataFrame:
    """Greedy choice of ``k`` facilities, each reaching the most residents whom none before it reaches.

    What a facility can add never grows, so all residents of its catchment
    bound it from above.  One pass works out these bounds, and only facilities
    with as many residents as every step surely adds can be chosen; just their
    zones are written.  Each step first works out what one promising facility
    per map square adds, then reads only the facilities whose bound is no
    lower than the best of these.  The driver gets one row per step.  Ties go
    to the smaller id.
    """
    spark = facilities_r.sparkSession
    prepared = cut_lineage(C.prepared_zones(zones))
    reach = cut_lineage(C.scores_of(facilities_r, prepared, levels, keep=("state", "lat", "lon", "level")).filter("population > 0"))
    # Sums of the same figures in another order may differ in their last digits.
    at_least = lambda bound, gain: F.col(bound) >= gain * (1 - 1e-9)
    able = reach.filter(at_least("population", surely_added(reach, k))).withColumnRenamed("population", "bound")
    people = F.coalesce("population", F.lit(0)).cast("double").alias("population")
    path = run_dir(spark, "rollout")
    found = C.pairs_of(able, prepared, levels, keep=("state", "bound")).select("facility_id", "state", "bound", "zone_code", people)
    found.sortWithinPartitions("bound").write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    square = [F.floor(F.col(c) * 20) for c in ("lat", "lon")]
    promising = able.groupBy(*square).agg(F.min(F.struct((-F.col("bound")).alias("b"), "facility_id"))["facility_id"].alias("facility_id"))
    first = cut_lineage(pairs.join(promising.select("facility_id"), "facility_id", "left_semi"))

    chosen, steps, total = [], [], 0.0
    while len(steps) < k:
        reached = cut_lineage(pairs.filter(at_least("bound", step["gain"]) & F.col("facility_id").isin(chosen)).select("zone_code").distinct()) if chosen else None

        def best(rows):
            new = rows if reached is None else rows.join(F.broadcast(reached), "zone_code", "left_anti")
            gains = new.groupBy("facility_id", "state").agg(F.count("*").alias("zones"), F.sum("population").alias("gain"))
            return gains.orderBy(F.desc("gain"), "facility_id").first()

        known = best(first)
        step = best(pairs.filter(at_least("bound", known["gain"]))) if known else best(pairs)
        if step is None or step["gain"] <= 0:
            break
        total += step["gain"]
        chosen.append(step["facility_id"])
        steps.append((len(steps) + 1, step["facility_id"], step["state"], step["zones"], step["gain"], total))
    return spark.createDataFrame(steps, "step int, facility_id string, state string, added_zones long, added_population double, reached_population double")
