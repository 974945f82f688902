"""Histograms and box summaries computed on executors.

Box summaries need exact order statistics per group.  Values are first
reduced to (group, value, count) and written once as a reliable checkpoint,
so the input plan runs once.  (A cached frame would also be reused by later
reads of the same path, even after new files arrive; a checkpoint is never
matched that way.)  The values at the wanted ranks are then selected by
repeated counting: each pass cuts the spans that hold a wanted rank at about
a hundred pivots, counts, and keeps only the parts that still hold one.  Only
spans travel, a few per group, so the largest group costs no more than any
other: its values are counted where they lie.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.workspace import cut_lineage

QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
PIVOTS = [i / 100 for i in range(1, 100)]
# Rows about groups (spans, quartiles, fences) that are broadcast at most; more are joined by a shuffle.
BROADCAST_GROUPS = 100_000


def _about_groups(rows: DataFrame) -> DataFrame:
    """Mark an already materialised table of rows about groups for broadcast, where it is small enough."""
    return F.broadcast(rows) if rows.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS else rows


def counted_values(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, value, cnt) of the rows where neither is NULL, written once."""
    known = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
    return cut_lineage(known.groupBy(group, value).agg(F.count(F.lit(1)).alias("cnt")))


def values_at_ranks(counts: DataFrame, group: str, value: str, ranks) -> DataFrame:
    """(group, n, ranks, v): the value ``v`` at those 1-based ranks of a group of ``n`` values.

    ``ranks`` turns the column ``n`` into the array of ranks wanted, each from
    1 to n.  A group has one row per distinct value found.
    """
    span = [
        F.sum("cnt").alias("size"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
        F.percentile_approx(value, PIVOTS, 1000).alias("pivots"),
    ]
    spans = counts.groupBy(group).agg(*span).withColumns(
        {"n": F.col("size"), "start": F.lit(0).cast("long"), "ranks": ranks(F.col("size"))}
    )
    found = []
    while True:
        spans = cut_lineage(spans)
        found.append(spans.filter("lo = hi").select(group, "n", "ranks", F.col("lo").alias("v")))
        wide = spans.filter("lo < hi")
        if wide.isEmpty():
            return reduce(DataFrame.unionAll, found)
        # The lowest value is a pivot too, so every pass makes a span smaller.
        cuts = wide.select(
            F.col(group).alias("_g"), "n", "start", "ranks", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
            F.array_union(F.array("lo"), "pivots").alias("_cuts"),
        )
        part = F.size(F.filter("_cuts", lambda cut: cut < F.col(value))).alias("_part")
        parts = (
            counts.join(_about_groups(cuts), (F.col(group) == F.col("_g")) & F.col(value).between(F.col("_lo"), F.col("_hi")))
            .groupBy(group, "_lo", part)
            .agg(*span, *(F.first(c).alias(c) for c in ("n", "start", "ranks")))
        )
        before = Window.partitionBy(group, "_lo").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        spans = (
            parts.withColumn("start", F.col("start") + F.coalesce(F.sum("size").over(before), F.lit(0)))
            .withColumn("ranks", F.filter("ranks", lambda r: (r > F.col("start")) & (r <= F.col("start") + F.col("size"))))
            .filter(F.size("ranks") > 0)
            .drop("_lo", "_part")
        )


def hazen_quantiles(counts: DataFrame, group: str, value: str, probs=QUARTILES) -> DataFrame:
    """Quantiles at 1-based position n*p + 0.5 clamped to [1, n], interpolated linearly.

    Returns (group, n, <name> for each (name, p) in ``probs``).
    """

    def position(n: Column, p: float) -> Column:
        return F.least(F.greatest(n * F.lit(p) + F.lit(0.5), F.lit(1.0)), n.cast("double"))

    def neighbours(n: Column, p: float) -> tuple[Column, Column]:
        low = F.floor(position(n, p))
        return low, F.least(low + 1, n)

    at = values_at_ranks(counts, group, value, lambda n: F.array_distinct(F.array(*(r for _, p in probs for r in neighbours(n, p)))))
    per_rank = at.select(group, "n", F.explode("ranks").alias("r"), "v")
    held = per_rank.groupBy(group, "n").agg(F.map_from_entries(F.collect_list(F.struct("r", "v"))).alias("at"))
    n = F.col("n")

    def quantile(p: float) -> Column:
        low, high = (F.col("at")[r] for r in neighbours(n, p))
        return low + (position(n, p) - F.floor(position(n, p))) * (high - low)

    return held.select(group, "n", *(quantile(p).alias(name) for name, p in probs))


def box_summary(df: DataFrame, group: str, value: str, by=()) -> DataFrame:
    """(group, n, q1, median, q3, whisker_low, whisker_high) with Hazen quartiles.

    Whiskers reach the furthest values within 1.5 IQR of the box.  With
    ``by``, every combination with those columns has a box of its own.
    """
    if by:
        both = df.filter(F.col(group).isNotNull()).select(F.struct(*by, group).alias("_both"), value)
        box = box_summary(both, "_both", value)
        return box.select("_both.*", *box.columns[1:])
    counts = counted_values(df, group, value)
    boxes = cut_lineage(hazen_quantiles(counts, group, value))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    v = F.col(value)
    return (
        counts.join(_about_groups(boxes.withColumnRenamed(group, "_g")), F.col(group) == F.col("_g"))
        .groupBy(group, "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(v >= F.col("q1") - reach, v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("q3") + reach, v)).alias("whisker_high"),
        )
    )


def box_outliers(df: DataFrame, group: str, value: str, keep_columns) -> DataFrame:
    """Rows whose value lies below the low whisker or above the high whisker of their group."""
    box = cut_lineage(box_summary(df, group, value).select(group, "whisker_low", "whisker_high"))
    rows = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
    return (
        rows.join(_about_groups(box), group)
        .filter((F.col(value) < F.col("whisker_low")) | (F.col(value) > F.col("whisker_high")))
        .select(*keep_columns)
    )


def round_width(raw: F.Column) -> F.Column:
    """Smallest 1, 2 or 5 times a power of ten strictly greater than ``raw``."""
    e = F.floor(F.log10(raw))
    cands = []
    for shift in (-1, 0, 1):
        for m in (1.0, 2.0, 5.0):
            cands.append(F.lit(m) * F.pow(F.lit(10.0), e + F.lit(shift)))
    return F.array_min(F.filter(F.array(*cands), lambda c: c > raw))


def histogram(df: DataFrame, value: str, target_bins: int = 20, by=()) -> DataFrame:
    """Equal-width bins of a round width, empty bins included.

    width is the smallest round number above (max - min) / target_bins (1 for
    constant data); bins start at floor(min / width) * width and are [a, b).
    Each group ``by`` has its own width and bins.
    """
    # One pass over the input: distinct values with their counts, kept for the
    # range statistics and the binning that both read them.
    vals = cut_lineage(
        df.select(*by, F.col(value).alias("v")).filter(F.col("v").isNotNull()).groupBy(*by, "v").agg(F.count(F.lit(1)).alias("c"))
    )
    stats = vals.groupBy(*by).agg(F.min("v").alias("lo"), F.max("v").alias("hi")).filter(F.col("lo").isNotNull())
    stats = stats.withColumn(
        "width",
        F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(
            round_width((F.col("hi") - F.col("lo")) / F.lit(float(target_bins)))
        ),
    )
    stats = stats.withColumn("start", F.floor(F.col("lo") / F.col("width")) * F.col("width"))
    stats = stats.withColumn("nbins", F.floor((F.col("hi") - F.col("start")) / F.col("width")).cast("int") + 1)
    if by:
        placed = vals.join(stats.select(*by, "start", "width"), list(by))
    else:
        placed = vals.select("v", "c", stats.select("start").scalar().alias("start"), stats.select("width").scalar().alias("width"))
    bin_of = F.floor((F.col("v") - F.col("start")) / F.col("width")).cast("int")
    counts = placed.groupBy(*by, bin_of.alias("i")).agg(F.sum("c").alias("n"))
    bins = stats.select(*by, "start", "width", F.explode(F.sequence(F.lit(0), F.col("nbins") - 1)).alias("i"))
    return (
        bins.join(counts, [*by, "i"], "left")
        .select(
            *by,
            (F.col("start") + F.col("i") * F.col("width")).alias("bin_start"),
            (F.col("start") + (F.col("i") + 1) * F.col("width")).alias("bin_end"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )
