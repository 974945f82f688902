"""Standardised facility measures and k-means clusters.

Means and standard deviations are one aggregate.  Clustering starts from
Spark ML's k-means (k-means|| initialisation, distributed Lloyd steps) and
then runs Lloyd steps as plain DataFrame expressions until no row changes
cluster, so every row ends nearest to the mean of its own cluster.  Only the
k centres (k x 4 numbers) travel to the driver between steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.workspace import cut_lineage

FEATURES = ["consultations", "staff", "low_income_pct", "age_years"]


def standardize(df: DataFrame, key: str = "facility_id", features=FEATURES) -> DataFrame:
    """(key, z_<feature>...) over rows with every feature present; sd is the population sd."""
    rows = df
    for c in features:
        rows = rows.filter(F.col(c).isNotNull())
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features])
    out = [F.col(key)]
    for c in features:
        m = stats.select(f"m_{c}").scalar()
        s = stats.select(f"s_{c}").scalar()
        out.append(F.when(s > 0, (F.col(c) - m) / s).otherwise(F.lit(0.0)).alias(f"z_{c}"))
    return rows.select(*out)


def _sq_dist(cols, centre) -> F.Column:
    total = None
    for c, v in zip(cols, centre):
        d = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        total = d if total is None else total + d
    return total


def _nearest(cols, centres) -> F.Column:
    dists = F.array(*[F.struct(_sq_dist(cols, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)])
    return F.array_min(dists)["i"]


def kmeans(points: DataFrame, key: str, cols, k: int = 5, seed: int = 7, max_steps: int = 1000) -> DataFrame:
    """(key, cluster) with a stable k-means partition of ``points``; raises if it is not stable after ``max_steps``."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    # Every Lloyd step rereads the points: write them once to the shared checkpoint folder.
    pts = cut_lineage(points.select(key, *cols))
    n_distinct = pts.select(*cols).distinct().limit(k).count()
    k_eff = max(1, min(k, n_distinct))
    vec = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(pts)
    model = KMeans(k=k_eff, seed=seed, featuresCol="_v", maxIter=50, tol=0.0).fit(vec)
    centres = [list(c) for c in model.clusterCenters()]

    old = None
    for _ in range(max_steps):
        assigned = pts.withColumn("cluster", _nearest(cols, centres))
        moved = F.lit(1) if old is None else (F.col("cluster") != _nearest(cols, old)).cast("int")
        means = assigned.groupBy("cluster").agg(F.max(moved).alias("_moved"), *[F.avg(c).alias(c) for c in cols]).collect()
        if not any(r["_moved"] for r in means):
            return assigned.select(key, F.col("cluster").cast("int").alias("cluster"))
        old, centres = centres, list(centres)
        for r in means:
            centres[r["cluster"]] = [r[c] for c in cols]
        if len(means) < len(centres):
            # Re-seed an empty cluster with the row farthest from its own centre.
            own = F.array(*[_sq_dist(cols, c) for c in old])
            far_row = assigned.withColumn("_d", F.element_at(own, F.col("cluster") + 1)).orderBy(F.desc("_d")).first()
            for i in set(range(len(centres))) - {r["cluster"] for r in means}:
                centres[i] = [far_row[c] for c in cols]
    raise RuntimeError(f"k-means clusters still change after {max_steps} steps")
