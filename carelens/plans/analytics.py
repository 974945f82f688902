"""Approximate summaries, sampling, standardised features and clusters of current facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.labels import overloaded
from carelens.operators import clustering, sketches
from carelens.plans.base import current_facilities


def approx_consultation_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate consultation quartiles per specialty (exact counts)."""
    return sketches.approx_quartiles(current_facilities(spark, tables_dir), "specialty", "consultations", accuracy)


def approx_distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct city names per state."""
    est = sketches.approx_distinct(current_facilities(spark, tables_dir), "state", "city")
    return est.withColumnRenamed("distinct_estimate", "cities")


def approx_top_overloaded_cities(spark: SparkSession, tables_dir: str, k: int = 10, counters: int = 2000) -> DataFrame:
    """Ten cities with the most overloaded facilities, from bounded-memory counters."""
    cur = current_facilities(spark, tables_dir)
    over = cur.filter(overloaded(F.col("size_class"), F.col("consultations"), F.col("staff")))
    est = sketches.frequent_items(over, "city", counters)
    return est.orderBy(F.desc("n"), F.asc("city")).limit(k)


def facility_points_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About one in ``1/fraction`` current facilities, for fast map display."""
    cur = current_facilities(spark, tables_dir).select("facility_id", "lat", "lon", "size_class", "consultations")
    return sketches.sample_rows(cur, fraction, seed)


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four facility measures standardised to zero mean and unit variance."""
    return clustering.standardize(current_facilities(spark, tables_dir))


def facility_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """k-means clusters of the standardised measures."""
    z = standardized_features(spark, tables_dir)
    cols = [f"z_{c}" for c in clustering.FEATURES]
    return clustering.kmeans(z, "facility_id", cols, k)
