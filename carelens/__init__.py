"""carelens: health-facility analytics on Apache Spark.

The package turns raw monthly clinic files, municipal statistics, census-zone
polygons and the report-request log into report tables, catchment scores and
audit tables.  Every job is a Spark DataFrame plan: readers in ``sources``,
column expressions in ``functions``, reusable DataFrame-to-DataFrame steps in
``operators``, named end-to-end jobs in ``plans`` and incremental jobs in
``streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
