"""Live request counts per tab in ten-minute event-time windows.

A request received more than an hour after it was made is too late and is
never counted.  The log arrives in receive order, and Spark drops rows that
are as old as the watermark.  So the watermark trails the latest request time
by a little more than an hour: it never drops a request that should count, one
exactly an hour late included, while it lets Spark evict the de-duplication
and window state of old windows.
Repeated deliveries of a request_id count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.schemas import DASHBOARD_REQUESTS
from carelens.streaming.logs import append_batch, latest_per_key

LATENESS = "1 hour"
WATERMARK = "61 minutes"
WINDOW = "10 minutes"


def tab_counts(requests: DataFrame) -> DataFrame:
    """Windowed counts of distinct on-time requests per raw tab (streaming or batch input)."""
    on_time = requests.filter(F.col("received_at") <= F.col("requested_at") + F.expr(f"INTERVAL {LATENESS}"))
    once = on_time.withWatermark("requested_at", WATERMARK).dropDuplicatesWithinWatermark(["request_id"])
    return once.groupBy(F.window("requested_at", WINDOW).alias("w"), "tab").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), "tab", "n"
    )


def run_tab_counts(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int = 1) -> None:
    """Count arriving requests; changed window counts are appended per batch under ``out_dir``."""
    src = spark.readStream.schema(DASHBOARD_REQUESTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    log = f"{out_dir}/counts_log"
    q = (
        tab_counts(src)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: append_batch(df, log, bid))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def tab_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final counts: per (window_start, tab) the value of the latest batch."""
    return latest_per_key(spark.read.parquet(f"{out_dir}/counts_log"), ["window_start", "tab"]).select(
        "window_start", "tab", "n"
    )
