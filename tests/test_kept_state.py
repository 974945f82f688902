"""Kept state survives overlapping loads, and unreadable files are errors, not empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from carelens.operators.clustering import kmeans
from carelens.operators.current import clinic_current
from carelens.sources.municipal_csv import MUNICIPAL_HEADERS, read_municipal_csv
from carelens.streaming.logs import read_log
from carelens.workspace import latest_outputs


def test_damaged_logs_raise(spark, tmp_path):
    assert latest_outputs(spark, str(tmp_path)) == {}
    assert read_log(spark, str(tmp_path / "log"), "a int").count() == 0
    os.makedirs(tmp_path / "_commits")
    (tmp_path / "_commits" / "part-0.parquet").write_text("damaged for this test")
    with pytest.raises(Exception):
        latest_outputs(spark, str(tmp_path))
    with pytest.raises(Exception):
        read_log(spark, str(tmp_path / "_commits"), "a int").count()


def test_csv_files_with_other_column_order_are_refused(spark, tmp_path):
    names = [h for h, _ in MUNICIPAL_HEADERS]
    (tmp_path / "a.csv").write_text(",".join(names) + "\nA,B,01,001,10,5,1,1\n")
    assert read_municipal_csv(spark, str(tmp_path)).first().population == 10
    swapped = [*names[:4], names[5], names[4], *names[6:]]
    (tmp_path / "b.csv").write_text(",".join(swapped) + "\nA,C,01,002,5,10,1,1\n")
    with pytest.raises(Exception):
        read_municipal_csv(spark, str(tmp_path)).collect()


def test_unstable_clusters_raise(spark):
    points = spark.range(200).select(F.col("id").alias("k"), F.rand(3).alias("x"), F.rand(4).alias("y"))
    with pytest.raises(RuntimeError):
        kmeans(points, "k", ["x", "y"], max_steps=1)
