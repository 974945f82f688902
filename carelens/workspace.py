"""Shared working folders for jobs that write tables.

Jobs that materialise tables (report folders, catchment layers, stream state)
write under the cluster's shared checkpoint folder, named by the session
setting ``spark.checkpoint.dir``.  Nothing here ever deletes a path: every run
writes into a fresh sub-folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: it names storage every
    executor can reach.  A local-mode session without it (a laptop, a test)
    gets a fresh private temporary folder as its checkpoint directory.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables need a "
                "shared folder that every executor can reach"
            )
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carelens-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder, once."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/carelens/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` reliably to the shared checkpoint folder.

    Used where a plan is reused by several outputs; a reliable checkpoint
    survives executor loss, unlike cached blocks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run(base: str) -> str:
    """A fresh, never-existing run folder under ``base`` (sortable by start time)."""
    import datetime as _dt

    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/runs/{stamp}-{uuid.uuid4().hex[:8]}"


COMMITS = "run string, name string, path string, committed_at timestamp, parents array<string>"


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet files at ``path``, or no rows where the path does not exist.

    Every other error is raised: a file that cannot be read is not an empty table.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commit_run(spark: SparkSession, base: str, run_path: str, tables: dict, parents=()) -> None:
    """Record a finished run: one appended row per output table in ``base/_commits``.

    Outputs of earlier runs are left in place; the latest committed run is the
    current one.  A run stopped before this call is never seen by readers, so
    a rerun gives the same outputs.  ``parents`` names the runs whose state
    this one has taken in.
    """
    import datetime as _dt

    now = _dt.datetime.now(_dt.timezone.utc)
    rows = [(run_path, name, path, now, list(parents)) for name, path in tables.items()]
    spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/_commits")


def latest_outputs(spark: SparkSession, base: str) -> dict:
    """Table name -> path of the latest committed run under ``base`` (empty if none)."""
    log = read_if_present(spark, f"{base.rstrip('/')}/_commits", COMMITS)
    last = log.agg(F.max("run").alias("run")).first()["run"]
    if last is None:
        return {}
    return {r["name"]: r["path"] for r in log.filter(F.col("run") == last).select("name", "path").collect()}


def open_runs(spark: SparkSession, base: str, name: str) -> dict:
    """Run -> path of table ``name`` for every committed run that no other run has taken in.

    More than one means that runs overlapped and their states are to be merged.
    """
    log = read_if_present(spark, f"{base.rstrip('/')}/_commits", COMMITS)
    taken = log.select(F.explode("parents").alias("run"))
    return {r["run"]: r["path"] for r in log.filter(F.col("name") == name).join(taken, "run", "left_anti").collect()}
