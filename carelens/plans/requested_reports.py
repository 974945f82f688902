"""All twenty dashboard reports for every filter choice that users asked for, in one pass per report."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.enrich import enrich_facilities, with_nse_group
from carelens.operators.requests import MAP_TAB, routed
from carelens.plans.reports import ENRICHED_REPORTS, FILTER_COLUMNS, REPORT_BUILDERS
from carelens.plans.tables import upsert_current
from carelens.schemas import CLINIC_ROWS
from carelens.sources import tables
from carelens.workspace import commit_run, cut_lineage, new_run, run_dir

#: Filter choices that are sent to every executor at most.
BROADCAST_CHOICES = 200_000


def requested_choices(requests: DataFrame) -> DataFrame:
    """The distinct filter choices of report requests, numbered; NULL where a filter is off."""
    asked = routed(requests).filter(F.col("served_tab") != MAP_TAB).select(*FILTER_COLUMNS).distinct()
    return cut_lineage(asked.withColumn("choice", F.monotonically_increasing_id()))


def _filters_on(columns) -> F.Column:
    """Which filters are on, as a string of 0 and 1."""
    return F.concat(*(F.when(c, "1").otherwise("0") for c in columns))


def per_choice(facilities: DataFrame, choices: DataFrame) -> DataFrame:
    """Each facility once for every choice that selects it, with the choice's number.

    A facility can only match the eight choices that its own three values
    allow, each filter being on or off, so these are looked up instead of
    comparing it with every choice.
    """
    wanted = choices.select(
        "choice", _filters_on(F.col(c).isNotNull() for c in FILTER_COLUMNS).alias("_on"), *(F.coalesce(c, F.lit("")).alias(f"_{c}") for c in FILTER_COLUMNS)
    )
    if choices.count() <= BROADCAST_CHOICES:
        wanted = F.broadcast(wanted)
    on = F.explode(F.array(*(F.lit(f"{i:03b}") for i in range(8))))
    looking = facilities.withColumn("_on", on)
    for i, c in enumerate(FILTER_COLUMNS):
        looking = looking.withColumn(f"_{c}", F.when(F.substring("_on", i + 1, 1) == "1", F.col(c)).otherwise(""))
    return looking.join(wanted, ["_on", *(f"_{c}" for c in FILTER_COLUMNS)]).select(*facilities.columns, "choice")


def requested_reports(spark: SparkSession, tables_dir: str, out_dir: str = None, kept_dir: str = None, report_threads: int = 4) -> DataFrame:
    """Write each report as one table that holds its rows for all requested choices.

    New clinic rows are merged into the current facility table kept in
    ``kept_dir`` (without it, a new one), and every report reads that table.  Each output row names its choice in ``for_state``,
    ``for_nse_group`` and ``for_specialty``.  Returns the number of rows per
    choice and report, 0 where a report is empty.
    """
    base = out_dir or run_dir(spark, "requested_reports")
    run = new_run(base)
    kept = upsert_current(spark, tables.clinic_rows(spark, tables_dir), kept_dir or f"{run}/current_state")["current"]
    current = spark.read.schema(CLINIC_ROWS).parquet(kept)
    choices = requested_choices(tables.dashboard_requests(spark, tables_dir))
    named = choices.select("choice", *(F.col(c).alias(f"for_{c}") for c in FILTER_COLUMNS))
    sources = {
        True: per_choice(enrich_facilities(current, tables.municipal_stats(spark, tables_dir)), choices),
        False: per_choice(with_nse_group(current), choices),
    }

    def write_report(name: str) -> tuple[str, str]:
        rows = REPORT_BUILDERS[name](sources[name in ENRICHED_REPORTS], by=("choice",))
        path = f"{run}/reports/{name}"
        rows.join(named, "choice").write.parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=report_threads) as pool:
        outputs = dict(pool.map(write_report, REPORT_BUILDERS))
    commit_run(spark, base, run, {"current": kept, **{f"reports/{k}": v for k, v in outputs.items()}})

    counts = [spark.read.parquet(path).groupBy("choice").count().withColumn("report", F.lit(name)) for name, path in outputs.items()]
    names = F.explode(F.array(*map(F.lit, outputs)))
    return (
        choices.withColumn("report", names)
        .join(cut_lineage(reduce(DataFrame.unionByName, counts)), ["choice", "report"], "left")
        .select(*FILTER_COLUMNS, "report", F.coalesce("count", F.lit(0)).alias("rows"))
    )
