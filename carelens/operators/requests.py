"""The report-request log: routing, sessions, popularity, cache replay.

Requests delivered twice carry the same request_id and identical values, so
one row per request_id is kept.  The map tab (dashboard6) ignores the three
report filters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.filters import active_value
from carelens.workspace import cut_lineage

TABS = ["dashboard1", "dashboard2", "dashboard3", "dashboard4", "dashboard5", "dashboard6"]
MAP_TAB = "dashboard6"
FALLBACK_TAB = "dashboard1"
# Lifetime of a cached report set, in seconds.
CACHE_TTL_SECONDS = 600


def requests_once(requests: DataFrame) -> DataFrame:
    """One row per request_id (repeated deliveries are exact copies)."""
    return requests.dropDuplicates(["request_id"])


def served_tab(tab: F.Column) -> F.Column:
    """The tab actually served: known names as given, anything else the first tab."""
    return F.when(tab.isin(TABS), tab).otherwise(F.lit(FALLBACK_TAB))


def routed(requests: DataFrame) -> DataFrame:
    """Requests with served_tab, active filter values and radius validity."""
    df = requests_once(requests).withColumn("served_tab", served_tab(F.col("tab")))
    is_map = F.col("served_tab") == MAP_TAB
    return df.select(
        "*",
        F.when(~is_map, active_value(F.col("state_filter"))).alias("state"),
        F.when(~is_map, active_value(F.col("nse_filter"))).alias("nse_group"),
        F.when(~is_map, active_value(F.col("specialty_filter"))).alias("specialty"),
        F.when(is_map, F.coalesce(F.col("radius_km") > 0, F.lit(False))).alias("radius_valid"),
    )


def request_routing(requests: DataFrame) -> DataFrame:
    return routed(requests).select("request_id", "served_tab", "state", "nse_group", "specialty", "radius_valid")


def request_sessions(requests: DataFrame) -> DataFrame:
    """Per session: requests, time span, distinct raw tabs and map requests."""
    r = routed(requests)
    return r.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.countDistinct("tab").alias("n_tabs"),
        F.count(F.when(F.col("served_tab") == MAP_TAB, F.lit(1))).alias("map_requests"),
    )


def report_requests(requests: DataFrame) -> DataFrame:
    """Routed requests for the report tabs (not the map)."""
    return routed(requests).filter(F.col("served_tab") != MAP_TAB)


def filter_popularity(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested active-filter triples; ties to the smaller triple, NULL first."""
    counts = report_requests(requests).groupBy("state", "nse_group", "specialty").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(
        F.desc("n"), F.asc_nulls_first("state"), F.asc_nulls_first("nse_group"), F.asc_nulls_first("specialty")
    ).limit(k)


def facility_counts(requests: DataFrame, cube: DataFrame) -> DataFrame:
    """Facilities each report request selects, looked up in the precomputed filter cube.

    The cube holds one row per filter combination present in the data, so
    the lookup is an equi-join; combinations absent from the data count 0.
    """
    r = report_requests(requests).select("request_id", "state", "nse_group", "specialty")
    keys = r.select(
        "request_id",
        F.col("state").alias("k_state"),
        F.col("nse_group").alias("k_nse"),
        F.col("specialty").alias("k_spec"),
        F.col("state").isNull().alias("k_all_state"),
        F.col("nse_group").isNull().alias("k_all_nse"),
        F.col("specialty").isNull().alias("k_all_spec"),
    )
    c = cube.select(
        F.col("state").alias("c_state"),
        F.col("nse_group").alias("c_nse"),
        F.col("specialty").alias("c_spec"),
        "all_state",
        "all_nse_group",
        "all_specialty",
        "n",
    )
    cond = (
        (F.col("k_all_state") == F.col("all_state"))
        & (F.col("k_all_nse") == F.col("all_nse_group"))
        & (F.col("k_all_spec") == F.col("all_specialty"))
        & F.col("k_state").eqNullSafe(F.col("c_state"))
        & F.col("k_nse").eqNullSafe(F.col("c_nse"))
        & F.col("k_spec").eqNullSafe(F.col("c_spec"))
    )
    return keys.join(c, cond, "left").select("request_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_facilities"))


KEY_COLUMNS = ["state_filter", "nse_filter", "specialty_filter"]


def _run_starts(pdf: pd.DataFrame) -> np.ndarray:
    """Row positions where a new cache key begins, in rows sorted by key and time."""
    n = len(pdf)
    starts = np.zeros(n, dtype=bool)
    if n == 0:
        return starts
    starts[0] = True
    for c in KEY_COLUMNS:
        a = pdf[c].to_numpy(dtype=object)
        prev, cur = a[:-1], a[1:]
        both_null = pd.isna(prev) & pd.isna(cur)
        starts[1:] |= ~both_null & (pd.isna(prev) | pd.isna(cur) | (prev != cur))
    return starts


def _sorted(batches) -> pd.DataFrame:
    frames = [b for b in batches if len(b)]
    if not frames:
        return pd.DataFrame()
    pdf = pd.concat(frames, ignore_index=True)
    return pdf.sort_values(KEY_COLUMNS + ["t", "request_id"], na_position="first", kind="mergesort").reset_index(
        drop=True
    )


def _jumps(t: np.ndarray, i: int, ttl: int) -> int:
    return int(np.searchsorted(t, t[i] + ttl, side="left"))


def _key_of(pdf: pd.DataFrame, row: int) -> list:
    return [None if pd.isna(v) else v for v in (pdf[c].iloc[row] for c in KEY_COLUMNS)]


def _summarise_partition(batches, ttl: int):
    """Per partition: how its first key run ends for every possible entering state.

    Only the first run can continue a key from the previous partition; its
    first miss is one of the requests in its first TTL, or the first one
    after.  Trajectories from those candidates merge once they meet, so the
    work stays linear in the partition size.
    """
    pdf = _sorted(batches)
    if pdf.empty:
        return
    t = pdf["t"].to_numpy(dtype=np.int64)
    bounds = np.flatnonzero(_run_starts(pdf)).tolist() + [len(pdf)]
    lo, hi = bounds[0], bounds[1]
    run_t = t[lo:hi]
    n_window = int(np.searchsorted(run_t, run_t[0] + ttl, side="left"))
    cands = list(range(min(n_window + 1, len(run_t))))
    owner = np.full(len(run_t), -1, dtype=np.int64)
    exits = []
    for ci, c in enumerate(cands):
        i, last, exit_t = c, c, None
        while i < len(run_t):
            if owner[i] >= 0:
                exit_t = exits[owner[i]]
                break
            owner[i] = ci
            last = i
            i = _jumps(run_t, i, ttl)
        exits.append(int(run_t[last]) if exit_t is None else exit_t)
    last_exit = None
    if len(bounds) > 2:
        lt = t[bounds[-2]:bounds[-1]]
        i = last = 0
        while i < len(lt):
            last = i
            i = _jumps(lt, i, ttl)
        last_exit = int(lt[last])
    yield pd.DataFrame(
        {
            "part": [int(pdf["_part"].iloc[0])],
            "first_key": [_key_of(pdf, 0)],
            "last_key": [_key_of(pdf, len(pdf) - 1)],
            "cand_t": [[int(run_t[c]) for c in cands]],
            "cand_exit": [exits],
            "single_run": [len(bounds) == 2],
            "last_exit": [last_exit],
        }
    )


def _entry_candidates(summaries, ttl: int) -> dict:
    """Walk partitions in order: the first-run candidate each partition really starts from."""
    chosen, prev_key, prev_exit = {}, None, None
    for s in sorted(summaries, key=lambda r: r["part"]):
        first_key, cand_t = list(s["first_key"]), list(s["cand_t"])
        c = 0
        if prev_exit is not None and first_key == prev_key:
            threshold = prev_exit + ttl
            c = next((i for i, v in enumerate(cand_t) if v >= threshold), len(cand_t))
        chosen[s["part"]] = c
        if s["single_run"]:
            prev_exit = list(s["cand_exit"])[c] if c < len(cand_t) else prev_exit
        else:
            prev_exit = s["last_exit"]
        prev_key = list(s["last_key"])
    return chosen


def _replay_partitions(chosen: dict, ttl: int):

    def run(batches):
        pdf = _sorted(batches)
        if pdf.empty:
            return
        t = pdf["t"].to_numpy(dtype=np.int64)
        bounds = np.flatnonzero(_run_starts(pdf)).tolist() + [len(pdf)]
        hit = np.ones(len(pdf), dtype=bool)
        first = chosen.get(int(pdf["_part"].iloc[0]), 0)
        for r, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
            seg = t[lo:hi]
            i = first if r == 0 else 0
            while i < len(seg):
                hit[lo + i] = False
                i = _jumps(seg, i, ttl)
        yield pd.DataFrame({"request_id": pdf["request_id"].to_numpy(), "cache_hit": hit})

    return run


def cache_replay(requests: DataFrame, lifetime_s: int = CACHE_TTL_SECONDS) -> DataFrame:
    """Mark each report request as a cache hit or miss under a cache of ``lifetime_s`` seconds.

    The cache key is the raw filter triple (NULL, '' and 'Todos' differ).  A
    miss caches its key for the TTL; the next miss of that key is the first
    request at least TTL later.  Requests are range-partitioned by (key,
    time), so a busy key spreads over many equal-sized tasks, and written
    once as a checkpoint so every pass sees the same partitions.  Each task
    summarises how its first key run would go from every possible entering
    state; a pass over those small summaries, in partition order, fixes the
    real entering state of each task; a last parallel pass replays every
    partition from it.
    """
    r = report_requests(requests).select("request_id", *KEY_COLUMNS, F.unix_micros("requested_at").alias("t"))
    n_parts = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in KEY_COLUMNS] + [F.col("t"), F.col("request_id")]
    parted = r.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id())
    parted = cut_lineage(parted)
    summary_schema = (
        "part long, first_key array<string>, last_key array<string>, cand_t array<long>, "
        "cand_exit array<long>, single_run boolean, last_exit long"
    )
    ttl = lifetime_s * 1_000_000
    summarised = parted.mapInPandas(lambda batches: _summarise_partition(batches, ttl), schema=summary_schema)
    chosen = _entry_candidates([row.asDict() for row in summarised.collect()], ttl)
    return parted.mapInPandas(_replay_partitions(chosen, ttl), schema="request_id long, cache_hit boolean")


def cache_hits_by_key(requests: DataFrame, lifetime_s: int = CACHE_TTL_SECONDS) -> DataFrame:
    """Requests, hits, misses and hit rate of the report cache per raw filter triple."""
    keyed = report_requests(requests).select("request_id", *KEY_COLUMNS)
    hits = F.count_if("cache_hit")
    return keyed.join(cache_replay(requests, lifetime_s), "request_id").groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("requests"),
        hits.alias("hits"),
        (F.count("*") - hits).alias("misses"),
        (hits / F.count("*")).alias("hit_rate"),
    )
