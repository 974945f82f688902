"""A Merkle manifest of a document table: one root digest, and a proof for every document.

Each document is a leaf.  The leaves of one group (a language, say) form a
tree, in order of their keys: every eight consecutive nodes become one, until
one is left.  The groups' last nodes form the tree above in the same way.
Whoever keeps the root can later tell which documents have changed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from carelens.llm.frames import BROADCAST_ROWS, numbered
from carelens.workspace import cut_lineage

FAN = 8
#: Runs of sibling nodes are sent to every executor if there are so many at most (about 600 bytes each).
BROADCAST_RUNS = 50_000

#: Climbs from every leaf to the root: a row per leaf and level, with the
#: digest that follows from the leaf's own and the siblings of the node reached.
#: The recursion itself carries no siblings, as Spark shuffles its rows at every level.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT key, 0 AS level, parent, slot, folded FROM {leaves}
  UNION ALL
  SELECT /*+ {hint}(runs) */
    climb.key,
    runs.level,
    runs.parent,
    runs.slot,
    if(climb.folded IS NULL, NULL, unhex(sha2(array_join(
      transform(runs.digests, (digest, i) -> if(i = climb.slot, lower(hex(climb.folded)), digest)), ''), 256)))
  FROM climb JOIN {runs} AS runs ON runs.id = climb.parent
)
SELECT /*+ {hint}(runs) */
  climb.key,
  climb.level,
  climb.folded,
  unhex(array_join(filter(runs.digests, (digest, i) -> i <> climb.slot), '')) AS siblings
FROM (SELECT * FROM climb LIMIT ALL) AS climb LEFT JOIN {runs} AS runs ON runs.id = climb.parent
"""


class Manifest(NamedTuple):
    """``leaves``: key, digest, tree and the link to a run; ``runs``: up to eight sibling digests each, linked upwards; ``trees``: each group's last digest."""

    leaves: DataFrame
    runs: DataFrame
    trees: DataFrame
    root: str | None


def record_digest(*columns: str) -> Column:
    """SHA-256 over some columns, each as ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _linked(nodes: DataFrame, level: int, top: int, trees: int) -> DataFrame:
    """Add each node's link to the run that holds it: ``parent`` and ``slot``.

    A tree's last node (``size`` 1) goes on in the tree above, whose number is
    -1 and whose levels begin after ``top``.
    """
    alone = F.col("size") == 1
    goes_on = alone & (F.col("tree") >= 0) & F.lit(trees > 1)
    number = F.when(alone, F.col("tree")).otherwise(F.col("node"))
    parent_level = F.when(goes_on, top + 1).when(~alone, level + 1)
    tree = F.when(alone, -1).otherwise(F.col("tree"))
    return nodes.select(
        "*",
        F.when(parent_level.isNotNull(), F.concat_ws(".", parent_level, tree, F.floor(number / FAN))).alias("parent"),
        (number % FAN).cast("int").alias("slot"),
    )


def _levels(nodes: DataFrame, level: int, top: int, trees: int) -> tuple[list[DataFrame], list[DataFrame], int]:
    """Build the levels above ``nodes`` (tree, node, size, digest), each from the one below.

    Gives the levels' runs, the nodes that are their tree's last, and the last level.
    """
    runs, last = [], [nodes.filter("size = 1")]
    while not nodes.filter("size > 1").isEmpty():
        level += 1
        child = F.struct((F.col("node") % FAN).alias("slot"), "digest")
        grouped = nodes.filter("size > 1").groupBy("tree", F.floor(F.col("node") / FAN).alias("node"), F.ceil(F.col("size") / FAN).alias("size"))
        digests = grouped.agg(F.array_sort(F.collect_list(child))["digest"].alias("digests"))
        made = digests.withColumn("digest", F.sha2(F.array_join("digests", ""), 256)).withColumn("id", F.concat_ws(".", F.lit(level), "tree", "node"))
        runs.append(cut_lineage(_linked(made, level, top, trees).withColumn("level", F.lit(level))))
        nodes = runs[-1].select("tree", "node", "size", "digest")
        last.append(nodes.filter("size = 1"))
    return runs, last, level


def build(docs: DataFrame, columns: tuple[str, ...], key: str = "doc_id", group: str = "lang") -> Manifest:
    """Build the manifest of ``docs`` over ``columns``, with one tree per value of ``group``.

    Keys are unique and not null; a null group is a group of its own and comes
    first.  Any column may be null or very long; others are ignored.  A group
    of one document has that leaf as its tree's digest.  An empty table has no
    root (``None``).  Every level is written before the next one is built from
    it, and a run is one small group however large its tree is.
    """
    digests = cut_lineage(docs.select(F.col(key).alias("key"), F.col(group).alias("group"), record_digest(*columns).alias("digest")))
    placed = numbered(digests, "group", "key")
    groups = cut_lineage(placed.groupBy("group").agg(F.min("place").alias("start"), F.count("*").alias("size")))
    trees = cut_lineage(numbered(groups, "group").withColumnRenamed("place", "tree").withColumnRenamed("group", "of"))
    count = trees.count()
    by_group = F.broadcast(trees) if count <= BROADCAST_ROWS else trees
    leaves = placed.join(by_group, F.col("group").eqNullSafe(F.col("of"))).select("key", "tree", (F.col("place") - F.col("start")).alias("node"), "size", "digest")

    # The levels of the tree above come after those of the tallest tree below.
    tallest, top = trees.agg(F.max("size")).first()[0] or 0, 0
    while FAN**top < tallest:
        top += 1
    leaves = cut_lineage(_linked(leaves, 0, top, count))
    runs, last, _ = _levels(leaves.select("tree", "node", "size", "digest"), 0, top, count)
    subroots = last[0]
    for rows in last[1:]:
        subroots = subroots.unionByName(rows)
    subroots = cut_lineage(subroots.select("tree", "digest"))
    above = subroots.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("node"), F.lit(count).cast("long").alias("size"), "digest")
    top_runs, top_last, _ = _levels(above, top, top, count)
    root = top_last[-1].first()

    all_runs = leaves.sparkSession.createDataFrame([], "id string, level int, parent string, slot int, digests array<string>")
    for rows in runs + top_runs:
        all_runs = all_runs.unionByName(rows.select(all_runs.columns))
    return Manifest(leaves, all_runs, subroots, root and root["digest"])


def verify(manifest: Manifest, docs: DataFrame, columns: tuple[str, ...], key: str = "doc_id", broadcast_runs: int = BROADCAST_RUNS) -> DataFrame:
    """Check the documents as they are now against a manifest: one row per document that it lists.

    Gives ``key, leaf, subroot, root, proof_sha256, folded_root, verified``.
    A recursive query climbs from every leaf to the root.  Where a document is
    gone, ``folded_root`` is null and ``verified`` false; documents that the
    manifest doesn't list are left out.

    Up to ``broadcast_runs`` runs are sent to every executor; more are joined
    by a shuffle at each level, of which there is one more when there are
    eight times as many documents.
    """
    now = docs.select(F.col(key).alias("key"), F.unhex(record_digest(*columns)).alias("folded"))
    leaves = cut_lineage(manifest.leaves.join(now, "key", "left").select("key", "parent", "slot", "folded"))
    hint = "BROADCAST" if manifest.runs.count() <= broadcast_runs else "MERGE"
    steps = docs.sparkSession.sql(CLIMB_SQL.replace("{hint}", hint), leaves=leaves, runs=manifest.runs)
    siblings = F.transform(F.array_sort(F.collect_list(F.struct("level", "siblings"))), lambda s: F.lower(F.hex(s["siblings"])))
    proofs = steps.groupBy("key").agg(F.lower(F.hex(F.max_by("folded", "level"))).alias("folded"), F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"))
    few = manifest.trees.count() <= BROADCAST_ROWS
    subroots = manifest.trees.withColumnRenamed("digest", "subroot")
    found = manifest.leaves.select("key", "tree", "digest").join(F.broadcast(subroots) if few else subroots, "tree").join(proofs, "key")
    return found.select(
        F.col("key").alias(key),
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(manifest.root).alias("root"),
        "proof_sha256",
        F.col("folded").alias("folded_root"),
        F.coalesce(F.col("folded") == F.lit(manifest.root), F.lit(False)).alias("verified"),
    )
