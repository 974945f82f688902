"""Line deduplication: boilerplate lines that spread over many sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from carelens.llm.frames import join_keys
from carelens.workspace import cut_lineage

#: Distinct sites from which on a line is boilerplate.
SITES = 8
#: Estimates this near the threshold, as a share of it, are replaced by exact counts.
NEAR = 0.25
#: A document with more than this percentage of widely spread lines is itself a copy.
COPIED = 75
#: Words at either end of a line by which an edited copy of it is still known.
ENDS = 5


def document_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source") -> DataFrame:
    """One row per non-blank line: ``row, site, n, at, line, start, end``.

    ``line`` hashes the line without surrounding white space, ``start`` and
    ``end`` its first and last words; ``n`` counts the document's lines.
    """
    parts = docs.select(F.col(key).alias("row"), F.coalesce(site, F.lit("")).alias("site"), F.split(text, "\n").alias("lines"))
    filled = F.filter(F.transform("lines", lambda x, i: F.struct(i.alias("at"), bare(x).alias("text"))), lambda x: x["text"] != "")
    lines = parts.select("row", "site", filled.alias("lines")).select("row", "site", F.size("lines").alias("n"), F.inline("lines"))
    ends = {name: F.xxhash64(F.substring_index("text", " ", words)) for name, words in (("start", ENDS), ("end", -ENDS))}
    return lines.select("row", "site", "n", "at", F.xxhash64("text").alias("line"), *(c.alias(name) for name, c in ends.items()))


def bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\f\v"))


def wide_lines(lines: DataFrame, sites: int) -> DataFrame:
    """``line, start, end`` of lines on at least ``sites`` sites.

    Sites are estimated by HyperLogLog sketches, merged by aggregation; for
    lines near the threshold they are counted exactly.
    """
    often = cut_lineage(lines.groupBy("line").agg(F.count("*").alias("_n")).filter(F.col("_n") >= sites).select("line"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12)))
    ends = [F.first(c).alias(c) for c in ("start", "end")]
    spread = join_keys(lines, often, "line").groupBy("line").agg(estimate.alias("sites"), *ends)
    spread = cut_lineage(spread.filter(F.col("sites") >= sites * (1 - NEAR)))
    near = cut_lineage(spread.filter(F.col("sites") <= sites * (1 + NEAR)).select("line"))
    exact = join_keys(lines, near, "line").select("line", "site").distinct().groupBy("line").agg(F.count("*").alias("exact"))
    return cut_lineage(spread.join(exact, "line", "left").filter(F.coalesce("exact", "sites") >= sites).select("line", "start", "end"))


def copied_documents(lines: DataFrame, wide: DataFrame) -> DataFrame:
    """``row`` of documents that were themselves copied: nearly all their lines begin or end like a wide line.

    So a copy is known although some of its lines were edited, while a page
    with little text of its own under a shared notice is none.
    """
    alike = [join_keys(lines, cut_lineage(wide.select(end).distinct()), end).select("row", "n", "at") for end in ("start", "end")]
    counts = alike[0].unionByName(alike[1]).distinct().groupBy("row", "n").agg(F.count("*").alias("alike"))
    return cut_lineage(counts.filter(F.col("alike") * 100 > F.col("n") * COPIED).select("row"))


def boilerplate_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """``line, keeper``: hashes of boilerplate lines, and the smallest document that has each.

    A line is boilerplate when documents on at least ``sites`` sites have it,
    whatever stands next to it.  Copies of whole documents don't count, so
    the lines of an article that many sites took over stay.
    """
    wide = wide_lines(lines, sites)
    held = cut_lineage(join_keys(lines, wide.select("line"), "line").select("line", "row", "site"))
    pages = join_keys(held, copied_documents(lines, wide), "row", "left_anti")
    found = pages.groupBy("line", "site").agg(F.min("row").alias("row")).groupBy("line").agg(F.count("*").alias("sites"), F.min("row").alias("keeper"))
    return found.filter(F.col("sites") >= sites).select("line", "keeper")


def without_boilerplate(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source", sites: int = SITES) -> DataFrame:
    """The documents, all columns, without boilerplate lines, plus ``n_lines`` and ``n_removed_lines``.

    Of each boilerplate line the smallest document keeps its occurrences
    (copied documents aside).
    Blank lines stay, null texts stay null, and a null site counts as one
    site.  Columns of the documents named like the two counts are replaced.
    """
    lines = cut_lineage(document_lines(docs, key, text, site))
    found = cut_lineage(boilerplate_lines(lines, sites))
    hits = join_keys(lines.select("row", "at", "line"), cut_lineage(found.select("line")), "line").join(found, "line").filter("row != keeper")
    removed = hits.groupBy(F.col("row").alias("_row")).agg(F.collect_set("at").alias("_at"))
    rows = docs.drop("n_lines", "n_removed_lines").join(removed, F.col(key) == F.col("_row"), "left").withColumn("_lines", F.split(text, "\n"))
    kept = F.array_join(F.filter("_lines", lambda x, i: ~F.array_contains("_at", i)), "\n")
    counts = {"n_lines": F.greatest(F.size("_lines"), F.lit(0)), "n_removed_lines": F.coalesce(F.array_size("_at"), F.lit(0))}
    return rows.withColumns(counts).withColumn(text, F.when(F.col("_at").isNull(), F.col(text)).otherwise(kept)).drop("_row", "_at", "_lines")


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that many sources share."""
    return without_boilerplate(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("doc_id", "text", "n_lines", "n_removed_lines")
