"""Shuffled training shards: every document once, in random order, in shards of equal row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from carelens.workspace import run_dir

#: Text that one bucket holds on average; a task shuffles one bucket in memory at a time.
BUCKET_BYTES = 16 << 20


def write_shards(
    docs: DataFrame, path: str, shards: int = 8, seed: int = 0, key: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle ``docs`` into ``shards`` and write them to ``path``; gives the written table.

    The first pass scatters the documents into buckets by a seeded hash of
    their key, so equal texts and large sources spread evenly.  The second
    pass gives each bucket a Fisher-Yates shuffle (Spark's ``shuffle`` of an
    array) and writes it.  The shuffled buckets, one after another, are cut
    into shards whose row counts differ by one at most.

    The result has the columns of ``docs``, ``shard`` (a folder each) and
    ``slot``, the row's position in its shard from 0.  Columns of those two
    names are replaced.  Keys are unique and not null; a null text stays null.
    An empty table gives no rows.  The same seed and bucket size give the same
    order, so a task that is run again writes the same rows.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    rows, buckets = size[0], 1 + size[1] // bucket_bytes
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)).cast("int")

    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.groupBy(bucket.alias("_bucket")).count().select("_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))

    record = F.struct(*docs.columns)
    scattered = docs.select(bucket.alias("_bucket"), F.col(key).alias("_key"), record.alias("_row"))
    sorted_buckets = scattered.repartitionById(buckets, F.col("_bucket")).sortWithinPartitions("_bucket", "_key")
    shuffled = sorted_buckets.groupBy("_bucket").agg(F.shuffle(F.collect_list("_row"), F.lit(seed)).alias("_rows"))
    placed = shuffled.join(F.broadcast(starts), "_bucket").select("_start", F.posexplode("_rows").alias("_at", "_row"))
    whole = placed.select("_row.*", (F.col("_start") + F.col("_at")).alias("_place"))
    # Shard k begins at the first place p with p * shards >= k * rows.
    cut = whole.withColumn("shard", F.expr(f"_place * {shards} div {max(rows, 1)}"))
    slot = F.expr(f"_place - (shard * {rows} + {shards - 1}) div {shards}")
    result = cut.withColumn("slot", slot).withColumn("shard", F.col("shard").cast("int")).drop("_place")
    result.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(result.schema).parquet(path).select(*docs.columns, "shard", "slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all ``documents`` to eight shuffled shards and list what each shard holds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    written = write_shards(docs, f"{run_dir(spark, 'shards')}/documents")
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
