"""Shuffle documents into shards of equal counts, however large the table is.

The first pass scatters the rows into buckets by a seeded hash; a bucket fits in a task's
memory. The second pass shuffles each bucket by Fisher-Yates and writes it. Buckets follow
each other in one random order of the whole table, which is cut into the shards. Only
Spark's own functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtvalue.session import new_run_dir

#: Text bytes in a bucket.
BUCKET_BYTES = 128_000_000


def shuffled_shards(docs: DataFrame, shards: int = 16, seed: int = 2024, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Give every row a place in a random order: ``shard`` from 0 and ``slot``, gapless from 0 in each shard.

    ``docs`` has doc_id and text. All rows and columns are kept, but for columns named shard or slot, which are
    replaced. Row counts of shards differ by one at most. Null and empty texts are rows like others, and so are
    repeated ones; rows that repeat both doc_id and text share a bucket. The seed and the shuffle partitions
    decide the order. An empty table gives no rows.
    """
    spark = docs.sparkSession
    total, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = max(math.ceil(size / bucket_bytes), int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).cast("int").alias("bucket"),
    )
    in_order = Window.partitionBy("bucket").orderBy("doc.doc_id", "doc.text")
    scattered = rows.repartitionById(buckets, "bucket").withColumn("row", F.row_number().over(in_order))

    # One small row per bucket: how many rows the buckets before it hold, and a Fisher-Yates shuffle of its row numbers.
    counts = rows.groupBy("bucket").agg(F.count(F.lit(1)).cast("int").alias("n"))
    before = F.sum("n").over(Window.orderBy("bucket")) - F.col("n")
    counts = counts.withColumn("before", before).repartitionById(buckets, "bucket")
    orders = counts.select("bucket", "before", F.shuffle(F.sequence(F.lit(0), F.col("n") - 1), F.lit(seed)).alias("order"))

    # Spark sizes the orders as short rows and would send them to all tasks, so a merge join is asked for.
    place = scattered.join(orders.hint("merge"), "bucket").select("doc", (F.col("before") + F.element_at("order", F.col("row"))).alias("at"))
    place = place.withColumn("shard", F.expr(f"int(at * {shards} div {max(total, 1)})"))
    slot = F.expr(f"at - (shard * {total}L + {shards - 1}) div {shards}")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return place.select(*kept, "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, path: str, **options) -> DataFrame:
    """Write the shuffled rows to one folder per shard, and read them again.

    Each file holds one bucket's rows of a shard, in the order of their slots. ``options`` go to ``shuffled_shards``.
    """
    placed = shuffled_shards(docs, **options).sortWithinPartitions("shard", "slot")
    placed.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table in 16 shuffled shards: each document's size, checksum and place."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    written = write_shards(docs, new_run_dir(spark, "document-shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
