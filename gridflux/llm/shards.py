"""Contiguous shards of nearly equal byte size.

Documents are ordered by id over range partitions. Each partition's total gives the size and number
of rows before it, a running sum inside the partition gives every document its place on one global
scale of bytes, and equal cuts of that scale are the shards. Only ids, sizes and checksums are
shuffled. Everything is a column expression, so it all runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflux.llm.corpus import staged, table, text_of


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards`` runs of the doc_id order.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard and slot, the place
    inside the shard from 0. A document lies in the shard that holds the middle of its byte range, so
    a shard misses its target by less than its largest document. A null text counts as empty, null
    ids come first, and rows with equal ids keep their order in the input.
    """
    order = ["doc_id", "arrival"]
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text_of()) + 1).cast("long").alias("size"),
        F.crc32(text_of()).alias("text_crc32"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    ranged = sized.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    placed = staged(ranged, "sized-documents")

    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("block").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = blocks.select(  # one row per partition
        "block",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    running = Window.partitionBy("block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    scale = (
        placed.withColumns(
            {"bytes_here": F.sum("size").over(running), "row_here": F.row_number().over(running)}
        )
        .join(F.broadcast(before), "block")
        .withColumns(
            {
                # twice the middle of the document's byte range, to stay in integers
                "middle": 2 * (F.col("bytes_before") + F.col("bytes_here")) - F.col("size"),
                "row": F.col("rows_before") + F.col("row_here") - 1,
            }
        )
        .withColumn("shard", F.expr(f"cast(middle * {shards} div (2 * total) as int)"))
    )
    first = scale.groupBy("shard").agg(F.min("row").alias("first_row"))  # one row per shard
    return scale.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def sharded_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Eight shards of all documents for data-parallel readers."""
    return shard_by_bytes(table(spark, data_root, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
