"""Contiguous shards of near-equal byte size.

Rows are range-partitioned in the given order, each partition is summed, and the
running sum of these few totals gives every row its global byte offset. Cutting
the whole at equal targets yields contiguous shards: a row goes where its middle
byte lies, so no shard is off its target by more than half a row at each end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcrest.functions.frames import materialise
from wellcrest.llm import rows


def contiguous_shards(data: DataFrame, shards: int, order: str, size: Column) -> DataFrame:
    """``data`` with shard (0 to ``shards`` - 1) and slot (its place there, gapless from 0).

    Rows follow column ``order``, nulls first; ties and repeated rows keep their
    input order and may fall into different shards. ``size`` is a row's positive
    size in bytes; null counts as 0. An empty table gives an empty result.
    """
    spark = data.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sized = data.select(
        F.struct("*").alias("doc"), F.col(order).alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("tie"),
    )
    # Stored once: totals and rows must agree on where each partition begins.
    dealt = materialise(
        sized.repartitionByRange(parts, "key", "tie").withColumn("part", F.spark_partition_id()), "shard-order"
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    totals = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    offsets = totals.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy("key", "tie")
    placed = (
        dealt.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nth", F.row_number().over(inside))
        .join(F.broadcast(offsets), "part")
        .withColumn("middle2", 2 * (F.col("bytes_before") + F.col("end")) - F.col("size"))
        .withColumn("shard", F.expr(f"int(least({shards - 1}, middle2 * {shards} div greatest(2 * total, 1)))"))
        .withColumn("nth", F.col("rows_before") + F.col("nth"))
    )
    firsts = placed.groupBy("shard").agg(F.min("nth").alias("first"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc.*", "shard", (F.col("nth") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """All documents in order of id, cut into shards of near-equal bytes.

    A document takes the UTF-8 bytes of its text (a null text none) and 8 more.
    """
    utf8 = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = rows.table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(utf8) + 8).cast("long").alias("size"), F.crc32(utf8).alias("text_crc32")
    )
    return contiguous_shards(docs, shards, "doc_id", F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
