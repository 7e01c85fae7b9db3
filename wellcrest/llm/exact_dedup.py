"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new batch is
reduced to one row per digest, anti-joined with the index (a sort-merge join
that reads the index without a shuffle), and what is new is appended.

The caller names each batch. A batch that is run again under its name, for example
after a stop, is judged as if it had left nothing in the index, so it keeps the same
texts; nothing is entered twice.

Texts are equal when they agree after every space, tab and line break is
deleted; a null text equals the empty one. Of the equal texts of the batch that
first brings them, the row with the most code points stays, then the smallest
id (null ids last), then the earlier row. Later batches keep none of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcrest.functions.frames import fresh_path, materialise
from wellcrest.llm import rows


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text without its white space."""
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")
    return F.sha2(F.encode(bare, "UTF-8"), 256)


class DigestIndex:
    """Digests seen so far: (digest, keep_id, batch), bucketed and sorted by digest.

    Opening the same ``path`` again, also from another session, continues the
    index; ``buckets`` must then be the same.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, entries: DataFrame) -> None:
        """Add (digest, keep_id, batch) rows, one file per bucket."""
        ordered = entries.select("digest", "keep_id", "batch").repartition(self.buckets, "digest")
        ordered.write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide every row of the batch named ``batch`` and add its new texts to the index.

    Returns per row: row (its place), doc_id, keep_id (the id that stands for
    the text in the index), group_size (equal texts in this batch), kept,
    digest. An empty batch leaves the index as it is.
    """
    text = F.col(f"doc.{text_col}")
    seen = materialise(
        rows.keyed(docs).select(
            "row", F.col(f"doc.{id_col}").alias("doc_id"), text_digest(text).alias("digest"),
            F.coalesce(F.char_length(text), F.lit(0)).alias("length"),
        ),
        "digests",
    )
    first = F.struct((-F.col("length")).alias("l"), F.col("doc_id").isNull().alias("n"), "doc_id", "row")
    groups = seen.groupBy("digest").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("group_size"))
    earlier = index.read().where(F.col("batch") != batch).select("digest", F.lit(True).alias("known"), F.col("keep_id").alias("known_id"))
    # Stored, so that the join below can split the rows of one very common text.
    decided = materialise(
        groups.hint("merge").join(earlier, "digest", "left").select(
            "digest", F.when(F.col("known"), F.col("known_id")).otherwise(F.col("first.doc_id")).alias("keep_id"), "group_size",
            F.when(F.col("known").isNull(), F.col("first.row")).alias("keep_row"),
        ),
        "decided",
    )
    new = decided.where("keep_row is not null").hint("merge").join(index.read().select("digest"), "digest", "left_anti")
    index.append(new.select("digest", "keep_id", F.lit(batch).alias("batch")))
    return seen.join(decided, "digest").select(
        "row", "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"), "digest",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, from a fresh index."""
    index = DigestIndex(spark, fresh_path(spark, "digest-index"))
    return deduplicate(rows.table(spark, folder, "documents"), index, "documents").select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, columns unchanged."""
    index = DigestIndex(docs.sparkSession, fresh_path(docs.sparkSession, "digest-index"))
    return rows.keep_rows(docs, deduplicate(docs, index, "documents").where("kept"))
