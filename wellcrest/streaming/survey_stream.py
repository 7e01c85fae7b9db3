"""Structured Streaming jobs over survey exports and operations reports.

* :func:`ingest_survey` loads export files as they land into a typed survey
  table, exactly once: the file sink's log and the checkpoint record which
  files were committed, so a restart resumes after the last one.
* :func:`stream_distributions` keeps running value counts in the state store.
* :func:`upsert_operations` keeps one current row per (company, month); a
  later report replaces an earlier one, whatever order files arrive in.

Stateful results are published per micro-batch as a complete snapshot in a
fresh folder followed by a commit marker; readers take the newest committed
snapshot, so a replayed batch never mixes with an earlier attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcrest.operators.features import DISTRIBUTION_COLUMNS
from wellcrest.sources import io
from wellcrest.sources.tables import OPERATIONS_FIELDS, OPERATIONS_SCHEMA, SURVEY_SCHEMA

SNAPSHOT_MARK = "_SNAPSHOT-"
#: Bytes of landed files that one micro-batch takes. Batches by size keep their number small when exports are many.
BATCH_BYTES = 2**30


def _run_available(spark: SparkSession, writer) -> None:
    """Process what has landed. The files of a batch are listed by one task per core, not by one per file."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, spark.sparkContext.defaultParallelism)
    try:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    finally:
        spark.conf.set(key, before)
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def survey_files(spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of survey rows from Parquet export files landing in ``landing``.

    The survey schema is enforced on every file; files are taken oldest first.
    """
    return (
        spark.readStream.schema(SURVEY_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing)
    )


def ingest_survey(spark: SparkSession, landing: str, table_dir: str, checkpoint: str) -> DataFrame:
    """Append every newly landed export file to the survey table; returns the table."""
    stream = survey_files(spark, landing)
    _run_available(
        spark,
        stream.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint)
    )
    return spark.read.schema(SURVEY_SCHEMA).parquet(table_dir)


def _snapshot_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(f"{out_dir}/snap-{tag}")
        io.write_text(spark, f"{out_dir}/{SNAPSHOT_MARK}{tag}", str(batch_id))

    return write


def latest_snapshot(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The newest committed snapshot under ``out_dir`` (empty if none yet)."""
    marks = sorted(n for n in io.list_names(spark, out_dir) if n.startswith(SNAPSHOT_MARK))
    if not marks:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/snap-{marks[-1][len(SNAPSHOT_MARK):]}")


def stream_distributions(spark: SparkSession, landing: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Running (column_name, value, respondents) counts over landed survey files."""
    rows = survey_files(spark, landing)
    long = rows.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in DISTRIBUTION_COLUMNS
        ])).alias("_kv")
    ).select("_kv.column_name", "_kv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("respondents"))
    _run_available(
        spark,
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(_snapshot_writer(out_dir))
    )
    return latest_snapshot(spark, out_dir, "column_name string, value string, respondents bigint")


def operations_files(spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return (
        spark.readStream.schema(OPERATIONS_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing)
    )


def upsert_operations(spark: SparkSession, landing: str, out_dir: str, checkpoint: str) -> DataFrame:
    """One current row per (company_id, period_month): the latest reported_at wins.

    The state store keeps the latest report per key; each micro-batch
    publishes the current table.
    """
    reports = operations_files(spark, landing)
    others = [n for n, _ in OPERATIONS_FIELDS if n not in ("company_id", "period_month")]
    latest = reports.groupBy("company_id", "period_month").agg(
        F.max_by(F.struct(*others), F.col("reported_at")).alias("_r")
    )
    _run_available(
        spark,
        latest.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(_snapshot_writer(out_dir))
    )
    snap = latest_snapshot(spark, out_dir, latest.schema)
    return snap.select("company_id", "period_month", *[F.col(f"_r.{c}").alias(c) for c in others]).select(
        *[n for n, _ in OPERATIONS_FIELDS]
    )
