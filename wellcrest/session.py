"""Session settings the library's plans rely on.

Joins against catalogue-sized tables are left to adaptive execution, which
measures both sides at run time, broadcasts small ones and splits skewed
partitions; these settings keep that behaviour on.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ADAPTIVE = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply the adaptive-execution settings (and ``overrides``) to a running session."""
    for k, v in {**ADAPTIVE, **(overrides or {})}.items():
        spark.conf.set(k, v)
    return spark
