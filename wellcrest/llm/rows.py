"""Row keys and whole-row handling shared by the operators.

Input tables may repeat an id, lack one, or carry columns named like those an
operator adds. Whole rows therefore travel as one struct, and a row is told
apart by its place in the input, not by its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table(spark, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keyed(rows: DataFrame) -> DataFrame:
    """Each input row as struct ``doc`` with its place ``row``.

    The place is the same on every evaluation of a table scan or any other
    frame that reads its rows in a fixed order; store other frames first.
    """
    return rows.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))


def keep_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose place is in ``kept.row``, columns unchanged."""
    return keyed(rows).join(kept.select("row"), "row", "left_semi").select("doc.*")
