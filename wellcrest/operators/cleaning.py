"""Cleaning of raw survey exports, and an anonymous release of the cleaned answers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcrest.functions import vocab
from wellcrest.functions.frames import dealt, materialise

TRAITS = ["company_size", "job_role", "work_mode", "age_band", "gender_group"]
RELEASED_ANSWERS = ["burnout_score", "stress_level", "work_life_balance", "overtime_hours"]
# Persons who must share a combination of traits before it is released.
LEAST_SHARED = 10


def _stripped(c: str) -> Column:
    """Column ``c`` without surrounding Unicode white space."""
    return F.regexp_replace(F.col(c), r"(?U)^\s+|\s+\z", "")


def _spelled(c: Column, labels: list[str]) -> Column:
    """The label that ``c`` equals when ASCII case is ignored, else null."""
    small = F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
    found = F.create_map(*[F.lit(x) for label in labels for x in (label.lower(), label)])
    return F.try_element_at(found, small)


def clean_survey(survey: DataFrame) -> DataFrame:
    """One row per response_id with cleaned labels, and reject_reason (null: accepted).

    The latest submission stands, on equal times the one furthest down the
    export; this is settled before any is rejected, so an older answer never
    replaces a rejected one. Cleaning cleaned rows changes nothing.
    """
    rest = [c for c in survey.columns if c not in ("response_id", "submitted_at", "source_line")]
    latest = dealt(survey, survey.count(), "response_id").groupBy("response_id").agg(F.max(F.struct("submitted_at", "source_line", *rest)).alias("r")).select(
        "response_id", "r.*").select(*survey.columns)
    return clean_rows(latest)


def clean_rows(rows: DataFrame) -> DataFrame:
    """Every row with cleaned labels, and reject_reason (null: accepted)."""
    clean = rows.withColumns({c: _stripped(c) for c in ("job_role", "company_size", "work_mode", "burnout_level")})
    clean = clean.withColumns({
        "company_size": F.coalesce(_spelled(F.col("company_size"), vocab.SIZES), "company_size"),
        "work_mode": F.coalesce(_spelled(F.col("work_mode"), vocab.WORK_MODES), "work_mode"),
        "burnout_level": _spelled(F.col("burnout_level"), vocab.BURNOUT_LEVELS),
        "experience_years": F.when(F.col("experience_years") >= 0, F.col("experience_years")),
    })

    def outside(c: str, labels: list[str]) -> Column:
        return ~F.coalesce(F.col(c).isin(*labels), F.lit(False))

    return clean.withColumn("reject_reason", (
        F.when(F.coalesce(F.col("job_role"), F.lit("")) == "", "job_role")
        .when(outside("company_size", vocab.SIZES), "company_size")
        .when(outside("work_mode", vocab.WORK_MODES), "work_mode")
        .when(F.col("burnout_score").isNull(), "burnout_score")
    ))


def cleaning_report(survey: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One row: rows_read, rows_copied (a position read again), rows_superseded, rows_rejected."""
    read = survey.agg(F.count(F.lit(1)).alias("rows_read"), F.count_distinct("source_line").alias("lines"))
    kept = cleaned.agg(F.count(F.lit(1)).alias("submissions"), F.count("reject_reason").alias("rows_rejected"))
    return read.crossJoin(kept).select(
        "rows_read", (F.col("rows_read") - F.col("lines")).alias("rows_copied"),
        (F.col("lines") - F.col("submissions")).alias("rows_superseded"), "rows_rejected",
    )


def anonymous_release(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answers with five traits that at least ten persons share, and a report.

    Persons whose five traits are too rare lose age band and gender ('*'), and
    are released if ten of these share the other three; the rest are withheld.
    The decision is made on the table of trait combinations, not on persons.
    The report has one row: released_full, released_starred, withheld.
    """
    decade = F.floor(F.col("age") / 10) * 10
    persons = accepted.select(
        "company_size", "job_role", "work_mode",
        F.coalesce(F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string")), F.lit("unknown")).alias("age_band"),
        F.when(F.col("gender").isin("Female", "Male"), F.col("gender")).otherwise("Other").alias("gender_group"),
        *RELEASED_ANSWERS,
    )
    combos = persons.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"))
    rare = F.sum(F.when(F.col("n") < LEAST_SHARED, F.col("n"))).over(Window.partitionBy(*TRAITS[:3]))
    decided = combos.withColumn("level", (
        F.when(F.col("n") >= LEAST_SHARED, "full").when(rare >= LEAST_SHARED, "starred").otherwise("withheld")))
    # Stored once, so that Spark plans the join with the persons from its real size.
    decided = materialise(decided, "combinations")
    star = F.col("level") == "starred"
    released = persons.join(decided.where("level != 'withheld'"), TRAITS).select(
        *TRAITS[:3], *[F.when(star, "*").otherwise(F.col(c)).alias(c) for c in TRAITS[3:]], *RELEASED_ANSWERS)
    report = decided.agg(*[
        F.coalesce(F.sum(F.when(F.col("level") == level, F.col("n"))), F.lit(0)).alias(name)
        for level, name in (("full", "released_full"), ("starred", "released_starred"), ("withheld", "withheld"))
    ])
    return released, report
