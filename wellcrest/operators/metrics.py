"""Respondent enrichment and company-level rollups of the ETL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcrest.functions import vocab
from wellcrest.functions.frames import order_profile, ordinal_within
from wellcrest.operators.assign import assign_companies
from wellcrest.operators.context import CONTEXT_MEASURES, company_context
from wellcrest.operators.features import derive_respondents

CATALOG_RECORD = [c for c in vocab.CATALOG_COLUMNS if c != "company_id"]
ENRICHED_COMPANY_COLUMNS = [
    "company_alias", "company_size_company", "supported_roles", "primary_segment", "remote_policy",
    "country", "city", "region", "latitude", "longitude", "timezone",
]
# Columns of the respondent table enriched with the company record (44).
ENRICHED44 = (
    ["respondent_id"]
    + [
        "response_id", "source_line", "source_file", "submitted_at", "age", "gender", "job_role",
        "experience_years", "company_size", "work_mode", "work_hours_per_week", "overtime_hours",
        "meetings_per_day", "deadlines_missed", "job_satisfaction", "manager_support", "work_life_balance",
        "sleep_hours", "physical_activity_days", "screen_time_hours", "caffeine_intake", "social_support_score",
        "has_therapy", "stress_level", "anxiety_score", "depression_score", "burnout_score", "burnout_level",
        "seeks_professional_help",
    ]
    + ["high_burnout_risk", "experience_group", "company_id"]
    + ENRICHED_COMPANY_COLUMNS
)
METRIC_KEYS = [
    "company_id", "company_alias", "company_size", "country", "city", "region",
    "latitude", "longitude", "remote_policy", "primary_segment",
]


def _with_company(respondents: DataFrame, catalog: DataFrame, context: DataFrame | None, rows: int = 0) -> DataFrame:
    carry = [c for c in CATALOG_RECORD if c != "company_size"]
    own_size = catalog.withColumn("company_size_company", F.col("company_size"))
    assigned = assign_companies(respondents, own_size, carry=[*carry, "company_size_company"], company_columns=context, rows=rows)
    base = [c for c in respondents.columns]
    cols = base + ["company_id"]
    out = assigned.select(
        *cols,
        "company_alias",
        "company_size_company",
        *[c for c in carry if c != "company_alias"],
        *([c for c in CONTEXT_MEASURES] if context is not None else []),
    )
    return out


def enrich_respondents(survey: DataFrame, catalog: DataFrame) -> DataFrame:
    """The 44-column respondent table: survey, flag, band, drawn company and its record.

    Assignment and the catalogue lookup happen in one join of the survey with
    the (small) candidate table, which already carries each company's record.
    """
    return _with_company(derive_respondents(survey), catalog, None)


def intervention_gap(flag: str = "high_burnout_risk", active: str = "active_interventions"):
    """1 when the respondent is high risk and the company has no active interventions."""
    return (
        F.when((F.col(flag) == 1) & (F.col(active) == 0), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    )


def attach_context(survey: DataFrame, catalog: DataFrame, interventions: DataFrame, operations: DataFrame) -> DataFrame:
    """The enriched table: respondents, company record, company context, intervention gap.

    Company context is computed per company and joined to the candidate
    table before the survey meets it, so the survey is joined once.
    """
    ctx = company_context(interventions, operations)
    profile = survey.agg(*order_profile(survey.sparkSession, "source_line")).first().asDict()
    out = _with_company(derive_respondents(survey, profile=profile), catalog, ctx, profile["rows"])
    return out.withColumn("intervention_gap", intervention_gap())


def company_metrics(enriched: DataFrame) -> DataFrame:
    """One row per company (10 keys, nulls dropped) with risk rate and wellbeing means."""
    keyed = enriched.dropna(subset=METRIC_KEYS)
    return (
        keyed.groupBy(*METRIC_KEYS)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("respondents"),
            F.avg("burnout_score").alias("burnout_score_avg"),
            F.avg("high_burnout_risk").alias("high_burnout_risk_rate"),
            F.avg("work_hours_per_week").alias("work_hours_avg"),
            F.avg("overtime_hours").alias("overtime_avg"),
            F.avg("manager_support").alias("manager_support_avg"),
            F.avg("work_life_balance").alias("work_life_balance_avg"),
            F.avg("sleep_hours").alias("sleep_hours_avg"),
        )
    )


def sorted_by_risk(metrics: DataFrame, rate: str = "high_burnout_risk_rate") -> DataFrame:
    return metrics.orderBy(F.desc(rate), F.asc("company_id"))


def company_metrics_context(metrics: DataFrame, context: DataFrame) -> DataFrame:
    """Company metrics with the 11 context columns (null when absent): 29 columns."""
    return metrics.join(context, "company_id", "left").select(*metrics.columns, *CONTEXT_MEASURES)


def with_risk_rank(metrics: DataFrame) -> DataFrame:
    """Add risk_rank to company metrics: 0-based, highest high-risk rate first, then by id."""
    ranked = ordinal_within(metrics, [F.desc("high_burnout_risk_rate"), F.asc("company_id")], name="_pos", tie_break=False)
    return ranked.withColumn("risk_rank", (F.col("_pos") - F.lit(1)).cast("bigint")).drop("_pos")


def company_risk_rank(metrics: DataFrame) -> DataFrame:
    """(company_id, high_burnout_risk_rate, risk_rank), ranked as by :func:`with_risk_rank`."""
    return with_risk_rank(metrics.select("company_id", "high_burnout_risk_rate"))


def adjusted_company_risk(enriched: DataFrame) -> DataFrame:
    """Per company: high-risk staff observed and expected from its mix of respondents.

    Respondents of the same role, work mode and experience band form a group
    (null is a value of its own) with one high-risk rate over all companies.
    ``expected`` adds up these rates; ``z_score`` measures the difference in
    standard deviations. Respondents are counted per company and group first, so
    only these counts are joined with the rates.
    """
    group = ["job_role", "work_mode", "experience_group"]
    counts = enriched.groupBy("company_id", F.struct(*group).alias("mix")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("high_burnout_risk").alias("high"))
    rates = enriched.groupBy(F.struct(*group).alias("mix")).agg(F.avg("high_burnout_risk").alias("r"))
    rates = rates.select(F.to_json("mix").alias("key"), "r")  # text, since a null field would match nothing
    joined = counts.where("company_id is not null").withColumn("key", F.to_json("mix")).join(rates, "key")
    totals = joined.groupBy("company_id").agg(
        F.sum("n").alias("respondents"), F.sum("high").alias("observed"), F.sum(F.col("n") * F.col("r")).alias("expected"),
        F.sum(F.col("n") * F.col("r") * (1 - F.col("r"))).alias("variance"),
    )
    return totals.select(
        "company_id", "respondents", "observed", "expected",
        F.try_divide("observed", "expected").alias("risk_ratio"),
        F.try_divide(F.col("observed") - F.col("expected"), F.sqrt("variance")).alias("z_score"),
    ).orderBy(F.desc_nulls_last("z_score"), "company_id")
