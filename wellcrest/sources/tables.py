"""Explicit schemas of the study's input tables and readers for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SURVEY_FIELDS = [
    ("response_id", S), ("source_line", L), ("source_file", S), ("submitted_at", TS),
    ("age", L), ("gender", S), ("job_role", S), ("experience_years", D),
    ("company_size", S), ("work_mode", S), ("work_hours_per_week", D),
    ("overtime_hours", D), ("meetings_per_day", D), ("deadlines_missed", L),
    ("job_satisfaction", D), ("manager_support", D), ("work_life_balance", D),
    ("sleep_hours", D), ("physical_activity_days", L), ("screen_time_hours", D),
    ("caffeine_intake", D), ("social_support_score", D), ("has_therapy", L),
    ("stress_level", D), ("anxiety_score", D), ("depression_score", D),
    ("burnout_score", D), ("burnout_level", S), ("seeks_professional_help", L),
]
SURVEY_SCHEMA = _schema(SURVEY_FIELDS)

ORGANIZATIONS_SCHEMA = _schema([
    ("org_seq", L), ("org_name", S), ("company_size", S), ("headcount", L), ("registered_at", TS),
])

OFFICE_LOCATIONS_SCHEMA = _schema([
    ("city", S), ("country", S), ("region", S), ("latitude", D), ("longitude", D),
    ("timezone", S), ("weight_startup", D), ("weight_midsize", D), ("weight_large", D),
    ("weight_mnc", D),
])

CATALOG_FIELDS = [
    ("company_id", S), ("company_alias", S), ("company_size", S), ("supported_roles", S),
    ("primary_segment", S), ("remote_policy", S), ("country", S), ("city", S),
    ("region", S), ("latitude", D), ("longitude", D), ("timezone", S),
]
CATALOG_SCHEMA = _schema(CATALOG_FIELDS)

INTERVENTIONS_FIELDS = [
    ("intervention_id", S), ("company_id", S), ("intervention_type", S), ("start_month", S),
    ("end_month", S), ("target_role", S), ("target_work_mode", S), ("expected_impact", D),
    ("monthly_cost", D), ("status", S), ("coverage_percent", D),
]
INTERVENTIONS_SCHEMA = _schema(INTERVENTIONS_FIELDS)

OPERATIONS_FIELDS = [
    ("company_id", S), ("period_month", S), ("avg_meetings_per_week", D),
    ("avg_overtime_hours", D), ("deadline_pressure_index", D), ("absenteeism_rate", D),
    ("turnover_risk_rate", D), ("pulse_engagement_score", D), ("reported_at", TS),
]
OPERATIONS_SCHEMA = _schema(OPERATIONS_FIELDS)

SCHEMAS: dict[str, T.StructType] = {
    "survey_responses": SURVEY_SCHEMA,
    "organizations": ORGANIZATIONS_SCHEMA,
    "office_locations": OFFICE_LOCATIONS_SCHEMA,
    "company_catalog": CATALOG_SCHEMA,
    "wellbeing_interventions": INTERVENTIONS_SCHEMA,
    "monthly_operations": OPERATIONS_SCHEMA,
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A typed empty DataFrame with the columns of table ``name``."""
    return spark.createDataFrame([], SCHEMAS[name])


class StudyTables:
    """Lazy accessors for the six study tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def as_stored(self, name: str) -> DataFrame:
        """Table ``name`` with only the columns its files have, so that missing ones can be told."""
        there = set(self.spark.read.parquet(f"{self.base.rstrip('/')}/{name}.parquet").columns)
        return read_table(self.spark, self.base, name).select(*[f.name for f in SCHEMAS[name].fields if f.name in there])

    def __getattr__(self, name: str) -> DataFrame:
        aliases = {
            "survey": "survey_responses",
            "organizations": "organizations",
            "locations": "office_locations",
            "catalog": "company_catalog",
            "interventions": "wellbeing_interventions",
            "operations": "monthly_operations",
        }
        if name not in aliases:
            raise AttributeError(name)
        return read_table(self.spark, self.base, aliases[name])
