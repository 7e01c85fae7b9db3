"""Lookups and the report, answered from the newest finished ETL run.

Nothing here reads the survey or computes the assignment again. All answers of one
``FinishedRun`` come from the same run, also when a newer one finishes meanwhile.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellcrest.functions.exprs import fold
from wellcrest.functions.frames import materialise
from wellcrest.operators import lookups as L
from wellcrest.operators import report as R
from wellcrest.plans.report_bundle import DATASETS, report_datasets
from wellcrest.sources import versions
from wellcrest.sources.tables import empty_table

COMPANIES, METRICS, ENRICHED = "companies", "company_metrics", "enriched"
INTERVENTIONS, OPERATIONS = "wellbeing_interventions", "company_monthly_operations"
BUCKETS = 16
#: Respondents that one bucket holds on average at most, so that a task can sort it in memory.
BUCKET_ROWS = 250_000
#: What tells the rows of an answer apart. Other datasets have one row; the executive table goes by position.
ANSWER_KEYS = {
    "company_risk_context": ["company_id"], "map_points": ["company_id", "burnout_level"], "response_gap": ["company_id"],
    "monthly_trend_long": ["period_month", "metric"], "investment_coverage": ["company_id"], "role_risk": ["job_role"],
    "risk_drivers": ["driver"], "action_mix": ["intervention_type_label", "status_label"],
    "top_risk_companies": ["company_id"], "experience_risk": ["experience_group"], "role_mode_matrix": ["job_role"],
    "recovery_profile": ["company_alias", "company_size", "country", "city"], "stress_sample": ["respondent_id"],
}


def writes(run: versions.Run, companies: DataFrame, metrics: DataFrame, enriched: DataFrame | None = None,
           interventions: DataFrame | None = None, operations: DataFrame | None = None) -> list:
    """Actions that store what lookups and reports read; they may run side by side.

    Companies and metrics are sorted by their folded id, the key of lookups. The other tables
    are bucketed by company, which reports group and join by. Larger surveys get more buckets.
    """
    found_by = [L.key_of("company_id")]
    out = [lambda name=name, df=df: run.store_sorted(name, df.withColumn(found_by[0], fold("company_id")), found_by)
           for name, df in ((COMPANIES, companies), (METRICS, metrics))]
    for name, df, by in ((ENRICHED, enriched, ["company_id"]), (INTERVENTIONS, interventions, ["company_id"]),
                         (OPERATIONS, operations, ["company_id", "period_month"])):
        if df is not None:
            out.append(lambda name=name, df=df, by=by: run.store_bucketed(name, df, by, max(BUCKETS, -(-df.count() // BUCKET_ROWS))))
    return out


class FinishedRun:
    """The newest finished run under ``out_dir``. A table that the run lacks is an error once it is needed."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.version = spark, versions.newest(spark, out_dir)

    def _context(self, name: str, like: str) -> DataFrame:
        return self.version.table(name) if self.version.has(name) else empty_table(self.spark, like)

    def list_companies(self, company_size: str | None = None, country: str | None = None, role: str | None = None) -> DataFrame:
        return L.list_companies(self.version.table(COMPANIES), company_size, country, role)

    def company_detail(self, company_id: str, strict: bool = False) -> DataFrame:
        return L.company_detail(self.version.table(COMPANIES), company_id, strict)

    def location_summary(self, country: str | None = None) -> DataFrame:
        return L.location_summary(self.version.table(COMPANIES), country)

    def catalog_health(self) -> DataFrame:
        return L.catalog_health(self.version.table(COMPANIES), self.version.table(METRICS))

    def company_risk_context(self, company_size: str | None = None, country: str | None = None,
                             min_high_risk_rate: float = 0.0) -> DataFrame:
        found = L.company_risk_context(self.version.table(METRICS), company_size, country, min_high_risk_rate)
        return found.drop(L.key_of("company_id"))

    def company_overview(self) -> DataFrame:
        """Every company with its headline metrics, which are null for one without respondents."""
        metrics = self.version.table(METRICS).select(
            "company_id", "respondents", "high_burnout_risk_rate", "active_interventions", "planned_monthly_cost")
        companies = self.version.table(COMPANIES).select("company_id", "company_alias", "company_size", "country")
        return companies.join(metrics, "company_id", "left")

    def report(self, **filters: Sequence[str]):
        """The report's datasets for the given filters, as ``report_datasets`` returns them."""
        return report_datasets(self.version.table(ENRICHED), self._context(INTERVENTIONS, INTERVENTIONS),
                               self._context(OPERATIONS, "monthly_operations"), **filters)

    def answers(self, **filters: Sequence[str]) -> DataFrame:
        """All figures of the health and risk lookups and of the report: answer, item, measure, value."""
        found = {"catalog_health": self.catalog_health(), "company_risk_context": self.company_risk_context()}
        datasets, shared = self.report(**filters)
        try:
            figures = [_figures(name, df) for name, df in (found | {n: datasets[n] for n in DATASETS}).items()]
            return materialise(reduce(DataFrame.unionByName, figures), "answers")
        finally:
            shared.unpersist()


def _figures(name: str, df: DataFrame) -> DataFrame:
    """One row per row and number of ``df``."""
    keys = ANSWER_KEYS.get(name, [])
    numbers = [f.name for f in df.schema if isinstance(f.dataType, (T.LongType, T.DoubleType)) and f.name not in keys]
    if name == "executive_table":  # some dozen rows in rank order
        df = df.withColumn("_at", F.monotonically_increasing_id())
        df, keys = df.withColumn("_at", F.row_number().over(Window.orderBy("_at"))), ["_at"]
    item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys else F.lit("")
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"`{c}`").cast("double").alias("value")) for c in numbers])
    return df.select(F.lit(name).alias("answer"), item.alias("item"), F.inline(values))
