"""The whole filtered report for one filter choice, computed from one view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellcrest.functions.frames import run_concurrently
from wellcrest.operators import report as R

class Persisted:
    """DataFrames persisted for one report; ``unpersist`` releases all of them."""

    def __init__(self, *frames: DataFrame):
        self.frames = frames

    def unpersist(self) -> None:
        for f in self.frames:
            f.unpersist()


DATASETS = [
    "kpis", "map_points", "response_gap", "monthly_trend_long", "investment_coverage", "role_risk",
    "risk_drivers", "action_mix", "top_risk_companies", "experience_risk", "role_mode_matrix",
    "recovery_profile", "stress_sample", "executive_table",
]


def report_datasets(
    enriched: DataFrame,
    interventions: DataFrame,
    operations: DataFrame,
    company_size: Sequence[str] | None = None,
    job_role: Sequence[str] | None = None,
    work_mode: Sequence[str] | None = None,
    country: Sequence[str] | None = None,
    burnout_level: Sequence[str] | None = None,
    intervention_status: Sequence[str] | None = None,
) -> tuple[dict[str, DataFrame], Persisted]:
    """Named datasets of the report and a handle on what they share.

    The view is read once for all grouped datasets: they are merged from its persisted
    summary. Only the sample of respondents reads it again. The caller releases what
    is shared with the handle's ``unpersist``.
    """
    view = R.filter_view(enriched, interventions, company_size, job_role, work_mode, country, burnout_level,
                         intervention_status)
    summary = R.summarise(view).persist(StorageLevel.MEMORY_AND_DISK)
    companies, staff = summary.where("per_company"), summary.where("not per_company")
    rollup = R.company_rollup(companies).persist(StorageLevel.MEMORY_AND_DISK)
    profile = R.company_profile(companies, rollup)
    ds = {
        "kpis": R.kpis(staff, rollup),
        "map_points": R.map_points(companies, profile),
        "response_gap": R.response_gap(staff, rollup),
        "monthly_trend_long": R.monthly_trend_long(R.monthly_trend(R.scope_operations_to_view(operations, companies))),
        "investment_coverage": R.investment_coverage(staff, rollup),
        "role_risk": R.role_risk(staff),
        "risk_drivers": R.risk_drivers(staff),
        "action_mix": R.action_mix(R.scope_interventions_to_view(interventions, companies, intervention_status)),
        "top_risk_companies": R.top_risk_companies(profile),
        "experience_risk": R.experience_risk(staff),
        "role_mode_matrix": R.role_mode_matrix(staff),
        "recovery_profile": R.recovery_profile(companies),
        "stress_sample": R.stress_sample(view),
        "executive_table": R.executive_table(profile),
    }
    if summary.isEmpty():
        # An empty view yields one row of zero KPIs and empty datasets with their usual columns.
        ds = {k: (v if k == "kpis" else v.limit(0)) for k, v in ds.items()}
    return ds, Persisted(summary, rollup)


def report_bundle(enriched: DataFrame, interventions: DataFrame, operations: DataFrame, **filters) -> DataFrame:
    """(dataset, rows) for the fourteen report outputs of one filter choice."""
    ds, view = report_datasets(enriched, interventions, operations, **filters)
    spark = enriched.sparkSession
    try:
        # the datasets share the persisted summary; their counts run side by side
        counts = run_concurrently([lambda df=ds[name]: df.count() for name in DATASETS])
        rows = [(name, int(n)) for name, n in zip(DATASETS, counts)]
    finally:
        view.unpersist()
    schema = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def kpi_filter_cube(enriched: DataFrame) -> DataFrame:
    """The four KPIs for every single-value choice of size, work mode and role, or all.

    Respondents are first reduced to one row per (size, mode, role, company);
    grouping sets then give, for each cube cell, one row per company, so each
    company's planned cost counts once per cell. Cells whose view is empty
    do not appear.
    """
    dims = ["company_size", "work_mode", "job_role"]
    valid = F.lit(True)
    for k in R.ROLLUP_KEYS:
        valid = valid & F.col(k).isNotNull()
    # the company key carries its own copy of the size, so that "all sizes" still separates companies
    company = [k if k != "company_size" else "_csize" for k in R.ROLLUP_KEYS]
    fine = enriched.withColumn("_csize", F.col("company_size")).groupBy(*dims, *company).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("high_burnout_risk").alias("_risk"),
        F.count("high_burnout_risk").alias("_risk_n"),
        F.sum("intervention_gap").alias("_gap"),
        F.count("intervention_gap").alias("_gap_n"),
        F.max("planned_monthly_cost").alias("_cost"),
    ).withColumn("_valid", valid)
    sets = []
    for mask in range(8):
        chosen = [d for i, d in enumerate(dims) if mask & (1 << i)]
        sets.append([F.col(c) for c in chosen + company])
    per_company = fine.groupingSets(sets, *[F.col(c) for c in dims + company]).agg(
        *[F.grouping(F.col(d)).alias(f"_all_{d}") for d in dims],
        F.sum("_rows").alias("_rows"),
        F.sum("_risk").alias("_risk"),
        F.sum("_risk_n").alias("_risk_n"),
        F.sum("_gap").alias("_gap"),
        F.sum("_gap_n").alias("_gap_n"),
        F.max("_cost").alias("_cost"),
        F.max(F.col("_valid").cast("int")).alias("_valid"),
    )
    # A dimension that is grouped (bit clear) but null came from null data: not a cell.
    keep = F.lit(True)
    for d in dims:
        keep = keep & ((F.col(f"_all_{d}") == 1) | F.col(d).isNotNull())
    cells = per_company.where(keep).groupBy(*dims).agg(
        F.sum("_rows").cast("bigint").alias("records"),
        (F.lit(100.0) * F.sum("_risk") / F.sum("_risk_n")).alias("high_risk_pct"),
        (F.lit(100.0) * F.sum("_gap") / F.sum("_gap_n")).alias("gap_pct"),
        (F.coalesce(F.sum(F.when(F.col("_valid") == 1, F.coalesce(F.col("_cost"), F.lit(0.0)))), F.lit(0.0))
         / F.lit(1000.0)).alias("monthly_investment_k"),
    )
    return cells.select(
        *dims, "records",
        F.coalesce("high_risk_pct", F.lit(0.0)).alias("high_risk_pct"),
        F.coalesce("gap_pct", F.lit(0.0)).alias("gap_pct"),
        "monthly_investment_k",
    ).where(F.col("records") > 0)
