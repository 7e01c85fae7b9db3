"""Filtered report: the view and the datasets computed from it.

The view is the enriched table restricted by six optional filters. Every
dataset here is a DataFrame over the view; rates compared against "the view
rate" use the mean high-risk flag over all view rows (not over companies).
Where a function groups the view, a part of its summary gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcrest.functions import vocab
from wellcrest.functions.exprs import (
    ROWS, count_rows, keyed_hash, keyed_text, map_or_keep, ordinal_position, right_closed_bands, round_half_even,
)
from wellcrest.functions.frames import materialise

ROLLUP_KEYS = ["company_id", "company_alias", "company_size", "country", "city", "latitude", "longitude"]
ROLLUP_MAX = [
    "active_interventions", "interventions_total", "planned_monthly_cost", "avg_intervention_coverage",
    "max_expected_impact", "deadline_pressure_index", "absenteeism_rate", "turnover_risk_rate",
    "pulse_engagement_score",
]

#: Company ids that each task may hold in memory (some 100 MB), so that respondents are filtered where they are read.
BROADCAST_IDS = 1_000_000


def _given(values: Sequence[str] | None) -> bool:
    return values is not None and len(values) > 0


def filter_by_intervention_status(view: DataFrame, interventions: DataFrame, statuses: Sequence[str] | None) -> DataFrame:
    """Keep respondents whose company has an intervention with a status exactly in ``statuses``.

    An empty list, or an interventions table without rows, keeps everyone.
    Respondents are shuffled only if more than ``BROADCAST_IDS`` companies qualify.
    """
    if not _given(statuses) or interventions.isEmpty():
        return view
    ids = materialise(interventions.where(F.col("status").isin(*statuses)).select("company_id").distinct(), "companies")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return view.join(ids, view["company_id"] == ids["company_id"], "left_semi")


def filter_view(
    enriched: DataFrame,
    interventions: DataFrame,
    company_size: Sequence[str] | None = None,
    job_role: Sequence[str] | None = None,
    work_mode: Sequence[str] | None = None,
    country: Sequence[str] | None = None,
    burnout_level: Sequence[str] | None = None,
    intervention_status: Sequence[str] | None = None,
) -> DataFrame:
    """The view: enriched rows whose values lie in every given list (exact match)."""
    view = enriched
    for col, values in (
        ("company_size", company_size), ("job_role", job_role), ("work_mode", work_mode),
        ("country", country), ("burnout_level", burnout_level),
    ):
        if _given(values):
            view = view.where(F.col(col).isin(*values))
    return filter_by_intervention_status(view, interventions, intervention_status)


MEANS = sorted({"high_burnout_risk", "intervention_gap", "burnout_score", "work_hours_per_week", "overtime_hours",
                "manager_support", "work_life_balance", "sleep_hours", *[column for _, column, _ in vocab.RISK_DRIVERS]})


def summarise(view: DataFrame) -> DataFrame:
    """Sums and counts from which all grouped datasets follow, in one pass over the view.

    Some rows hold a company and burnout label (``per_company``), the others a role, work mode,
    experience band and risk flag. Either kind covers every respondent once, and any of
    its rows can be merged further: see ``mean`` and ``count_rows``.
    """
    company, staff = [*ROLLUP_KEYS, "burnout_level"], ["job_role", "work_mode", "experience_group", "risk_flag"]
    flagged = view.withColumn("risk_flag", F.col("high_burnout_risk"))
    return flagged.groupingSets([[F.col(c) for c in part] for part in (company, staff)], *company, *staff).agg(
        (F.grouping("company_id") == 0).alias("per_company"), F.count(F.lit(1)).alias(ROWS),
        *[F.sum(c).alias(c) for c in MEANS], *[F.count(c).alias(f"{c}_known") for c in MEANS],
        *[F.max(c).alias(c) for c in ROLLUP_MAX],
    )


def mean(data: DataFrame, column: str, where: Column | None = None) -> Column:
    """The mean of ``column`` over the respondents behind ``data``, a view or a part of its summary."""
    def kept(c: str) -> Column:
        return F.col(c) if where is None else F.when(where, F.col(c))

    return F.try_divide(F.sum(kept(column)), F.sum(kept(f"{column}_known"))) if ROWS in data.columns else F.avg(kept(column))


def view_rate(view: DataFrame) -> DataFrame:
    """One row: _view_rate, the mean high-risk flag over all view rows."""
    return view.agg(mean(view, "high_burnout_risk").alias("_view_rate"))


def with_view_rate(groups: DataFrame, view: DataFrame) -> DataFrame:
    """Attach the one-row view rate to every group row (broadcast)."""
    return groups.crossJoin(F.broadcast(view_rate(view)))


def delta_pp(rate: str = "high_risk_rate") -> Column:
    return F.lit(100.0) * (F.col(rate) - F.col("_view_rate"))


def company_rollup(view: DataFrame) -> DataFrame:
    """Per company (7 keys, nulls dropped): counts, rates, wellbeing means, context maxima."""
    keyed = view.dropna(subset=ROLLUP_KEYS)
    return keyed.groupBy(*ROLLUP_KEYS).agg(
        count_rows(view).alias("respondents"),
        mean(view, "high_burnout_risk").alias("high_risk_rate"),
        mean(view, "intervention_gap").alias("intervention_gap_rate"),
        mean(view, "burnout_score").alias("burnout_avg"),
        mean(view, "work_hours_per_week").alias("work_hours_avg"),
        mean(view, "overtime_hours").alias("overtime_avg"),
        mean(view, "manager_support").alias("manager_support_avg"),
        mean(view, "work_life_balance").alias("work_life_balance_avg"),
        mean(view, "sleep_hours").alias("sleep_hours_avg"),
        *[F.max(c).alias(c) for c in ROLLUP_MAX],
    )


def burnout_mix(view: DataFrame) -> DataFrame:
    """Per company: Low/Moderate/High counts, shares and the dominant label.

    Only the exact labels count; ties for the dominant label go to Low, then
    Moderate.
    """
    rows = view.where(F.col("company_id").isNotNull() & F.col("burnout_level").isNotNull())
    counts = rows.groupBy("company_id").agg(
        *[count_rows(view, F.col("burnout_level") == lvl).alias(lvl.lower())
          for lvl in vocab.BURNOUT_LEVELS]
    )
    total = F.col("low") + F.col("moderate") + F.col("high")

    def share(c: str) -> Column:
        return F.when(total > 0, F.col(c) / total)

    dominant = (
        F.when((F.col("low") >= F.col("moderate")) & (F.col("low") >= F.col("high")), F.lit("Low"))
        .when(F.col("moderate") >= F.col("high"), F.lit("Moderate"))
        .otherwise(F.lit("High"))
    )
    return counts.select(
        "company_id", "low", "moderate", "high",
        share("low").alias("low_share"), share("moderate").alias("moderate_share"), share("high").alias("high_share"),
        dominant.alias("dominant_burnout_level"),
    )


def risk_category(delta: Column) -> Column:
    return (
        F.when(delta <= -2, F.lit(vocab.RISK_CATEGORY_LOW))
        .when(delta <= 2, F.lit(vocab.RISK_CATEGORY_SIMILAR))
        .when(delta > 2, F.lit(vocab.RISK_CATEGORY_HIGH))
    )


def company_profile(view: DataFrame, rollup: DataFrame | None = None, mix: DataFrame | None = None) -> DataFrame:
    """Company rollup plus risk delta, category and the burnout mix shares."""
    rollup = rollup if rollup is not None else company_rollup(view)
    mix = mix if mix is not None else burnout_mix(view)
    prof = with_view_rate(rollup, view).withColumn("risk_delta_pp", delta_pp())
    prof = prof.withColumn("risk_category", risk_category(F.col("risk_delta_pp"))).drop("_view_rate")
    return prof.join(
        mix.select("company_id", "low_share", "moderate_share", "high_share", "dominant_burnout_level"),
        "company_id",
        "left",
    )


def map_points(view: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Per company and burnout label: count, burnout mean, risk rate and share."""
    profile = profile if profile is not None else company_profile(view)
    keys = ROLLUP_KEYS + ["burnout_level"]
    lv = view.dropna(subset=keys).groupBy(*keys).agg(
        count_rows(view).alias("respondents_level"),
        mean(view, "burnout_score").alias("burnout_avg"),
        mean(view, "high_burnout_risk").alias("high_risk_rate"),
    )
    joined = lv.join(profile.select("company_id", "respondents", "risk_delta_pp"), "company_id", "left")
    out = joined.withColumn("level_share", F.col("respondents_level") / F.col("respondents"))
    order = ordinal_position(vocab.BURNOUT_LEVELS, F.col("burnout_level"))
    return out.select(*ROLLUP_KEYS, "burnout_level", "respondents_level", "burnout_avg", "high_risk_rate",
                      "respondents", "risk_delta_pp", "level_share").orderBy(
        order.asc_nulls_last(), F.col("respondents_level"), "company_id", "burnout_level"
    )


def action_status(active: Column) -> Column:
    return F.when(active > 0, F.lit(vocab.ACTION_WITH)).otherwise(F.lit(vocab.ACTION_WITHOUT))


def response_gap(view: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Company risk against deadline pressure and action status, with two baselines."""
    rollup = rollup if rollup is not None else company_rollup(view)
    base = rollup.agg(F.avg("deadline_pressure_index").alias("pressure_baseline"))
    out = with_view_rate(rollup, view).crossJoin(F.broadcast(base))
    return out.select(
        "company_id", "company_alias", "company_size", "country", "respondents", "high_risk_rate",
        "deadline_pressure_index", "active_interventions", "intervention_gap_rate", "planned_monthly_cost",
        "pulse_engagement_score",
        action_status(F.col("active_interventions")).alias("action_status"),
        F.col("_view_rate").alias("view_risk_rate"),
        "pressure_baseline",
    )


def coverage_bucket(c: Column) -> Column:
    return right_closed_bands(c, vocab.COVERAGE_BANDS)


def investment_coverage(view: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Planned spend against risk and coverage band per company."""
    rollup = rollup if rollup is not None else company_rollup(view)
    return rollup.select(
        "company_id", "company_alias", "company_size", "country", "planned_monthly_cost", "high_risk_rate",
        "avg_intervention_coverage", "active_interventions", "max_expected_impact", "turnover_risk_rate",
        "respondents", coverage_bucket(F.col("avg_intervention_coverage")).alias("coverage_bucket"),
    )


def role_risk(view: DataFrame) -> DataFrame:
    """High-risk rate per job role against the view rate, lowest rate first."""
    g = view.where(F.col("job_role").isNotNull()).groupBy("job_role").agg(
        mean(view, "high_burnout_risk").alias("high_risk_rate"),
        count_rows(view).alias("respondents"),
    )
    out = with_view_rate(g, view).withColumn("risk_delta_pp", delta_pp())
    return out.select("job_role", "high_risk_rate", "respondents", "risk_delta_pp").orderBy("high_risk_rate", "job_role")


def risk_drivers(view: DataFrame) -> DataFrame:
    """Mean difference between high-risk and other respondents on six drivers.

    One pass computes both cohort means for all six columns; the result is
    then unpivoted to one row per driver, sorted by delta.
    """
    flag = F.col("risk_flag" if ROWS in view.columns else "high_burnout_risk")
    aggs = []
    for label, col, _story in vocab.RISK_DRIVERS:
        aggs.append(mean(view, col, flag == 1).alias(f"{col}__hi"))
        aggs.append(mean(view, col, flag == 0).alias(f"{col}__lo"))
    wide = view.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(label).alias("driver"),
            (F.col(f"{col}__hi") - F.col(f"{col}__lo")).alias("delta"),
            F.lit(story).alias("story"),
        )
        for label, col, story in vocab.RISK_DRIVERS
    ])
    return wide.select(F.explode(rows).alias("_d")).select("_d.driver", "_d.delta", "_d.story").orderBy(
        F.col("delta").asc_nulls_last(), "driver"
    )


def experience_risk(view: DataFrame) -> DataFrame:
    """Risk and burnout per experience band in band order, with the view rate."""
    g = view.where(F.col("experience_group").isNotNull()).groupBy("experience_group").agg(
        mean(view, "high_burnout_risk").alias("high_risk_rate"),
        mean(view, "burnout_score").alias("burnout_avg"),
        count_rows(view).alias("respondents"),
    )
    out = with_view_rate(g, view)
    order = ordinal_position([b[2] for b in vocab.EXPERIENCE_BANDS], F.col("experience_group"))
    return out.select(
        "experience_group", "high_risk_rate", "burnout_avg", "respondents",
        F.col("_view_rate").alias("view_risk_rate"),
    ).orderBy(order.asc_nulls_last(), "experience_group")


def role_mode_pressure(view: DataFrame) -> DataFrame:
    """Risk and hours per (job_role, work_mode) with the delta to the view rate."""
    g = view.where(F.col("job_role").isNotNull() & F.col("work_mode").isNotNull()).groupBy(
        "job_role", "work_mode"
    ).agg(
        mean(view, "high_burnout_risk").alias("high_risk_rate"),
        mean(view, "work_hours_per_week").alias("work_hours_avg"),
        mean(view, "overtime_hours").alias("overtime_avg"),
        count_rows(view).alias("respondents"),
    )
    out = with_view_rate(g, view).withColumn("risk_delta_pp", delta_pp())
    return out.select("job_role", "work_mode", "high_risk_rate", "work_hours_avg", "overtime_avg", "respondents",
                      "risk_delta_pp")


def role_mode_matrix(view: DataFrame, pressure: DataFrame | None = None) -> DataFrame:
    """Role-by-mode matrix of risk deltas; one column per mode present in the view.

    The modes are read from the aggregated pairs (at most roles x modes rows),
    so the pivot needs no extra pass over the view.
    """
    pressure = pressure if pressure is not None else role_mode_pressure(view)
    modes = sorted(r[0] for r in pressure.select("work_mode").distinct().collect())
    if not modes:
        fields = [F.lit(None).cast("string").alias("job_role")] + [
            F.lit(None).cast("double").alias(m) for m in sorted(vocab.WORK_MODES)
        ]
        return pressure.limit(0).select(*fields)
    return pressure.groupBy("job_role").pivot("work_mode", modes).agg(F.first("risk_delta_pp")).orderBy("job_role")


def recovery_profile(view: DataFrame) -> DataFrame:
    """Recovery measures and risk per company alias, size, country and city."""
    keys = ["company_alias", "company_size", "country", "city"]
    g = view.dropna(subset=keys).groupBy(*keys).agg(
        mean(view, "work_life_balance").alias("work_life_balance_avg"),
        mean(view, "sleep_hours").alias("sleep_hours_avg"),
        mean(view, "manager_support").alias("manager_support_avg"),
        mean(view, "high_burnout_risk").alias("high_risk_rate"),
        count_rows(view).alias("respondents"),
    )
    out = with_view_rate(g, view).withColumn("risk_delta_pp", delta_pp())
    return out.drop("_view_rate")


def kpis(view: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Four headline figures; each company's planned cost counts once."""
    rollup = rollup if rollup is not None else company_rollup(view)
    head = view.agg(
        count_rows(view).alias("records"),
        F.coalesce(F.lit(100.0) * mean(view, "high_burnout_risk"), F.lit(0.0)).alias("high_risk_pct"),
        F.coalesce(F.lit(100.0) * mean(view, "intervention_gap"), F.lit(0.0)).alias("gap_pct"),
    )
    cost = rollup.agg(
        (F.coalesce(F.sum(F.coalesce("planned_monthly_cost", F.lit(0.0))), F.lit(0.0)) / F.lit(1000.0)).alias(
            "monthly_investment_k"
        )
    )
    return head.crossJoin(cost)


def top_risk_companies(profile: DataFrame, limit: int = vocab.TOP_RISK_LIMIT) -> DataFrame:
    """The ``limit`` companies with the highest risk rate (then respondents, then id)."""
    return profile.orderBy(F.desc("high_risk_rate"), F.desc("respondents"), F.asc("company_id")).limit(limit).select(
        "company_id", "company_alias", "high_risk_rate", "respondents", "risk_delta_pp"
    )


EXECUTIVE_TWO_DP = [
    "planned_monthly_cost", "avg_intervention_coverage", "deadline_pressure_index", "pulse_engagement_score",
    "burnout_avg", "work_hours_avg", "overtime_avg", "manager_support_avg", "work_life_balance_avg",
    "sleep_hours_avg",
]


def executive_table(profile: DataFrame, limit: int = vocab.EXECUTIVE_LIMIT) -> DataFrame:
    """The ``limit`` riskiest companies with rounded figures, in rank order."""
    top = profile.orderBy(F.desc("high_risk_rate"), F.asc("company_id")).limit(limit)
    return top.select(
        "company_alias", "company_size", "country", "city", "respondents",
        round_half_even(F.col("high_risk_rate") * F.lit(100.0), 1).alias("high_risk_rate"),
        round_half_even(F.col("risk_delta_pp"), 1).alias("risk_delta_pp"),
        "active_interventions",
        *[round_half_even(F.col(c), 2).alias(c) for c in EXECUTIVE_TWO_DP],
        F.col("high_risk_rate").alias("_rate"), "company_id",
    ).orderBy(F.desc("_rate"), F.asc("company_id")).drop("_rate", "company_id")


def stress_sample(view: DataFrame, size: int = vocab.STRESS_SAMPLE_SIZE, seed: int = vocab.ASSIGN_SEED) -> DataFrame:
    """A repeatable sample of at most ``size`` view rows: the smallest keyed hashes.

    The keyed hash makes the sample independent of partitioning; the top-k
    is taken per partition before one small merge.
    """
    h = keyed_hash(keyed_text(seed, "sample", "respondent_id"))
    cols = ["respondent_id", "stress_level", "burnout_score", "work_life_balance", "work_mode", "job_role",
            "company_size", "company_alias"]
    return view.select(*cols, h.alias("_h")).orderBy("_h", "respondent_id").limit(size).drop("_h")


def scope_operations_to_view(operations: DataFrame, view: DataFrame) -> DataFrame:
    """Operations rows (repeats kept) of companies present in the view."""
    ids = view.select(F.col("company_id").alias("_vid")).where(F.col("_vid").isNotNull()).distinct()
    return operations.join(ids, operations["company_id"] == ids["_vid"], "left_semi")


def scope_interventions_to_view(
    interventions: DataFrame, view: DataFrame, statuses: Sequence[str] | None = None
) -> DataFrame:
    """Interventions of view companies, restricted to ``statuses`` when given."""
    iv = interventions
    if _given(statuses):
        iv = iv.where(F.col("status").isin(*statuses))
    ids = view.select(F.col("company_id").alias("_vid")).where(F.col("_vid").isNotNull()).distinct()
    return iv.join(ids, iv["company_id"] == ids["_vid"], "left_semi")


def monthly_trend(scoped_operations: DataFrame) -> DataFrame:
    """Unweighted monthly means of four operations metrics, months ascending."""
    return (
        scoped_operations.where(F.col("period_month").isNotNull())
        .groupBy("period_month")
        .agg(
            F.avg("deadline_pressure_index").alias("deadline_pressure_index"),
            F.avg("avg_overtime_hours").alias("avg_overtime_hours"),
            F.avg("pulse_engagement_score").alias("pulse_engagement_score"),
            F.avg("absenteeism_rate").alias("absenteeism_rate"),
        )
        .orderBy("period_month")
    )


def monthly_trend_long(trend: DataFrame) -> DataFrame:
    """Three rows per month: pressure, engagement and overtime (absenteeism left out)."""
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(col).alias("value")) for name, col in vocab.TREND_METRICS])
    order = F.array_position(F.array(*[F.lit(n) for n, _ in vocab.TREND_METRICS]), F.col("metric"))
    return (
        trend.select("period_month", F.explode(rows).alias("_m"))
        .select("period_month", "_m.metric", "_m.value")
        .orderBy("period_month", order)
    )


def action_mix(scoped_interventions: DataFrame) -> DataFrame:
    """Interventions per relabelled type and status: count, mean coverage, cost."""
    labelled = scoped_interventions.select(
        map_or_keep(F.col("intervention_type"), vocab.INTERVENTION_TYPE_LABELS).alias("intervention_type_label"),
        map_or_keep(F.col("status"), vocab.STATUS_LABELS).alias("status_label"),
        "coverage_percent", "monthly_cost",
    )
    return (
        labelled.where(F.col("intervention_type_label").isNotNull() & F.col("status_label").isNotNull())
        .groupBy("intervention_type_label", "status_label")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("actions"),
            F.avg("coverage_percent").alias("avg_coverage"),
            F.coalesce(F.sum("monthly_cost"), F.lit(0.0)).alias("monthly_cost"),
        )
        .orderBy(F.desc("actions"), "intervention_type_label", "status_label")
    )


FILTER_COLUMNS = ["company_size", "job_role", "work_mode", "country", "burnout_level"]


def filter_options(enriched: DataFrame, interventions: DataFrame) -> DataFrame:
    """(filter_name, value, label) for every distinct non-null choice of each filter."""
    kv = F.array(*[F.struct(F.lit(c).alias("filter_name"), F.col(c).cast("string").alias("value")) for c in FILTER_COLUMNS])
    survey_side = enriched.select(F.explode(kv).alias("_kv")).select("_kv.filter_name", "_kv.value")
    status_side = interventions.select(F.lit("status").alias("filter_name"), F.col("status").alias("value"))
    opts = survey_side.unionByName(status_side).where(F.col("value").isNotNull()).distinct()
    label = F.when(F.col("filter_name") == "status", map_or_keep(F.col("value"), vocab.STATUS_LABELS)).otherwise(
        F.col("value")
    )
    order = F.array_position(F.array(*[F.lit(c) for c in FILTER_COLUMNS + ["status"]]), F.col("filter_name"))
    return opts.select("filter_name", "value", label.alias("label")).orderBy(order, "value")
