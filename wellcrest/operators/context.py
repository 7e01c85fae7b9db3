"""Company context: summaries of wellbeing interventions and monthly operations,
and the modelled tables generated from company metrics when no real ones exist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcrest.functions import vocab
from wellcrest.functions.exprs import clip, normal, padded, uniform

INTERVENTION_MEASURES = [
    "interventions_total", "active_interventions", "planned_monthly_cost",
    "avg_intervention_coverage", "max_expected_impact",
]
OPERATIONS_MEASURES = [
    "avg_meetings_per_week", "avg_operational_overtime", "deadline_pressure_index",
    "absenteeism_rate", "turnover_risk_rate", "pulse_engagement_score",
]
CONTEXT_MEASURES = INTERVENTION_MEASURES + OPERATIONS_MEASURES


def is_active(status: Column) -> Column:
    """True for status exactly 'Active' or 'Planned' (case and spaces matter)."""
    return F.coalesce(status.isin(*vocab.ACTIVE_STATUSES), F.lit(False))


def intervention_summary(interventions: DataFrame) -> DataFrame:
    """Per non-null company_id: totals, active count, planned cost, coverage, best impact."""
    active = is_active(F.col("status"))
    return (
        interventions.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.count("intervention_id").cast("bigint").alias("interventions_total"),
            F.sum(F.when(active, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("active_interventions"),
            F.coalesce(F.sum(F.when(active, F.col("monthly_cost"))), F.lit(0.0)).alias("planned_monthly_cost"),
            F.avg(F.when(active, F.col("coverage_percent"))).alias("avg_intervention_coverage"),
            F.max("expected_impact").alias("max_expected_impact"),
        )
    )


def operations_summary(operations: DataFrame) -> DataFrame:
    """Per company_id: the mean of each monthly metric over all its report rows."""
    return operations.groupBy("company_id").agg(
        F.avg("avg_meetings_per_week").alias("avg_meetings_per_week"),
        F.avg("avg_overtime_hours").alias("avg_operational_overtime"),
        F.avg("deadline_pressure_index").alias("deadline_pressure_index"),
        F.avg("absenteeism_rate").alias("absenteeism_rate"),
        F.avg("turnover_risk_rate").alias("turnover_risk_rate"),
        F.avg("pulse_engagement_score").alias("pulse_engagement_score"),
    )


def company_context(interventions: DataFrame, operations: DataFrame) -> DataFrame:
    """Full outer join of the two summaries on company_id.

    The five intervention columns become 0 where null; the operations columns
    stay null for companies without operations rows. Both sides are already
    aggregated per company, so the join moves one row per company.
    """
    iv = intervention_summary(interventions)
    ops = operations_summary(operations)
    joined = iv.join(ops, "company_id", "full")
    return joined.select(
        "company_id",
        F.coalesce("interventions_total", F.lit(0)).cast("bigint").alias("interventions_total"),
        F.coalesce("active_interventions", F.lit(0)).cast("bigint").alias("active_interventions"),
        F.coalesce("planned_monthly_cost", F.lit(0.0)).alias("planned_monthly_cost"),
        F.coalesce("avg_intervention_coverage", F.lit(0.0)).alias("avg_intervention_coverage"),
        F.coalesce("max_expected_impact", F.lit(0.0)).alias("max_expected_impact"),
        *OPERATIONS_MEASURES,
    )


def pressure(r: Column, o: Column, m: Column, s: Column) -> Column:
    """clip(2.2r + o/18 + max(0, 5-m)/6 + max(0, 7-s)/5, 0, 1.6).

    A null m or s makes its term 0; a null r or o makes the result null.
    """
    raw = (
        F.lit(2.2) * r
        + o / F.lit(18.0)
        + F.coalesce(F.greatest(F.lit(0.0), F.lit(5.0) - m), F.lit(0.0)) / F.lit(6.0)
        + F.coalesce(F.greatest(F.lit(0.0), F.lit(7.0) - s), F.lit(0.0)) / F.lit(5.0)
    )
    return clip(raw, 0.0, 1.6)


def company_pressure() -> Column:
    """Pressure of each row of a company-metrics table."""
    return pressure(*[F.col(c) for c in ("high_burnout_risk_rate", "overtime_avg", "manager_support_avg", "sleep_hours_avg")])


def pressure_score(metrics: DataFrame) -> DataFrame:
    """(company_id, pressure) from a company-metrics table."""
    return metrics.select("company_id", company_pressure().alias("pressure"))


def slot_count(p: Column, size: Column) -> Column:
    """1 + [p > 0.78] + [p > 1.02] + [Large or MNC and p > 0.66]; null p gives 1."""
    one = F.lit(1)
    return (
        one
        + F.when(p > 0.78, one).otherwise(0)
        + F.when(p > 1.02, one).otherwise(0)
        + F.when(size.isin(*vocab.FULL_PORTFOLIO_SIZES) & (p > 0.66), one).otherwise(0)
    )


def intervention_slots(ranked_metrics: DataFrame, keep_inputs: bool = False) -> DataFrame:
    """One row per planned intervention slot of each company.

    ``ranked_metrics`` holds company_id, company_size, pressure and the
    0-based risk_rank i. Slot n gets id 'INT-<i+1 padded to 3>-<n+1 padded to
    2>' and type (i + 3n) mod 8 of the intervention types. ``keep_inputs``
    also keeps the input columns, for :func:`intervention_plan`.
    """
    types = F.array(*[F.lit(t) for t in vocab.INTERVENTION_TYPES])
    n = F.col("slot")
    i = F.col("risk_rank")
    exploded = ranked_metrics.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), slot_count(F.col("pressure"), F.col("company_size")) - 1))
    )
    return exploded.select(
        "company_id",
        F.col("slot").cast("bigint").alias("slot"),
        F.concat(padded("INT-", i + 1, 3), padded("-", n + 1, 2)).alias("intervention_id"),
        F.element_at(types, (F.pmod(i + F.lit(3) * n, F.lit(len(vocab.INTERVENTION_TYPES))) + 1).cast("int")).alias(
            "intervention_type"
        ),
        *([c for c in ranked_metrics.columns if c != "company_id"] if keep_inputs else []),
    )


def _pick(u: Column, choices: list[str], weights: list[Column]) -> Column:
    """Choose from ``choices`` by cumulative normalised ``weights`` and a uniform u."""
    total = weights[0]
    for w in weights[1:]:
        total = total + w
    expr = None
    acc = F.lit(0.0)
    for c, w in zip(choices[:-1], weights[:-1]):
        acc = acc + w
        cond = u < acc / total
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    return expr.otherwise(F.lit(choices[-1]))


def intervention_plan(slots: DataFrame, seed: int = vocab.CONTEXT_SEED) -> DataFrame:
    """Modelled interventions: status, months, targets, coverage, impact and cost.

    ``slots`` comes from :func:`intervention_slots` with the company's
    high_burnout_risk_rate as ``risk``. Every draw is keyed by company and
    slot, so the result does not depend on partitioning. The outputs are
    modelled figures, not observations.
    """
    key = ("company_id", "slot")
    risk = F.col("high_burnout_risk_rate")
    n = F.col("slot")
    ttype = F.array_position(F.array(*[F.lit(t) for t in vocab.INTERVENTION_TYPES]), F.col("intervention_type")) - 1
    status = _pick(
        uniform(seed, "status", *key),
        ["Active", "Planned", "Completed", "Paused"],
        [F.lit(0.38) + F.least(F.coalesce(risk, F.lit(0.0)), F.lit(0.45)), F.lit(0.30), F.lit(0.22), F.lit(0.10)],
    )
    start = F.least(
        F.greatest((F.lit(5.0) + n + normal(seed, "start", 2.0, *key)).cast("int"), F.lit(0)), F.lit(11)
    )
    span = (F.floor(uniform(seed, "span", *key) * 6) + 3).cast("int")
    end = F.least(start + span, F.lit(11))
    first = F.to_date(F.lit(vocab.OPERATIONS_FIRST_MONTH + "-01"))

    def month_text(k: Column) -> Column:
        return F.date_format(F.add_months(first, k), "yyyy-MM")

    u_role = uniform(seed, "role", *key)
    eng = F.array(*[F.lit(r) for r in ["Software Engineer", "Backend Developer", "DevOps", "QA Engineer"]])
    mix = F.array(*[F.lit(r) for r in ["All roles", "Data Scientist", "ML Engineer", "Frontend Developer"]])

    def pick4(arr: Column) -> Column:
        return F.element_at(arr, (F.floor(u_role * 4) + 1).cast("int"))

    target_role = (
        F.when(ttype == 0, F.lit("All roles"))
        .when(ttype.isin(1, 2), F.lit("Product Manager"))
        .when(ttype.isin(4, 6), pick4(eng))
        .otherwise(pick4(mix))
    )
    mode = _pick(
        uniform(seed, "mode", *key),
        ["All", "Remote", "Hybrid", "Onsite"],
        [F.lit(0.46), F.lit(0.18), F.lit(0.25), F.lit(0.11)],
    )
    coverage = clip(F.lit(0.28) + risk + normal(seed, "coverage", 0.11, *key), 0.18, 0.96)
    impact = clip(F.lit(0.04) + F.lit(0.22) * risk + normal(seed, "impact", 0.025, *key), 0.03, 0.22)
    mult = F.coalesce(
        F.element_at(
            F.create_map(*[x for k, v in vocab.COST_MULTIPLIER.items() for x in (F.lit(k), F.lit(v))]),
            F.col("company_size"),
        ),
        F.lit(1.0),
    )
    cost = F.lit(3200.0) * mult * (F.lit(0.85) + coverage) * (F.lit(1.0) + F.lit(0.16) * n)
    return slots.select(
        "intervention_id",
        "company_id",
        "intervention_type",
        month_text(start).alias("start_month"),
        month_text(end).alias("end_month"),
        target_role.alias("target_role"),
        mode.alias("target_work_mode"),
        F.round(impact, 3).alias("expected_impact"),
        F.round(cost, 2).alias("monthly_cost"),
        status.alias("status"),
        F.round(coverage * 100, 1).alias("coverage_percent"),
    )


def operations_generate(
    metrics: DataFrame,
    seed: int = vocab.CONTEXT_SEED,
    first_month: str = vocab.OPERATIONS_FIRST_MONTH,
    last_month: str = vocab.OPERATIONS_LAST_MONTH,
) -> DataFrame:
    """One modelled operations row per company and month, from pressure and season.

    ``metrics`` is a company-metrics table. The month pressure mp = pressure +
    season + noise is shared by the six metrics of a company-month; each draw
    is keyed by company and month.
    """
    first = F.to_date(F.lit(first_month + "-01"))
    last = F.to_date(F.lit(last_month + "-01"))
    season = F.array(*[F.lit(x) for x in vocab.SEASONALITY])
    base = metrics.select(
        "company_id",
        pressure(
            F.col("high_burnout_risk_rate"), F.col("overtime_avg"),
            F.col("manager_support_avg"), F.col("sleep_hours_avg"),
        ).alias("_p"),
        F.col("high_burnout_risk_rate").alias("_r"),
        F.col("overtime_avg").alias("_o"),
    ).withColumn("_month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    key = ("company_id", "period_month")
    with_month = base.withColumn("period_month", F.date_format("_month", "yyyy-MM"))
    month_idx = (F.month("_month") + F.lit(5)) % F.lit(12)  # July is 0
    mp = F.col("_p") + F.element_at(season, (month_idx + 1).cast("int")) + normal(seed, "mp", 0.035, *key)
    with_mp = with_month.withColumn("_mp", mp)
    m = F.col("_mp")
    return with_mp.select(
        "company_id",
        "period_month",
        F.round(clip(F.lit(8.0) + F.lit(7.0) * m + normal(seed, "meet", 1.2, *key), 5, 22), 2).alias(
            "avg_meetings_per_week"
        ),
        F.round(clip(F.col("_o") + F.lit(2.5) * m + normal(seed, "ot", 1.0, *key), 0, 24), 2).alias(
            "avg_overtime_hours"
        ),
        F.round(clip(F.lit(45.0) + F.lit(28.0) * m + normal(seed, "dp", 5.0, *key), 20, 96), 1).alias(
            "deadline_pressure_index"
        ),
        F.round(clip(F.lit(0.018) + F.lit(0.035) * m + normal(seed, "abs", 0.006, *key), 0.005, 0.12), 4).alias(
            "absenteeism_rate"
        ),
        F.round(
            clip(F.lit(0.035) + F.lit(0.18) * F.col("_r") + F.lit(0.04) * m + normal(seed, "turn", 0.008, *key),
                 0.01, 0.28), 4
        ).alias("turnover_risk_rate"),
        F.round(clip(F.lit(82.0) - F.lit(18.0) * m + normal(seed, "eng", 4.0, *key), 35, 94), 1).alias(
            "pulse_engagement_score"
        ),
    )


def operations_coverage(
    operations: DataFrame,
    first_month: str = vocab.OPERATIONS_FIRST_MONTH,
    last_month: str = vocab.OPERATIONS_LAST_MONTH,
) -> DataFrame:
    """How complete each company's monthly operations feed is.

    Per company_id: months_reported (distinct months inside the reporting
    window), months_missing (window months without a report), revised_months
    (months reported at more than one time), repeated_rows (rows that repeat
    an earlier row's month and report time) and late_reports (rows reported
    two or more months after the start of their month). Rows are first
    reduced per company and month, so the second grouping moves at most one
    row per company-month.
    """
    first = F.to_date(F.lit(first_month + "-01"))
    last = F.to_date(F.lit(last_month + "-01"))
    def month_number(text: str) -> int:
        return int(text[:4]) * 12 + int(text[5:7])

    window_months = F.lit(month_number(last_month) - month_number(first_month) + 1)
    month_start = F.to_date(F.concat(F.col("period_month"), F.lit("-01")))
    # UTC midnight two months after the month starts, independent of the session time zone
    later = F.substring("period_month", 1, 4).cast("int") * 12 + F.substring("period_month", 6, 2).cast("int") + 1
    cutoff = F.make_timestamp(F.floor(later / 12).cast("int"), (later % 12 + 1).cast("int"), F.lit(1), F.lit(0),
                              F.lit(0), F.lit(0), F.lit("UTC"))
    late = F.unix_micros(F.col("reported_at")) >= F.unix_micros(cutoff)
    per_month = operations.where(F.col("company_id").isNotNull()).groupBy("company_id", "period_month").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("reported_at").alias("_times"),
        F.sum(F.when(late, 1).otherwise(0)).alias("_late"),
    )
    in_window = month_start.between(first, last)
    return per_month.groupBy("company_id").agg(
        F.count(F.when(in_window, F.lit(1))).cast("bigint").alias("months_reported"),
        (window_months - F.count(F.when(in_window, F.lit(1)))).cast("bigint").alias("months_missing"),
        F.count(F.when(F.col("_times") > 1, F.lit(1))).cast("bigint").alias("revised_months"),
        F.sum(F.col("_rows") - F.col("_times")).cast("bigint").alias("repeated_rows"),
        F.sum("_late").cast("bigint").alias("late_reports"),
    )
