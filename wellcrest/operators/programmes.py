"""Wellbeing programmes against monthly operations: the company-month panel, lasting
deadline pressure, and what changed after a programme began.

Months are counted as year * 12 + month - 1, so that neighbours differ by one.
A month that is not written YYYY-MM counts as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcrest.functions import vocab

PANEL_MEASURES = ["deadline_pressure_index", "avg_overtime_hours", "absenteeism_rate", "pulse_engagement_score"]
# Statuses of programmes that run or have run.
RUNNING_STATUSES = ["Active", "Completed"]
# Shortest episode, and the least excess over the month's mean that counts as pressure.
EPISODE_MONTHS, LEAST_EXCESS = 3, 0.000001


def month_number(text: Column) -> Column:
    """Number of a YYYY-MM month, or null."""
    valid = (F.length(text) == 7) & text.rlike("^[0-9]{4}-(0[1-9]|1[0-2])")
    return F.when(valid, F.substring(text, 1, 4).try_cast("int") * 12 + F.substring(text, 6, 2).try_cast("int") - 1)


def month_text(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"))


def programmes(interventions: DataFrame) -> DataFrame:
    """One row per programme that runs: company_id, intervention_type, monthly_cost, first and last month.

    An open end leaves ``last`` null; a programme without a start never runs.
    """
    rows = interventions.where(F.col("status").isin(*RUNNING_STATUSES)).select(
        "intervention_id", "company_id", "intervention_type", "monthly_cost",
        month_number(F.col("start_month")).alias("first"), month_number(F.col("end_month")).alias("last"),
    )
    one = rows.groupBy("intervention_id").agg(F.min(F.struct(*rows.columns[1:])).alias("p")).select("intervention_id", "p.*")
    return one.where(F.col("first") <= F.coalesce("last", "first"))


def company_month_panel(catalog: DataFrame, interventions: DataFrame, operations: DataFrame) -> DataFrame:
    """One row per catalogue company and month of the reporting period, reported or not.

    The measures come from the company's latest report for the month.
    Programmes are spread over the months they run before they are joined, so
    each join moves at most one row per company and month.
    """
    reports = operations.withColumn("m", month_number(F.col("period_month"))).where("m is not null")
    period = reports.agg(F.min("m").alias("from"), F.max("m").alias("to"))
    companies = catalog.where("company_id is not null").groupBy("company_id").agg(F.min("company_size").alias("company_size"))
    grid = companies.crossJoin(F.broadcast(period.where("from is not null"))).select(
        "company_id", "company_size", F.explode(F.sequence("from", "to")).alias("m"))
    latest = reports.groupBy("company_id", "m").agg(F.max(F.struct("reported_at", *PANEL_MEASURES)).alias("r")).select(
        "company_id", "m", *[f"r.{c}" for c in PANEL_MEASURES])
    inside = programmes(interventions).crossJoin(F.broadcast(period)).select(
        "company_id", "monthly_cost",
        F.greatest("first", "from").alias("first"), F.least(F.coalesce("last", "to"), "to").alias("last"),
    ).where(F.col("first") <= F.col("last"))
    running = inside.withColumn("m", F.explode(F.sequence("first", "last"))).groupBy("company_id", "m").agg(
        F.count(F.lit(1)).alias("n"), F.sum("monthly_cost").alias("cost"))
    return grid.join(latest, ["company_id", "m"], "left").join(running, ["company_id", "m"], "left").select(
        "company_id", "company_size", month_text(F.col("m")).alias("period_month"), *PANEL_MEASURES,
        F.coalesce("n", F.lit(0)).cast("bigint").alias("running_programmes"),
        F.coalesce("cost", F.lit(0.0)).alias("programme_cost"),
    )


def sustained_pressure(panel: DataFrame) -> DataFrame:
    """Episodes of at least three consecutive months in which a company's deadline
    pressure exceeds the mean of all companies.

    ``covered_months`` counts the months of an episode in which a programme ran;
    ``ongoing`` tells that it lasts until the panel's last month.
    """
    rows = panel.withColumn("m", month_number(F.col("period_month")))
    # One row per calendar month.
    means = F.broadcast(rows.groupBy("m").agg(F.avg("deadline_pressure_index").alias("baseline")))
    last = F.broadcast(rows.agg(F.max("m").alias("last")))
    high = rows.join(means, "m").withColumn("excess", F.col("deadline_pressure_index") - F.col("baseline")).where(
        F.col("excess") > LEAST_EXCESS)
    place = F.row_number().over(Window.partitionBy("company_id").orderBy("m"))
    episodes = high.withColumn("run", F.col("m") - place).groupBy("company_id", "run").agg(
        F.min("m").alias("first"), F.max("m").alias("final"), F.count(F.lit(1)).alias("months"),
        F.avg("excess").alias("avg_excess"), F.count_if(F.col("running_programmes") > 0).alias("covered_months"),
    )
    return episodes.where(F.col("months") >= EPISODE_MONTHS).crossJoin(last).select(
        "company_id", month_text(F.col("first")).alias("start_month"), month_text(F.col("final")).alias("end_month"),
        "months", "avg_excess", (F.col("final") == F.col("last")).alias("ongoing"), "covered_months",
    )


def programme_effect(panel: DataFrame, interventions: DataFrame) -> DataFrame:
    """How each measure changed after programmes of each type began, against companies without one.

    A programme counts if its company had none running in the three months
    before. The change is the mean of the three months from its start minus the
    mean of the three before; the mean change of companies of the same size
    with no programme in those six months is taken off.
    """
    rows = panel.withColumn("m", month_number(F.col("period_month")))
    by_month = Window.partitionBy("company_id").orderBy("m")
    before, after, around = by_month.rangeBetween(-3, -1), by_month.rangeBetween(0, 2), by_month.rangeBetween(-3, 2)
    changes = rows.select(
        "company_id", "company_size", "m",
        F.coalesce(F.sum("running_programmes").over(before), F.lit(0)).alias("ran_before"),
        F.sum("running_programmes").over(around).alias("ran_around"),
        *[(F.avg(c).over(after) - F.avg(c).over(before)).alias(c) for c in PANEL_MEASURES],
    )
    # One row per company size and month.
    others = F.broadcast(changes.where("ran_around = 0").groupBy("company_size", "m").agg(
        *[F.avg(c).alias(f"other_{c}") for c in PANEL_MEASURES]))
    started = programmes(interventions).where("intervention_type is not null").select(
        "company_id", "intervention_type", F.col("first").alias("m"))
    effects = started.join(changes.where("ran_before = 0"), ["company_id", "m"]).join(others, ["company_size", "m"])
    long = effects.select("intervention_type", F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), (F.col(c) - F.col(f"other_{c}")).alias("effect")) for c in PANEL_MEASURES
    ])).alias("e")).select("intervention_type", "e.*")
    return long.where("effect is not null").groupBy("intervention_type", "measure").agg(
        F.count("effect").alias("programmes"), F.avg("effect").alias("avg_effect"),
        (F.stddev_samp("effect") / F.sqrt(F.count("effect"))).alias("std_error"),
    )


def programme_reach(respondents: DataFrame, interventions: DataFrame) -> DataFrame:
    """Staff groups of each company, their high-risk respondents, and how many of its programmes are aimed at them.

    A group is a role in a work mode. Active and planned programmes count, whatever their
    months. Groups and programmes are made distinct first, so the join meets no single persons.
    """
    group = ["company_id", "job_role", "work_mode"]
    groups = respondents.dropna(subset=group).groupBy(*group).agg(
        F.count(F.lit(1)).alias("respondents"), F.sum("high_burnout_risk").alias("high_risk_respondents"))
    aims = interventions.where(F.col("status").isin(*vocab.ACTIVE_STATUSES)).select(
        "company_id", "intervention_id", "target_role", "target_work_mode").distinct()
    reached = F.col("target_role").isin(F.lit("All roles"), F.col("job_role")) & F.col("target_work_mode").isin(F.lit("All"), F.col("work_mode"))
    # One row per group and programme, also if a programme is listed with several aims.
    pairs = groups.join(aims, "company_id", "left").groupBy(*groups.columns, "intervention_id").agg(
        F.max(F.coalesce(reached, F.lit(False)).cast("bigint")).alias("reached"))
    return pairs.groupBy(*groups.columns).agg(
        F.count("intervention_id").alias("company_programmes"), F.sum("reached").alias("reaching_programmes"))
