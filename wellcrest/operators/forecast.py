"""Forecast of every company's deadline pressure from the company-month panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcrest.operators.programmes import month_number, month_text

MEASURE = "deadline_pressure_index"
#: Forecast when no company has reported anything before: the middle of the index.
NOTHING_KNOWN = 50.0


def pressure_forecast(panel: DataFrame) -> DataFrame:
    """Deadline pressure of each company for the panel's last month and for the one after.

    A forecast is the mean of all companies in the newest month known, plus how far the
    company has usually been from the mean. That distance is shrunk: the less companies
    differ for good, the more their months vary, and the fewer months a company has
    reported, the closer its forecast is to the mean. Both variances come from the data.
    A forecast uses only months before its own. A company that never reported gets the mean.
    """
    rows = panel.select("company_id", month_number(F.col("period_month")).alias("m"), MEASURE)
    means = rows.groupBy("m").agg(F.avg(MEASURE).alias("level"))  # one row per month
    last = F.broadcast(rows.agg(F.max("m").alias("last")))
    targets = F.explode(F.array("last", F.col("last") + 1)).alias("target")
    levels = means.where("level is not null").crossJoin(last).select("*", targets).where("m < target").groupBy("target").agg(
        F.max_by("level", "m").alias("level"))

    distance = F.when(F.col("m") < F.col("target"), F.col(MEASURE) - F.col("level"))
    companies = rows.join(F.broadcast(means), "m").crossJoin(last).select("*", targets).groupBy("company_id", "target").agg(
        F.count(distance).alias("n"), F.coalesce(F.avg(distance), F.lit(0.0)).alias("usual"),
        F.coalesce(F.var_pop(distance), F.lit(0.0)).alias("varies"))
    # Variance of a company's months (within) and of companies' lasting distances (between), per target.
    n, total, reporting = F.col("n"), F.sum("n"), F.count_if(F.col("n") > 0)
    parts = companies.groupBy("target").agg(
        F.try_divide(F.sum(n * F.col("varies")), total - reporting).alias("within"),
        F.sum(n * F.col("usual") * F.col("usual")).alias("squares"), (reporting - 1).alias("others"),
        (total - F.try_divide(F.sum(n * n), total)).alias("scale"))
    between = F.greatest(F.try_divide(F.col("squares") - F.col("others") * F.col("within"), F.col("scale")), F.lit(0.0))
    shared = parts.select("target", "within", between.alias("between")).join(levels, "target", "left")
    kept = F.coalesce(F.try_divide(n * F.col("between"), n * F.col("between") + F.col("within")), F.lit(0.0))
    return companies.join(F.broadcast(shared), "target").select(
        "company_id", month_text(F.col("target")).alias("forecast_month"),
        (F.coalesce("level", F.lit(NOTHING_KNOWN)) + kept * F.col("usual")).alias("pressure_forecast"))


def forecast_error(panel: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row: mean squared error of the forecasts for the panel's last month, beside that of repeating the last index.

    Only companies with an index in both the last month and the one before are compared.
    """
    rows = panel.select("company_id", month_number(F.col("period_month")).alias("m"), MEASURE)
    last = F.broadcast(rows.agg(F.max("m").alias("last")))
    pairs = rows.crossJoin(last).where("m >= last - 1").groupBy("company_id", "last").agg(
        F.max(F.when(F.col("m") == F.col("last"), F.col(MEASURE))).alias("found"),
        F.max(F.when(F.col("m") < F.col("last"), F.col(MEASURE))).alias("before"),
    ).where("found is not null and before is not null")
    both = pairs.join(forecasts.withColumn("last", month_number(F.col("forecast_month"))), ["company_id", "last"])
    found = F.col("found")
    return both.agg(F.count(F.lit(1)).alias("companies"),
                    F.avg(F.pow(found - F.col("pressure_forecast"), F.lit(2))).alias("forecast_error"),
                    F.avg(F.pow(found - F.col("before"), F.lit(2))).alias("repeat_error"))
