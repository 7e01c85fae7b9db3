"""How burnout develops: groups whose risk rises, and figures as they stood after each export.

Months are UTC months, counted as in :mod:`wellcrest.operators.programmes`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcrest.operators.cleaning import clean_rows
from wellcrest.operators.programmes import month_number, month_text

GROUPED_BY = ["company_id", "company_size", "job_role", "work_mode", "country"]
PERIOD_MONTHS = 3


def utc_month(time: Column) -> Column:
    """Number of the UTC month of ``time``, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def rising_burnout(respondents: DataFrame) -> DataFrame:
    """High-risk rates of the last three months against the three before, per company and staff group.

    ``z_score`` compares the two rates as shares of independent samples: above 0 the risk
    rises, and from about 2 chance hardly explains it. It is null if a period has no
    respondents or if all or none of them are at high risk. Respondents are first counted
    per combination of groups, so the step that lists every group sees no single persons.
    """
    rows = respondents.select(*GROUPED_BY, "high_burnout_risk", utc_month(F.col("submitted_at")).alias("m"))
    latest = F.broadcast(rows.agg(F.max("m").alias("latest")))
    aged = rows.crossJoin(latest).withColumn("age", F.floor((F.col("latest") - F.col("m")) / PERIOD_MONTHS)).where("age in (0, 1)")
    sums = {}
    for period, age in (("earlier", 1), ("recent", 0)):
        sums[f"{period}_respondents"] = F.count_if(F.col("age") == age)
        sums[f"{period}_high"] = F.sum(F.when(F.col("age") == age, F.col("high_burnout_risk")).otherwise(0))
    combos = aged.groupBy(*GROUPED_BY).agg(*[c.alias(name) for name, c in sums.items()])
    values = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in GROUPED_BY])
    groups = combos.select(F.inline(values), *sums).where("value is not null").groupBy("dimension", "value").agg(
        *[F.sum(name).alias(name) for name in sums])
    n1, n2 = F.col("earlier_respondents"), F.col("recent_respondents")
    rated = groups.withColumns({
        "earlier_rate": F.try_divide("earlier_high", n1), "recent_rate": F.try_divide("recent_high", n2),
        "p": (F.col("earlier_high") + F.col("recent_high")) / (n1 + n2),
    })
    spread = F.sqrt(F.col("p") * (1 - F.col("p")) * (F.try_divide(F.lit(1), n1) + F.try_divide(F.lit(1), n2)))
    return rated.select(
        "dimension", "value", n1, n2, "earlier_rate", "recent_rate",
        F.try_divide(F.col("recent_rate") - F.col("earlier_rate"), spread).alias("z_score"),
    )


def burnout_trend(survey: DataFrame, threshold: DataFrame) -> DataFrame:
    """Burnout per month of submission as it was known after each monthly export.

    A later answer of the same submission replaces the earlier one from its export on;
    if it is faulty, none counts. ``settled`` tells that no later export changes which
    rows count for the month. Rows whose file is in no month's folder are left out.

    Each row counts from one export until another replaces it. These spans are counted
    first, so only a small table is spread over the exports, however many there are.
    """
    rows = clean_rows(survey).select(
        "response_id", month_number(F.try_element_at(F.split("source_file", "/"), F.lit(-2))).alias("since"),
        F.struct("submitted_at", "source_line", F.col("reject_reason").isNull().alias("counts"), "burnout_score").alias("row"),
    ).where("since is not null")
    in_order = Window.partitionBy("response_id").orderBy("since", F.desc("row"))
    known = F.max("row").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    standing = rows.withColumn("known", known).where("known is null or row > known").withColumn("until", F.lead("since").over(in_order))
    score = F.col("row.burnout_score")
    spans = standing.where("row.counts").crossJoin(F.broadcast(threshold)).groupBy(
        "since", "until", utc_month(F.col("row.submitted_at")).alias("submitted")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("score"), F.count_if(score >= F.col("burnout_risk_threshold_p75")).alias("high"))
    spans = spans.withColumn("changed", F.max(F.coalesce("until", "since")).over(Window.partitionBy("submitted")))
    exports = F.broadcast(rows.select(F.col("since").alias("export")).distinct())  # one row per month
    inside = (F.col("export") >= F.col("since")) & (F.col("until").isNull() | (F.col("export") < F.col("until")))
    return spans.join(exports, inside).groupBy("export", "submitted").agg(
        F.sum("n").alias("respondents"), (F.sum("score") / F.sum("n")).alias("burnout_avg"),
        (F.sum("high") / F.sum("n")).alias("high_risk_rate"), (F.col("export") >= F.max("changed")).alias("settled"),
    ).select(month_text(F.col("export")).alias("export_month"), month_text(F.col("submitted")).alias("submission_month"),
             "respondents", "burnout_avg", "high_risk_rate", "settled")
