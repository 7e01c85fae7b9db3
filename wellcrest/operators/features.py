"""Respondent-level derivations: ids, the high-risk threshold and flag, bands."""

from __future__ import annotations

import bisect
import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcrest.functions import vocab
from wellcrest.functions.exprs import ROWS, count_rows, padded, right_closed_bands
from wellcrest.functions.frames import ordinal_by_ranges

RISK_PERCENTILE = 0.75
SCORE_RANGES = 1000
DISTRIBUTION_COLUMNS = ["company_size", "work_mode", "burnout_level"]


def respondent_ids(survey: DataFrame, order_col: str = "source_line", profile: dict | None = None) -> DataFrame:
    """Number every survey row in export order: respondent_id = 'RSP-' + rank.

    Ranks run 1..N without gaps by ``order_col``; a repeated row is another
    respondent. The id is zero-padded to at least six digits and placed first.
    ``profile`` is passed on to :func:`ordinal_by_ranges`.
    """
    ranked = ordinal_by_ranges(survey, order_col, name="_rank", profile=profile)
    return ranked.select(padded("RSP-", F.col("_rank"), 6).alias("respondent_id"), *survey.columns)


def survey_profile(survey: DataFrame) -> DataFrame:
    """How many survey rows share each combination of labels and score.

    The threshold, the distributions and the checks of survey values take it in place of the
    survey, which is then read once for all of them.
    """
    return survey.groupBy(*DISTRIBUTION_COLUMNS, "job_role", "burnout_score").agg(F.count(F.lit(1)).alias(ROWS))


def risk_threshold(survey: DataFrame, score_col: str = "burnout_score") -> DataFrame:
    """One row with the exact, linearly interpolated 75th percentile of the score.

    The percentile lies between two neighbouring ranks. Scores are counted in ``SCORE_RANGES``
    ranges of equal width, and the range that holds both ranks is divided again until their
    scores are known, so no task or result ever holds more than these counts. Null, NaN and
    infinite scores don't count; without any other the result is null.
    """
    score = F.col(score_col).cast("double")
    scores = survey.select(score.alias("score"), (F.col(ROWS) if ROWS in survey.columns else F.lit(1)).alias("n")).where(F.abs("score") < float("inf"))
    low, high, total = scores.agg(F.min("score"), F.max("score"), F.sum("n")).first()
    rank = RISK_PERCENTILE * ((total or 1) - 1)
    wanted, below = (math.floor(rank), math.ceil(rank)), 0
    while total and low < high:
        nth = F.floor((F.col("score") - low) / (high - low) * SCORE_RANGES)
        counts = scores.where(F.col("score").between(low, high)).groupBy(nth.alias("nth")).agg(
            F.min("score").alias("low"), F.max("score").alias("high"), F.sum("n").alias("n")
        ).orderBy("low").collect()
        ends = [below + end for end in itertools.accumulate(r.n for r in counts)]
        first, last = (bisect.bisect_right(ends, r) for r in wanted)
        if first != last:  # the ranks are neighbours: one ends its range, the other begins the next
            low, high = counts[first].high, counts[last].low
            break
        low, high, below = counts[first].low, counts[first].high, ends[first] - counts[first].n
    value = low if low == high else (wanted[1] - rank) * low + (rank - wanted[0]) * high
    return survey.sparkSession.range(1).select(F.lit(value).cast("double").alias("burnout_risk_threshold_p75"))


def risk_threshold_approx(survey: DataFrame, score_col: str = "burnout_score", accuracy: int = 10000) -> DataFrame:
    """One row with a 75th-percentile estimate whose rank error is at most n/accuracy.

    Uses a mergeable quantile sketch, so memory does not grow with the survey.
    """
    return survey.agg(
        F.percentile_approx(F.col(score_col), RISK_PERCENTILE, accuracy).cast("double").alias(
            "burnout_risk_threshold_p75_approx"
        )
    )


def high_risk_flag(respondents: DataFrame, threshold: DataFrame) -> DataFrame:
    """Add high_burnout_risk: 1 when burnout_score reaches the global threshold, else 0.

    ``threshold`` is the one-row output of :func:`risk_threshold`; it is
    broadcast to every task. A null score gives 0.
    """
    t = F.broadcast(threshold.select(F.col("burnout_risk_threshold_p75").alias("_t")))
    flagged = respondents.crossJoin(t)
    flag = F.when(F.col("burnout_score") >= F.col("_t"), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return flagged.withColumn("high_burnout_risk", flag).drop("_t")


def experience_group(c: Column | str = "experience_years") -> Column:
    """Experience band of ``c``: (-0.01, 2], (2, 5], (5, 8], above 8; else null."""
    c = F.col(c) if isinstance(c, str) else c
    return right_closed_bands(c, vocab.EXPERIENCE_BANDS)


def risk_segment(flag: Column | str = "high_burnout_risk") -> Column:
    """Operational risk segment named from the high-risk flag."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return (
        F.when(f == 1, F.lit(vocab.SEGMENT_HIGH))
        .when(f == 0, F.lit(vocab.SEGMENT_LOWER))
        .otherwise(F.lit(None).cast("string"))
    )


def derive_respondents(survey: DataFrame, threshold: DataFrame | None = None, profile: dict | None = None) -> DataFrame:
    """Survey rows with respondent_id, high_burnout_risk and experience_group."""
    ids = respondent_ids(survey, profile=profile)
    flagged = high_risk_flag(ids, threshold if threshold is not None else risk_threshold(survey))
    return flagged.withColumn("experience_group", experience_group("experience_years"))


def value_distributions(df: DataFrame, columns: list[str] = DISTRIBUTION_COLUMNS) -> DataFrame:
    """(column_name, value, respondents): exact non-null value counts per column.

    Rows are listed by column in the given order, then by count descending.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("_kv"), *([ROWS] if ROWS in df.columns else [])
    ).select("_kv.*", *([ROWS] if ROWS in df.columns else []))
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        count_rows(long).alias("respondents")
    )
    pos = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return counts.orderBy(pos, F.desc("respondents"), "value")
