"""A model of high burnout risk from working conditions alone.

It reads no burnout, anxiety or depression score, no sign of treatment and no id,
so respondents can be scored before any of these exist. Missing answers are
replaced by the median, unknown categories share one value of their own.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcrest.functions import vocab
from wellcrest.functions.exprs import keyed_hash, keyed_text
from wellcrest.functions.frames import dealt

ANSWERS = [
    "age", "experience_years", "work_hours_per_week", "overtime_hours", "meetings_per_day", "deadlines_missed",
    "job_satisfaction", "manager_support", "work_life_balance", "sleep_hours", "physical_activity_days",
    "screen_time_hours", "caffeine_intake", "social_support_score", "stress_level",
]
CATEGORIES = {"company_size": vocab.SIZES, "work_mode": vocab.WORK_MODES,
              "job_role": sorted({role for roles in vocab.ROLE_PORTFOLIOS for role in roles})}


def held_out(response_id: str = "response_id") -> Column:
    """True for the fifth of submissions kept from the fit; copies and resubmissions stay together."""
    return keyed_hash(keyed_text(vocab.ASSIGN_SEED, "holdout", response_id)) % 5 == 0


def _features(respondents: DataFrame, *keep: str) -> DataFrame:
    return respondents.select(
        *keep, "high_burnout_risk", *[F.col(c).cast("double").alias(c) for c in ANSWERS],
        *[F.when(F.col(c).isin(*known), F.col(c)).otherwise("other").alias(c) for c, known in CATEGORIES.items()],
    )


def fit(answers: DataFrame) -> PipelineModel:
    """The model fitted to ``answers`` (survey rows with high_burnout_risk; they need no respondent ids).

    Fitting trees holds its rows in memory, where they take several times as much as in a shuffle. So they
    are dealt to tasks by their number, in an order that a rerun repeats.
    """
    named = [f"{c}_index" for c in CATEGORIES]
    filled = [f"{c}_filled" for c in ANSWERS]
    features = _features(answers, "response_id", "source_line")
    prepared = Pipeline(stages=[
        Imputer(inputCols=ANSWERS, outputCols=filled, strategy="median"),
        StringIndexer(inputCols=list(CATEGORIES), outputCols=named, handleInvalid="keep", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=[*filled, *named], outputCol="features"),
    ]).fit(features)
    held = dealt(features, answers.count(), "response_id", "source_line", always=True).sortWithinPartitions("response_id", "source_line")
    trees = GBTClassifier(labelCol="high_burnout_risk", maxIter=20, maxDepth=4, stepSize=0.2, seed=vocab.ASSIGN_SEED)
    return PipelineModel([*prepared.stages, trees.fit(prepared.transform(held))])


def score(model: PipelineModel, respondents: DataFrame) -> DataFrame:
    """(respondent_id, high_burnout_risk, risk_probability)."""
    scored = model.transform(_features(respondents, "respondent_id"))
    return scored.select("respondent_id", "high_burnout_risk", vector_to_array("probability")[1].alias("risk_probability"))
