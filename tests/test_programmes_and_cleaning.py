"""Programme panel, pressure episodes, programme effects, survey cleaning, release and stored runs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from wellcrest.functions import frames
from wellcrest.operators import programmes as P, risk_model
from wellcrest.operators.cleaning import TRAITS, anonymous_release, clean_survey, cleaning_report
from wellcrest.operators.features import high_risk_flag, respondent_ids, risk_threshold
from wellcrest.operators.quality import QualityGateError
from wellcrest.plans import etl, jobs
from wellcrest.plans.finished_runs import FinishedRun
from wellcrest.sources import io
from wellcrest.sources.tables import SURVEY_SCHEMA, StudyTables

PANEL = ("company_id string, company_size string, period_month string, deadline_pressure_index double, "
         "avg_overtime_hours double, absenteeism_rate double, pulse_engagement_score double, "
         "running_programmes bigint, programme_cost double")


def _panel(spark, pressure, running=None):
    """A made-up panel from July 2025: {company: pressure per month}, programmes running per month."""
    months = [f"{2025 + (6 + i) // 12}-{(6 + i) % 12 + 1:02d}" for i in range(12)]
    return spark.createDataFrame([
        (c, "Large", months[i], x, None, None, None, (running or {}).get(c, [0] * 12)[i], 0.0)
        for c, values in pressure.items() for i, x in enumerate(values)
    ], PANEL)


def test_episodes_are_unbroken_runs_of_three_months(spark):
    panel = _panel(spark, {"A": [60.0, 60.0, 40.0, 60.0, 60.0, 60.0], "B": [40.0, 40.0, 60.0, 40.0, 40.0, 40.0],
                           "C": [None] * 6}, {"A": [0, 0, 0, 0, 1, 2]})
    rows = [tuple(r) for r in P.sustained_pressure(panel).collect()]
    assert rows == [("A", "2025-10", "2025-12", 3, 10.0, True, 2)]
    assert P.sustained_pressure(panel.limit(0)).count() == 0


def test_effect_is_taken_against_companies_without_programme(spark):
    panel = _panel(spark, {"A": [50.0] * 3 + [40.0] * 3, "B": [50.0] * 3 + [53.0] * 3, "C": [50.0] * 3 + [55.0] * 3},
                   {"A": [0, 0, 0, 1, 1, 1]})
    iv = spark.createDataFrame(
        [("I1", "A", "Focus", "2025-10", None, "Active"), ("I1", "A", "Focus", "2025-10", None, "Active"),
         ("I2", "A", "Focus", "2025-10", None, "Planned"), ("I3", "A", "Focus", None, None, "Active")],
        "intervention_id string, company_id string, intervention_type string, start_month string, end_month string, "
        "status string").withColumn("monthly_cost", F.lit(1.0))
    rows = [tuple(r) for r in P.programme_effect(panel, iv).collect()]
    assert rows == [("Focus", "deadline_pressure_index", 1, -14.0, None)]


def _survey(spark, rows):
    """Made-up submissions; columns not given are null."""
    names = list(dict.fromkeys(k for r in rows for k in r))
    types = {f.name: f.dataType.simpleString() for f in SURVEY_SCHEMA.fields}
    given = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows],
                                  ", ".join(f"{n} {'string' if n == 'submitted_at' else types[n]}" for n in names))
    return given.select(*[(F.col(n) if n in names else F.lit(None)).cast(types[n]).alias(n) for n in types])


def test_cleaning_keeps_the_latest_submission_and_names_faults(spark):
    good = dict(response_id="R1", source_line=1, submitted_at="2025-07-01", job_role=" QA Engineer ",
                company_size="mnc ", work_mode="REMOTE", burnout_score=5.0, burnout_level="Medium", experience_years=-1.0)
    survey = _survey(spark, [
        good, good,
        {**good, "response_id": "R2", "source_line": 2},
        {**good, "response_id": "R2", "source_line": 3, "company_size": "Huge", "work_mode": None},
        {**good, "response_id": "R3", "source_line": 4, "job_role": " ", "burnout_level": "HIGH"},
    ])
    cleaned = clean_survey(survey)
    rows = {r.response_id: r for r in cleaned.collect()}
    assert {k: r.reject_reason for k, r in rows.items()} == {"R1": None, "R2": "company_size", "R3": "job_role"}
    first = rows["R1"]
    assert (first.job_role, first.company_size, first.work_mode) == ("QA Engineer", "MNC", "Remote")
    assert first.burnout_level is None and first.experience_years is None and rows["R3"].burnout_level == "High"
    assert clean_survey(cleaned.drop("reject_reason")).exceptAll(cleaned).count() == 0
    assert tuple(cleaning_report(survey, cleaned).collect()[0]) == (5, 1, 1, 2)


def test_release_hides_rare_traits(spark):
    person = dict(company_size="MNC", job_role="QA Engineer", work_mode="Remote", burnout_score=1.0)
    people = [{**person, "age": 30 + i % 10, "gender": "Male"} for i in range(10)]
    people += [{**person, "age": 20 + 10 * (i % 4) if i else None, "gender": "Other text"} for i in range(10)]
    people += [{**person, "job_role": "DevOps", "age": 30, "gender": "Male"} for _ in range(9)]
    released, report = anonymous_release(_survey(spark, people))
    counts = {tuple(r)[:5]: r["count"] for r in released.groupBy(*TRAITS).count().collect()}
    assert counts == {("MNC", "QA Engineer", "Remote", "30-39", "Male"): 10, ("MNC", "QA Engineer", "Remote", "*", "*"): 10}
    assert tuple(report.collect()[0]) == (10, 10, 9)


def test_release_of_the_survey_shares_every_combination(spark, sf_small):
    released = jobs.anonymous_release(spark, sf_small)
    assert released.count() > 0 and released.groupBy(*TRAITS).count().where("count < 10").count() == 0


def _export(survey, path, columns):
    survey.select(*[F.coalesce(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") if c == "submitted_at"
                               else F.col(c).cast("string"), F.lit("NA")).alias(c) for c in columns]).write.csv(path, header=True)


def test_run_from_exports_carries_extra_questions(spark, sf_small):
    t = StudyTables(spark, sf_small)
    folder, out = tempfile.mkdtemp(prefix="exports-"), tempfile.mkdtemp(prefix="exports-out-")
    even = F.col("source_line") % 2 == 0
    extra = t.survey.withColumn("desk_code", F.concat(F.lit("D"), "source_line")).withColumn("Country", F.lit("x"))
    _export(extra.where(even), f"{folder}/a", extra.columns[::-1])
    _export(t.survey.where(~even), f"{folder}/b", t.survey.columns)
    context = (t.catalog, t.interventions, t.operations)
    result = etl.run_from_exports(spark, folder, *context, out)
    plain = jobs.attach_context(spark, sf_small)
    assert result.enriched.columns == [*plain.columns, "Country_exported", "desk_code"]
    assert result.enriched.select(*plain.columns).exceptAll(plain).count() == 0
    wrong = F.col("desk_code").eqNullSafe(F.when(even, F.concat(F.lit("D"), "source_line")))
    assert result.enriched.where(~wrong).count() == 0
    assert result.report.collect()[0].columns_source == 31
    assert FinishedRun(spark, out).company_overview().count() == t.catalog.count()

    _export(t.survey.limit(1), f"{folder}/c", [c for c in t.survey.columns if c != "gender"])
    fresh = tempfile.mkdtemp(prefix="exports-none-")
    with pytest.raises(QualityGateError, match="gender"):
        etl.run_from_exports(spark, folder, *context, fresh)
    assert io.list_names(spark, fresh) == []


def test_risk_model_beats_the_base_rate_on_held_out_rows(spark, sf_mid):
    survey = StudyTables(spark, sf_mid).survey
    rows = jobs.burnout_risk_model(spark, sf_mid)
    error, count, missing = rows.agg(
        F.avg(F.pow(F.col("risk_probability") - F.col("high_burnout_risk"), F.lit(2))), F.count(F.lit(1)),
        F.count_if(F.col("risk_probability").isNull())).collect()[0]
    assert missing == 0 and count == survey.where(risk_model.held_out()).count()
    flags = jobs.high_risk_flag(spark, sf_mid).join(rows.select("respondent_id"), "respondent_id", "left_anti")
    rate = flags.agg(F.avg("high_burnout_risk")).collect()[0][0]
    base = rows.agg(F.avg(F.pow(F.col("high_burnout_risk") - F.lit(rate), F.lit(2)))).collect()[0][0]
    assert error <= 0.8 * base


def test_risk_model_is_fitted_by_tasks_of_bounded_size(spark, sf_small, monkeypatch):
    survey, largest, fit = StudyTables(spark, sf_small).survey, [], risk_model.GBTClassifier.fit

    def measured(self, rows):
        largest.append(rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return fit(self, rows)

    monkeypatch.setattr(risk_model.GBTClassifier, "fit", measured)
    monkeypatch.setattr(frames, "TASK_ROWS", 100)
    risk_model.fit(high_risk_flag(respondent_ids(survey), risk_threshold(survey)))
    assert survey.count() > 1000 and largest[0] < 200
