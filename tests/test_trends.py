"""Rising risk, figures as known after each export, programmes' reach and the pressure forecast."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from wellcrest.operators import forecast, trends
from wellcrest.operators.cleaning import clean_rows
from wellcrest.operators.programmes import programme_reach
from wellcrest.plans import jobs
from wellcrest.sources import io
from wellcrest.sources.tables import SURVEY_SCHEMA


def _time(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_risk_of_two_periods_is_compared(spark):
    """Made-up respondents: 1 of 4 at high risk in January to March, 3 of 4 in April to June."""
    times = ["2026-01-01", "2026-03-31T23:59:59", "2026-02-01", "2026-02-01", "2026-04-01", "2026-05-01", "2026-06-30", "2026-06-01"]
    flags = [1, 0, 0, 0, 1, 1, 1, 0]
    rows = [("A", "MNC", None, "Remote", "Chile", f, _time(t)) for f, t in zip(flags, times)]
    rows += [("B", "MNC", None, "Onsite", "Chile", 0, _time("2025-12-31T23:59:59")), ("C", "Large", None, "Onsite", "Peru", 0, _time("2026-06-02"))]
    df = spark.createDataFrame(rows, "company_id string, company_size string, job_role string, work_mode string, country string, "
                                     "high_burnout_risk bigint, submitted_at timestamp")
    found = {(r.dimension, r["value"]): tuple(r)[2:] for r in trends.rising_burnout(df).collect()}
    assert set(found) == {("company_id", "A"), ("company_id", "C"), ("company_size", "MNC"), ("company_size", "Large"),
                          ("work_mode", "Remote"), ("work_mode", "Onsite"), ("country", "Chile"), ("country", "Peru")}
    assert found["company_id", "A"][:4] == (4, 4, 0.25, 0.75) and abs(found["company_id", "A"][4] - 2 ** 0.5) < 1e-12
    assert found["company_id", "C"] == (0, 1, None, 0.0, None)
    assert trends.rising_burnout(df.limit(0)).count() == 0


def _submissions(spark, rows):
    """Made-up rows: (response_id, source_line, export month, submitted_at, work_mode, burnout_score)."""
    given = spark.createDataFrame([(i, n, f"x/{e}/a.csv", _time(t), w, s) for i, n, e, t, w, s in rows],
                                  "response_id string, source_line bigint, source_file string, submitted_at timestamp, "
                                  "work_mode string, burnout_score double")
    given = given.withColumns({"job_role": F.lit("DevOps"), "company_size": F.lit("MNC")})
    return given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SURVEY_SCHEMA])


def test_later_exports_replace_answers(spark):
    survey = _submissions(spark, [
        ("R1", 1, "2026-01", "2026-01-05", "Remote", 2.0), ("R1", 1, "2026-01", "2026-01-05", "Remote", 2.0),
        ("R1", 5, "2026-02", "2026-02-01", "Remote", 8.0),
        ("R2", 2, "2026-01", "2026-01-06", "Remote", 4.0), ("R2", 6, "2026-03", "2026-01-07", "nowhere", 4.0),
        ("R3", 7, "2026-03", "2026-02-07", "Remote", 6.0), ("R3", 3, "2026-04", "2026-02-06", "Remote", 1.0),
        ("R4", 4, "unsorted", "2026-01-06", "Remote", 9.0),
    ])
    threshold = spark.createDataFrame([(6.0,)], "burnout_risk_threshold_p75 double")
    found = sorted(tuple(r) for r in trends.burnout_trend(survey, threshold).collect())
    assert found == [
        ("2026-01", "2026-01", 2, 3.0, 0.0, False),
        ("2026-02", "2026-01", 1, 4.0, 0.0, False), ("2026-02", "2026-02", 1, 8.0, 1.0, False),
        ("2026-03", "2026-02", 2, 7.0, 1.0, True), ("2026-04", "2026-02", 2, 7.0, 1.0, True),
    ]
    assert clean_rows(survey).where("reject_reason = 'work_mode'").count() == 1
    assert trends.burnout_trend(survey.limit(0), threshold).count() == 0


def test_programmes_reach_whom_they_name(spark):
    staff = spark.createDataFrame([("A", "DevOps", "Remote", 1), ("A", "DevOps", "Remote", 0), ("A", "QA", "Onsite", 1), ("B", "QA", "Onsite", 0),
                                   ("B", None, "Onsite", 1)], "company_id string, job_role string, work_mode string, high_burnout_risk bigint")
    aims = spark.createDataFrame([
        ("I1", "A", "QA", "All", "Active"), ("I1", "A", "QA", "All", "Active"), ("I2", "A", "All roles", "Remote", "Planned"),
        ("I3", "A", None, "All", "Active"), ("I4", "A", "All roles", "All", "Paused"), ("I5", None, "All roles", "All", "Active"),
    ], "intervention_id string, company_id string, target_role string, target_work_mode string, status string")
    assert sorted(tuple(r) for r in programme_reach(staff, aims).collect()) == [
        ("A", "DevOps", "Remote", 2, 1, 3, 1), ("A", "QA", "Onsite", 1, 1, 3, 1), ("B", "QA", "Onsite", 1, 0, 0, 0)]


def test_forecast_beats_repeating_the_last_index_and_sees_no_later_month(spark, sf_mid):
    panel = jobs.company_month_panel(spark, sf_mid).persist()
    last = panel.agg(F.max("period_month")).first()[0]
    forecasts = forecast.pressure_forecast(panel)
    error = forecast.forecast_error(panel, forecasts).first()
    assert error.companies >= 100 and error.forecast_error <= 0.75 * error.repeat_error
    assert forecasts.where("pressure_forecast is null").isEmpty()
    assert forecasts.count() == 2 * panel.select("company_id").distinct().count()
    changed = panel.withColumn(forecast.MEASURE, F.when(F.col("period_month") < last, F.col(forecast.MEASURE)).otherwise(F.rand(1) * 1000))
    for_last = {r.company_id: r.pressure_forecast for r in forecasts.where(F.col("forecast_month") == last).collect()}
    again = forecast.pressure_forecast(changed).where(F.col("forecast_month") == last).collect()
    assert all(abs(for_last[r.company_id] - r.pressure_forecast) < 0.001 for r in again) and len(again) == len(for_last)


def test_forecast_without_history(spark):
    rows = [("A", "2026-12", 40.0), ("B", "2026-12", None)]
    panel = spark.createDataFrame(rows, f"company_id string, period_month string, {forecast.MEASURE} double")
    assert sorted(tuple(r) for r in forecast.pressure_forecast(panel).collect()) == [
        ("A", "2026-12", 50.0), ("A", "2027-01", 40.0), ("B", "2026-12", 50.0), ("B", "2027-01", 40.0)]
    assert forecast.pressure_forecast(panel.limit(0)).count() == 0


def test_forecast_is_stored_with_its_error(spark, sf_small, tmp_path):
    from wellcrest.plans import etl

    etl.publish_forecast(spark, jobs.company_month_panel(spark, sf_small), str(tmp_path))
    error = spark.read.json(f"{io.latest_run(spark, str(tmp_path))}/forecast_error").first()
    assert error.companies > 0 and error.forecast_error is not None
