"""Physical plans: built-in expressions only, pruned scans, filters at the scan."""

import pytest

from wellcrest.functions import frames
from wellcrest.operators import report as R
from wellcrest.operators.assign import assign_companies
from wellcrest.operators.cleaning import anonymous_release, clean_survey
from wellcrest.operators.features import respondent_ids
from wellcrest.plans import jobs
from wellcrest.sources.tables import StudyTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["attach_context", "top_risk_companies", "kpi_filter_cube", "executive_table",
                                  "map_points", "assign_companies", "respondent_ids", "intervention_plan",
                                  "operations_generate", "filter_options"])
def test_no_python_in_plans(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_view_reads_only_needed_columns_with_pushed_filters(spark, sf_small):
    view = jobs._view(spark, sf_small, company_size=["MNC", "Large"], work_mode=["Remote"])
    plan = _plan(R.role_risk(view))
    assert "PushedFilters: [" in plan and "In(company_size" in plan
    scans = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan parquet" in line]
    assert scans and all("response_id" not in line and "gender" not in line for line in scans)


def test_fact_table_joins_without_shuffle_when_candidates_are_small(spark, sf_small):
    from wellcrest.operators import metrics as M
    from wellcrest.sources.tables import StudyTables

    t = StudyTables(spark, sf_small)
    plan = _plan(M.attach_context(t.survey, t.catalog, t.interventions, t.operations))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan.split("BroadcastExchange")[0]


def test_report_shuffles_and_stores_only_what_it_reads(spark, sf_small):
    jobs.forget_materialised()
    view = jobs._view(spark, sf_small)
    assert not {"response_id", "source_file", "submitted_at", "anxiety_score"} & set(view.columns)
    assert jobs.filter_view(spark, sf_small).columns == jobs.attach_context(spark, sf_small).columns


@pytest.fixture
def joins_by_shuffle(spark):
    """Tables count as too large to be copied to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_larger_surveys_are_numbered_and_assigned_by_more_tasks(spark, sf_small, monkeypatch, joins_by_shuffle):
    t = StudyTables(spark, sf_small)
    survey = t.survey.select("source_line", "company_size", "job_role")
    rows, few = survey.count(), assign_companies(respondent_ids(survey), t.catalog)
    monkeypatch.setattr(frames, "TASK_ROWS", 100)
    tasks = -(-rows // 100)
    ids = respondent_ids(survey)
    many = assign_companies(ids, t.catalog, rows=rows)
    assert tasks > 8 and f", {tasks})" in _plan(ids)
    joined = [line for line in _plan(many).splitlines() if "hashpartitioning(company_size" in line and "_i#" in line]
    assert len(joined) == 2 and all(f", {tasks})" in line for line in joined)
    assert sorted(many.collect()) == sorted(few.collect())


def test_larger_surveys_are_cleaned_by_more_tasks(spark, sf_small, monkeypatch):
    survey = StudyTables(spark, sf_small).survey
    few = clean_survey(survey)
    monkeypatch.setattr(frames, "TASK_ROWS", 100)
    many = clean_survey(survey)
    assert _plan(many).count("Exchange hashpartitioning") == 1 and f", {-(-survey.count() // 100)})" in _plan(many)
    assert many.exceptAll(few).isEmpty() and few.exceptAll(many).isEmpty()


def test_respondents_are_filtered_by_status_where_they_are_read(spark, sf_small, joins_by_shuffle):
    assert "Exchange hashpartitioning" not in _plan(jobs.filter_by_intervention_status(spark, sf_small))


def test_release_joins_persons_with_trait_combinations_without_shuffle(spark, sf_small):
    released, _ = anonymous_release(StudyTables(spark, sf_small).survey)
    assert "SortMergeJoin" not in _plan(released)
