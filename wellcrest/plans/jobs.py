"""Runnable jobs: each takes (spark, base folder of the study tables) and returns
a DataFrame. Parameters default to the values a standard report or lookup uses.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcrest.functions.frames import fresh_path
from wellcrest.operators import catalog as C
from wellcrest.operators import features as FE
from wellcrest.operators import lookups as L
from wellcrest.operators import metrics as M
from wellcrest.operators import programmes as P
from wellcrest.operators import quality as Q
from wellcrest.operators import report as R
from wellcrest.operators import risk_model
from wellcrest.operators import trends as TR
from wellcrest.operators.assign import assign_companies as _assign
from wellcrest.operators.context import (
    company_context as _company_context, company_pressure, intervention_plan as _plan, intervention_slots as _slots,
    intervention_summary as _iv_summary, operations_generate as _ops_generate,
    operations_summary as _ops_summary, pressure_score as _pressure,
)
from wellcrest.plans import etl
from wellcrest.plans.report_bundle import kpi_filter_cube as _cube
from wellcrest.plans.report_bundle import report_bundle as _bundle
from wellcrest.sources import io
from wellcrest.sources.tables import StudyTables

# Filters of the standard filtered view: large companies working remotely.
STANDARD_VIEW = {"company_size": ["MNC", "Large"], "work_mode": ["Remote"]}
STANDARD_STATUSES = ["Active"]


def _t(spark: SparkSession, base: str) -> StudyTables:
    return StudyTables(spark, base)


# Enriched tables already materialised in this application, by input stamps.
_MATERIALISED: dict[tuple, DataFrame] = {}
ENRICHED_INPUTS = ["survey_responses", "company_catalog", "wellbeing_interventions", "monthly_operations"]
# The survey columns that company metrics and the report read.
REPORT_ANSWERS = [
    "source_line", "job_role", "experience_years", "company_size", "work_mode", "work_hours_per_week", "overtime_hours",
    "manager_support", "work_life_balance", "sleep_hours", "stress_level", "burnout_score", "burnout_level",
]


def _input_stamps(spark: SparkSession, base: str, names: list[str]) -> tuple:
    """Identify the current content of the input tables by size and modification time."""
    stamps = []
    for n in names:
        fs, p = io._fs(spark, f"{base.rstrip('/')}/{n}.parquet")
        summary = fs.getContentSummary(p)
        stamps.append((n, int(fs.getFileStatus(p).getModificationTime()), int(summary.getLength()),
                       int(summary.getFileCount())))
    return (spark.sparkContext.applicationId, base.rstrip("/"), tuple(stamps))


def forget_materialised() -> None:
    """Drop the references to materialised tables (their files stay in the shared folder)."""
    _MATERIALISED.clear()


def _enriched(spark: SparkSession, base: str) -> DataFrame:
    """The enriched table of the inputs under ``base``, computed once per application.

    Report and lookup jobs all read the same table, as the reporting layer
    reads the stored ETL output; it is checkpointed in the shared folder, so
    lost executors do not force a recomputation of the assignment. New or
    changed input files give a new key and a fresh computation.
    """
    return _materialised(spark, base, whole=True)


def _for_report(spark: SparkSession, base: str) -> DataFrame:
    """The enriched table with ``REPORT_ANSWERS`` only, so that less than half of each row is shuffled and stored."""
    return _materialised(spark, base, whole=False)


def _materialised(spark: SparkSession, base: str, whole: bool) -> DataFrame:
    stamps = _input_stamps(spark, base, ENRICHED_INPUTS)
    key = (whole or (True, stamps) in _MATERIALISED, stamps)
    if key not in _MATERIALISED:
        t = _t(spark, base)
        survey = t.survey if whole else t.survey.select(*REPORT_ANSWERS)
        _MATERIALISED[key] = etl.durable(M.attach_context(survey, t.catalog, t.interventions, t.operations))
    return _MATERIALISED[key]


def _view(spark: SparkSession, base: str, **filters) -> DataFrame:
    t = _t(spark, base)
    return R.filter_view(_for_report(spark, base), t.interventions, **filters)


def _metrics(spark: SparkSession, base: str) -> DataFrame:
    return M.company_metrics(_for_report(spark, base))


def _ranked_metrics(spark: SparkSession, base: str) -> DataFrame:
    return M.with_risk_rank(_metrics(spark, base)).withColumn("pressure", company_pressure())


# ------------------------------------------------------------------ catalogue

def company_aliases(spark, base):
    """Number organizations within each size and give each a catalogue id and alias."""
    return C.company_aliases(_t(spark, base).organizations)


def company_attributes(spark, base):
    """Segment, remote policy and supported roles of each organization, by cycling fixed lists."""
    t = _t(spark, base)
    return C.company_attributes(C.company_aliases(t.organizations), t.survey)


def assign_locations(spark, base):
    """The office each organization is placed in by a size-weighted repeatable draw."""
    t = _t(spark, base)
    return C.assign_locations(C.company_aliases(t.organizations), t.locations)


def build_catalog(spark, base):
    """The local 12-column catalogue built from the organization register, validated."""
    t = _t(spark, base)
    cat = C.build_catalog(t.organizations, t.locations, t.survey)
    Q.validate_catalog(spark, cat, t.survey)
    return cat


def load_catalog(spark, base):
    """The run's validated catalogue with its provenance."""
    t = _t(spark, base)
    # the delivered catalogue is the study's company_catalog table; its name is the provenance
    return etl.load_catalog(spark, t.as_stored("company_catalog"), "company_catalog", t.organizations, t.locations, t.survey)


def explode_roles(spark, base):
    """One row per supported role of each catalogue company, elements kept as written."""
    return C.explode_roles(_t(spark, base).catalog)


def size_role_candidates(spark, base):
    """Catalogue companies offering each exact size and role pair."""
    return C.size_role_candidates(_t(spark, base).catalog)


# -------------------------------------------------------------------- lookups

def list_companies(spark, base):
    """Catalogue companies in Chile supporting DevOps, matched ignoring case."""
    return L.list_companies(_t(spark, base).catalog, company_size="", country="CHILE", role="devops")


def company_detail(spark, base):
    """The catalogue record of one company looked up by id ignoring case."""
    cat = _t(spark, base).catalog
    first = cat.agg(F.lower(F.min("company_id"))).collect()[0][0]
    return L.company_detail(cat, first or "", strict=False)


def location_summary(spark, base):
    """Catalogue companies per location with the sizes present there."""
    return L.location_summary(_t(spark, base).catalog, country="")


def catalog_health(spark, base):
    """Lookup-service health: catalogue size, countries and company-metrics rows."""
    t = _t(spark, base)
    return L.catalog_health(t.catalog, _metrics(spark, base))


def company_risk_context(spark, base):
    """MNC company metrics with context at a high-risk rate of at least 0.26."""
    return L.company_risk_context(company_metrics_context(spark, base), company_size="mnc", country="",
                                  min_high_risk_rate=0.26)


def json_records(spark, base):
    """Each catalogue row as one JSON object with nulls kept."""
    return L.json_records(_t(spark, base).catalog)


# -------------------------------------------------------------------- context

def intervention_summary(spark, base):
    """Per company: interventions, active count, planned cost, coverage, best impact."""
    return _iv_summary(_t(spark, base).interventions)


def operations_summary(spark, base):
    """Per company: mean of each monthly operations metric."""
    return _ops_summary(_t(spark, base).operations)


def company_context(spark, base):
    """Intervention and operations summaries combined per company."""
    t = _t(spark, base)
    return _company_context(t.interventions, t.operations)


def pressure_score(spark, base):
    """Operational pressure of each company from risk, overtime, support and sleep."""
    return _pressure(_metrics(spark, base))


def intervention_slots(spark, base):
    """Planned intervention slots per company with ids and types."""
    return _slots(_ranked_metrics(spark, base))


def intervention_plan(spark, base):
    """Modelled interventions per slot from keyed random draws."""
    return _plan(_slots(_ranked_metrics(spark, base), keep_inputs=True))


def operations_generate(spark, base):
    """Modelled monthly operations per company, July 2025 to June 2026."""
    return _ops_generate(_metrics(spark, base))


def operations_coverage(spark, base):
    """How complete each company's monthly operations feed is."""
    from wellcrest.operators.context import operations_coverage as _coverage

    return _coverage(_t(spark, base).operations)


def check_context_orphans(spark, base):
    """Context rows whose company is missing or unknown to the catalogue."""
    t = _t(spark, base)
    return Q.check_context_orphans(t.interventions, t.operations, t.catalog)


# ---------------------------------------------------------------- respondents

def respondent_ids(spark, base):
    """Survey rows numbered in export order with stable respondent ids."""
    return FE.respondent_ids(_t(spark, base).survey)


def risk_threshold(spark, base):
    """The exact 75th percentile of the burnout score: the high-risk cut-off."""
    return FE.risk_threshold(_t(spark, base).survey)


def risk_threshold_approx(spark, base):
    """A 75th-percentile estimate within a stated rank error, for very large surveys."""
    return FE.risk_threshold_approx(_t(spark, base).survey)


def high_risk_flag(spark, base):
    """Each respondent's high-risk flag against the global cut-off."""
    s = _t(spark, base).survey.select("source_line", "burnout_score")
    return FE.high_risk_flag(FE.respondent_ids(s), FE.risk_threshold(s)).select(
        "respondent_id", "burnout_score", "high_burnout_risk")


def burnout_risk_model(spark, base):
    """Predicted burnout risk of held-out respondents, from working conditions; the fitted model is stored."""
    survey = _t(spark, base).survey
    threshold, path = FE.risk_threshold(survey), fresh_path(spark, "risk-model")
    risk_model.fit(FE.high_risk_flag(survey.where(~risk_model.held_out()), threshold)).write().save(path)
    respondents = FE.high_risk_flag(FE.respondent_ids(survey), threshold)
    return risk_model.score(PipelineModel.load(path), respondents.where(risk_model.held_out()))


def experience_group(spark, base):
    """Each respondent's experience band."""
    r = FE.respondent_ids(_t(spark, base).survey.select("source_line", "experience_years"))
    return r.select("respondent_id", "experience_years", FE.experience_group("experience_years").alias("experience_group"))


def risk_segment(spark, base):
    """Each respondent's operational risk segment."""
    flags = high_risk_flag(spark, base)
    return flags.select("respondent_id", "high_burnout_risk", FE.risk_segment("high_burnout_risk").alias("burnout_segment"))


def value_distributions(spark, base):
    """Respondents per company size, work mode and burnout label."""
    return FE.value_distributions(_t(spark, base).survey)


def assign_companies(spark, base):
    """The catalogue company drawn for each respondent."""
    t = _t(spark, base)
    r = FE.respondent_ids(t.survey.select("source_line", "company_size", "job_role")).drop("source_line")
    return _assign(r, t.catalog)


def enrich_respondents(spark, base):
    """Respondents with their drawn company's catalogue record (44 columns)."""
    return _enriched(spark, base).select(*M.ENRICHED44)


def attach_context(spark, base):
    """The enriched table: respondents, company record, context and intervention gap."""
    return _enriched(spark, base)


def company_metrics(spark, base):
    """Per company: respondents, risk rate and wellbeing means, riskiest first."""
    return M.sorted_by_risk(_metrics(spark, base))


def company_metrics_context(spark, base):
    """Company metrics with company context, the 29-column lookup table."""
    t = _t(spark, base)
    m = _metrics(spark, base)
    return M.sorted_by_risk(M.company_metrics_context(m, _company_context(t.interventions, t.operations)))


def company_risk_rank(spark, base):
    """Companies ranked by high-risk rate, 0-based."""
    return M.company_risk_rank(_metrics(spark, base))


def adjusted_company_risk(spark, base):
    """Companies by burnout risk beyond what their mix of roles, modes and experience explains."""
    return M.adjusted_company_risk(_for_report(spark, base))


# ----------------------------------------------------------------- programmes

def company_month_panel(spark, base):
    """Running programmes, their cost and operations measures per company and month."""
    t = _t(spark, base)
    return P.company_month_panel(t.catalog, t.interventions, t.operations)


def sustained_pressure(spark, base):
    """Companies' episodes of lasting deadline pressure, and the months a programme covered."""
    return P.sustained_pressure(etl.durable(company_month_panel(spark, base), "panel"))


def programme_effect(spark, base):
    """What changed after programmes of each type began, against companies without one."""
    panel = etl.durable(company_month_panel(spark, base), "panel")
    return P.programme_effect(panel, _t(spark, base).interventions)


def programme_reach(spark, base):
    """Staff groups with their high-risk respondents and the programmes of their company aimed at them."""
    return P.programme_reach(_enriched(spark, base), _t(spark, base).interventions)


def pressure_forecast(spark, base):
    """Deadline pressure of every company in the last month and the next; stored with its measured error."""
    return etl.publish_forecast(spark, etl.durable(company_month_panel(spark, base), "panel"), fresh_path(spark, "forecast"))


# --------------------------------------------------------------------- trends

def rising_burnout(spark, base):
    """Companies and staff groups by how clearly their burnout risk rose over three months."""
    return TR.rising_burnout(_enriched(spark, base))


def burnout_trend(spark, base):
    """Burnout per month of submission as known after each survey export."""
    survey = _t(spark, base).survey
    return TR.burnout_trend(survey, FE.risk_threshold(survey))


# --------------------------------------------------------------------- checks

def intervention_status_quality(spark, base):
    """Per company: intervention statuses that are variants, unknown or missing."""
    return Q.intervention_status_quality(_t(spark, base).interventions)


def survey_submission_quality(spark, base):
    """Per export file: double-loaded rows and superseded resubmissions."""
    return Q.survey_submission_quality(_t(spark, base).survey)


def check_required_columns(spark, base):
    """Required column names missing from the survey or the catalogue."""
    t = _t(spark, base)
    return Q.check_required_columns(
        spark, t.as_stored("survey_responses").columns, t.as_stored("company_catalog").columns)


def check_critical_nulls(spark, base):
    """Null counts in the survey columns that must always be present."""
    return Q.check_critical_nulls(_t(spark, base).survey)


def check_domains(spark, base):
    """Values outside the size and work-mode vocabularies."""
    t = _t(spark, base)
    return Q.check_domains(t.survey, t.catalog)


def check_unique_company_id(spark, base):
    """Surplus catalogue rows whose company id repeats or is missing."""
    return Q.check_unique_company_id(_t(spark, base).catalog)


def check_role_coverage(spark, base):
    """Size and role pairs the survey needs but no company offers."""
    t = _t(spark, base)
    return Q.check_role_coverage(t.survey, t.catalog)


def check_orphans(spark, base):
    """Respondents left without a company."""
    return Q.check_orphans(enrich_respondents(spark, base))


def check_size_consistency(spark, base):
    """Respondents whose company size disagrees with their company's."""
    return Q.check_size_consistency(enrich_respondents(spark, base))


def check_coordinates(spark, base):
    """Respondents whose company has no coordinates."""
    return Q.check_coordinates(enrich_respondents(spark, base))


def quality_report(spark, base):
    """The single-row quality report of an ETL run."""
    t = _t(spark, base)
    enriched = _enriched(spark, base)
    return Q.quality_report(
        t.survey, enriched, t.catalog, t.interventions, t.operations, FE.risk_threshold(t.survey),
        source_file="survey_responses",
        company_source="company_catalog",
        sqlite_database="wellbeing_interventions,company_monthly_operations",
    )


# --------------------------------------------------------------------- report

def filter_view(spark, base):
    """The view for large companies working remotely."""
    return R.filter_view(_enriched(spark, base), _t(spark, base).interventions, **STANDARD_VIEW)


def filter_by_intervention_status(spark, base):
    """Respondents whose company has an active intervention."""
    t = _t(spark, base)
    return R.filter_by_intervention_status(_enriched(spark, base), t.interventions, STANDARD_STATUSES)


def scope_operations_to_view(spark, base):
    """Operations rows of the companies in the view."""
    return R.scope_operations_to_view(_t(spark, base).operations, _view(spark, base))


def scope_interventions_to_view(spark, base):
    """Interventions of the companies in the view."""
    return R.scope_interventions_to_view(_t(spark, base).interventions, _view(spark, base))


def monthly_trend(spark, base):
    """Monthly means of the view companies' operations metrics."""
    return R.monthly_trend(scope_operations_to_view(spark, base))


def monthly_trend_long(spark, base):
    """The monthly trend as one row per month and metric."""
    return R.monthly_trend_long(monthly_trend(spark, base))


def company_rollup(spark, base):
    """The view aggregated per company."""
    return R.company_rollup(_view(spark, base))


def burnout_mix(spark, base):
    """Each company's mix of burnout labels and the dominant one."""
    return R.burnout_mix(_view(spark, base))


def company_profile(spark, base):
    """Company rollup with risk delta, category and burnout mix."""
    return R.company_profile(_view(spark, base))


def map_points(spark, base):
    """Company respondents by burnout label for the map."""
    return R.map_points(_view(spark, base))


def response_gap(spark, base):
    """Company risk against deadline pressure and action status."""
    return R.response_gap(_view(spark, base))


def investment_coverage(spark, base):
    """Planned spend against risk and coverage band per company."""
    return R.investment_coverage(_view(spark, base))


def role_risk(spark, base):
    """High-risk rate per job role against the view rate."""
    return R.role_risk(_view(spark, base))


def risk_drivers(spark, base):
    """How high-risk respondents differ from the rest on six drivers."""
    return R.risk_drivers(_view(spark, base))


def action_mix(spark, base):
    """The view's interventions by type and status label."""
    return R.action_mix(scope_interventions_to_view(spark, base))


def experience_risk(spark, base):
    """Risk and burnout per experience band against the view rate."""
    return R.experience_risk(_view(spark, base))


def role_mode_pressure(spark, base):
    """Risk and hours per job role and work mode."""
    return R.role_mode_pressure(_view(spark, base))


def role_mode_matrix(spark, base):
    """Role-by-work-mode matrix of risk deltas."""
    return R.role_mode_matrix(_view(spark, base))


def recovery_profile(spark, base):
    """Recovery measures and risk per company alias."""
    return R.recovery_profile(_view(spark, base))


def kpis(spark, base):
    """The report's four headline figures."""
    return R.kpis(_view(spark, base))


def top_risk_companies(spark, base):
    """The twelve companies with the highest share of high-risk staff."""
    return R.top_risk_companies(R.company_profile(_view(spark, base)))


def executive_table(spark, base):
    """The 50-row executive table of the riskiest companies, rounded."""
    return R.executive_table(R.company_profile(_view(spark, base)))


def stress_sample(spark, base):
    """A repeatable sample of at most 6,000 respondents for the stress scatter."""
    return R.stress_sample(_view(spark, base))


def filter_options(spark, base):
    """The choices offered by each report filter."""
    return R.filter_options(_for_report(spark, base), _t(spark, base).interventions)


def report_bundle(spark, base):
    """Row counts of the fourteen datasets of the report as it opens, without filters."""
    t = _t(spark, base)
    return _bundle(_for_report(spark, base), t.interventions, t.operations)


def kpi_filter_cube(spark, base):
    """The headline figures for every single-value choice of size, mode and role."""
    return _cube(_for_report(spark, base))


# ----------------------------------------------------------------- full runs

def survey_etl(spark, base):
    """A full ETL run with a locally built catalogue and modelled context; the enriched table."""
    t = _t(spark, base)
    res = etl.run_local(spark, t.as_stored("survey_responses"), t.organizations, t.locations, fresh_path(spark, "survey-etl"),
                        source_file=f"{base.rstrip('/')}/survey_responses.parquet")
    return res.enriched


def survey_etl_external(spark, base):
    """A full ETL run with the delivered catalogue and real context; the enriched table."""
    t = _t(spark, base)
    res = etl.run_external(spark, t.as_stored("survey_responses"), t.as_stored("company_catalog"), t.interventions, t.operations,
                           fresh_path(spark, "survey-etl-external"),
                           source_file=f"{base.rstrip('/')}/survey_responses.parquet",
                           company_source=f"{base.rstrip('/')}/company_catalog.parquet")
    return res.enriched


def survey_cleaning(spark, base):
    """One cleaned row per submission, with the reason why faulty ones are set aside."""
    return etl.clean_exports(spark, _t(spark, base).survey, fresh_path(spark, "survey-cleaning"))


def anonymous_release(spark, base):
    """Survey answers in which at least ten persons share every combination of traits."""
    accepted = survey_cleaning(spark, base).where("reject_reason is null")
    return etl.publish_release(spark, accepted, fresh_path(spark, "anonymous-release"))


def write_csv_outputs(spark, base):
    """Rows of the six CSV outputs of an ETL run, read back."""
    t = _t(spark, base)
    res = etl.run_external(spark, t.as_stored("survey_responses"), t.as_stored("company_catalog"), t.interventions, t.operations,
                           fresh_path(spark, "csv-outputs"))
    return etl.read_back_counts(spark, res.run_dir)


def context_tables_write(spark, base):
    """Rows of the two stored context tables after replacing them."""
    t = _t(spark, base)
    return etl.write_context_tables(spark, t.interventions, t.operations, fresh_path(spark, "context-tables"))


def write_report_json(spark, base):
    """The quality report written as one JSON object and read back, once the enriched table passes its gate."""
    Q.validate_enriched(_enriched(spark, base))
    report = quality_report(spark, base)
    return etl.write_and_read_report(spark, report, fresh_path(spark, "quality-report"))
