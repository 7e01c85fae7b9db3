"""The survey ETL: validate, derive, assign, enrich, add context, gate, write.

Two entry points share one body:

* :func:`run_external` takes a delivered catalogue and real intervention and
  operations tables;
* :func:`run_local` builds the catalogue from the organization register and
  models the context tables from company metrics.

Nothing is written unless every check and the gate pass. Outputs go into a
fresh run folder that is published by a commit marker only at the end.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellcrest.functions import vocab
from wellcrest.functions.frames import dealt, materialised_meanwhile, order_profile, run_concurrently, shuffles_dropped
from wellcrest.operators import quality
from wellcrest.operators.cleaning import anonymous_release, clean_survey, cleaning_report
from wellcrest.operators.context import (
    CONTEXT_MEASURES, company_context, company_pressure, intervention_plan, intervention_slots, operations_generate,
)
from wellcrest.operators.catalog import build_catalog
from wellcrest.operators.forecast import forecast_error, pressure_forecast
from wellcrest.operators.features import derive_respondents, risk_threshold, survey_profile
from wellcrest.operators.metrics import (
    _with_company, company_metrics, company_metrics_context, intervention_gap, with_risk_rank,
)
from wellcrest.plans import finished_runs
from wellcrest.sources import io, versions
from wellcrest.sources.tables import CATALOG_SCHEMA, SURVEY_SCHEMA


@dataclass
class EtlResult:
    """What a run produced: its committed folder, the enriched table, the report and the outputs."""

    run_dir: str
    enriched: DataFrame
    report: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


def durable(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder and cut its lineage.

    Reused intermediates survive the loss of an executor this way, are
    computed only once, and are read back column by column.
    """
    from wellcrest.functions.frames import materialise

    return materialise(df, label)


def respondents_table(enriched: DataFrame) -> DataFrame:
    """The respondents output: enriched rows without catalogue and context columns."""
    drop = set(vocab.CATALOG_COLUMNS[1:]) | {"company_size_company"} | set(CONTEXT_MEASURES) | {"intervention_gap"}
    keep = [c for c in enriched.columns if c not in drop or c == "company_size"]
    return enriched.select(*keep)


def _run(
    spark: SparkSession,
    survey: DataFrame,
    catalog: DataFrame,
    company_source: str,
    out_dir: str,
    source_file: str,
    source_columns: int,
    interventions: DataFrame | None,
    operations: DataFrame | None,
    copies: ExitStack | None = None,
) -> EtlResult:
    """The body of every run. ``copies`` keeps the stored copy of a survey that comes from files; it is closed once it has served."""
    quality.gate([("check_required_columns", quality.check_required_columns(spark, survey.columns))])
    order = Observation()
    profile = durable(survey_profile(survey.observe(order, *order_profile(spark, "source_line"))), "profile")
    quality.validate_inputs(spark, profile, catalog)

    threshold = risk_threshold(profile)
    respondents = derive_respondents(survey, threshold, order.get)
    if copies is not None:
        # The numbered rows take the place of the survey's copy, so that the large shuffles for
        # numbering and for joining companies are never on disk together.
        with copies.pop_all():
            respondents = copies.enter_context(materialised_meanwhile(respondents, "numbered"))
    if interventions is None or operations is None:
        # Modelled context: metrics from the assignment, then slots and months.
        base = durable(_with_company(respondents, catalog, None, order.get["rows"]))
        metrics = company_metrics(base)
        ranked = with_risk_rank(metrics).withColumn("pressure", company_pressure())
        interventions = durable(intervention_plan(intervention_slots(ranked, keep_inputs=True)))
        operations = durable(operations_generate(metrics))
        ctx = company_context(interventions, operations)
        enriched = base.join(dealt(ctx, order.get["rows"], "company_id"), "company_id", "left")
        enriched = enriched.select(*base.columns, *CONTEXT_MEASURES)
    else:
        ctx = company_context(interventions, operations)
        enriched = _with_company(respondents, catalog, ctx, order.get["rows"])
    enriched = enriched.withColumn("intervention_gap", intervention_gap())
    extras = [c for c in survey.columns if c not in SURVEY_SCHEMA.names]
    faults = Observation()
    enriched = enriched.select(*[c for c in enriched.columns if c not in extras], *extras)
    enriched = durable(enriched.observe(faults, *quality.enriched_faults()))
    if any(faults.get.values()):
        quality.validate_enriched(enriched)  # names the check and the rows
    if copies is not None:
        copies.close()

    metrics = company_metrics(enriched)
    metrics_ctx = company_metrics_context(metrics, ctx)
    run = versions.Run(spark, out_dir)
    run_dir = run.folder
    report = quality.quality_report(
        profile, enriched, catalog, interventions, operations, threshold,
        source_file=source_file, company_source=company_source, sqlite_database=f"{run_dir}/tables",
        columns_source=source_columns,
    )

    outputs = {
        "respondents": respondents_table(enriched),
        "companies": catalog.select(*vocab.CATALOG_COLUMNS),
        "enriched": enriched,
        "company_metrics": metrics_ctx.orderBy(F.desc("high_burnout_risk_rate"), "company_id"),
        "interventions": interventions,
        "operations": operations,
    }
    writes = [lambda name=name, df=df: io.write_csv(df, f"{run_dir}/{name}") for name, df in outputs.items()]
    writes.append(lambda: io.write_json_object(report, f"{run_dir}/quality_report"))
    # Independent writes run side by side, those that shuffle respondents first, so that their shuffle
    # files are gone before the large CSV files come. Readers see none before the run is committed.
    with shuffles_dropped(spark):
        run_concurrently(finished_runs.writes(run, outputs["companies"], metrics_ctx, enriched, interventions, operations))
        run_concurrently(writes)
    run.commit(company_source=company_source, source_file=source_file)
    return EtlResult(run_dir=run_dir, enriched=enriched, report=report, tables=outputs)


def run_external(
    spark: SparkSession,
    survey: DataFrame,
    catalog: DataFrame,
    interventions: DataFrame,
    operations: DataFrame,
    out_dir: str,
    source_file: str = "survey_responses",
    company_source: str = "external",
) -> EtlResult:
    """Full ETL with a delivered catalogue and real context tables."""
    return _run(spark, survey, catalog, company_source, out_dir, source_file, len(survey.columns),
                interventions, operations)


def run_from_exports(
    spark: SparkSession,
    path: str,
    catalog: DataFrame,
    interventions: DataFrame,
    operations: DataFrame,
    out_dir: str,
    company_source: str = "external",
) -> EtlResult:
    """Full ETL straight from the CSV survey exports under ``path``, read as by :func:`read_exports`."""
    with ExitStack() as copies:
        survey, columns = read_exports(spark, path, copies)
        return _run(spark, survey, catalog, company_source, out_dir, path, columns, interventions, operations, copies)


def run_default(spark: SparkSession, path: str, organizations: DataFrame, locations: DataFrame, out_dir: str) -> EtlResult:
    """Full ETL from the CSV survey exports under ``path`` when nobody delivers a catalogue or context tables.

    The catalogue is built from the register and checked like a delivered one; the context is modelled.
    """
    with ExitStack() as copies:
        survey, columns = read_exports(spark, path, copies)
        catalog = durable(build_catalog(organizations, locations, survey))
        return _run(spark, survey, catalog, "generated_local", out_dir, path, columns, None, None, copies)


def read_exports(spark: SparkSession, path: str, copies: ExitStack) -> tuple[DataFrame, int]:
    """The survey in the CSV exports under ``path``, stored once until ``copies`` is closed, and its number of source columns.

    A required column must be in the header of every file. Further columns pass
    through as text, after all others and null for files without them; one named
    like a column that the run adds gets '_exported' behind its name.
    """
    files = io.csv_headers(spark, path)
    headers = list(files)
    everywhere = [c for c in (headers[0] if headers else ()) if all(c in h for h in headers)]
    quality.gate([("check_required_columns", quality.check_required_columns(spark, everywhere))])
    added = {"respondent_id", "high_burnout_risk", "experience_group", "company_id", "company_size_company",
             "intervention_gap", *vocab.CATALOG_COLUMNS, *CONTEXT_MEASURES}
    extras = sorted({c for h in headers for c in h} - set(SURVEY_SCHEMA.names))
    survey, columns = io.scan_survey_csv(
        spark, path, {c: f"{c}_exported" if c.lower() in added else c for c in extras}, files)
    return copies.enter_context(materialised_meanwhile(survey, "exports")), columns


def clean_exports(spark: SparkSession, survey: DataFrame, out_dir: str) -> DataFrame:
    """Clean ``survey``; store accepted and rejected rows and a report as one run. Returns all cleaned rows."""
    cleaned = durable(clean_survey(survey), "cleaned")
    run_id, run_dir = io.new_run(out_dir)
    run_concurrently([
        lambda: cleaned.where("reject_reason is null").drop("reject_reason").write.parquet(f"{run_dir}/accepted"),
        lambda: cleaned.where("reject_reason is not null").write.parquet(f"{run_dir}/rejected"),
        lambda: io.write_json_object(cleaning_report(survey, cleaned), f"{run_dir}/cleaning_report"),
    ])
    io.commit_run(spark, out_dir, run_id, {"tables": ["accepted", "rejected"]})
    return cleaned


def publish_release(spark: SparkSession, accepted: DataFrame, out_dir: str) -> DataFrame:
    """Store the anonymous release of cleaned, accepted rows with its report as one run; returns the release."""
    released, report = anonymous_release(accepted)
    run_id, run_dir = io.new_run(out_dir)
    released.write.parquet(f"{run_dir}/released")
    io.write_json_object(report, f"{run_dir}/release_report")
    io.commit_run(spark, out_dir, run_id, {"tables": ["released"]})
    return spark.read.schema(released.schema).parquet(f"{run_dir}/released")


def publish_forecast(spark: SparkSession, panel: DataFrame, out_dir: str) -> DataFrame:
    """Store the forecasts of deadline pressure with their measured error as one run; returns the forecasts."""
    run_id, run_dir = io.new_run(out_dir)
    forecasts = pressure_forecast(panel)
    forecasts.write.parquet(f"{run_dir}/forecasts")
    stored = spark.read.schema(forecasts.schema).parquet(f"{run_dir}/forecasts")
    io.write_json_object(forecast_error(panel, stored), f"{run_dir}/forecast_error")
    io.commit_run(spark, out_dir, run_id, {"tables": ["forecasts"]})
    return stored


def run_local(
    spark: SparkSession,
    survey: DataFrame,
    organizations: DataFrame,
    locations: DataFrame,
    out_dir: str,
    source_file: str = "survey_responses",
) -> EtlResult:
    """Full ETL with a catalogue built from the register and modelled context."""
    catalog = durable(build_catalog(organizations, locations, survey))
    return _run(spark, survey, catalog, "generated_local", out_dir, source_file, len(survey.columns), None, None)


def load_catalog(
    spark: SparkSession,
    external: DataFrame | None,
    location: str | None,
    organizations: DataFrame,
    locations: DataFrame,
    survey: DataFrame,
) -> DataFrame:
    """The run's catalogue with provenance, validated before use.

    With an external catalogue its rows are used and company_source is its
    location text; otherwise the catalogue is built from the register and
    company_source is 'generated_local'.
    """
    if external is not None and location:
        cat, source = external.select(*[c for c in vocab.CATALOG_COLUMNS if c in external.columns]), location
    else:
        cat, source = build_catalog(organizations, locations, survey), "generated_local"
    quality.validate_catalog(spark, cat, survey)
    return cat.withColumn("company_source", F.lit(source))


OUTPUT_TABLES = ["respondents", "companies", "enriched", "company_metrics", "interventions", "operations"]


def output_schemas(enriched_schema, spark: SparkSession) -> dict:
    """Schemas for reading the six CSV outputs back."""
    from wellcrest.sources.tables import INTERVENTIONS_SCHEMA, OPERATIONS_SCHEMA

    def sub(names):
        return T.StructType([f for f in enriched_schema.fields if f.name in set(names)])

    resp_cols = [c for c in enriched_schema.fieldNames() if c not in (
        set(vocab.CATALOG_COLUMNS[1:]) | {"company_size_company"} | set(CONTEXT_MEASURES) | {"intervention_gap"}
    ) or c == "company_size"]
    metric_fields = [T.StructField(c, T.StringType()) for c in ("company_id", "company_alias", "company_size",
                                                                  "country", "city", "region")]
    metric_fields += [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
    metric_fields += [T.StructField(c, T.StringType()) for c in ("remote_policy", "primary_segment")]
    metric_fields += [T.StructField("respondents", T.LongType())]
    metric_fields += [T.StructField(c, T.DoubleType()) for c in (
        "burnout_score_avg", "high_burnout_risk_rate", "work_hours_avg", "overtime_avg", "manager_support_avg",
        "work_life_balance_avg", "sleep_hours_avg")]
    metric_fields += [f for f in enriched_schema.fields if f.name in CONTEXT_MEASURES]
    return {
        "respondents": sub(resp_cols),
        "companies": CATALOG_SCHEMA,
        "enriched": enriched_schema,
        "company_metrics": T.StructType(metric_fields),
        "interventions": INTERVENTIONS_SCHEMA,
        "operations": OPERATIONS_SCHEMA,
    }


def read_back_counts(spark: SparkSession, run_dir: str) -> DataFrame:
    """(table_name, rows) of the six CSV outputs of a committed run, read back."""
    counts = run_concurrently([
        lambda name=name: spark.read.option("header", True).option("multiLine", True).csv(f"{run_dir}/{name}").count()
        for name in OUTPUT_TABLES
    ])
    rows = [(name, int(n)) for name, n in zip(OUTPUT_TABLES, counts)]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def write_context_tables(spark: SparkSession, interventions: DataFrame, operations: DataFrame, out_dir: str) -> DataFrame:
    """Replace the two context tables published in ``out_dir``; (table_name, rows) of what was stored.

    Both are bucketed by company_id, and operations are sorted by company and month, so
    lookups by company (and month) read one bucket. One record publishes both.
    """
    run = versions.Run(spark, out_dir)
    names = (finished_runs.INTERVENTIONS, finished_runs.OPERATIONS)
    run.store_bucketed(names[0], interventions, ["company_id"], finished_runs.BUCKETS)
    run.store_bucketed(names[1], operations, ["company_id", "period_month"], finished_runs.BUCKETS)
    stored = run.commit()
    rows = [(name, int(stored.table(name).count())) for name in names]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def write_and_read_report(spark: SparkSession, report: DataFrame, out_dir: str) -> DataFrame:
    """Write the one-row quality report as one JSON object and read it back typed."""
    run_id, run_dir = io.new_run(out_dir)
    path = f"{run_dir}/quality_report"
    io.write_json_object(report, path)
    io.commit_run(spark, out_dir, run_id, {"report": path})
    return spark.read.schema(report.schema).json(path)


def reload_processed(spark: SparkSession, run_dir: str, enriched_schema) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reload a written run for reporting: (enriched + burnout_segment, interventions, operations).

    experience_group is recomputed from experience_years; absent context
    outputs load as typed empty tables. A missing enriched output is an error.
    """
    from wellcrest.operators.features import experience_group, risk_segment
    from wellcrest.sources.tables import empty_table, INTERVENTIONS_SCHEMA, OPERATIONS_SCHEMA

    path = f"{run_dir}/enriched"
    if not io.path_exists(spark, path):
        raise FileNotFoundError(path)
    enriched = io.read_csv_table(spark, path, enriched_schema)
    enriched = enriched.withColumn("experience_group", experience_group("experience_years")).withColumn(
        "burnout_segment", risk_segment("high_burnout_risk")
    )
    iv_path, ops_path = f"{run_dir}/interventions", f"{run_dir}/operations"
    iv = io.read_csv_table(spark, iv_path, INTERVENTIONS_SCHEMA) if io.path_exists(spark, iv_path) else \
        empty_table(spark, "wellbeing_interventions")
    ops = io.read_csv_table(spark, ops_path, OPERATIONS_SCHEMA) if io.path_exists(spark, ops_path) else \
        empty_table(spark, "monthly_operations")
    return enriched, iv, ops
