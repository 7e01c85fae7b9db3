"""Data-quality checks, the run's quality report and the gate that enforces them.

Every check returns a DataFrame of violations (or one row of counts), so it
can be inspected, tested and stored; :func:`gate` turns a failed check into
an error that stops a run before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellcrest.functions import vocab
from wellcrest.functions.exprs import count_rows
from wellcrest.functions.frames import run_concurrently
from wellcrest.operators.catalog import explode_roles
from wellcrest.operators.features import value_distributions


class QualityGateError(ValueError):
    """A check failed; the run stops and writes nothing."""


def check_required_columns(
    spark: SparkSession,
    survey_columns: Sequence[str],
    catalog_columns: Sequence[str] | None = None,
) -> DataFrame:
    """(table_name, missing_column) for each required name a table lacks (exact names)."""
    rows = [("survey_responses", c) for c in vocab.SURVEY_REQUIRED_COLUMNS if c not in set(survey_columns)]
    if catalog_columns is not None:
        rows += [("company_catalog", c) for c in vocab.CATALOG_COLUMNS if c not in set(catalog_columns)]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("missing_column", T.StringType())])
    return spark.createDataFrame(rows, schema)


def check_critical_nulls(survey: DataFrame, columns: Sequence[str] = vocab.SURVEY_CRITICAL_COLUMNS) -> DataFrame:
    """(column_name, nulls) for each critical column with at least one null."""
    counts = survey.agg(*[count_rows(survey, F.col(c).isNull()).alias(c) for c in columns])
    long = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns])).alias("_c")
    ).select("_c.column_name", "_c.nulls")
    return long.where(F.col("nulls") > 0)


def _outside(df: DataFrame, table: str, column: str, allowed: Sequence[str]) -> DataFrame:
    bad = df.where(~F.coalesce(F.col(column).isin(*allowed), F.lit(False)))
    return bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                      F.col(column).cast("string").alias("value")).distinct()


def check_domains(survey: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Distinct values (null included) outside the size and work-mode vocabularies."""
    out = _outside(survey, "survey_responses", "company_size", vocab.SIZES).unionByName(
        _outside(survey, "survey_responses", "work_mode", vocab.WORK_MODES)
    )
    if catalog is not None:
        out = out.unionByName(_outside(catalog, "company_catalog", "company_size", vocab.SIZES))
    return out


def check_unique_company_id(catalog: DataFrame) -> DataFrame:
    """One row: catalog_rows, duplicate_company_ids (null counts as one value), null_company_ids."""
    agg = catalog.agg(
        F.count(F.lit(1)).cast("bigint").alias("catalog_rows"),
        F.count_distinct("company_id").cast("bigint").alias("_distinct"),
        F.count_if(F.col("company_id").isNull()).cast("bigint").alias("null_company_ids"),
    )
    distinct_all = F.col("_distinct") + F.when(F.col("null_company_ids") > 0, 1).otherwise(0)
    return agg.select(
        "catalog_rows",
        (F.col("catalog_rows") - distinct_all).cast("bigint").alias("duplicate_company_ids"),
        "null_company_ids",
    )


def check_role_coverage(survey: DataFrame, catalog: DataFrame) -> DataFrame:
    """(company_size, job_role) pairs the survey needs and no catalogue company offers.

    Needed pairs are the four sizes crossed with every distinct survey role,
    whether or not a respondent has that pair.
    """
    roles = survey.where(F.col("job_role").isNotNull()).select("job_role").distinct()
    needed = roles.select(F.explode(F.array(*[F.lit(s) for s in vocab.SIZES])).alias("company_size"), "job_role")
    offered = explode_roles(catalog).select("company_size", F.col("role").alias("job_role")).where(
        F.col("job_role").isNotNull()
    ).distinct()
    return needed.join(offered, ["company_size", "job_role"], "left_anti")


def check_orphans(enriched: DataFrame) -> DataFrame:
    """Respondents without a company, or whose company has no catalogue record."""
    return enriched.where(F.col("company_id").isNull() | F.col("company_alias").isNull()).select(
        "respondent_id", "company_size", "job_role", "company_id"
    )


def check_size_consistency(enriched: DataFrame) -> DataFrame:
    """One row: rows whose company_size differs from company_size_company (null differs)."""
    same = F.coalesce(F.col("company_size") == F.col("company_size_company"), F.lit(False))
    return enriched.agg(F.count_if(~same).cast("bigint").alias("company_size_mismatches"))


def check_coordinates(enriched: DataFrame) -> DataFrame:
    """One row: rows whose company has no latitude or no longitude."""
    return enriched.agg(
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).cast("bigint").alias("missing_coordinates")
    )


def check_context_orphans(interventions: DataFrame, operations: DataFrame, catalog: DataFrame) -> DataFrame:
    """(table_name, company_id, rows) for context rows whose company is null or unknown."""
    ids = interventions.select(F.lit("wellbeing_interventions").alias("table_name"), "company_id").unionByName(
        operations.select(F.lit("monthly_operations").alias("table_name"), "company_id")
    )
    known = catalog.select("company_id").where(F.col("company_id").isNotNull()).distinct()
    orphans = ids.join(known, "company_id", "left_anti")
    return orphans.groupBy("table_name", "company_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def first_failure(checks: Sequence[tuple[str, DataFrame]]) -> tuple[str, list] | None:
    """Run violation checks side by side; return the first non-empty one, in order, with a few rows."""
    found = run_concurrently([lambda df=df: df.limit(10).collect() for _, df in checks])
    for (name, _), rows in zip(checks, found):
        if rows:
            return name, rows
    return None


def gate(checks: Sequence[tuple[str, DataFrame]]) -> None:
    """Raise :class:`QualityGateError` at the first check with violations."""
    failed = first_failure(checks)
    if failed:
        name, rows = failed
        raise QualityGateError(f"{name} failed: {[r.asDict() for r in rows]}")


def survey_checks(survey: DataFrame) -> list[tuple[str, DataFrame]]:
    """The survey's value checks, in order (after its required columns)."""
    return [("check_critical_nulls", check_critical_nulls(survey)), ("check_domains", check_domains(survey))]


def catalog_checks(catalog: DataFrame, survey: DataFrame) -> list[tuple[str, DataFrame]]:
    """The catalogue's value checks, in order (after its required columns)."""
    uniq = check_unique_company_id(catalog).where(
        (F.col("duplicate_company_ids") > 0) | (F.col("null_company_ids") > 0)
    )
    return [
        ("check_unique_company_id", uniq),
        ("check_domains", _outside(catalog, "company_catalog", "company_size", vocab.SIZES)),
        ("check_role_coverage", check_role_coverage(survey, catalog)),
    ]


def validate_inputs(spark: SparkSession, survey: DataFrame, catalog: DataFrame) -> None:
    """The survey's values (of a profile of it, too), then the catalogue; the first failing check stops the run."""
    gate(survey_checks(survey))
    validate_catalog(spark, catalog, survey)


def validate_catalog(spark: SparkSession, catalog: DataFrame, survey: DataFrame) -> None:
    """Required columns, unique ids, sizes, role coverage; stop at the first failure."""
    gate([("check_required_columns", check_required_columns(spark, vocab.SURVEY_REQUIRED_COLUMNS, catalog.columns).where(
        F.col("table_name") == "company_catalog"))])
    gate(catalog_checks(catalog, survey))


def enriched_faults() -> list[Column]:
    """Counts of what the post-join gate forbids, to be observed while the enriched table is written."""
    return [
        F.count_if(F.col("company_id").isNull() | F.col("company_alias").isNull()).alias("orphans"),
        F.count_if(~F.coalesce(F.col("company_size") == F.col("company_size_company"), F.lit(False))).alias("mismatches"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing_coordinates"),
    ]


def validate_enriched(enriched: DataFrame) -> None:
    """The post-join gate: no orphans, no size mismatches, no missing coordinates."""
    gate([
        ("check_orphans", check_orphans(enriched)),
        ("check_size_consistency", check_size_consistency(enriched).where(F.col("company_size_mismatches") > 0)),
        ("check_coordinates", check_coordinates(enriched).where(F.col("missing_coordinates") > 0)),
    ])


def _distribution_map(dist: DataFrame, column: str) -> DataFrame:
    return dist.where(F.col("column_name") == column).agg(
        F.map_from_entries(F.collect_list(F.struct("value", "respondents"))).alias(f"{column}_distribution")
    )


def quality_report(
    survey: DataFrame,
    enriched: DataFrame,
    catalog: DataFrame,
    interventions: DataFrame,
    operations: DataFrame,
    threshold: DataFrame,
    source_file: str,
    company_source: str,
    sqlite_database: str,
    columns_source: int | None = None,
) -> DataFrame:
    """The one-row, 18-field report that documents and gates an ETL run.

    All figures are aggregates; the three distributions are maps built from
    value counts (one entry per distinct label). ``survey`` may be its profile, if
    ``columns_source`` gives the number of its columns.
    """
    spark = survey.sparkSession
    src = survey.agg(count_rows(survey).alias("rows"))
    enr = enriched.agg(
        F.avg("high_burnout_risk").alias("_rate"),
        (F.count(F.lit(1)) == F.count_distinct("respondent_id")).alias("respondent_id_unique"),
        F.count_if(~F.coalesce(F.col("company_size") == F.col("company_size_company"), F.lit(False))).cast(
            "bigint").alias("company_size_mismatches"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).cast("bigint").alias(
            "missing_coordinates"),
    )
    cat = catalog.agg(F.count(F.lit(1)).cast("bigint").alias("company_aliases"))
    iv = interventions.agg(F.count(F.lit(1)).cast("bigint").alias("interventions"))
    ops = operations.agg(
        F.count_distinct("period_month").cast("bigint").alias("operation_months"),
        F.count(F.lit(1)).cast("bigint").alias("operation_rows"),
    )
    dist = value_distributions(survey)
    maps = [_distribution_map(dist, c) for c in ("company_size", "work_mode", "burnout_level")]
    row = src
    for part in [enr, cat, iv, ops, threshold, *maps]:
        row = row.crossJoin(part)
    empty_map = F.create_map().cast("map<string,bigint>")
    return row.select(
        F.lit(source_file).alias("source_file"),
        F.lit(company_source).alias("company_source"),
        "rows",
        F.lit(columns_source or len(survey.columns)).cast("bigint").alias("columns_source"),
        F.lit(len(enriched.columns)).cast("bigint").alias("columns_enriched"),
        "company_aliases",
        F.lit(sqlite_database).alias("sqlite_database"),
        "interventions", "operation_months", "operation_rows",
        "burnout_risk_threshold_p75",
        (F.rint(F.col("_rate") * F.lit(10000.0)) / F.lit(10000.0)).alias("high_burnout_risk_rate"),
        "respondent_id_unique", "company_size_mismatches", "missing_coordinates",
        *[F.coalesce(F.col(f"{c}_distribution"), empty_map).alias(f"{c}_distribution")
          for c in ("company_size", "work_mode", "burnout_level")],
    )


def survey_submission_quality(survey: DataFrame) -> DataFrame:
    """Per export file: rows, copy_rows and superseded_rows.

    copy_rows are rows that repeat an earlier row's export position (a batch
    loaded twice); superseded_rows are submissions of a response_id that the
    same respondent later resubmitted (latest submitted_at, then latest export
    position, wins). The latest submission per response_id is found with one
    aggregation and joined back on response_id.
    """
    latest = survey.groupBy("response_id").agg(
        F.max_by("source_line", F.struct("submitted_at", "source_line")).alias("_latest_line")
    )
    marked = survey.select("response_id", "source_file", "source_line").join(latest, "response_id", "left")
    superseded = F.coalesce(F.col("source_line") != F.col("_latest_line"), F.lit(False))
    return marked.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("source_line")).cast("bigint").alias("copy_rows"),
        F.count_if(superseded).cast("bigint").alias("superseded_rows"),
    )


def intervention_status_quality(interventions: DataFrame) -> DataFrame:
    """Per company_id (null included): interventions and how their statuses deviate.

    variant_status counts statuses that equal a known status only after
    trimming and case folding (such as 'ACTIVE' or 'Planned '); unknown_status
    counts other non-null statuses outside the known four; null_status counts
    missing ones. Only exact statuses count as active, so these rows drop out
    of the active measures.
    """
    known = F.col("status").isin(*vocab.STATUS_LABELS)
    near = F.lower(F.trim(F.col("status"))).isin(*[s.lower() for s in vocab.STATUS_LABELS])
    return interventions.groupBy("company_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("interventions"),
        F.count_if(~known & near).cast("bigint").alias("variant_status"),
        F.count_if(F.col("status").isNotNull() & ~known & ~near).cast("bigint").alias("unknown_status"),
        F.count_if(F.col("status").isNull()).cast("bigint").alias("null_status"),
    )
