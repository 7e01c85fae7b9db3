"""Company catalogue operators: build a local catalogue from an organization
register, place companies in offices, and unnest supported roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcrest.functions import vocab
from wellcrest.functions.exprs import keyed_hash, keyed_text, split_pipes
from wellcrest.functions.frames import ordinal_within


def company_aliases(organizations: DataFrame) -> DataFrame:
    """Number organizations from 1 within each size by org_seq and name them.

    company_id = 'ORG-<CODE>-nnn' and company_alias = 'Alias <CODE>-nnn', where
    CODE is the size upper-cased without hyphens and nnn the ordinal padded to
    at least three digits.
    """
    numbered = ordinal_within(organizations.select("org_seq", "company_size"), ["org_seq"], ["company_size"])
    code = F.regexp_replace(F.upper(F.col("company_size")), "-", "")
    num = F.format_string("%03d", F.col("ordinal"))
    return numbered.select(
        "org_seq",
        "company_size",
        F.col("ordinal").cast("bigint").alias("ordinal"),
        F.concat(F.lit("ORG-"), code, F.lit("-"), num).alias("company_id"),
        F.concat(F.lit("Alias "), code, F.lit("-"), num).alias("company_alias"),
    )


def survey_roles(survey: DataFrame) -> DataFrame:
    """One row: the sorted distinct non-null survey job roles joined by '|'."""
    return survey.where(F.col("job_role").isNotNull()).agg(
        F.array_join(F.array_sort(F.collect_set("job_role")), "|").alias("_all_roles")
    )


def with_attributes(aliases: DataFrame, survey: DataFrame) -> DataFrame:
    """``aliases`` plus primary_segment, remote_policy and supported_roles.

    With j = ordinal - 1: segment j mod 8, the size's remote policy j mod its
    count, and for Startup and Mid-size role portfolio j mod 4. Large and MNC
    companies support every role seen in the survey. The one-row role list is
    broadcast.
    """
    j = F.col("ordinal") - F.lit(1)
    segments = F.array(*[F.lit(s) for s in vocab.SEGMENTS])
    policies = F.create_map(
        *[x for size, ps in vocab.REMOTE_POLICIES.items() for x in (F.lit(size), F.array(*[F.lit(p) for p in ps]))]
    )
    portfolios = F.array(
        *[F.array_join(F.array_sort(F.array(*[F.lit(r) for r in p])), "|") for p in vocab.ROLE_PORTFOLIOS]
    )
    size_policies = F.element_at(policies, F.col("company_size"))
    roles = F.broadcast(survey_roles(survey))
    return aliases.crossJoin(roles).select(
        *aliases.columns,
        F.element_at(segments, (F.pmod(j, F.lit(len(vocab.SEGMENTS))) + 1).cast("int")).alias("primary_segment"),
        F.element_at(size_policies, (F.pmod(j, F.size(size_policies)) + 1).cast("int")).alias("remote_policy"),
        F.when(F.col("company_size").isin(*vocab.FULL_PORTFOLIO_SIZES), F.col("_all_roles"))
        .otherwise(F.element_at(portfolios, (F.pmod(j, F.lit(len(vocab.ROLE_PORTFOLIOS))) + 1).cast("int")))
        .alias("supported_roles"),
    )


def company_attributes(aliases: DataFrame, survey: DataFrame) -> DataFrame:
    """(org_seq, primary_segment, remote_policy, supported_roles) per organization."""
    return with_attributes(aliases, survey).select("org_seq", "primary_segment", "remote_policy", "supported_roles")


def location_intervals(locations: DataFrame) -> DataFrame:
    """Per size, each location's weight interval [lo, hi) in city order and the total _wsum.

    The office table is a fixed lookup (16 places), so this is tiny.
    """
    per_size = None
    for size, wcol in vocab.LOCATION_WEIGHT_COLUMNS.items():
        part = locations.select(
            F.lit(size).alias("company_size"),
            "country", "city", "region", "latitude", "longitude", "timezone",
            F.col(wcol).alias("_w"),
        )
        per_size = part if per_size is None else per_size.unionByName(part)
    w = Window.partitionBy("company_size").orderBy("city")
    return (
        per_size.withColumn("_hi", F.sum("_w").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_lo", F.col("_hi") - F.col("_w"))
        .withColumn("_wsum", F.sum("_w").over(Window.partitionBy("company_size")))
    )


def with_location(companies: DataFrame, locations: DataFrame, seed: int = vocab.ASSIGN_SEED) -> DataFrame:
    """``companies`` plus the six columns of one office drawn for each company.

    d = floor(h * W / 2^32), h keyed on '<seed>:location:<company_id>'; the
    office whose [lo, hi) interval holds d is chosen, so zero weights are never
    drawn. The interval table is a fixed 16-place lookup and is broadcast.
    """
    iv = F.broadcast(location_intervals(locations))
    h = keyed_hash(keyed_text(seed, "location", "company_id"))
    d = F.floor(F.col("_h").cast("double") * F.col("_wsum") / F.lit(4294967296.0))
    joined = companies.withColumn("_h", h).join(iv, "company_size").where((d >= F.col("_lo")) & (d < F.col("_hi")))
    return joined.select(*companies.columns, "country", "city", "region", "latitude", "longitude", "timezone")


def assign_locations(aliases: DataFrame, locations: DataFrame, seed: int = vocab.ASSIGN_SEED) -> DataFrame:
    """(company_id, country, city, region, latitude, longitude, timezone) per organization."""
    placed = with_location(aliases.select("company_id", "company_size"), locations, seed)
    return placed.select("company_id", "country", "city", "region", "latitude", "longitude", "timezone")


def build_catalog(organizations: DataFrame, locations: DataFrame, survey: DataFrame) -> DataFrame:
    """The local 12-column catalogue built from the organization register.

    Numbering, attributes and the office draw are applied to one frame in
    sequence, so the register is ranked once and never self-joined.
    """
    aliases = company_aliases(organizations)
    return with_location(with_attributes(aliases, survey), locations).select(*vocab.CATALOG_COLUMNS)


def explode_roles(catalog: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of supported_roles split on the literal '|'.

    Elements are kept as written (no trim or case change); a null list gives
    one row with a null role. ``keep`` lists the catalogue columns to carry
    (default company_id and company_size).
    """
    keep = keep or ["company_id", "company_size"]
    return catalog.select(*keep, F.explode_outer(split_pipes("supported_roles")).alias("role"))


def size_role_candidates(catalog: DataFrame) -> DataFrame:
    """Number of exploded catalogue rows per exact (company_size, role) pair."""
    ex = explode_roles(catalog)
    return (
        ex.where(F.col("company_size").isNotNull() & F.col("role").isNotNull())
        .groupBy("company_size", "role")
        .agg(F.count(F.lit(1)).alias("companies"))
    )
