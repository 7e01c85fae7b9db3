"""Weighted, repeatable assignment of respondents to catalogue companies.

Each respondent draws one company of their size that supports their role.
Candidates of a stratum (size, role) are ordered by company_id; candidate i of
n weighs A + D*i with A = a*max(n-1, 1) and D = b - a, so the weights fall
(or rise) linearly from a to b. The draw d = floor(h*W/2^32) picks the
candidate whose cumulative interval [lo_i, lo_{i+1}) holds it.

Because the weights form an arithmetic series, lo_i = A*i + D*i*(i-1)/2 is a
quadratic in i, and the chosen index is found per respondent in closed form
(with an exact integer correction of the floating-point root). The respondent
then joins its candidate on the equality key (size, role, i): no range join,
no fan-out of respondents over candidates, and a hot stratum is spread over
all its candidates by the draw itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcrest.functions import vocab
from wellcrest.functions.exprs import keyed_hash, keyed_text, scaled_draw
from wellcrest.functions.frames import dealt, materialise, ordinal_within
from wellcrest.operators.catalog import explode_roles

def _weight_ends(size: Column) -> tuple[Column, Column]:
    a = F.lit(vocab.ASSIGN_WEIGHT_DEFAULT[0])
    b = F.lit(vocab.ASSIGN_WEIGHT_DEFAULT[1])
    for s, (sa, sb) in vocab.ASSIGN_WEIGHT_ENDS.items():
        a = F.when(size == s, F.lit(sa)).otherwise(a)
        b = F.when(size == s, F.lit(sb)).otherwise(b)
    return a.cast("bigint"), b.cast("bigint")


def candidates(catalog: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Exploded (company_size, role) candidates with their 0-based index ``_i``.

    Candidates are ordered by company_id within the stratum; a company that
    lists a role twice gives two adjacent candidates. ``carry`` names extra
    catalogue columns to keep on each candidate.
    """
    keep = ["company_id", "company_size"] + [c for c in (carry or []) if c not in ("company_id", "company_size")]
    ex = explode_roles(catalog, keep).where(F.col("role").isNotNull() & F.col("company_size").isNotNull())
    numbered = ordinal_within(ex, ["company_id"], ["company_size", "role"], name="_ord")
    return numbered.withColumn("_i", F.col("_ord") - F.lit(1)).drop("_ord")


def strata(cands: DataFrame) -> DataFrame:
    """Per (company_size, role): candidate count n and the weight parameters A, D, W."""
    n = F.col("_n")
    a, b = _weight_ends(F.col("company_size"))
    per = cands.groupBy("company_size", "role").agg(F.count(F.lit(1)).cast("bigint").alias("_n"))
    per = per.withColumn("_wa", a * F.greatest(n - F.lit(1), F.lit(1))).withColumn("_wd", b - a)
    return per.withColumn("_wtotal", n * F.col("_wa") + F.col("_wd") * F.shiftright(n * (n - F.lit(1)), 1))


def _lo(i: Column) -> Column:
    """Cumulative weight before candidate i: A*i + D*i*(i-1)/2, exact in integers."""
    return F.col("_wa") * i + F.col("_wd") * F.shiftright(i * (i - F.lit(1)), 1)


def _solve_index(d: Column) -> Column:
    """Largest i in [0, n-1] with lo_i <= d, from the quadratic root plus correction."""
    A = F.col("_wa").cast("double")
    D = F.col("_wd").cast("double")
    B = A - D / F.lit(2.0)
    root = F.when(
        F.col("_wd") == 0, d.cast("double") / A
    ).otherwise((-B + F.sqrt(F.greatest(B * B + F.lit(2.0) * D * d.cast("double"), F.lit(0.0)))) / D)
    i0 = F.least(F.greatest(F.floor(root).cast("bigint"), F.lit(0)), F.col("_n") - F.lit(1))
    # one exact step each way absorbs the rounding of the root
    i1 = F.when(_lo(i0) > d, i0 - F.lit(1)).otherwise(i0)
    i2 = F.when((i1 + F.lit(1) <= F.col("_n") - F.lit(1)) & (_lo(i1 + F.lit(1)) <= d), i1 + F.lit(1)).otherwise(i1)
    return i2


def assign_companies(
    respondents: DataFrame,
    catalog: DataFrame,
    seed: int = vocab.ASSIGN_SEED,
    carry: list[str] | None = None,
    company_columns: DataFrame | None = None,
    rows: int = 0,
) -> DataFrame:
    """Add company_id (null without candidates) to every respondent.

    ``carry`` copies the named catalogue columns of the drawn company onto the
    respondent; ``company_columns`` (keyed by company_id) is joined to the small
    candidate table first, so that company-level context reaches the
    respondents in the same single join. ``rows``, if known, is the number of
    respondents: a join that shuffles them gets tasks for as many.
    """
    cands = candidates(catalog, carry)
    if company_columns is not None:
        cands = cands.join(company_columns, "company_id", "left")
    # Stored once, so that Spark plans the join with the respondents from its real size.
    cands = materialise(cands, "candidates")
    st = F.broadcast(strata(cands))  # one row per size and role
    h = keyed_hash(keyed_text(seed, "assign", "respondent_id"))
    r = respondents.withColumn("_h", h).alias("r")
    with_stratum = r.join(
        st.alias("s"),
        (F.col("r.company_size") == F.col("s.company_size")) & (F.col("r.job_role") == F.col("s.role")),
        "left",
    )
    d = scaled_draw(F.col("_h"), F.col("_wtotal"))
    located = with_stratum.withColumn("_draw", d).withColumn("_i", _solve_index(F.col("_draw")))
    located = located.select(
        *[F.col(f"r.{c}") for c in respondents.columns],
        "_i",
    )
    extra = [c for c in cands.columns if c not in ("company_id", "company_size", "role", "_i")]
    cand_side = cands.select(
        "company_size", F.col("role").alias("job_role"), "_i", "company_id",
        *[F.col(c).alias(f"_c_{c}") for c in extra],
    )
    keys = ["company_size", "job_role", "_i"]
    joined = located.join(dealt(cand_side, rows, *keys), keys, "left")
    return joined.select(
        *respondents.columns,
        "company_id",
        *[F.col(f"_c_{c}").alias(c) for c in extra],
    )
