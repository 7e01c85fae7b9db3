"""Edge cases of the operators on small rows built here, odd rows included."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellcrest.functions.exprs import fold, round_half_even
from wellcrest.functions.frames import ordinal_by_ranges, ordinal_within
from wellcrest.operators import catalog as C
from wellcrest.operators import context as X
from wellcrest.operators import features as FE
from wellcrest.operators import quality as Q
from wellcrest.operators import report as R
from wellcrest.sources.tables import CATALOG_SCHEMA


def _scores(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "source_line bigint, burnout_score double")


def test_threshold_interpolates(spark):
    s = _scores(spark, [1.0, 2.0, 3.0, 10.0])
    assert FE.risk_threshold(s).collect()[0][0] == pytest.approx(4.75)
    flags = FE.high_risk_flag(s, FE.risk_threshold(s)).orderBy("source_line").select("high_burnout_risk")
    assert [r[0] for r in flags.collect()] == [0, 0, 0, 1]


def test_threshold_ties_count_as_high(spark):
    s = _scores(spark, [1.0, 2.0, 2.0, 2.0, 2.0, None])
    assert FE.risk_threshold(s).collect()[0][0] == pytest.approx(2.0)
    flags = FE.high_risk_flag(s, FE.risk_threshold(s)).orderBy("source_line").select("high_burnout_risk")
    assert [r[0] for r in flags.collect()] == [0, 1, 1, 1, 1, 0]


def test_threshold_empty_is_null(spark):
    s = _scores(spark, [None, None])
    assert FE.risk_threshold(s).collect()[0][0] is None


@pytest.mark.parametrize("exponent", [1, 40])
def test_threshold_of_all_distinct_scores(spark, exponent):
    """Scores spread evenly, and scores nearly all of which share one range at first."""
    values = [((i * 7919) % 5003 / 5003) ** exponent for i in range(5002)]
    s = _scores(spark, [*values, None, float("nan")])
    assert FE.risk_threshold(s).collect()[0][0] == pytest.approx(np.percentile(values, 75), rel=1e-12)


@pytest.mark.parametrize("repeats", [2, 40])
def test_ordinals_by_ranges_have_no_gaps(spark, repeats):
    """Missing, repeated and far apart positions, with and without one on a third of the rows."""
    lines = [None, None, -5, *[7] * repeats, *range(1000, 1060), 10**12, 10**12]
    df = spark.createDataFrame([(x, i) for i, x in enumerate(lines)], "line long, i int").repartition(5)
    got = ordinal_by_ranges(df, "line", "nth").orderBy("nth").collect()
    assert [r.nth for r in got] == list(range(1, len(lines) + 1)) and {r.i for r in got} == set(range(len(lines)))
    assert [r.line for r in got] == lines
    assert ordinal_by_ranges(df.limit(0), "line").collect() == []


def test_approx_threshold_within_rank_error(spark):
    vals = [float(i % 101) / 10 for i in range(5000)]
    s = _scores(spark, vals)
    v = FE.risk_threshold_approx(s).collect()[0][0]
    n = len(vals)
    below = sum(1 for x in vals if x < v)
    at_or_below = sum(1 for x in vals if x <= v)
    assert below <= 0.75 * n + 0.001 * n and at_or_below >= 0.75 * n - 0.001 * n
    assert v in vals


def test_experience_bands(spark):
    vals = [-1.0, -0.01, 0.0, 2.0, 2.5, 5.0, 8.0, 8.1, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, x double")
    got = [r[0] for r in df.orderBy("i").select(FE.experience_group("x")).collect()]
    assert got == [None, None, "0-2 junior", "0-2 junior", "3-5 intermedia", "3-5 intermedia", "6-8 senior",
                   "9+ muy experimentada", None]


def test_risk_category_and_coverage_bucket(spark):
    df = spark.createDataFrame([(-2.0,), (0.0,), (2.0,), (2.01,), (None,)], "d double")
    assert [r[0] for r in df.select(R.risk_category(F.col("d"))).collect()] == [
        "Bajo el promedio", "Similar al promedio", "Similar al promedio", "Sobre el promedio", None]
    cov = spark.createDataFrame([(0.0,), (1.0,), (45.0,), (70.0,), (100.0,), (100.1,), (-0.1,)], "c double")
    assert [r[0] for r in cov.select(R.coverage_bucket(F.col("c"))).collect()] == [
        "Sin cobertura", "Sin cobertura", "Baja", "Media", "Alta", None, None]


def test_pressure_and_slots(spark):
    m = spark.createDataFrame(
        [("A", "Startup", 0.25, 3.6, 4.4, 6.5), ("B", "MNC", 0.25, 3.6, 4.4, 6.5), ("C", "Large", None, 3.0, 5.0, 7.0),
         ("D", "Startup", 0.1, 1.0, None, None)],
        "company_id string, company_size string, high_burnout_risk_rate double, overtime_avg double, "
        "manager_support_avg double, sleep_hours_avg double",
    )
    p = {r[0]: r[1] for r in X.pressure_score(m).collect()}
    assert p["A"] == pytest.approx(0.95) and p["B"] == pytest.approx(0.95)
    assert p["C"] is None
    assert p["D"] == pytest.approx(0.22 + 1.0 / 18)
    cases = spark.createDataFrame(
        [(s, x) for s in ("Startup", "MNC") for x in (0.66, 0.70, 0.78, 1.02, 1.03)] + [("MNC", None)],
        "company_size string, p double",
    )
    got = [(r[0], r[1], r[2]) for r in cases.select("company_size", "p", X.slot_count(F.col("p"), F.col("company_size"))).collect()]
    want = {("Startup", 0.66): 1, ("Startup", 0.70): 1, ("Startup", 0.78): 1, ("Startup", 1.02): 2, ("Startup", 1.03): 3,
            ("MNC", 0.66): 1, ("MNC", 0.70): 2, ("MNC", 0.78): 2, ("MNC", 1.02): 3, ("MNC", 1.03): 4, ("MNC", None): 1}
    assert {(a, b): c for a, b, c in got} == want


def test_slot_ids_and_types(spark):
    ranked = spark.createDataFrame([("A", "MNC", 1.5, 0), ("B", "Startup", 0.1, 11)],
                                   "company_id string, company_size string, pressure double, risk_rank bigint")
    rows = {r["intervention_id"]: r["intervention_type"] for r in X.intervention_slots(ranked).collect()}
    assert rows["INT-001-01"] == "Manager enablement"
    assert rows["INT-001-02"] == "Mental health support"
    assert rows["INT-001-04"] == "Meeting load reduction"
    assert rows["INT-012-01"] == "Mental health support"
    assert len(rows) == 5


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()] == [0.12, 1.01, 2.68, None]


def _catalog(spark, rows):
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def _row(cid, size, roles, country="Chile", city="Santiago", lat=1.0, lon=2.0):
    return (cid, f"Alias {cid}", size, roles, "SaaS", "Hybrid-flex", country, city, "South America", lat, lon, "UTC")


def test_explode_roles_keeps_elements(spark):
    cat = _catalog(spark, [_row("CO-1", "Startup", "A|B|"), _row("CO-2", "MNC", None), _row("CO-3", "MNC", "A|A")])
    rows = sorted((r.company_id, r.role) for r in C.explode_roles(cat).collect())
    assert rows == sorted([("CO-1", "A"), ("CO-1", "B"), ("CO-1", ""), ("CO-2", None), ("CO-3", "A"), ("CO-3", "A")])
    cand = {(r.company_size, r.role): r.companies for r in C.size_role_candidates(cat).collect()}
    assert cand == {("Startup", "A"): 1, ("Startup", "B"): 1, ("Startup", ""): 1, ("MNC", "A"): 2}


def test_unique_id_check_counts_nulls_once(spark):
    cat = _catalog(spark, [_row("CO-1", "Startup", "A"), _row("CO-1", "Startup", "A"), _row(None, "MNC", "A"),
                           _row(None, "MNC", "A")])
    r = Q.check_unique_company_id(cat).collect()[0]
    assert (r.catalog_rows, r.duplicate_company_ids, r.null_company_ids) == (4, 2, 2)


def test_ordinal_splits_a_hot_group(spark):
    # one key holds most rows; ranks must still be 1..n per group without gaps
    rows = [("g1", 5)] * 3000 + [("g1", i) for i in range(200)] + [("g2", i) for i in range(50)] + [(None, 1)] * 3
    df = spark.createDataFrame(rows, "g string, k int")
    out = ordinal_within(df, ["k"], ["g"], name="rk")
    per = {}
    for r in out.collect():
        per.setdefault(r.g, []).append((r.k, r.rk))
    for g, pairs in per.items():
        ranks = sorted(rk for _, rk in pairs)
        assert ranks == list(range(1, len(pairs) + 1))
        ordered = [k for k, _ in sorted(pairs, key=lambda p: p[1])]
        assert ordered == sorted(ordered)


def test_value_distributions_exact(spark):
    df = spark.createDataFrame([("Low", "MNC", None), ("low", "MNC", "Remote"), (None, "MNC", "Remote"), ("Low", None, None)],
                               "burnout_level string, company_size string, work_mode string")
    got = [tuple(r) for r in FE.value_distributions(df).collect()]
    assert got == [("company_size", "MNC", 3), ("work_mode", "Remote", 2), ("burnout_level", "Low", 2),
                   ("burnout_level", "low", 1)]


def test_fold_matches_casefold(spark):
    words = ["Straße", "GROẞ", "ÉCOLE", "İstanbul", "Ωmega", "ὈΔΥΣΣΕΎΣ", "mixed Case", "ﬁne", "São Paulo"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(fold("w")).collect()]
    assert got == [w.casefold() for w in words]
