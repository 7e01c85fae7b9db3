"""The closed-form candidate index equals a brute-force search over cumulative weights."""

import bisect
import random

from pyspark.sql import functions as F

from wellcrest.functions.exprs import scaled_draw
from wellcrest.operators import assign as A

ENDS = [(14, 7), (11, 9), (10, 10)]


def _brute(n, a, b, h):
    weights = [a * max(n - 1, 1) + (b - a) * i for i in range(n)]
    total = sum(weights)
    d = (h * total) >> 32
    cum, acc = [], 0
    for w in weights:
        cum.append(acc)
        acc += w
    return bisect.bisect_right(cum, d) - 1


def _cases():
    rng = random.Random(20260622)
    cases = []
    for n in [1, 2, 3, 7, 50, 499, 5000]:
        for a, b in ENDS:
            for h in [0, 1, 2**32 - 1, 2**31, rng.randrange(2**32), rng.randrange(2**32)]:
                cases.append((n, a, b, h))
    for _ in range(400):
        a, b = rng.choice(ENDS)
        cases.append((rng.randint(1, 3000), a, b, rng.randrange(2**32)))
    return cases


def test_closed_form_matches_brute_force(spark):
    cases = _cases()
    df = spark.createDataFrame(cases, "_n bigint, a bigint, b bigint, h bigint")
    n = F.col("_n")
    df = df.withColumn("_wa", F.col("a") * F.greatest(n - 1, F.lit(1))).withColumn("_wd", F.col("b") - F.col("a"))
    df = df.withColumn("_wtotal", n * F.col("_wa") + F.col("_wd") * F.shiftright(n * (n - 1), 1))
    df = df.withColumn("_draw", scaled_draw(F.col("h"), F.col("_wtotal")))
    got = df.select("_n", "a", "b", "h", A._solve_index(F.col("_draw")).alias("i")).collect()
    for r in got:
        assert r.i == _brute(r._n, r.a, r.b, r.h), (r._n, r.a, r.b, r.h, r.i)


def test_large_stratum_index_is_exact(spark):
    # strata far larger than the test tables: compare against the quadratic bound directly
    rng = random.Random(7)
    rows = []
    for _ in range(200):
        n = rng.randint(10**5, 10**7)
        a, b = rng.choice(ENDS)
        rows.append((n, a, b, rng.randrange(2**32)))
    df = spark.createDataFrame(rows, "_n bigint, a bigint, b bigint, h bigint")
    n = F.col("_n")
    df = df.withColumn("_wa", F.col("a") * F.greatest(n - 1, F.lit(1))).withColumn("_wd", F.col("b") - F.col("a"))
    df = df.withColumn("_wtotal", n * F.col("_wa") + F.col("_wd") * F.shiftright(n * (n - 1), 1))
    df = df.withColumn("_draw", scaled_draw(F.col("h"), F.col("_wtotal")))
    for r in df.select("_n", "a", "b", "h", "_draw", A._solve_index(F.col("_draw")).alias("i")).collect():
        A_, D = r.a * max(r._n - 1, 1), r.b - r.a

        def lo(i):
            return A_ * i + D * (i * (i - 1) // 2)

        assert 0 <= r.i < r._n
        assert lo(r.i) <= r._draw < lo(r.i + 1)
