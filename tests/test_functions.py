"""Known answers of the scoring functions, on small rows built here (odd values included)."""

import math

import pytest
from pyspark.sql import functions as F

from evidentia.functions.columns import (
    H1000,
    evidence_year,
    harmonic_sum,
    linear_rescale,
    pvalue_score,
    shorten_variant_id,
    top_scores,
)
from evidentia.functions.sql import register_score_functions


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


def test_harmonic_sum_known_values(spark):
    assert one(spark, harmonic_sum(F.array(*[F.lit(x) for x in [0.9, 0.85, 0.5, 0.1, 0.1, 0.1]]))) == pytest.approx(1.181083, abs=1e-6)
    assert one(spark, harmonic_sum(F.array(*[F.lit(x) for x in [0.5, 0.5, 0.2]]))) == pytest.approx(0.647222, abs=1e-6)
    assert 0.647222 / H1000 == pytest.approx(0.393703, abs=1e-6)


def test_top_scores_cut_to_fifty(spark):
    values = [float(i) / 100 for i in range(60)]
    got = one(spark, top_scores(F.array(*[F.lit(v) for v in values])))
    assert got == sorted(values, reverse=True)[:50]


def test_linear_rescale_clamps_and_keeps_null(spark):
    assert [one(spark, linear_rescale(F.lit(x), 0.0, 10.0, 0.0, 1.0)) for x in (-10.0, 5.0, 20.0)] == [0.0, 0.5, 1.0]
    assert one(spark, linear_rescale(F.lit(None).cast("double"), 0.0, 10.0, 0.0, 1.0)) is None
    assert one(spark, linear_rescale(F.lit(1.0), 1.0, 1.0, 0.0, 1.0)) == 0.0


def test_pvalue_score_known_values(spark):
    got = [one(spark, pvalue_score(F.lit(p))) for p in (2.0, 1.0, 1e-5, 1e-10, 1e-12)]
    assert got == pytest.approx([0.0, 0.0, 0.5, 1.0, 1.0])
    assert one(spark, pvalue_score(F.lit(0.0))) is None
    assert one(spark, pvalue_score(F.lit(-1.0))) is None


def test_sql_score_function_matches_column_function(spark):
    register_score_functions(spark)
    row = spark.sql("SELECT pvalue_linear_score(1e-5D) a, pvalue_linear_score(1e-12D, 1e-7D, 1e-17D, 0.25D, 1D) b").first()
    assert row.a == pytest.approx(0.5)
    assert row.b == pytest.approx(one(spark, pvalue_score(F.lit(1e-12), 1e-7, 1e-17, 0.25, 1.0)))


def test_evidence_year(spark):
    df = spark.createDataFrame([("1999-12-31",), ("2021",), (None,), ("n/a",), ("20211",), (" 2001",)], "d string")
    got = [r.y for r in df.select(evidence_year("d", 2027).alias("y")).collect()]
    assert got == [1999, 2021, 2027, 2027, 2027, 2027]


def test_long_variant_ids_are_shortened(spark):
    long_id = "1_12345_" + "A" * 300 + "_T"
    malformed = "X" * 301
    df = spark.createDataFrame([(long_id,), (malformed,), ("1_2_A_T",)], "v string")
    got = [r.s for r in df.select(shorten_variant_id("v").alias("s")).collect()]
    assert got[0].startswith("OTVAR_1_12345_") and len(got[0]) == len("OTVAR_1_12345_") + 32
    assert got[1].startswith("OTVAR_") and len(got[1]) == 6 + 32
    assert got[2] == "1_2_A_T"


def test_harmonic_prefix_matches_direct_sums(spark):
    from evidentia.plans.associations import harmonic_prefix

    ns = [0, 1, 2, 9, 10, 11, 50, 1000, 123456]
    df = spark.createDataFrame([(n,) for n in ns], "n int")
    got = {r.n: r.h for r in df.select("n", harmonic_prefix(F.col("n")).alias("h")).collect()}
    for n in ns:
        assert got[n] == pytest.approx(sum(1.0 / (i * i) for i in range(1, n + 1)), abs=1e-12)
