"""Reshaping operators and text functions on small rows built here (odd values included)."""

from pyspark.sql import functions as F

from evidentia.functions import text


def test_variant_and_genotype_parsing(spark):
    df = spark.createDataFrame([("chr1:g.100G>T", "1_100_G_G,T", "p.Ala123Val")], "g string, gt string, aa string")
    r = df.select(
        text.genomic_to_variant("g").alias("v"),
        text.genotype_variant_ids("gt").alias("ids"),
        text.amino_acid_change("aa").alias("aa"),
    ).first()
    assert r.v == "1_100_G_T"
    assert r.ids == ["1_100_G_T"]
    assert (r.aa.reference, r.aa.position, r.aa.alternate) == ("Ala", 123, "Val")


def test_publication_ids(spark):
    df = spark.createDataFrame([("12345 see PMID: 678 and PubMed 0 and PMID 123456789",)], "t string")
    assert sorted(df.select(text.publication_ids("t").alias("v")).first().v) == ["12345", "678"]


def test_array_helpers(spark):
    df = spark.createDataFrame([(["a", "bb", None], None, ["HQ", "x"])], "a array<string>, b array<string>, m array<string>")
    flag, rest = text.subtract_marker("m", "HQ")
    r = df.select(
        text.union_arrays(["a", "b"]).alias("u"),
        text.intersect_or_fallback("a", "b").alias("i"),
        flag.alias("f"),
        rest.alias("r"),
        text.sort_by_length(F.array(F.lit("ccc"), F.lit("a"), F.lit("bb"))).alias("s"),
    ).first()
    assert r.u == ["a", "bb"] and r.i == ["a", "bb", None] and r.f is True and r.r == ["x"] and r.s == ["a", "bb", "ccc"]


def test_rank_nested_strongest_first(spark):
    df = spark.createDataFrame([([(1, 0.2), (2, None), (3, 0.9)],)], "v array<struct<id:int,score:double>>")
    got = [x.id for x in df.select(text.rank_nested("v", "score").alias("r")).first().r]
    assert got == [3, 1, 2]
