"""Laws of the association release on the small tables."""

from pyspark.sql import functions as F

from evidentia.plans import associations, evidence, ontology


def test_scores_in_range_and_indirect_counts_dominate(spark, small_base):
    rel = associations.association_scores(spark, small_base).cache()
    bounded = rel.where(F.col("aggregationType").isin("overall", "datasourceId"))
    assert bounded.where((F.col("associationScore") < 0) | (F.col("associationScore") >= 1)).count() == 0
    d = rel.where(F.col("isDirect")).select("diseaseId", "targetId", "aggregationType", "aggregationValue", F.col("evidenceCount").alias("dc"))
    i = rel.where(~F.col("isDirect")).select("diseaseId", "targetId", "aggregationType", "aggregationValue", F.col("evidenceCount").alias("ic"))
    joined = d.join(i, ["diseaseId", "targetId", "aggregationType", "aggregationValue"], "left")
    assert joined.where(F.col("ic").isNull() | (F.col("ic") < F.col("dc"))).count() == 0


def test_source_scores_never_fall(spark, small_base):
    src = associations.source_scores_by_year(spark, small_base)
    from pyspark.sql import Window

    w = Window.partitionBy("datasourceId", "targetId", "diseaseId").orderBy("year")
    falls = src.withColumn("prev", F.lag("associationScore").over(w)).where(F.col("associationScore") < F.col("prev") - 1e-12)
    assert falls.count() == 0


def test_valid_plus_rejected_is_everything(spark, small_base):
    flagged = evidence.validate_all_evidence(spark, small_base)
    valid = flagged.where(F.size("qualityControls") == 0).count()
    rejected = flagged.where(F.size("qualityControls") > 0).count()
    assert valid + rejected == flagged.count()


def test_closure_is_transitive(spark, small_base):
    c = ontology.disease_closure(spark, small_base)
    two = c.alias("a").join(c.alias("b"), F.col("a.ancestor") == F.col("b.id")).select(F.col("a.id"), F.col("b.ancestor"))
    missing = two.where(F.col("id") != F.col("ancestor")).join(c, ["id", "ancestor"], "left_anti")
    assert missing.count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_base):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, associations.association_novelty(spark, small_base).select("targetId", "diseaseId", F.round("associationScore", 9)).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, associations.association_novelty(spark, small_base).select("targetId", "diseaseId", F.round("associationScore", 9)).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
