"""The association step writes the same tables on a rerun, and reads only declared fields."""

from pyspark.sql import functions as F

from evidentia.plans import associations
from evidentia.plans.evidence import scored_evidence
from evidentia.session import work_path


def test_harmonic_prefix_is_exact_for_small_counts(spark):
    rows = spark.range(0, 40).select("id", associations.harmonic_prefix(F.col("id")).alias("h")).collect()
    assert all(abs(r.h - sum(1 / i**2 for i in range(1, r.id + 1))) < 1e-12 for r in rows)


def test_a_rerun_gives_the_same_tables(spark, small_base):
    valid, out = work_path(spark, "valid"), work_path(spark, "release")
    scored_evidence(spark, small_base).limit(200).withColumn("extra", F.lit(1)).write.parquet(valid)
    seen = []
    for _ in range(2):
        paths = associations.run_associations(spark, valid, small_base, out)
        seen.append({name: spark.read.parquet(path).count() for name, path in paths.items()})
    assert seen[0] == seen[1] and len(seen[0]) == 6 and all(seen[0].values())
