"""Joins with a lookup whose keys are frequent, missing or ambiguous."""

from pyspark.sql import functions as F

from evidentia.operators.lookup import join_lookup
from evidentia.plans.evidence import validate_evidence
from evidentia.plans.profiles import PROFILES


def test_rows_of_a_frequent_key_are_dealt_and_kept(spark):
    rows = [("often", i) for i in range(500)] + [(None, i) for i in range(300)] + [("once", 1), ("nowhere", 2), ("two", 3)]
    rows = spark.createDataFrame(rows, "key string, n long")
    lookup = spark.createDataFrame([("often", "A"), ("once", "B"), ("two", "C"), ("two", "D"), ("other", "E")], "alias string, found string")
    got = join_lookup(rows, lookup, "key", "alias", most=10)
    plain = rows.join(lookup, F.col("key") == F.col("alias"), "left").drop("alias")
    assert got.columns == plain.columns
    order = {"key": lambda r: (str(r[0]), r[1], str(r[2]))}
    assert sorted(map(tuple, got.collect()), **order) == sorted(map(tuple, plain.collect()), **order)


def test_genes_are_joined_after_duplicates_are_flagged(spark, small_base):
    """A symbol of many genes multiplies rows, which must then pass no shuffle."""
    read = lambda name: spark.read.parquet(f"{small_base}/{name}.parquet")
    lookups = [read(name) for name in ("gene_targets", "disease_terms", "literature_index")]
    flagged = validate_evidence(read("evidence_raw"), *lookups, PROFILES["europepmc"])
    lines = flagged._jdf.queryExecution().optimizedPlan().toString().splitlines()
    first = next(i for i, line in enumerate(lines) if "Join LeftOuter" in line)
    above = "\n".join(lines[: first + 1])
    assert "_part" in above and "Aggregate" not in above
    assert "targetId" not in "".join(line for line in lines if "min(_order" in line or "min(struct" in line)
