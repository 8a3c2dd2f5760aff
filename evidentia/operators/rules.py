"""Ordered rules on a table: each row falls to the first rule that it breaks, and one pass drops and counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def first_broken(rules: Mapping[str, Column]) -> Column:
    """Place (from 1) of the first rule whose condition holds for the row; null if none does."""
    return F.coalesce(*(F.when(condition, F.lit(step)) for step, condition in enumerate(rules.values(), 1)))


def write_passing(rows: DataFrame, rules: Mapping[str, Column], key: str, destination: str) -> DataFrame:
    """Write the rows that break no rule to ``destination`` and report on the others.

    The report has one row per rule: step, rule, droppedRows and the sorted distinct values of
    ``key`` among them. It is gathered while the rows are written, so ``rows`` is read once; keys of
    dropped rows reach the Spark driver, so the table should be a sheet and not a volume table.
    """
    seen = Observation("rules")
    broken = F.col("_broken")
    metrics = [F.count("*").alias("rows")]
    for step in range(1, len(rules) + 1):
        metrics.append(F.count_if(broken == step).alias(f"dropped{step}"))
        metrics.append(F.sort_array(F.collect_set(F.when(broken == step, F.col(key)))).alias(f"keys{step}"))
    judged = rows.withColumn("_broken", first_broken(rules)).observe(seen, *metrics)
    judged.where(broken.isNull()).drop("_broken").write.parquet(destination)
    counts = seen.get
    report = [(step, rule, counts[f"dropped{step}"], list(counts[f"keys{step}"])) for step, rule in enumerate(rules, 1)]
    kind = rows.schema[key].dataType.simpleString()
    return rows.sparkSession.createDataFrame(report, f"step int, rule string, droppedRows long, {key}s array<{kind}>")
