"""Gene-burden statistics: zero p-value flooring, p-value parts and Bonferroni filtering.

The table-wide statistics (smallest positive p, number of genes tested) are
one-row aggregates cross-joined back to the rows; Spark broadcasts the single
row, so the plan stays lazy and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia import tables

BURDEN_SOURCE = "gene_burden"
ROW_COLUMNS = ["targetFromSourceId", "diseaseFromSourceMappedId", "resourceScore"]


def _burden_rows(spark: SparkSession, base: str) -> DataFrame:
    return tables.read(spark, base, "evidence_raw").where(F.col("datasourceId") == BURDEN_SOURCE).select(*ROW_COLUMNS)


def pvalue_exponent(p: str | Column) -> Column:
    """``trunc(log10 p) - 1``, truncating toward zero."""
    c = F.col(p) if isinstance(p, str) else p
    return (F.log10(c).cast("long") - 1).cast("long")


def pvalue_mantissa(p: str | Column) -> Column:
    """``p / 10^exponent`` rounded to 3 decimals, half away from zero; exact powers of ten give 10."""
    c = F.col(p) if isinstance(p, str) else p
    return F.round(c / F.pow(F.lit(10.0), pvalue_exponent(c)), 3)


def floor_zero(df: DataFrame, column: str, out: str) -> DataFrame:
    """``out``: ``column`` with exact zeros replaced by the table's smallest positive value."""
    smallest = df.agg(F.min(F.when(F.col(column) > 0, F.col(column))).alias("_min"))
    return df.crossJoin(F.broadcast(smallest)).withColumn(
        out, F.when(F.col(column) == 0, F.col("_min")).otherwise(F.col(column))
    ).drop("_min")


def bonferroni(df: DataFrame, gene: str, p: str, alpha: float = 0.05) -> DataFrame:
    """Rows with ``p <= alpha / n`` for n distinct genes; ``cutoff`` carries the threshold."""
    n = df.agg(F.try_divide(F.lit(alpha), F.count_distinct(gene)).alias("cutoff"))
    return df.crossJoin(F.broadcast(n)).where(F.col(p).isNotNull() & (F.col(p) <= F.col("cutoff")))


def floor_zero_pvalues(spark: SparkSession, base: str) -> DataFrame:
    """Gene-burden rows with zero p-values replaced by the smallest positive p-value of the table."""
    return floor_zero(_burden_rows(spark, base), "resourceScore", "pValue")


def pvalue_parts(spark: SparkSession, base: str) -> DataFrame:
    """Gene-burden p-values split into mantissa and exponent columns (positive p only)."""
    rows = _burden_rows(spark, base).where(F.col("resourceScore") > 0)
    return rows.select(
        "targetFromSourceId",
        "diseaseFromSourceMappedId",
        F.col("resourceScore").alias("pValue"),
        pvalue_mantissa("resourceScore").alias("pValueMantissa"),
        pvalue_exponent("resourceScore").alias("pValueExponent"),
    )


def burden_bonferroni(spark: SparkSession, base: str) -> DataFrame:
    """Gene-burden rows significant after Bonferroni correction for the number of genes tested."""
    return bonferroni(_burden_rows(spark, base), "targetFromSourceId", "resourceScore")


def effect_interval_columns(odds_text: str | Column) -> dict[str, Column]:
    """Estimate and bounds parsed from odds ratios written ``x [lo; hi]``; unparsable text gives nulls."""
    c = F.col(odds_text) if isinstance(odds_text, str) else odds_text
    pattern = r"^\s*([-+0-9.eE]+)\s*\[\s*([-+0-9.eE]+)\s*;\s*([-+0-9.eE]+)\s*\]\s*$"

    def part(i: int) -> Column:
        return F.regexp_extract(c, pattern, i).try_cast("double")

    return {"estimate": part(1), "lower": part(2), "upper": part(3)}


def beta_interval_columns(beta: str | Column, standard_error: str | Column) -> dict[str, Column]:
    """Beta with bounds at plus and minus one standard error."""
    b = F.col(beta) if isinstance(beta, str) else beta
    se = F.col(standard_error) if isinstance(standard_error, str) else standard_error
    return {"estimate": b, "lower": b - se, "upper": b + se}
