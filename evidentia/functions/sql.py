"""Score functions callable from Spark SQL rules.

Registered as SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), which
Spark inlines as native expressions, so rules that call them keep whole-stage
code generation. ``pvalue_linear_score`` takes one argument (defaults: p from
1 to 1e-10 onto 0 to 1) or five.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LINEAR_RESCALE_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION linear_rescale(
  x DOUBLE, in_min DOUBLE, in_max DOUBLE, out_min DOUBLE, out_max DOUBLE)
RETURNS DOUBLE
RETURN CASE
  WHEN x IS NULL THEN NULL
  WHEN in_max - in_min <> 0 THEN
    least(greatest((out_max - out_min) * (x - in_min) / (in_max - in_min) + out_min, out_min), out_max)
  WHEN out_max - out_min = 0 THEN least(greatest(x, out_min), out_max)
  ELSE out_min
END
"""

PVALUE_LINEAR_SCORE_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION pvalue_linear_score(
  p DOUBLE, p_from DOUBLE DEFAULT 1.0D, p_to DOUBLE DEFAULT 1e-10D,
  out_min DOUBLE DEFAULT 0.0D, out_max DOUBLE DEFAULT 1.0D)
RETURNS DOUBLE
RETURN CASE
  WHEN p IS NULL OR p <= 0 THEN NULL
  WHEN log10(p_to) - log10(p_from) <> 0 THEN
    least(greatest((out_max - out_min) * (log10(p) - log10(p_from)) / (log10(p_to) - log10(p_from)) + out_min,
                   out_min), out_max)
  ELSE out_min
END
"""


def register_score_functions(spark: SparkSession) -> None:
    """Make ``linear_rescale`` and ``pvalue_linear_score`` available to SQL rules in this session."""
    spark.sql(LINEAR_RESCALE_SQL)
    spark.sql(PVALUE_LINEAR_SCORE_SQL)
