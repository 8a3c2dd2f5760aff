"""OBO flat-file terms: one row per stanza, parsed with regular expressions on the executors.

Stanzas are separated by a blank line, so the text reader splits records on
``\\n\\n`` and every stanza becomes one row; files are split across tasks like
any text input. Tags are pulled with ``regexp_extract_all`` (every value of a
repeated tag) and ``regexp_extract`` (single-valued tags).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _one(tag: str) -> Column:
    return F.nullif(F.regexp_extract("stanza", rf"(?m)^{tag}:\s*(.*?)\s*$", 1), F.lit(""))


def _all(tag: str, value: str = r"(.*?)") -> Column:
    return F.regexp_extract_all("stanza", F.lit(rf"(?m)^{tag}:\s*{value}\s*(?:!.*)?$"), 1)


def _relation(name: str) -> Column:
    return F.regexp_extract_all("stanza", F.lit(rf"(?m)^relationship:\s*{name}\s+(\S+)"), 1)


def obo_terms(spark: SparkSession, path: str, prefix: str | None = "GO:") -> DataFrame:
    """Terms of an OBO file (plain or compressed): id, label, namespace, alternative ids, parents,
    part-of and regulation links, obsolete flag. Obsolete terms are kept; ``prefix`` keeps matching ids."""
    stanzas = spark.read.option("lineSep", "\n\n").text(path).select(
        F.regexp_replace("value", r"^\s+|\s+$", "").alias("stanza")
    )
    terms = stanzas.where(F.col("stanza").startswith("[Term]"))
    out = terms.select(
        _one("id").alias("id"),
        _one("name").alias("label"),
        _one("namespace").alias("namespace"),
        _all("alt_id", r"(\S+)").alias("altIds"),
        _all("is_a", r"(\S+)").alias("isA"),
        _relation("part_of").alias("partOf"),
        _relation("regulates").alias("regulates"),
        _relation("negatively_regulates").alias("negativelyRegulates"),
        _relation("positively_regulates").alias("positivelyRegulates"),
        (F.coalesce(_one("is_obsolete"), F.lit("false")) == "true").alias("isObsolete"),
    )
    return out.where(F.col("id").startswith(prefix)) if prefix else out
