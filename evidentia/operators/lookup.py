"""Joins of many rows with a lookup table, without one task for all rows of a frequent key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evidentia.operators.quality import COMPLEX

# Joined rows of one key that may come from one task.
ROWS_OF_KEY = 50_000
# Rows without a key match nothing, so they may go anywhere.
PARTS_WITHOUT_KEY = 1_000


def frequent_keys(rows: DataFrame, key: str, lookup: DataFrame, alias: str, most: int = ROWS_OF_KEY) -> DataFrame:
    """(_frequent, _parts): every key that gives more than ``most`` joined rows, and into how many parts to deal them."""
    count = F.count(F.lit(1))
    counts = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_frequent")).agg(count.alias("_n"))
    matches = lookup.groupBy(F.col(alias).alias("_frequent")).agg(count.alias("_matches"))
    counts = counts.join(matches, "_frequent", "left").withColumn("_n", F.col("_n") * F.coalesce("_matches", F.lit(1)))
    return counts.where(F.col("_n") > most).select("_frequent", F.ceil(F.col("_n") / most).alias("_parts"))


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, alias: str, counted: DataFrame | None = None, most: int = ROWS_OF_KEY) -> DataFrame:
    """``rows`` left-joined with ``lookup`` where ``key`` equals ``alias``, which is dropped.

    The rows of a frequent key are dealt into parts by their other fields, and
    its lookup rows are copied to each part. Keys are counted in ``counted``, if
    given: a table with the same keys that is cheaper to read than ``rows``.
    Only one key per ``most`` joined rows can be frequent, so these are broadcast.
    """
    frequent = F.broadcast(frequent_keys(rows if counted is None else counted, key, lookup, alias, most))
    fields = [f.name for f in rows.schema.fields if not isinstance(f.dataType, COMPLEX)]
    parts = F.when(F.col(key).isNull(), F.lit(PARTS_WITHOUT_KEY)).otherwise(F.coalesce("_parts", F.lit(1)))
    dealt = rows.join(frequent, F.col(key) == F.col("_frequent"), "left").select(*rows.columns, F.pmod(F.xxhash64(*fields), parts).alias("_part"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1))
    copied = lookup.join(frequent, F.col(alias) == F.col("_frequent"), "left").select(*lookup.columns, every.alias("_copy"))
    return dealt.join(copied, (F.col(key) == F.col(alias)) & (F.col("_part") == F.col("_copy")), "left").drop(alias, "_part", "_copy")
