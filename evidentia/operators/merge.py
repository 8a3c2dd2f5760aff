"""Merge tables that describe the same things: for each field, the first source that has a value wins."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_by_rank(key: str, sources: Mapping[str, DataFrame], needed: tuple[str, ...] = ()) -> DataFrame:
    """One row per value of ``key`` with every column of the sources, which are given in order of trust.

    ``fieldSources`` names the source of each field that more than one of them offers. Keys that none of the
    ``needed`` sources holds are left out. If a source repeats a key, the row with the smallest hash of the value
    speaks for it. All sources meet in one grouping, so there is one shuffle however many they are.
    """
    offers: dict[str, list[str]] = {}
    for name, rows in sources.items():
        for column in rows.columns:
            offers.setdefault(column, []).append(name)
    del offers[key]
    ranked = [rows.withColumns({"_rank": F.lit(i), "_source": F.lit(name)}) for i, (name, rows) in enumerate(sources.items())]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), ranked).where(F.col(key).isNotNull())

    def order(column: str):
        return F.when(F.col(column).isNotNull(), F.struct("_rank", F.xxhash64(column).alias("value")))

    winners = [F.min_by("_source", order(c)).alias(f"_of_{c}") for c, names in offers.items() if len(names) > 1]
    known = F.bool_or(F.col("_source").isin(*needed) if needed else F.lit(True)).alias("_known")
    merged = rows.groupBy(key).agg(known, *(F.min_by(c, order(c)).alias(c) for c in offers), *winners).where("_known")
    contested = [F.col(f"_of_{c}").alias(c) for c, names in offers.items() if len(names) > 1]
    return merged.select(key, *offers, *([F.struct(*contested).alias("fieldSources")] if contested else []))
