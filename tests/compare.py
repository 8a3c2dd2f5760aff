"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import Row

TABLES = (
    "evidence_raw",
    "literature_index",
    "clinical_reports",
    "gene_targets",
    "disease_terms",
    "disease_edges",
    "molecules",
    "drug_mechanisms",
    "datasource_weights",
    "adverse_event_files",
    "study_results",
    "biology_records",
)


def normalise(v, digits: int = 6):
    """Hashable, engine-neutral form of a value: rows and structs as tuples, doubles rounded."""
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(normalise(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(normalise(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x, digits) for x in v)
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    return v


def duckdb_rows(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, base: str, sql: str, digits: int = 6) -> None:
    """The DataFrame and the SQL return the same multiset of rows (column order as in the DataFrame)."""
    spark_rows = Counter(normalise(tuple(r), digits) for r in df.collect())
    duck_rows = Counter(normalise(r, digits) for r in duckdb_rows(base, sql))
    only_spark = spark_rows - duck_rows
    only_duck = duck_rows - spark_rows
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
