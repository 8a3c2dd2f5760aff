"""Access to the tables of a release folder.

A release folder holds one Parquet dataset per input table, named
``<table>.parquet``. Jobs read only the columns they use, so Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "evidence_raw",
    "literature_index",
    "clinical_reports",
    "gene_targets",
    "disease_terms",
    "disease_edges",
    "molecules",
    "drug_mechanisms",
    "datasource_weights",
)


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from release folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
