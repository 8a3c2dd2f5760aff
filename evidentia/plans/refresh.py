"""Provider refresh of the valid evidence table, one partition per provider.

The valid evidence table is written partitioned by ``datasourceId``. A
refresh overwrites only the refreshed provider's folder, so other providers'
files are not rewritten, a delivery without rows leaves none, and rerunning the
same refresh gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION = "datasourceId"


def write_evidence_table(df: DataFrame, path: str) -> str:
    """Write the valid evidence table partitioned by provider, replacing it."""
    df.write.mode("overwrite").partitionBy(PARTITION).parquet(path)
    return path


def refresh_provider(spark: SparkSession, table_path: str, fresh: DataFrame, datasource_id: str) -> DataFrame:
    """Replace one provider's partition of the table with the fresh delivery's rows of that provider."""
    columns = [c for c in spark.read.parquet(table_path).columns if c != PARTITION]
    rows = fresh.where(F.col(PARTITION) == datasource_id).select(*columns)
    rows.write.mode("overwrite").parquet(f"{table_path}/{PARTITION}={datasource_id}")
    return spark.read.parquet(table_path)
