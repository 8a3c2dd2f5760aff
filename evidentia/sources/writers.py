"""Writers at the edges of a job.

All writers overwrite their destination. Single-file output is opt-in: it
funnels a dataset through one task, so it is only for small release files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, single_file: bool = False, partition_by: Sequence[str] = ()) -> str:
    """Overwrite ``path`` with ``df`` as Parquet, optionally partitioned by columns."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_json_lines(df: DataFrame, path: str, compression: str | None = None) -> str:
    """Overwrite ``path`` with one JSON object per row (nulls omitted)."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)
    return path


# Tab-separated text that keeps every value as written: no trimming, null as an empty field.
TSV_OPTIONS = {"sep": "\t", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_sorted_tsv(df: DataFrame, order: Sequence, data_path: str, header_path: str) -> tuple[str, str]:
    """Headerless tab-separated files in global ``order``, plus one header file with the column names.

    ``orderBy`` range-partitions the rows, so each part file holds one
    contiguous slice of the order and the part files sort in that order.
    """
    spark = df.sparkSession
    (
        df.orderBy(*order)
        .write.mode("overwrite")
        .options(**TSV_OPTIONS)
        .option("header", "false")
        .csv(data_path)
    )
    header = spark.createDataFrame([("\t".join(df.columns),)], "line STRING")
    header.coalesce(1).write.mode("overwrite").text(header_path)
    return data_path, header_path
