"""Readers for the formats the jobs receive.

Every reader takes an explicit schema where the format allows, so the scan
is typed without an inference pass and column pruning reaches the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_parquet(spark: SparkSession, paths: str | Sequence[str], merge_schema: bool = True, recursive: bool = False):
    """Parquet from a path, glob or list, with schema merging; an empty input is an error."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValueError("no input paths")
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(*paths)


def scan_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | str | None = None,
    sep: str = "\t",
    header: bool = True,
    null_value: str | None = None,
    multiline: bool = False,
    comment: str | None = None,
) -> DataFrame:
    """CSV or TSV text, plain or compressed. Without a schema every column is read as text."""
    reader = spark.read.option("sep", sep).option("header", str(header).lower()).option("multiLine", str(multiline).lower())
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if comment is not None:
        reader = reader.option("comment", comment)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    paths = [paths] if isinstance(paths, str) else list(paths)
    return reader.csv(paths)


def read_json_lines(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | str) -> DataFrame:
    """JSON lines (plain, gzip or bzip2) with a declared schema; absent fields read as null."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(schema).json(paths)


def scan_keyed_by_file(
    spark: SparkSession, path: str, key_pattern: str, key_name: str = "fileKey", **csv_options
) -> DataFrame:
    """Delimited files with a key taken from each file's name by a regular expression (``%20`` as a space)."""
    reader = spark.read
    for k, v in csv_options.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    name = F.regexp_replace(F.col("_metadata.file_name"), "%20", " ")
    return df.withColumn(key_name, F.regexp_extract(name, key_pattern, 1))


def keyed_json_to_rows(df: DataFrame, column: str, value_schema: str, key_name: str = "key") -> DataFrame:
    """A JSON object of objects in ``column`` as one row per key, keeping the key."""
    parsed = F.from_json(F.col(column), f"MAP<STRING, {value_schema}>")
    return df.select(F.explode(parsed).alias(key_name, "value")).select(key_name, "value.*")
