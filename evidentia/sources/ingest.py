"""Ingest of raw deliveries: JSON-lines evidence and delimited text converted to Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_evidence_json(
    spark: SparkSession, folder: str, schema: T.StructType, required=(), extra_text_fields=()
) -> DataFrame:
    """Read every JSON-lines file of a folder (plain, gzip or bzip2) with the declared evidence schema.

    Known fields are typed by the schema; fields the schema does not declare
    are kept when listed in ``extra_text_fields`` (read as text). Absent fields
    read as null and empty arrays stay empty. A delivery in which no object has
    a required field is rejected; this check reads the objects' keys only.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(n, T.StringType()) for n in extra_text_fields])
    df = spark.read.schema(full).json(folder)
    if required:
        keys = F.json_object_keys("value")
        found = spark.read.text(folder).agg(*(F.bool_or(F.array_contains(keys, c)) for c in required)).first()
        missing = [c for c, present in zip(required, found, strict=True) if not present]
        if missing:
            raise ValueError(f"delivery lacks required fields: {', '.join(missing)}")
    return df


def delimited_to_parquet(spark: SparkSession, source: str, destination: str, sep: str = "\t", line_breaks: bool = False) -> str:
    """Convert headered delimited text (plain or compressed) to Parquet, every column as text, overwriting.

    No type inference: digit-only identifiers stay text. Empty fields become
    null; values keep their spaces. With ``line_breaks`` quoted values may hold
    line breaks, but then a file can't be split among tasks.
    """
    df = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", str(line_breaks).lower())
        .csv(source)
    )
    df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]).write.mode("overwrite").parquet(destination)
    return destination
