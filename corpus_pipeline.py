"""Prepare a text corpus for training, from raw documents to piece ids.

Stages run in order; each reads the documents that the one before wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia.llm import jaccard_join, mixing, pieces, quality, suffix_dedup
from evidentia.llm.repeats import text_key
from evidentia.session import work_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model).filter("quality_score >= 0.3").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, and of its texts one.

    Different texts may share an id or have none, so a document is known by id and text together.
    """
    name = F.concat(F.when(F.col("doc_id").isNull(), F.lit(b"\x01")).otherwise(F.lit(b"\x00")), _ordered_bytes("doc_id"), text_key())
    named = docs.withColumn("__name", name)
    groups = jaccard_join.near_duplicate_groups(named.select("text", F.col("__name").alias("doc_id")))
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("__name")).distinct()
    return named.join(first, "__name").dropDuplicates(["__name"]).select(*docs.columns)


def _ordered_bytes(column: str) -> Column:
    """Eight bytes of a long column that sort as its values do; null is zero."""
    return F.unhex(F.lpad(F.hex(F.coalesce(F.col(column), F.lit(0)).bitwiseXOR(F.lit(-(2**63)))), 16, "0"))


# Stands for the replacement characters of a text while split characters are taken out; no text may use it.
NONCHARACTER = "\U0010ffff"


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes that recur; a character that a cut splits goes too."""
    cut = suffix_dedup.remove_repeated_bytes(docs)
    own, split = F.lit(NONCHARACTER), F.lit("\ufffd")
    kept = F.make_valid_utf8(F.replace(F.col("repeats.kept").cast("string"), split, own))
    valid = F.replace(F.replace(kept, split, F.lit("")), own, split)
    text = F.when(F.col("repeats.removed") > 0, valid).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in mixing order, repeated as the source weights ask."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their piece ids."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeats),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
