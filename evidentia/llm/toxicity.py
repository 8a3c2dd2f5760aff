"""Toxicity: severity grades by cumulative-link ordinal regression on the words of a text.

One weight vector serves all thresholds: the chance of at least grade k is
sigmoid(x . w - cut_k) with rising cuts. The expected severity is the sum of
these chances.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia.llm.arrays import text_slices
from evidentia.llm.features import letter_words
from evidentia.llm.quality import labelled_sample


class OrdinalModel(NamedTuple):
    words: np.ndarray  # sorted fingerprints
    weights: np.ndarray
    cuts: np.ndarray


def known_words(words: np.ndarray, prints: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, word index) of each vocabulary word that a text holds, once a text."""
    at = np.searchsorted(words, prints)
    at[at == len(words)] = 0
    hit = np.flatnonzero(words[at] == prints) if len(words) else np.zeros(0, int)
    text = np.searchsorted(first, hit, "right") - 1
    both = np.unique(text * max(1, len(words)) + at[hit])
    return both // max(1, len(words)), both % max(1, len(words))


def fit_ordinal(
    text: np.ndarray, word: np.ndarray, grade: np.ndarray, n_words: int, steps: int = 400, penalty: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and cuts that fit grades 0..K from sparse presence features, by accelerated gradient steps."""
    top = max(1, int(grade.max(initial=0)))
    reached = grade[:, None] >= np.arange(1, top + 1)
    share = (reached.sum(0) + 0.5) / (len(grade) + 1)
    cuts = -np.log(share / (1 - share))
    weights = np.zeros(n_words)
    moments = [np.zeros(n_words), np.zeros(n_words), np.zeros(top), np.zeros(top)]
    for step in range(1, steps + 1):
        total = np.bincount(text, weights[word], len(grade))
        miss = 1 / (1 + np.exp(cuts - total[:, None])) - reached
        slopes = (np.bincount(word, miss.sum(1)[text], n_words) / len(grade) + penalty * weights, -miss.mean(0))
        for k, (value, slope) in enumerate(zip((weights, cuts), slopes, strict=True)):
            moments[2 * k] += 0.1 * (slope - moments[2 * k])
            moments[2 * k + 1] += 0.01 * (slope**2 - moments[2 * k + 1])
            value -= 0.05 * (moments[2 * k] / (1 - 0.9**step)) / (np.sqrt(moments[2 * k + 1] / (1 - 0.99**step)) + 1e-6)
        cuts.sort()
    return weights, cuts


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, vocabulary: int = 1024, sure: float = 0.8) -> OrdinalModel:
    """Learn severity from ``labels.toxic`` on at most ``sample`` labelled texts.

    The vocabulary holds the words whose presence says most about the label. The
    labels only tell toxic from clean, so grade 2 marks toxic texts with two or
    more different words of which at least the share ``sure`` of uses is toxic.
    """

    @F.arrow_udf("array<long>")
    def distinct_words(text: pa.Array) -> pa.Array:
        out = []
        for _, data, offsets in text_slices(text):
            prints, first = letter_words(data, offsets)
            out += [np.unique(prints[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
        return pa.array(out, pa.list_(pa.int64()))

    rows = labelled_sample(docs, labels, "toxic", sample).select("doc_id", "label", distinct_words("text").alias("words"))
    rows = rows.checkpoint()
    totals = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    if not 0 < totals.toxic < totals.n:
        return OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, -np.inf if totals.toxic else np.inf))
    clean = totals.n - totals.toxic
    here = F.sum("label") / totals.toxic
    there = (F.count("*") - F.sum("label")) / clean
    spread = F.sqrt((F.count("*") + 1) / totals.n * (1 / totals.toxic + 1 / clean))
    found = (
        rows.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.abs((here - there) / spread).alias("weight"), (F.sum("label") / F.count("*")).alias("share"), F.sum("label").alias("uses"))
        .filter("weight > 3")
        .orderBy(F.desc("weight"), "word")
        .limit(vocabulary)
    )
    words = found.toPandas()
    value = words["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(value)
    value, strong = value[order], ((words["share"] >= sure) & (words["uses"] >= 5)).to_numpy()[order]
    kept = F.array_intersect("words", F.array(*(F.lit(int(w)) for w in words["word"]))) if len(words) else F.array().cast("array<long>")
    table = rows.select("doc_id", "label", kept.alias("words")).toPandas().sort_values("doc_id", kind="stable")
    sizes = table["words"].map(len).to_numpy()
    text = np.repeat(np.arange(len(table)), sizes)
    flat = np.fromiter(chain.from_iterable(table["words"]), np.int64).view(np.uint64)
    word = np.searchsorted(value, flat)
    label = table["label"].to_numpy(int)
    grade = label + (label > 0) * (np.bincount(text, strong[word], len(table)) >= 2)
    return OrdinalModel(value, *fit_ordinal(text, word, grade, len(value)))


def grade_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` plus ``severity``, the expected grade; texts without known words get the lowest, null texts too."""

    @F.arrow_udf("double")
    def severity(text: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for _, data, offsets in text_slices(text):
            prints, first = letter_words(data, offsets)
            row, word = known_words(model.words, prints, first)
            total = np.bincount(row, model.weights[word], len(offsets) - 1)
            parts.append((1 / (1 + np.exp(model.cuts - total[:, None]))).sum(1))
        return pa.array(np.concatenate(parts))

    return docs.withColumn("severity", severity("text"))


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: expected severity, the nearest grade, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    graded = grade_toxicity(docs, model)
    grade = F.round("severity").cast("int")
    return graded.select("doc_id", "severity", grade.alias("grade"), (F.col("severity") >= 0.5).alias("toxic"))
