"""Quality classifier: a generalised additive model with pairwise interactions.

Boosting cycles over the features with small trees, one feature (then one pair)
at a time. A tree over bins is a table, and tables of one feature add up, so
the model is one lookup table a feature and pair. Scoring adds table entries.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia.llm.arrays import text_slices
from evidentia.llm.features import STYLE, style

BINS = 64
COARSE = 8


class AdditiveModel(NamedTuple):
    base: float
    edges: np.ndarray  # feature x inner bin edge
    tables: np.ndarray  # feature x bin
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair x coarse bin x coarse bin


def _values(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _best_split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain of the best cut of a run of bins, and the size of its left side."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0.0, 0
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - g.sum() ** 2 / (h.sum() + 1)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray, leaves: int = 4) -> np.ndarray:
    """Table of a greedy tree over one feature's bins."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        gain, cut, k = max((*_best_split(g[a:b], h[a:b]), k) for k, (a, b) in enumerate(parts))
        if gain <= 1e-9:
            break
        a, b = parts.pop(k)
        parts += [(a, a + cut), (a + cut, b)]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = _values(g[a:b].sum(), h[a:b].sum())
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and table of a tree that cuts the first feature once, then the second on either side."""
    best, table = -1.0, np.zeros(g.shape)
    for cut in range(1, len(g)):
        gain, now = 0.0, np.zeros(g.shape)
        for part in (slice(0, cut), slice(cut, None)):
            gs, hs = g[part].sum(0), h[part].sum(0)
            now[part] = _tree(gs, hs, 2)
            gain += float((now[part][0] * gs).sum())
        if gain > best:
            best, table = gain, now
    return best, table


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 60, rate: float = 0.2, n_pairs: int = 4) -> AdditiveModel:
    """Fit to features ``x`` and labels ``y`` (0 or 1). Without rows every score is one half."""
    n_features = x.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    model = AdditiveModel(base, np.zeros((n_features, BINS - 1)), np.zeros((n_features, BINS)), [], np.zeros((0, COARSE, COARSE)))
    if len(np.unique(y)) < 2:
        return model
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0).T
    bins = _bins(edges, x)
    tables, total = model.tables, np.full(len(y), base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f in range(n_features):
            g, h = residuals()
            step = rate * _tree(np.bincount(bins[:, f], g, BINS), np.bincount(bins[:, f], h, BINS))
            tables[f] += step
            total += step[bins[:, f]]

    def pair_tree(i: int, j: int) -> tuple[float, np.ndarray, np.ndarray]:
        cell = bins[:, i] // (BINS // COARSE) * COARSE + bins[:, j] // (BINS // COARSE)
        g, h = (np.bincount(cell, v, COARSE * COARSE).reshape(COARSE, COARSE) for v in residuals())
        return *_pair_tree(g, h), cell

    pairs = sorted(combinations(range(n_features), 2), key=lambda p: -pair_tree(*p)[0])[:n_pairs]
    pair_tables = np.zeros((len(pairs), COARSE, COARSE))
    for _ in range(rounds // 3):
        for k, pair in enumerate(pairs):
            _, table, cell = pair_tree(*pair)
            pair_tables[k] += rate * table
            total += rate * table.ravel()[cell]
    return AdditiveModel(base, edges, tables, pairs, pair_tables)


def _bins(edges: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, column, "right") for e, column in zip(edges, x.T, strict=True)], axis=1)


def predict(model: AdditiveModel, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of features."""
    bins = _bins(model.edges, x)
    total = model.base + sum(table[column] for table, column in zip(model.tables, bins.T, strict=True))
    for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
        total = total + table[bins[:, i] // (BINS // COARSE), bins[:, j] // (BINS // COARSE)]
    return 1 / (1 + np.exp(-total))


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by the checksum of their id; their labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, sample: int) -> DataFrame:
    """(doc_id, text, label) of at most ``sample`` labelled documents outside the held-out fifth, picked by hash.

    A document labelled more than once takes its highest label.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    known = known.groupBy("doc_id").agg(F.max(label).alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> AdditiveModel:
    """Learn ``labels.quality`` from the style of at most ``sample`` labelled texts."""

    @F.arrow_udf("array<double>")
    def measured(text: pa.Array) -> pa.Array:
        return pa.array([row for _, data, offsets in text_slices(text) for row in style(data, offsets).tolist()], pa.list_(pa.float64()))

    rows = labelled_sample(docs, labels, "quality", sample).select("doc_id", measured("text").alias("x"), "label").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(STYLE))
    order = np.lexsort(x.T)
    return fit(x[order], rows["label"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` plus ``quality_score`` from 0 to 1; null and empty texts are scored as texts without words."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = [predict(model, style(data, offsets)) for _, data, offsets in text_slices(text)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn("quality_score", score("text"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: whether it is held out, its quality score, and whether the score reaches 0.3."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )
