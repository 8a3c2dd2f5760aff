"""Train the classifier of trial stop reasons on labelled texts.

Words and pairs of neighbouring words are hashed into a fixed number of
features. One pass counts, per feature, the texts of each category. A
feature's weight is how far it moves the log-odds of a category. Counts are kept per fold, so the model
that judges a text in a check is the same table less the text's own fold.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia.plans.stop_reasons import Model, classify_texts

FEATURES = 1 << 16
FOLDS = 5
THRESHOLD = 0.3
PRIOR_TEXTS = 50
_WORD = re.compile(r"\w+")


def text_features(text: str) -> list[int]:
    """Distinct hashed words and word pairs of a text; case doesn't matter."""
    words = _WORD.findall(text.casefold())
    parts = {*words, *map(" ".join, zip(words, words[1:], strict=False))}
    return sorted({zlib.crc32(p.encode("utf-8", "replace")) % FEATURES for p in parts})


def text_fold(text: str) -> int:
    """The fold of a text; texts that differ only in case share one."""
    return zlib.crc32(text.casefold().encode("utf-8", "replace")) % FOLDS


def count_features(labelled: DataFrame, labels: Sequence[str]) -> DataFrame:
    """(fold, feature, counts): texts with the feature, in all and per label; feature -1 stands for every text.

    ``labelled`` has the columns text and categories. Rows without a text
    don't count. The result has at most folds times features rows, however
    many texts there are.
    """
    labels = list(labels)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, rows = [], []
            for text, categories in zip(batch["text"], batch["categories"], strict=True):
                found = [] if categories is None else set(categories)
                row = [1, *(int(label in found) for label in labels)]
                for feature in (-1, *text_features(text)):
                    keys.append((text_fold(text), feature))
                    rows.append(row)
            table = pd.DataFrame(np.array(rows, np.int64).reshape(len(rows), len(labels) + 1))
            table[["fold", "feature"]] = np.array(keys, np.int64).reshape(len(keys), 2)
            yield table.groupby(["fold", "feature"]).sum().reset_index().set_axis(columns, axis=1)

    columns = ["fold", "feature", *(f"n{i}" for i in range(len(labels) + 1))]
    counted = labelled.where("text is not null").select("text", "categories").mapInPandas(count, ", ".join(f"{c} long" for c in columns))
    return counted.groupBy("fold", "feature").agg(F.array(*(F.sum(c) for c in columns[2:])).alias("counts"))


def _weights(counts: np.ndarray) -> np.ndarray:
    """Weights (features + 1, labels) from counts of the same shape plus the count of all texts; the last row is the start.

    Each feature is given ``PRIOR_TEXTS`` texts with the usual share of every
    category, so that the chance make-up of a few texts weighs little.
    """
    usual = (counts[-1, 1:] + 0.5) / (counts[-1, 0] + 1)
    share = (counts[:-1, 1:] + PRIOR_TEXTS * usual) / (counts[:-1, :1] + PRIOR_TEXTS)
    start = np.log(usual / (1 - usual))
    return np.vstack([np.log(share / (1 - share)) - start, start]).astype(np.float32)


def model_factory(counts: DataFrame, labels: Sequence[str], held_out: bool = False) -> Callable[[], Model]:
    """A model for :func:`classify_texts` from the table of :func:`count_features`.

    With ``held_out`` each text is judged by what the other folds teach, so
    neither the text nor its label has a part in its own result.
    """
    table = np.zeros((FOLDS, FEATURES + 1, len(labels) + 1))
    rows = counts.toArrow()
    table[rows["fold"].to_numpy(), rows["feature"].to_numpy()] = pc.list_flatten(rows["counts"]).to_numpy().reshape(-1, table.shape[2])
    total = table.sum(axis=0)
    weights = np.stack([_weights(total - own) for own in table]) if held_out else _weights(total)[None]

    def build() -> Model:
        def predict(texts: list[str]) -> np.ndarray:
            chosen = [weights[text_fold(t) if held_out else 0] for t in texts]
            return np.array([w[text_features(t)].sum(axis=0) + w[-1] for w, t in zip(chosen, texts, strict=True)])

        return predict

    return build


def precision_and_recall(judged: DataFrame, labels: Sequence[str]) -> DataFrame:
    """(category, texts, found, precision, recall) from the columns categories and predicted; null where nothing counts."""
    marks = judged.select(
        F.explode(
            F.array(*(F.struct(F.lit(x).alias("category"), F.array_contains("categories", x).alias("has"), F.array_contains("predicted", x).alias("says")) for x in labels))
        ).alias("m")
    ).select("m.*")
    sums = marks.groupBy("category").agg(F.count_if("has").alias("texts"), F.count_if("says").alias("found"), F.count_if(F.col("has") & F.col("says")).alias("_right"))
    return sums.select("category", "texts", "found", F.try_divide("_right", "found").alias("precision"), F.try_divide("_right", "texts").alias("recall"))


def _judge(texts: DataFrame, column: str, factory: Callable[[], Model], labels: Sequence[str], out: str) -> DataFrame:
    judged = classify_texts(texts, column, factory, labels, THRESHOLD, batch_size=1_024, out=out)
    return judged.withColumn(out, F.array_sort(out))


def train_stop_reasons(spark: SparkSession, labelled: DataFrame, reports: DataFrame, labels: Sequence[str], destination: str) -> DataFrame:
    """Train on ``labelled`` (text, categories), write the results, and return what held-out texts are given.

    Written under ``destination``: ``model`` (the counts, from which
    :func:`model_factory` builds the model), ``held_out`` (text, categories,
    predicted), ``quality`` (precision and recall per category) and
    ``stop_reasons`` (categories of every distinct ``whyStopped`` of
    ``reports``). A text without a likely category is Uncategorised.
    """
    count_features(labelled, labels).write.mode("overwrite").parquet(f"{destination}/model")
    counts = spark.read.parquet(f"{destination}/model")
    judged = _judge(labelled, "text", model_factory(counts, labels, held_out=True), labels, "predicted")
    judged.select("text", "categories", "predicted").write.mode("overwrite").parquet(f"{destination}/held_out")
    judged = spark.read.parquet(f"{destination}/held_out")
    precision_and_recall(judged.where("text is not null"), labels).write.mode("overwrite").parquet(f"{destination}/quality")
    stopped = reports.select("whyStopped").where("whyStopped is not null").distinct()
    _judge(stopped, "whyStopped", model_factory(counts, labels), labels, "categories").write.mode("overwrite").parquet(f"{destination}/stop_reasons")
    return judged
