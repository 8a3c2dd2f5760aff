"""Multi-label classification of why trials stopped, with a caller-supplied text model.

Only distinct non-null texts are scored: a partially aggregated ``distinct``
shrinks the work before any Python runs. Scoring runs in ``mapInPandas``
(Arrow batches); the model is built once per task by the supplied factory
and called on batches of texts. Labels whose sigmoid probability reaches the
threshold are kept, else ``Uncategorised``. Results are joined back by text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia import tables

UNCATEGORISED = "Uncategorised"

# A model maps a list of texts to an (n_texts x n_labels) array of logits.
Model = Callable[[list[str]], np.ndarray]


def classify_texts(
    df: DataFrame,
    text: str,
    model_factory: Callable[[], Model],
    labels: Sequence[str],
    threshold: float = 0.3,
    batch_size: int = 32,
    out: str = "categories",
) -> DataFrame:
    """Add ``out``: labels with probability >= threshold for each non-null text, else ``Uncategorised``."""
    labels = list(labels)
    distinct = df.select(F.col(text).alias("_text")).where(F.col("_text").isNotNull()).distinct()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            texts = pdf["_text"].tolist()
            rows = []
            for start in range(0, len(texts), batch_size):
                logits = np.asarray(model(texts[start : start + batch_size]), dtype=float)
                probs = 1.0 / (1.0 + np.exp(-logits))
                for p in probs:
                    chosen = [labels[i] for i in np.flatnonzero(p >= threshold)]
                    rows.append(chosen or [UNCATEGORISED])
            yield pd.DataFrame({"_text": texts, out: rows})

    scored = distinct.mapInPandas(score, f"_text string, {out} array<string>")
    # texts made by exploding rows are far more than the size estimate says, so they must not be broadcast
    return df.join(scored.hint("merge"), df[text] == scored["_text"], "left").drop("_text")


# Stop-reason categories of the default keyword model, each with the words that signal it.
STOP_REASON_KEYWORDS = {
    "Insufficient_Enrollment": ["enrol", "enroll", "recruit", "accrual", "participants"],
    "Business_Administrative": ["business", "sponsor", "funding", "financial", "company", "administrative", "decision"],
    "Negative": ["efficacy", "futility", "endpoint", "ineffective", "lack of benefit"],
    "Safety_Sideeffects": ["safety", "adverse", "toxicity", "side effect", "death"],
    "Study_Design": ["design", "protocol", "amendment"],
    "Logistics_Resources": ["logistic", "resource", "staff", "supply", "site"],
    "Covid19": ["covid", "pandemic", "sars-cov-2"],
    "Regulatory": ["regulatory", "fda", "agency", "approval"],
}


def keyword_model_factory(keywords=None) -> Callable[[], Model]:
    """A deterministic stand-in model: logit +2 for a label whose keywords occur, -2 otherwise."""
    keywords = keywords or STOP_REASON_KEYWORDS
    names = list(keywords)
    patterns = [re.compile("|".join(re.escape(w) for w in keywords[n]), re.IGNORECASE) for n in names]

    def build() -> Model:
        def predict(texts: list[str]) -> np.ndarray:
            return np.array([[2.0 if p.search(t) else -2.0 for p in patterns] for t in texts]).reshape(len(texts), len(names))

        return predict

    return build


def stop_reason_classification(spark: SparkSession, base: str) -> DataFrame:
    """Stop-reason categories of every report with a stop reason, from the default keyword model."""
    reports = tables.read(spark, base, "clinical_reports").dropDuplicates(["id"]).where(F.col("whyStopped").isNotNull())
    out = classify_texts(
        reports.select("id", "whyStopped"), "whyStopped", keyword_model_factory(), list(STOP_REASON_KEYWORDS), 0.3
    )
    return out.select("id", "whyStopped", F.col("categories").alias("stopReasonCategories"))
