"""Remove word passages that occur more than once in a corpus, by super-k-mers.

Consecutive word windows with one minimiser travel as one packed string to the
minimiser's bucket, where sorting their fingerprints counts each window exactly.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia.llm.arrays import Tokens, word_tokens
from evidentia.llm.repeats import without_repeats

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def repeated_windows(tokens: Tokens, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of the windows at ``starts`` occur more than once."""
    values = tokens.prints(starts, starts + window)
    order = np.argsort(values)
    new = np.ones(len(values), bool)
    new[1:] = np.diff(values[order]) != 0
    times = np.diff(np.append(np.flatnonzero(new), len(values)))
    hit = np.empty(len(values), bool)
    hit[order] = np.repeat(times > 1, times)
    return hit


def _without_words(body: bytes, ranges: np.ndarray) -> tuple[bytes, int]:
    words = _WORD.findall(body)
    edges = [0, *ranges.ravel().tolist(), len(words)]
    return b" ".join(w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]), len(words)


def remove_repeated_words(docs: DataFrame, window: int = 35, gram: int = 8) -> DataFrame:
    """``docs`` plus ``repeats`` (kept binary, tokens, removed, spans long), tokens being words.

    A word goes when a window of ``window`` words that covers it also starts
    elsewhere, in the same text or another. All copies go, judged on the input.
    Kept words are joined by single spaces. Null, empty and blank texts have no
    words; texts shorter than a window stay whole; repeated rows count as copies.
    """
    return without_repeats(docs, word_tokens, repeated_windows, _without_words, window, min(gram, window))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many lie in repeated windows of 35 words, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_words(docs).select(
        "doc_id",
        F.col("repeats.tokens").alias("n_words"),
        F.col("repeats.removed").alias("n_removed"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )
