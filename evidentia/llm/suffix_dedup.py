"""Remove byte passages that occur more than once in a corpus, by blockwise suffix sorting.

Suffixes are cut at the passage length. Each bucket holds the suffixes that
share a minimiser and is sorted on its own, so memory follows the bucket, not
the corpus. Inside a bucket suffixes are sorted by their first and last bytes.
Long ties are resolved with a difference cover: a set of residues such that for
any two positions some small common shift brings both onto the cover. Ranks of
the strings at covered positions are computed once; two tied suffixes are equal
when their ranks at the common shift are equal.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia.llm.arrays import Tokens, byte_tokens
from evidentia.llm.repeats import without_repeats

PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # every difference modulo 31 occurs among these
_SHIFT = np.array([next(x for x in COVER if (x + d) % PERIOD in COVER) for d in range(PERIOD)])
TIE_ROUNDS = 8


def repeated_suffixes(tokens: Tokens, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes at ``starts`` share their first ``length`` bytes with another one."""
    if length <= 2 * PERIOD:
        return _shared(tokens.prints(starts, starts + length))
    middle = length - PERIOD + 1
    covered = np.flatnonzero(np.isin(np.arange(max(0, tokens.count - middle + 1)) % PERIOD, COVER))
    rank = np.zeros(tokens.count, np.int64)
    rank[covered] = np.unique(tokens.prints(covered, covered + middle), return_inverse=True)[1]

    ends = tokens.prints(starts, starts + PERIOD) ^ (tokens.prints(starts + length - PERIOD, starts + length) << np.uint64(1))
    order = np.argsort(ends)
    ends = ends[order]
    repeated = np.zeros(len(starts), bool)
    for _ in range(TIE_ROUNDS):
        tied = np.zeros(len(ends), bool)
        tied[1:] = ends[1:] == ends[:-1]
        tied[:-1] |= tied[1:]
        order, ends = order[tied], ends[tied]
        if not len(order):
            return repeated
        new = np.ones(len(ends), bool)
        new[1:] = ends[1:] != ends[:-1]
        head = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        here, lead = starts[order], starts[order[head]][group]
        shift = (_SHIFT[(lead - here) % PERIOD] - here) % PERIOD
        same = rank[here + shift] == rank[lead + shift]
        repeated[order[same & (np.bincount(group[same], minlength=len(head))[group] > 1)]] = True
        order, ends = order[~same], ends[~same]
    # many strings between the same ends: sort what is left by whole strings
    left = starts[order]
    repeated[order] = _shared(tokens.prints(left, left + length))
    return repeated


def _shared(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    same = np.diff(values[order]) == 0
    hit = np.zeros(len(values), bool)
    hit[order[1:][same]] = True
    hit[order[:-1][same]] = True
    return hit


def _without_bytes(body: bytes, ranges: np.ndarray) -> tuple[bytes, int]:
    if not len(ranges):
        return body, len(body)
    edges = [0, *ranges.ravel().tolist(), len(body)]
    return b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), len(body)


def remove_repeated_bytes(docs: DataFrame, length: int = 200, gram: int = 48) -> DataFrame:
    """``docs`` plus ``repeats`` (kept binary, tokens, removed, spans long), tokens being UTF-8 bytes.

    A byte goes when a string of ``length`` bytes that covers it also starts
    elsewhere, in the same text or another. All copies go, judged on the input.
    Null and empty texts keep zero bytes; texts shorter than ``length`` stay
    whole; repeated rows count as copies of each other. Kept bytes need not be
    valid UTF-8, as a cut may fall inside a character.
    """
    return without_repeats(docs, byte_tokens, repeated_suffixes, _without_bytes, length, min(gram, length))


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its size in bytes, what repeated passages of 200 bytes take from it, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id",
        F.col("repeats.tokens").alias("n_bytes"),
        F.col("repeats.removed").alias("n_removed"),
        F.col("repeats.spans").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )
