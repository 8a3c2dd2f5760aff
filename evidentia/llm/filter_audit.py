"""Filter interaction audit: what each filter removes, in every order in which filters can run.

Sets of filters that have run form a lattice; an order is a path from the
empty set to the full one, and each edge adds one filter. What an edge removes
depends on the set below it alone, so rows are counted once an edge, never once
an order. The number of paths that reach an edge times the number that leave it
weighs its removals for the Shapley value; an order's steps are read from its
edges.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evidentia.llm.arrays import text_slices, word_tokens
from evidentia.llm.features import distinct_counts

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
_CAPITAL, _INNER, _MARK = (np.isin(np.arange(256), codes) for codes in (range(0x41, 0x5B), range(0x80, 0xC0), list(b"#$%&*|")))


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """(state, bit, orders) of every edge for ``n`` filters; a state is the bit set of filters that have run."""
    full = (1 << n) - 1
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for state in range(1, full + 1):
        reach[state] = sum(reach[state ^ 1 << i] for i in range(n) if state >> i & 1)
    for state in range(full - 1, -1, -1):
        leave[state] = sum(leave[state | 1 << i] for i in range(n) if not state >> i & 1)
    return [(s, 1 << i, reach[s] * leave[s | 1 << i]) for s in range(full) for i in range(n) if not s >> i & 1]


def order_steps(names: str) -> list[tuple[str, int, int, int]]:
    """(order, step from 1, state before it, bit) of every order of the named filters."""
    rows = []
    for order in permutations(range(len(names))):
        state = 0
        for step, i in enumerate(order, 1):
            rows.append(("".join(names[k] for k in order), step, state, 1 << i))
            state |= 1 << i
    return rows


def audit_orders(failures: DataFrame, names: str = FILTERS) -> DataFrame:
    """One row per part, order and step, from ``failures`` (part, failed, n, good, toxic).

    ``failed`` is the bit set of filters that ``n`` rows fail, bit 0 for the first
    name; ``good`` and ``toxic`` count the rows so labelled among them. All orders are
    listed, so this is for a handful of filters. Without rows there are no parts.
    """
    edge = F.explode(F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("state", "bit", "orders"), e, strict=True))) for e in lattice_edges(len(names)))))
    fails = F.col("failed").bitwiseAND(F.col("edge.bit")) != 0
    gone = F.col("failed").bitwiseAND(F.col("edge.state")) != 0

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    edges = (
        failures.withColumn("edge", edge)
        .groupBy("part", "edge")
        .agg(
            total(~fails & ~gone).alias("kept"),
            total(fails & ~gone).alias("removed"),
            total(fails & gone).alias("redundant"),
            total(F.col("failed") == F.col("edge.bit")).alias("unique_fails"),
            total(fails & ~gone, "good").alias("good_lost"),
            total(fails & ~gone, "toxic").alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum(F.col("edge.orders") * F.col("removed")).over(Window.partitionBy("part", "edge.bit")))
        .select("*", "edge.state", "edge.bit")
    )
    steps = failures.sparkSession.createDataFrame(order_steps(names), "filter_order string, step int, state int, bit int")
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return edges.join(F.broadcast(steps), ["state", "bit"]).select("part", "filter_order", "step", *counts)


def text_failures(text: str | Column) -> Column:
    """Bit set of the text filters that a text fails; a null text is empty.

    A: under 200 words; B: fewer distinct words than half of them; C: over 2 % capitals; D: a mark of ``#$%&*|``.
    """

    @F.arrow_udf("int")
    def failed(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0, np.int32)]
        for _, data, offsets in text_slices(texts):
            words = word_tokens(data, offsets)
            n = np.diff(words.first)
            capitals, inner, marks = (np.diff(np.concatenate(([0], np.cumsum(t[data])))[offsets]) for t in (_CAPITAL, _INNER, _MARK))
            few = 2 * distinct_counts(words.all_prints(1), words.first) < n
            out.append((n < 200) + 2 * few + 4 * (100 * capitals > 2 * (np.diff(offsets) - inner)) + 8 * (marks > 0))
        return pa.array(np.concatenate(out).astype(np.int32))

    return failed(text)


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Input of :func:`audit_orders` for the filters A to E over ``docs`` (doc_id, text, source).

    E fails a document whose text a smaller doc_id holds. Rows without an id fail no
    row and aren't failed by E. Null sources and texts count as empty; a document
    labelled more than once takes its highest labels.
    """
    text = F.coalesce("text", F.lit(""))
    part = F.coalesce("source", F.lit("")).alias("part")
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    kind = ["body", "part", "failed", "good", "toxic"]
    rows = (
        docs.select("doc_id", part, text_failures(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("body"))
        .join(known, "doc_id", "left")
        .withColumns({c: F.coalesce(F.col(c) == 1, F.lit(False)) for c in ("good", "toxic")})
    )
    named = F.col("doc_id").isNotNull()
    groups = (
        rows.groupBy("doc_id", *kind)
        .agg(F.count("*").alias("n"))
        .groupBy(*kind)
        .agg(
            F.sum("n").alias("n"),
            F.min(F.when(named, F.struct("doc_id", "n"))).alias("first"),
            F.sum(F.when(named, 0).otherwise(F.col("n"))).alias("nameless"),
        )
    )
    is_first = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("body"))
    groups = groups.withColumn("single", F.col("nameless") + F.when(is_first, F.col("first.n")).otherwise(0))
    split = F.inline(
        F.array(
            F.struct(F.col("failed").alias("failed"), F.col("single").alias("n")),
            F.struct(F.col("failed").bitwiseOR(COPY).alias("failed"), (F.col("n") - F.col("single")).alias("n")),
        )
    )
    counted = groups.select("part", "good", "toxic", split)
    return counted.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic"))
    )


def filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each source, every order of the five filters step by step: rows kept, removed and lost, and Shapley values."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return audit_orders(document_failures(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
