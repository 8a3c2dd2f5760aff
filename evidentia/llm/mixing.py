"""Mix sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order. A document's virtual
finish time is the words of its source up to its end, divided by the source's
target. Taking documents by finish time gives every source its share at any
moment, and at time 1 the whole budget is spent. A source whose target exceeds
its size starts its queue again, so its documents are repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def word_count(text: str | Column) -> Column:
    """Number of words, divided by spaces, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], budget: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size) plus ``target``; one row a source.

    Sources in code point order, null last, take the weights in turn. Together
    they get ``budget`` times all sizes; none gets over ``most`` times its own,
    and what it can't use is shared by weight among the others.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    rows = (
        sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place + 1).cast("int")))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("total", budget * F.sum("source_size").over(everything))
        .withColumn("level", F.col("cap") / F.col("weight"))
    )
    fuller = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    spent = F.sum("cap").over(fuller) + F.col("level") * (F.sum("weight").over(everything) - F.sum("weight").over(fuller))
    rows = rows.withColumn("full", spent <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", left * F.col("weight") / open_weight))
    return rows.select("source", "source_size", target.alias("target"))


def fair_queue(
    docs: DataFrame, weights: list[float] = (3, 1, 2), budget: float = 1.5, most: float = 2.0, seed: int = 11
) -> DataFrame:
    """``docs`` plus ``queue``: struct (size, source_size, target, ahead, taken).

    ``ahead`` is the number of words of the source queued before the document,
    ``taken`` the words that the mix takes of it, repeats counted; the budget may
    cut a source's last document. The order depends on ids and texts only, so
    reruns agree. Documents without words have size 0 and are taken 0 times;
    null sources form one source; repeated rows queue one after the other.
    """
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    keyed = docs.withColumn("__size", word_count("text")).withColumn("__place", place)
    keyed = keyed.withColumn("__bucket", F.shiftright("__place", 64 - BUCKET_BITS))
    parts = keyed.groupBy(F.col("source"), "__bucket").agg(F.sum("__size").alias("part"))
    before = Window.partitionBy("source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part").over(before), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part").alias("source_size")), list(weights), budget, most)
    parts = parts.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    parts = parts.select(
        F.col("source").alias("__source"),
        F.col("__bucket").alias("__part"),
        *(F.col(c).alias(f"__{c}") for c in ("before", "source_size", "target")),
    )
    same = F.col("source").eqNullSafe(F.col("__source")) & (F.col("__bucket") == F.col("__part"))
    queued = Window.partitionBy("source", "__bucket").orderBy("__place", "__size").rowsBetween(Window.unboundedPreceding, 0)
    ahead = F.col("__before") + F.sum("__size").over(queued) - F.col("__size")
    passes = [
        F.greatest(F.lit(0), F.least(F.col("__size"), F.floor("__target") - i * F.col("__source_size") - F.col("__ahead")))
        for i in range(-int(-most // 1))
    ]
    return keyed.join(parts, same).withColumn("__ahead", ahead).select(
        *(F.col(c) for c in docs.columns),
        F.struct(
            F.col("__size").alias("size"),
            F.col("__source_size").alias("source_size"),
            F.col("__target").alias("target"),
            F.col("__ahead").alias("ahead"),
            sum(passes[1:], passes[0]).cast("long").alias("taken"),
        ).alias("queue"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, in order of virtual finish time: the rows of ``docs``, repeated as often as they are taken.

    A document counts as taken when the budget covers at least half of it. The first of a source's queue
    always does, so no source with a target vanishes.
    """
    queue = fair_queue(docs, **options)
    first = (F.col("queue.ahead") == 0) & (F.col("queue.taken") > 0)
    times = F.greatest(F.round(F.try_divide("queue.taken", "queue.size")), first.cast("int")).cast("int")
    finish = (F.col("__pass") * F.col("queue.source_size") + F.col("queue.ahead") + F.col("queue.size")) / F.col("queue.target")
    return (
        queue.filter(times > 0)
        .withColumn("__pass", F.explode(F.sequence(F.lit(0), times - 1)))
        .withColumn("__finish", finish)
        .orderBy("__finish", "doc_id")
        .select(*docs.columns)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return fair_queue(docs).select("doc_id", "queue.size", "queue.source_size", "queue.target", "queue.taken", "source")
