"""Conversation prefix trie: which openings conversations share, and what storing them once would save.

A node is a distinct sequence of first turns. It is known by a 128-bit
fingerprint: the exclusive or of one hash for each turn and place, so prefixes
of a long conversation are worked out block by block in many tasks.

Sums over subtrees come from a roll-up in bands of fixed height: a node sends its
values to its ancestors in its own band only. Band roots then hold complete
sums of their band and form a trie of their own, one band height less deep, which is
rolled up in the same way; its complete sums go back to the nodes between. So a
row is copied at most ``height`` times, and the rounds grow with the logarithm of the depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evidentia.llm.stored import stored

BLOCK = 4096
NODE = ["p1", "p2"]
SUMS = ["n_leaves", "saved_tokens"]


def turn_prints(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, t1, t2, size): fingerprints of role and text, and the text's bytes; null role or text is empty."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("t1"),
        F.xxhash64(F.lit(2), role, text).alias("t2"),
        F.octet_length(text).cast("long").alias("size"),
    )


def placed(turns: DataFrame) -> DataFrame:
    """(conv_id, place, length, t1, t2, size): turns counted from 1 in order of ``turn``, null first.

    Place 0 stands for the conversation itself. Equal turn numbers are ordered by
    fingerprint. Rows are sorted over all tasks, so a conversation may span many.
    """
    keys = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("t1"), F.col("t2")]
    row = F.monotonically_increasing_id()
    rows = turns.repartitionByRange(*keys).sortWithinPartitions(*keys).select("conv_id", row.alias("row"), "t1", "t2", "size")
    rows = stored(rows, "turns").withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    parts = parts.select("conv_id", "part", (before - F.col("first") + 1).alias("shift"), F.sum("n").over(whole).alias("length"))
    numbered = rows.join(parts, ["conv_id", "part"]).withColumn("place", F.col("row") + F.col("shift"))
    turn = F.struct("place", "t1", "t2", "size")
    root = F.struct(*(F.lit(0).cast("long").alias(c) for c in ("place", "t1", "t2", "size")))
    return numbered.select("conv_id", "length", F.inline(F.when(F.col("place") == 1, F.array(root, turn)).otherwise(F.array(turn))))


def _memberships(turns: DataFrame) -> DataFrame:
    """The node of every place of every conversation, and the node above it (q1, q2)."""
    blocks = turns.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumns(
        {
            "z1": F.when(F.col("place") > 0, F.xxhash64("place", "t1", "t2")).otherwise(0),
            "z2": F.when(F.col("place") > 0, F.xxhash64("t2", "place", "t1")).otherwise(0),
        }
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (
        blocks.filter(F.col("length") >= BLOCK)
        .groupBy("conv_id", "block")
        .agg(F.bit_xor("z1").alias("x1"), F.bit_xor("z2").alias("x2"))
        .select("conv_id", (F.col("block") + 1).alias("block"), *(F.bit_xor(x).over(earlier).alias(x) for x in ("x1", "x2")))
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = {f"p{i}": F.bit_xor(f"z{i}").over(so_far).bitwiseXOR(F.coalesce(f"x{i}", F.lit(0))) for i in (1, 2)}
    above = {f"q{i}": F.col(f"p{i}").bitwiseXOR(F.col(f"z{i}")) for i in (1, 2)}
    rows = blocks.join(starts, ["conv_id", "block"], "left").withColumns(path).withColumns(above)
    return stored(rows.select("conv_id", "place", "length", "size", *NODE, "q1", "q2"), "memberships")


def _send_up(values: DataFrame, members: DataFrame, first: Column, last: Column, step: int) -> DataFrame:
    """Sums that reach each node when ``values`` (conv_id, depth, sums) go to the ancestors from depth ``first`` to ``last``."""
    sent = values.withColumn("place", F.explode(F.sequence(first, last, F.lit(step).cast("long"))))
    sent = sent.groupBy("conv_id", "place").agg(*(F.sum(c).alias(c) for c in SUMS))
    at = members.filter(F.col("place") % step == 0).select("conv_id", "place", *NODE)
    return sent.join(at, ["conv_id", "place"]).groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in SUMS))


def _subtree_sums(nodes: DataFrame, members: DataFrame, height: int) -> DataFrame:
    """``SUMS`` over the subtree of every node, itself included."""
    names = nodes.select("conv_id", "depth", *NODE)
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    depth = F.col("depth")
    bands, values, step = [], nodes, 1
    while True:
        span = step * height
        inside = _send_up(values.select("conv_id", "depth", *SUMS), members, depth - depth % span, depth, step)
        bands.append(stored(inside.join(names, NODE), "bands"))
        if deepest < span:
            break
        values, step = bands[-1].filter(depth % span == 0), span
    total = bands.pop()
    while bands:
        inside, below = bands.pop(), step
        step //= height
        complete = total.filter(depth > 0).select("conv_id", "depth", *SUMS)
        sent = _send_up(complete, members, depth - below + step, depth - step, step)
        between = inside.filter(depth % below != 0).unionByName(sent.join(names, NODE))
        summed = between.groupBy(*NODE, "conv_id", "depth").agg(*(F.sum(c).alias(c) for c in SUMS))
        total = stored(summed.unionByName(total), "sums")
    return total.select(*NODE, *SUMS)


def _end_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at a node, as a stream of sorted pieces."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for p1, p2, ids in zip(batch["p1"], batch["p2"], batch["ids"], strict=True):
                if (p1, p2) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (p1, p2), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    ends = members.filter("place = length").groupBy(*NODE, F.shiftright("conv_id", 10).alias("piece"))
    ends = ends.agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return ends.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInPandas(digest, "p1 long, p2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, height: int = 32) -> DataFrame:
    """One row per node, from ``turns`` as :func:`placed` returns them.

    conv_id is the smallest member, n_convs the number of members, parent_conv_id the
    parent's conv_id (null for the root). n_leaves counts the childless nodes of the subtree,
    saved_tokens the bytes that its nodes' members repeat. ends_sha256 covers the members that end here. The root
    stands for all conversations; without any there are no rows.
    """
    members = _memberships(turns)
    ends = F.sum((F.col("place") == F.col("length")).cast("long"))
    grouped = members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("place").alias("depth"),
        F.count("*").alias("n_convs"),
        (ends == F.count("*")).cast("long").alias("n_leaves"),
        ((F.count("*") - 1) * F.min("size")).alias("saved_tokens"),
        F.min("q1").alias("q1"),
        F.min("q2").alias("q2"),
    )
    nodes = stored(grouped, "nodes")
    above = [F.col("q1").alias("p1"), F.col("q2").alias("p2")]
    children = nodes.filter("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.drop(*SUMS).join(_subtree_sums(nodes, members, height), NODE)
    whole = whole.join(children, NODE, "left").join(_end_digests(members), NODE, "left").join(parents, ["q1", "q2"])
    return whole.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        *SUMS,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def conversation_trie(conversations: DataFrame, height: int = 32) -> DataFrame:
    """The trie of a table of turns (conv_id, turn, role, text); rows without conv_id belong to no conversation."""
    return prefix_trie(placed(turn_prints(conversations)), height)
