"""Link documents whose sets of word n-grams are alike, by a size-aware heavy-light join.

Equal sets are one node from the start. For small sets, all subsets large enough
to be an intersection are enumerated; two sets are linked when they share one
that is large enough for both. For large sets, inverted lists are scanned: under
one order of all n-grams, rare ones first, two linked sets share an n-gram among
the first quarter of each. N-grams that occur once need no list, so most
documents enter none. The boundary is the size up to which a set has fewer
subsets than list entries and n-grams to check.

Groups of near copies would fill lists with pairs. So each node is first checked
against one centre of its lists, and linked nodes become one component. Then
only pairs across components are left, and those are checked without exception.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evidentia.llm.arrays import Tokens, mix, order_within, spread, text_slices, word_tokens
from evidentia.llm.bitfilter import bit_filter, may_hold
from evidentia.llm.components import components
from evidentia.llm.features import LOWER
from evidentia.llm.stored import discard, stored

WORDS = 5
HEAVY = 16
STAR_ROUNDS = 2


def _deletions(size: int) -> int:
    """How many members a set may lack in its intersection with a linked set."""
    return size // 4


def _subset_boundary() -> int:
    """Largest size whose subsets cost less than its list entries and a check of its members."""
    size = 1
    while sum(comb(size + 1, k) for k in range(_deletions(size + 1) + 1)) <= _deletions(size + 1) + 1 + size + 1:
        size += 1
    return size


BOUNDARY = _subset_boundary()


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprints, first of each text): distinct n-grams of words, sorted within a text.

    A text with fewer words has one member, the whole sequence; one without words has none.
    """
    words: Tokens = word_tokens(LOWER[data], offsets)
    n = np.diff(words.first)
    length = np.minimum(n, WORDS)
    text, place = spread(np.where(n > 0, n - length + 1, 0))
    start = words.first[text] + place
    prints = words.prints(start, start + length[text])
    order = order_within(text, prints)
    text, prints = text[order], prints[order]
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(prints) != 0)
    return prints[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def _nodes(prints: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A fingerprint of each whole set, as signed number."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(prints), dtype=np.uint64)))
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(0)):
            prints, first = shingle_sets(data, offsets)
            yield batch, row, prints, first, _nodes(prints, first)


def _distinct_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(member, its set, node of each set, size of each set), without empty sets and repeats within a slice."""
    for _, _, prints, first, node in _sets(batches):
        once = np.unique(node, return_index=True)[1]
        once = once[np.diff(first)[once] > 0]
        sizes = np.diff(first)[once]
        group, place = spread(sizes)
        yield prints[first[once][group] + place], group, node[once], sizes


def _frequencies(docs: DataFrame) -> DataFrame:
    """(member, heavy): fingerprints, cut to 40 bits, that occur in more than one set; heavy ones in at least HEAVY."""
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, _, _, _ in _distinct_sets(batches):
            value, times = np.unique(members, return_counts=True)
            value = np.repeat(value, np.minimum(times, HEAVY))
            cuts = np.searchsorted(value >> np.uint64(32), (np.arange(buckets + 1) << 32) // buckets)
            packed = np.ascontiguousarray(value.astype(">u8")).view(np.uint8).reshape(-1, 8)[:, :5]
            bodies = [packed[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array(bodies, pa.binary())], ["bucket", "packed"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        body = b"".join(x for batch in batches for x in batch.column(1).to_pylist())
        wide = np.zeros((len(body) // 5, 8), np.uint8)
        wide[:, 3:] = np.frombuffer(body, np.uint8).reshape(-1, 5)
        value = np.sort(wide.view(">u8").ravel().astype(np.int64))
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(value)), bool), np.diff(value) != 0)))
        times = np.diff(np.append(first, len(value)))
        value, times = value[first][times > 1], times[times > 1]
        yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(times >= HEAVY)], ["member", "heavy"])

    dealt = docs.select("text").mapInArrow(deal, "bucket int, packed binary").repartition("bucket")
    return dealt.mapInArrow(count, "member long, heavy boolean")


def _subset_links(small: DataFrame) -> DataFrame:
    """Links (a, b) among sets up to the boundary: a shared subset large enough for both.

    ``small`` has the sets as node and members, packed.
    """

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, bodies = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            sizes = np.array([len(x) // 8 for x in bodies], np.int32)
            for size in range(1, BOUNDARY + 1):
                at = np.flatnonzero(sizes == size)
                rows = mix(np.frombuffer(b"".join(bodies[i] for i in at), np.uint64).reshape(-1, size))
                for kept in range(size - _deletions(size), size + 1):
                    for left in combinations(range(size), kept):
                        subset = mix(rows[:, left].sum(1, dtype=np.uint64)).view(np.int64)
                        columns = [subset, np.full(len(at), kept, np.int32), node[at], sizes[at]]
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["subset", "kept", "node", "size"])

    rows = small.mapInArrow(subsets, "subset long, kept int, node long, size int")
    # if two owners are linked by a subset, the smallest owner is linked with both
    least = rows.groupBy("subset", "kept").agg(F.min(F.struct("size", "node")).alias("least"))
    linked = (F.col("node") != F.col("least.node")) & (7 * F.col("kept") >= 3 * (F.col("size") + F.col("least.size")))
    return rows.join(least, ["subset", "kept"]).filter(linked).select(F.col("node").alias("a"), F.col("least.node").alias("b")).distinct()


def _list_entries(docs: DataFrame) -> DataFrame:
    """(member, node, size, shared, rest): entries of the inverted lists of larger sets.

    ``shared`` bounds how many members of the set occur in any other, ``rest``
    counts the members from this one on in the common order.
    """
    found = stored(_frequencies(docs), "frequencies")
    repeated, heavy = bit_filter(found, "member"), bit_filter(found.filter("heavy"), "member")
    least = BOUNDARY + 1 - _deletions(BOUNDARY + 1)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, group, node, sizes in _distinct_sets(batches):
            short = members >> np.uint64(24)
            listed = may_hold(repeated, short)
            rank = listed.astype(np.uint64) + may_hold(heavy, short)
            order = order_within(group, rank << np.uint64(62) | members >> np.uint64(2))
            place = np.arange(len(order)) - np.searchsorted(group, group)
            at = np.flatnonzero((place <= sizes[group] // 4) & (sizes[group] >= least) & listed[order])
            taken, owner = order[at], group[at]
            shared = np.bincount(group, listed, len(sizes)).astype(np.int32)
            counts = [x.astype(np.int32) for x in (sizes[owner], shared[owner], sizes[owner] - place[at])]
            columns = [members[taken].view(np.int64), node[owner], *counts]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["member", "node", "size", "shared", "rest"])

    return docs.select("text").mapInArrow(entries, "member long, node long, size int, shared int, rest int").distinct()


def _packed_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, members) of the sets in the column node of ``nodes``, members packed."""
    wanted = bit_filter(nodes, "node")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, _, node, sizes in _distinct_sets(batches):
            first = np.concatenate(([0], np.cumsum(sizes)))
            at = np.flatnonzero(may_hold(wanted, node.view(np.uint64)))
            bodies = [members[first[i] : first[i + 1]].tobytes() for i in at]
            yield pa.RecordBatch.from_arrays([pa.array(node[at]), pa.array(bodies, pa.binary())], ["node", "members"])

    found = docs.select("text").mapInArrow(sets, "node long, members binary")
    return found.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _checked(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are linked."""

    @F.arrow_udf("boolean")
    def linked(one: pa.Array, other: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(one, other, strict=True):
            a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * shared >= 75 * (len(a) + len(b) - shared))
        return pa.array(out, pa.bool_())

    left = sets.select(F.col("node").alias("a"), F.col("members").alias("one"))
    right = sets.select(F.col("node").alias("b"), F.col("members").alias("other"))
    return pairs.join(left, "a").join(right, "b").filter(linked("one", "other")).select("a", "b")


def _may_link(a: str, b: str, common: str) -> Column:
    """Whether two sets can be alike when the field ``common`` of either bounds what they share."""
    most = F.least(f"{a}.{common}", f"{b}.{common}")
    return 100 * most >= 75 * (F.col(f"{a}.size") + F.col(f"{b}.size") - most)


def set_links(docs: DataFrame, small: DataFrame) -> DataFrame:
    """Links (a, b) between different sets of ``docs`` that join the same nodes as all links do.

    ``small`` has the sets up to the boundary as node and members.
    """
    links = stored(_subset_links(small), "links")
    own = F.struct("node", "size", "shared", "rest").alias("own")
    every = stored(_list_entries(docs).select("member", own, F.col("node").alias("label")), "entries")
    met = every.groupBy("member").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
    labelled = stored(every.join(met, "member", "left_semi"), "entries")
    discard(every)
    sets = stored(_packed_sets(docs, labelled.select("label").distinct().toDF("node")), "sets")
    for turn in range(STAR_ROUNDS + 1):
        # the set with the fewest members of its own is nearest to the others
        lone = (F.col("own.size") - F.col("own.shared")) / F.col("own.size")
        key = lone if turn == 0 else F.xxhash64(F.lit(turn), "own.node")
        lists = labelled.groupBy("member").agg(
            F.min("label").alias("low"), F.max("label").alias("high"), F.min(F.struct(key.alias("key"), "own", "label")).alias("centre")
        )
        open_ = labelled.join(lists.filter("low != high"), "member")
        if turn < STAR_ROUNDS:
            pairs = open_.filter("label != centre.label").filter(_may_link("own", "centre.own", "shared")).groupBy("own.node", F.col("centre.own.node").alias("other"))
            best = Window.partitionBy("node").orderBy(F.desc("lists"), "other")
            pairs = pairs.agg(F.count("*").alias("lists")).withColumn("place", F.row_number().over(best)).filter("place = 1")
            pairs = pairs.select(F.col("node").alias("a"), F.col("other").alias("b"))
        else:
            # two linked sets meet at the first member that they share, and all others follow it
            one = open_.select("member", "own", "label")
            met = one.join(one.toDF("member", "other", "other_label"), "member").filter("label < other_label").filter(_may_link("own", "other", "rest"))
            pairs = met.select(F.col("own.node").alias("a"), F.col("other.node").alias("b")).distinct()
        pairs = stored(pairs, "pairs")
        links = links.union(stored(_checked(sets, pairs), "links"))
        discard(pairs)
        if turn < STAR_ROUNDS:
            # lists whose sets all have one label stay closed
            known = components(links).withColumnRenamed("label", "found")
            last, moved = labelled, open_.join(known, F.col("own.node") == F.col("node"), "left")
            labelled = stored(moved.select("member", "own", F.coalesce("found", "own.node").alias("label")), "entries")
            discard(last)
    discard(labelled, sets)
    return links


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``; component_id is the smallest doc_id reachable by links, itself included.

    Documents are linked when their sets of distinct 5-word n-grams, ASCII letters
    in lower case, have a Jaccard similarity of 0.75 or more. Null, empty and
    blank texts have no n-grams and link with nothing. Rows with equal texts are
    linked. A null doc_id is larger than any other. doc_id may have any type with an order.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, prints, first, node in _sets(batches):
            size = np.diff(first)
            bodies = [prints[a:b].tobytes() if 0 < b - a <= BOUNDARY else None for a, b in zip(first[:-1], first[1:], strict=True)]
            columns = [batch.column(1).slice(row, len(node)), pa.array(size), pa.array(node), pa.array(bodies, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "__node", "members"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, __node long, members binary"
    ids = stored(docs.select("text", "doc_id").mapInArrow(measure, schema), "sets")
    small = ids.filter("members is not null").select(F.col("__node").alias("node"), "members").dropDuplicates(["node"])
    labels = components(set_links(docs, small)).withColumnRenamed("node", "__node")
    least = ids.filter("n_shingles > 0").groupBy("__node").agg(F.min("doc_id").alias("least")).join(labels, "__node", "left")
    group = F.coalesce("label", "__node")
    smallest = least.groupBy(group.alias("label")).agg(F.min("least").alias("component_id"))
    known = least.select("__node", group.alias("label")).join(smallest, "label").drop("label")
    return ids.join(known, "__node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the size of its set of n-grams and the smallest id of its group of near duplicates."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
