"""Approximate nearest neighbours with a robust-pruned directed graph a shard.

Vectors are inserted in blocks. A greedy search from fixed entries proposes
neighbours; pruning keeps a candidate only if no kept neighbour is nearer to it
by the factor ``relax``, which leaves a few diverse edges. Queries run a beam
search in every shard, and the best of all shards win.

Equal vectors are indexed once, with their smallest ids, so crowds of copies
neither cut the graph apart nor gather in one shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEGREE = 32
SHARD_ROWS = 4_000
QUERY_ROWS = 500
INSERT_ROWS = 250


Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]


def beam_search(measure: Measure, n_queries: int, graph: np.ndarray, entries: np.ndarray, beam: int) -> np.ndarray:
    """The best ``beam`` nodes that greedy search finds for each query, nearest first; -1 pads.

    ``measure(queries, nodes)`` gives the squared distances of some queries to a row of nodes each.
    """
    row = np.arange(n_queries)
    seen = np.zeros((n_queries, len(graph)), bool)  # the last column takes the padding
    nodes = np.full((n_queries, beam), -1)
    start = entries[:beam]
    nodes[:, : len(start)] = start
    seen[:, start] = True
    far = np.where(nodes < 0, np.inf, measure(row, nodes))
    open_ = nodes >= 0
    while True:
        rank = np.where(open_, far, np.inf)
        best = rank.argmin(1)
        at = np.flatnonzero(np.isfinite(rank[row, best]))
        if not len(at):
            return np.take_along_axis(nodes, np.argsort(far, axis=1, kind="stable"), 1)
        open_[at, best[at]] = False
        found = graph[nodes[at, best[at]]]
        found = np.where(seen[at[:, None], found], -1, found)
        seen[at[:, None], found] = True
        all_nodes = np.concatenate((nodes[at], found), axis=1)
        all_far = np.concatenate((far[at], np.where(found < 0, np.inf, measure(at, found))), axis=1)
        all_open = np.concatenate((open_[at], found >= 0), axis=1)
        keep = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        nodes[at], far[at], open_[at] = (np.take_along_axis(x, keep, 1) for x in (all_nodes, all_far, all_open))


def robust_prune(table: np.ndarray, own: np.ndarray, nodes: np.ndarray, relax: float = 1.2) -> np.ndarray:
    """At most DEGREE diverse neighbours for each of the nodes ``own`` among its row of candidates.

    ``table`` holds the squared distances between the shard's nodes.
    """
    far = np.where((nodes < 0) | (nodes == own[:, None]), np.inf, table[own[:, None], nodes])
    row, out = np.arange(len(own)), np.full((len(own), DEGREE), -1)
    for k in range(DEGREE):
        best = far.argmin(1)
        live = np.isfinite(far[row, best])
        if not live.any():
            break
        chosen = nodes[row, best]
        out[live, k] = chosen[live]
        far[relax**2 * table[chosen[:, None], nodes] <= far] = np.inf
        far[row, best] = np.inf
    return out


def build_graph(points: np.ndarray, beam: int = 48) -> tuple[np.ndarray, np.ndarray]:
    """(graph, entries): neighbours of each node, padded with -1, and where searches start."""
    n = len(points)
    norm = np.einsum("nd,nd->n", points, points)
    table = np.maximum(0, norm[:, None] + norm - 2 * points @ points.T)
    order = np.random.default_rng(7).permutation(n)
    graph = np.full((n + 1, DEGREE), -1)
    entries = order[: min(n, 16)]
    for start in range(0, n, INSERT_ROWS):
        own = order[start : start + INSERT_ROWS]
        near = np.broadcast_to(own, (len(own), len(own)))  # nodes of one block don't see each other in the graph yet
        if start:
            found = beam_search(lambda q, nodes, own=own: table[own[q][:, None], nodes], len(own), graph, entries, beam)
            near = np.concatenate((found, near), axis=1)
        graph[own] = robust_prune(table, own, near)
        # every edge also leads back; a node with too many is pruned again
        source, target = np.repeat(own, DEGREE), graph[own].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        node, first, times = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(node), max(DEGREE, times.max(initial=0))), -1)
        back[np.repeat(np.arange(len(node)), times), np.arange(len(target)) - np.repeat(first, times)] = source
        merged = np.sort(np.concatenate((graph[node], back), axis=1), axis=1)
        merged[:, 1:][merged[:, 1:] == merged[:, :-1]] = -1
        merged = -np.sort(-merged, axis=1)
        full = merged[:, DEGREE] >= 0
        graph[node[~full]] = merged[~full, :DEGREE]
        graph[node[full]] = robust_prune(table, node[full], merged[full])
    return graph, entries


class ShardIndex:
    """The graph over the distinct vectors of a shard, each with its ids."""

    def __init__(self, vectors: np.ndarray, ids: pd.Series, k: int):
        self.k, self.vectors, self.points = k, vectors, vectors.astype(np.float32)
        self.graph, self.entries = build_graph(self.points)
        self.ids = np.full((len(vectors), k + 1), -1, np.int64)
        for i, own in enumerate(ids):
            self.ids[i, : len(own)] = own

    def search(self, own: np.ndarray, wanted: np.ndarray, beam: int) -> pd.DataFrame:
        """(query_id, vec_id, score): the ``k`` nearest that a beam search finds for the vectors ``wanted`` with the ids ``own``."""
        k, asked = self.k, wanted.astype(np.float32)

        def measure(q: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            gap = self.points[nodes] - asked[q][:, None, :]
            return np.einsum("qnd,qnd->qn", gap, gap)

        found = beam_search(measure, len(own), self.graph, self.entries, beam)[:, : 2 * k + 2]
        gap = self.vectors[found] - wanted[:, None, :]
        far = np.where(found < 0, np.inf, np.sqrt((gap * gap).sum(2)))
        near = np.where(found[:, :, None] < 0, -1, self.ids[found]).reshape(len(own), -1)
        far = np.repeat(far, k + 1, axis=1)
        far[(near < 0) | (near == own[:, None])] = np.inf
        best = np.lexsort((near, far), axis=1)[:, :k]
        out = pd.DataFrame(
            {
                "query_id": np.repeat(own, best.shape[1]),
                "vec_id": np.take_along_axis(near, best, 1).ravel(),
                "score": np.take_along_axis(far, best, 1).ravel(),
            }
        )
        return out[np.isfinite(out["score"])]


def usable(vector: str):
    """Vectors with at least one component other than zero, and none null, infinite or not a number."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(base: DataFrame, queries: DataFrame, k: int = 10, beam: int = 96) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found of ``base`` for each row of ``queries``.

    Both have columns vec_id and embedding. The score is the Euclidean distance
    in double precision; ties go to the smaller id. A row is no neighbour of its
    own id. Unusable vectors take no part, repeated rows count once, and vectors
    are compared with those of their own length only.
    """
    def clean(rows: DataFrame) -> DataFrame:
        kept = rows.select("vec_id", "embedding").filter(usable("embedding") & F.col("vec_id").isNotNull())
        return kept.withColumn("size", F.size("embedding"))

    first = Window.partitionBy("embedding").orderBy("vec_id")
    rows = clean(base).dropDuplicates(["embedding", "vec_id"]).withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1)
    points = rows.groupBy("embedding", "size").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    shards = max(1, -(-base.count() // SHARD_ROWS))
    points = points.select("size", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asked"), "ids", "embedding")
    asked = clean(queries).dropDuplicates(["vec_id", "embedding"])
    asked = asked.select("size", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asked"), F.array("vec_id").alias("ids"), "embedding")
    # each task meets a shard's points first, then the queries, which stream past the finished graph
    dealt = points.unionByName(asked).repartitionById(shards, F.pmod(F.col("shard") + F.col("size"), F.lit(shards)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held, index = None, [], None
        for batch in batches:
            for (*now, is_query), part in batch.groupby(["size", "shard", "asked"]):
                if now != shard:
                    shard, held, index = now, [], None
                vectors = np.array(part["embedding"].tolist(), np.float64)
                if not is_query:
                    held.append((vectors, part["ids"]))
                    continue
                if held:
                    index, held = ShardIndex(np.concatenate([v for v, _ in held]), pd.concat([i for _, i in held]), k), []
                own = part["ids"].str[0].to_numpy(np.int64)
                for start in range(0, len(own) if index else 0, QUERY_ROWS):
                    yield index.search(own[start : start + QUERY_ROWS], vectors[start : start + QUERY_ROWS], beam)

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        dealt.sortWithinPartitions("size", "shard", "asked")
        .mapInPandas(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest vectors of every vector whose id is divisible by 100, among all others."""
    base = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(base, base.filter(F.col("vec_id") % 100 == 0))
