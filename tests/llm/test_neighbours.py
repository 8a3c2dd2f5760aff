"""Graph search against brute force."""

import math

import numpy as np

from evidentia.llm import neighbours


def brute(rows, queries, k):
    ok = {(i, tuple(v)) for i, v in rows if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    out = {}
    for q, v in {(i, v) for i, v in ok if i in queries}:
        far = sorted((math.dist(v, w), i) for i, w in ok if i != q and len(w) == len(v))
        out[q] = far[:k]
    return out


def test_recall_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    r = np.random.default_rng(3)
    centres = r.normal(size=(12, 16))
    points = (centres[r.integers(0, 12, 1800)] + 0.3 * r.normal(size=(1800, 16))).astype(np.float32).astype(float)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(2000 + i, rows[7][1]) for i in range(60)]
    rows += [(3000, None), (3100, [0.0] * 16), (3200, [None] * 16), (3300, [float("nan")] * 16), (3400, [1.0, 2.0]), (40, rows[40][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", neighbours.F.lit(0))
    wanted = {i for i, _ in rows if i % 20 == 0}
    got = {}
    for x in neighbours.nearest(df, df.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x.score, x.vec_id))
    want = brute(rows, wanted, 10)
    assert {q for q in want if want[q]} == set(got)
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in got)
    assert hits >= 0.95 * sum(len(want[q]) for q in got)
    assert np.allclose(got[2000], want[2000])
    assert all(len(got[q]) == len(want[q]) and got[q] == sorted(got[q]) for q in got)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(none, none).collect() == []


def test_queries_of_all_shards_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 20)
    points = np.random.default_rng(5).normal(size=(2000, 8)).astype(np.float32).astype(float).tolist()
    df = spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<float>")
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "100k")
    try:
        got = neighbours.nearest(df, df.filter("vec_id % 10 = 0")).collect()
    finally:
        spark.conf.unset(limit)
    assert len(got) == 2000
