"""Source targets and taken words, worked out again in plain Python."""

from evidentia.llm.mixing import fair_queue, mixed_documents
from tests.llm import brute


def targets(sizes, weights=(3, 1, 2)):
    """Share 150 % of all sizes by weight, again and again, until no source exceeds twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            return out | share
        for s in over:
            out[s] = 2 * sizes[s]
            left -= out[s]
        open_ -= over


def test_sources_get_their_targets(spark):
    texts = brute.corpus(2)
    sources = ["b", "a", None, "é", "Z", "a", "a"]
    rows = [(i if i % 9 else None, t, sources[i % 7], 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int").repartition(3)
    got = fair_queue(docs).select("source", "text", "queue.*").collect()
    assert len(got) == len(rows)
    sizes = {s: sum(len(brute.WORD.findall(t or "")) for _, t, x, _ in rows if x == s) for s in set(sources)}
    want = targets(sizes)
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert all(r.source_size == size and abs(r.target - want[source]) < 1e-6 for r in own)
        assert all(r.size == len(brute.WORD.findall(r.text or "")) and 0 <= r.taken <= 2 * r.size for r in own)
        assert sum(r.taken for r in own) == int(want[source] + 1e-6)
    again = fair_queue(docs.repartition(5)).select("text", "queue.taken").collect()
    assert sorted((r.text or "", r.taken) for r in got) == sorted((r.text or "", r.taken) for r in again)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {r.text for r in mixed.collect()} <= {t for t in texts if t and t.split()}


def test_a_source_of_one_long_document_stays(spark):
    rows = [(1, "a", "long " * 1000)] + [(i, "b", "word " * 10) for i in range(2, 8)] + [(9, "c", "some " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixed_documents(docs, weights=[1, 9, 9], budget=0.2).collect()
    assert {r.source for r in mixed} == {"a", "b", "c"}


def test_tables_without_words(spark):
    schema = "doc_id long, text string, source string"
    assert fair_queue(spark.createDataFrame([], schema)).collect() == []
    assert fair_queue(spark.createDataFrame([(1, None, "a"), (2, "", None)], schema)).select("queue.taken").collect() == [(0,), (0,)]
    assert mixed_documents(spark.createDataFrame([(1, "", "a")], schema)).collect() == []
