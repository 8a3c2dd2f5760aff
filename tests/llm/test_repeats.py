"""Repeated passages of bytes and of words, against plain counting of all windows."""

import numpy as np
import pytest

from evidentia.llm import repeats
from evidentia.llm.arrays import byte_tokens, word_tokens
from evidentia.llm.suffix_dedup import COVER, PERIOD, remove_repeated_bytes, repeated_suffixes
from evidentia.llm.substring_dedup import remove_repeated_words
from tests.llm import brute


def rows(spark, texts, slices=3):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, key int").repartition(slices)


def found(df):
    return {r.doc_id: (bytes(r.repeats.kept), r.repeats.tokens, r.repeats.removed, r.repeats.spans) for r in df.collect()}


def test_bytes_covered_by_repeats_go(spark):
    texts = brute.corpus()
    bodies = [(t or "").encode() for t in texts]
    want = {i: (bytes(k), len(b), n, s) for i, (b, (k, n, s)) in enumerate(zip(bodies, brute.without_repeats(bodies, 200), strict=True))}
    got = remove_repeated_bytes(rows(spark, texts))
    assert got.columns == ["doc_id", "text", "key", "repeats"]
    assert found(got) == want


def test_words_covered_by_repeats_go(spark):
    texts = brute.corpus(8)
    words = [brute.WORD.findall(t or "") for t in texts]
    want = {i: (" ".join(k).encode(), len(w), n, s) for i, (w, (k, n, s)) in enumerate(zip(words, brute.without_repeats(words, 35), strict=True))}
    assert found(remove_repeated_words(rows(spark, texts))) == want


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_many_middles_between_equal_ends():
    middles = [bytes([65 + i % 26, 65 + i // 26]) * 70 for i in range(40)]
    blobs = [b"<" * 40 + m + b">" * 40 for m in [*middles, middles[3], middles[30]]]
    data = np.frombuffer(b"".join(blobs), np.uint8)
    first = np.arange(len(blobs) + 1) * 220
    hit = repeated_suffixes(byte_tokens(data, first), first[:-1], 220)
    assert np.flatnonzero(hit).tolist() == [3, 30, 40, 41]


@pytest.mark.parametrize(("operator", "tokenize", "window", "gram"), [(remove_repeated_bytes, byte_tokens, 200, 48), (remove_repeated_words, word_tokens, 35, 8)])
def test_no_bucket_grows_with_a_common_phrase(spark, monkeypatch, operator, tokenize, window, gram):
    # made-up texts: one phrase in all of them, between words of their own; some also share more around it
    monkeypatch.setattr(repeats, "COMMON", 20)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 1 << 12)
    rng = np.random.default_rng(3)
    phrase = "all rights reserved by the owners of this page and its parts in every land"
    longer = " ".join(f"more{i}" for i in range(60))
    texts = []
    for i in range(300):
        before, after = (" ".join(f"w{x}" for x in rng.integers(0, 10**6, 50)) for _ in range(2))
        texts.append(f"{before} {phrase} {longer if i % 7 == 0 else ''} {after}")
    docs = rows(spark, texts)
    dealt = repeats.dealt_windows(docs.select("text", repeats.text_key().alias("key")), tokenize, window, gram)
    held = dealt.filter("length(packed) > 0").groupBy("bucket").count().agg({"count": "max"}).first()[0]
    assert (held or 0) <= 20

    parts = [t.encode() if operator is remove_repeated_bytes else brute.WORD.findall(t) for t in texts]
    want = {i: (n, s) for i, (_, n, s) in enumerate(brute.without_repeats(parts, window))}
    assert {i: x[2:] for i, x in found(operator(docs)).items()} == want
    assert sum(n for n, _ in want.values()) > 0
