"""The stages together on tables with odd rows."""

import os

import pytest

import corpus_pipeline

HAS_MODEL = os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model"))


@pytest.mark.skipif(not HAS_MODEL, reason="no tokenizer model in TOKENIZER_DIR")
def test_each_stage_takes_effect(spark, odd_base):
    docs = spark.read.parquet(f"{odd_base}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, odd_base).checkpoint()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.dtypes == docs.dtypes
        docs = result
        counts.append(docs.count())
        if name == "n-gram Jaccard join":
            assert docs.groupBy("doc_id", "text").count().filter("count > 1").count() == 0
    assert counts[0] > counts[1] > counts[2] >= counts[3] and counts[4] == counts[5] > 0
    assert docs.filter("size(pieces) = 0").count() == 0


def test_one_of_each_group_whatever_the_ids(spark):
    # made-up texts of numbered words; a near copy differs in its last word
    def text(k, end="end"):
        return " ".join(f"t{k}w{i}" for i in range(60)) + f" {end}"

    rows = [(7, text(0)), (7, text(1)), (7, text(2)), (7, text(2)), (-3, text(2, "copy")), (9, text(1, "copy"))]
    rows += [(None, text(3)), (None, text(3, "copy")), (None, text(0, "copy")), (None, text(4)), (1, ""), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    third = [r for r in got if r[1].startswith("t3w")]
    assert len(third) == 1 and third[0] in rows
    want = [(7, text(0)), (7, text(1)), (-3, text(2, "copy")), (None, text(4)), (1, ""), (2, "")]
    assert sorted(map(str, got)) == sorted(map(str, want + third))


def test_only_split_characters_go_with_a_passage(spark):
    shared = "".join(chr(0x4E00 + i) for i in range(100))  # 300 bytes, three a character
    texts = [f"\ufffd one {shared}\u4e71", f"two {shared}\u4e72 \ufffd", "no passage \ufffd"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert got == {0: "\ufffd one", 1: "two \ufffd", 2: "no passage \ufffd"}
