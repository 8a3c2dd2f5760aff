"""Fingerprints of documents, of edited copies and of their neighbours."""

from evidentia.llm import fingerprints
from tests.llm import brute


def test_edited_copies_and_neighbours(spark, monkeypatch):
    texts = [t or "" for t in brute.corpus(4)]
    docs = spark.createDataFrame([(i * 7, t or None, 1) for i, t in enumerate(texts)], "doc_id long, text string, bucket int")
    dealt = fingerprints.with_next
    monkeypatch.setattr(fingerprints, "with_next", lambda d: dealt(d, rows_in_bucket=9))
    got = {r.doc_id // 7: r for r in fingerprints.edit_resistance(docs.repartition(3)).collect()}
    assert len(got) == len(texts)
    plain = {r.doc_id // 7: r.fingerprint for r in fingerprints.fingerprint_documents(docs).collect()}
    for i, t in enumerate(texts):
        after = texts[(i + 1) % len(texts)]
        edited = t[: len(t) - len(t) // 2] + after[: len(t) // 2]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(t), brute.digest(edited.encode()))
        assert got[i].fingerprint == plain[i]
        assert (got[i].near_next == 1) == (plain[i] == plain[(i + 1) % len(texts)])
        assert 0 <= got[i].near_edited <= 1
    assert all(plain[i] == plain[j] for i in plain for j in plain if texts[i] == texts[j])
    assert len(set(plain.values())) > 0.9 * len(set(texts))


def test_small_edits_keep_most_spots(spark):
    words = brute.corpus(6)[-1].split()[:600]
    changed = [*words[:300], "quite", "new", *words[302:]]
    other = brute.corpus(7)[-1].split()[:600]
    texts = [" ".join(w) for w in (words, changed, other)]
    spots = fingerprints.spot_sets(*fingerprints._joined(texts))
    one = [(spots[0][spots[0] == i] * 0, spots[1][spots[0] == i]) for i in range(3)]
    assert fingerprints.likeness(one[0], one[1], 1)[0] > 0.8
    assert fingerprints.likeness(one[0], one[2], 1)[0] < 0.1


def test_single_and_empty_tables(spark):
    one = spark.createDataFrame([(None, "a b c d")], "doc_id long, text string")
    row = fingerprints.edit_resistance(one).first()
    assert (row.n_chars, row.near_next) == (7, 1.0)
    assert fingerprints.edit_resistance(one.limit(0)).collect() == []
