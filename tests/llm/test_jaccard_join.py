"""Groups of near duplicates against comparing all pairs."""

import random

import pytest

from evidentia.llm import jaccard_join
from tests.llm import brute


def groups(texts):
    sets = []
    for t in texts:
        w = brute.WORD.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                label[y] = x
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def edited(r, words, n):
    words = list(words)
    for _ in range(n):
        k = r.randrange(len(words))
        words[k : k + r.randint(0, 1)] = [f"w{r.randrange(10**6)}"] * r.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    r = random.Random(seed)
    texts = brute.corpus(seed)
    for size in (5, 6, 8, 9, 10, 11, 12, 15, 30, 90, 200):
        base = [f"v{r.randrange(10**6)}" for _ in range(size)]
        texts += [edited(r, base, r.randint(0, 1 + size // 30)) for _ in range(12)]
        texts.append(" ".join(base).upper())
    common = " ".join(f"c{i}" for i in range(40))
    texts += [f"{common} {edited(r, [str(i)] * 12, 9)}" for i in range(25)]
    texts += ["one", "a b c", "A  b\nC", "a b"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in jaccard_join.near_duplicate_groups(docs).collect()}
    assert got == dict(enumerate(groups(texts)))


def test_empty_table(spark):
    assert jaccard_join.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
