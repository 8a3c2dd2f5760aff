"""The trie of small conversations, worked out again by listing every prefix."""

import hashlib
from collections import Counter, defaultdict

import pytest

from evidentia.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, place int"


def listed(rows):
    """Every node's row, from all prefixes of all conversations."""
    talks = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    members = defaultdict(list)
    for conv, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * (len(node[-1][1].encode()) if node else 0)
    out = Counter()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if talks[c] == node)
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out[convs[0], len(node), parent, len(convs), children[node], leaves[node], saved[node], digest] += 1
    return out


def talks():
    """Made-up chat turns: shared openings, copies, one long conversation, missing turns, roles, texts and ids."""
    rows = [(c, t, ("user", "bot")[t % 2], f"{'é' * (t % 3)}{t * (c % (t + 1))}", 0) for c in range(0, 40) for t in range(c % 7 + 1)]
    rows += [(c, t, "user", f"long {t}", 0) for c, n in ((2000, 45), (1999, 20)) for t in range(n)]
    rows += [(c, None if t == 2 else t, None, None if t else "", 0) for c in (3000, 3001) for t in range(4)]
    return rows + [(None, 1, "user", "of no conversation", 0), (-5, 0, "user", "0", 0)]


@pytest.mark.parametrize(("height", "block"), [(32, 4096), (3, 8)])
def test_trie_equals_all_prefixes(spark, monkeypatch, height, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    rows = talks()
    got = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), height).collect()
    assert Counter(map(tuple, got)) == listed(rows)


def test_ends_of_many_copies_are_hashed_in_order(spark):
    rows = [(c, 0, "user", "same", 0) for c in range(5000)]
    root, leaf = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(7)).orderBy("depth").collect()
    assert (root.n_convs, root.n_children, leaf.saved_tokens) == (5000, 1, 4999 * 4)
    assert leaf.ends_sha256 == hashlib.sha256(",".join(map(str, range(5000))).encode()).hexdigest()


def test_no_conversations(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
