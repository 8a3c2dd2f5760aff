"""Plain single-machine versions of corpus operators, for comparison on small rows."""

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(sequences, size):
    """(kept items, removed, spans) of each sequence: items covered by a window that starts anywhere else go."""
    windows = Counter(tuple(s[i : i + size]) for s in sequences for i in range(len(s) - size + 1))
    out = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - size + 1):
            if windows[tuple(s[i : i + size])] > 1:
                gone[i : i + size] = [True] * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append(([x for x, g in zip(s, gone, strict=True) if not g], sum(gone), spans))
    return out


def digest(body: bytes) -> str:
    return hashlib.sha256(body).hexdigest()


def corpus(seed: int = 5, n: int = 60):
    """Made-up texts: shared passages, copies, near copies, periodic, blank, missing and long ones."""
    import random

    r = random.Random(seed)

    def text(k):
        return " ".join("".join(r.choice("abcdefghié") for _ in range(r.randint(1, 8))) for _ in range(k))

    passages = [text(50) for _ in range(3)]
    texts = [text(r.randint(0, 120)) for _ in range(n)]
    texts += [f"{text(30)} {r.choice(passages)}\n{text(20)}" for _ in range(n // 2)]
    texts += [texts[3]] * 4 + [texts[-1] + " tail", "ab " * 150, "x" * 900, "ab " * 90, "", None, None, " \t\n ", "one", "one"]
    texts.append(text(3000) + " " + passages[0])
    return texts
