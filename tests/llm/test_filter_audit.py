"""The audit of small tables against running every order of filters row by row."""

from collections import Counter
from itertools import permutations

from evidentia.llm import filter_audit
from tests.llm import brute


def replayed(rows, labels):
    """{(part, order, step): counts} by applying the filters one after the other."""

    def failed(i, text):
        words = brute.WORD.findall(text)
        return {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in rows),
        }

    all_rows = [(s or "", failed(i, t or ""), labels.get(i, (0, 0))) for i, t, s, _ in rows]
    out = {}
    for part in {r[0] for r in all_rows}:
        mine = [r[1:] for r in all_rows if r[0] == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                lost = [r for r in left if r[0][name]]
                left = [r for r in left if not r[0][name]]
                shapley[name] += len(lost)
                redundant = sum(f[name] for f, _ in mine) - len(lost)
                unique = sum(f[name] and sum(f.values()) == 1 for f, _ in mine)
                good, toxic = (sum(label[k] for _, label in lost) for k in (0, 1))
                out[part, "".join(order), step] = [len(left), len(lost), redundant, unique, good, toxic]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


def test_audit_equals_replaying_every_order(spark):
    texts = brute.corpus(3) + ["a b " * 300, "One Two " + "word " * 199, " ".join(map(str, range(250))), "50 % #1"]
    rows = [(i if i % 10 else None, t, ("b", "a", None)[i % 3], 0) for i, t in enumerate(texts)]
    rows += [rows[5], (3, "another text of the same id", "b", 0)]
    labels = {i: (i % 2, i % 3 == 0) for i in range(1, 60, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, failed int").repartition(4)
    marks = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()] + [(1, None, None)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.document_failures(docs, marks)).collect()
    assert len(got) == 3 * 600
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == replayed(rows, labels)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.document_failures(docs, marks)).collect() == []
