"""Document fingerprints from spot signatures.

A spot is an anchor and the chain of content words that follows it. Anchors are
common words, the start of the text, and a fixed share of all other words, so
that texts without common words have spots too. The set of spots resists small
edits and ignores layout. Two fingerprints are compared by Jaccard similarity,
and only if their lengths allow the similarity asked for.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia.llm.arrays import SLICE_BYTES, mix, text_slices, word_tokens
from evidentia.llm.features import LOWER

# frequent function words of English, German, French and Spanish
COMMON = (
    "the of and to in is was that der die und das ist nicht mit von "
    "le la les et des est dans que el los las y es por con para"
).split()
CHAIN = 2
ANCHOR_SHARE = 16
_WORDS = np.frombuffer("".join(COMMON).encode(), np.uint8)
_ENDS = np.concatenate(([0], np.cumsum([len(w) for w in COMMON])))
_COMMON = np.sort(word_tokens(_WORDS, _ENDS).all_prints(1))


def spot_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, 32-bit spot) of every distinct spot, in order."""
    words = word_tokens(LOWER[data], offsets)
    first, prints = words.first, words.all_prints(1)
    common = np.isin(prints, _COMMON)
    content = np.flatnonzero(~common)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    anchors = np.flatnonzero(common | (prints % np.uint64(ANCHOR_SHARE) == 0))
    some = np.flatnonzero(np.diff(first))
    owner = np.concatenate((text[anchors], some))
    value = np.concatenate((prints[anchors], np.ones(len(some), np.uint64)))
    follows = np.searchsorted(content, np.concatenate((anchors + 1, first[some])))
    chained = np.zeros(len(owner), bool)
    for k in range(CHAIN):
        at = follows + k
        inside = at < len(content)
        inside[inside] = text[content[at[inside]]] == owner[inside]
        word = np.zeros(len(owner), np.uint64)
        word[inside] = prints[content[at[inside]]]
        value = mix(value + word)
        chained |= inside
    # a text of common words only is one spot
    bare = ~chained & (np.arange(len(owner)) >= len(anchors))
    value[bare] = words.prints(first[owner[bare]], first[owner[bare] + 1])
    kept = chained | bare
    both = np.unique(owner[kept].astype(np.uint64) << np.uint64(32) | value[kept] >> np.uint64(32))
    return (both >> np.uint64(32)).astype(np.int64), (both & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def likeness(
    a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int, least: float = 0.0
) -> np.ndarray:
    """Jaccard similarity of sets i of ``a`` and ``b`` for i below ``n``; two empty sets are alike.

    Pairs whose lengths rule out ``least`` are not compared and get 0.
    """
    sizes = [np.bincount(text, minlength=n)[:n] for text, _ in (a, b)]
    near = np.minimum(*sizes) >= least * np.maximum(*sizes)
    keys = []
    for text, spot in (a, b):
        inside = (text >= 0) & (text < n)
        inside[inside] = near[text[inside]]
        keys.append(text[inside].astype(np.uint64) << np.uint64(32) | spot[inside])
    shared = np.bincount((np.intersect1d(*keys, assume_unique=True) >> np.uint64(32)).astype(np.int64), minlength=n)
    union = sizes[0] + sizes[1] - shared
    return np.where(union == 0, 1.0, shared / np.maximum(1, union))


def _strings(spots: tuple[np.ndarray, np.ndarray], n: int) -> list[str]:
    """Each set as text: its spots in order, in base 64."""
    body = spots[1].astype(">u4").tobytes()
    ends = np.searchsorted(spots[0], np.arange(n + 1)) * 4
    return [base64.b64encode(body[a:b]).decode() for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    _, data, offsets = next(text_slices(pa.array(texts, pa.large_string()), 1 << 62))
    return data, offsets


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``fingerprint``; null and empty texts have the empty one."""

    @F.arrow_udf("string")
    def fingerprint(text: pa.Array) -> pa.Array:
        return pa.array([s for _, data, offsets in text_slices(text) for s in _strings(spot_sets(data, offsets), len(offsets) - 1)], pa.string())

    return docs.withColumn("fingerprint", fingerprint("text"))


def with_next(docs: DataFrame, rows_in_bucket: int = 5_000) -> DataFrame:
    """``docs`` (doc_id, text) dealt into buckets of neighbouring ids, each closed by the first document of the next.

    Columns bucket and closing are added. The last bucket is closed by the first
    document of all. Null ids come first.
    """
    n = docs.count()
    cuts = max(0, min(10_000, n // rows_in_bucket))
    shares = [k / (cuts + 1) for k in range(1, cuts + 1)]
    edges = docs.agg(F.percentile_approx("doc_id", shares, 100_000).alias("e")).first().e if cuts else []
    edges = np.unique(np.array(edges or [], np.int64))

    def bucket_of(ids: pa.Array) -> np.ndarray:
        return np.searchsorted(edges, ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), "right")

    @F.arrow_udf("long")
    def bucket(ids: pa.Array) -> pa.Array:
        return pa.array(bucket_of(ids))

    lowest = F.min(F.coalesce("doc_id", F.lit(-(2**63))))
    heads = sorted(docs.select("doc_id", bucket("doc_id").alias("b")).groupBy("b").agg(lowest.alias("id")).collect())
    closes = {h.id: heads[k - 1].b for k, h in enumerate(heads)}

    @F.arrow_udf("array<long>")
    def places(ids: pa.Array) -> pa.Array:
        keys = ids.fill_null(np.iinfo(np.int64).min).to_pylist()
        return pa.array([[b, closes[i]] if i in closes else [b] for i, b in zip(keys, bucket_of(ids).tolist(), strict=True)], pa.list_(pa.int64()))

    return docs.select("doc_id", "text", F.posexplode(places("doc_id")).alias("closing", "bucket"))


def edit_resistance(docs: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with that of an edited copy and of the next document by id.

    The edited copy has its last half replaced by the start of the next document.
    Null texts count as empty; repeated ids follow one another in text order.
    """

    def compare(texts: list[str]) -> list[pa.Array]:
        n = len(texts) - 1
        edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(texts, texts[1:], strict=False)]
        own, other = spot_sets(*_joined(texts)), spot_sets(*_joined(edited))
        following = (own[0][own[0] > 0] - 1, own[1][own[0] > 0])
        return [
            pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array(_strings(own, n)),
            pa.array(_strings(other, n)),
            pa.array(likeness(own_part(own, n), other, n)),
            pa.array(likeness(own_part(own, n), following, n)),
        ]

    def own_part(spots: tuple[np.ndarray, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        return spots[0][spots[0] < n], spots[1][spots[0] < n]

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "closing"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            sizes = np.cumsum(pa.compute.binary_length(table["text"]).fill_null(0).to_numpy())
            start = 0
            while start < len(table) - 1:
                done = sizes[start - 1] if start else 0
                stop = min(len(table) - 1, max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES))))
                texts = table["text"].slice(start, stop - start + 1).fill_null("").to_pylist()
                rows = table.slice(start, stop - start)
                columns = [rows["doc_id"].combine_chunks(), *compare(texts), rows["closing"].combine_chunks()]
                yield pa.RecordBatch.from_arrays(columns, names)
                start = stop
            held = table.slice(len(table) - 1).to_batches()[0] if len(table) else held

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, closing int"
    )
    order = ["bucket", "closing", F.col("doc_id").asc_nulls_first(), "text"]
    dealt = with_next(docs.select("doc_id", "text")).repartition("bucket").sortWithinPartitions(*order)
    return dealt.select("doc_id", "text", "closing").mapInArrow(run, schema).filter("closing = 0").drop("closing")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited copy, and how alike they and the next document's are."""
    return edit_resistance(spark.read.parquet(f"{sf_dir}/documents.parquet"))
