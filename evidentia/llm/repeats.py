"""Find every window of a corpus that occurs more than once, in text order or across texts.

A window is ``window`` consecutive tokens (bytes or words) of one text. Its
minimiser is the smallest fingerprint among its runs of ``gram`` tokens, so
equal windows have equal minimisers. Consecutive windows with one minimiser
travel as one packed string to the minimiser's bucket, where they are sorted.

1. Count the minimisers. One that occurs once holds no repeated window.
2. Send the packed strings of the others. The filter is a bit map of fixed
   size: when it fills up, more strings travel, and results stay the same.
   Strings that a task meets again are known repeats: they are settled on the
   spot, so a passage in a third of all texts sends few strings a task.
3. In each bucket a resolver marks the windows that recur.

A short phrase that many texts share stands in different surroundings, so its
bucket would grow with the corpus. Windows of such common minimisers travel
one by one, as fingerprints without text, and meet only their equals.

Texts are addressed by their digest, so equal texts share one result, and
repeated or missing ids do no harm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evidentia.llm.arrays import Tokens, cut_out, spread, text_slices
from evidentia.llm.bitfilter import bit_filter, may_hold
from evidentia.session import ensure_checkpoint_dir

BLOCK_BYTES = 2 << 20
KNOWN_LIMIT = 1 << 20
COMMON = 4096  # strings of one minimiser that a task may hold together: about a block

Tokenizer = Callable[[np.ndarray, np.ndarray], Tokens]
Resolver = Callable[[Tokens, np.ndarray, int], np.ndarray]


def text_key(column: str = "text"):
    """Digest of a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(column), F.lit(""))))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :]) if width > span else x


def window_starts(first: np.ndarray, window: int) -> np.ndarray:
    """Where windows that stay inside one text start."""
    group, place = spread(np.maximum(0, np.diff(first) - window + 1))
    return first[group] + place


def minimiser_runs(tokens: Tokens, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, minimiser) of each run of windows with one minimiser."""
    starts = window_starts(tokens.first, window)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    grams = tokens.all_prints(gram)
    bits = np.uint64(tokens.count.bit_length())
    place = np.arange(len(grams), dtype=np.uint64)
    low = _sliding_min((grams >> bits << bits) | place, window - gram + 1)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (low[1:] != low[:-1]) | (np.diff(starts) != 1)
    at = np.flatnonzero(new)
    return starts[at], np.diff(np.append(at, len(starts))), grams[low[at] & ((np.uint64(1) << bits) - np.uint64(1))]


def _joined(starts: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``starts``, length) of each run of consecutive windows of one text."""
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(text) != 0)
    at = np.flatnonzero(new)
    return at, np.diff(np.append(at, len(starts)))


class _Copies:
    """Fingerprints of the strings that a task has met; both lists keep the latest only."""

    def __init__(self):
        self.once = self.known = np.zeros(0, np.uint64)

    def meet(self, prints: np.ndarray, note: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(to send, repeated) of each string. Those in ``note`` are remembered from their first copy on.

        A string is sent until two copies are known, so that copies elsewhere and the first one here find it.
        """
        value, head, group, times = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
        settled, again = np.isin(value, self.known), np.isin(value, self.once)
        send = np.zeros(len(prints), bool)
        send[head[~settled]] = True
        repeated = settled | again | (times > 1)
        self.known = np.concatenate((value[repeated & ~settled], self.known))[:KNOWN_LIMIT]
        self.once = np.concatenate((value[~repeated & note[head]], self.once))[:KNOWN_LIMIT]
        return send, repeated[group]


def _repeated_minimisers(texts: DataFrame, tokenize: Tokenizer, window: int, gram: int) -> tuple[Broadcast, Broadcast]:
    """Filters over the minimisers that occur more than once, and over the common ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                value, times = np.unique(minimiser_runs(tokenize(data, offsets), window, gram)[2], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(times)], ["bucket", "times"])

    counts = texts.select("text").mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times"))
    ensure_checkpoint_dir(texts.sparkSession)
    repeated = counts.filter("times > 1").checkpoint()
    return bit_filter(repeated, "bucket"), bit_filter(repeated.filter(F.col("times") > COMMON), "bucket")


def dealt_windows(texts: DataFrame, tokenize: Tokenizer, window: int, gram: int) -> DataFrame:
    """(bucket, key, start, windows, known, packed): windows that may recur, by the bucket where equal ones meet.

    ``known`` windows recur for sure. Rows without packed text recur if their bucket has another such row.
    """
    bits, common = _repeated_minimisers(texts, tokenize, window, gram)
    names = ["bucket", "key", "start", "windows", "known", "packed"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings, singles = _Copies(), _Copies()
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(0)):
                tokens = tokenize(data, offsets)
                start, size, bucket = minimiser_runs(tokens, window, gram)
                open_ = may_hold(bits, bucket)
                start, size, bucket = start[open_], size[open_], bucket[open_]
                prints = tokens.prints(start, start + size + window - 1)
                split = may_hold(common, bucket)
                send, known = strings.meet(prints, split)
                split &= send
                send &= ~split

                group, place = spread(size[split])
                single = start[split][group] + place
                value = tokens.prints(single, single + window)
                alone, found = singles.meet(value, np.ones(len(value), bool))
                found = np.flatnonzero(found & ~known[split][group])
                at, length = _joined(single[found], np.searchsorted(tokens.first, single[found], "right"))
                found = found[at]

                whole = send | known
                bucket = np.where(send, bucket, prints + start.astype(np.uint64))[whole]
                bucket = np.concatenate((bucket, value[found] + single[found].astype(np.uint64), value[alone]))
                start = np.concatenate((start[whole], single[found], single[alone]))
                size = np.concatenate((size[whole], length, np.ones(alone.sum(), int)))
                known = np.concatenate((known[whole], np.ones(len(found), bool), np.zeros(alone.sum(), bool)))
                send = np.concatenate((send[whole], np.zeros(len(start) - whole.sum(), bool)))

                text = np.searchsorted(tokens.first, start, "right") - 1
                keys = batch.column(1).take(pa.array(row + text))
                lo, hi = tokens.byte_range(start, start + size + window - 1)
                columns = [bucket.view(np.int64), keys, (start - tokens.first[text]).astype(np.int32), size.astype(np.int32), known]
                yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in columns), cut_out(data, lo, np.where(send, hi, lo))], names)

    return texts.select("text", "key").mapInArrow(pack, "bucket long, key binary, start int, windows int, known boolean, packed binary")


def repeated_spans(texts: DataFrame, tokenize: Tokenizer, resolve: Resolver, window: int, gram: int) -> DataFrame:
    """(key, spans): for each text with repeated windows, the token ranges that they cover, unmerged.

    ``texts`` has a column ``text``. ``spans`` is an array of structs (lo, hi).
    """

    def settle(rows: pa.Table) -> pa.RecordBatch:
        start, size = rows["start"].to_numpy(), rows["windows"].to_numpy()
        repeated, sent = np.array(rows["known"]), pa.compute.binary_length(rows["packed"]).to_numpy() > 0
        bare = np.flatnonzero(~sent)
        equal = np.diff(rows["bucket"].to_numpy()[bare]) == 0
        repeated[bare[1:][equal]] = repeated[bare[:-1][equal]] = True
        whole = np.flatnonzero(repeated)
        owner, lo, hi = [whole], [start[whole]], [start[whole] + size[whole] + window - 1]
        packed = rows["packed"].combine_chunks()
        _, data, offsets = next(text_slices(packed, 1 << 62))
        tokens = tokenize(data, offsets)
        begins = window_starts(tokens.first, window)
        if len(begins):
            hit = resolve(tokens, begins, window)
            row = np.searchsorted(tokens.first, begins, "right") - 1
            hit &= ~repeated[row] & sent[row]
            begins, row = begins[hit], row[hit]
            at, length = _joined(begins, row)
            base = start[row[at]] + begins[at] - tokens.first[row[at]]
            owner.append(row[at])
            lo.append(base)
            hi.append(base + length + window - 1)
        keys = rows["key"].combine_chunks().take(pa.array(np.concatenate(owner)))
        spans = [pa.array(np.concatenate(x).astype(np.int32)) for x in (lo, hi)]
        return pa.RecordBatch.from_arrays([keys, *spans], ["key", "lo", "hi"])

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < BLOCK_BYTES:
                continue
            table = pa.Table.from_batches(held)
            bucket = table["bucket"].to_numpy()
            cut = int(np.searchsorted(bucket, bucket[-1], "left"))  # the last bucket may go on
            if cut:
                yield settle(table.slice(0, cut))
            rest = table.slice(cut)
            if len(rest) > 1 and not pa.compute.max(pa.compute.binary_length(rest["packed"])).as_py():
                yield settle(rest)  # all are equal; one stays for those that follow, and counts once in the set
                rest = rest.slice(0, 1)
            held = rest.to_batches()
            size = sum(x.nbytes for x in held)
        if held and sum(len(x) for x in held):
            yield settle(pa.Table.from_batches(held))

    return (
        dealt_windows(texts, tokenize, window, gram)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(buckets, "key binary, lo int, hi int")
        .groupBy("key")
        .agg(F.collect_set(F.struct("lo", "hi")).alias("spans"))
    )


def merged(spans: np.ndarray) -> np.ndarray:
    """Union of (lo, hi) ranges as disjoint ranges in order; ranges that touch become one."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.ones(len(spans), bool)
    new[1:] = spans[1:, 0] > reach[:-1]
    at = np.flatnonzero(new)
    return np.stack((spans[at, 0], reach[np.append(at[1:], len(spans)) - 1]), axis=1)


def without_repeats(docs: DataFrame, tokenize: Tokenizer, resolve: Resolver, cut: Callable, window: int, gram: int) -> DataFrame:
    """``docs`` plus ``repeats``: struct (kept binary, tokens, removed, spans long).

    ``cut(text bytes, merged ranges)`` gives (kept bytes, number of tokens).
    """
    keyed = docs.withColumn("__key", text_key())
    spans = repeated_spans(keyed.select("text", F.col("__key").alias("key")), tokenize, resolve, window, gram)

    @F.pandas_udf("kept binary, tokens long, removed long, spans long")
    def cleaned(text, lo, hi):
        import pandas as pd

        out = []
        for body, a, b in zip(text, lo, hi, strict=True):
            ranges = merged(np.stack((a, b), axis=1)) if a is not None else np.zeros((0, 2), int)
            kept, tokens = cut((body or "").encode(), ranges)
            out.append((kept, tokens, int((ranges[:, 1] - ranges[:, 0]).sum()), len(ranges)))
        return pd.DataFrame(out, columns=["kept", "tokens", "removed", "spans"])

    joined = keyed.join(spans.select(F.col("key").alias("__key"), F.col("spans").alias("__spans")), "__key", "left")
    return joined.withColumn("repeats", cleaned("text", "__spans.lo", "__spans.hi")).select(*(docs[c] for c in docs.columns), "repeats")
