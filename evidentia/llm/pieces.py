"""Encode texts into SentencePiece BPE pieces and decode them, by suffix-array matching.

A batch's distinct text is indexed with a suffix array. Binary search gives
each piece's occurrences as one range; these are the edges over the text.
Edges are sorted by position and relaxed by merge order: the best edge that
joins exactly two present pieces replaces them, until none does. All units of
text advance together in numpy.
"""

from __future__ import annotations

import hashlib
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia.llm.arrays import Tokens, mix, spread, text_slices

SPACE = "▁"
CACHED_UNITS = 500_000
SLICE = 1 << 19  # bytes encoded, or ids decoded, together; a longer text goes alone
UNIT_CHARACTERS = 1 << 17  # characters indexed together, cut between units
_PAIR_BITS = 22


class Vocabulary(NamedTuple):
    """Pieces of a SentencePiece BPE model with byte fallback, plain identity normalisation and a leading space."""

    pieces: list[str]
    scores: np.ndarray
    plain: np.ndarray  # pieces that stand for their own characters
    first_byte: int
    digest: str

    @staticmethod
    def load(path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
        pieces, scores = [model.id_to_piece(i) for i in ids], np.array([model.get_score(i) for i in ids])
        digest = hashlib.sha256("\n".join(pieces).encode() + scores.tobytes()).hexdigest()
        return Vocabulary(pieces, scores, ~np.array(special), model.piece_to_id("<0x00>"), digest)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Encoder:
    """Encodes texts; remembers the distinct units it has met, up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        ids = np.flatnonzero(vocabulary.plain)
        texts = [vocabulary.pieces[i] for i in ids]
        length = np.array([len(t) for t in texts])
        self.first_byte = vocabulary.first_byte
        rank = np.unique(-vocabulary.scores, return_inverse=True)[1]
        self.alphabet = np.unique(_points("".join(texts)))
        self.single = np.full(len(self.alphabet) + 1, -1)
        single = np.flatnonzero(length == 1)
        self.single[np.searchsorted(self.alphabet, _points("".join(texts[i] for i in single))) + 1] = ids[single]
        long = np.flatnonzero(length > 1)
        self.ids, self.length, self.rank = ids[long], length[long], rank[ids[long]]
        self.width = int(self.length.max(initial=1))
        flat = _points("".join(texts[i] for i in long))
        first = np.concatenate(([0], np.cumsum(self.length)))
        self.keys = self._keys(self._codes(flat), first[:-1], first[1:])
        order = {t: (k, r) for k, (t, r) in enumerate(zip((texts[i] for i in long), self.rank.tolist(), strict=True))}
        self.settled = np.ones(len(long), bool)
        for text, (_, r) in order.items():
            for part in (p for k in range(1, len(text)) for p in (text[:k], text[k:])):
                if part in order and order[part][1] >= r:
                    self.settled[order[part][0]] = False
        # characters that never stand side by side in a piece part the text into units
        joined = np.ones(len(flat), bool)
        joined[first[1:-1]] = False
        self.pairs = np.zeros(1 << _PAIR_BITS, bool)
        self.pairs[self._pair(flat[:-1], flat[1:])[joined[1:]]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros((0, 2), np.int64)
        self.flat = np.zeros(0, np.int32)

    @staticmethod
    def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * np.uint32(2654435761) ^ b * np.uint32(40503)) >> np.uint32(32 - _PAIR_BITS)

    def _codes(self, points: np.ndarray) -> np.ndarray:
        """Place of each character in the alphabet from 1, or 0."""
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == points, at + 1, 0)

    def _keys(self, codes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The next characters of each suffix, cut at the longest piece, as sortable byte strings without zeros."""
        pad = np.concatenate((codes, np.zeros(self.width, codes.dtype)))
        out = np.zeros((len(start), self.width, 2), np.uint8)
        for k in range(self.width):
            inside = start + k < stop
            code = pad[start + k]
            out[:, k, 0] = np.where(inside, code // 255 + 1, 0)
            out[:, k, 1] = np.where(inside, code % 255 + 1, 0)
        return out.reshape(len(start), -1).view(f"S{2 * self.width}").ravel()

    def _edges(self, codes: np.ndarray, unit_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, piece) of every occurrence of a piece of two characters or more, by position."""
        keys = self._keys(codes, np.arange(len(codes)), unit_end)
        order = np.argsort(keys)
        keys = keys[order]
        low = np.searchsorted(keys, self.keys)
        high = np.searchsorted(keys, np.char.add(self.keys, b"\xff"))
        piece, place = spread(high - low)
        where = order[low[piece] + place]
        by_place = np.argsort(where, kind="stable")
        return where[by_place], piece[by_place]

    def _encode_units(self, points: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(piece ids, number of ids of each unit) of concatenated units."""
        codes = self._codes(points)
        unit = np.repeat(np.arange(len(first) - 1), np.diff(first))
        start, piece = self._edges(codes, first[1:][unit])
        stop, rank = start + self.length[piece], self.rank[piece]
        token = self.single[codes]
        after = np.arange(1, len(points) + 2)  # where the piece that begins here ends
        present = np.ones(len(points) + 1, bool)
        while len(start):
            fits = after[after[start]] == stop
            ranks = np.where(fits, rank, np.iinfo(rank.dtype).max)
            new = np.ones(len(start), bool)
            new[1:] = np.diff(unit[start]) != 0
            head = np.flatnonzero(new)
            group = np.cumsum(new) - 1
            best = np.flatnonzero(fits & (ranks == np.minimum.reduceat(ranks, head)[group]))
            if not len(best):
                break
            # all of them where nothing that they form can go before them, else the leftmost
            owner = group[best]
            lead = np.ones(len(best), bool)
            lead[1:] = np.diff(owner) != 0
            meets = np.zeros(len(best), bool)
            meets[1:] = (start[best[1:]] < stop[best[:-1]]) & ~lead[1:]
            chain = np.maximum.accumulate(np.where(meets, 0, np.arange(len(best))))
            every_other = (np.arange(len(best)) - chain) % 2 == 0
            best = best[lead | (every_other & self.settled[piece[best]])]
            present[after[start[best]]] = False
            after[start[best]] = stop[best]
            token[start[best]] = self.ids[piece[best]]
            live = np.zeros(len(head), bool)
            live[owner] = True
            keep = present[start] & present[stop] & (after[start] < stop) & live[group]
            start, stop, rank, piece = start[keep], stop[keep], rank[keep], piece[keep]
        at = np.flatnonzero(present[:-1])
        token, unit, points = token[at], unit[at], points[at]
        if (token < 0).any():  # characters outside the vocabulary become bytes
            size = np.where(token < 0, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF), 1)
            row, place = spread(size)
            lone = token < 0
            raw = np.frombuffer(points[lone].tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)
            token, unit = token[row], unit[row]
            token[lone[row]] = raw.astype(np.int64) + self.first_byte
        return token.astype(np.int32), np.bincount(unit, minlength=len(first) - 1)

    def _encode_fresh(self, points: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_encode_units` for the units begin:end of ``points``, a bounded number of characters at a time."""
        total = np.concatenate(([0], np.cumsum(end - begin)))
        ids, sizes, done = [], [], 0
        while done < len(begin):
            stop = max(done + 1, int(np.searchsorted(total, total[done] + UNIT_CHARACTERS, "right")) - 1)
            group, place = spread(end[done:stop] - begin[done:stop])
            part = self._encode_units(points[begin[done:stop][group] + place], total[done : stop + 1] - total[done])
            ids.append(part[0])
            sizes.append(part[1])
            done = stop
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all piece ids, number of ids of each text)."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        points = _points("".join(marked))
        ends = np.cumsum([len(t) for t in marked])
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        new = np.ones(len(points), bool)
        new[1:] = ~self.pairs[self._pair(points[:-1], points[1:])]
        new[ends[ends < len(points)]] = True
        first = np.append(np.flatnonzero(new), len(points))
        prints = Tokens(mix(points.astype(np.uint64) + np.uint64(1)), first, None, None).prints(first[:-1], first[1:])
        value, head, unit = np.unique(prints, return_index=True, return_inverse=True)
        if len(self.known) + len(value) > CACHED_UNITS:
            self._forget()
        fresh = ~np.isin(value, self.known, assume_unique=True)
        if fresh.any():
            ids, sizes = self._encode_fresh(points, first[head[fresh]], first[head[fresh] + 1])
            offsets = len(self.flat) + np.cumsum(sizes) - sizes
            self.flat = np.concatenate((self.flat, ids))
            self.known = np.concatenate((self.known, value[fresh]))
            self.at = np.concatenate((self.at, np.stack((offsets, sizes), axis=1)))
            order = np.argsort(self.known)
            self.known, self.at = self.known[order], self.at[order]
        offset, size = self.at[np.searchsorted(self.known, value)][unit].T
        row, place = spread(size)
        counts = np.concatenate(([0], np.cumsum(size)))[np.searchsorted(first, np.concatenate(([0], ends)))]
        return self.flat[offset[row] + place], np.diff(counts)


_encoders: dict[str, Encoder] = {}  # one a Python worker, so that later tasks find its units


def encode_column(text: str, vocabulary: Vocabulary) -> Column:
    """Piece ids of a text column; null and empty texts have none."""
    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        if vocabulary.digest not in _encoders:
            _encoders.clear()
            _encoders[vocabulary.digest] = Encoder(vocabulary)
        parts, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for row, _, offsets in text_slices(column, SLICE):
            ids, size = _encoders[vocabulary.digest].encode(column.slice(row, len(offsets) - 1).fill_null("").to_pylist())
            parts.append(ids)
            sizes.append(size)
        ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))

    return encode.asNondeterministic()(text)  # else a plan that uses the ids twice encodes twice


def decode_column(ids: str, vocabulary: Vocabulary) -> Column:
    """The text that piece ids stand for; bytes that form no character become the replacement character."""
    first, plain = vocabulary.first_byte, vocabulary.plain
    bodies = [p.replace(SPACE, " ").encode() if plain[i] else b"" for i, p in enumerate(vocabulary.pieces)]
    bodies[first : first + 256] = [bytes([b]) for b in range(256)]

    table = pa.array(bodies, pa.large_binary())

    def decoded(column: pa.Array) -> pa.Array:
        flat = table.take(column.flatten())
        starts = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))))
        ends = np.frombuffer(flat.buffers()[1], np.int64)[: len(flat) + 1][starts]
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends), flat.buffers()[2]])
        try:
            texts = whole.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([x.as_py().decode("utf-8", "replace") for x in whole], pa.string())
        return pc.utf8_slice_codeunits(texts, 1)  # without the leading space that encoding adds

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        total = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))))
        texts, row = [pa.array([], pa.string())], 0
        while row < len(column):
            stop = max(row + 1, int(np.searchsorted(total, total[row] + SLICE, "right")) - 1)
            texts.append(decoded(column.slice(row, stop - row)))
            row = stop
        return pa.concat_arrays(texts)

    return decode(ids)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` plus ``pieces``, the ids that the model's own encoder gives.

    The model must be a BPE model with byte fallback and identity normalisation.
    Null and empty texts have no pieces.
    """
    return docs.withColumn("pieces", encode_column("text", Vocabulary.load(model_file)))


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its piece ids, their number, and whether decoding gives the text back."""
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = docs.withColumn("pieces", encode_column("text", vocabulary))
    back = decode_column("pieces", vocabulary)
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), (back == F.coalesce("text", F.lit(""))).alias("exact"), "pieces")
