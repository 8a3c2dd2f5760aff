"""Column expressions shared by the jobs.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it stays inside whole-stage code generation. Bad input (null,
non-positive p-values, malformed text) gives null rather than an error, which
matters under ANSI mode.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def harmonic_normaliser(n: int) -> float:
    """H(n) = sum of 1 / i^2 for i = 1..n; the largest possible rank-discounted sum of n scores in [0, 1]."""
    return sum(1.0 / (i * i) for i in range(1, n + 1))


# H(1000): the normaliser of every association score, about 1.64393456668156.
H1000 = harmonic_normaliser(1000)

# Score cap: the rank-discounted sum keeps this many of the best scores.
TOP_K = 50


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def short_id(iri: str | Column) -> Column:
    """The last path segment of an IRI (``.../obo/EFO_0000001`` gives ``EFO_0000001``)."""
    return F.substring_index(col(iri), "/", -1)


def evidence_year(date: str | Column, fallback_year: int) -> Column:
    """Year of a date text: four leading digits followed by a non-digit or the end.

    Anything else, null included, gives ``fallback_year``, which stands for
    undated evidence.
    """
    digits = F.regexp_extract(col(date), r"^(\d{4})(?:\D|$)", 1)
    return F.when(digits != "", digits.cast("int")).otherwise(F.lit(fallback_year))


def linear_rescale(
    value: str | Column, in_min: float, in_max: float, out_min: float, out_max: float
) -> Column:
    """Map ``value`` linearly from [in_min, in_max] onto [out_min, out_max], clamped.

    A zero-width input range gives ``out_min`` (or the value itself when the
    output range is zero-width too). Null stays null.
    """
    v = col(value).cast("double")
    d_in = float(in_max) - float(in_min)
    d_out = float(out_max) - float(out_min)
    if d_in != 0.0:
        scaled = F.lit(d_out) * (v - F.lit(float(in_min))) / F.lit(d_in) + F.lit(float(out_min))
    elif d_out == 0.0:
        scaled = v
    else:
        scaled = F.lit(float(out_min))
    clamped = F.least(F.greatest(scaled, F.lit(float(out_min))), F.lit(float(out_max)))
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(clamped)


def pvalue_score(
    p: str | Column,
    p_from: float = 1.0,
    p_to: float = 1e-10,
    out_min: float = 0.0,
    out_max: float = 1.0,
) -> Column:
    """Linear rescale in log10 space: ``log10 p`` from [log10 p_from, log10 p_to] onto [out_min, out_max].

    With the defaults 1e-5 gives 0.5. A null or non-positive p gives null.
    """
    pv = col(p).cast("double")
    scaled = linear_rescale(F.log10(pv), math.log10(p_from), math.log10(p_to), out_min, out_max)
    return F.when(pv.isNull() | (pv <= 0), F.lit(None).cast("double")).otherwise(scaled)


def add_flag(flags: str | Column, condition: Column, flag: str) -> Column:
    """Add ``flag`` to a sorted, distinct list of quality flags where ``condition`` holds.

    A null condition adds nothing; a null list becomes ``[]``.
    """
    current = F.coalesce(col(flags), F.array().cast("array<string>"))
    return F.when(condition, F.array_sort(F.array_union(current, F.array(F.lit(flag))))).otherwise(
        F.array_sort(F.array_distinct(current))
    )


def content_text(fields: Iterable[str | Column]) -> Column:
    """The fields cast to text and joined without a separator, null written as ``null``."""
    return F.concat(*[F.coalesce(col(f).cast("string"), F.lit("null")) for f in fields])


def content_id(fields: Iterable[str | Column], separator: str = "") -> Column:
    """Lower-case hex SHA-1 of the fields cast to text, null written as ``null``.

    Arrays are written as ``[a, b]``. The default joins fields without a
    separator, so ``ab`` + ``c`` equals ``a`` + ``bc``; pass a separator to
    avoid such collisions.
    """
    parts = [F.coalesce(col(f).cast("string"), F.lit("null")) for f in fields]
    return F.sha1(F.concat_ws(separator, *parts)) if separator else F.sha1(F.concat(*parts))


def harmonic_sum(scores: str | Column) -> Column:
    """Sum of ``score_i / i^2`` over an array in the given order (i from 1). Empty gives 0."""
    weighted = F.transform(col(scores), lambda x, i: x / ((i + 1) * (i + 1)))
    return F.aggregate(weighted, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def top_scores(scores: str | Column, k: int = TOP_K) -> Column:
    """The k largest values of an array, descending."""
    return F.slice(F.sort_array(col(scores), asc=False), 1, k)


def normalise_label(text: str | Column) -> Column:
    """Trimmed, lower-cased text with every run of white space as one space; empty gives null."""
    norm = F.lower(F.trim(F.regexp_replace(col(text), r"\s+", " ")))
    return F.when(norm != "", norm)


def capitalise_words(text: str | Column) -> Column:
    """Each space-separated word with its first letter upper case and the rest lower case."""
    words = F.split(F.lower(col(text)), " ")
    return F.array_join(
        F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))),
        " ",
    )


def shorten_variant_id(variant_id: str | Column, max_length: int = 300) -> Column:
    """Replace ids longer than ``max_length`` by ``OTVAR_<chr>_<pos>_<md5>``, or ``OTVAR_<md5>`` when malformed."""
    v = col(variant_id)
    shape = F.regexp_extract(v, r"^([^_]+)_([^_]+)_", 0)
    chrom = F.split_part(v, F.lit("_"), F.lit(1))
    pos = F.split_part(v, F.lit("_"), F.lit(2))
    digest = F.md5(v)
    long_id = F.when(shape != "", F.concat(F.lit("OTVAR_"), chrom, F.lit("_"), pos, F.lit("_"), digest)).otherwise(
        F.concat(F.lit("OTVAR_"), digest)
    )
    return F.when(F.length(v) > max_length, long_id).otherwise(v)


# Clinical stages from most to least advanced; WITHDRAWAL and PHASE_4 fold into APPROVAL.
STAGE_ORDER = [
    "APPROVAL",
    "PREAPPROVAL",
    "PHASE_3",
    "PHASE_2_3",
    "PHASE_2",
    "PHASE_1_2",
    "PHASE_1",
    "EARLY_PHASE_1",
    "IND",
    "PRECLINICAL",
    "UNKNOWN",
]
STAGE_FOLDED_INTO_APPROVAL = ["WITHDRAWAL", "PHASE_4"]

# The same order without folding, for the per-target stage of clinical targets.
STAGE_ORDER_UNFOLDED = ["APPROVAL", "PHASE_4", "WITHDRAWAL"] + STAGE_ORDER[1:]

# Evidence score of a clinical report by its stage.
STAGE_SCORES = {
    "APPROVAL": 1.0,
    "PHASE_4": 1.0,
    "WITHDRAWAL": 1.0,
    "PREAPPROVAL": 0.8,
    "PHASE_3": 0.7,
    "PHASE_2_3": 0.5,
    "PHASE_2": 0.2,
    "PHASE_1_2": 0.15,
    "PHASE_1": 0.1,
    "EARLY_PHASE_1": 0.05,
    "IND": 0.05,
    "PRECLINICAL": 0.01,
    "UNKNOWN": 0.01,
}


def literal_map(mapping: dict) -> Column:
    """A literal map column from a Python dict."""
    items = []
    for k, v in mapping.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def stage_rank(stage: str | Column, fold_approval: bool = True) -> Column:
    """Rank of a clinical stage, 0 the most advanced; unrecognised text or null ranks as UNKNOWN."""
    order = STAGE_ORDER if fold_approval else STAGE_ORDER_UNFOLDED
    ranks = {s: i for i, s in enumerate(order)}
    if fold_approval:
        for s in STAGE_FOLDED_INTO_APPROVAL:
            ranks[s] = 0
    unknown = ranks["UNKNOWN"]
    return F.coalesce(F.try_element_at(literal_map(ranks), col(stage)), F.lit(unknown))


def stage_from_rank(rank: str | Column, fold_approval: bool = True) -> Column:
    """Inverse of :func:`stage_rank`."""
    order = STAGE_ORDER if fold_approval else STAGE_ORDER_UNFOLDED
    return F.element_at(F.array(*[F.lit(s) for s in order]), col(rank).cast("int") + 1)


def stage_score(stage: str | Column) -> Column:
    """Evidence score of a clinical stage; unrecognised or null scores as UNKNOWN."""
    return F.coalesce(F.try_element_at(literal_map(STAGE_SCORES), col(stage)), F.lit(STAGE_SCORES["UNKNOWN"]))
