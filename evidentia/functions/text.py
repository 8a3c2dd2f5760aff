"""Text, identifier and array expressions used by evidence adapters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genotype_variant_ids(genotype_id: str | Column) -> Column:
    """``chr_pos_ref_a,b`` to one variant id per non-reference allele; null when not of that shape."""
    g = _c(genotype_id)
    parts = F.split(g, "_")
    ok = F.size(parts) == 4
    ref = F.get(parts, 2)
    alts = F.array_distinct(F.filter(F.split(F.get(parts, 3), ","), lambda a: a != ref))
    ids = F.transform(alts, lambda a: F.concat_ws("_", F.get(parts, 0), F.get(parts, 1), ref, a))
    return F.when(ok & (F.size(ids) > 0), ids)


def genomic_to_variant(gdna: str | Column) -> Column:
    """``chr1:g.100G>T`` to ``1_100_G_T``; ``del``/``ins`` act as separators and a range's end is dropped."""
    t = F.regexp_replace(F.regexp_replace(_c(gdna), "^chr", ""), "(del|ins|>)", "_")
    shape = r"^([^:]+):g\.(\d+)(?:_\d+)?_?(.*)$"
    return F.when(t.rlike(shape), F.regexp_replace(t, shape, "$1_$2_$3"))


def amino_acid_change(text: str | Column) -> Column:
    """Struct of reference residue, position and alternate residue from ``p.Ala123Val``-style text; ``*`` is a stop."""
    m = r"([A-Za-z*]+)(\d+)([A-Za-z*]+)$"
    t = F.regexp_replace(_c(text), r"^p\.", "")
    return F.struct(
        F.regexp_extract(t, m, 1).alias("reference"),
        F.regexp_extract(t, m, 2).try_cast("int").alias("position"),
        F.regexp_extract(t, m, 3).alias("alternate"),
    )


def zip_cycled(values: str | Column, types: str | Column) -> Column:
    """Pair each value with a type, repeating the type list."""
    t = _c(types)
    return F.transform(_c(values), lambda v, i: F.struct(v.alias("value"), F.get(t, F.try_mod(i, F.size(t))).alias("type")))


def most_severe_term(text: str | Column, ranks: Mapping[str, tuple[int, str]]) -> Column:
    """Code of the highest-ranked known term in a ``;`` list (rank, code per term); null if none."""
    m = F.create_map(*[x for k, (r, code) in ranks.items() for x in (F.lit(k), F.struct(F.lit(r).alias("r"), F.lit(code).alias("code")))])
    hits = F.filter(F.transform(F.split(_c(text), ";"), lambda s: F.try_element_at(m, F.trim(s))), lambda h: h.isNotNull())
    return F.array_max(hits)["code"]


def publication_ids(text: str | Column) -> Column:
    """Distinct numbers at the start of the text or after ``PMID`` or ``PubMed``, also whole lists; drops 0 and over 8 digits."""
    lists = F.regexp_extract_all(_c(text), F.lit(r"(?i)(?:^\s*|(?:PMID|PubMed)\W*)(\d+(?:\s*[,;]\s*\d+)*)"), 1)
    ids = F.array_distinct(F.flatten(F.transform(lists, lambda x: F.regexp_extract_all(x, F.lit(r"\d+"), 0))))
    return F.filter(ids, lambda x: (F.length(x) <= 8) & (x.try_cast("long") != 0))


def model_id(identifier: str | Column) -> Column:
    """Model identifier without its ``#`` suffix, kept only when it is ``MGI:<digits>``."""
    base = F.substring_index(_c(identifier), "#", 1)
    return F.when(base.rlike(r"^MGI:\d+$"), base)


def phenotype_codes(text: str | Column) -> Column:
    """``MP:`` and ``HP:`` codes found in the text."""
    return F.regexp_extract_all(_c(text), F.lit(r"((?:MP|HP)[:_]\d+)"), 1)


def printed_list(text: str | Column) -> Column:
    """``['a', 'b']`` printed text to an array."""
    inner = F.translate(_c(text), "[]'\"", "")
    return F.filter(F.transform(F.split(inner, ","), lambda x: F.trim(x)), lambda x: x != "")


def dash_to_null(text: str | Column) -> Column:
    return F.nullif(_c(text), F.lit("-"))


def lenient_double(text: str | Column) -> Column:
    return _c(text).try_cast("double")


def union_arrays(columns: Sequence[str | Column], null_as_empty: bool = True) -> Column:
    """Distinct non-null elements of several arrays."""
    arrays = [F.coalesce(_c(c), F.array()) if null_as_empty else _c(c) for c in columns]
    return F.array_distinct(F.filter(F.flatten(F.array(*arrays)), lambda x: x.isNotNull()))


def intersect_or_fallback(a: str | Column, b: str | Column) -> Column:
    """Intersection when both arrays exist, otherwise the one that does."""
    return F.coalesce(F.array_intersect(_c(a), _c(b)), _c(a), _c(b))


def subtract_marker(values: str | Column, marker: str) -> tuple[Column, Column]:
    """(flag, rest): whether the list holds ``marker``, and the list without it."""
    v = _c(values)
    return F.array_contains(v, marker), F.array_except(v, F.array(F.lit(marker)))


def rank_nested(values: str | Column, field: str, descending: bool = True) -> Column:
    """Array of structs ordered by one field (strongest first by default, nulls last)."""
    def cmp(a, b):
        x, y = (b[field], a[field]) if descending else (a[field], b[field])
        return (
            F.when(a[field].isNull() & b[field].isNull(), 0)
            .when(a[field].isNull(), 1)
            .when(b[field].isNull(), -1)
            .when(x < y, -1)
            .when(x > y, 1)
            .otherwise(0)
        )

    return F.array_sort(_c(values), cmp)


def sort_by_length(values: str | Column) -> Column:
    """Strings ordered shortest first, then by text."""
    return F.transform(F.array_sort(F.transform(_c(values), lambda x: F.struct(F.length(x).alias("n"), x.alias("v")))), lambda s: s["v"])
