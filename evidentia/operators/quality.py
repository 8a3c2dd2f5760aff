"""Row-level quality control: flag, de-duplicate and split.

Rows carry a sorted list of reasons in ``qualityControls``; an empty list
means the row is valid. Nothing here drops a row: callers split flagged rows
into a separate table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evidentia.functions.columns import add_flag

QC = "qualityControls"
COMPLEX = (T.ArrayType, T.StructType, T.MapType)


def split_valid(df: DataFrame, qc: str = QC) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): rows with an empty flag list, and all others."""
    empty = F.coalesce(F.size(F.col(qc)), F.lit(0)) == 0
    return df.filter(empty), df.filter(~empty)


def split_by_flags(df: DataFrame, reasons: Sequence[str], qc: str = QC) -> tuple[DataFrame, DataFrame]:
    """(kept, excluded): excluded rows carry any of ``reasons``. A null list, or no reasons, keeps the row."""
    if not reasons:
        return df, df.limit(0)
    hit = F.coalesce(F.arrays_overlap(F.col(qc), F.array(*[F.lit(r) for r in reasons])), F.lit(False))
    return df.filter(~hit), df.filter(hit)


def flag_duplicates(
    df: DataFrame,
    key: str = "id",
    preference: Sequence[Column] = (),
    flag: str = "Duplicated",
    qc: str = QC,
) -> DataFrame:
    """Flag all rows but one per ``key`` with ``flag``.

    ``preference`` lists ascending sort keys (negate or null-test a column to
    prefer large values or non-null ones). The survivor is the first row by
    those keys, then by the row's scalar columns (by column name, nulls
    first), then by a hash of the whole row, so the result does not depend on
    partitioning or retries.

    No step sorts a key's rows in one task: exact copies are collapsed into
    one row with a copy count, each key's survivor is the ``min`` of an
    ordering struct (both partially aggregated before the shuffle), and the
    survivor is joined back; a key holding a large share of the rows is a
    skewed join key on one side only, which adaptive execution splits. The
    copies are re-expanded afterwards.
    """
    cols = df.columns
    scalars = sorted(f.name for f in df.schema.fields if f.name != key and not isinstance(f.dataType, COMPLEX))
    collapsed = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    order = list(preference) + [F.col(c) for c in scalars] + [F.xxhash64(*[F.col(c) for c in cols if c != key])]
    ranked = collapsed.withColumn("_order", F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)]))
    best = ranked.groupBy(key).agg(F.min("_order").alias("_best"))
    joined = ranked.join(best, key)
    expanded = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    survivor = F.col("_order").eqNullSafe(F.col("_best")) & (F.col("_copy") == 1)
    return expanded.withColumn(qc, add_flag(qc, ~survivor, flag)).select(*cols)
