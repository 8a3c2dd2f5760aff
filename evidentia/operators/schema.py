"""Schema conformance: cast known columns to a declared schema, keep the rest.

Inside structs fields are matched by name, reordered, missing ones added as
null and extra ones dropped; a null struct stays null. At the top level known
columns are cast, unknown columns pass through, and absent columns are not
added, so a delivery that lacks an optional field keeps lacking it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _conform(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if isinstance(target, T.StructType):
        if not isinstance(source, T.StructType):
            return F.lit(None).cast(target)
        present = {f.name: f.dataType for f in source.fields}
        fields = [
            (_conform(c.getField(f.name), present[f.name], f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in target.fields
        ]
        return F.when(c.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*fields))
    if isinstance(target, T.ArrayType):
        if not isinstance(source, T.ArrayType):
            return F.lit(None).cast(target)
        if source.elementType == target.elementType:
            return c
        return F.transform(c, lambda x: _conform(x, source.elementType, target.elementType))
    if source == target:
        return c
    return c.try_cast(target)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the columns of ``df`` that ``schema`` declares; keep unknown ones as they are."""
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for f in df.schema.fields:
        if f.name in declared:
            cols.append(_conform(F.col(f"`{f.name}`"), f.dataType, declared[f.name]).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Raise when any required column is missing; return ``df`` unchanged otherwise."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing: {', '.join(missing)}")
    return df
