"""Add a short, parameter-sized list of settings or a one-row aggregate to every row, without a join."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def repeat_over(df: DataFrame, entries: Sequence[Sequence], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Every row of ``df`` once per entry, with the entry's values added as ``columns`` (name, SQL type).

    The entries form one array literal that is exploded inside the task, so the plan has no join and
    no second input. Use it only for lists whose length is set by parameters (candidates, repeats,
    grid points, cell offsets), never for lists that grow with the data.
    """
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(e, columns)]) for e in entries]
    return df.select("*", F.inline(F.array(*structs)))


def _literal(value, dtype: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.StructType):
        return F.struct(*[_literal(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]).cast(dtype)
    if isinstance(dtype, T.ArrayType):
        if not value:
            return F.array().cast(dtype)
        return F.array(*[_literal(v, dtype.elementType) for v in value]).cast(dtype)
    if isinstance(dtype, T.MapType):
        if not value:
            return F.create_map().cast(dtype)
        return F.create_map(*[c for k, v in value.items()
                              for c in (_literal(k, dtype.keyType), _literal(v, dtype.valueType))]).cast(dtype)
    return F.lit(value).cast(dtype)


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table (typically a global aggregate) to every row of ``df``.

    The aggregate runs once as its own small job and its values enter the plan as literals, the
    usual way to divide by a total or centre on a mean. An empty table yields an empty result.
    """
    fields = one_row.schema.fields
    row = one_row.first()
    if row is None:
        return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]).where(F.lit(False))
    return df.select("*", *[_literal(row[f.name], f.dataType).alias(f.name) for f in fields])
