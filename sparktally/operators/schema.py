"""Binding column names and types to a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T


def values_to_rows(values: DataFrame | Column, name: str = "name", df: DataFrame | None = None) -> DataFrame:
    """Wrap one column of scalars as a one-column table named ``name``."""
    if isinstance(values, DataFrame):
        if len(values.columns) != 1:
            raise ValueError("values_to_rows expects exactly one column")
        return values.select(values[values.columns[0]].alias(name))
    if df is None:
        raise ValueError("pass the DataFrame that holds the column")
    return df.select(values.alias(name))


def apply_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``schema`` to ``df`` by position: rename columns, keep values and types.

    Field *i* names input column *i* whatever its current name. A different
    number of columns, or a declared type that differs from the bound
    column's type, raises instead of casting.
    """
    fields = schema.fields
    if len(fields) != len(df.columns):
        raise ValueError(
            f"schema has {len(fields)} fields but the table has {len(df.columns)} columns"
        )
    for field, actual in zip(fields, df.schema.fields):
        if field.dataType != actual.dataType:
            raise TypeError(
                f"field {field.name!r} is declared {field.dataType.simpleString()} "
                f"but column {actual.name!r} holds {actual.dataType.simpleString()}"
            )
    return df.toDF(*[f.name for f in fields])
