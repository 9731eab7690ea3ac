"""Table sources: a folder with a declared schema, inline rows and JSON text."""

from __future__ import annotations

import functools
import operator
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows the demo source produces when no path is configured.
DEMO_NAMES = ("bob", "alice")
DEMO_SCHEMA = T.StructType([T.StructField("name", T.StringType(), True)])


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_source(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table from ``path`` in format ``fmt``, binding ``schema`` when given.

    With a declared schema no inference pass runs; Parquet still prunes
    columns and pushes filters placed on the result down to the scan.
    """
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def inline_source(
    spark: SparkSession, values: Iterable = DEMO_NAMES, schema: T.StructType = DEMO_SCHEMA
) -> DataFrame:
    """A small literal table, one row per value; for demos and fixtures only."""
    rows = [v if isinstance(v, (tuple, list)) else (v,) for v in values]
    return spark.createDataFrame(rows, schema)


def as_struct(schema: T.StructType | str) -> T.StructType:
    """A schema given as a ``StructType`` or as DDL text (``"k bigint, v double"``)."""
    if isinstance(schema, str):
        parsed = T.StructType.fromDDL(schema)
        if not isinstance(parsed, T.StructType):
            raise TypeError(f"schema {schema!r} is not a struct")
        return parsed
    return schema


def parse_json(
    text: Column | str,
    schema: T.StructType | str,
    corrupt_column: str = "corrupt_record",
) -> Column:
    """Parse JSON text into a struct of ``schema`` plus a corrupt-record field.

    Text that is not one JSON object, or whose fields have the wrong type, is
    kept whole in ``corrupt_column``; fields that did parse keep their values.
    A null text gives a null struct.
    """
    schema = as_struct(schema)
    full = T.StructType(list(schema.fields) + [T.StructField(corrupt_column, T.StringType(), True)])
    col = F.col(text) if isinstance(text, str) else text
    return F.from_json(col, full, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt_column, **STRICT_JSON})


def json_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    corrupt_column: str = "corrupt_record",
) -> DataFrame:
    """Read JSON-lines files; with ``schema``, malformed lines land in ``corrupt_column``.

    Without a schema Spark infers one, which costs an extra pass over the
    files; declare it for large inputs.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    if schema is not None:
        schema = as_struct(schema)
        reader = reader.schema(
            T.StructType(list(schema.fields) + [T.StructField(corrupt_column, T.StringType(), True)])
        )
    return reader.json(path)


# What a strict parser rejects but Spark's accepts by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def single_json_value(text: Column) -> Column:
    """Whether text that starts with a JSON object holds nothing after it.

    A parser stops at the end of the first object. The text is therefore read
    again as the first element of an array of two, unless its first closing
    brace is its last character: then nothing can follow.
    """
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return (F.instr(trimmed, "}") == F.length(trimmed)) | F.coalesce(alone, F.lit(False))


def _not_text(text: Column, name: str) -> Column:
    """Whether field ``name`` of a JSON object holds something other than text or null.

    Spark turns any value into text. Only texts in which the field's name is
    followed by something unquoted are parsed again to find out.
    """
    suspicious = text.rlike(f'"{re.escape(name)}"\\s*:\\s*(?!null)[^"\\s]')
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$['{name}']", "variant"))
    return F.when(suspicious, ~F.coalesce(kind, F.lit("VOID")).isin("STRING", "VOID")).otherwise(F.lit(False))


def _is_one_object(text: Column) -> Column:
    """The text, without surrounding JSON white space, is exactly one object."""
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    return trimmed.startswith("{") & trimmed.endswith("}") & single_json_value(text)


def json_source(
    df: DataFrame,
    text_column: str,
    schema: T.StructType | str,
    keep: Iterable[str] = (),
    corrupt_column: str = "corrupt_record",
) -> DataFrame:
    """Columns ``keep`` followed by the fields of ``schema`` parsed from ``text_column``.

    A text that is present but parses to nothing (for example an empty
    string), or that does not end where its object ends (trailing text,
    which the parser would skip), is treated as corrupt as well, so no
    malformed input is silently accepted. A text field that holds a number or
    another value is null, and the whole text is kept as corrupt.
    """
    keep = list(keep)
    fields = [f.name for f in as_struct(schema).fields]
    # The parse sits in a generator so that filters on the result (such as a
    # quarantine split) stay above it instead of repeating the parse.
    row = F.struct(
        *[F.col(c) for c in keep],
        F.col(text_column).alias("__text"),
        parse_json(text_column, schema, corrupt_column).alias("__json"),
    )
    text, parsed = F.col("__text"), F.col("__json")
    whole = text.isNull() | _is_one_object(text)
    texts = {f.name for f in as_struct(schema).fields if isinstance(f.dataType, T.StringType)}
    mistyped = {name: _not_text(text, name) for name in sorted(texts)}
    values = {name: F.when(whole & ~mistyped.get(name, F.lit(False)), parsed[name]) for name in fields}
    any_mistyped = functools.reduce(operator.or_, mistyped.values(), F.lit(False))
    return df.select(F.inline(F.array(row))).select(
        *keep,
        *[value.alias(name) for name, value in values.items()],
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(parsed.isNull() | ~whole | any_mistyped, text)
        .otherwise(parsed[corrupt_column])
        .alias(corrupt_column),
    )
