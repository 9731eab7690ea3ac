"""Jobs over landing data: declared-schema reads, JSON payloads, schema binding, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.operators.events import latest_records
from sparktally.operators.schema import apply_schema as bind_schema
from sparktally.operators.sinks import path_sink, preview_sink as show_preview
from sparktally.plans.ingest import HISTORY_SCHEMA
from sparktally.plans.workspace import new_dir
from sparktally.sources.tables import json_source as parse_json_column
from sparktally.sources.tables import path_source as read_path
from sparktally.sources.tables import read_table, table_path

# Declared shape of a landing payload.
PAYLOAD_SCHEMA = "k bigint, src string, v double"

# Declared schema bound by position to the application-run table.
APP_RUN_BINDING = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("owner", T.StringType(), True),
        T.StructField("driver", T.StringType(), True),
        T.StructField("started", T.LongType(), True),
        T.StructField("ended", T.LongType(), True),
    ]
)


def path_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run-history folder read with its declared schema."""
    return read_path(spark, table_path(tables_dir, "run_history"), HISTORY_SCHEMA)


def json_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing payloads parsed as JSON, malformed text kept in ``corrupt_record``."""
    landing = read_table(spark, tables_dir, "landing_records")
    return parse_json_column(landing, "payload", PAYLOAD_SCHEMA, keep=["record_id"])


def split_payloads(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, quarantined)`` landing rows by whether the payload fits its schema.

    A present payload that is not one JSON object, or has a field of the
    wrong type, is quarantined; null payloads are not. Good rows keep their
    columns and gain the parsed fields.
    """
    parsed = parse_json_column(
        landing, "payload", PAYLOAD_SCHEMA, keep=landing.columns, corrupt_column="_corrupt"
    )
    bad = F.col("payload").isNotNull() & F.col("_corrupt").isNotNull()
    good = parsed.where(~bad).drop("_corrupt")
    quarantined = parsed.where(bad).select("record_id", "payload", "received_at")
    return good, quarantined


def landing_malformed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine malformed landing payloads and write the rest, parsed, to a target.

    Returns the quarantine folder read back. Each write scans only the
    columns it needs.
    """
    landing = read_table(spark, tables_dir, "landing_records")
    root = new_dir(spark, "landing-split")
    good, quarantined = split_payloads(landing)
    path_sink(f"{root}/quarantine")(quarantined)
    path_sink(f"{root}/parsed")(good)
    return spark.read.schema(quarantined.schema).parquet(f"{root}/quarantine")


def apply_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application-run table with a declared schema bound by position."""
    return bind_schema(read_table(spark, tables_dir, "app_runs"), APP_RUN_BINDING)


def preview_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print and return the first 20 run-history rows by ``run_id`` as text cells."""
    return show_preview(read_table(spark, tables_dir, "run_history"), ["run_id"])


# The same results in SQL ----------------------------------------------------------------

PATH_SOURCE_SQL = "SELECT * FROM run_history"

APPLY_SCHEMA_SQL = """
SELECT app_id AS id, app_name AS name, user_name AS owner, driver_host AS driver,
       start_ms AS started, end_ms AS ended
FROM app_runs
"""

# A payload is one JSON object; a field of the wrong type makes the whole text
# corrupt but leaves the other fields' values in place.
_IS_OBJECT = (
    "(json_valid(payload) AND left(ltrim(payload), 1) = '{' AND right(rtrim(payload), 1) = '}')"
)
_K_OK = "coalesce(json_type(payload, '$.k'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')"
_V_OK = "coalesce(json_type(payload, '$.v'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"

_PARSED_PAYLOADS = f"""
SELECT *,
       CASE WHEN is_object AND {_K_OK} THEN CAST(json_extract(payload, '$.k') AS BIGINT) END AS k,
       CASE WHEN is_object THEN json_extract_string(payload, '$.src') END AS src,
       CASE WHEN is_object AND {_V_OK} THEN CAST(json_extract(payload, '$.v') AS DOUBLE) END AS v,
       CASE WHEN payload IS NULL OR (is_object AND {_K_OK} AND {_V_OK}) THEN NULL ELSE payload END
         AS corrupt_record
FROM (SELECT *, coalesce({_IS_OBJECT}, false) AS is_object FROM landing_records)
"""

JSON_SOURCE_SQL = f"SELECT record_id, k, src, v, corrupt_record FROM ({_PARSED_PAYLOADS})"

LANDING_MALFORMED_PAYLOADS_SQL = f"""
SELECT record_id, payload, received_at FROM ({_PARSED_PAYLOADS})
WHERE payload IS NOT NULL AND corrupt_record IS NOT NULL
"""


def _preview_cell(column: str) -> str:
    text = f"CAST({column} AS VARCHAR)"
    return f"CASE WHEN length({text}) > 20 THEN left({text}, 17) || '...' ELSE {text} END AS {column}"


PREVIEW_SINK_SQL = (
    "SELECT "
    + ", ".join(
        _preview_cell(c)
        for c in ["run_id", "job", "status", "records", "elapsed_ms", "error", "started_at", "driver_host"]
    )
    + " FROM (SELECT * FROM run_history ORDER BY run_id LIMIT 20)"
)


def landing_latest_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current version of each landing record."""
    return latest_records(read_table(spark, sf_dir, "landing_records"), "record_id", "received_at")
