"""Declared schemas of the input tables and of every table the ETL writes.

Each written table is declared once: its Spark schema, its key columns and, for
the record types, the maximum text length of each field (kept in the field
metadata as ``max_length``) and an optional output name (``renamed``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# ---------------------------------------------------------------- input tables

FEED_SOURCES = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("declared_format", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("delisted_at", T.TimestampType()),
    ]
)

MANIFESTS = T.StructType(
    [
        T.StructField("manifest_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("doc", T.StringType()),
    ]
)

ETL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("collector", T.StringType()),
    ]
)

FEED_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content_length", T.LongType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

LEGACY_LAKE_ADS = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("etl_timestamp", T.TimestampType()),
    ]
)

LEGACY_LAKE_MALWARE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("etl_timestamp", T.TimestampType()),
    ]
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "feed_sources": FEED_SOURCES,
    "manifests": MANIFESTS,
    "etl_runs": ETL_RUNS,
    "feed_fetches": FEED_FETCHES,
    "feed_lines": FEED_LINES,
    "legacy_lake_ads": LEGACY_LAKE_ADS,
    "legacy_lake_malware": LEGACY_LAKE_MALWARE,
}

# ---------------------------------------------------------------- record types


def _text(name: str, max_length: int, renamed: str | None = None) -> T.StructField:
    meta = {"max_length": max_length}
    if renamed is not None:
        meta["renamed"] = renamed
    return T.StructField(name, T.StringType(), nullable=True, metadata=meta)


# Parsed tokens are assigned to these fields by position; the lengths are the
# lake column limits (ip 20 characters, url 255 characters).
ADS_RECORD = T.StructType([_text("ip", 20, renamed="ip"), _text("url", 255)])
MALWARE_RECORD = T.StructType([_text("url", 255)])

ADS = "ads_and_trackers"
MALWARE = "malware"

RECORD_TYPES: dict[str, T.StructType] = {ADS: ADS_RECORD, MALWARE: MALWARE_RECORD}
LAKE_KEYS: dict[str, list[str]] = {ADS: ["ip", "url"], MALWARE: ["url"]}


def max_lengths(record: T.StructType) -> dict[str, int]:
    """Field name -> declared maximum length, for fields that declare one."""
    return {f.name: f.metadata["max_length"] for f in record.fields if "max_length" in f.metadata}


def output_name(field: T.StructField) -> str:
    """The name a field is written under: its ``renamed`` alias, else its own."""
    return field.metadata.get("renamed") or field.name


# ---------------------------------------------------------------- written tables


@dataclass(frozen=True)
class TableSpec:
    """A table written by the ETL: namespace, name, row schema and key."""

    namespace: str
    name: str
    schema: T.StructType
    key: tuple[str, ...]

    @property
    def qualified(self) -> str:
        return f"{self.namespace}.{self.name}"


_TS = T.TimestampType()
_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


LAKE_ADS = TableSpec(
    "datalake", ADS, _struct(("ip", _S), ("url", _S), ("etl_timestamp", _TS)), ("ip", "url")
)
LAKE_MALWARE = TableSpec("datalake", MALWARE, _struct(("url", _S), ("etl_timestamp", _TS)), ("url",))
LAKE_STATISTICS = TableSpec(
    "datalake",
    "build_datalake_statistics",
    _struct(
        ("etl_timestamp", _TS),
        ("stage", _S),
        ("schema", _S),
        ("table_name", _S),
        ("source", _S),
        ("inserting_row_count", _L),
        ("res_row_count", _L),
        ("execution_time_min", _D),
        ("load_timestamp", _TS),
    ),
    ("etl_timestamp", "stage", "schema", "table_name", "source"),
)
QUARANTINE = TableSpec(
    "datalake",
    "quarantine",
    _struct(
        ("run_ts", _TS),
        ("source_id", _L),
        ("fetch_id", _L),
        ("line_no", T.IntegerType()),
        ("table_name", _S),
        ("ip", _S),
        ("url", _S),
        ("reason", _S),
    ),
    ("fetch_id", "line_no"),
)
HOST_NOTES = TableSpec(
    "datalake",
    "host_notes",
    _struct(("table_name", _S), ("host", _S), ("note", _S), ("etl_timestamp", _TS), ("sources", _L)),
    ("table_name", "host", "note"),
)
IP_MAPPING = TableSpec(
    "dwh", "hash_key_ip_mapping", _struct(("hash_key", _S), ("ip", _S), ("etl_timestamp", _TS)), ("hash_key",)
)
URL_MAPPING = TableSpec(
    "dwh", "hash_key_url_mapping", _struct(("hash_key", _S), ("url", _S), ("etl_timestamp", _TS)), ("hash_key",)
)
ADS_FACT = TableSpec(
    "dwh",
    ADS,
    _struct(("hash_key_ip", _S), ("hash_key_url", _S), ("etl_timestamp", _TS)),
    ("hash_key_ip", "hash_key_url"),
)
MALWARE_FACT = TableSpec("dwh", MALWARE, _struct(("hash_key_url", _S), ("etl_timestamp", _TS)), ("hash_key_url",))
DWH_STATISTICS = TableSpec(
    "dwh",
    "build_dwh_statistics",
    _struct(
        ("etl_timestamp", _TS),
        ("stage", _S),
        ("schema", _S),
        ("table_name", _S),
        ("res_row_count", _L),
        ("execution_time_min", _D),
        ("load_timestamp", _TS),
    ),
    ("etl_timestamp", "stage", "schema", "table_name"),
)

LAKE_TABLES = (LAKE_ADS, LAKE_MALWARE)
WAREHOUSE_TABLES = (IP_MAPPING, URL_MAPPING, ADS_FACT, MALWARE_FACT)
DATA_TABLES = LAKE_TABLES + WAREHOUSE_TABLES
ALL_TABLES = DATA_TABLES + (LAKE_STATISTICS, DWH_STATISTICS, QUARANTINE)

# Foreign keys of the facts: (fact, column, dimension).
FOREIGN_KEYS = (
    (ADS_FACT, "hash_key_ip", IP_MAPPING),
    (ADS_FACT, "hash_key_url", URL_MAPPING),
    (MALWARE_FACT, "hash_key_url", URL_MAPPING),
)

# Warehouse refresh order when no warehouse manifest is given.
DEFAULT_WAREHOUSE_ORDER = ("hash_key_ip_mapping", "hash_key_url_mapping", ADS, MALWARE)
