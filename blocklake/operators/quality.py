"""Validation, quarantine and key-integrity checks.

Records are checked against their table's declared fields before they may be
written: the table must be declared and each value must fit its column.
Instead of aborting a load on the first bad value, rejected records are set
aside in a quarantine table with where they came from.

The warehouse checks (primary keys unique and not NULL, every fact key present
in its dimension) return the violating rows, so an empty result means the
tables may be published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blocklake import schemas
from blocklake.functions.keys import hash_key, packed, packed_keys, unpacked, unpacked_keys
from blocklake.session import broadcast_if_small

UNKNOWN_TABLE = "unknown_table"
IP_TOO_LONG = "ip_too_long"
URL_TOO_LONG = "url_too_long"


def rejection_reason(table_name: Column, ip: Column, url: Column) -> Column:
    """The first failing check of a record, NULL when it passes.

    Checks in order: the table is declared, ip fits 20 characters, url fits
    255 characters. Lengths count characters, and NULL values pass.
    """
    limits = schemas.max_lengths(schemas.ADS_RECORD)
    return (
        F.when(~F.coalesce(table_name.isin(*schemas.RECORD_TYPES), F.lit(False)), F.lit(UNKNOWN_TABLE))
        .when(F.length(ip) > F.lit(limits["ip"]), F.lit(IP_TOO_LONG))
        .when(F.length(url) > F.lit(limits["url"]), F.lit(URL_TOO_LONG))
    )


class SchemaMismatch(ValueError):
    """A batch of records does not have exactly the declared fields and types."""


def check_schema(df: DataFrame, record: T.StructType) -> None:
    """Require exactly the declared fields (names in order) with the declared
    types; raise ``SchemaMismatch`` naming the first difference. A batch that
    passes may still hold over-long values, which ``rejection_reason`` finds
    per row."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in record.fields]
    for i, (w, g) in enumerate(zip(want, got)):
        if w[0] != g[0]:
            raise SchemaMismatch(f"field {i} is {g[0]!r}, declared {w[0]!r}")
        if w[1] != g[1]:
            raise SchemaMismatch(f"field {w[0]!r} has type {g[1].simpleString()}, declared {w[1].simpleString()}")
    if len(got) < len(want):
        raise SchemaMismatch(f"missing fields {[n for n, _ in want[len(got):]]}")
    if len(got) > len(want):
        raise SchemaMismatch(f"unexpected fields {[n for n, _ in got[len(want):]]}")


def validate_rows(records: DataFrame) -> DataFrame:
    """One row per record: fetch_id, line_no, table_name, ok, reason."""
    reason = rejection_reason(F.col("table_name"), F.col("ip"), F.col("url"))
    return records.select("fetch_id", "line_no", "table_name", reason.alias("reason")).select(
        "fetch_id", "line_no", "table_name", F.col("reason").isNull().alias("ok"), "reason"
    )


def check_lengths(records: DataFrame) -> DataFrame:
    """One row per record and over-long column: fetch_id, line_no, column_name, length."""
    limits = schemas.max_lengths(schemas.ADS_RECORD)
    checks = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length"), F.lit(n).alias("limit"))
            for c, n in limits.items()
        ]
    )
    exploded = records.where(
        F.exists(checks, lambda x: x["length"] > x["limit"])
    ).select("fetch_id", "line_no", F.explode(checks).alias("c"))
    return exploded.where(F.col("c.length") > F.col("c.limit")).select(
        "fetch_id", "line_no", F.col("c.column_name").alias("column_name"), F.col("c.length").cast("int").alias("length")
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Rejected records with their origin: run_ts, source_id, fetch_id, line_no,
    table_name, ip, url, reason. Identical rejects recurring are all kept."""
    reason = rejection_reason(F.col("table_name"), F.col("ip"), F.col("url"))
    return records.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "run_ts", "source_id", "fetch_id", "line_no", "table_name", "ip", "url", "reason"
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejects per (run_ts, source_id, reason) and the distinct (ip, url) among them."""
    return rejects.groupBy("run_ts", "source_id", "reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_distinct(F.coalesce(F.col("ip"), F.lit("\u0000null")), F.col("url")).alias("distinct_values"),
    )


def key_text(keys: Sequence[str]) -> Column:
    """Key parts joined by '|', NULL parts as ''."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def check_primary_key(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Key values occurring more than once or with a NULL part:
    table_name, key_text, occurrences."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    grouped = packed_keys(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = unpacked_keys(grouped.where((F.col("occurrences") > 1) | any_null), keys)
    return bad.select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_text"), "occurrences")


def check_stored_key(rows: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """As check_primary_key, for the stored rows of a table, with ``batch``.

    A later batch may hold a key again, as its new version; a key that stands
    twice in one batch is a violation. ``occurrences`` is the most in any batch.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    in_batch = packed_keys(rows, keys).groupBy("batch", *keys).agg(F.count(F.lit(1)).alias("n"))
    # Only violations go on to meet those of other batches.
    bad = unpacked_keys(in_batch.where((F.col("n") > 1) | any_null), keys).groupBy(*keys).agg(F.max("n").alias("occurrences"))
    return bad.select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_text"), "occurrences")


def missing_foreign_keys(fact: DataFrame, column: str, dimension: DataFrame) -> DataFrame:
    """Distinct fact keys (``column``) with no equal dimension ``hash_key``.

    The fact side is reduced to its distinct keys first, with map-side partial
    aggregation, so a key that holds a large share of the fact (the key of
    0.0.0.0 or of '') is one row before any shuffle. Keys are shuffled packed.
    """
    fact_keys = fact.select(packed(F.col(column)).alias("key")).distinct()
    dim_keys = dimension.select(packed(F.col("hash_key")).alias("key")).distinct()
    return fact_keys.join(dim_keys, "key", "left_anti").select(unpacked(F.col("key")).alias(column))


def check_foreign_keys(fact: DataFrame, fact_table: str, column: str, dimension: DataFrame) -> DataFrame:
    """Fact rows whose key has no equal dimension hash_key, once per fact row:
    fact_table, column_name, hash_key.

    Missing keys are found on distinct keys; only then are the fact rows of
    those keys selected, with a semi-join whose small side (normally empty)
    is broadcast after a size check, so the fact is not shuffled by key.
    """
    missing = broadcast_if_small(missing_foreign_keys(fact, column, dimension))
    orphans = fact.join(missing, fact[column].eqNullSafe(missing[column]), "left_semi")
    return orphans.select(
        F.lit(fact_table).alias("fact_table"), F.lit(column).alias("column_name"), F.col(column).alias("hash_key")
    )


def hash_collisions(values: DataFrame, dimension: str) -> DataFrame:
    """(dimension, hash_key) shared by two or more distinct values, NULL and ''
    counted as one value: dimension, hash_key, values_count."""
    distinct = values.select(F.coalesce(F.col("value"), F.lit("")).alias("value")).distinct()
    keyed = distinct.select(hash_key(F.col("value")).alias("hash_key"), "value")
    grouped = keyed.groupBy("hash_key").agg(F.count(F.lit(1)).alias("values_count"))
    return grouped.where(F.col("values_count") > 1).select(F.lit(dimension).alias("dimension"), "hash_key", "values_count")
