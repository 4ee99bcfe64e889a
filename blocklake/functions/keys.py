"""Scalar functions of the warehouse: hash keys, stored values, run stamps, durations."""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARGIN = " " * 17
KEY_TEXT = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

# Key of the empty string (and of NULL, which hashes as empty).
EMPTY_HASH_KEY = "d41d8cd9-8f00-b204-e980-0998ecf8427e"


def hash_key(value: Column) -> Column:
    """Deterministic warehouse surrogate key of a text value.

    The lower-case hexadecimal MD5 of the value's UTF-8 bytes, NULL hashed as
    '', written in 8-4-4-4-12 groups like a UUID. Facts compute their keys
    with this function instead of looking them up in the dimensions.
    """
    return _with_dashes(F.md5(F.coalesce(value, F.lit(""))))


def hash_bytes(value: Column) -> Column:
    """The key of a value as its 16 bytes, which take less than half the room when rows are shuffled."""
    return F.unhex(F.md5(F.coalesce(value, F.lit(""))))


def key_of_bytes(key: Column) -> Column:
    """:func:`hash_key` of the value that :func:`hash_bytes` was given."""
    return _with_dashes(F.lower(F.hex(key)))


def packed(key: Column) -> Column:
    """A stored key as 16 bytes; text that is no key stays text, behind a margin that makes it longer."""
    short = F.unhex(F.replace(key, F.lit("-"), F.lit("")))
    return F.when(key.rlike(KEY_TEXT), short).otherwise(F.concat(F.lit(MARGIN), key).cast("binary"))


def unpacked(key: Column) -> Column:
    """The text that :func:`packed` was given."""
    return F.when(F.length(key) == 16, key_of_bytes(key)).otherwise(F.substring(key.cast("string"), len(MARGIN) + 1, 1 << 30))


def packed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the hash keys among ``keys`` :func:`packed`, to be grouped or joined by them."""
    return rows.withColumns({k: packed(F.col(k)) for k in _hash_keys(keys)})


def unpacked_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that :func:`packed_keys` was given."""
    return rows.withColumns({k: unpacked(F.col(k)) for k in _hash_keys(keys)})


def _hash_keys(keys: Sequence[str]) -> list[str]:
    return [k for k in keys if k.startswith("hash_key")]


def _with_dashes(h: Column) -> Column:
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def empty_to_null(value: Column) -> Column:
    """Dimensions store a missing value as NULL rather than ''. Nothing else
    changes: whitespace-only values stay as they are."""
    return F.nullif(value, F.lit(""))


def stamp(run_ts: dt.datetime | Column) -> Column:
    """The run's fixed timestamp as a literal; never a clock reading, which
    would change between the actions of one run."""
    return run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")


def elapsed_minutes(start: Column, end: Column) -> Column:
    """(end - start) in minutes, rounded half away from zero to two decimals;
    NULL when either end is NULL."""
    # Exact integer arithmetic on microseconds: hundredths of a minute are
    # 600,000 us, and adding half of that before truncating rounds half away
    # from zero.
    micros = F.unix_micros(end) - F.unix_micros(start)
    shifted = F.abs(micros) + F.lit(300_000)
    hundredths = (shifted - shifted % F.lit(600_000)) / F.lit(600_000)
    return F.signum(micros) * hundredths / F.lit(100.0)
