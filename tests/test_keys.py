"""Hash keys, stored values and durations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blocklake import schemas
from blocklake.functions.keys import EMPTY_HASH_KEY, elapsed_minutes, empty_to_null, hash_key, packed, unpacked
from blocklake.sources.store import TableStore

KNOWN_KEYS = {
    "": "d41d8cd9-8f00-b204-e980-0998ecf8427e",
    "0.0.0.0": "f1f17934-834a-e261-3699-701054ef9684",
    "127.0.0.1": "f528764d-624d-b129-b32c-21fbca0cb8d6",
    "a.example": "af60befa-758e-782d-f5bd-f9901187616d",
}


def test_hash_key_values(spark):
    df = spark.createDataFrame([(k,) for k in KNOWN_KEYS] + [(None,)], "v string")
    got = {r.v: r.k for r in df.select("v", hash_key(F.col("v")).alias("k")).collect()}
    for value, key in KNOWN_KEYS.items():
        assert got[value] == key
    assert got[None] == EMPTY_HASH_KEY


def test_hash_key_matches_python_md5(spark):
    import hashlib

    values = ["Bücher.example", "o'quote", "a\\b", " spaced ", "UPPER"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.k for r in df.select("v", hash_key(F.col("v")).alias("k")).collect()}
    for v in values:
        h = hashlib.md5(v.encode("utf-8")).hexdigest()
        assert got[v] == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def test_empty_to_null(spark):
    df = spark.createDataFrame([("",), (None,), ("  ",), ("x",)], "v string")
    got = [r.s for r in df.select(empty_to_null(F.col("v")).alias("s")).collect()]
    assert got == [None, None, "  ", "x"]


def test_elapsed_minutes(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    cases = [(100, 1.67), (160.5, 2.68), (3, 0.05), (0.3, 0.01), (0.29, 0.0), (478, 7.97)]
    rows = [(t0, t0 + dt.timedelta(seconds=s)) for s, _ in cases] + [(t0, None)]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp")
    got = [r.m for r in df.select(elapsed_minutes(F.col("s"), F.col("e")).alias("m")).collect()]
    assert got == [m for _, m in cases] + [None]


def test_packed_keys_come_back_as_they_were(spark):
    texts = ["d41d8cd9-8f00-b204-e980-0998ecf8427e", "D41D8CD9-8f00-b204-e980-0998ecf8427e", "made-up", "sixteen letters.", "ab", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("packed", packed(F.col("text")))
    got = {r.text: (r.back, r.size) for r in rows.select("text", unpacked(F.col("packed")).alias("back"), F.length("packed").alias("size")).collect()}
    assert {text: back for text, (back, _) in got.items()} == {t: t for t in texts}
    assert [t for t, (_, size) in got.items() if size == 16] == texts[:1]


def test_stored_keys_take_less_room_than_their_text(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    rows = spark.range(0, 20_000, 1, 1).select(hash_key(F.col("id").cast("string")).alias("hash_key_url"), F.lit(None).cast("timestamp").alias("etl_timestamp"))
    store.write_batch(schemas.MALWARE_FACT, rows, "made-up")
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 26 * 20_000
