"""Validation and key checks find planted violations and pass clean tables."""

from __future__ import annotations

from blocklake.operators import quality


def test_validate_rows_reasons(spark):
    rows = [
        (1, 1, "ads_and_trackers", "0.0.0.0", "ok.example"),
        (1, 2, "ads_and_trackers", "1" * 21, "x.example"),
        (1, 3, "ads_and_trackers", "1" * 21, "u" * 256),
        (1, 4, "malware", None, "u" * 256),
        (1, 5, "phishing", "", "p.example"),
        (1, 6, "malware", None, None),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, line_no int, table_name string, ip string, url string")
    got = {r.line_no: (r.ok, r.reason) for r in quality.validate_rows(df).collect()}
    assert got == {
        1: (True, None),
        2: (False, "ip_too_long"),
        3: (False, "ip_too_long"),
        4: (False, "url_too_long"),
        5: (False, "unknown_table"),
        6: (True, None),
    }
    lengths = {(r.line_no, r.column_name): r.length for r in quality.check_lengths(df).collect()}
    assert lengths == {(2, "ip"): 21, (3, "ip"): 21, (3, "url"): 256, (4, "url"): 256}


def test_primary_key_violations(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("a", "x"), ("a", "y"), (None, "z"), ("", "z")], "ip string, url string"
    )
    got = {(r.key_text, r.occurrences) for r in quality.check_primary_key(df, "t", ["ip", "url"]).collect()}
    assert got == {("a|x", 2), ("|z", 1)}


def test_foreign_key_orphans_once_per_fact_row(spark):
    dim = spark.createDataFrame([("k1",), ("k2",)], "hash_key string")
    fact = spark.createDataFrame([("k1",), ("k3",), ("k3",), (None,)], "hash_key_url string")
    got = sorted(
        (r.hash_key or "") for r in quality.check_foreign_keys(fact, "dwh.malware", "hash_key_url", dim).collect()
    )
    assert got == ["", "k3", "k3"]


def test_hash_collisions_count_null_and_empty_once(spark):
    df = spark.createDataFrame([("",), (None,), ("a",), ("a",)], "value string")
    assert quality.hash_collisions(df, "url").count() == 0


def test_reject_summary_counts_null_ip_values(spark):
    rows = [
        (None, 7, "url_too_long", None, "u" * 256),
        (None, 7, "url_too_long", None, "u" * 256),
        (None, 7, "url_too_long", None, "v" * 256),
    ]
    df = spark.createDataFrame(rows, "run_ts timestamp, source_id long, reason string, ip string, url string")
    (r,) = quality.reject_summary(df).collect()
    assert (r.rejects, r.distinct_values) == (3, 2)


def test_schema_check(spark):
    import pytest

    from blocklake import schemas

    ok = spark.createDataFrame([("0.0.0.0", "a.example")], "ip string, url string")
    quality.check_schema(ok, schemas.ADS_RECORD)
    quality.check_schema(spark.createDataFrame([(None,)], "url string"), schemas.MALWARE_RECORD)
    bad = [
        spark.createDataFrame([("a.example",)], "url string"),
        spark.createDataFrame([("a", "b", "c")], "ip string, url string, extra string"),
        spark.createDataFrame([(1, "b")], "ip int, url string"),
        spark.createDataFrame([("b", "a")], "url string, ip string"),
    ]
    for df in bad:
        with pytest.raises(quality.SchemaMismatch):
            quality.check_schema(df, schemas.ADS_RECORD)
