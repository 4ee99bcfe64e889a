"""Archives: round trip, revisits, order of the index, loser tree."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from pathlib import Path

from pyspark.sql import functions as F

from blocklake.llm import warc

SCHEMA = "capture_id long, url string, captured_at string, payload binary, digest string"


def test_merge_sorted_equals_sorting():
    rnd = random.Random(6)
    for k in (0, 1, 2, 3, 7, 20):
        runs = [sorted(rnd.randint(0, 50) for _ in range(rnd.randint(0, 30))) for _ in range(k)]
        assert list(warc.merge_sorted(runs)) == sorted(x for run in runs for x in run)


def test_round_trip(spark, tmp_path):
    rnd = random.Random(3)
    bodies = [None, b"", b"\r\n\r\n", "é\r\n\r\nWARC/1.1\r\n".encode(), b"x" * 300_000, *(bytes([65 + i]) * i for i in range(1, 20))]
    urls = [None, "", "http://a.example/x y\r\nä", "https://B.example.com/?q#f", "http://b.example.com/", "no scheme"]
    rows = [(i, rnd.choice(urls), f"202401{rnd.randint(1, 9):02}000000", rnd.choice(bodies), "x") for i in range(500)]
    rows += [(None, "http://a.example/", "20240101000000", b"AB", None), (7, rows[7][1], "20240101000000", rows[7][3], None)]
    index = warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path / "w"), archive_bytes=20_000)
    entries = index.withColumn("part", F.input_file_name()).collect()
    entries.sort(key=lambda e: e.part)  # files are numbered in key order
    keys = [(e.url_key, e.captured_at, -1 if e.capture_id is None else e.capture_id) for e in entries]
    assert keys == sorted(keys) and len(keys) == len(rows)
    assert len({e.archive for e in entries}) > 5

    got = warc.read_archives(index, str(tmp_path / "w")).collect()
    holder = {}
    for i, _, _, body, _ in rows:
        holder[body or b""] = max(holder.get(body or b"", -1), -1 if i is None else i)
    want = []
    for i, _, _, body, _ in rows:
        body = body or b""
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        first = holder[body] == (-1 if i is None else i)
        want.append((i, len(body), digest, "response" if first else "revisit", None if first else holder[body]))
    order = lambda r: (r[0] is not None, r[0] or 0, r[3])
    assert sorted((tuple(r)[2:] for r in got), key=order) == sorted(want, key=order)


def test_archives_are_plain_gzip_members(spark, tmp_path):
    one = spark.createDataFrame([(1, "http://a.example/", "20240102030405", b"<p>hi", None)], SCHEMA)
    warc.write_archives(one, str(tmp_path / "w"))
    (archive,) = Path(tmp_path, "w", "archives").iterdir()
    text = gzip.decompress(archive.read_bytes())
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith(b"<p>hi\r\n\r\n")
    assert b"WARC-Date: 2024-01-02T03:04:05Z" in text


def test_small_payloads_are_not_revisited_and_no_rows(spark, tmp_path):
    rows = [(i, "http://a.example/", "20240101000000", b"same", None) for i in range(3)]
    frame = spark.createDataFrame(rows, SCHEMA)
    index = warc.write_archives(frame, str(tmp_path / "a"), least_bytes=5)
    assert {r.record_type for r in warc.read_archives(index, str(tmp_path / "a")).collect()} == {"response"}
    assert warc.read_archives(warc.write_archives(frame.limit(0), str(tmp_path / "b")), str(tmp_path / "b")).count() == 0


def test_index_keeps_large_ids_beside_null_ones(spark, tmp_path):
    rows = [(9007199254740993, "http://a.example/", "20240101000000", b"x"), (None, "http://a.example/", "20240101000000", b"y")]
    captures = spark.createDataFrame(rows, "capture_id long, url string, captured_at string, payload binary")
    index = warc.write_archives(captures, str(tmp_path / "large-ids"))
    assert {r.capture_id for r in index.collect()} == {None, 9007199254740993}
