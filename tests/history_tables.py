"""A small three-run collector history written as input tables.

All hosts, URLs and runs are made up for the tests. One hosts feed loads the
ads lake (every IP 0.0.0.0) and one Adblock feed the malware lake:

    run 1: ads a, b, b      malware b, m
    run 2: ads b, c         malware m
    run 3: ads c            malware HTTP 404 (its HTML error body is landed too)

Run 2's first attempt was stopped after fetching only the ads feed with an
extra host z; its restart fetched both feeds again. Run 1's ads download was
landed twice.
"""

from __future__ import annotations

import datetime as dt

from blocklake import schemas

UTC = dt.timezone.utc
RUNS = [dt.datetime(2024, 3, d, 6, 0, tzinfo=UTC) for d in (4, 11, 18)]
ADS_URL = "https://feeds.example/ads/hosts"
MAL_URL = "https://feeds.example/malware/list.txt"


def write_history(spark, base: str, manifests: list | None = None) -> None:
    listed = dt.datetime(2024, 3, 1, tzinfo=UTC)
    sources = [(1, "ads_and_trackers", ADS_URL, 0, None, listed, None), (2, "malware", MAL_URL, 0, None, listed, None)]
    runs = [
        (1, RUNS[0], 1, RUNS[0], RUNS[0] + dt.timedelta(minutes=5), "succeeded", "c1"),
        (2, RUNS[1], 1, RUNS[1], None, "stopped", "c1"),
        (3, RUNS[1], 2, RUNS[1] + dt.timedelta(hours=1), RUNS[1] + dt.timedelta(hours=1, minutes=3), "succeeded", "c1"),
        (4, RUNS[2], 1, RUNS[2], RUNS[2] + dt.timedelta(minutes=4), "succeeded", "c1"),
    ]
    fetches = [
        (11, 1, 1, RUNS[0], 200, "text/plain", None),
        (12, 1, 2, RUNS[0], 200, "text/plain", None),
        (21, 2, 1, RUNS[1], 200, "text/plain", None),
        (31, 3, 1, RUNS[1], 200, "text/plain", None),
        (32, 3, 2, RUNS[1], 200, "text/plain", None),
        (41, 4, 1, RUNS[2], 200, "text/plain", None),
        (42, 4, 2, RUNS[2], 404, "text/html", None),
    ]
    body = {
        11: ["# made-up ads feed", "0.0.0.0 a.example", "0.0.0.0 b.example", "0.0.0.0 b.example"],
        12: ["[Adblock Plus 2.0]", "||b.example^", "||m.example^"],
        21: ["0.0.0.0 b.example", "0.0.0.0 z.example"],
        31: ["0.0.0.0 b.example", "0.0.0.0 c.example"],
        32: ["||m.example^"],
        41: ["0.0.0.0 c.example"],
        42: ["<html><body>404 ||not.example^</body></html>"],
    }
    lines = []
    for fetch_id, text in body.items():
        src = next(f[2] for f in fetches if f[0] == fetch_id)
        landed = next(f[3] for f in fetches if f[0] == fetch_id) + dt.timedelta(minutes=1)
        for i, line in enumerate(text, start=1):
            lines.append((fetch_id, i, line, src, landed))
    lines += [row for row in lines if row[0] == 11]  # the repeated landing
    tables = {
        "feed_sources": sources,
        "etl_runs": runs,
        "feed_fetches": fetches,
        "feed_lines": lines,
        "manifests": manifests or [],
        "legacy_lake_ads": [],
        "legacy_lake_malware": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.INPUT_SCHEMAS[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
