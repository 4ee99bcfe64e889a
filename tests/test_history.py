"""The three-run history: lake and warehouse stamps, sizes and statistics,
computed in one pass and by applying the runs one at a time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from blocklake import schemas
from blocklake.plans import history as history_module
from blocklake.plans import queries
from blocklake.plans import run as etl
from blocklake.plans.history import History
from blocklake.sources import landing
from blocklake.sources.inputs import FeedInputs
from blocklake.sources.store import TableStore
from tests.history_tables import ADS_URL, MAL_URL, RUNS, write_history


def hk(value: str) -> str:
    h = hashlib.md5(value.encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


EXPECTED = {
    schemas.LAKE_ADS: {("0.0.0.0", "a.example"): 1, ("0.0.0.0", "b.example"): 2, ("0.0.0.0", "c.example"): 3},
    schemas.LAKE_MALWARE: {("b.example",): 1, ("m.example",): 2},
    schemas.IP_MAPPING: {(hk("0.0.0.0"), "0.0.0.0"): 3},
    schemas.URL_MAPPING: {
        (hk("a.example"), "a.example"): 2,
        (hk("b.example"), "b.example"): 3,
        (hk("c.example"), "c.example"): 3,
        (hk("m.example"), "m.example"): 3,
    },
    schemas.ADS_FACT: {
        (hk("0.0.0.0"), hk("a.example")): 2,
        (hk("0.0.0.0"), hk("b.example")): 3,
        (hk("0.0.0.0"), hk("c.example")): 3,
    },
    schemas.MALWARE_FACT: {(hk("b.example"),): 2, (hk("m.example"),): 3},
}


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("history"))
    write_history(spark, base)
    return History(FeedInputs(spark, base))


def _stamped(df, spec):
    cols = [c for c in spec.schema.fieldNames() if c != "etl_timestamp"]
    runs = {us: i + 1 for i, us in enumerate(sorted(int(r.timestamp() * 1e6) for r in RUNS))}
    out = {}
    for r in df.select(*cols, F.unix_micros("etl_timestamp").alias("us")).collect():
        out[tuple(r[c] for c in cols)] = runs[r.us]
    return out


@pytest.mark.parametrize("spec", schemas.DATA_TABLES, ids=lambda s: s.qualified)
def test_closed_form_tables(history, spec):
    assert _stamped(history.table(spec), spec) == EXPECTED[spec]


def test_sizes_per_run(history):
    sizes = {(r.run_no, r.table_name): r.res_row_count for r in history.sizes().collect()}
    assert [sizes[(r, "datalake.ads_and_trackers")] for r in (1, 2, 3)] == [2, 3, 3]
    assert [sizes[(r, "datalake.malware")] for r in (1, 2, 3)] == [2, 2, 2]
    assert [sizes[(r, "dwh.hash_key_ip_mapping")] for r in (1, 2, 3)] == [1, 1, 1]
    assert [sizes[(r, "dwh.hash_key_url_mapping")] for r in (1, 2, 3)] == [3, 4, 4]
    assert [sizes[(r, "dwh.ads_and_trackers")] for r in (1, 2, 3)] == [2, 3, 3]
    assert [sizes[(r, "dwh.malware")] for r in (1, 2, 3)] == [2, 2, 2]


def test_datalake_statistics(history):
    stats = {
        (r.run_no, r.table_name): (r.inserting_row_count, r.res_row_count)
        for r in history.datalake_statistics().collect()
    }
    assert [stats[(r, "ads_and_trackers")] for r in (1, 2, 3)] == [(3, 2), (2, 3), (1, 3)]
    assert [stats[(r, "malware")] for r in (1, 2, 3)] == [(2, 2), (1, 2), (0, 0)]


def test_incremental_runs_equal_closed_form(spark, history, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    reports = [etl.apply_run(history, store, r) for r in (1, 2, 3)]
    for spec in schemas.DATA_TABLES:
        assert _stamped(store.state(spec), spec) == EXPECTED[spec], spec.qualified
    assert [reports[i].sizes["dwh.hash_key_url_mapping"] for i in range(3)] == [3, 4, 4]
    stats = store.state(schemas.LAKE_STATISTICS).where(F.col("source") == MAL_URL)
    got = sorted((r.etl_timestamp, r.inserting_row_count, r.res_row_count) for r in stats.collect())
    assert [(g[1], g[2]) for g in got] == [(2, 2), (1, 2), (0, 0)]
    # Run 1's ads download was landed twice, and each of its lines counts once.
    ads = store.state(schemas.LAKE_STATISTICS).where(F.col("source") == ADS_URL).orderBy("etl_timestamp")
    assert [(r.inserting_row_count, r.res_row_count) for r in ads.collect()] == [(3, 2), (2, 3), (1, 3)]

    # Repeating the last run with the same stamp changes no row.
    before = {spec: _stamped(store.state(spec), spec) for spec in schemas.DATA_TABLES}
    etl.apply_run(history, store, 3)
    for spec in schemas.DATA_TABLES:
        assert _stamped(store.state(spec), spec) == before[spec]


def test_stopped_attempt_is_discarded(spark, history, tmp_path):
    store = TableStore(spark, str(tmp_path / "restart"))
    etl.backfill(history, store, upto=1)
    stopped = landing.current_fetches(history.inputs, current_only=False).where(F.col("run_id") == 2)
    etl.apply_run(history, store, 2, fetches=stopped.withColumn("run_no", F.lit(2)), commit=False, check_keys=False)
    # The partial batch holds z.example but is invisible until committed.
    assert "z.example" not in {r.url for r in store.state(schemas.LAKE_ADS).collect()}
    etl.apply_run(history, store, 2)
    etl.apply_run(history, store, 3)
    for spec in schemas.DATA_TABLES:
        assert _stamped(store.state(spec), spec) == EXPECTED[spec], spec.qualified


def test_backfill_equals_replay(spark, history, tmp_path):
    store = TableStore(spark, str(tmp_path / "backfill"))
    etl.backfill(history, store)
    for spec in schemas.DATA_TABLES:
        assert _stamped(store.state(spec), spec) == EXPECTED[spec], spec.qualified
    wm = {(r.run_no, r.table_name): r.watermark for r in history.watermarks().collect()}
    assert wm[(1, "malware")] is None
    assert wm[(3, "malware")].timestamp() == RUNS[1].timestamp()


def test_compaction_keeps_state_and_later_runs(spark, history, tmp_path):
    store = TableStore(spark, str(tmp_path / "compact"))
    etl.backfill(history, store, upto=2)
    before = {spec: _stamped(store.state(spec), spec) for spec in schemas.DATA_TABLES}
    for spec in schemas.ALL_TABLES:
        store.compact(spec)
    for spec in schemas.DATA_TABLES:
        assert _stamped(store.state(spec), spec) == before[spec], spec.qualified
    assert store.state(schemas.LAKE_STATISTICS).count() == 4
    etl.apply_run(history, store, 3)
    for spec in schemas.DATA_TABLES:
        assert _stamped(store.state(spec), spec) == EXPECTED[spec], spec.qualified


def test_backfill_of_more_runs_than_one_row_marks(spark, history, tmp_path, monkeypatch):
    """With two runs to a row, the refresh after the second run falls into the next row."""
    monkeypatch.setattr(history_module, "RUNS_A_ROW", 2)
    store = TableStore(spark, str(tmp_path / "rows"))
    etl.backfill(history, store)
    for spec in schemas.DATA_TABLES:
        assert _stamped(store.state(spec), spec) == EXPECTED[spec], spec.qualified
    sizes = {(r.run_no, r.table_name): r.res_row_count for r in history.sizes().collect()}
    for run_no in range(1, history.n_runs + 1):
        stored = store.commits().where(F.col("run_us") == history.run_us(run_no)).first().sizes
        assert stored == {spec.qualified: sizes[run_no, spec.qualified] for spec in schemas.DATA_TABLES}


@pytest.mark.parametrize("runs_a_row", [history_module.RUNS_A_ROW, 2])
def test_latest_run_starts_from_each_key_stored_once(spark, history, monkeypatch, runs_a_row):
    monkeypatch.setattr(history_module, "RUNS_A_ROW", runs_a_row)
    store = queries._prepared_store(history, "once", 2)
    for spec in schemas.DATA_TABLES:
        assert store.rows(spec).groupBy(*spec.key).count().where("count > 1").isEmpty(), spec.qualified
    etl.apply_run(history, store, 3)
    for spec in schemas.DATA_TABLES:
        assert _stamped(store.state(spec), spec) == EXPECTED[spec], spec.qualified


def test_backfill_shuffles_a_key_once_for_all_its_runs(history):
    """Every run holds the same keys again; what is kept has one row for each."""
    history.keep_sightings(history.n_runs)
    try:
        kept = history._sightings.groupBy("table_name", "ip", "url").count()
        assert kept.where("count > 1").isEmpty() and history._sightings.where("bit_count(runs) > 1").count() > 0
    finally:
        history.release_sightings()


@pytest.mark.parametrize("runs_a_row", [history_module.RUNS_A_ROW, 2])
def test_refreshes_read_keys_of_their_run_and_the_one_before(history, monkeypatch, runs_a_row):
    monkeypatch.setattr(history_module, "RUNS_A_ROW", runs_a_row)
    delta = history.warehouse_delta(schemas.ADS)
    number = {ts.timestamp(): i for i, ts in enumerate(RUNS, start=1)}
    read = [(number[r.run_ts.timestamp()], r.url[0], number[r.etl_timestamp.timestamp()]) for r in delta.collect()]
    assert sorted(read) == [(1, "a", 1), (1, "b", 1), (2, "a", 1), (2, "b", 2), (2, "c", 2), (3, "b", 2), (3, "c", 3)]
    if runs_a_row > len(RUNS):
        plan = history.warehouse_delta(schemas.ADS)._jdf.queryExecution().executedPlan().toString()
        assert len([line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "url#" in line]) == 1
