"""Checks of stored tables report what a test plants in them (all rows made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blocklake import schemas
from blocklake.plans import queries
from blocklake.plans import run as etl
from blocklake.plans.history import History
from blocklake.sources.inputs import FeedInputs
from blocklake.sources.store import TableStore
from tests.conftest import data_dir
from tests.test_plans import _plan


class LosesDimensionRows(TableStore):
    """Writes every table but leaves one key out of the URL dimension."""

    def write_batches(self, spec, df, *args):
        if spec is schemas.URL_MAPPING:
            lost = df.agg(F.min("hash_key")).first()[0]
            df = df.where(F.col("hash_key") != lost)
        super().write_batches(spec, df, *args)


def test_orphan_stops_the_load_before_the_commit(spark, tmp_path):
    history = History(FeedInputs(spark, data_dir("sf0.001")))
    store = LosesDimensionRows(spark, str(tmp_path / "store"))
    with pytest.raises(etl.KeyCheckError, match="hash_key_url"):
        etl.backfill(history, store, specs=schemas.WAREHOUSE_TABLES)
    assert store.commits().isEmpty()


def test_planted_faults_are_reported(spark, tmp_path):
    inputs = FeedInputs(spark, data_dir("sf0.001"))
    store = TableStore(spark, str(tmp_path / "store"))
    etl.backfill(History(inputs), store)
    last = store.commits().orderBy(F.desc("run_us")).first().batch
    runs = inputs.etl_runs.select("run_ts").distinct()
    assert queries.stored_key_violations(store).count() == 0
    assert queries.stored_orphans(store).count() == 0
    before = {(r.run_ts, r.table_name): r.actual_count for r in queries.stored_sizes(store, runs).collect()}

    twice = store.batches(schemas.LAKE_MALWARE, [last]).limit(1).drop("batch")
    url = twice.first().url
    store.write_batch(schemas.LAKE_MALWARE, twice, last)
    orphan = store.batches(schemas.MALWARE_FACT, [last]).limit(1).withColumn("hash_key_url", F.lit("made-up"))
    store.write_batch(schemas.MALWARE_FACT, orphan.drop("batch"), last)
    extra = store.batches(schemas.LAKE_MALWARE, [last]).limit(1).withColumn("url", F.lit("made-up.example"))
    store.write_batch(schemas.LAKE_MALWARE, extra.drop("batch"), last)

    assert [tuple(r) for r in queries.stored_key_violations(store).collect()] == [("datalake.malware", url, 2)]
    assert [tuple(r) for r in queries.stored_orphans(store).collect()] == [("dwh.malware", "hash_key_url", "made-up")]
    after = {(r.run_ts, r.table_name): r for r in queries.stored_sizes(store, runs).collect()}
    changed = [k for k, r in after.items() if r.actual_count != before[k]]
    assert changed == [(max(k[0] for k in after), "malware")] and not after[changed[0]].agrees


def test_sizes_after_a_run_and_after_its_repeat(spark, tmp_path):
    history = History(FeedInputs(spark, data_dir("sf0.001")))
    store = TableStore(spark, str(tmp_path / "store"))
    last = history.n_runs
    etl.backfill(history, store, upto=last - 1, specs=schemas.DATA_TABLES)
    for _ in range(2):  # the second batch of the run replaces the first
        report = etl.apply_run(history, store, last)
        assert report.sizes == {spec.qualified: store.state(spec).count() for spec in schemas.DATA_TABLES}
    assert store.commits().count() == last

    counts = {r.table_name: (r.row_count, r.stamped_rows) for r in queries._table_counts(store, report.run_us).collect()}
    stamped = F.count(F.when(F.unix_micros("etl_timestamp") == report.run_us, 1))
    for spec in schemas.DATA_TABLES:
        assert counts[spec.qualified] == tuple(store.state(spec).agg(F.count(F.lit(1)), stamped).first())

    ctx = etl.RunContext(store, report.run_us, report.batch)
    plan = ctx.seen_before(schemas.LAKE_ADS, 10)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "SortMergeJoin" not in plan


def test_large_run_shuffles_stored_keys_once(spark, tmp_path, monkeypatch):
    """Without a broadcast, the keys of the run and of earlier runs are shuffled to meet, and not again."""
    history = History(FeedInputs(spark, data_dir("sf0.001")))
    store = TableStore(spark, str(tmp_path / "store"))
    etl.backfill(history, store, specs=(schemas.LAKE_ADS,))
    last = store.commits().orderBy(F.desc("run_us")).first()
    ctx = etl.RunContext(store, last.run_us, last.batch)
    few = ctx.seen_before(schemas.LAKE_ADS, 10).count()
    monkeypatch.setattr(etl, "BROADCAST_MAX_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        seen = ctx.seen_before(schemas.LAKE_ADS, 10)
        shuffles = [line for line in _plan(seen).splitlines() if "Exchange hashpartitioning(" in line and "url" in line]
        assert len(shuffles) == 2
        assert 0 < seen.count() == few
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
