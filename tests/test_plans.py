"""Plan checks: parsing stays in the JVM, scans are pruned, and the store
reads only the batches it needs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklake import schemas
from blocklake.functions.keys import hash_key
from blocklake.operators import parse, quality
from blocklake.plans import queries
from blocklake.plans.history import History
from blocklake.sources.inputs import FeedInputs
from blocklake.sources.store import latest_per_key
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def committed(store) -> dict[int, str]:
    return dict(store.commits().select("run_us", "batch").orderBy("run_us").collect())


def partitions_read(df) -> int:
    """Partition folders of stored tables that a query opens."""
    return _measured(df, "Scan parquet", "numPartitions")


def _measured(df, operator: str, metric: str) -> int:
    """Sum of a metric over the operators of a query with this name, once it has run."""
    df.collect()
    todo, found = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        name = node.nodeName()
        if name.startswith("AdaptiveSparkPlan"):
            todo.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            todo.append(node.plan())
        elif name.startswith(operator) and node.metrics().contains(metric):
            found += node.metrics().apply(metric).value()
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    return found


def _stored_fact(spark, rows: int) -> DataFrame:
    """Rows of a fact as a run stores them, with made-up hosts."""
    keys = spark.range(rows).select(hash_key(F.col("id").cast("string")).alias("hash_key_url"))
    return keys.withColumns({"etl_timestamp": F.timestamp_seconds(F.lit(0)), "batch": F.lit("made-up")})


def test_stored_key_check_shuffles_rows_once(spark):
    rows = _stored_fact(spark, 1000)
    found = quality.check_stored_key(rows.unionByName(rows.limit(1)), "dwh.malware", ["hash_key_url"])
    assert found.first().occurrences == 2
    assert 1000 < _measured(found, "Exchange", "shuffleRecordsWritten") < 1100


def test_state_shuffles_hash_keys_as_bytes(spark):
    state = latest_per_key(_stored_fact(spark, 1000), schemas.MALWARE_FACT)
    assert _measured(state, "Exchange", "dataSize") <= 1000 * 40  # 64 with the key as text


def test_export_parses_lines_once(spark):
    rules = queries.export_adblock_list(spark, data_dir("sf0.001"))
    assert rules.count() and "feed_lines" not in _plan(rules)
    hosts = queries.export_hosts_file(spark, data_dir("sf0.001"))
    assert hosts.count() and "feed_lines" not in _plan(hosts)


def test_each_line_is_searched_once(spark):
    records = parse.valid_records(FeedInputs(spark, data_dir("sf0.001"))).where("url LIKE '%.example' AND ip <> ''")
    # One search for an Adblock rule and one for each of the two tokens of a hosts line.
    assert _plan(records).count("regexp_extract(") == 3


def test_parse_runs_without_python(spark):
    records = parse.parse_feed_lines(FeedInputs(spark, data_dir("sf0.001")))
    plan = _plan(records)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in records._jdf.queryExecution().executedPlan().treeString() or "*(" in plan


def test_line_scan_reads_only_needed_columns(spark):
    records = parse.parse_feed_lines(FeedInputs(spark, data_dir("sf0.001")))
    plan = _plan(records)
    scan = [line for line in plan.splitlines() if "feed_lines.parquet" in line]
    assert scan, plan
    assert "source_id" not in scan[0].split("ReadSchema:")[-1]


def test_run_cutoff_is_a_literal(spark):
    history = History(FeedInputs(spark, data_dir("sf0.001")))
    lake = history.lake(schemas.ADS, upto=2)
    assert "Python" not in _plan(lake)


def test_store_prunes_batches(spark, tmp_path):
    from blocklake.plans import run as etl
    from blocklake.sources.store import TableStore

    history = History(FeedInputs(spark, data_dir("sf0.001")))
    store = TableStore(spark, str(tmp_path / "s"))
    etl.backfill(history, store, specs=(schemas.LAKE_ADS,))
    batches = committed(store)
    first = list(batches.values())[0]
    plan = _plan(store.batches(schemas.LAKE_ADS, [first]))
    assert "PartitionFilters" in plan and first in plan
    assert os.path.isdir(os.path.join(store.path(schemas.LAKE_ADS), f"batch={first}"))


def test_warehouse_delta_reads_only_batches_since_watermark(spark, tmp_path):
    from blocklake.plans import run as etl
    from blocklake.sources.store import TableStore

    history = History(FeedInputs(spark, data_dir("sf0.001")))
    store = TableStore(spark, str(tmp_path / "s"))
    etl.backfill(history, store, upto=history.n_runs - 1)
    batches = committed(store)
    ctx = etl.RunContext(store, history.run_us(history.n_runs), "00000000000000000000-probe")
    wm = ctx.watermark_us(schemas.ADS_FACT)
    assert wm == history.run_us(history.n_runs - 1)
    delta = ctx.rows(schemas.LAKE_ADS, since_us=wm)
    assert {r.batch for r in delta.select("batch").distinct().collect()} == {batches[wm]}
    assert "dynamicpruning" in _plan(delta)
    assert partitions_read(delta) == 1 < len(batches)


def test_plans_hold_no_list_of_runs(spark, tmp_path):
    from blocklake.plans import run as etl
    from blocklake.sources.store import TableStore

    history = History(FeedInputs(spark, data_dir("sf0.001")))
    store = TableStore(spark, str(tmp_path / "s"))
    etl.backfill(history, store, specs=(schemas.LAKE_ADS,))
    plan = _plan(store.state(schemas.LAKE_ADS))
    assert not any(b in plan for b in committed(store).values())


def test_backfill_writes_bounded_files_per_batch(spark, tmp_path):
    import glob

    from blocklake.plans import run as etl
    from blocklake.sources.store import TableStore

    history = History(FeedInputs(spark, data_dir("sf0.001")))
    store = TableStore(spark, str(tmp_path / "files"))
    etl.backfill(history, store, specs=(schemas.LAKE_ADS, schemas.ADS_FACT))
    batches = committed(store)
    for spec in (schemas.LAKE_ADS, schemas.ADS_FACT):
        for batch in batches.values():
            files = glob.glob(os.path.join(store.path(spec), f"batch={batch}", "*.parquet"))
            assert 1 <= len(files) <= 4, (spec.qualified, batch, len(files))


def test_lake_aggregates_map_side_before_the_shuffle(spark):
    history = History(FeedInputs(spark, data_dir("sf0.001")))
    lake = history.lake(schemas.ADS)
    lake.collect()
    plan = lake._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan or "partial_min" in plan
    assert "BroadcastHashJoin" in plan
