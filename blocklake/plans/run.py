"""One incremental run of the ETL, and the history backfill that writes the
same tables for many runs at once.

A run (``apply_run``):

1. creates missing tables;
2. parses the run's landed lines (downloads of its highest attempt with
   status 200), quarantines rejected records and writes each lake's batch:
   the run's distinct valid records stamped with the run;
3. writes one datalake statistics row per download of the run;
4. refreshes the four warehouse tables in manifest order: each reads its own
   high watermark, takes the lake rows stamped at or after it (only the lake
   batches of those runs are read), hashes them, de-duplicates and writes the
   rows stamped with the run, then one dwh statistics row;
5. checks primary and foreign keys of the resulting tables and only then
   commits the run. A run that fails or is stopped before its commit leaves
   nothing visible; redoing it with the same stamp replaces its batches.

Nothing is collected except one watermark and size per table, and counts. Lineage is
cut by the written batches: every run reads Parquet, not the previous plan.
"""

from __future__ import annotations

import datetime as dt
import itertools
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklake import schemas
from blocklake.functions.keys import hash_bytes, hash_key, key_of_bytes, packed_keys
from blocklake.operators import parse, quality
from blocklake.operators import warehouse as wh
from blocklake.plans.history import LAKE_KEY_COLUMNS, History, lines_per_download
from blocklake.session import BROADCAST_MAX_ROWS
from blocklake.sources.store import TableStore, batch_column, batch_name


class KeyCheckError(RuntimeError):
    """Raised when a run's tables break a primary or foreign key; the run is not committed."""


@dataclass
class RunReport:
    """What a run wrote: its batch and, per table, the size after the run and
    the rows stamped with the run."""

    run_us: int
    batch: str
    committed: bool
    sizes: dict[str, int] = field(default_factory=dict)
    stamped: dict[str, int] = field(default_factory=dict)


def _minutes(seconds: float) -> float:
    return float(int(seconds * 100 / 60 + 0.5)) / 100


class RunContext:
    """The batches visible to one run: committed batches of earlier runs plus
    the run's own (not yet committed) batch."""

    def __init__(self, store: TableStore, run_us: int, batch: str):
        self.store = store
        self.run_us = run_us
        self.batch = batch
        self.last_written, self.sizes_before = store.progress(before_us=run_us)
        self.kept: list[DataFrame] = []  # persisted while the lakes are loaded

    def rows(self, spec: schemas.TableSpec, since_us: int | None = None, own: bool = True) -> DataFrame:
        """Rows of earlier committed runs (stamped from ``since_us`` on) plus,
        with ``own``, this run's batch."""
        return self.store.rows(spec, before_us=self.run_us, since_us=since_us, own=self.batch if own else None)

    def own_rows(self, spec: schemas.TableSpec) -> DataFrame:
        return self.store.batches(spec, [self.batch])

    def earlier_keys(self, spec: schemas.TableSpec, written: int) -> DataFrame:
        """Keys that earlier runs stored, some of them repeated: all that this
        run's batch, of ``written`` rows, holds too, and maybe others.

        The history is filtered where it is read: unless the run itself is too
        large to broadcast, none of the history's other keys is shuffled. Hash keys are :func:`packed`.
        """
        prior = packed_keys(self.rows(spec, own=False).select(*spec.key), spec.key)
        if written > BROADCAST_MAX_ROWS:
            return prior
        own = packed_keys(self.own_rows(spec).select(*spec.key), spec.key)
        return prior.join(F.broadcast(own), [prior[k].eqNullSafe(own[k]) for k in spec.key], "left_semi")

    def seen_before(self, spec: schemas.TableSpec, written: int) -> DataFrame:
        """Those keys of this run's batch, of ``written`` rows, that earlier runs stored too."""
        prior = self.earlier_keys(spec, written)
        if written <= BROADCAST_MAX_ROWS:
            return prior.distinct()
        own = packed_keys(self.own_rows(spec).select(*spec.key), spec.key)  # a batch holds each key once
        return own.join(prior, [own[k].eqNullSafe(prior[k]) for k in spec.key], "left_semi")

    def release(self) -> None:
        while self.kept:
            self.kept.pop().unpersist()

    def watermark_us(self, spec: schemas.TableSpec) -> int | None:
        """The table's latest stamp before the run: the last committed run that
        wrote rows to it (read from the commit log, no scan)."""
        return self.last_written.get(spec.qualified)


def apply_run(
    history: History,
    store: TableStore,
    run_no: int,
    fetches: DataFrame | None = None,
    warehouse_order: Sequence[str] = schemas.DEFAULT_WAREHOUSE_ORDER,
    refresh_warehouse: bool = True,
    commit: bool = True,
    check_keys: bool = True,
    tag: str | None = None,
) -> RunReport:
    """Apply run ``run_no`` on top of the committed earlier runs in ``store``.

    ``fetches`` defaults to the downloads of the run's highest attempt; pass
    another attempt's downloads to replay it. With ``commit=False`` the run
    writes its batches but publishes nothing, which is what a stopped attempt
    leaves behind.
    """
    spark = history.spark
    store.create_tables()
    run_us = history.run_us(run_no)
    run_ts = F.timestamp_micros(F.lit(run_us).cast("long"))
    batch = batch_name(run_us, tag)
    ctx = RunContext(store, run_us, batch)
    report = RunReport(run_us, batch, committed=False)

    if fetches is None:
        fetches = history.fetches().where(F.col("run_no") == F.lit(run_no))
    fetches = fetches.persist(StorageLevel.MEMORY_AND_DISK)
    parsed = fetches.where("parse").drop("parse", "status")
    # A line landed twice stays twice here: only counts and rejects have to drop it.
    records = parse.parse_feed_lines(history.inputs, dedup=False, fetches=parsed, keep=("ordinal",)).withColumn(
        "reason", quality.rejection_reason(F.col("table_name"), F.col("ip"), F.col("url"))
    )
    ctx.kept.append(records.persist(StorageLevel.MEMORY_AND_DISK))
    rows: dict[str, int] = {}
    try:
        _load_lakes(spark, ctx, records, fetches, run_ts, rows, report)
        ctx.release()
        if refresh_warehouse:
            _refresh_warehouse(spark, ctx, run_ts, warehouse_order, rows, report)
        if check_keys:
            _check_keys(ctx, refresh_warehouse)
        if commit:
            sizes = dict(ctx.sizes_before)
            sizes.update(report.sizes)
            store.commit(run_us, batch, rows, sizes)
            report.committed = True
    finally:
        ctx.release()
        fetches.unpersist()
    return report


def _load_lakes(spark, ctx: RunContext, records, fetches, run_ts, rows: dict, report: RunReport) -> None:
    store = ctx.store
    start = time.monotonic()
    rows[schemas.QUARANTINE.qualified] = store.write_batch(
        schemas.QUARANTINE, records.where(F.col("reason").isNotNull()).dropDuplicates(["fetch_id", "line_no"]), ctx.batch
    )
    valid = records.where(F.col("reason").isNull())
    feed_parts = []
    for spec in schemas.LAKE_TABLES:
        keys = LAKE_KEY_COLUMNS[spec.name]
        table_records = valid.where(F.col("table_name") == F.lit(spec.name))
        record = table_records.select(*[f.name for f in schemas.RECORD_TYPES[spec.name].fields])
        quality.check_schema(record, schemas.RECORD_TYPES[spec.name])
        first_pos = table_records.groupBy(*keys).agg(F.min(F.struct(F.col("ordinal"), F.col("source_id"))).alias("pos"))
        first_pos = first_pos.persist(StorageLevel.MEMORY_AND_DISK)
        ctx.kept.append(first_pos)
        rows[spec.qualified] = store.write_batch(spec, first_pos.withColumn("etl_timestamp", run_ts), ctx.batch)
        report.stamped[spec.qualified] = rows[spec.qualified]

        # Keys new to the table count at the lowest manifest position of the
        # run that holds them.
        prior_keys = ctx.earlier_keys(spec, rows[spec.qualified])
        new_keys = first_pos.join(prior_keys, [first_pos[k].eqNullSafe(prior_keys[k]) for k in keys], "left_anti")
        new_per_feed = new_keys.groupBy(
            F.col("pos.ordinal").alias("ordinal"), F.col("pos.source_id").alias("source_id")
        ).agg(F.count(F.lit(1)).alias("new_keys"))
        parsed_counts = lines_per_download(table_records)
        feed_parts.append(
            fetches.where(F.col("table_name") == F.lit(spec.name))
            .join(parsed_counts, "fetch_id", "left")
            .join(new_per_feed, ["ordinal", "source_id"], "left")
            .fillna(0, ["inserting_row_count", "new_keys"])
            .select("table_name", "fetch_id", "url", "ordinal", "source_id", "inserting_row_count", "new_keys")
        )
    # One small collect: a row per download of the run.
    feeds = feed_parts[0].unionByName(feed_parts[1]).collect()
    elapsed = _minutes(time.monotonic() - start)
    now = dt.datetime.now(dt.timezone.utc)
    stat_rows = []
    for spec in schemas.LAKE_TABLES:
        size = ctx.sizes_before.get(spec.qualified, 0)
        mine = sorted(
            (f for f in feeds if f.table_name == spec.name),
            key=lambda f: -1 if f.ordinal is None else f.ordinal,
        )
        for _, feeds_there in itertools.groupby(mine, key=lambda f: f.ordinal):
            together = list(feeds_there)
            size += sum(f.new_keys for f in together)
            for f in together:
                res = size if f.inserting_row_count > 0 else 0
                stat_rows.append((spec.name, f.url, int(f.inserting_row_count), int(res), elapsed, now))
        report.sizes[spec.qualified] = size
    stats = spark.createDataFrame(
        stat_rows,
        "table_name string, source string, inserting_row_count long, res_row_count long, "
        "execution_time_min double, load_timestamp timestamp",
    )
    rows[schemas.LAKE_STATISTICS.qualified] = store.write_batch(
        schemas.LAKE_STATISTICS,
        stats.select(
            run_ts.alias("etl_timestamp"),
            F.lit("populate_datalake").alias("stage"),
            F.lit("datalake").alias("schema"),
            "table_name",
            "source",
            "inserting_row_count",
            "res_row_count",
            "execution_time_min",
            "load_timestamp",
        ),
        ctx.batch,
    )


_WAREHOUSE_BY_NAME = {spec.name: spec for spec in schemas.WAREHOUSE_TABLES}


def _refresh_warehouse(spark, ctx: RunContext, run_ts, order: Sequence[str], rows: dict, report: RunReport) -> None:
    timings = {}
    specs = [_WAREHOUSE_BY_NAME[n] for n in order if n in _WAREHOUSE_BY_NAME]
    for spec in specs:
        start = time.monotonic()
        wm = ctx.watermark_us(spec)
        # Lake rows stamped at or after the watermark live only in the batches
        # of the runs since it, so only those batches are read. A lake key that
        # stands in several of them gives one warehouse row all the same.
        ads = ctx.rows(schemas.LAKE_ADS, since_us=wm)
        mal = ctx.rows(schemas.LAKE_MALWARE, since_us=wm)
        delta = wh.warehouse_rows(spec, ads, mal, key=hash_bytes)
        if spec in (schemas.IP_MAPPING, schemas.URL_MAPPING):
            value = [c for c in spec.schema.fieldNames() if c not in ("hash_key", "etl_timestamp")][0]
            delta = delta.groupBy("hash_key").agg(F.max(value).alias(value))
        else:
            delta = delta.distinct()
        delta = delta.withColumns({k: key_of_bytes(F.col(k)) for k in spec.key})
        rows[spec.qualified] = ctx.store.write_batch(spec, delta.withColumn("etl_timestamp", run_ts), ctx.batch)
        report.stamped[spec.qualified] = rows[spec.qualified]
        timings[spec.name] = time.monotonic() - start
    # Sizes after the refresh, all four tables in one job: keys seen before add nothing.
    start = time.monotonic()
    counts = None
    for spec in specs:
        part = ctx.seen_before(spec, rows[spec.qualified]).agg(F.count(F.lit(1)).alias("n"))
        part = part.select(F.lit(spec.name).alias("table_name"), "n")
        counts = part if counts is None else counts.unionByName(part)
    seen = {r.table_name: int(r.n) for r in counts.collect()} if counts is not None else {}
    sizes = {s.name: ctx.sizes_before.get(s.qualified, 0) + rows[s.qualified] - seen[s.name] for s in specs}
    share = (time.monotonic() - start) / max(len(specs), 1)
    now = dt.datetime.now(dt.timezone.utc)
    stat_rows = []
    for spec in specs:
        report.sizes[spec.qualified] = sizes[spec.name]
        stat_rows.append((spec.name, sizes[spec.name], _minutes(timings[spec.name] + share), now))
    df = spark.createDataFrame(
        stat_rows, "table_name string, res_row_count long, execution_time_min double, load_timestamp timestamp"
    )
    rows[schemas.DWH_STATISTICS.qualified] = ctx.store.write_batch(
        schemas.DWH_STATISTICS,
        df.select(
            run_ts.alias("etl_timestamp"),
            F.lit("populate_dwh").alias("stage"),
            F.lit("dwh").alias("schema"),
            "table_name",
            "res_row_count",
            "execution_time_min",
            "load_timestamp",
        ),
        ctx.batch,
    )


def key_violations(ctx: RunContext, warehouse: bool, earlier: bool = True) -> DataFrame:
    """Primary-key violations of the run's batches and fact keys they hold that
    are in no dimension row, as one DataFrame (empty when the run may be published).

    Dimension keys are never removed, so fact rows that passed before still pass
    and only the run's own are checked. Without ``earlier``, dimension rows of
    earlier runs don't count.
    """
    specs = schemas.DATA_TABLES if warehouse else schemas.LAKE_TABLES
    parts = []
    for spec in specs:
        pk = quality.check_primary_key(ctx.own_rows(spec), spec.qualified, spec.key)
        parts.append(pk.select(F.col("table_name").alias("problem"), F.col("key_text").alias("detail")))
    if warehouse:
        for fact, column, dim in schemas.FOREIGN_KEYS:
            known = ctx.rows(dim) if earlier else ctx.own_rows(dim)
            missing = quality.missing_foreign_keys(ctx.own_rows(fact), column, known)
            parts.append(
                missing.select(F.lit(f"{fact.qualified}.{column}").alias("problem"), F.col(column).alias("detail"))
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _check_keys(ctx: RunContext, warehouse: bool) -> None:
    """Raise before anything is committed when a key is broken.

    A refresh writes the dimension rows of its facts with them, so the keys of
    earlier runs are read only if that is not enough.
    """
    if key_violations(ctx, warehouse, earlier=False).isEmpty():
        return
    bad = key_violations(ctx, warehouse).limit(5).collect()
    if bad:
        raise KeyCheckError("key violations: " + ", ".join(f"{r.problem} {r.detail}" for r in bad))


def apply_runs(
    history: History,
    store: TableStore,
    runs: Sequence[int],
    warehouse_order: Sequence[str] = schemas.DEFAULT_WAREHOUSE_ORDER,
    compact_every: int | None = None,
) -> list[RunReport]:
    """Apply runs in order; with ``compact_every`` every table is compacted
    into a snapshot after each that many runs, so reading a table's state
    never merges more than that many run batches."""
    reports = []
    for i, r in enumerate(runs, start=1):
        reports.append(apply_run(history, store, r, warehouse_order=warehouse_order))
        if compact_every and i % compact_every == 0 and i < len(runs):
            for spec in schemas.ALL_TABLES:
                store.compact(spec)
    return reports


# ---------------------------------------------------------------- backfill


def backfill(
    history: History,
    store: TableStore,
    upto: int | None = None,
    tag: str = "backfill",
    specs: Sequence[schemas.TableSpec] = schemas.ALL_TABLES,
    replaced: bool = True,
) -> None:
    """Write and commit runs 1..upto in one set-based pass per table.

    Produces the same batches ``apply_run`` writes run after run: each lake
    batch holds the run's distinct records, each warehouse batch the keys seen
    in that run or the one before (stamped with the run), plus statistics and
    quarantine rows. ``specs`` limits which tables are written.

    Without ``replaced``, lake and warehouse rows that a later one of these runs
    replaces are left out, so each key is stored once, in the batch of its last
    run. Later runs find all they read, but the tables can't be read as of an
    earlier run.
    """
    store.create_tables()
    upto = history.n_runs if upto is None else upto
    if upto < 1:
        return
    history.keep_sightings(upto)
    try:
        _backfill(history, store, upto, tag, specs, replaced)
    finally:
        history.release_sightings()


def _backfill(history: History, store: TableStore, upto: int, tag: str, specs, replaced: bool) -> None:
    def batched(rows: DataFrame, run_ts: str = "etl_timestamp") -> DataFrame:
        return rows.withColumn("batch", batch_column(F.col(run_ts), tag))

    def stamped(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return batched(history.in_each_run(rows, upto) if replaced else history.in_last_run(rows, keys, upto))

    for spec in [s for s in schemas.LAKE_TABLES if s in specs]:
        seen = history.sightings(spec.name).select(*LAKE_KEY_COLUMNS[spec.name], "block", "runs")
        store.write_batches(spec, store.gathered(stamped(seen, spec.key)))

    # Warehouse batches: a key seen in a run is written in that run and the next.
    for spec in [s for s in schemas.WAREHOUSE_TABLES if s in specs]:
        rows = stamped(history.refreshed(spec), spec.key)
        if spec in (schemas.IP_MAPPING, schemas.URL_MAPPING):  # the value gives the key again once it has been shuffled
            keys = {"hash_key": hash_key(F.col("ip" if spec is schemas.IP_MAPPING else "url"))}
            rows = rows.drop("hash_key")
        else:
            keys = {k: key_of_bytes(F.col(k)) for k in spec.key}
        store.write_batches(spec, store.gathered(rows).withColumns(keys))

    if schemas.QUARANTINE in specs:
        rejects = quality.quarantine(history.all_records(upto, dedup=False).drop("reason")).dropDuplicates(["fetch_id", "line_no"])
        store.write_batches(schemas.QUARANTINE, store.gathered(batched(rejects, "run_ts")))
    # Table sizes after every run, computed once for the statistics and the commit log.
    sized = [s for s in schemas.DATA_TABLES if s in specs]
    if schemas.LAKE_STATISTICS in specs:
        sized += [s for s in schemas.LAKE_TABLES if s not in sized]
    if schemas.DWH_STATISTICS in specs:
        sized += [s for s in schemas.WAREHOUSE_TABLES if s not in sized]
    done = F.col("run_no") <= F.lit(upto)
    sizes = history.sizes(sized).where(done).checkpoint() if sized else None
    if schemas.LAKE_STATISTICS in specs:
        stats = history.datalake_statistics(sizes.where(F.col("table_name").startswith("datalake."))).where(done)
        store.write_batches(schemas.LAKE_STATISTICS, store.gathered(batched(stats)))
    if schemas.DWH_STATISTICS in specs:
        stats = history.dwh_statistics(sizes.where(F.col("table_name").startswith("dwh.")))
        store.write_batches(schemas.DWH_STATISTICS, store.gathered(batched(stats)))
    _check_references(store, specs, tag)
    commits = batched(history.runs().where(done).select("run_ts"), "run_ts").join(store.tagged_counts(specs, tag), "batch", "left")
    if sized:
        entry = F.struct("table_name", "res_row_count")
        commits = commits.join(
            sizes.groupBy("run_ts").agg(F.map_from_entries(F.collect_list(entry)).alias("sizes")), "run_ts", "left"
        )
    else:
        commits = commits.withColumn("sizes", F.lit(None))
    store.commit_frame(commits.withColumn("run_us", F.unix_micros("run_ts")))


def publish_state(store: TableStore, tables: dict[schemas.TableSpec, DataFrame], run_us: int, tag: str) -> str:
    """Write whole tables as the state after run ``run_us`` and commit them
    together once their fact keys are in the dimensions; returns the batch.

    What the run had committed before is replaced, so rows can also disappear.
    """
    store.create_tables()
    batch = batch_name(run_us, tag)
    rows = {spec.qualified: store.write_batch(spec, table, batch) for spec, table in tables.items()}
    _check_references(store, tables, tag)
    store.commit(run_us, batch, rows, rows)
    return batch


def _check_references(store: TableStore, specs, tag: str) -> None:
    """Raise, before the tagged batches are committed, when a fact key written
    in them is in no dimension row, new or committed."""
    for fact, column, dimension in schemas.FOREIGN_KEYS:
        if fact in specs and dimension in specs:
            known = store.tagged(dimension, tag).select("hash_key").unionByName(store.rows(dimension).select("hash_key"))
            missing = quality.missing_foreign_keys(store.tagged(fact, tag), column, known).limit(5).collect()
            if missing:
                keys = ", ".join(str(r[column]) for r in missing)
                raise KeyCheckError(f"{fact.qualified}.{column} has keys missing from {dimension.qualified}: {keys}")
