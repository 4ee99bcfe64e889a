"""Parquet table store with per-run batches and a commit log.

Parquet files cannot be updated in place, and overwriting a path that the same
plan reads destroys it. Each table is therefore an append-only set of batches,
one per run attempt, partitioned by a ``batch`` column:

    <root>/<namespace>/<table>/batch=<run stamp>-<attempt tag>/part-*.parquet
    <root>/_commits/part-*.parquet      (run_us, batch, committed_at, rows, sizes)

A run writes its batch of every table, checks keys, and only then appends one
row to the commit log. Readers use the latest committed batch of each run, so
a stopped attempt's partial output is never visible, and redoing a run writes
a new batch that replaces the old one atomically.

A keyed table's state is the latest row per key over the committed batches:
a lake batch holds the run's distinct records stamped with the run, so "latest
stamp per key" is exactly the upsert (matching rows replaced, new keys added,
others kept). Warehouse batches hold the refreshed keys of that run.
Reading the state as of run R only reads batches of runs <= R, and a warehouse
delta (rows stamped at or after a watermark) only reads the batches of the
runs after it, selected by dynamic partition pruning.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blocklake import schemas
from blocklake.functions.keys import packed_keys, unpacked_keys

COMMITS = "_commits"
COMPRESSION = "zstd"  # nearly halves the hexadecimal keys, which Spark's default leaves as they are
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_us", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        # Rows the batch wrote to each table, and each table's size after the run.
        T.StructField("rows", T.MapType(T.StringType(), T.LongType())),
        T.StructField("sizes", T.MapType(T.StringType(), T.LongType())),
    ]
)


SNAPSHOTS = "_snapshots"
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("upto_us", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def batch_name(run_us: int, tag: str | None = None) -> str:
    """Batch id of one write of a run: sortable by run, unique per attempt."""
    return f"{run_us:020d}-{tag or uuid.uuid4().hex[:12]}"


def batch_column(run_ts: Column, tag: str) -> Column:
    """:func:`batch_name` of a column of run stamps."""
    return F.concat(F.lpad(F.unix_micros(run_ts).cast("string"), 20, "0"), F.lit(f"-{tag}"))


class TableStore:
    """The lake, warehouse, statistics and quarantine tables below ``root``.

    Which batches count is decided by a join with the commit log, so neither
    the driver nor a plan holds a list that grows with the runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._created = False
        self._snapshots: dict[tuple, dict[str, tuple[int, str]]] = {}

    # ------------------------------------------------------------- layout

    def path(self, spec: schemas.TableSpec) -> str:
        return f"{self.root}/{spec.namespace}/{spec.name}"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/{COMMITS}"

    @property
    def snapshots_path(self) -> str:
        return f"{self.root}/{SNAPSHOTS}"

    @staticmethod
    def stored_schema(spec: schemas.TableSpec) -> T.StructType:
        return T.StructType(spec.schema.fields + [T.StructField("batch", T.StringType())])

    def create_tables(self, specs: Iterable[schemas.TableSpec] = schemas.ALL_TABLES) -> None:
        """Create every missing table (and the commit log); existing tables are untouched."""
        if self._created:
            return
        for path in [self.path(spec) for spec in specs] + [self.commits_path, self.snapshots_path]:
            self._mkdirs(path)
        self._created = True

    def _mkdirs(self, path: str) -> None:
        """Create a table folder through the cluster's Hadoop file system (no
        Spark job); readers pass the declared schema, so an empty folder reads
        as an empty table."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(conf).mkdirs(hpath)

    # ------------------------------------------------------------- commits

    def commits(self, upto_us: int | None = None, before_us: int | None = None) -> DataFrame:
        """(run_us, batch, rows, sizes): the latest commit of every run <= upto_us (or < before_us)."""
        log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        latest = F.max_by(F.struct("batch", "rows", "sizes"), F.struct("committed_at", "batch"))
        return _in_range(log, "run_us", upto_us, before_us).groupBy("run_us").agg(latest.alias("last")).select("run_us", "last.*")

    def progress(self, before_us: int) -> tuple[dict[str, int], dict[str, int]]:
        """What the runs before ``before_us`` left: per table the last run that
        wrote rows to it, and its size. Tables never written are left out."""
        names = [spec.qualified for spec in schemas.ALL_TABLES]
        wrote = [F.max(F.when(F.col("rows")[n] > 0, F.col("run_us"))) for n in names]
        sizes = [F.max_by(F.col("sizes")[n], F.when(F.col("sizes")[n].isNotNull(), F.col("run_us"))) for n in names]
        found = self.commits(before_us=before_us).agg(F.array(*wrote), F.array(*sizes)).first()
        return tuple({n: v for n, v in zip(names, values) if v is not None} for values in found)

    def commit(self, run_us: int, batch: str, rows: dict[str, int], sizes: dict[str, int]) -> None:
        """Publish a run's batch: one appended row in the commit log."""
        self.commit_frame(self.spark.createDataFrame([(run_us, batch, rows, sizes)], "run_us long, batch string, rows map<string,long>, sizes map<string,long>"))

    def commit_frame(self, commits: DataFrame) -> None:
        """Publish the batches in ``commits`` (run_us, batch, rows, sizes) at once."""
        now = F.lit(dt.datetime.now(dt.timezone.utc))
        row = commits.withColumn("committed_at", now)
        typed = row.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in COMMIT_SCHEMA))
        typed.coalesce(1).write.mode("append").parquet(self.commits_path)

    # ------------------------------------------------------------- reads

    def tagged(self, spec: schemas.TableSpec, tag: str) -> DataFrame:
        """Rows of a table in the batches with this tag, committed or not."""
        table = self.spark.read.schema(self.stored_schema(spec)).parquet(self.path(spec))
        return table.where(F.col("batch").endswith(f"-{tag}"))

    def tagged_counts(self, specs: Sequence[schemas.TableSpec], tag: str) -> DataFrame:
        """(batch, rows) of the batches with this tag: rows written to each table."""
        counts = None
        for spec in specs:
            part = self.tagged(spec, tag).groupBy("batch").agg(F.count(F.lit(1)).alias("n"))
            part = part.select("batch", F.struct(F.lit(spec.qualified), "n").alias("entry"))
            counts = part if counts is None else counts.unionByName(part)
        return counts.groupBy("batch").agg(F.map_from_entries(F.collect_list("entry")).alias("rows"))

    def batches(self, spec: schemas.TableSpec, batches: Sequence[str]) -> DataFrame:
        """Rows of a few given batches of a table (partition-pruned), with ``batch``."""
        df = self.spark.read.schema(self.stored_schema(spec)).parquet(self.path(spec))
        return df.where(F.col("batch").isin(*batches))

    def rows(
        self,
        spec: schemas.TableSpec,
        upto_us: int | None = None,
        before_us: int | None = None,
        since_us: int | None = None,
        own: str | None = None,
    ) -> DataFrame:
        """Committed rows of a table for runs <= upto_us (or < before_us), with
        ``batch``: the latest snapshot in that range and the run batches after it.

        With ``since_us`` only rows stamped at or after it, read from the batches
        of those runs; ``own`` adds one batch that is not committed yet. The join
        prunes partitions at run time, so other batches are not read.
        """
        snap = self.snapshot(spec, upto_us=upto_us, before_us=before_us)
        after = max(snap[0] if snap else -1, -1 if since_us is None else since_us - 1)
        live = self.commits(upto_us, before_us).where(F.col("run_us") > F.lit(after)).select("batch")
        more = [own] if own else []
        if snap and (since_us is None or snap[0] >= since_us):
            more.append(snap[1])
        for batch in more:
            live = live.unionByName(self.spark.range(1).select(F.lit(batch).alias("batch")))
        table = self.spark.read.schema(self.stored_schema(spec)).parquet(self.path(spec))
        if since_us is not None:  # a snapshot, or a state published as a whole, also holds earlier stamps
            table = table.where(F.unix_micros("etl_timestamp") >= F.lit(since_us))
        return table.join(live, "batch", "left_semi").select(*table.columns)

    # ------------------------------------------------------------- snapshots

    def snapshot(
        self, spec: schemas.TableSpec, upto_us: int | None = None, before_us: int | None = None
    ) -> tuple[int, str] | None:
        """(upto_us, batch) of the latest snapshot of a table covering runs
        within the given range, if any."""
        within = (upto_us, before_us)
        if within not in self._snapshots:
            log = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self.snapshots_path)
            latest = F.max(F.struct("upto_us", "committed_at", "batch")).alias("last")
            found = _in_range(log, "upto_us", *within).groupBy("table").agg(latest).collect()  # one row per table
            self._snapshots[within] = {r.table: (r.last.upto_us, r.last.batch) for r in found}
        return self._snapshots[within].get(spec.qualified)

    def compact(self, spec: schemas.TableSpec, upto_us: int | None = None) -> str | None:
        """Write the state of a table after run ``upto_us`` (default: the last
        committed run) as one snapshot batch. Readers of that run or later
        then read the snapshot and the run batches after it instead of every
        batch since the first run; the old batches stay on disk untouched."""
        upto = self.commits(upto_us=upto_us).agg(F.max("run_us")).first()[0]
        if upto is None:
            return None
        batch = batch_name(upto, f"snapshot-{uuid.uuid4().hex[:8]}")
        self.write_batch(spec, self.state(spec, upto_us=upto), batch)
        now = dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame([(spec.qualified, upto, batch, now)], SNAPSHOT_SCHEMA).write.mode("append").parquet(
            self.snapshots_path
        )
        self._snapshots.clear()
        return batch

    def state(self, spec: schemas.TableSpec, upto_us: int | None = None, before_us: int | None = None) -> DataFrame:
        """A keyed table as of a run: the latest row per key over committed batches."""
        return latest_per_key(self.rows(spec, upto_us, before_us), spec)

    # ------------------------------------------------------------- writes

    def write_batch(self, spec: schemas.TableSpec, df: DataFrame, batch: str) -> int:
        """Write one batch of a table and return its row count (observed during
        the write, no second pass). A batch is written once; a rerun of the run
        writes a new batch instead of overwriting."""
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        out = df.select(*spec.schema.fieldNames()).withColumn("batch", F.lit(batch))
        out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy("batch").parquet(
            self.path(spec), compression=COMPRESSION
        )
        return int(obs.get["rows"])

    @staticmethod
    def gathered(rows: DataFrame) -> DataFrame:
        """Bring each batch's rows together and size the tasks by what there is:
        small batches share a task, a large one is cut over several. So few files
        are written for a small run and enough for any other. Columns that can be
        derived are best added later, as all others are shuffled.
        """
        return rows.hint("rebalance", "batch")

    def write_batches(self, spec: schemas.TableSpec, df: DataFrame) -> None:
        """Write rows that already carry a ``batch`` column (several runs at once),
        each batch's rows :meth:`gathered`."""
        out = df.select(*spec.schema.fieldNames(), "batch")
        out.write.mode("append").partitionBy("batch").parquet(self.path(spec), compression=COMPRESSION)


def _in_range(log: DataFrame, column: str, upto_us: int | None, before_us: int | None) -> DataFrame:
    if upto_us is not None:
        log = log.where(F.col(column) <= F.lit(upto_us))
    return log if before_us is None else log.where(F.col(column) < F.lit(before_us))


def latest_per_key(rows: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """The row with the latest ``etl_timestamp`` of each key.

    Keyed by the table's declared key. For the lakes and facts every non-key
    column is the stamp itself; dimensions also carry the value of the latest
    row. Statistics and quarantine batches are per run, so their rows pass
    through as they are.
    """
    cols = spec.schema.fieldNames()
    if "etl_timestamp" not in cols or spec in (schemas.LAKE_STATISTICS, schemas.DWH_STATISTICS):
        return rows.select(*cols)
    keys = list(spec.key)
    others = [c for c in cols if c not in keys and c != "etl_timestamp"]
    aggs = [F.max("etl_timestamp").alias("etl_timestamp")]
    aggs += [F.max_by(c, "etl_timestamp").alias(c) for c in others]
    return unpacked_keys(packed_keys(rows, keys).groupBy(*keys).agg(*aggs), keys).select(*cols)
