"""Set-based state of every table as of any run (the history backfill).

Applying runs one by one is the production path (see ``plans.run``). Its
result has a closed form that needs one aggregation over all parsed records
instead of one job per run:

* A lake key's stamp after run R is the latest run <= R whose records hold it.
* A warehouse key refreshes from lake rows stamped at or after the table's own
  latest stamp. The test is inclusive, so a key last seen in run L is stamped
  in runs L and L + 1: after run R its stamp is run ``min(L + 1, R)``. Put
  differently, the rows a warehouse refresh writes in run r are the keys seen
  in run r - 1 or r.
* A table's size after run r is the number of keys first seen at or before r.

Runs are numbered 1..N in ``run_ts`` order, in a table of their own. Every
record carries its run's number and stamp and the stamp of the run after it, so
the stamps above are plain maxima; the driver knows one run at a time, never
the list.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocklake import schemas
from blocklake.functions.keys import empty_to_null, hash_bytes, hash_key
from blocklake.operators import parse, quality
from blocklake.operators.numbering import numbered
from blocklake.sources import landing
from blocklake.session import broadcast_if_small
from blocklake.sources.inputs import FeedInputs

LAKE_KEY_COLUMNS = {schemas.ADS: ["ip", "url"], schemas.MALWARE: ["url"]}


class History:
    """Closed-form table states over the runs of a set of collector tables."""

    def __init__(self, inputs: FeedInputs):
        self.inputs = inputs
        self.spark = inputs.spark
        self._runs: DataFrame | None = None
        self._n_runs: int | None = None
        self._parsed_fetches: DataFrame | None = None
        self._kept: DataFrame | None = None
        self._places: DataFrame | None = None
        self._sightings: DataFrame | None = None
        self._one_block = False

    # ------------------------------------------------------------------ runs

    def runs(self) -> DataFrame:
        """run_no, run_ts and next_run_ts (NULL for the latest) of every run."""
        if self._runs is None:
            numbered = landing.numbered_runs(self.inputs.etl_runs)
            after = numbered.select((F.col("run_no") - 1).alias("run_no"), F.col("run_ts").alias("next_run_ts"))
            self._runs = broadcast_if_small(numbered.join(after, "run_no", "left").checkpoint())
        return self._runs

    @property
    def n_runs(self) -> int:
        if self._n_runs is None:
            self._n_runs = self.runs().agg(F.coalesce(F.max("run_no"), F.lit(0))).first()[0]
        return self._n_runs

    def run_us(self, run_no: int) -> int:
        """Stamp of one run in microseconds since the epoch."""
        return self.runs().where(F.col("run_no") == run_no).select(F.unix_micros("run_ts")).first()[0]

    def run_no(self, run_us: int) -> int:
        """1-based number of the run with this stamp."""
        return self.runs().where(F.unix_micros("run_ts") == run_us).first().run_no

    def grid(self, tables: Sequence[str]) -> DataFrame:
        """run_no, run_ts, table_name for every run and table."""
        return self.runs().select("run_no", "run_ts", F.explode(F.array(*map(F.lit, tables))).alias("table_name"))

    # --------------------------------------------------------------- records

    def fetches(self) -> DataFrame:
        """Downloads of each run's highest attempt, with run_no and next_run_ts."""
        return landing.current_fetches(self.inputs).join(self.runs(), "run_ts", "left")

    def parsed_fetches(self) -> DataFrame:
        """Parsed downloads with run_no, size-checked for broadcast once."""
        if self._parsed_fetches is None:
            parsed = self.fetches().where("parse").drop("parse", "status")
            self._parsed_fetches = broadcast_if_small(parsed)
        return self._parsed_fetches

    def keep_records(self) -> DataFrame:
        """Persist every parsed record of all runs (valid or not, each landed
        line once) for jobs that read them several times; released with
        ``release_records``."""
        if self._kept is None:
            self._kept = self.all_records(dedup=True).persist(StorageLevel.MEMORY_AND_DISK)
        return self._kept

    def release_records(self) -> None:
        if self._kept is not None:
            self._kept.unpersist()
            self._kept = None

    def all_records(self, upto: int | None = None, dedup: bool = True) -> DataFrame:
        """Parsed records of runs 1..upto, valid or not, with run_no, ordinal,
        collector and ``reason`` (NULL for valid records)."""
        if self._kept is not None:
            kept = self._kept
            return kept if upto is None else kept.where(F.col("run_no") <= F.lit(upto))
        fetches = self.parsed_fetches()
        if upto is not None:
            fetches = fetches.where(F.col("run_no") <= F.lit(upto))
        records = parse.parse_feed_lines(
            self.inputs, dedup=dedup, fetches=fetches, keep=("run_no", "next_run_ts", "ordinal", "collector"), checked=True
        )
        return records.withColumn("reason", quality.rejection_reason(F.col("table_name"), F.col("ip"), F.col("url")))

    def records(self, upto: int | None = None, dedup: bool = False) -> DataFrame:
        """Valid records of runs 1..upto with run_no, ordinal and collector.
        With ``dedup`` a line landed twice gives one record (needed for counts;
        distinct-record consumers skip that shuffle)."""
        return self.all_records(upto, dedup).where(F.col("reason").isNull()).drop("reason")

    def table_records(self, table: str, upto: int | None = None) -> DataFrame:
        return self.records(upto).where(F.col("table_name") == F.lit(table))

    # ------------------------------------------------------------- sightings

    def places(self) -> DataFrame:
        """``feed`` (run_no, ordinal, source_id) of every parsed download and its
        1-based ``position`` among them: a key counts for the first that holds it."""
        if self._places is None:
            feed = F.struct("run_no", "ordinal", "source_id").alias("feed")
            self._places = numbered(self.parsed_fetches().select(feed), "feed", "position")
        return self._places

    def keep_sightings(self, upto: int) -> None:
        """Persist in which of the runs 1..upto each lake key was seen, for jobs
        that write or count several tables; released with ``release_sightings``.

        One row per table_name, ip, url and ``block`` of RUNS_A_ROW runs. ``runs``
        has a bit for each run of the block, ``position`` is the first of
        :meth:`places`. So a key takes one row however many lines and runs hold it.
        """
        fetches = self.parsed_fetches().where(F.col("run_no") <= F.lit(upto))
        fetches = fetches.withColumn("feed", F.struct("run_no", "ordinal", "source_id"))
        fetches = broadcast_if_small(fetches.join(self.places(), "feed").drop("feed"))
        records = parse.parse_feed_lines(self.inputs, dedup=False, fetches=fetches, keep=("run_no", "position"), checked=True)
        valid = records.where(quality.rejection_reason(F.col("table_name"), F.col("ip"), F.col("url")).isNull())
        in_block = valid.withColumn("block", _block_of("run_no")).groupBy("table_name", "ip", "url", "block")
        seen = in_block.agg(_run_bits().alias("runs"), F.min("position").alias("position"))
        self._sightings = seen.persist(StorageLevel.MEMORY_AND_DISK)
        self._one_block = upto + 1 < RUNS_A_ROW  # a refresh may fall into the run after the last

    def release_sightings(self) -> None:
        if self._sightings is not None:
            self._sightings.unpersist()
            self._sightings = None

    def sightings(self, table: str) -> DataFrame:
        """The kept sightings of one lake's keys."""
        return self._sightings.where(F.col("table_name") == F.lit(table)).drop("table_name")

    def in_each_run(self, rows: DataFrame, upto: int) -> DataFrame:
        """``rows`` once for each run up to ``upto`` that their ``block`` and ``runs`` name, with its stamp as etl_timestamp."""
        numbers = self.runs().where(F.col("run_no") <= F.lit(upto)).select(
            _block_of("run_no").alias("block"), (F.col("run_no") % RUNS_A_ROW).alias("bit"), F.col("run_ts").alias("etl_timestamp")
        )
        return rows.join(numbers, "block").where("getbit(runs, bit) = 1").drop("block", "runs", "bit")

    def in_last_run(self, rows: DataFrame, keys: Sequence[str], upto: int) -> DataFrame:
        """One row per key, with the stamp of the last run up to ``upto`` that its ``block`` and ``runs`` name as etl_timestamp."""
        last = F.least(F.expr(f"CAST(block * {RUNS_A_ROW} + length(bin(runs)) - 1 AS INT)"), F.lit(upto))
        latest = rows.withColumn("run_no", last).drop("block", "runs")
        if not self._one_block:
            latest = latest.groupBy(*keys).agg(*[F.max(c).alias(c) for c in latest.columns if c not in keys])
        return latest.join(self.runs().select("run_no", F.col("run_ts").alias("etl_timestamp")), "run_no").drop("run_no")

    def refreshed(self, spec: schemas.TableSpec) -> DataFrame:
        """In which runs a refresh writes each key of a warehouse table: that of
        each sighting and the next. Key columns hold the 16 bytes of the key."""
        ads = self.sightings(schemas.ADS)
        value = None
        if spec is schemas.ADS_FACT:
            keyed = ads.select(hash_bytes(F.col("ip")).alias("hash_key_ip"), hash_bytes(F.col("url")).alias("hash_key_url"), "block", "runs")
        elif spec is schemas.MALWARE_FACT:
            keyed = self.sightings(schemas.MALWARE).select(hash_bytes(F.col("url")).alias("hash_key_url"), "block", "runs")
        else:
            value = "ip" if spec is schemas.IP_MAPPING else "url"
            rows = ads if value == "ip" else ads.unionByName(self.sightings(schemas.MALWARE))
            keyed = rows.select(hash_bytes(F.col(value)).alias("hash_key"), empty_to_null(F.col(value)).alias(value), "block", "runs")
        last = RUNS_A_ROW - 1
        own = F.expr(f"struct(block, (runs | shiftleft(runs, 1)) & {(1 << RUNS_A_ROW) - 1}L AS runs)")
        following = F.expr(f"CASE WHEN getbit(runs, {last}) = 1 THEN struct(block + 1 AS block, 1L AS runs) END")
        written = keyed.withColumn("in", F.explode(F.array_compact(F.array(own, following))))
        runs = [F.expr("bit_or(in.runs)").alias("runs")] + ([F.max(value).alias(value)] if value else [])
        return written.groupBy(*spec.key, F.col("in.block").alias("block")).agg(*runs)

    # ------------------------------------------------------------------ lake

    def seen(self, table: str, upto: int | None = None) -> DataFrame:
        """One row per lake key as of run ``upto``.

        Columns: the key, first_run, first_ordinal, first_source (the lowest
        manifest position holding the key in its first run), last_run, last_ts
        (its stamp) and refreshed_ts (that of the last warehouse refresh up to
        ``upto`` that reads the key: the run after ``last_run``, if there is one).
        Partial aggregation collapses the many repeats of popular entries
        before the shuffle, so hot keys do not skew it.
        """
        keys = LAKE_KEY_COLUMNS[table]
        first = F.min(F.struct(F.col("run_no"), F.col("ordinal"), F.col("source_id"))).alias("first")
        after = F.coalesce("next_run_ts", "run_ts")
        if upto is not None:
            after = F.when(F.col("run_no") < upto, after).otherwise(F.col("run_ts"))
        agg = self.table_records(table, upto).groupBy(*keys).agg(
            first, F.max("run_no").alias("last_run"), F.max("run_ts").alias("last_ts"), F.max(after).alias("refreshed_ts")
        )
        return agg.select(
            *keys,
            F.col("first.run_no").alias("first_run"),
            F.col("first.ordinal").alias("first_ordinal"),
            F.col("first.source_id").alias("first_source"),
            "last_run",
            "last_ts",
            "refreshed_ts",
        )

    def lake(self, table: str, upto: int | None = None) -> DataFrame:
        """The lake table after run ``upto`` (default: all runs)."""
        keys = LAKE_KEY_COLUMNS[table]
        return self.seen(table, upto).select(*keys, F.col("last_ts").alias("etl_timestamp"))

    def lakes(self, upto: int | None = None) -> DataFrame:
        """Both lakes after run ``upto``: table_name, ip (NULL for malware), url, etl_timestamp."""
        ads = self.lake(schemas.ADS, upto).select(F.lit(schemas.ADS).alias("table_name"), "ip", "url", "etl_timestamp")
        mal = self.lake(schemas.MALWARE, upto).select(
            F.lit(schemas.MALWARE).alias("table_name"), F.lit(None).cast("string").alias("ip"), "url", "etl_timestamp"
        )
        return ads.unionByName(mal)

    # ------------------------------------------------------------- warehouse

    def warehouse_seen(self, spec: schemas.TableSpec, upto: int | None = None) -> DataFrame:
        """One row per warehouse key as of run ``upto``: key columns, the stored
        value (dimensions), first_run, last_run (latest run holding any lake row
        that hashes to the key) and etl_timestamp."""
        seen_columns = ["first_run", "last_run", "refreshed_ts"]
        sightings = [F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"), F.max("refreshed_ts").alias("etl_timestamp")]
        if spec is schemas.IP_MAPPING:
            rows = self.seen(schemas.ADS, upto).select(
                hash_key(F.col("ip")).alias("hash_key"), empty_to_null(F.col("ip")).alias("ip"), *seen_columns
            )
            return rows.groupBy("hash_key").agg(F.max("ip").alias("ip"), *sightings)
        if spec is schemas.URL_MAPPING:
            urls = self.seen(schemas.ADS, upto).select("url", *seen_columns)
            urls = urls.unionByName(self.seen(schemas.MALWARE, upto).select("url", *seen_columns))
            rows = urls.select(hash_key(F.col("url")).alias("hash_key"), empty_to_null(F.col("url")).alias("url"), *seen_columns)
            return rows.groupBy("hash_key").agg(F.max("url").alias("url"), *sightings)
        if spec is schemas.ADS_FACT:
            rows = self.seen(schemas.ADS, upto).select(
                hash_key(F.col("ip")).alias("hash_key_ip"), hash_key(F.col("url")).alias("hash_key_url"), *seen_columns
            )
            return rows.groupBy("hash_key_ip", "hash_key_url").agg(*sightings)
        if spec is schemas.MALWARE_FACT:
            rows = self.seen(schemas.MALWARE, upto).select(hash_key(F.col("url")).alias("hash_key_url"), *seen_columns)
            return rows.groupBy("hash_key_url").agg(*sightings)
        raise ValueError(f"not a warehouse table: {spec.qualified}")

    def warehouse(self, spec: schemas.TableSpec, upto: int | None = None) -> DataFrame:
        """A warehouse table after run ``upto`` with the declared columns."""
        return self.warehouse_seen(spec, upto).select(*spec.schema.fieldNames())

    def table(self, spec: schemas.TableSpec, upto: int | None = None) -> DataFrame:
        """Any of the six data tables after run ``upto``."""
        if spec is schemas.LAKE_ADS:
            return self.lake(schemas.ADS, upto)
        if spec is schemas.LAKE_MALWARE:
            return self.lake(schemas.MALWARE, upto)
        return self.warehouse(spec, upto)

    # ------------------------------------------------------- sizes per run

    def first_runs(self, spec: schemas.TableSpec) -> DataFrame:
        """first_run of every key of a data table over all runs (or those of kept sightings)."""
        if self._sightings is not None:
            rows = self.sightings(spec.name) if spec in schemas.LAKE_TABLES else self.refreshed(spec)
            # The lowest bit set is the only one that a number shares with its negative.
            first = F.expr(f"CAST(block * {RUNS_A_ROW} + bit_count((runs & -runs) - 1) AS INT)")
            if self._one_block:
                return rows.select(first.alias("first_run"))
            keys = LAKE_KEY_COLUMNS[spec.name] if spec in schemas.LAKE_TABLES else spec.key
            return rows.groupBy(*keys).agg(F.min(first).alias("first_run"))
        if spec in schemas.LAKE_TABLES:
            return self.seen(spec.name).select("first_run")
        return self.warehouse_seen(spec).select("first_run")

    def sizes(self, specs: Sequence[schemas.TableSpec] = schemas.DATA_TABLES) -> DataFrame:
        """Size of each table after every run: run_no, run_ts, table_name, res_row_count.

        A table's size after run r counts the keys first seen at or before r:
        new keys per run, then a running sum over the runs.
        """
        parts = [
            self.first_runs(spec).groupBy("first_run").count().select(
                F.lit(spec.qualified).alias("table_name"), F.col("first_run").alias("run_no"), "count"
            )
            for spec in specs
        ]
        new_keys = parts[0]
        for p in parts[1:]:
            new_keys = new_keys.unionByName(p)
        grid = self.grid([s.qualified for s in specs])
        # Read twice below: without the checkpoint every table would be grouped twice.
        per_run = grid.join(new_keys, ["table_name", "run_no"], "left").fillna(0, ["count"]).checkpoint()
        sized = over_earlier_runs(per_run, "table_name", "count", F.sum, include_own=True)
        return sized.select("run_no", "run_ts", "table_name", F.coalesce("over_runs", F.lit(0)).cast("long").alias("res_row_count"))

    # ------------------------------------------------------------ statistics

    def parsed_counts(self) -> DataFrame:
        """Valid records per download of every run: see :func:`lines_per_download`."""
        return lines_per_download(self.records())

    def parsed_row_count(self) -> DataFrame:
        """run_ts, run_no, fetch_id, source_id, table_name, url, ordinal,
        collector, status, inserting_row_count (0 for failed downloads)."""
        fetches = self.fetches()
        return fetches.join(self.parsed_counts(), "fetch_id", "left").select(
            "run_ts",
            "run_no",
            "fetch_id",
            "source_id",
            "table_name",
            "url",
            "ordinal",
            "collector",
            "status",
            "parse",
            F.coalesce(F.col("inserting_row_count"), F.lit(0)).cast("long").alias("inserting_row_count"),
        )

    def datalake_statistics(self, sizes: DataFrame | None = None) -> DataFrame:
        """One statistics row per run and download.

        Feeds of a table apply in manifest order: a feed's res_row_count is the
        table size before the run plus the keys new to the table in feeds up to
        its position (feeds at one position count together), and 0 for a feed
        that gave no valid record. Durations and load times are clock readings
        of a real load; here they are NULL.
        """
        counts = self.parsed_row_count()
        new_parts = []
        for table in (schemas.ADS, schemas.MALWARE):
            if self._sightings is not None:
                first = self.sightings(table)
                if not self._one_block:
                    first = first.groupBy(*LAKE_KEY_COLUMNS[table]).agg(F.min("position").alias("position"))
                new = first.groupBy("position").agg(F.count(F.lit(1)).alias("new_keys")).join(self.places(), "position")
                new_parts.append(new.select(F.lit(table).alias("table_name"), "feed.*", "new_keys"))
                continue
            seen = self.seen(table)
            new_parts.append(
                seen.groupBy("first_run", "first_ordinal", "first_source")
                .count()
                .select(
                    F.lit(table).alias("table_name"),
                    F.col("first_run").alias("run_no"),
                    F.col("first_ordinal").alias("ordinal"),
                    F.col("first_source").alias("source_id"),
                    F.col("count").alias("new_keys"),
                )
            )
        new_keys = new_parts[0].unionByName(new_parts[1])
        sizes = (self.sizes(schemas.LAKE_TABLES) if sizes is None else sizes).select(
            F.substring_index("table_name", ".", -1).alias("table_name"),
            (F.col("run_no") + F.lit(1)).alias("run_no"),
            F.col("res_row_count").alias("size_before"),
        )
        feeds = counts.join(new_keys, ["table_name", "run_no", "ordinal", "source_id"], "left").fillna(0, ["new_keys"])
        order = (
            Window.partitionBy("table_name", "run_no")
            .orderBy("ordinal")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow)
        )
        feeds = feeds.withColumn("running_new", F.sum("new_keys").over(order))
        feeds = feeds.join(sizes, ["table_name", "run_no"], "left").fillna(0, ["size_before"])
        res = F.when(F.col("inserting_row_count") > 0, F.col("size_before") + F.col("running_new")).otherwise(F.lit(0))
        return feeds.select(
            F.col("run_ts").alias("etl_timestamp"),
            F.lit("populate_datalake").alias("stage"),
            F.lit("datalake").alias("schema"),
            "table_name",
            F.col("url").alias("source"),
            "inserting_row_count",
            res.cast("long").alias("res_row_count"),
            F.lit(None).cast("double").alias("execution_time_min"),
            F.lit(None).cast("timestamp").alias("load_timestamp"),
            "run_no",
            "source_id",
            "fetch_id",
        )

    def dwh_statistics(self, sizes: DataFrame | None = None) -> DataFrame:
        """One statistics row per run and warehouse table with its size after the refresh."""
        sizes = self.sizes(schemas.WAREHOUSE_TABLES) if sizes is None else sizes
        return sizes.select(
            F.col("run_ts").alias("etl_timestamp"),
            F.lit("populate_dwh").alias("stage"),
            F.lit("dwh").alias("schema"),
            F.substring_index("table_name", ".", -1).alias("table_name"),
            "res_row_count",
            F.lit(None).cast("double").alias("execution_time_min"),
            F.lit(None).cast("timestamp").alias("load_timestamp"),
            "run_no",
        )

    # ------------------------------------------------------------ deltas

    def warehouse_delta(self, table: str) -> DataFrame:
        """Lake rows each run's warehouse refresh reads, for every run.

        A key seen in run s is in the refresh of runs s and s + 1 (the
        inclusive watermark test), stamped with its latest sighting <= r.
        Columns: run_ts, the lake key, etl_timestamp. Keys are shuffled once,
        with a bit for each run that saw them.
        """
        keys = LAKE_KEY_COLUMNS[table]
        marked = self.table_records(table).groupBy(*keys, _block_of("run_no").alias("block")).agg(_run_bits().alias("runs"))
        numbers = self.runs().select(_block_of("run_no").alias("block"), (F.col("run_no") % RUNS_A_ROW).alias("bit"), "run_ts", "next_run_ts")
        seen = marked.join(numbers, "block").where("getbit(runs, bit) = 1")
        # The next run reads the key with this stamp unless it saw the key itself.
        refreshes = F.array("run_ts", F.expr("CASE WHEN getbit(runs, bit + 1) = 0 THEN next_run_ts END"))
        read = seen.select(F.explode(F.array_compact(refreshes)).alias("run_ts"), *keys, F.col("run_ts").alias("etl_timestamp"))
        if self.n_runs < RUNS_A_ROW:
            return read
        return read.groupBy("run_ts", *keys).agg(F.max("etl_timestamp").alias("etl_timestamp"))

    def watermarks(self) -> DataFrame:
        """Each warehouse table's latest stamp before every run (NULL before its first load).

        A table's refresh in run j writes rows exactly when its source lake
        saw records in run j - 1 or j; the watermark before run r is the stamp
        of the last such j < r.
        """
        active = (
            self.records()
            .select("table_name", "run_no")
            .distinct()
        )
        sources = self.spark.createDataFrame(
            [
                ("hash_key_ip_mapping", schemas.ADS),
                ("hash_key_url_mapping", schemas.ADS),
                ("hash_key_url_mapping", schemas.MALWARE),
                (schemas.ADS, schemas.ADS),
                (schemas.MALWARE, schemas.MALWARE),
            ],
            "target string, table_name string",
        )
        writes = (
            active.join(sources, "table_name")
            .select("target", F.explode(F.array(F.col("run_no"), F.col("run_no") + F.lit(1))).alias("write_run"))
            .distinct()
        )
        wrote = writes.select(F.col("target").alias("table_name"), F.col("write_run").alias("run_no"), F.lit(True).alias("wrote"))
        grid = self.grid(schemas.DEFAULT_WAREHOUSE_ORDER).join(wrote, ["table_name", "run_no"], "left")
        written = grid.withColumn("written_ts", F.when(F.col("wrote"), F.col("run_ts")))
        marks = over_earlier_runs(written, "table_name", "written_ts", F.max, include_own=False)
        return marks.select("run_no", "run_ts", "table_name", F.col("over_runs").alias("watermark"))


RUNS_A_BLOCK = 1000
RUNS_A_ROW = 62  # bits of a long, without its sign and one to shift into


def _block_of(run_no: str) -> Column:
    return F.expr(f"CAST({run_no} DIV {RUNS_A_ROW} AS INT)")


def _run_bits() -> Column:
    """The runs of a block that a group's records are from, a bit for each."""
    return F.expr(f"bit_or(shiftleft(1L, run_no % {RUNS_A_ROW}))")


def lines_per_download(records: DataFrame) -> DataFrame:
    """Records per download, repeats kept, each landed line once: fetch_id,
    inserting_row_count.

    64 lines of a download are one number with a bit for each, so a line
    landed twice counts once and hardly anything is shuffled.
    """
    lines = records.groupBy("fetch_id", F.expr("line_no DIV 64").alias("part"), F.expr("line_no < 0").alias("below"))
    lines = lines.agg(F.expr("bit_or(coalesce(shiftleft(1L, CAST(pmod(line_no, 64) AS INT)), 1L))").alias("lines"))
    return lines.groupBy("fetch_id").agg(F.sum(F.bit_count("lines")).alias("inserting_row_count"))


def over_earlier_runs(runs: DataFrame, key: str, value: str, combine: Callable[..., Column], include_own: bool) -> DataFrame:
    """Add ``over_runs``: ``value`` of all earlier runs of the row's ``key``
    (and its own, with ``include_own``) combined by F.sum or F.max.

    Runs are cut into blocks: one pass combines whole blocks, the other the
    runs of a block, so no task holds all runs of a key.
    """
    blocked = runs.withColumn("block", F.floor(F.col("run_no") / RUNS_A_BLOCK))
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocked.groupBy(key, "block").agg(combine(value).alias("whole"))
    blocks = blocks.select(key, "block", combine("whole").over(earlier).alias("blocks_before"))
    inside = Window.partitionBy(key, "block").orderBy("run_no").rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    parts = F.array_compact(F.array("blocks_before", combine(value).over(inside)))
    if combine is F.max:
        total = F.array_max(parts)
    else:
        total = F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a + b)
    return blocked.join(blocks, [key, "block"]).withColumn("over_runs", total).drop("block", "blocks_before")
