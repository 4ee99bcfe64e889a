"""Named jobs over a folder of collector tables.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the
collector tables as ``<name>.parquet``, and returns a DataFrame. Jobs that
maintain tables write them below a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote.

Runs are the distinct ``run_ts`` values of the run log, applied in order;
each uses only the downloads of its highest attempt. Jobs that take one run
``R`` use the latest run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocklake import schemas
from blocklake.functions import text
from blocklake.functions.keys import elapsed_minutes, empty_to_null, hash_key
from blocklake.operators import components, overlap, parse, quality, selection
from blocklake.plans import run as etl
from blocklake.plans.history import History
from blocklake.session import new_workspace
from blocklake.sources import landing
from blocklake.sources.inputs import FeedInputs
from blocklake.sources.store import TableStore


def _history(spark: SparkSession, base_dir: str) -> History:
    return History(FeedInputs(spark, base_dir))


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_workspace(spark, label))


def _lake_rows(df: DataFrame, table: str) -> DataFrame:
    ip = F.col("ip") if "ip" in df.columns else F.lit(None).cast("string")
    return df.select(F.lit(table).alias("table_name"), ip.alias("ip"), "url", "etl_timestamp")


def _store_lakes(store: TableStore, upto_us: int | None = None) -> DataFrame:
    ads = store.state(schemas.LAKE_ADS, upto_us=upto_us)
    mal = store.state(schemas.LAKE_MALWARE, upto_us=upto_us)
    return _lake_rows(ads, schemas.ADS).unionByName(_lake_rows(mal, schemas.MALWARE))


# ---------------------------------------------------------------- sources


def feed_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's downloads split into feeds to parse and failed feeds."""
    return landing.feed_status(FeedInputs(spark, base_dir))


def landed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed feed lines with their feed and run, repeated landings dropped."""
    return landing.landed_lines(FeedInputs(spark, base_dir))


def detect_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse format of every registered feed."""
    feeds = FeedInputs(spark, base_dir).feed_sources
    return feeds.select("source_id", "url", text.feed_format(F.col("declared_format"), F.col("url")).alias("format"))


# ---------------------------------------------------------------- parsing


def parse_adblock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host token of the leftmost rule on each line of Adblock feeds."""
    return parse.adblock_tokens(FeedInputs(spark, base_dir))


def drop_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts-feed lines that carry content."""
    return parse.content_lines(FeedInputs(spark, base_dir))


def parse_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """First two whitespace-separated tokens of hosts-feed content lines."""
    return parse.hosts_tokens(FeedInputs(spark, base_dir))


def align_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens assigned to the target table's fields by position."""
    return parse.aligned_fields(FeedInputs(spark, base_dir))


def parse_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed line as a record of its target table, with validity."""
    return parse.parse_feed_lines(FeedInputs(spark, base_dir))


def rename_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records under their declared output names."""
    return parse.renamed_records(FeedInputs(spark, base_dir))


def blocked_pairs_first_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse keys of the (ip, host) pairs the ad feeds block, all landed
    lines of every attempt treated as one run."""
    inputs = FeedInputs(spark, base_dir)
    fetches = landing.parsed_fetches(inputs, current_only=False)
    records = parse.valid_records(inputs, fetches=fetches).where(F.col("table_name") == F.lit(schemas.ADS))
    return records.select(
        hash_key(F.col("ip")).alias("hash_key_ip"), hash_key(F.col("url")).alias("hash_key_url")
    ).distinct()


# ---------------------------------------------------------------- quality


def validate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation verdict and first failing check of every parsed record."""
    return quality.validate_rows(parse.parse_feed_lines(FeedInputs(spark, base_dir)))


def check_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record values longer than the lake columns allow."""
    return quality.check_lengths(parse.parse_feed_lines(FeedInputs(spark, base_dir)))


def quarantine_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records set aside with their origin (written to the
    quarantine table of a fresh workspace, valid records to the lakes)."""
    history = _history(spark, base_dir)
    store = _store(spark, "quarantine")
    etl.backfill(history, store, specs=(schemas.LAKE_ADS, schemas.LAKE_MALWARE, schemas.QUARANTINE))
    return store.rows(schemas.QUARANTINE).drop("batch")


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records per run, feed and reason."""
    rejects = quality.quarantine(parse.parse_feed_lines(FeedInputs(spark, base_dir)))
    return quality.reject_summary(rejects)


def hash_key_collision_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct dimension values of the final lakes that share a hash key."""
    history = _history(spark, base_dir)
    ads = history.lake(schemas.ADS)
    mal = history.lake(schemas.MALWARE)
    ips = quality.hash_collisions(ads.select(F.col("ip").alias("value")), "ip")
    urls = quality.hash_collisions(
        ads.select(F.col("url").alias("value")).unionByName(mal.select(F.col("url").alias("value"))), "url"
    )
    return ips.unionByName(urls)


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact keys missing from their dimension in the warehouse as stored after all runs."""
    store = _store(spark, "foreign-keys")
    etl.backfill(_history(spark, base_dir), store, specs=schemas.WAREHOUSE_TABLES)
    return stored_orphans(store)


def stored_orphans(store: TableStore) -> DataFrame:
    """Stored fact rows whose key is in no stored dimension row, once per row."""
    out = None
    for fact, column, dim in schemas.FOREIGN_KEYS:
        part = quality.check_foreign_keys(store.state(fact), fact.qualified, column, store.rows(dim))
        out = part if out is None else out.unionByName(part)
    return out


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared keys of every written table, checked on the rows as stored
    after loading all runs."""
    store = _store(spark, "keys")
    etl.backfill(_history(spark, base_dir), store)
    return stored_key_violations(store)


def stored_key_violations(store: TableStore) -> DataFrame:
    """Keys that stand twice in a stored batch or have a NULL part, of every keyed table."""
    out = None
    for spec in schemas.DATA_TABLES + (schemas.LAKE_STATISTICS, schemas.DWH_STATISTICS):
        part = quality.check_stored_key(store.rows(spec), spec.qualified, spec.key)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- lake and warehouse


def load_lake_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ads lake after all runs, as written with its statistics and quarantine."""
    history = _history(spark, base_dir)
    store = _store(spark, "lake-ads")
    etl.backfill(history, store, specs=(schemas.LAKE_ADS, schemas.QUARANTINE, schemas.LAKE_STATISTICS))
    return store.state(schemas.LAKE_ADS)


def load_lake_malware(spark: SparkSession, base_dir: str) -> DataFrame:
    """The malware lake after all runs, as written with its statistics and quarantine."""
    history = _history(spark, base_dir)
    store = _store(spark, "lake-malware")
    etl.backfill(history, store, specs=(schemas.LAKE_MALWARE, schemas.QUARANTINE, schemas.LAKE_STATISTICS))
    return store.state(schemas.LAKE_MALWARE)


def _warehouse_table(spark: SparkSession, base_dir: str, spec: schemas.TableSpec) -> DataFrame:
    history = _history(spark, base_dir)
    store = _store(spark, spec.name)
    specs = (spec, schemas.DWH_STATISTICS)
    if spec in (schemas.ADS_FACT, schemas.MALWARE_FACT):
        specs = specs + (schemas.IP_MAPPING, schemas.URL_MAPPING)
    etl.backfill(history, store, specs=specs)
    return store.state(spec)


def load_ip_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """The IP dimension after incremental refreshes of all runs."""
    return _warehouse_table(spark, base_dir, schemas.IP_MAPPING)


def load_url_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """The URL dimension after incremental refreshes of all runs."""
    return _warehouse_table(spark, base_dir, schemas.URL_MAPPING)


def load_ads_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ads fact after incremental refreshes of all runs."""
    return _warehouse_table(spark, base_dir, schemas.ADS_FACT)


def load_malware_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The malware fact after incremental refreshes of all runs."""
    return _warehouse_table(spark, base_dir, schemas.MALWARE_FACT)


def hash_key_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hash key of every distinct url of valid records, and of ''."""
    records = parse.valid_records(FeedInputs(spark, base_dir))
    values = records.select(F.col("url").alias("value")).unionByName(spark.range(1).select(F.lit("").alias("value")))
    return values.distinct().select("value", hash_key(F.col("value")).alias("hash_key"))


def empty_to_null_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each distinct ads ip is stored in the IP dimension."""
    records = parse.valid_records(FeedInputs(spark, base_dir)).where(F.col("table_name") == F.lit(schemas.ADS))
    return records.select(F.col("ip").alias("value")).distinct().select("value", empty_to_null(F.col("value")).alias("stored"))


def stamp_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct valid records each run writes to each lake, all stamped with the run."""
    history = _history(spark, base_dir)
    records = history.records()
    per_table = records.select("run_ts", "table_name", "ip", "url").distinct()
    counts = per_table.groupBy("run_ts").agg(
        F.sum((F.col("table_name") == F.lit(schemas.ADS)).cast("long")).alias("written_ads"),
        F.sum((F.col("table_name") == F.lit(schemas.MALWARE)).cast("long")).alias("written_malware"),
    )
    ok_runs = history.fetches().where("parse").select("run_ts").distinct()
    return ok_runs.join(counts, "run_ts", "left").fillna(0, ["written_ads", "written_malware"])


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's distinct valid records with the number of lines giving them."""
    records = _history(spark, base_dir).records(dedup=True)
    return records.groupBy("run_ts", "table_name", "ip", "url").agg(F.count(F.lit(1)).alias("copies"))


def delete_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each run after the first: the ads lake of the previous run without
    the rows the run's batch replaces."""
    history = _history(spark, base_dir)
    run = F.struct("run_no", "run_ts")
    seen = (
        history.table_records(schemas.ADS)
        .groupBy("ip", "url")
        .agg(F.array_sort(F.collect_set(run)).alias("runs"), F.min("run_no").alias("first_run"))
    )
    later = F.sequence(F.col("first_run") + 1, F.lit(history.n_runs))
    per_run = seen.where(F.col("first_run") < history.n_runs).select("ip", "url", "runs", F.explode(later).alias("run_no"))
    last_before = F.array_max(F.filter("runs", lambda r: r["run_no"] < F.col("run_no")))["run_ts"]
    kept = per_run.where(~F.exists("runs", lambda r: r["run_no"] == F.col("run_no")))
    kept = kept.select("run_no", "ip", "url", last_before.alias("etl_timestamp"))
    return kept.join(history.runs(), "run_no").select("run_ts", "ip", "url", "etl_timestamp")


def high_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each warehouse table's latest stamp before every run."""
    return _history(spark, base_dir).watermarks().select("run_ts", "table_name", "watermark")


def changed_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each run, the ads lake rows the ads fact refresh reads."""
    delta = _history(spark, base_dir).warehouse_delta(schemas.ADS)
    return delta.select("run_ts", "ip", "url", "etl_timestamp")


def evict_changed(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each run after the first, the ads fact rows its refresh replaces."""
    history = _history(spark, base_dir)
    pairs = history.table_records(schemas.ADS).select(
        hash_key(F.col("ip")).alias("hash_key_ip"),
        hash_key(F.col("url")).alias("hash_key_url"),
        F.struct("run_no", "run_ts", "next_run_ts").alias("run"),
    )
    seen = pairs.groupBy("hash_key_ip", "hash_key_url").agg(F.array_sort(F.collect_set("run")).alias("runs"))
    refresh = lambda no, ts: F.struct(no.alias("run_no"), ts.alias("run_ts"))
    refreshes = F.flatten(
        F.transform("runs", lambda r: F.array(refresh(r["run_no"], r["run_ts"]), refresh(r["run_no"] + 1, r["next_run_ts"])))
    )
    replaced = seen.select("hash_key_ip", "hash_key_url", "runs", F.explode(F.array_distinct(refreshes)).alias("by"))
    last = F.array_max(F.filter("runs", lambda r: r["run_no"] < F.col("by.run_no")))
    replaced = replaced.where("by.run_ts IS NOT NULL").withColumn("last", last).where("last IS NOT NULL")
    # The run after the last sighting stamped the row again, unless this is that run.
    old = F.when(F.col("last.run_no") == F.col("by.run_no") - 1, F.col("last.run_ts")).otherwise(F.col("last.next_run_ts"))
    return replaced.select(F.col("by.run_ts").alias("run_ts"), "hash_key_ip", "hash_key_url", old.alias("old_timestamp"))


def union_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each run, the distinct changed urls of both lakes."""
    history = _history(spark, base_dir)
    ads = history.warehouse_delta(schemas.ADS).select("run_ts", "url")
    mal = history.warehouse_delta(schemas.MALWARE).select("run_ts", "url")
    return ads.unionByName(mal).distinct()


def warehouse_stamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of incremental loads: each warehouse key's stamp after replaying
    every run one by one, against the stamp its last sighting predicts."""
    history = _history(spark, base_dir)
    store = _store(spark, "stamps")
    for r in range(1, history.n_runs + 1):
        etl.apply_run(history, store, r)
    n = history.n_runs
    stamped = history.runs().select(F.col("run_ts").alias("etl_timestamp"), F.col("run_no").alias("stamped_run"))
    out = None
    for spec in schemas.WAREHOUSE_TABLES:
        seen = history.warehouse_seen(spec).drop("etl_timestamp")
        k1 = spec.key[0]
        k2 = spec.key[1] if len(spec.key) > 1 else None
        keys = [k1] + ([k2] if k2 else [])
        stored = store.state(spec).join(stamped, "etl_timestamp", "left").select(*keys, "stamped_run")
        joined = seen.join(stored, keys, "full")
        part = joined.select(
            F.lit(spec.name).alias("table_name"),
            F.col(k1).alias("hash_key_1"),
            (F.col(k2) if k2 else F.lit(None).cast("string")).alias("hash_key_2"),
            F.col("last_run").cast("int").alias("last_seen_run"),
            F.least(F.col("last_run") + F.lit(1), F.lit(n)).cast("int").alias("expected_run"),
            F.col("stamped_run").cast("int").alias("stamped_run"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def dimension_full_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both dimensions rebuilt from the final lakes without watermarks."""
    history = _history(spark, base_dir)
    ads = history.lake(schemas.ADS)
    mal = history.lake(schemas.MALWARE)
    ips = ads.select(hash_key(F.col("ip")).alias("hash_key"), empty_to_null(F.col("ip")).alias("value"))
    urls = ads.select("url").unionByName(mal.select("url"))
    urls = urls.select(hash_key(F.col("url")).alias("hash_key"), empty_to_null(F.col("url")).alias("value"))
    ip_dim = ips.groupBy("hash_key").agg(F.max("value").alias("value")).withColumn("dimension", F.lit("ip"))
    url_dim = urls.groupBy("hash_key").agg(F.max("value").alias("value")).withColumn("dimension", F.lit("url"))
    return ip_dim.unionByName(url_dim).select("dimension", "hash_key", "value")


def lake_as_of_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both lakes as they stood after the latest run."""
    history = _history(spark, base_dir)
    return history.lakes(history.n_runs)


# ---------------------------------------------------------------- runs


def _prepared_store(history: History, label: str, upto: int) -> TableStore:
    store = _store(history.spark, label)
    store.create_tables()
    if upto >= 1:
        etl.backfill(history, store, upto=upto, replaced=False)
    return store


def _table_counts(store: TableStore, run_us: int, specs=schemas.DATA_TABLES) -> DataFrame:
    """Rows of each table after a run and those the run stamped, as counted by the run and committed with it."""
    run = store.commits(upto_us=run_us).where(F.col("run_us") == F.lit(run_us))
    tables = run.select("rows", "sizes", F.explode(F.array(*[F.lit(spec.qualified) for spec in specs])).alias("table_name"))
    counts = {"row_count": F.col("sizes")[F.col("table_name")], "stamped_rows": F.col("rows")[F.col("table_name")]}
    return tables.select("table_name", *[F.coalesce(count, F.lit(0)).cast("long").alias(name) for name, count in counts.items()])


def build_datalake_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both lakes after loading the latest run's feeds."""
    history = _history(spark, base_dir)
    r = history.n_runs
    store = _prepared_store(history, "lake-run", r - 1)
    etl.apply_run(history, store, r, refresh_warehouse=False)
    return _store_lakes(store)


def compact_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold the batches of all runs into one snapshot per lake and warehouse
    table; returns the batches and rows that readers merge before and after."""
    store = _store(spark, "compact")
    etl.backfill(_history(spark, base_dir), store, specs=schemas.DATA_TABLES)

    def read(spec: schemas.TableSpec, when: str) -> DataFrame:
        counts = store.rows(spec).agg(F.count_distinct("batch").alias(f"batches_{when}"), F.count(F.lit(1)).alias(f"rows_{when}"))
        return counts.withColumn("table_name", F.lit(spec.qualified))

    out = None
    for spec in schemas.DATA_TABLES:
        before = read(spec, "before")
        store.compact(spec)
        part = before.join(read(spec, "after"), "table_name")
        out = part if out is None else out.unionByName(part)
    return out


def _migrated(inputs: FeedInputs) -> DataFrame:
    limits = schemas.max_lengths(schemas.ADS_RECORD)

    def fits(c: str, n: int):
        return F.coalesce(F.length(F.col(c)) <= F.lit(n), F.lit(True))

    ads = (
        inputs.legacy_lake_ads.where(fits("ip", limits["ip"]) & fits("url", limits["url"]))
        .groupBy("ip", "url")
        .agg(F.max("etl_timestamp").alias("etl_timestamp"))
    )
    mal = (
        inputs.legacy_lake_malware.where(fits("url", limits["url"]))
        .groupBy("url")
        .agg(F.max("etl_timestamp").alias("etl_timestamp"))
    )
    return _lake_rows(ads, schemas.ADS).unionByName(_lake_rows(mal, schemas.MALWARE))


def migrate_legacy_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    """The previous system's lake exports as the starting state of the lake:
    one row per distinct key with its latest non-NULL stamp; over-long values
    are excluded and written to a rejects folder."""
    inputs = FeedInputs(spark, base_dir)
    store = _store(spark, "migrate")
    store.create_tables()
    migrated = _migrated(inputs)
    limits = schemas.max_lengths(schemas.ADS_RECORD)
    too_long = (
        inputs.legacy_lake_ads.select(F.lit(schemas.ADS).alias("table_name"), "ip", "url", "etl_timestamp")
        .unionByName(
            inputs.legacy_lake_malware.select(
                F.lit(schemas.MALWARE).alias("table_name"), F.lit(None).cast("string").alias("ip"), "url", "etl_timestamp"
            )
        )
        .where((F.length("ip") > limits["ip"]) | (F.length("url") > limits["url"]))
    )
    too_long.write.mode("append").parquet(f"{store.root}/datalake/legacy_rejects")
    batch = "00000000000000000000-legacy"
    rows = {
        schemas.LAKE_ADS.qualified: store.write_batch(
            schemas.LAKE_ADS, migrated.where(F.col("table_name") == F.lit(schemas.ADS)), batch
        ),
        schemas.LAKE_MALWARE.qualified: store.write_batch(
            schemas.LAKE_MALWARE, migrated.where(F.col("table_name") == F.lit(schemas.MALWARE)), batch
        ),
    }
    store.commit(0, batch, rows, dict(rows))
    ads = store.state(schemas.LAKE_ADS)
    mal = store.state(schemas.LAKE_MALWARE)
    return _lake_rows(ads, schemas.ADS).unionByName(_lake_rows(mal, schemas.MALWARE))


def legacy_lake_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of the migrated legacy lake against the lake rebuilt from feeds."""
    inputs = FeedInputs(spark, base_dir)
    history = History(inputs)
    legacy = _migrated(inputs).select("table_name", "ip", "url", F.lit(True).alias("in_legacy"))
    feeds = history.lakes().select("table_name", "ip", "url", F.lit(True).alias("in_feeds"))
    keys = ["table_name", "ip", "url"]
    joined = legacy.join(feeds, [legacy[k].eqNullSafe(feeds[k]) for k in keys], "full")
    side = (
        F.when(F.col("in_legacy") & F.col("in_feeds"), F.lit("both"))
        .when(F.col("in_legacy"), F.lit("legacy_only"))
        .otherwise(F.lit("feeds_only"))
    )
    return joined.select(
        *[F.coalesce(legacy[k], feeds[k]).alias(k) for k in keys],
        side.alias("side"),
    )


# ---------------------------------------------------------------- statistics


def parsed_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records per run and download before de-duplication."""
    counts = _history(spark, base_dir).parsed_row_count()
    return counts.select("run_ts", "source_id", "table_name", "inserting_row_count")


def table_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of each lake and warehouse table after every run."""
    return _history(spark, base_dir).sizes().select("run_ts", "table_name", "res_row_count")


def elapsed_minutes_per_attempt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration of every run attempt in minutes (two decimals)."""
    runs = FeedInputs(spark, base_dir).etl_runs
    return runs.select("run_id", "run_ts", "attempt", elapsed_minutes(F.col("started_at"), F.col("ended_at")).alias("minutes"))


def datalake_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Datalake statistics rows of every run, as upserted into their table."""
    history = _history(spark, base_dir)
    store = _store(spark, "lake-stats")
    etl.backfill(history, store, specs=(schemas.LAKE_STATISTICS,))
    return store.state(schemas.LAKE_STATISTICS)


def dwh_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse statistics rows of every run, as upserted into their table."""
    history = _history(spark, base_dir)
    store = _store(spark, "dwh-stats")
    etl.backfill(history, store, specs=(schemas.DWH_STATISTICS,))
    return store.state(schemas.DWH_STATISTICS)


def statistics_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed volume and lake size per run, with growth against the previous run."""
    history = _history(spark, base_dir)
    parsed = history.parsed_row_count().groupBy("run_no", "table_name").agg(
        F.sum("inserting_row_count").alias("parsed")
    )
    sizes = history.sizes(schemas.LAKE_TABLES).select(
        "run_no", "run_ts", F.substring_index("table_name", ".", -1).alias("table_name"), "res_row_count"
    )
    out = sizes.join(parsed, ["run_no", "table_name"], "left").fillna(0, ["parsed"])
    w = Window.partitionBy("table_name").orderBy("run_no")
    return out.select(
        "run_ts",
        "table_name",
        F.col("parsed").cast("long").alias("parsed"),
        "res_row_count",
        (F.col("res_row_count") - F.lag("res_row_count").over(w)).alias("growth"),
    )


def reconcile_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored lake statistics against the sizes of the stored lakes after each run."""
    store = _store(spark, "reconcile")
    etl.backfill(_history(spark, base_dir), store, specs=schemas.LAKE_TABLES + (schemas.LAKE_STATISTICS,))
    return stored_sizes(store, FeedInputs(spark, base_dir).etl_runs.select("run_ts").distinct())


def stored_sizes(store: TableStore, runs: DataFrame) -> DataFrame:
    """run_ts, table_name, stats_count, actual_count, agrees for each of ``runs`` (run_ts).

    A lake never loses a key, so its size after a run is the number of keys
    whose first stored row is of that run or an earlier one.
    """
    out = None
    for spec in schemas.LAKE_TABLES:
        first = store.rows(spec).groupBy(*spec.key).agg(F.min("etl_timestamp").alias("run_ts"))
        new = first.groupBy("run_ts").agg(F.count(F.lit(1)).alias("new"))
        sizes = runs.join(new, "run_ts", "left").select(
            "run_ts", F.lit(spec.name).alias("table_name"), F.coalesce("new", F.lit(0)).alias("new")
        )
        out = sizes if out is None else out.unionByName(sizes)
    upto = Window.partitionBy("table_name").orderBy("run_ts")
    stats = (
        store.rows(schemas.LAKE_STATISTICS)
        .groupBy(F.col("etl_timestamp").alias("run_ts"), "table_name")
        .agg(F.max("res_row_count").alias("stats_count"))
    )
    counted = out.withColumn("actual_count", F.sum("new").over(upto)).join(stats, ["run_ts", "table_name"], "left")
    return counted.fillna(0, ["stats_count"]).select(
        "run_ts", "table_name", "stats_count", "actual_count", (F.col("stats_count") == F.col("actual_count")).alias("agrees")
    )


def run_history_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Downloads, failures and landed lines of every run attempt."""
    inputs = FeedInputs(spark, base_dir)
    fetches = inputs.feed_fetches
    per_run = fetches.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum(F.coalesce(F.col("status") == 200, F.lit(False)).cast("long")).alias("ok_fetches"),
    )
    ok = fetches.where(F.col("status") == 200).select("fetch_id", "run_id")
    lines = inputs.feed_lines.select("fetch_id", "line_no").distinct().join(ok, "fetch_id")
    landed = lines.groupBy("run_id").agg(F.count(F.lit(1)).alias("landed_lines"))
    out = inputs.etl_runs.join(per_run, "run_id", "left").join(landed, "run_id", "left")
    out = out.fillna(0, ["fetches", "ok_fetches", "landed_lines"])
    return out.select(
        "run_id",
        "run_ts",
        "attempt",
        "state",
        "fetches",
        "ok_fetches",
        (F.col("fetches") - F.col("ok_fetches")).alias("failed_fetches"),
        "landed_lines",
    )


def load_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts per run and feed: failed downloads, feeds yielding nothing, rejects."""
    history = _history(spark, base_dir)
    counts = history.parsed_row_count()
    failed = counts.where(~F.col("parse")).select(
        "run_ts",
        "source_id",
        F.lit("fetch_failed").alias("kind"),
        F.coalesce(F.col("status").cast("string"), F.lit("no response")).alias("detail"),
    )
    empty = counts.where(F.col("parse") & (F.col("inserting_row_count") == 0)).select(
        "run_ts", "source_id", F.lit("empty_feed").alias("kind"), F.lit(None).cast("string").alias("detail")
    )
    rejects = quality.quarantine(parse.parse_feed_lines(history.inputs))
    rej = rejects.groupBy("run_ts", "source_id").agg(F.count(F.lit(1)).alias("n")).select(
        "run_ts", "source_id", F.lit("rejects").alias("kind"), F.col("n").cast("string").alias("detail")
    )
    return failed.unionByName(empty).unionByName(rej)


# ---------------------------------------------------------------- analytics


def _entries(history: History) -> DataFrame:
    return history.records().select("fetch_id", "ip", "url").distinct()


def choose_feeds(spark: SparkSession, base_dir: str, most: int = 20) -> DataFrame:
    """The few feeds that together cover the most hosts, best first."""
    history = _history(spark, base_dir)
    picks = selection.choose_feeds(history.records(), most)
    urls = history.inputs.feed_sources.select("source_id", "url")
    return picks.join(urls, "source_id", "left").select("pick", "source_id", "url", "new_hosts", "covered")


def _host_sets(history: History) -> DataFrame:
    return history.records().select("source_id", "url").distinct()


def feed_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact pairwise overlap of the feeds' host sets."""
    return overlap.exact_overlap(_host_sets(_history(spark, base_dir)))


def approx_feed_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """MinHash estimate of host-set similarity for feed pairs that are similar."""
    return overlap.minhash_similarity(_host_sets(_history(spark, base_dir)), min_estimate=0.15)


def source_overlap_components(spark: SparkSession, base_dir: str, min_shared: int = 100) -> DataFrame:
    """Clusters of feeds connected by sharing at least ``min_shared`` hosts."""
    sets = _host_sets(_history(spark, base_dir))
    edges = overlap.exact_overlap(sets).where(F.col("shared") >= F.lit(min_shared))
    nodes = sets.select(F.col("source_id").alias("node")).distinct()
    comps = components.connected_components(
        nodes, edges.select(F.col("source_a").alias("src"), F.col("source_b").alias("dst"))
    )
    return comps.select(F.col("node").alias("source_id"), "component")


def approx_distinct_hosts_per_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct hosts each feed lists."""
    records = _history(spark, base_dir).records()
    return records.groupBy("source_id").agg(F.approx_count_distinct("url", 0.01).alias("est_hosts"))


def approx_top_hosts(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k hosts listed most often across all downloads.

    Counts are combined map-side per partition before the shuffle, and the
    top-k is taken per partition before a final merge, so neither step holds
    more than k rows per task beyond the partial counts.
    """
    records = _history(spark, base_dir).records(dedup=True)
    counts = records.groupBy("url").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("url")).limit(k)


def approx_feed_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of download sizes (landed lines) per lake table."""
    inputs = FeedInputs(spark, base_dir)
    lines = landing.raw_landed_lines(inputs).select("fetch_id", "line_no", "table_name").distinct()
    sizes = lines.groupBy("fetch_id", "table_name").agg(F.count(F.lit(1)).alias("lines"))
    qs = [0.5, 0.9, 0.99]
    est = sizes.groupBy("table_name").agg(F.percentile_approx("lines", qs, 10000).alias("est"))
    return est.select(
        "table_name",
        F.posexplode("est").alias("i", "est_lines"),
    ).select(
        "table_name", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), F.col("est_lines").cast("long")
    )


def feed_format_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feeds whose content looks like the other format than their url says."""
    inputs = FeedInputs(spark, base_dir)
    lines = landing.raw_landed_lines(inputs, landing.parsed_fetches(inputs, current_only=False))
    lines = lines.dropDuplicates(["fetch_id", "line_no"])
    first = text.hosts_token(F.col("line"), 1)
    counts = lines.groupBy("source_id").agg(
        F.sum(F.col("line").rlike(text.ADBLOCK_LIKE).cast("long")).alias("adblock_lines"),
        F.sum(F.coalesce(first.isin("0.0.0.0", "127.0.0.1"), F.lit(False)).cast("long")).alias("hosts_lines"),
    )
    feeds = inputs.feed_sources.select(
        "source_id", "url", text.feed_format(F.col("declared_format"), F.col("url")).alias("format")
    )
    majority = (
        F.when(F.col("adblock_lines") > F.col("hosts_lines"), F.lit(text.ADBLOCK))
        .when(F.col("hosts_lines") > F.col("adblock_lines"), F.lit(text.HOSTS))
    )
    out = counts.join(feeds, "source_id").withColumn("majority", majority)
    return out.where(F.col("majority").isNotNull() & (F.col("majority") != F.col("format"))).select(
        "source_id", "url", "format", "adblock_lines", "hosts_lines"
    )


def duplicate_lines_per_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated lines inside each download and repeated landings of it."""
    inputs = FeedInputs(spark, base_dir)
    ok = inputs.feed_fetches.where(F.col("status") == 200).select("fetch_id", "source_id")
    lines = inputs.feed_lines.select("fetch_id", "line_no", "line")
    rows = lines.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("rows"))
    distinct_lines = lines.dropDuplicates(["fetch_id", "line_no"])
    per = distinct_lines.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("line").alias("distinct_texts")
    )
    out = ok.join(rows, "fetch_id", "left").join(per, "fetch_id", "left").fillna(0, ["rows", "lines", "distinct_texts"])
    return out.select(
        "fetch_id", "source_id", "rows", "lines", "distinct_texts", (F.col("rows") - F.col("lines") > 0).alias("relanded")
    )


def case_variant_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts the final lakes hold under more than one letter case.

    Nothing is case-folded on load, so 'Ads.Example' and 'ads.example' are
    different lake keys and different warehouse keys; exports fold them
    together. One row per lower-cased host with two or more spellings: host,
    variants (distinct spellings), tables (how many of the two lakes hold any
    spelling). Grouping is by the folded host after map-side de-duplication.
    """
    history = _history(spark, base_dir)
    ads = history.lake(schemas.ADS).select("url", F.lit(schemas.ADS).alias("table_name"))
    mal = history.lake(schemas.MALWARE).select("url", F.lit(schemas.MALWARE).alias("table_name"))
    spellings = ads.unionByName(mal).where(F.col("url") != "").distinct()
    per_host = spellings.groupBy(F.lower("url").alias("host")).agg(
        F.count_distinct("url").alias("variants"), F.count_distinct("table_name").alias("tables")
    )
    return per_host.where(F.col("variants") > 1)


_NO_SPACE = f"^[^{text.WHITESPACE_CLASS}]+$"


def export_hosts_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ads lake as one merged hosts-format blocklist; the lines are also
    written as text, range-partitioned and sorted by host so the part files in
    name order form the list."""
    history = _history(spark, base_dir)
    urls = history.lake(schemas.ADS).select("url")
    hosts = (
        urls.where(F.col("url").rlike(_NO_SPACE) & ~F.col("url").contains("#"))
        .select(F.lower("url").alias("host"))
        .distinct()
        .checkpoint()  # written and returned, but parsed once
    )
    out = hosts.select("host", F.concat(F.lit("0.0.0.0 "), F.col("host")).alias("line"))
    out.repartitionByRange("host").sortWithinPartitions("host").select("line").write.text(
        new_workspace(spark, "hosts-export")
    )
    return out


def export_adblock_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both lakes as one merged Adblock filter list, also written as text in host order."""
    history = _history(spark, base_dir)
    ads = history.lake(schemas.ADS).select("url", F.lit(False).alias("m"))
    mal = history.lake(schemas.MALWARE).select("url", F.lit(True).alias("m"))
    urls = ads.unionByName(mal).where(
        F.col("url").rlike(_NO_SPACE) & ~F.col("url").contains("|") & ~F.col("url").contains("^")
    )
    hosts = urls.groupBy(F.col("url").alias("host")).agg(F.max("m").alias("malware")).checkpoint()  # as above
    out = hosts.select("host", F.concat(F.lit("||"), F.col("host"), F.lit("^")).alias("rule"), "malware")
    out.repartitionByRange("host").sortWithinPartitions("host").select("rule").write.text(
        new_workspace(spark, "adblock-export")
    )
    return out
