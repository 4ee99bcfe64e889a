"""Runs, attempts and landed feed lines.

A run is identified by its ``run_ts``. A stopped attempt may be restarted; the
restart keeps the ``run_ts`` and only the fetches of the highest attempt of a
run count. Runs apply in ``run_ts`` order.

Only downloads with HTTP status 200 carry a feed body; error responses also
land their HTML, which must never be parsed. A download may be landed twice,
giving identical ``(fetch_id, line_no)`` rows, so every consumer that counts
lines de-duplicates on that pair.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocklake.functions.text import feed_format
from blocklake.operators.numbering import numbered
from blocklake.session import broadcast_if_small
from blocklake.sources import fetch
from blocklake.sources.inputs import FeedInputs


def run_attempts(etl_runs: DataFrame) -> DataFrame:
    """The run log with ``current``: true for the highest attempt of each run_ts."""
    latest = Window.partitionBy("run_ts")
    return etl_runs.withColumn("current", F.col("attempt") == F.max("attempt").over(latest))


def numbered_runs(etl_runs: DataFrame) -> DataFrame:
    """One row per run: ``run_ts`` and its 1-based position ``run_no``."""
    return numbered(etl_runs, "run_ts", "run_no")


def feed_catalog(feed_sources: DataFrame) -> DataFrame:
    """Registered feeds with their parse format (declared, else from the url)."""
    return feed_sources.select(
        "source_id",
        "table_name",
        "url",
        "ordinal",
        feed_format(F.col("declared_format"), F.col("url")).alias("format"),
        "listed_at",
        "delisted_at",
    )


def current_fetches(inputs: FeedInputs, current_only: bool = True) -> DataFrame:
    """Every download of a run's highest attempt, with its run and feed.

    Columns: fetch_id, run_id, run_ts, collector, source_id, status, parse,
    table_name, url, ordinal, format. ``parse`` is true exactly for status 200.
    With ``current_only=False`` downloads of superseded attempts are kept too.
    """
    runs = run_attempts(inputs.etl_runs)
    if current_only:
        runs = runs.where("current")
    runs = runs.select("run_id", "run_ts", "collector")
    feeds = feed_catalog(inputs.feed_sources).select("source_id", "table_name", "url", "ordinal", "format")
    return (
        inputs.feed_fetches.join(runs, "run_id")
        .join(feeds, "source_id", "left")
        .select(
            "fetch_id",
            "run_id",
            "run_ts",
            "collector",
            "source_id",
            "status",
            F.coalesce(F.col("status") == 200, F.lit(False)).alias("parse"),
            "table_name",
            "url",
            "ordinal",
            "format",
        )
    )


def feed_status(inputs: FeedInputs) -> DataFrame:
    """Split a run's downloads into feeds to parse and failed feeds.

    One row per download of a run's highest attempt: fetch_id, run_ts,
    source_id, status (NULL kept) and parse (status is 200; NULL is false).
    Failed feeds load nothing but still get a statistics row.
    """
    return current_fetches(inputs).select("fetch_id", "run_ts", "source_id", "status", "parse")


def parsed_fetches(inputs: FeedInputs, current_only: bool = True) -> DataFrame:
    """Downloads whose body is a feed (status 200 of a run's highest attempt,
    or of any attempt with ``current_only=False``)."""
    return current_fetches(inputs, current_only).where("parse").drop("parse", "status")


def checked_fetches(inputs: FeedInputs, current_only: bool = True) -> DataFrame:
    """Parsed downloads, marked for broadcast when their size check passes.
    The check runs once per set of inputs."""
    key = ("checked_fetches", current_only)
    if key not in inputs._cache:
        inputs._cache[key] = broadcast_if_small(parsed_fetches(inputs, current_only))
    return inputs._cache[key]


def raw_landed_lines(inputs: FeedInputs, fetches: DataFrame | None = None, checked: bool = False) -> DataFrame:
    """Landed lines of parsed downloads, repeated landings still present.

    The fetch side (one row per download) is broadcast after a size check, so
    the large line table is never shuffled for this join. Pass ``checked=True``
    when ``fetches`` already went through that check (a filtered checked
    frame keeps its broadcast mark). Consumers that only need distinct records
    can skip the de-duplication of repeated landings, because repeats are
    identical rows.
    """
    if fetches is None:
        fetches = checked_fetches(inputs)
    elif not checked:
        fetches = broadcast_if_small(fetches)
    lines = inputs.feed_lines.select("fetch_id", "line_no", "line", "landed_at")
    return lines.join(fetches, "fetch_id")


def landed_lines(inputs: FeedInputs) -> DataFrame:
    """Landed feed lines with their feed and run, each line once.

    Columns: fetch_id, line_no, run_ts, source_id, table_name, url, line. The
    text is exact: nothing trimmed, CR and byte-order mark kept. Lines of error
    responses and of superseded attempts are absent.
    """
    return (
        raw_landed_lines(inputs)
        .select("fetch_id", "line_no", "run_ts", "source_id", "table_name", "url", "line")
        .dropDuplicates(["fetch_id", "line_no"])
    )


def with_download(inputs: FeedInputs, landed: DataFrame) -> FeedInputs:
    """The collector tables with one more run, later than all others: the
    responses that ``fetch.land`` returned."""
    now = F.lit(dt.datetime.now(dt.timezone.utc))
    last = inputs.etl_runs.agg(F.max("run_ts"), F.coalesce(F.max("run_id"), F.lit(0))).first()
    run_ts = F.greatest(now, F.lit(last[0]).cast("timestamp") + F.expr("INTERVAL 1 SECOND"))
    run_id = F.lit(last[1] + 1).cast("long")
    run = inputs.spark.range(1).select(
        run_id.alias("run_id"), run_ts.alias("run_ts"), F.lit(1).alias("attempt"), now.alias("started_at"), now.alias("ended_at"),
        F.lit("succeeded").alias("state"), F.lit("download").alias("collector"),
    )
    responses = fetch.statuses(landed)
    first = responses.agg(F.min("source_id")).first()[0] or 0
    free = inputs.feed_fetches.agg(F.coalesce(F.max("fetch_id"), F.lit(0))).first()[0] + 1
    fetch_id = (F.col("source_id") - F.lit(first) + F.lit(free)).alias("fetch_id")
    fetches = responses.select(
        fetch_id, run_id.alias("run_id"), "source_id", F.col("fetched_at").alias("requested_at"), "status", "content_type",
        F.lit(None).cast("long").alias("content_length"),
    )
    lines = fetch.body_lines(landed).select(fetch_id, "line_no", "line", "source_id", now.alias("landed_at"))
    return inputs.with_rows(etl_runs=run, feed_fetches=fetches, feed_lines=lines)
