"""Reading the collector tables.

A collector fetches each listed feed once per run and lands the body line by
line. The raw tables are:

* ``feed_sources``  registered feeds (target table, url, manifest ordinal)
* ``manifests``     manifest documents as published (JSON text)
* ``etl_runs``      run log, one row per run attempt
* ``feed_fetches``  one row per feed download (HTTP status, headers)
* ``feed_lines``    landed bodies split on line feed (the large table)
* ``legacy_lake_ads`` / ``legacy_lake_malware``  exports of a previous lake
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from blocklake import schemas


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class FeedInputs:
    """Lazy handles on the collector tables below one folder."""

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_input(self.spark, self.base_dir, name)
        return self._cache[name]

    def with_rows(self, **rows: DataFrame) -> FeedInputs:
        """The same tables with ``rows`` added to those named."""
        more = {name: self.table(name).unionByName(df) for name, df in rows.items()}
        return FeedInputs(self.spark, self.base_dir, more)

    @property
    def feed_sources(self) -> DataFrame:
        return self.table("feed_sources")

    @property
    def manifests(self) -> DataFrame:
        return self.table("manifests")

    @property
    def etl_runs(self) -> DataFrame:
        return self.table("etl_runs")

    @property
    def feed_fetches(self) -> DataFrame:
        return self.table("feed_fetches")

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    @property
    def legacy_lake_ads(self) -> DataFrame:
        return self.table("legacy_lake_ads")

    @property
    def legacy_lake_malware(self) -> DataFrame:
        return self.table("legacy_lake_malware")
