"""Publishing the lake and warehouse tables to a relational database.

Tables are written with Spark's JDBC writer: each partition opens its own
connection and inserts in batches of ``batch_size`` rows inside one
transaction per partition, so a large table is loaded by many tasks at once.
The target schema and tables must exist (or Spark creates them from the
DataFrame schema); ``mode='overwrite'`` with ``truncate=true`` keeps the
database's table definition, keys included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from blocklake import schemas
from blocklake.sources.store import TableStore


def publish_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 1000,
    partitions: int | None = None,
    mode: str = "overwrite",
) -> None:
    """Write one DataFrame to ``table`` over JDBC in batches."""
    out = df.repartition(partitions) if partitions else df
    (
        out.write.mode(mode)
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties)
    )


def publish_store(
    store: TableStore, url: str, properties: dict[str, str], batch_size: int = 1000, partitions: int | None = None
) -> list[str]:
    """Publish the current state of all six data tables and both statistics
    tables; returns the qualified table names written."""
    written = []
    for spec in schemas.DATA_TABLES + (schemas.LAKE_STATISTICS, schemas.DWH_STATISTICS):
        publish_table(store.state(spec), url, spec.qualified, properties, batch_size, partitions)
        written.append(spec.qualified)
    return written
