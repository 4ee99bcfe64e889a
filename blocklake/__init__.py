"""blocklake: a Spark-native ETL for domain blocklists.

Feeds in hosts-file or Adblock syntax are landed line by line, parsed into two
lake tables (``ads_and_trackers`` and ``malware``) that remember every entry and
the last run that saw it, and normalised into a hash-keyed warehouse of two
dimensions and two facts. Every step is a DataFrame transformation; storage is
plain Parquet.

Sub-packages:

* ``sources``    input tables, run resolution, manifests, fetching, table store
* ``functions``  column expressions (text patterns, hash keys, durations)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      composite jobs: history backfill, one incremental run, queries
* ``streaming``  Structured Streaming variants of the lake load
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
