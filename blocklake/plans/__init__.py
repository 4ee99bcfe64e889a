"""Composite jobs: history backfill, one incremental run, and the named queries."""
