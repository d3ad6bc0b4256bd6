"""Batch jobs that write data: sync, backfill, repair, export and import."""
