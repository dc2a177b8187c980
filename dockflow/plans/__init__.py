"""Runnable jobs over a folder of tables or a store, the ingest pipeline, whole pages and reference SQL."""
