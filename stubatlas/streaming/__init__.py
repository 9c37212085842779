"""Structured Streaming versions of the log analyses.

Each function takes streaming DataFrames and returns a ``LiveTable``: the stream writers and a reader for their
output. Rows may be redelivered or arrive arbitrarily late and must still be counted exactly once, so no
watermark is set. State is instead kept small (IDs and outcomes, never logs or source text) and stored in RocksDB.
"""
