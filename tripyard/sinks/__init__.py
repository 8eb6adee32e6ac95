"""Writes: partitioned Parquet appends and their maintenance."""
