"""Incremental cuboid maintenance from streams, with exactly-once semantics."""
