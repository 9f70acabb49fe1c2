"""Lightweight models for repairing or enriching a cube, each fitted on aggregates of all rows."""
