"""Data sources for input rows and sinks for cube cells."""
