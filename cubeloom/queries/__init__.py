"""Ready-made queries over the shape and property-sale tables described in ``tables``.

Each takes a session and the folder of those tables. What one stores goes to a new folder in the
shared workspace. Where plain SQL can state a query's result, a DuckDB statement named after it
stands beside it, and the tests hold the two to the same rows.
"""
