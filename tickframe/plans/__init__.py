"""Runnable jobs: each reads the tables under a base folder, applies operators
with the documented default parameters and returns a DataFrame.

Where the result of a job can be stated in plain SQL, the module holding it
also carries that SQL (a DuckDB dialect statement over the same tables), used
by the test-suite as an independent statement of the expected rows.
"""
