"""Reports, audits and models over the shop's tables and the flight schedule.

A report takes a session and ``data_dir``, a folder with one ``<table>.parquet`` per table, and
returns a DataFrame. Reports that persist their result take an optional destination, defaulting to
the session's scratch folder. Monetary amounts are summed as decimals and returned as doubles.

The ``*_SQL`` constant next to a report is the equivalent DuckDB query. The tests check that both
produce the same result.
"""
