"""Ready-made queries, each a function of a session and a folder of Parquet source tables.

Queries that run a job which stores tables give it scratch paths; call `roamledger.plans` or the
command line to keep them. Beside most queries lies a DuckDB statement of the same result.
"""

from datetime import date

# The run date of queries that aren't given one.
RUN_DATE = date(2025, 3, 21)
