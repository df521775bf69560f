"""lineledger: monthly histories of broadband lines and their devices, on Spark.

The library matches daily customer-base snapshots to service records, router
telemetry and TV decoder telemetry, keeps the newest row per line and month,
merges that snapshot into a month-partitioned history and publishes the brand
families as one table.  Every step is a DataFrame transformation; storage is
Parquet with an explicit commit log so that month rewrites are atomic.
"""

from lineledger.config import GMM, KRTV, FAMILIES, RunWindow

__all__ = ["GMM", "KRTV", "FAMILIES", "RunWindow"]
