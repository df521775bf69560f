"""Raw source tables.

The six sources are plain Parquet datasets.  ``Sources`` resolves a table name
to a DataFrame; the customer base may be split into shards (one per month in
the warehouse) that are read as one table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("customer_base", "services", "router_gmm", "router_krtv", "tv_gmm", "tv_krtv")


def read_shards(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read every shard as one table, aligning columns by name.

    ``mergeSchema`` unions the shard footers' schemas, so a column added in a
    later shard reads as NULL in the older ones instead of being silently
    dropped (the default takes one footer's schema).
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.option("mergeSchema", "true").parquet(*paths)


class Sources:
    """Where the raw tables live.

    ``location`` is a folder holding ``<name>.parquet`` datasets; ``overrides``
    maps a table name to other paths (for example every monthly shard of the
    customer base) or to a ready DataFrame.  With ``catalog``, tables are read by
    name instead: ``catalog`` is what stands before ``<name>``, such as ``raw.``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        overrides: dict[str, str | Sequence[str] | DataFrame] | None = None,
        catalog: str | None = None,
    ) -> None:
        self.spark = spark
        self.catalog = catalog
        self.location = location.rstrip("/") if location else None
        self.overrides = dict(overrides or {})
        self._read: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The table as a lazy DataFrame; files are listed and footers read once per instance."""
        if name not in self._read:
            self._read[name] = self._load(name)
        return self._read[name]

    def _load(self, name: str) -> DataFrame:
        given = self.overrides.get(name)
        if isinstance(given, DataFrame):
            return given
        if given is not None:
            return read_shards(self.spark, given)
        if self.catalog is not None:
            return self.spark.table(f"{self.catalog}{name}")
        if self.location is None:
            raise KeyError(f"no location given for source table {name!r}")
        path = f"{self.location}/{name}.parquet"
        if name == "customer_base":
            return read_shards(self.spark, path)
        return self.spark.read.parquet(path)

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """A copy whose ``name`` resolves to ``df``."""
        return Sources(self.spark, self.location, {**self.overrides, name: df}, self.catalog)
