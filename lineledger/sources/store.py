"""Parquet tables with atomic, append-only commits.

Each table is a folder.  Data is only ever appended, under a fresh commit id:

    <root>/<table>/commit=<id>/part-*.parquet            unpartitioned tables
    <root>/<table>/MES=<month>/commit=<id>/part-*.parquet month-partitioned tables

A small JSON log, ``<root>/<table>/_log/<version>.json``, names the schema and
the commits that hold each partition (one after a rewrite, several after
appends), plus optional markers such as the last streaming batch applied.  Readers take the newest log entry and
read exactly the folders it names, so

* a job that stops mid-write leaves the previous version fully readable (its
  half-written files belong to a commit no log entry names);
* replacing, deleting or dropping months is a new log entry, never an in-place
  rewrite, and never deletes files;
* log entries are created with overwrite disabled, so two writers racing for
  the same version cannot both commit.

Superseded commit folders stay on storage until a retention policy outside the job expires them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMIT = "commit"
_UNPARTITIONED = ""

# Visibility comes from the log, not from the output committer, so the
# _SUCCESS marker is skipped: files of a failed job belong to no logged commit.
# The committer is the two-phase one (algorithm 1): a task attempt's
# files only move into place at job commit, so a retried task after a lost
# executor cannot leave a partial copy of its output behind.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "1",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


class StoreError(RuntimeError):
    """A table is missing, was dropped, or a commit lost a race."""


def workspace_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    It is read from the session (``spark.checkpoint.dir``).  Only a local
    session without one gets a fresh private folder, so that tests and local
    runs work; a cluster session without the setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        import tempfile

        folder = tempfile.mkdtemp(prefix="lineledger-")
        sc.setCheckpointDir(folder)
        return folder
    raise StoreError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_commit_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class _FileSystem:
    """The few Hadoop FileSystem calls the log needs (works on any Hadoop URI)."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._path(path))]

    def read_text(self, path: str) -> str:
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a new file; False if it already exists (another writer won).

        Not every object store checks and creates in one step; there, a table must have one writer at a time.
        """
        fs = self._fs(path)
        p = self._path(path)
        if fs.exists(p):
            return False
        try:
            stream = fs.create(p, False)
        except Exception:  # FileAlreadyExistsException from a concurrent create
            return False
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        return True


class TableStore:
    """A folder of tables committed through an append-only log."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark)

    def read_text(self, path: str) -> str:
        return self._fs.read_text(path)

    # -- log -----------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log_path(self, name: str) -> str:
        return f"{self.table_path(name)}/_log"

    def _latest(self, name: str) -> dict | None:
        versions = sorted(
            int(n.split(".")[0]) for n in self._fs.list_names(self._log_path(name)) if n.endswith(".json")
        )
        if not versions:
            return None
        return json.loads(self._fs.read_text(f"{self._log_path(name)}/{versions[-1]:020d}.json"))

    def _commit(self, name: str, entry: dict, expected_version: int | None) -> None:
        version = 0 if expected_version is None else expected_version + 1
        entry = {**{k: v for k, v in entry.items() if k != "version"}, "version": version}
        path = f"{self._log_path(name)}/{version:020d}.json"
        if not self._fs.create_text(path, json.dumps(entry, sort_keys=True)):
            raise StoreError(f"table {name!r} was changed by another writer (version {version})")

    def _live(self, name: str) -> dict:
        entry = self._latest(name)
        if entry is None or entry["state"] != "live":
            raise StoreError(f"table {name!r} does not exist")
        return entry

    # -- catalog-like calls --------------------------------------------------
    def exists(self, name: str) -> bool:
        entry = self._latest(name)
        return entry is not None and entry["state"] == "live"

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(json.loads(self._live(name)["schema"]))

    def partition_column(self, name: str) -> str | None:
        return self._live(name)["partition_by"]

    def partitions(self, name: str) -> list[str]:
        return sorted(k for k in self._live(name)["data"] if k != _UNPARTITIONED)

    def commits(self, name: str) -> dict[str, list[str]]:
        """The commits that hold each partition's current rows."""
        return {p: list(c) for p, c in self._live(name)["data"].items()}

    def version(self, name: str) -> int | None:
        entry = self._latest(name)
        return None if entry is None else entry["version"]

    def create_if_absent(self, name: str, schema: StructType, partition_by: str | None = None) -> bool:
        """Create an empty table; return False (and change nothing) if it exists."""
        entry = self._latest(name)
        if entry is not None and entry["state"] == "live":
            return False
        if partition_by is not None and partition_by not in schema.fieldNames():
            raise ValueError(f"partition column {partition_by!r} is not in the schema")
        self._commit(
            name,
            {"state": "live", "schema": schema.json(), "partition_by": partition_by, "data": {}, "markers": {}},
            None if entry is None else entry["version"],
        )
        return True

    def drop(self, name: str) -> bool:
        """Mark the table dropped so it can be recreated with another schema."""
        entry = self._latest(name)
        if entry is None or entry["state"] != "live":
            return False
        self._commit(
            name,
            {"state": "dropped", "schema": entry["schema"], "partition_by": None, "data": {}, "markers": {}},
            entry["version"],
        )
        return True

    # -- reads ---------------------------------------------------------------
    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally only some partitions."""
        entry = self._live(name)
        schema = StructType.fromJson(json.loads(entry["schema"]))
        part = entry["partition_by"]
        data = entry["data"]
        base = self.table_path(name)
        if part is None:
            commits = data.get(_UNPARTITIONED, [])
            if not commits:
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(*[f"{base}/{_COMMIT}={c}" for c in commits])
        wanted = sorted(data) if partitions is None else sorted(set(partitions) & set(data))
        if not wanted:
            return self.spark.createDataFrame([], schema)
        paths = [f"{base}/{part}={p}/{_COMMIT}={c}" for p in wanted for c in data[p]]
        file_schema = StructType(
            [f for f in schema.fields if f.name != part]
            + [schema[part]]
        ).add(_COMMIT, "string")
        df = (
            self.spark.read.option("basePath", base)
            .schema(file_schema)
            .parquet(*paths)
        )
        return df.select(*schema.fieldNames())

    def export(self, name: str, table: str) -> None:
        """Publish the current rows as the Spark table ``table``, readable by any tool under its name.

        A partitioned table stays partitioned (that column is then its last), so readers skip what they don't
        need.  Its partitions point at the files that the store holds already: nothing is copied,
        and partitions switch one after the other.  Other tables are written to a new folder and switch at
        once.  Earlier files stay, so running readers finish.  A table of that name that
        was not published from here is an error.
        """
        part, schema = self.partition_column(name), self.schema(name)
        home = f"{self.table_path(name)}/_published"
        if part is None:
            folder = f"{home}/{new_commit_id()}"
            self.read(name).write.parquet(folder)
        else:
            folder = f"{home}/by-{part}"
            schema = StructType([f for f in schema.fields if f.name != part] + [schema[part]])
        if self.spark.catalog.tableExists(table):
            details = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
            if not details.get("Location", "").rsplit("/", 1)[0].endswith(home.split(":", 1)[-1]):
                raise StoreError(f"{table} exists and was not published from {name}")
            partitioned = "# Partition Information" in details
            if self.spark.table(table).schema.simpleString() != schema.simpleString() or partitioned != (part is not None):
                # The table is external: this forgets its old columns and keeps all files.
                self.spark.sql(f"DROP TABLE {table}")
            elif part is None:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        if not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            layout = "" if part is None else f"PARTITIONED BY (`{part}`)"
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {layout} LOCATION '{folder}'")
        if part is not None:
            self._point_partitions(name, part, table)
        self.spark.catalog.refreshTable(table)

    def _point_partitions(self, name: str, part: str, table: str) -> None:
        """Give ``table`` exactly the partitions of ``name``, each located at its current files."""
        now = self.commits(name)
        before = {r["partition"].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        for value, commits in sorted(now.items()):
            folder = f"{self.table_path(name)}/{part}={value}/{_COMMIT}={commits[-1]}"
            if len(commits) > 1:
                # A partition has one location, so rows that came in several commits are first brought together.
                folder = f"{self.table_path(name)}/_published/{part}={value}/{new_commit_id()}"
                self.read(name, [value]).drop(part).write.parquet(folder)
            spec = f"PARTITION (`{part}` = '{value}')"
            if value in before:
                self.spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION '{folder}'")
            else:
                self.spark.sql(f"ALTER TABLE {table} ADD {spec} LOCATION '{folder}'")
        for value in before - now.keys():
            self.spark.sql(f"ALTER TABLE {table} DROP PARTITION (`{part}` = '{value}')")

    # -- writes --------------------------------------------------------------
    def markers(self, name: str) -> dict:
        """Markers stored with the current version (e.g. streaming batch ids)."""
        entry = self._latest(name)
        return {} if entry is None else dict(entry.get("markers", {}))

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None, markers: dict | None = None
    ) -> None:
        """Replace schema and rows of a table with ``df`` (CREATE OR REPLACE)."""
        entry = self._latest(name)
        commit = new_commit_id()
        base = self.table_path(name)
        if partition_by is None:
            df.write.options(**_WRITE_OPTIONS).mode("append").parquet(f"{base}/{_COMMIT}={commit}")
            data = {_UNPARTITIONED: [commit]}
        else:
            data = {p: [commit] for p in self._write_partitioned(df, base, partition_by, commit)}
        self._commit(
            name,
            {
                "state": "live",
                "schema": df.schema.json(),
                "partition_by": partition_by,
                "data": data,
                "markers": {**self.markers(name), **(markers or {})},
            },
            None if entry is None else entry["version"],
        )

    def append(self, name: str, df: DataFrame, markers: dict | None = None, read_version: int | None = None) -> None:
        """Add the rows of ``df`` to an existing table in one commit.

        With ``read_version``, the write fails if the table has changed since that version was read.
        """
        entry = self._live(name)
        if read_version is not None and entry["version"] != read_version:
            raise StoreError(f"table {name!r} changed after version {read_version} was read")
        self.check_columns(name, df)
        schema = StructType.fromJson(json.loads(entry["schema"]))
        df = df.select(*schema.fieldNames())
        commit = new_commit_id()
        base = self.table_path(name)
        part = entry["partition_by"]
        data = {k: list(v) for k, v in entry["data"].items()}
        if part is None:
            df.write.options(**_WRITE_OPTIONS).mode("append").parquet(f"{base}/{_COMMIT}={commit}")
            data.setdefault(_UNPARTITIONED, []).append(commit)
        else:
            for p in self._write_partitioned(df, base, part, commit):
                data.setdefault(p, []).append(commit)
        self._commit(
            name,
            {**entry, "data": data, "markers": {**entry.get("markers", {}), **(markers or {})}},
            entry["version"],
        )

    def rewrite_partitions(
        self,
        name: str,
        df: DataFrame,
        partitions: Sequence[str],
        before_commit: Callable[[], None] | None = None,
        markers: dict | None = None,
        read_version: int | None = None,
    ) -> None:
        """Replace exactly ``partitions`` with the rows of ``df``.

        Rows must fall in the listed partitions; a listed partition without rows
        ends up empty; all other partitions are untouched.  ``before_commit`` runs
        once the files are written and before the log entry makes them visible.  ``df`` is bound to
        the table's schema by name and must match it exactly.  Pass the version that ``df``
        was computed from as ``read_version``: if the table has changed since, the write fails.
        """
        entry = self._live(name)
        if read_version is not None and entry["version"] != read_version:
            raise StoreError(f"table {name!r} changed after version {read_version} was read")
        part = entry["partition_by"]
        if part is None:
            raise StoreError(f"table {name!r} is not partitioned")
        schema = StructType.fromJson(json.loads(entry["schema"]))
        self.check_columns(name, df)
        df = df.select(*schema.fieldNames())
        wanted = sorted(set(partitions))
        commit = new_commit_id()
        data = {k: v for k, v in entry["data"].items() if k not in wanted}
        if wanted:
            written = self._write_partitioned(df, self.table_path(name), part, commit)
            stray = sorted(set(written) - set(wanted))
            if stray:
                # Nothing is committed, so the stray files stay invisible.
                raise StoreError(f"rows outside partitions {wanted}: {stray}")
            data.update({p: [commit] for p in written})
        if before_commit is not None:
            before_commit()
        self._commit(
            name,
            {**entry, "data": data, "markers": {**entry.get("markers", {}), **(markers or {})}},
            entry["version"],
        )

    def delete_partitions(self, name: str, partitions: Iterable[str]) -> list[str]:
        """Remove partitions from the current version; returns those removed."""
        entry = self._live(name)
        gone = sorted(set(partitions) & set(entry["data"]))
        data = {k: v for k, v in entry["data"].items() if k not in gone}
        self._commit(name, {**entry, "data": data}, entry["version"])
        return gone

    def check_columns(self, name: str, df: DataFrame) -> None:
        """Fail unless ``df`` has exactly the table's columns and types."""
        schema = self.schema(name)
        want = {f.name.lower(): f.dataType.simpleString() for f in schema.fields}
        have = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
        if want != have:
            raise StoreError(
                f"columns of {name!r} no longer match: table {sorted(want.items())}, "
                f"new rows {sorted(have.items())}; drop and rebuild the table"
            )

    def _write_partitioned(self, df: DataFrame, base: str, part: str, commit: str) -> list[str]:
        """Append ``df`` under a new commit id; return the partitions written.

        The partitions are found by listing the commit's folders rather than by
        running the query a second time.
        """
        (
            df.withColumn(_COMMIT, F.lit(commit))
            .write.options(**_WRITE_OPTIONS)
            .mode("append")
            .partitionBy(part, _COMMIT)
            .parquet(base)
        )
        written = []
        for pdir in self._fs.list_names(base):
            if not pdir.startswith(f"{part}="):
                continue
            if self._fs.exists(f"{base}/{pdir}/{_COMMIT}={commit}"):
                value = pdir.split("=", 1)[1]
                if value == "__HIVE_DEFAULT_PARTITION__":
                    raise StoreError(f"NULL value in partition column {part!r}")
                written.append(value)
        return sorted(written)
