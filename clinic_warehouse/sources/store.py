"""A folder of Parquet tables with versions, append batches and published loads.

Parquet has no transactions, and overwriting a path from a plan that reads it
empties the path. So every write goes to a new folder:

- ``<root>/<table>/v<stamp>[_<tag>]/``: one full version of a table. Readers
  take the newest version that Spark committed (it holds ``_SUCCESS``).
- ``<root>/<table>/batch[<name>]-<stamp>/``: one append batch; the table is the
  union of its committed batches.
- ``<root>/_loads/load<stamp>/``: a published load, a small table listing the
  version each warehouse table was written to. Readers of a warehouse take the
  newest published load, so a failed load leaves the last good one readable.

A folder that a crashed job left half written has no ``_SUCCESS`` and is
ignored. The store assumes one writer at a time.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Stands between a batch's name and the stamp of the attempt to write it.
ATTEMPT = "-"
# Names the folders of a write that is split by a value.
PART = "part"

_STAMP_LOCK = threading.Lock()
_LAST_STAMP = [0]


def new_stamp() -> str:
    """A strictly increasing, sortable stamp from the wall clock."""
    with _STAMP_LOCK:
        now = max(time.time_ns(), _LAST_STAMP[0] + 1)
        _LAST_STAMP[0] = now
    return f"{now:020d}"


class Files:
    """Listing and marker files through the Hadoop file system of a path."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(
            s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()
        )

    def list_files(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())

    def committed(self, path: str) -> bool:
        return self.exists(f"{path}/_SUCCESS")

    def delete_own(self, path: str) -> None:
        """Remove a folder this process created in the current run."""
        p, fs = self._path(path)
        if fs.exists(p):
            fs.delete(p, True)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark)

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # Full versions -----------------------------------------------------
    def write_version(
        self, df: DataFrame, table: str, tag: str | None = None, by: Column | None = None
    ) -> tuple[str, int]:
        """Write ``df`` as a new version of ``table``, its files split by ``by`` if given; return its path and row count."""
        name = f"v{new_stamp()}" + (f"_{tag}" if tag else "")
        path = f"{self.table_path(table)}/{name}"
        rows = self._write(df, path, by)
        if by is not None and not rows:
            # Without rows a split table has no files, and so no columns.
            return self.write_version(df, table, tag)
        return path, rows

    @staticmethod
    def _write(df: DataFrame, path: str, by: Column | None = None) -> int:
        """Write ``df`` and return its row count, observed while writing.

        ``by`` splits the files into one folder per value, ``part=<value>``.
        The column it is computed from stays in the files, so a folder can be
        read on its own.
        """
        obs = Observation(f"rows_{path.rsplit('/', 1)[-1]}")
        if by is not None:
            df = df.withColumn(PART, by).hint("rebalance", F.col(PART))
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write
        (writer if by is None else writer.partitionBy(PART)).parquet(path)
        return int(obs.get["rows"])

    def write_parts(self, df: DataFrame, table: str, by: Column) -> dict[str, str]:
        """Write ``df`` as a new version split by ``by``; return the folder of each value."""
        path = f"{self.table_path(table)}/v{new_stamp()}"
        self._write(df, path, by)
        folders = [d for d in self.files.list_dirs(path) if d.startswith(f"{PART}=")]
        return {d.removeprefix(f"{PART}="): f"{path}/{d}" for d in folders}

    def write_if_empty(self, df: DataFrame, table: str) -> tuple[bool, str | None]:
        """Write ``df`` as the first rows of ``table`` only if the table has none.

        Returns (written, path). A table whose newest version already holds a
        row is left as it is; that is not a failure.
        """
        current = self.read_latest(table)
        if current is not None and not current.isEmpty():
            return False, self.latest_version(table)
        path, _ = self.write_version(df, table)
        return True, path

    def versions(self, table: str) -> list[str]:
        base = self.table_path(table)
        return [
            f"{base}/{d}"
            for d in self.files.list_dirs(base)
            if d.startswith("v") and self.files.committed(f"{base}/{d}")
        ]

    def latest_version(self, table: str) -> str | None:
        v = self.versions(table)
        return v[-1] if v else None

    def read(self, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
        """The table version in ``path``; of one whose files are split, only the parts from ``first`` to ``last``."""
        df = self.spark.read.parquet(path)
        if PART not in df.columns:
            return df
        if first is not None:
            df = df.filter(F.col(PART) >= first)
        if last is not None:
            df = df.filter(F.col(PART) <= last)
        return df.drop(PART)

    def read_latest(self, table: str) -> DataFrame | None:
        path = self.latest_version(table)
        return None if path is None else self.read(path)

    @staticmethod
    def version_tag(path: str) -> str | None:
        name = path.rstrip("/").rsplit("/", 1)[-1]
        return name.split("_", 1)[1] if "_" in name else None

    # Append batches ----------------------------------------------------
    def append(
        self, df: DataFrame, table: str, batch: str | None = None, by: Column | None = None
    ) -> tuple[str, int]:
        """Append ``df`` as a new batch of ``table``, its files split by ``by`` if given.

        A named ``batch`` (for example a stream epoch) is written once: if a
        committed batch of that name exists, nothing is written again. Every
        attempt has a folder of its own, so one that was stopped half way
        neither blocks the next nor counts.
        """
        done = None if batch is None else self.find_batch(table, batch)
        if done is not None:
            return done, -1
        path = f"{self.table_path(table)}/batch{batch or ''}{ATTEMPT}{new_stamp()}"
        return path, self._write(df, path, by)

    @staticmethod
    def batch_name(path: str) -> str:
        """The name that the batch in ``path`` was appended under; empty if none."""
        return path.rsplit("/", 1)[-1].removeprefix("batch").split(ATTEMPT)[0]

    def find_batch(self, table: str, batch: str) -> str | None:
        """The committed batch of ``table`` with that name, if there is one."""
        base = self.table_path(table)
        tried = [f"{base}/{d}" for d in self.files.list_dirs(base) if d.startswith(f"batch{batch}{ATTEMPT}")]
        return next(filter(self.files.committed, tried), None)

    def batches(self, table: str) -> list[str]:
        base = self.table_path(table)
        return [
            f"{base}/{d}"
            for d in self.files.list_dirs(base)
            if d.startswith("batch") and self.files.committed(f"{base}/{d}")
        ]

    def read_appended(
        self, table: str, schema=None, after: str = "", until: str | None = None
    ) -> DataFrame | None:
        """The rows of all committed batches of ``table``, or of those behind the path ``after`` up to ``until``.

        Batches whose files are split may hold none at all; they need a ``schema``.
        """
        paths = [p for p in self.batches(table) if p > after and (until is None or p <= until)]
        if not paths:
            return None
        reader = self.spark.read.option("recursiveFileLookup", True)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    # Published loads ---------------------------------------------------
    def publish(self, tables: dict[str, str], load_id: str | None = None) -> str:
        """Record a complete load: which version each table was written to."""
        load_id = load_id or f"load{new_stamp()}"
        path = f"{self.root}/_loads/{load_id}"
        rows = sorted(tables.items())
        self.spark.createDataFrame(rows, "table_name string, path string").coalesce(
            1
        ).write.parquet(path)
        return path

    def published_loads(self) -> list[str]:
        base = f"{self.root}/_loads"
        return [
            f"{base}/{d}"
            for d in self.files.list_dirs(base)
            if self.files.committed(f"{base}/{d}")
        ]

    def published_tables(self) -> dict[str, str]:
        """Table paths of the newest published load (empty if none)."""
        loads = self.published_loads()
        if not loads:
            return {}
        return {r.table_name: r.path for r in self.spark.read.parquet(loads[-1]).collect()}
