"""Append-only Parquet tables with an explicit commit log.

Each append writes a new batch folder ``<root>/<table>/<batch>/`` and, only
after that Spark job has committed, records the batch in ``<root>/_commits``.
Readers see exactly the recorded batches, so a write that dies half way is
invisible and a restarted load simply writes the batch again: every table
write is atomic from the reader's point of view, without a table-format
library. Batches are never rewritten, so stored ids and rows stay stable.

The same log records which input files a load has consumed, which lets
incremental loads skip files that are already in the warehouse.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tallyhouse.schemas import SIDE_TABLES, TABLES

PARTS_PER_MERGE = 20
#: Tag of a batch that takes the place of all batches before it.
WHOLE = "whole"

_COMMIT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("batch", StringType()),
        StructField("path", StringType()),
        StructField("committed_at", TimestampType()),
    ]
)
_FILES_SCHEMA = StructType(
    [
        StructField("feed", StringType()),
        StructField("file_name", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty frame that Spark knows to be empty, so that a join with it moves no rows."""
    nothing = spark.range(0).filter(F.lit(False))
    return nothing.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


class Warehouse:
    """A folder of committed, append-only tables."""

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas or {**TABLES, **SIDE_TABLES})
        self._commits: list[tuple[str, str]] | None = None
        self._pending: list[tuple[str, str, str]] | None = None
        self._committing = threading.Lock()

    # ------------------------------------------------------------ commit log
    def _log(self) -> list[tuple[str, str]]:
        """Committed batches, read once per handle and extended by our own appends."""
        if self._commits is None:
            try:
                rows = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/_commits").collect()
            except Exception as exc:  # no commit yet
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            self._commits = sorted((r.table_name, r.path) for r in rows)
        return self._commits

    def refresh(self) -> None:
        """Forget the cached log (to see commits made by another writer)."""
        self._commits = None

    @contextmanager
    def transaction(self):
        """Group several table writes into one commit.

        Inside the block every write lands in its own batch folder and is
        visible to this handle's reads; the commit records of all of them are
        written in one step at the end. If the block fails, nothing was
        committed and the written folders stay invisible to every reader.
        """
        if self._pending is not None:
            yield self
            return
        self._pending = []
        try:
            yield self
            pending, self._pending = self._pending, None
            if pending:
                now = dt.datetime.now()
                records = self.spark.createDataFrame(
                    [(n, b, p, now) for n, b, p in pending], _COMMIT_SCHEMA
                )
                records.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
                self._log().extend((n, p) for n, _, p in pending)
                self._show([(n, p) for n, _, p in pending])
        except BaseException:
            self._pending = None
            raise

    def _commit(self, name: str, batch: str, path: str) -> None:
        if self._pending is not None:
            self._pending.append((name, batch, path))
            return
        record = self.spark.createDataFrame([(name, batch, path, dt.datetime.now())], _COMMIT_SCHEMA)
        # Tables may be written side by side, but Spark allows one writer at a time per folder.
        with self._committing:
            record.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
            self._log().append((name, path))
        self._show([(name, path)])

    # --------------------------------------------------------- catalog tables
    def publish_in(self, database: str) -> None:
        """Keep the star-schema tables of ``database`` up to date from now on, also in later applications."""
        self.append_rows("published_in", self.spark.createDataFrame([(database,)], "database string"))
        self._show([(name, path) for name in TABLES for path in self.committed_paths(name)])

    def _show(self, commits: list[tuple[str, str]]) -> None:
        """Add committed batches to the catalog tables that this session knows."""
        commits = [(name, path) for name, path in commits if name in TABLES]
        if not commits or not self.committed_paths("published_in"):
            return
        databases = self.rows("published_in", StructType([StructField("database", StringType())])).distinct().collect()
        for (database,) in databases:
            for name in {n for n, _ in commits if self.spark.catalog.tableExists(f"`{database}`.`{n}`")}:
                parts = " ".join(
                    f"PARTITION (load_batch = '{path.rstrip('/').rsplit('/', 1)[-1]}') LOCATION '{path}'"
                    for n, path in commits if n == name
                )
                table = f"`{database}`.`{name}`"
                self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")
                if any(n == name and self.tag_of(path) == WHOLE for n, path in commits):
                    self._hide_replaced(table, name)

    def _hide_replaced(self, table: str, name: str) -> None:
        """Take batches that a rewrite replaced out of a catalog table. It is external, so their files stay."""
        valid = {path.rstrip("/").rsplit("/", 1)[-1] for path in self.committed_paths(name)}
        for (partition,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect():
            batch = partition.split("=", 1)[1]
            if batch not in valid:
                self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (load_batch = '{batch}')")

    def committed_paths(self, table: str) -> list[str]:
        """Committed batches that make up a table, plus this handle's own uncommitted ones."""
        paths = [p for t, p in self._log() if t == table]
        if self._pending:
            paths += [p for t, _, p in self._pending if t == table]
        whole = [self._stamp(p) for p in paths if self.tag_of(p) == WHOLE]
        return [p for p in paths if self._stamp(p) >= max(whole)] if whole else paths

    # ----------------------------------------------------------------- reads
    def table(self, name: str) -> DataFrame:
        """All committed rows of a table (an empty frame before the first append)."""
        schema = self.schemas[name]
        paths = self.committed_paths(name)
        if not paths:
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def tables(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in (names or TABLES)}

    # ---------------------------------------------------------------- writes
    @staticmethod
    def _batch_name(tag: str | None) -> str:
        stamp = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        return f"{tag}--{stamp}" if tag else stamp

    @staticmethod
    def tag_of(path: str) -> str | None:
        batch = path.rstrip("/").rsplit("/", 1)[-1]
        return batch.split("--", 1)[0] if "--" in batch else None

    @staticmethod
    def _stamp(path: str) -> str:
        return path.rstrip("/").rsplit("/", 1)[-1].rsplit("--", 1)[-1]

    def append(self, name: str, rows: DataFrame, tag: str | None = None) -> str:
        """Write ``rows`` as a new batch and commit it; returns the batch path.

        ``tag`` (for example a micro-batch epoch) is kept in the batch name so
        readers can select batches written before or by a given step.
        """
        schema = self.schemas[name]
        batch = self._batch_name(tag)
        path = f"{self.root}/{name}/{batch}"
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode(
            "errorifexists"
        ).parquet(path)
        self._commit(name, batch, path)
        return path

    def rewrite(self, name: str, rows: DataFrame) -> str:
        """Commit ``rows`` as the whole table in place of all its batches, whose files stay."""
        self.schemas.setdefault(name, rows.schema)
        return self.append(name, rows, WHOLE)

    def branch(self, root: str) -> Warehouse:
        """A warehouse at ``root`` that starts with the same tables, without copying them.

        Neither sees what is written to the other later on.
        """
        log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        log.filter("table_name != 'published_in'").coalesce(1).write.parquet(f"{root.rstrip('/')}/_commits")
        return Warehouse(self.spark, root, self.schemas)

    # ------------------------------------------------ state (current version)
    def replace(self, name: str, rows: DataFrame, tag: str | None = None) -> str:
        """Commit a new full version of a state table (readers see the latest)."""
        batch = self._batch_name(tag)
        path = f"{self.root}/{name}/{batch}"
        rows.write.mode("errorifexists").parquet(path)
        self._commit(name, batch, path)
        return path

    def _paths(self, name: str, before_tag: str | None, only_tag: str | None = None) -> list[str]:
        paths = self.committed_paths(name)
        if before_tag is not None:
            paths = [p for p in paths if (self.tag_of(p) or "") < before_tag]
        if only_tag is not None:
            paths = [p for p in paths if self.tag_of(p) == only_tag]
        return paths

    def latest_tag(self, name: str) -> str | None:
        tags = [self.tag_of(p) for p in self.committed_paths(name)]
        tags = [t for t in tags if t]
        return max(tags) if tags else None

    def current(self, name: str, schema: StructType, before_tag: str | None = None) -> DataFrame:
        """Latest committed version of a state table (optionally the latest before a tag)."""
        paths = self._paths(name, before_tag)
        if not paths:
            return no_rows(self.spark, schema)
        latest = max(paths, key=lambda p: p.rstrip("/").rsplit("/", 1)[-1])
        return self.spark.read.schema(schema).parquet(latest)

    def rows(
        self, name: str, schema: StructType, before_tag: str | None = None, only_tag: str | None = None
    ) -> DataFrame:
        """Committed batches of an append-only side table (optionally before / with a tag)."""
        paths = self._paths(name, before_tag, only_tag)
        if not paths:
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def append_rows(self, name: str, rows: DataFrame, tag: str | None = None) -> str:
        """Append to a side table that is not part of the star schema."""
        self.schemas.setdefault(name, rows.schema)
        return self.append(name, rows, tag)

    # ------------------------------------------------- state kept as parts
    def _parts(self, name: str, schema: StructType) -> tuple[DataFrame, int]:
        """The last merged version of a state table with all parts added since, and the number of parts."""
        merged_at = self.latest_tag(name) or ""
        paths = [p for p in self.committed_paths(f"{name}_parts") if (self.tag_of(p) or "") > merged_at]
        whole = self.current(name, schema)
        return (whole.unionByName(self.spark.read.schema(schema).parquet(*paths)) if paths else whole), len(paths)

    def add_part(
        self, name: str, part: DataFrame, merge: Callable[[DataFrame], DataFrame], tag: str
    ) -> None:
        """Add one step's share to a state table.

        Only the share is written. Every ``PARTS_PER_MERGE`` steps the parts are
        merged into a new version, so readers never have more than that to merge.
        """
        self.append_rows(f"{name}_parts", part, tag)
        rows, n = self._parts(name, part.schema)
        if n >= PARTS_PER_MERGE:
            self.replace(name, merge(rows), tag)

    def merged(self, name: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The state table that all parts add up to."""
        return merge(self._parts(name, schema)[0])

    # ------------------------------------------------------ consumed files
    def loaded_files(self) -> DataFrame:
        return self.rows("loaded_files", _FILES_SCHEMA)

    def record_loaded_files(self, files: DataFrame) -> None:
        """Record (feed, file_name) pairs as consumed; part of the load's commit inside ``transaction``."""
        self.append_rows("loaded_files", files.select("feed", "file_name", F.current_timestamp().alias("loaded_at")))

    def unread(self, raw: DataFrame, feed: str) -> DataFrame:
        """Rows of ``raw`` whose file is not recorded for ``feed`` yet."""
        known = self.loaded_files().filter(F.col("feed") == feed).select(F.col("file_name").alias("known_file"))
        # One row per file, however many rows the files have.
        return raw.join(F.broadcast(known), F.col("file_name").eqNullSafe(F.col("known_file")), "left_anti")
