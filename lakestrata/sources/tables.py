"""Stored tables: environment namespaces over plain Parquet.

A ``TableStore`` keeps the tables of one environment (``dev``, ``prod``...)
under a root folder and registers each as ``{env}_{layer}.{name}`` in the
session catalog, so jobs and SQL users address them by name.

Whole-table writes are *versioned*: the new content goes to a fresh folder and
the catalog entry is switched to it only after the write job has committed.
A failed write leaves the previous content untouched, and a reader sees either
the old rows or the new ones, never a mix. Old versions are kept; expiring
them is left to the storage's lifecycle rules. Partitioned tables are switched
partition by partition in the same way, so an upsert writes only the days it
touches, and a run that stops halfway leaves every day either old or new.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


# Spark's name for the partition of NULL values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Size of the files that compaction writes.
COMPACT_BYTES = 32 << 20


def _partition_text(value) -> str:
    """A date or integer partition value as it stands in folder names and partition specs."""
    return NULL_PARTITION if value is None else str(value)


class TableStore:
    """Tables of one environment, stored as Parquet under ``root``."""

    def __init__(self, spark: SparkSession, root: str, env: str = "dev"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.env = env

    # -- names ---------------------------------------------------------------
    def namespace(self, layer: str) -> str:
        """Create the environment's namespace for a layer if needed and return its name."""
        ns = f"{self.env}_{layer}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION '{self.root}/{ns}'")
        return ns

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.env}_{layer}`.`{name}`"

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.env}_{layer}.{name}")

    def location(self, layer: str, name: str) -> str:
        """Folder holding the table's current content."""
        rows = (
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}")
            .filter("col_name = 'Location'")
            .select("data_type")
            .collect()
        )
        return rows[0][0]

    def partition_columns(self, layer: str, name: str) -> list[str]:
        cols = self.spark.catalog.listColumns(f"{self.env}_{layer}.{name}")
        return [c.name for c in cols if c.isPartition]

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.table(self.qualified(layer, name))

    # -- writes --------------------------------------------------------------
    def _new_version(self, layer: str, name: str) -> str:
        ns = self.namespace(layer)
        return f"{self.root}/{ns}/{name}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def _register(self, layer: str, name: str, path: str, schema: T.StructType, partition_by: Iterable[str]) -> None:
        q = self.qualified(layer, name)
        parts = list(partition_by)
        same_shape = (
            self.exists(layer, name)
            and self.partition_columns(layer, name) == parts
            and {f.name: f.dataType for f in self.spark.table(q).schema.fields} == {f.name: f.dataType for f in schema.fields}
        )
        if same_shape and parts:
            self._switch_partitions(layer, name, path, schema, self._partition_texts(layer, name))
        elif same_shape:
            # Only the location changes: one catalog update switches readers to the new version.
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
        else:
            if self.exists(layer, name):
                self.spark.sql(f"DROP TABLE {q}")
            clause = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
            self.spark.sql(f"CREATE TABLE {q} ({_ddl(schema)}) USING parquet{clause} LOCATION '{path}'")
            if parts:
                self.spark.sql(f"ALTER TABLE {q} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(q)

    def _partition_texts(self, layer: str, name: str) -> set[str]:
        return {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(layer, name)}").collect()}

    def _switch_partitions(self, layer: str, name: str, path: str, schema: T.StructType, touched: set[str]) -> None:
        """Point the partitions written under ``path`` to their new folders, and ``touched`` ones without rows to empty folders."""
        q = self.qualified(layer, name)
        [part] = self.partition_columns(layer, name)
        # The declared schema keeps the partition's type even when only the NULL partition was written.
        values = self.spark.read.schema(schema).parquet(path).select(part).distinct().collect()
        written = {_partition_text(r[0]) for r in values}
        known = self._partition_texts(layer, name)
        emptied = (touched & known) - written
        no_rows = self.spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != part]))
        for value in emptied:
            no_rows.write.parquet(f"{path}/{part}={value}")
        for value in sorted(written | emptied):
            spec, folder = f"PARTITION (`{part}` = '{value}')", f"'{path}/{part}={value}'"
            if value in known:
                self.spark.sql(f"ALTER TABLE {q} {spec} SET LOCATION {folder}")
            else:
                self.spark.sql(f"ALTER TABLE {q} ADD IF NOT EXISTS {spec} LOCATION {folder}")
        self.spark.catalog.refreshTable(q)

    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by: Iterable[str] = ()) -> str:
        """Replace the table's content with ``df``; the switch happens only after a complete write.

        ``df`` may read the table itself: the new version is written to a new
        folder while the old one stays readable.
        """
        parts = list(partition_by)
        path = self._new_version(layer, name)
        if parts:
            # Rows of one partition value are gathered into few tasks (split when large),
            # so each partition gets a few files rather than one per task.
            df = df.hint("rebalance", *parts)
        writer = df.write.mode("errorifexists").format("parquet")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.save(path)
        self._register(layer, name, path, df.schema, parts)
        return path

    def create_if_absent(self, df: DataFrame, layer: str, name: str, partition_by: Iterable[str] = ()) -> bool:
        """Create the table from ``df`` when it does not exist yet; return whether it was created."""
        if self.exists(layer, name):
            return False
        self.overwrite(df, layer, name, partition_by)
        return True

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Add ``df``'s rows to the table, creating it on first use."""
        if self.create_if_absent(df, layer, name):
            return
        q = self.qualified(layer, name)
        if self.partition_columns(layer, name):
            # Through the catalog, which knows the current folder of each partition.
            df.select(*self.read(layer, name).columns).write.insertInto(q)
        else:
            df.write.mode("append").parquet(self.location(layer, name))
        self.spark.catalog.refreshTable(q)

    def rewrite(self, layer: str, name: str, change: Callable[[DataFrame], DataFrame]) -> str:
        """Rewrite the table as ``change(current)`` into a new version, then switch to it."""
        current = self.read(layer, name)
        return self.overwrite(change(current), layer, name, self.partition_columns(layer, name))

    def replace_partitions(self, df: DataFrame, layer: str, name: str, touched: Iterable) -> None:
        """Make the partitions in ``touched`` hold exactly ``df``'s rows, leaving all others untouched.

        ``df`` may read the table itself: its rows are written once, to new
        folders, and the catalog is pointed to them after the write has
        committed. A run that fails before that changes nothing, and one that
        fails between two partitions is completed by running it again. The
        table must be partitioned by one column of dates or integers.
        """
        parts = self.partition_columns(layer, name)
        if len(parts) != 1:
            raise ValueError("replace_partitions needs a table partitioned by exactly one column")
        path = self._new_version(layer, name)
        df.hint("rebalance", *parts).write.partitionBy(*parts).parquet(path)
        self._switch_partitions(layer, name, path, df.schema, {_partition_text(v) for v in touched})

    def stage(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write ``df`` once to a staging folder of its own and return it read back.

        Later steps read the staged rows instead of recomputing ``df``'s plan,
        and an executor lost afterwards costs a re-read, not a recomputation.
        """
        path = f"{self.root}/_staging/{self.env}_{layer}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def compact(self, layer: str, name: str) -> str:
        """Rewrite the table into few files of about ``COMPACT_BYTES`` each, rows unchanged.

        Each task reads a run of small files and writes one large file, so no row
        is shuffled and rows keep the order that they compress well in. The old files
        stay in place until the new version is complete, so readers never see
        lost or doubled rows.
        """
        if self.partition_columns(layer, name):
            return self.rewrite(layer, name, lambda current: current)
        # Only the files' lengths are read, not their content.
        files = self.spark.read.format("binaryFile").load(self.location(layer, name))
        size = files.agg(F.sum("length")).first()[0] or 0
        return self.rewrite(layer, name, lambda current: current.coalesce(max(1, -(-size // COMPACT_BYTES))))

    def append_checked(self, df: DataFrame, layer: str, name: str, allow_new_columns: bool = False) -> None:
        """Append only when ``df``'s schema matches the table; optionally widen the table with new columns.

        A batch missing a column, carrying a column of another type, or
        carrying new columns without ``allow_new_columns`` is rejected with a
        ``ValueError`` and nothing is written. Widening rewrites the table as a
        new version with NULLs in the new columns for old rows.
        """
        if not self.exists(layer, name):
            self.overwrite(df, layer, name)
            return
        current = self.read(layer, name)
        old = {f.name: f.dataType for f in current.schema.fields}
        new = {f.name: f.dataType for f in df.schema.fields}
        missing = [c for c in old if c not in new]
        retyped = [c for c in old if c in new and new[c] != old[c]]
        added = [c for c in new if c not in old]
        if missing or retyped:
            raise ValueError(f"schema mismatch: missing {missing}, changed type {retyped}")
        if added and not allow_new_columns:
            raise ValueError(f"schema mismatch: new columns {added} (allow_new_columns=False)")
        if not added:
            self.append(df.select(*current.columns), layer, name)
            return
        self.overwrite(current.unionByName(df, allowMissingColumns=True), layer, name, self.partition_columns(layer, name))
