"""A versioned store of Parquet tables with atomic multi-table commits.

Data is only ever written to new folders. A versioned JSON manifest, written last, lists the folders
of each table, so a failed job leaves the previous version readable and its uncommitted files
invisible. An upsert writes only the changed rows, which are merged with the base on read. Small
folders are merged as they accumulate, and changes are compacted into the base once comparable in
size, so a row is rewritten only a logarithmic number of times. Concurrent writers are unsupported.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alsoliked.joins import with_join_hint
from alsoliked.sources import files
from alsoliked.sources.scratch import materialize, write_table

# Fan-in for tiered compaction: this many folders of one tier are merged into one of the next.
FOLDERS_PER_MERGE = 8

# Up to this many lookup keys are pushed down as a filter, so Parquet skips most of a sorted base.
MAX_PUSHED_KEYS = 200

_DELETED = "_deleted"


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the store."""


class Snapshot:
    """A view of a store's tables and properties at one version."""

    def __init__(self, spark: SparkSession, path: str, manifest: dict):
        self.spark = spark
        self.path = path
        self.properties: dict = manifest["properties"]
        self._tables: dict = manifest["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._tables))

    def read(self, name: str) -> DataFrame:
        """Read a table with its change log applied."""
        table = self._table(name)
        return self._overlaid(table, lambda rows: rows, table.get("n_changed", 0))

    def pick(self, name: str, lookup_df: DataFrame) -> DataFrame:
        """Return the rows matching ``lookup_df``, which holds some or all of the key columns.

        The base and change log are filtered before merging, so a small batch never shuffles them.
        """
        table = self._table(name)
        join_keys = lookup_df.columns
        keys_df = materialize(lookup_df.distinct())
        n_keys = keys_df.count()
        pushdown_filter = F.lit(True)
        if n_keys <= MAX_PUSHED_KEYS:
            pushdown_filter = F.col(join_keys[0]).isin(
                [row[0] for row in keys_df.collect()]
            )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            matched_df = rows.where(pushdown_filter).join(
                with_join_hint(keys_df, n_keys), join_keys, "left_semi"
            )
            return matched_df.select(*rows.columns)

        n_changed = n_keys
        if table["changes"] and set(join_keys) != set(table["key"]):
            n_changed = filter_by_keys(
                self._change_log(table, table["changes"])
            ).count()
        return self._overlaid(table, filter_by_keys, n_changed)

    def folders(self, name: str) -> list[str]:
        """Return the names of a table's base and change folders."""
        return self._tables[name]["base"] + self._tables[name]["changes"]

    def _scan(self, schema: StructType, *folders: str) -> DataFrame:
        paths = (f"{self.path}/data/{folder}" for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths)

    def _table(self, name: str) -> dict:
        if name not in self:
            raise MissingTableError(f"no table {name!r} in {self.path}")
        return self._tables[name]

    def _overlaid(
        self, table: dict, filter_fn: Callable[[DataFrame], DataFrame], n_changed: int
    ) -> DataFrame:
        base_df = filter_fn(
            self._scan(StructType.fromJson(table["schema"]), *table["base"])
        )
        if not table["changes"]:
            return base_df
        changes_df = filter_fn(self._change_log(table, table["changes"]))
        changed_keys_df = with_join_hint(
            changes_df.select(*table["key"]).distinct(), n_changed
        )
        unchanged_df = base_df.join(changed_keys_df, table["key"], "left_anti").select(
            *base_df.columns
        )
        latest_df = (
            _get_latest_records(changes_df, table["key"])
            if len(table["changes"]) > 1
            else changes_df
        )
        return unchanged_df.unionByName(
            latest_df.where(~F.col(_DELETED)).select(*base_df.columns)
        )

    def _change_log(self, table: dict, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(table["schema"]).add(_DELETED, "boolean")
        change_sets = (
            self._scan(schema, folder).withColumn("_sequence", F.lit(sequence))
            for sequence, folder in enumerate(folders)
        )
        return reduce(DataFrame.unionByName, change_sets)


def _get_latest_records(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    max_sequence = F.max("_sequence").over(Window.partitionBy(*key))
    is_latest = F.col("_sequence") == F.col("_newest")
    return (
        changes_df.withColumn("_newest", max_sequence)
        .where(is_latest)
        .drop("_sequence", "_newest")
    )


class Transaction(Snapshot):
    """The uncommitted next version of a store, with read-your-writes semantics."""

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        base_folders = [self._write(name, rows)]
        self._tables[name] = {
            "schema": rows.schema.jsonValue(),
            "base": base_folders,
            "changes": [],
        }
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table. Use only on tables that are never upserted."""
        if name not in self:
            self.replace(name, rows)
            return
        table = self._table_for(name, rows)
        self._add_folder(
            name, table["base"], rows, lambda folders: self._scan(rows.schema, *folders)
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        delete_where: Column | None = None,
    ) -> None:
        """Upsert ``rows`` (one per non-null key), deleting keys where ``delete_where`` is true."""
        is_deleted = (
            F.lit(False)
            if delete_where is None
            else F.coalesce(delete_where, F.lit(False))
        )
        if name not in self:
            self.replace(name, rows.where(~is_deleted))
            return
        table = self._table_for(name, rows)
        table["key"] = list(key)
        merged_any = self._add_folder(
            name,
            table["changes"],
            rows.withColumn(_DELETED, is_deleted),
            lambda folders: _get_latest_records(self._change_log(table, folders), key),
        )
        table["n_changed"] = self._scan(rows.schema, *table["changes"]).count()
        if (
            merged_any
            and 2 * table["n_changed"]
            >= self._scan(rows.schema, *table["base"]).count()
        ):
            self.compact(name)

    def compact(self, name: str) -> None:
        """Compact a table into one folder, sorted by its key if it has one."""
        rows = self.read(name)
        key = self._tables[name].get("key")
        self.replace(name, rows.orderBy(*key) if key else rows)

    def _add_folder(
        self,
        name: str,
        folders: list[str],
        rows: DataFrame,
        merge_fn: Callable[[list[str]], DataFrame],
    ) -> bool:
        """Add a new folder to ``folders``, run tiered compaction and return whether any merged."""
        table = self._tables[name]
        folders.append(self._write(name, rows))
        table["n_added"] = carry = table.get("n_added", 0) + 1
        while carry % FOLDERS_PER_MERGE == 0:
            folders[-FOLDERS_PER_MERGE:] = [
                self._write(name, merge_fn(folders[-FOLDERS_PER_MERGE:]))
            ]
            carry //= FOLDERS_PER_MERGE
        return carry != table["n_added"]

    def _table_for(self, name: str, rows: DataFrame) -> dict:
        table = self._tables[name]
        stored_fields, incoming_fields = (
            sorted(field.simpleString() for field in schema)
            for schema in (StructType.fromJson(table["schema"]), rows.schema)
        )
        if incoming_fields != stored_fields:
            raise ValueError(
                f"table {name!r} has the columns {stored_fields}, not {incoming_fields}"
            )
        return table

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = f"{name}-{uuid.uuid4().hex}"
        write_table(rows, f"{self.path}/data/{folder}")
        return folder


class TableStore:
    """A versioned collection of named tables and JSON properties under one root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version, which stays readable during later writes."""
        return Snapshot(self.spark, self.path, self._manifest(self.version()))

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and return the stored result."""
        with self.transaction() as tables:
            return tables.replace(name, rows)

    def compact(self) -> None:
        """Compact each table that spans multiple folders into one plain Parquet folder."""
        with self.transaction() as tables:
            for name in tables:
                if len(tables.folders(name)) > 1:
                    tables.compact(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block as one new version, unless the block raises."""
        version = self.version()
        manifest = self._manifest(version)
        yield Transaction(self.spark, self.path, manifest)
        files.write_text(
            self.spark, self._manifest_path(version + 1), json.dumps(manifest)
        )

    def version(self) -> int:
        """Return the latest version number, or 0 for a new store."""
        # Versions are contiguous, so exponential search avoids listing a long history.
        latest_version, step = 0, 1
        while step:
            if files.exists(self.spark, self._manifest_path(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return latest_version

    def unused_folders(self) -> list[str]:
        """List data folders unreferenced by the latest version, for a retention job to delete."""
        fs, pattern = files.resolve_hadoop_path(self.spark, f"{self.path}/data/*")
        existing = {
            status.getPath().getName() for status in fs.globStatus(pattern) or ()
        }
        snapshot = self.snapshot()
        referenced = {folder for name in snapshot for folder in snapshot.folders(name)}
        return sorted(f"{self.path}/data/{folder}" for folder in existing - referenced)

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"properties": {}, "tables": {}}
        return json.loads(files.read_text(self.spark, self._manifest_path(version)))
