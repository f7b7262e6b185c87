"""Versioned Parquet tables with atomic commits and snapshot reads.

Plain Parquet cannot overwrite or append atomically, so every write goes to a new folder, a *load*, and is then
committed by a small JSON manifest under ``_versions`` that lists the table's loads. The manifest also records the
description, layer, schema and last batch committed by each writer. A failed write leaves the table unchanged, and a
DataFrame keeps reading the version it was created from. Only one process may write to a table at a time.

Updates and deletes are merge-on-read: existing files are never rewritten. A load lists its delete keys, and readers
anti-join earlier rows against those keys. :meth:`Table.fold` compacts the result into a single load.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierflow.functions.records import named, quote_identifier
from tierflow.session import run_concurrently
from tierflow.sources.files import (
    add_manifest,
    escape_glob,
    has_glob_match,
    list_names,
    read_manifest,
)
from tierflow.sources.landing import stream_files

# Hex-encoded hashes make up most of a stored row. Zstd halves their size, whereas Snappy does not compress them.
CODEC = "zstd"
FILE_OPTIONS = {
    # A row group is fully buffered by the writing task and cannot be split across reading tasks.
    "parquet.block.size": 16 * 2**20,
    # V2 pages delta-encode IDs and timestamps, and store strings without a per-value length prefix.
    "parquet.writer.version": "v2",
}
IDS_PER_BLOCK = 2**24
# ID blocks are assigned round-robin to this many partitions, which bounds the partition count for sparse IDs.
_BLOCK_FOLDERS = 1024
_LOAD_COLUMN = "_load"

# Held only while reading the current manifest and writing the next one.
_commit_lock = threading.Lock()

# A load's delete keys, one DataFrame per set of key columns, or a function that derives them from the written rows.
DeleteKeys = Sequence[DataFrame] | Callable[[DataFrame], Sequence[DataFrame]]


class Batch(NamedTuple):
    """A batch identifier. A table commits each batch number once per writer, which makes retries idempotent."""

    writer: str
    number: int


class Partition(NamedTuple):
    """A partition column called ``name``, computed by a SQL ``expression`` over one source ``column``."""

    name: str
    column: str
    expression: str


class Changes(NamedTuple):
    """The ``rows`` added to a table and the keys of deleted rows, one DataFrame per set of key columns."""

    rows: DataFrame
    outdated: list[DataFrame]


def partition_by_value(column: str) -> Partition:
    """Partition by the value of a low-cardinality column, such as a date."""
    return Partition(column, column, quote_identifier(column))


def partition_by_id_block(column: str) -> Partition:
    """Partition by blocks of consecutive IDs so that ID lookups can prune partitions."""
    block_expr = f"try_cast({quote_identifier(column)} AS bigint) div {IDS_PER_BLOCK}"
    return Partition("_id_block", column, f"int(pmod({block_expr}, {_BLOCK_FOLDERS}))")


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path``. The manifest holds its metadata and partitions, so readers need only the path."""

    spark: SparkSession
    path: str
    description: str = ""
    layer: str = ""
    partitions: Sequence[Partition] = ()

    @property
    def name(self) -> str:
        """The last component of the path."""
        return self.path.rpartition("/")[2]

    def manifest(self, version: int | None = None) -> dict:
        """Return the manifest for ``version`` (default: latest)."""
        defaults = {"loads": {}, "batches": {}, "partitions": self.partitions}
        return defaults | read_manifest(self.spark, f"{self.path}/_versions", version)

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self.manifest()["version"]

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self.version() > 0

    def last_batch(self, writer: str) -> int | None:
        """Return the last batch number committed by ``writer``, if any."""
        return self.manifest()["batches"].get(writer)

    def has(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        last_committed = self.last_batch(batch.writer) if batch else None
        return last_committed is not None and last_committed >= batch.number

    def read(
        self, where: Column | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table at ``version`` (default: latest). ``where`` may also reference partition columns."""
        manifest = self.manifest(version)
        return self._changes(manifest, manifest["loads"], where).rows

    def changes(self, since: int, until: int | None = None) -> Changes | None:
        """Return the changes between two versions, or None if the table was overwritten in between."""
        base_loads = self.manifest(since)["loads"]
        manifest = self.manifest(until)
        if base_loads.keys() - manifest["loads"].keys():
            return None
        return self._changes(
            manifest,
            {
                name: load
                for name, load in manifest["loads"].items()
                if name not in base_loads
            },
        )

    def stream(self) -> DataFrame:
        """Read the loads committed so far as a stream. Intended for unpartitioned, append-only tables."""
        manifest = self.manifest()
        return stream_files(
            self.spark,
            self._pattern("rows", list(manifest["loads"])),
            self._schema(manifest),
        )

    def as_sql(self) -> str:
        """Return a standalone Spark SQL query that selects the current rows."""
        manifest = self.manifest()
        data_loads = [
            name for name, load in manifest["loads"].items() if load["has_files"]
        ]
        columns = ", ".join(
            f"CAST({quote_identifier(field.name) if data_loads else 'NULL'} AS {field.dataType.simpleString()}) {quote_identifier(field.name)}"
            for field in self._schema(manifest)
        )
        if not data_loads:
            return f"SELECT {columns} WHERE false"
        query = (
            f"SELECT {columns} FROM {self._files_in_sql('rows', data_loads)} AS stored"
        )
        for index, (key, load_names) in enumerate(
            _group_loads_by_key(manifest["loads"]).items()
        ):
            key_conditions = "".join(
                f" AND stored.{quote_identifier(column)} <=> keys{index}.{quote_identifier(column)}"
                for column in key
            )
            keys_relation = f"{self._files_in_sql(_delete_keys_folder(key), load_names)} AS keys{index}"
            query += f" ANTI JOIN {keys_relation} ON stored.{_LOAD_COLUMN} < keys{index}.{_LOAD_COLUMN}{key_conditions}"
        return query

    def unused_folders(self) -> list[str]:
        """List load folders not referenced by the current version, left by earlier versions or failed writes."""
        referenced = {f"{_LOAD_COLUMN}={name}" for name in self.manifest()["loads"]}
        subdirs = (
            f"{self.path}/{name}"
            for name in list_names(self.spark, self.path, "{rows,outdated-*}")
        )
        return [
            f"{subdir}/{name}"
            for subdir in subdirs
            for name in list_names(self.spark, subdir, "*=*")
            if name not in referenced
        ]

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        *,
        outdating: DeleteKeys = (),
        arranged: bool = False,
        audit: Callable[[], None] | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Append ``rows``, adding any new columns to the schema. Multiple threads may append concurrently.

        Stored rows that match a row of any ``outdating`` DataFrame on all its columns (null-safe) are deleted in the
        same commit. ``audit`` runs after the write but before the commit; if it raises, nothing is committed. ``notes``
        are saved in the new manifest. Rows are shuffled by partition unless ``arranged`` indicates that they are
        already clustered, with each task holding rows for only a few partitions.
        """
        self._write(
            rows, batch, outdating, audit, notes, arranged=arranged, replacing=False
        )

    def replace(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        *,
        arranged: bool = False,
        audit: Callable[[], None] | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Overwrite the table with ``rows``. See :meth:`append` for the options."""
        self._write(rows, batch, (), audit, notes, arranged=arranged, replacing=True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read them back."""
        self.replace(rows)
        return self.read()

    def fold(self) -> None:
        """Compact the table into a single load, so that reads need no anti join and scan fewer files."""
        if len((manifest := self.manifest())["loads"]) > 1:
            rows = self.read()
            self.replace(
                rows if manifest["partitions"] else rows.hint("rebalance"),
                notes=manifest["notes"],
            )

    def _schema(self, manifest: dict) -> StructType:
        if not manifest["version"]:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return StructType.fromJson(manifest["schema"])

    def _widened(self, manifest: dict, incoming_schema: StructType) -> StructType:
        """Merge schemas, keeping the stored order and inserting each new column after its incoming predecessor."""
        fields = list(self._schema(manifest)) if manifest["version"] else []
        index = 0
        for field in incoming_schema:
            names = [existing.name.lower() for existing in fields]
            if field.name.lower() not in names:
                fields.insert(index, field)
            else:
                index = names.index(field.name.lower())
                if (
                    fields[index].dataType.simpleString()
                    != field.dataType.simpleString()
                ):
                    raise ValueError(
                        f"{self.path} holds {fields[index].simpleString()}, not {field.simpleString()}"
                    )
            index += 1
        return StructType(fields)

    def _changes(
        self, manifest: dict, loads: dict[str, dict], where: Column | None = None
    ) -> Changes:
        schema = self._schema(manifest)
        read_schema = StructType(list(schema))
        for name, *_ in manifest["partitions"]:
            if name not in schema.names:
                read_schema.add(name, "integer")
        rows = self._scan(
            "rows",
            [name for name, load in loads.items() if load["has_files"]],
            read_schema,
        )
        rows, delete_keys = rows if where is None else rows.filter(where), []
        for key, load_names in _group_loads_by_key(loads).items():
            keys = self._scan(
                _delete_keys_folder(key),
                load_names,
                rows.select(*map(named, key)).schema,
            )
            # The first load has no earlier rows to delete, so its keys need no join.
            if max(load_names) > min(loads):
                key_conditions = [
                    rows[quote_identifier(column)].eqNullSafe(
                        keys[quote_identifier(column)]
                    )
                    for column in key
                ]
                rows = rows.join(
                    keys,
                    [*key_conditions, rows[_LOAD_COLUMN] < keys[_LOAD_COLUMN]],
                    "left_anti",
                )
            delete_keys.append(keys.drop(_LOAD_COLUMN))
        return Changes(rows.select(*map(named, schema.names)), delete_keys)

    def _scan(self, subdir: str, loads: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add(_LOAD_COLUMN, "string")
        )
        if not loads:
            return reader.parquet()
        return reader.option("basePath", f"{self.path}/{subdir}").parquet(
            self._pattern(subdir, loads)
        )

    def _files_in_sql(self, subdir: str, loads: Sequence[str]) -> str:
        options = f"'basePath' = {to_sql_literal(f'{self.path}/{subdir}')}, 'mergeSchema' = '{len(loads) > 1}'"
        return (
            f"parquet.{quote_identifier(self._pattern(subdir, loads))} WITH ({options})"
        )

    def _pattern(self, subdir: str, loads: Sequence[str]) -> str:
        return (
            escape_glob(f"{self.path}/{subdir}/{_LOAD_COLUMN}=")
            + "{"
            + ",".join(loads)
            + "}"
        )

    def _write(
        self,
        rows: DataFrame,
        batch: Batch | None,
        outdating: DeleteKeys,
        audit: Callable[[], None] | None,
        notes: Mapping[str, object] | None,
        *,
        arranged: bool,
        replacing: bool,
    ) -> None:
        if self.has(batch):
            return
        manifest = self.manifest()
        # Load names sort in write order, which ensures that delete keys apply only to earlier rows.
        load_name = f"v{manifest['version'] + 1:012d}-{uuid.uuid4().hex}"
        partitions = manifest["partitions"]
        folder = f"{self.path}/rows/{_LOAD_COLUMN}={load_name}"

        def write_delete_keys(keys: DataFrame) -> None:
            _write_files(
                keys,
                f"{self.path}/{_delete_keys_folder(keys.columns)}/{_LOAD_COLUMN}={load_name}",
            )

        writes = [partial(_write_partitioned, rows, partitions, folder, arranged)]
        writes += (
            []
            if callable(outdating)
            else [partial(write_delete_keys, keys) for keys in outdating]
        )
        run_concurrently(self.spark, writes)
        has_files = not partitions or has_glob_match(self.spark, folder, "*=*")
        if callable(outdating):
            outdating = outdating(
                self._scan("rows", [load_name] if has_files else [], rows.schema)
            )
            run_concurrently(
                self.spark, [partial(write_delete_keys, keys) for keys in outdating]
            )
        load = {
            load_name: {
                "has_files": has_files,
                "outdates": [keys.columns for keys in outdating],
            }
        }
        if audit:
            audit()

        with _commit_lock:
            previous = self.manifest()
            manifest = {
                "version": previous["version"] + 1,
                **{
                    attr: getattr(self, attr) or previous.get(attr, "")
                    for attr in ("description", "layer")
                },
                "loads": load if replacing else previous["loads"] | load,
                "batches": previous["batches"] | dict([batch] if batch else []),
                "notes": notes or {},
                "partitions": partitions,
                "schema": (
                    rows.schema if replacing else self._widened(previous, rows.schema)
                ).jsonValue(),
            }
            add_manifest(self.spark, f"{self.path}/_versions", manifest)


def to_sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _write_partitioned(
    rows: DataFrame, partitions: Sequence[Partition], folder: str, arranged: bool
) -> None:
    if derived := {
        name: F.expr(expression)
        for name, column, expression in partitions
        if name != column
    }:
        rows = rows.withColumns(derived)
    partition_columns = [name for name, *_ in partitions]
    dtypes = dict(rows.dtypes)
    # Without a shuffle, every task writes a file to every partition, which is acceptable only for boolean partitions.
    if not arranged and any(dtypes[name] != "boolean" for name in partition_columns):
        rows = rows.hint("rebalance", *partition_columns)
    _write_files(rows, folder, partition_columns)


def _write_files(
    rows: DataFrame, folder: str, partition_columns: Sequence[str] = ()
) -> None:
    rows.write.options(**FILE_OPTIONS).partitionBy(*partition_columns).parquet(
        folder, compression=CODEC
    )


def _delete_keys_folder(key: Sequence[str]) -> str:
    return "-".join(["outdated", *key])


def _group_loads_by_key(loads: dict[str, dict]) -> dict[tuple[str, ...], list[str]]:
    loads_by_key: dict[tuple[str, ...], list[str]] = {}
    for name, load in loads.items():
        for key in load["outdates"]:
            loads_by_key.setdefault(tuple(key), []).append(name)
    return loads_by_key
