"""Versioned Parquet tables whose data and load state are committed atomically.

Data files are immutable. A load writes new parts and then publishes one small JSON manifest,
which lists the parts of the new version and holds the cursors to resume from. Readers only
follow manifests, so a partial load is never visible, and earlier versions stay readable until
they are expired. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tiffin.operators.keys import assign_surrogate_keys, get_max_surrogate_key
from tiffin.operators.merge import compute_upserts
from tiffin.session import materialize, create_scratch_folder
from tiffin.storage.files import Folder
from tiffin.storage.table import (
    DELETED,
    SEQUENCE,
    Table,
    get_last_sequence,
    generate_part_name,
    read_changes,
    read_parts,
    scan_parts,
    split_parts,
    write_part,
)

logger = logging.getLogger(__name__)

# Compact the most recent parts when a table has more base parts or change parts than this.
MAX_PARTS = 16

# Merge change parts into the base once they exceed both this fraction of it and this minimum size.
COMPACTION_THRESHOLD = 0.2
FEW_CHANGES_BYTES = 1024**2

# File suffixes for a version's manifest, compacted manifest and expiry marker.
_PUBLISHED = "json"
_COMPACTED = "compacted.json"
_EXPIRED = "expired"


class ExpiredVersionError(LookupError):
    """The requested table version has expired."""


@dataclass(frozen=True)
class Snapshot:
    """A published table version. Version 0 is the table before its first load."""

    version: int = 0
    # Parts of the table and its owned tables, keyed by table name, oldest first.
    files: Mapping[str, Sequence[str]] = field(default_factory=dict)
    state: Mapping[str, Any] = field(default_factory=dict)
    # Surrogate key high-water mark from before the last load that assigned keys.
    id_floor: int = 0


class Warehouse:
    """A collection of versioned tables stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self._own_parts: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared cluster storage for the application's lifetime."""
        return cls(spark, create_scratch_folder(spark))

    def snapshot(self, table: Table, version: int | None = None) -> Snapshot:
        """Return a version (default: latest), or raise ``ExpiredVersionError`` if it expired."""
        if version is None:
            version = self._last_version(table)
        elif self.is_expired(table, version):
            raise ExpiredVersionError(f"version {version} of {table.name} has expired")
        if version == 0:
            return Snapshot()
        suffix = _COMPACTED if self._has(table, version, _COMPACTED) else _PUBLISHED
        manifest = self.folder.read_text(_version_file_path(table, version, suffix))
        return Snapshot(version, **json.loads(manifest))

    def is_expired(self, table: Table, version: int) -> bool:
        return self._has(table, version, _EXPIRED)

    def read(
        self,
        table: Table,
        version: int | None = None,
        among: DataFrame | None = None,
        exact: bool = True,
    ) -> DataFrame:
        """Read a published snapshot. Later loads do not affect the returned DataFrame.

        If given, ``among`` acts as a semi-join filter on all its columns and is evaluated twice.
        Unmatched rows are not shuffled as long as it is small enough to broadcast. Callers that
        join on those columns anyway can pass ``exact=False`` to avoid a shuffle.
        """
        parts = self.snapshot(table, version).files.get(table.name, ())
        return self.read_parts(table, parts, among, exact)

    def read_parts(
        self,
        table: Table,
        parts: Sequence[str],
        among: DataFrame | None = None,
        exact: bool = True,
    ) -> DataFrame:
        return read_parts(
            self.spark, table, self.folder.path(table.folder), parts, among, exact
        )

    def written_since(self, table: Table, version: int) -> DataFrame:
        """Return the rows appended or upserted after ``version``, without scanning older parts.

        Raises ``LookupError`` if that version's parts have since been compacted or rewritten.
        """
        previous_parts = self.snapshot(table, version).files.get(table.name, [])
        parts = self.snapshot(table).files.get(table.name, [])
        if parts[: len(previous_parts)] != previous_parts:
            raise LookupError(
                f"{table.name} has been rewritten since version {version}"
            )
        return self.read_parts(table, parts[len(previous_parts) :])

    def last_id(self, table: Table, snapshot: Snapshot) -> int:
        """Return the maximum surrogate key in a snapshot, or 0 if there is none.

        Superseded rows are included to avoid a join. Only row groups with the most recently
        assigned keys are scanned.
        """
        parts = snapshot.files.get(table.name)
        folder = self.folder.path(table.folder)
        if not parts:
            return snapshot.id_floor
        return get_max_surrogate_key(
            scan_parts(self.spark, table.columns, folder, parts), snapshot.id_floor
        )

    def write_part(self, table: Table, df: DataFrame, part: str) -> None:
        self._own_parts.add(f"{table.folder}/{part}")
        write_part(table, df, self.folder.path(f"{table.folder}/{part}"))

    def create_views(self, tables: Iterable[Table]) -> None:
        """Register published tables as temp views, e.g. ``dds.dm_users`` as ``dds_dm_users``."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name.replace(".", "_"))

    def begin(self, table: Table) -> Load:
        """Start a load from the latest published version."""
        return Load(self, table)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Replace the whole table in one load."""
        load = self.begin(table)
        load.replace(df)
        load.publish()

    def roll_back(self, table: Table, version: int) -> None:
        """Republish the parts and load state of an earlier version without reading any data."""
        latest_version = self._last_version(table)
        if not 0 <= version <= latest_version:
            raise ValueError(
                f"{table.name} has no version {version}; its last is {latest_version}"
            )
        self.commit(
            table, replace(self.snapshot(table, version), version=latest_version + 1)
        )

    def compact(self, table: Table, *owned_tables: Table) -> None:
        """Compact the latest version of ``table`` and ``owned_tables`` into one part each.

        Rows, load state and version number are unchanged. An already compacted version is
        skipped. Files are range-partitioned by key so that key filters can skip most of them.
        """
        load = self.begin(table)
        if load.is_first or self._has(table, load.version, _COMPACTED):
            return
        for target_table in (table, *owned_tables):
            load.rewrite(target_table)
        self._create(table, load.as_snapshot(load.version), _COMPACTED)

    def expire(self, table: Table, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` versions. Must not run during a load of the table.

        Parts used only by expired versions or abandoned loads are deleted if this instance wrote
        them. Returns the paths of the other unreferenced parts for the storage owner to remove.
        """
        if keep < 1:
            raise ValueError("the last version must be kept")
        latest_version = self._last_version(table)
        oldest_retained = first_unexpired = max(latest_version - keep, 0) + 1
        while first_unexpired > 1 and not self.is_expired(table, first_unexpired - 1):
            first_unexpired -= 1
        for version in range(first_unexpired, oldest_retained):
            self.folder.create(_version_file_path(table, version, _EXPIRED), b"")

        retained_versions = [
            n
            for n in range(oldest_retained, latest_version + 1)
            if not self.is_expired(table, n)
        ]
        unused_parts = self._unused_parts(
            table, [self.snapshot(table, version) for version in retained_versions]
        )
        for part in unused_parts & self._own_parts:
            self.folder.remove(part)
        return sorted(map(self.folder.path, unused_parts - self._own_parts))

    def commit(self, table: Table, snapshot: Snapshot) -> None:
        """Publish a version; raise ``FileExistsError`` if another load published it first."""
        self._create(table, snapshot, _PUBLISHED)
        logger.info(
            "published %s version %d: %s", table.name, snapshot.version, snapshot.state
        )

    def _create(self, table: Table, snapshot: Snapshot, suffix: str) -> None:
        manifest = asdict(snapshot)
        path = _version_file_path(table, manifest.pop("version"), suffix)
        self.folder.create(path, json.dumps(manifest, sort_keys=True).encode())

    def _has(self, table: Table, version: int, suffix: str) -> bool:
        return self.folder.exists(_version_file_path(table, version, suffix))

    def _last_version(self, table: Table) -> int:
        """Find the latest version. Versions have no gaps, so exponential search avoids listing."""

        def is_missing(version: int) -> bool:
            return not self._has(table, version, _PUBLISHED)

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _unused_parts(
        self, table: Table, retained_snapshots: Sequence[Snapshot]
    ) -> set[str]:
        folders, referenced_parts = {table.folder}, set()
        for snapshot in retained_snapshots:
            for name, parts in snapshot.files.items():
                folders.add(folder := Table(name, "").folder)
                referenced_parts |= {
                    f"{folder}/{part.partition('/')[0]}" for part in parts
                }
        stored_parts = {
            f"{folder}/{name}"
            for folder in folders
            for name in self.folder.children(folder)
        }
        return stored_parts - referenced_parts


class Load:
    """A transaction that stages changes to a table and the tables it owns.

    Methods act on the main table unless another is specified.
    """

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        self.warehouse = warehouse
        self.table = table
        self._base = warehouse.snapshot(table)
        self._parts = dict(self._base.files)
        self._id_floor = self._base.id_floor

    @property
    def state(self) -> Mapping[str, Any]:
        """The last published load state."""
        return self._base.state

    @property
    def version(self) -> int:
        """The version that this load starts from."""
        return self._base.version

    @property
    def is_first(self) -> bool:
        """Whether the table has never been published."""
        return self.version == 0

    def read(
        self,
        table: Table | None = None,
        among: DataFrame | None = None,
        exact: bool = True,
    ) -> DataFrame:
        """Read the table including staged changes. See ``Warehouse.read`` for ``among``."""
        table = table or self.table
        return self.warehouse.read_parts(table, self._parts_of(table), among, exact)

    def changed_by(
        self,
        source: DataFrame,
        table: Table | None = None,
        update: Sequence[str] | None = None,
        when: Column | None = None,
        whole: bool = False,
    ) -> DataFrame:
        """Return the rows that ``source`` would insert or update (see ``compute_upserts``).

        ``source`` is evaluated once and the target is prefiltered by its keys. If it covers most
        of the table, pass ``whole=True`` to skip the prefilter; the result is the same.
        """
        table, source_keys = table or self.table, None
        if self._parts_of(table) and not whole:
            source = materialize(source)
            source_keys = source.select(*table.key)
        target = self.read(table, among=source_keys, exact=False)
        return compute_upserts(target, source, table.key, update, when)

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Assign a new surrogate key to each row whose ``id`` is null."""
        self._id_floor = self.warehouse.last_id(
            self.table, self.as_snapshot(self.version)
        )
        return assign_surrogate_keys(df, self.table.key, self._id_floor)

    def append(self, df: DataFrame, table: Table | None = None) -> DataFrame:
        """Append rows and return them as written. Their keys must not already be in the table."""
        table = table or self.table
        if get_last_sequence(self._parts_of(table)):
            return self.upsert(df, table)
        return self._add(table, table.conform(df), generate_part_name())

    def replace(self, df: DataFrame, table: Table | None = None) -> DataFrame:
        """Replace all rows and return the new ones as written."""
        self._parts[(table or self.table).name] = []
        return self.append(df, table)

    def replace_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite one partition with the matching rows of ``df``; others are unchanged."""
        table, (partition_column, partition_expr) = self.table, self.table.partition
        in_partition = expr(partition_expr) == value
        base_parts, change_parts = split_parts(self._parts_of(table))
        if change_parts:
            self.upsert(df.where(in_partition), delete=self.read().where(in_partition))
            return

        def list_partitions(part: str) -> list[str]:
            if "/" in part:
                return [part]
            return [
                f"{part}/{child}"
                for child in self.warehouse.folder.children(f"{table.folder}/{part}")
            ]

        folders = [folder for part in base_parts for folder in list_partitions(part)]
        self._parts[table.name] = [
            f for f in folders if f"{partition_column}={value}" not in f.split("/")
        ]
        self._write(table, table.conform(df.where(in_partition)), generate_part_name())

    def upsert(
        self, df: DataFrame, table: Table | None = None, delete: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df`` by key and return the rows as written.

        Key matching is null-safe. Existing rows whose key is in ``delete`` are removed. Only the
        batch is written; existing rows are not read.
        """
        table = table or self.table
        if not self._parts_of(table):
            return self.append(df, table)
        changes = df.select(*table.schema.names, lit(False).alias(DELETED))
        if delete is not None:
            tombstones = delete.select(*table.key, lit(True).alias(DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        sequence = get_last_sequence(self._parts_of(table)) + 1
        changes = table.conform(changes, f"{sequence}L AS {SEQUENCE}", DELETED)
        return self._add(table, changes, generate_part_name(sequence))

    def rewrite(self, table: Table) -> None:
        """Rewrite a table as one new part, range-partitioned by key if it has one."""
        df = self.read(table)
        repartitioned = (
            df.repartitionByRange(*table.key) if table.key else df.hint("rebalance")
        )
        self.replace(repartitioned, table)

    def absorb_changes(self) -> None:
        """Merge change parts into the base data if they exceed the compaction threshold.

        With many changes, merge-on-read shuffles the whole table on every read. Merging once is
        cheaper for a table with several readers, and the threshold bounds write amplification.
        """
        base_bytes, change_bytes = (
            sum(
                self.warehouse.folder.size(f"{self.table.folder}/{part}")
                for part in parts
            )
            for parts in split_parts(self._parts_of(self.table))
        )
        if change_bytes > max(FEW_CHANGES_BYTES, base_bytes * COMPACTION_THRESHOLD):
            self.replace(self.read())

    def as_snapshot(
        self, version: int, state: Mapping[str, Any] | None = None
    ) -> Snapshot:
        return Snapshot(
            version, self._parts, {**self.state, **(state or {})}, self._id_floor
        )

    def publish(self, state: Mapping[str, Any] | None = None) -> None:
        """Commit all changes atomically, merging ``state`` into the stored load state."""
        self.warehouse.commit(self.table, self.as_snapshot(self.version + 1, state))

    def skip(self) -> None:
        """End a load with no new data, publishing an empty table only on the initial load."""
        if self.is_first:
            self.publish()

    def _parts_of(self, table: Table) -> Sequence[str]:
        if self.table not in (table, table.owner):
            raise ValueError(f"{table.name} is not published with {self.table.name}")
        return self._parts.get(table.name, ())

    def _add(self, table: Table, df: DataFrame, part: str) -> DataFrame:
        self._write(table, df, part)
        self._limit_parts(table)
        return self.warehouse.read_parts(table, [part])

    def _write(self, table: Table, df: DataFrame, part: str) -> None:
        existing_parts = self._parts_of(table)
        self.warehouse.write_part(table, df, part)
        self._parts[table.name] = [*existing_parts, part]

    def _limit_parts(self, table: Table) -> None:
        """Run size-tiered compaction on the most recent parts once ``MAX_PARTS`` is exceeded.

        Merging starts at the oldest part that is no larger than all later parts combined. A part
        selected this way at least doubles in size, which bounds write amplification. The whole
        table is rewritten once its change parts reach half the size of its base parts.
        """
        parts = self._parts_of(table)
        warehouse = self.warehouse
        base_parts, change_parts = split_parts(parts)
        candidates = change_parts or base_parts
        if len(candidates) <= MAX_PARTS:
            return
        sizes = {
            part: warehouse.folder.size(f"{table.folder}/{part}") for part in parts
        }

        def sum_sizes(part_names: Sequence[str]) -> int:
            return sum(sizes[part] for part in part_names)

        if 2 * sum_sizes(change_parts) >= sum_sizes(base_parts):
            self.rewrite(table)
            return
        start_indices = (
            i
            for i in range(len(candidates) - 2)
            if sizes[candidates[i]] <= sum_sizes(candidates[i + 1 :])
        )
        parts_to_merge = candidates[next(start_indices, -2) :]
        reader, sequence = (
            (read_changes, get_last_sequence(parts_to_merge))
            if change_parts
            else (read_parts, None)
        )
        df = reader(
            warehouse.spark, table, warehouse.folder.path(table.folder), parts_to_merge
        )
        self._parts[table.name] = parts[: -len(parts_to_merge)]
        self._write(table, df, generate_part_name(sequence))


def _version_file_path(table: Table, version: int, suffix: str) -> str:
    return f"{(table.owner or table).folder}/_versions/{version:010d}.{suffix}"
