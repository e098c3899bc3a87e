"""Versioned tables with upsert support on plain Parquet.

A table is partitioned by an integer, such as a day number. Each write puts only the affected partitions in a new
directory, then commits a manifest mapping each partition to its directories. Readers therefore never see a partial
write, and a job that fails mid-write leaves the table unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.functions import named
from wakeline.sources.storage import OwnedPath, StoragePath, escape_glob

# Number of versions to retain so that in-flight reads can finish.
KEPT_VERSIONS = 20

# Compact a partition once appends have spread it across this many directories.
FOLDERS_PER_PART = 32

_COLUMNS_FILE = "columns.json"

PartFilter = Callable[[int], bool]


def every_part(part: int) -> bool:
    """Match all partitions."""
    return True


def these_parts(parts: set[int]) -> PartFilter:
    """Return a filter matching only the given partitions."""
    return parts.__contains__


def parts_from(first: int) -> PartFilter:
    """Return a filter matching partitions numbered ``first`` or higher."""
    return lambda part: part >= first


class _PartFragment(NamedTuple):
    """A reference to the data that a single write added to one partition."""

    part: int
    folder: str


class VersionedTable:
    """A Parquet table with atomic partition overwrites. ``part`` is the SQL expression for the partition number.

    Streaming jobs pass their batch ID as the write's ``version`` to make retries idempotent. If ``newest`` lists
    ordering columns, the remaining columns form the key, and reads deduplicate to the greatest row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part: str = "0",
        newest: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.part = part
        self._ddl = schema
        self._newest = list(newest)
        self._columns = StoragePath(spark, f"{path}/{_COLUMNS_FILE}")
        self._data = StoragePath(spark, f"{path}/data")
        self._versions = StoragePath(spark, f"{path}/versions")
        self._own_folders: dict[str, OwnedPath] = {}
        self._own_versions: deque[tuple[OwnedPath, set[str]]] = deque()

    def latest_version(self, before: int | None = None) -> int:
        """Return the latest version, limited to those below ``before`` if given, or -1 if there is none."""
        if before and self._manifest(before - 1).exists():
            return before - 1
        return max(
            (
                version
                for version in self._numbers()
                if before is None or version < before
            ),
            default=-1,
        )

    def read(
        self, parts: PartFilter = every_part, before: int | None = None
    ) -> DataFrame:
        """Read the selected partitions from the latest snapshot, or from the one preceding version ``before``."""
        df = self._scan(
            fragment for fragment in self._pieces(before) if parts(fragment.part)
        )
        if not self._newest:
            return df
        key_columns = [name for name in self.schema.names if name not in self._newest]
        latest = df.groupBy(*key_columns).agg(
            *named(newest=f"max(struct({', '.join(self._newest)}))")
        )
        return latest.select(*key_columns, "newest.*").select(*self.schema.names)

    def changed_since(self, version: int) -> PartFilter:
        """Return a filter matching partitions written or emptied after ``version``."""
        return these_parts(
            {fragment.part for fragment in self._pieces(version + 1) ^ self._pieces()}
        )

    def replace(
        self,
        rows: DataFrame,
        parts: PartFilter = every_part,
        version: int | None = None,
        part: str | None = None,
    ) -> None:
        """Overwrite the selected partitions with ``rows``. ``part`` overrides this write's partition expression."""
        if version is None:
            version = self.latest_version() + 1
        elif self._manifest(version).exists():
            return
        written = self._write(rows, f"{version:09d}", part)
        if unexpected_parts := [
            fragment.part for fragment in written if not parts(fragment.part)
        ]:
            raise ValueError(
                f"Rows belong to parts that aren't being replaced: {unexpected_parts}"
            )
        self._commit(
            version,
            {fragment for fragment in self._pieces(version) if not parts(fragment.part)}
            | written,
        )

    def append(self, rows: DataFrame, version: int) -> DataFrame:
        """Append rows idempotently and return those added by ``version``, even if an earlier run committed it."""
        label = f"{version:09d}-added"
        if not self._manifest(version).exists():
            fragments = self._pieces(version)
            fragment_counts = Counter(fragment.part for fragment in fragments)
            if parts_to_compact := {
                part
                for part, count in fragment_counts.items()
                if count >= FOLDERS_PER_PART
            }:
                compacted = self._write(
                    self.read(these_parts(parts_to_compact), version), f"{version:09d}"
                )
                fragments = {
                    fragment
                    for fragment in fragments
                    if fragment.part not in parts_to_compact
                } | compacted
            self._commit(version, fragments | self._write(rows, label))
        return self._scan(
            fragment
            for fragment in self._pieces(version + 1)
            if fragment.folder.startswith(label)
        )

    def upsert(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
        affected: Callable[[set[int]], PartFilter] = these_parts,
    ) -> None:
        """Merge ``updates`` into the table. ``merge_fn`` reduces the union of existing and new rows to one per key.

        Reads and rewrites only the partitions present in ``updates``, or those that ``affected`` derives from them.
        Columns missing from ``updates`` are filled with nulls.
        """

        def merge_partitions(parts: PartFilter) -> None:
            combined = self.read(parts, version).unionByName(
                updates, allowMissingColumns=True
            )
            self.replace(merge_fn(combined), parts, version)

        if not version and self.latest_version() < 0:
            merge_partitions(every_part)
            return
        updates.persist()
        try:
            # Partitions are days or hash buckets, so there are few enough to collect to the driver.
            if updated_parts := {
                row[0] for row in updates.selectExpr(self.part).distinct().collect()
            }:
                merge_partitions(affected(updated_parts))
        finally:
            updates.unpersist()

    def superseded_paths(self) -> list[str]:
        """List manifests and data directories, from any run, not needed by the last ``KEPT_VERSIONS`` versions."""
        versions = self._numbers()
        expired = versions[:-KEPT_VERSIONS]
        retained = versions[-KEPT_VERSIONS:]
        referenced_dirs = {
            fragment.folder
            for version in retained
            for fragment in self._pieces(version + 1)
        }
        # Directories newer than the latest version may belong to a write in progress.
        candidates = [
            entry.name
            for entry in self._data.entries()
            if retained and int(entry.name[:9]) <= retained[-1]
        ]
        unreferenced_paths = [
            f"{self._data.path}/{name}"
            for name in candidates
            if name not in referenced_dirs
        ]
        return [
            self._manifest(version).path for version in expired
        ] + unreferenced_paths

    def _manifest(self, version: int) -> StoragePath:
        return self._versions / f"{version:09d}.json"

    def _numbers(self) -> list[int]:
        names = [
            entry.name
            for entry in self._versions.entries()
            if not entry.name.startswith(".")
        ]
        return sorted(int(name.removesuffix(".json")) for name in names)

    def _pieces(self, before: int | None = None) -> set[_PartFragment]:
        version = self.latest_version(before)
        return (
            {_PartFragment(*entry) for entry in self._manifest(version).read_json()}
            if version >= 0
            else set()
        )

    def _scan(self, fragments: Iterable[_PartFragment]) -> DataFrame:
        paths = [
            escape_glob(f"{self._data.path}/{folder}/part={part}")
            for part, folder in sorted(fragments)
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(
        self, rows: DataFrame, label: str, part: str | None = None
    ) -> set[_PartFragment]:
        output_dir = self._data.new_folder(label)
        self._own_folders[output_dir.name] = output_dir
        rebalanced = rows.select(
            *self.schema.names, *named(part=part or self.part)
        ).hint("rebalance", "part")
        rebalanced.write.mode("append").partitionBy("part").parquet(output_dir.path)
        parts = [
            entry.name.removeprefix("part=")
            for entry in output_dir.entries()
            if entry.is_folder
        ]
        return {
            _PartFragment(int(part_number), output_dir.name) for part_number in parts
        }

    def _commit(self, version: int, fragments: set[_PartFragment]) -> None:
        if not self._columns.exists():
            self._columns.write_json({"schema": self._ddl, "newest": self._newest})
        manifest = self._manifest(version).write_json(sorted(fragments))
        self._own_versions.append(
            (manifest, {fragment.folder for fragment in fragments})
        )
        self._remove_superseded()

    def _remove_superseded(self) -> None:
        """Delete expired manifests and unreferenced data directories, limited to those this instance wrote."""
        while len(self._own_versions) > KEPT_VERSIONS:
            manifest, _ = self._own_versions.popleft()
            manifest.remove()
        referenced_dirs = set().union(*(dirs for _, dirs in self._own_versions))
        for name in self._own_folders.keys() - referenced_dirs:
            self._own_folders.pop(name).remove()


def open_table(spark: SparkSession, path: str) -> VersionedTable | None:
    """Open the versioned table at ``path`` for reading, or return None if there is none."""
    metadata_file = StoragePath(spark, f"{path}/{_COLUMNS_FILE}")
    return (
        VersionedTable(spark, path, **metadata_file.read_json())
        if metadata_file.exists()
        else None
    )


def read_any_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the versioned table, streaming output or plain Parquet dataset at ``path``."""
    table = open_table(spark, path)
    return table.read() if table else spark.read.parquet(path)
