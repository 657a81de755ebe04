"""A merge-on-read Parquet table where an upsert replaces all rows for a key (usually a game).

Like the play log, storage is append-only: each write creates a new versioned folder, and each key is
read from the latest folder that contains it. A folder is committed once Spark writes its ``_SUCCESS``
marker. As a result, only changed rows are written, and an interrupted write leaves each key either
unchanged or fully replaced. A table supports only one writer at a time.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from courtflow.sources import paths

# A folder name consists of a version, a kind and a unique write attempt id. The kind is a full snapshot,
# a single change, or compacted changes starting at the version that follows the ``fold`` prefix.
_FULL, _CHANGE, _FOLD = "full", "change", "fold"
_FOLDER_NAME = re.compile(rf"(\d+)-({_FULL}|{_CHANGE}|{_FOLD}\d+)-\w+")

# Compaction includes an older folder if it is at most this many times the combined size of the newer ones.
_COMPACTION_RATIO = 2

# A lookup pushes down at most this many range predicates, built from blocks of 2^10 ids.
_MAX_LOOKUP_RANGES = 256
_BLOCK_BITS = 10


class _VersionDir(NamedTuple):
    version: int
    kind: str
    path: str

    @property
    def first_version(self) -> int:
        """The start of the inclusive version range that this folder covers, ending at ``version``."""
        if self.kind == _FULL:
            return 0
        return (
            self.version if self.kind == _CHANGE else int(self.kind.removeprefix(_FOLD))
        )


class ChangeSet(NamedTuple):
    """Upserted or deleted keys and their current rows."""

    keys: DataFrame
    rows: DataFrame


class KeyedTable:
    """A versioned, keyed table stored at ``path``. Reads return no rows until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: tuple[str, ...] = ("game_id",),
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self._held_listing: set[_VersionDir] | None = None
        self._finished: set[_VersionDir] = set()
        self._written: set[_VersionDir] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open a table that has a full snapshot, inferring its schema and using the first column as the key."""
        live_folders = cls(spark, path, StructType())._live_folders()
        if not live_folders or live_folders[0].kind != _FULL:
            raise FileNotFoundError(path)
        schema = spark.read.parquet(live_folders[0].path).schema
        return cls(spark, path, schema, (schema.names[0],))

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if the table has never been written."""
        return next((folder.version for folder in self._history()), 0)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version or at version ``as_of``. Later writes do not affect the result."""
        return self.summarize(lambda df: df, as_of).select(*self.schema.names)

    def summarize(
        self, per_key: Callable[[DataFrame], DataFrame], as_of: int | None = None
    ) -> DataFrame:
        """Compute ``per_key(read())`` for a transform that handles each key independently and keeps the key columns.

        All rows for a key are in one folder, so the transform can run first and only its results are joined.
        """
        live_folders = self._live_folders(as_of)
        snapshot_paths = [
            folder.path for folder in live_folders if folder.kind == _FULL
        ]
        if not snapshot_paths:
            return per_key(self._resolve(live_folders).rows)
        base_df = per_key(self.spark.read.schema(self.schema).parquet(*snapshot_paths))
        if len(live_folders) == 1:
            return base_df
        changes = self._resolve(live_folders[1:])
        return base_df.join(changes.keys, self.key, "left_anti").unionByName(
            per_key(changes.rows)
        )

    def lookup(
        self,
        keys_df: DataFrame,
        as_of: int | None = None,
        per_key: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the rows for the given keys, or their :meth:`summarize` results if ``per_key`` is set.

        When rows are clustered by id, the scan skips data outside the requested id ranges.
        """
        df = self.summarize(per_key, as_of) if per_key else self.read(as_of)
        leading_key = self.key[0]
        if not self._live_folders(as_of):
            return df
        if isinstance(self.schema[leading_key].dataType, IntegralType):
            df = df.filter(_build_range_filter(keys_df, leading_key))
        return df.join(keys_df.select(*self.key).distinct(), self.key, "left_semi")

    def changes_since(self, version: int) -> ChangeSet | None:
        """Return the changes after ``version``, or ``None`` if they have expired or the table was since overwritten."""
        newer_folders = list(
            takewhile(
                lambda folder: folder.version > version,
                self._history(prefer_changes=True),
            )
        )
        return (
            None
            if any(folder.kind == _FULL for folder in newer_folders)
            else self._resolve(newer_folders, after=version)
        )

    def bytes_since(self, version: int = 0) -> int:
        """Return the total size in bytes of the live folders newer than ``version``."""
        return sum(
            paths.get_size_bytes(self.spark, folder.path)
            for folder in self._live_folders()
            if folder.version > version
        )

    def replace(
        self, df: DataFrame, clear: DataFrame | None = None, version: int | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows for its keys, and delete any other keys in ``clear``.

        Passing a ``version``, such as a streaming batch number, makes the write idempotent.
        """
        change_df = df.select(*self.schema.names, F.lit(False).alias("_cleared"))
        if clear is not None:
            tombstones_df = clear.select(*self.key, F.lit(True).alias("_cleared"))
            change_df = change_df.unionByName(tombstones_df, allowMissingColumns=True)
        if version := self._version_to_write(version):
            self._write(
                change_df.withColumn("_version", F.lit(version).cast("bigint")),
                version,
                _CHANGE,
            )

    def overwrite(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        if version := self._version_to_write(version):
            self._write(df.select(*self.schema.names), version, _FULL)

    def compact(self) -> None:
        """Rewrite the table as one full snapshot, clustered by key, so that reads need no join."""
        if any(folder.kind != _FULL for folder in self._live_folders()):
            self._write(self._clustered(self.read()), self.version, _FULL)

    def fold(self) -> None:
        """Run size-tiered compaction, merging uncompacted changes and similarly sized older folders into one.

        Each older folder is then at least twice the size of the next. The folder count and write amplification
        therefore grow logarithmically with table size, and a few changes never trigger a full rewrite.
        """
        remaining_folders = self._live_folders()
        folders_to_merge = []
        total_bytes = 0
        while remaining_folders:
            folder_bytes = paths.get_size_bytes(self.spark, remaining_folders[-1].path)
            if (
                remaining_folders[-1].kind != _CHANGE
                and folder_bytes > _COMPACTION_RATIO * total_bytes
            ):
                break
            folders_to_merge.append(remaining_folders.pop())
            total_bytes += folder_bytes
        if not remaining_folders:
            self.compact()
        elif folders_to_merge:
            log_df = self._log(folders_to_merge)
            latest_df = log_df.join(
                self._newest_versions(log_df), [*self.key, "_version"], "left_semi"
            )
            self._write(
                self._clustered(latest_df),
                self.version,
                f"{_FOLD}{folders_to_merge[-1].first_version}",
            )

    def superseded_folders(self) -> list[str]:
        """Return the paths of committed folders that :meth:`read` no longer needs."""
        inactive_folders = self._listing().difference(self._live_folders())
        return [
            folder.path
            for folder in sorted(inactive_folders)
            if self._is_finished(folder)
        ]

    def expire(self) -> None:
        """Delete superseded folders written by this instance. Folders from other runs are left to the owner."""
        # Delete newest first: once the last change in a sequence is gone, no reader relies on the earlier ones.
        for folder in sorted(
            self._written.difference(self._live_folders()), reverse=True
        ):
            paths.remove_own(self.spark, folder.path)
            for tracked_folders in (
                self._written,
                self._finished,
                self._held_listing or set(),
            ):
                tracked_folders.discard(folder)

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the directory listing within the context. The caller must be the table's only writer."""
        self._held_listing = self._listing()
        try:
            yield
        finally:
            self._held_listing = None

    def _version_to_write(self, requested_version: int | None) -> int | None:
        current_version = self.version
        if requested_version is None:
            return current_version + 1
        return requested_version if requested_version > current_version else None

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        folder = _VersionDir(
            version,
            kind,
            paths.join(self.path, f"{version:010d}-{kind}-{uuid.uuid4().hex[:8]}"),
        )
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder.path)
        for tracked_folders in (self._written, self._finished, self._held_listing):
            if tracked_folders is not None:
                tracked_folders.add(folder)

    def _listing(self) -> set[_VersionDir]:
        if self._held_listing is not None:
            return self._held_listing
        matches = map(_FOLDER_NAME.fullmatch, paths.list_names(self.spark, self.path))
        return {
            _VersionDir(int(match[1]), match[2], paths.join(self.path, match[0]))
            for match in matches
            if match
        }

    def _is_finished(self, folder: _VersionDir) -> bool:
        if folder not in self._finished and paths.exists(
            self.spark, paths.join(folder.path, paths.SUCCESS_MARKER)
        ):
            self._finished.add(folder)
        return folder in self._finished

    def _history(
        self, as_of: int | None = None, prefer_changes: bool = False
    ) -> Iterator[_VersionDir]:
        """Yield committed folders that cover each version exactly once, newest first.

        Skipped folders are not checked for a ``_SUCCESS`` marker.
        """

        def sort_key(folder: _VersionDir) -> tuple:
            is_fallback = prefer_changes and folder.kind == _FULL
            return (
                -folder.version,
                is_fallback,
                folder.first_version,
                folder.kind == _CHANGE,
                folder.path,
            )

        upper_bound = math.inf if as_of is None else as_of + 1
        for folder in sorted(self._listing(), key=sort_key):
            if folder.version < upper_bound and self._is_finished(folder):
                yield folder
                upper_bound = folder.first_version

    def _live_folders(self, as_of: int | None = None) -> list[_VersionDir]:
        """Return the latest full snapshot and the change folders after it, oldest first."""
        return list(self._history(as_of))[::-1]

    def _resolve(self, change_folders: list[_VersionDir], after: int = 0) -> ChangeSet:
        """Compute the net changes since version ``after``, keeping the latest version of each key."""
        if not change_folders:
            empty_df = self.spark.createDataFrame([], self.schema).limit(0)
            return ChangeSet(empty_df.select(*self.key), empty_df)
        log_df = self._log(change_folders)
        if any(folder.first_version <= after for folder in change_folders):
            log_df = log_df.filter(F.col("_version") > after)
        latest_versions_df = self._newest_versions(log_df)
        upserts_df = log_df.filter(~F.col("_cleared"))
        if len(change_folders) > 1:
            upserts_df = upserts_df.join(
                latest_versions_df, [*self.key, "_version"], "left_semi"
            )
        return ChangeSet(
            latest_versions_df.select(*self.key), upserts_df.select(*self.schema.names)
        )

    def _log(self, change_folders: list[_VersionDir]) -> DataFrame:
        log_schema = (
            StructType(list(self.schema))
            .add("_cleared", "boolean")
            .add("_version", "long")
        )
        return self.spark.read.schema(log_schema).parquet(
            *(folder.path for folder in change_folders)
        )

    def _newest_versions(self, log_df: DataFrame) -> DataFrame:
        return log_df.groupBy(*self.key).agg(F.max("_version").alias("_version"))

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.key).sortWithinPartitions(*self.key)


def _build_range_filter(ids_df: DataFrame, id_col: str) -> Column:
    """Build a range filter covering all the ids, so the scan can skip data using Parquet statistics.

    Recent games are accessed most often, so the highest ids get narrow ranges and the last range covers the rest.
    """
    blocks_df = ids_df.groupBy(F.shiftright(id_col, _BLOCK_BITS)).agg(
        F.min(id_col).alias("low"), F.max(id_col).alias("high")
    )
    top_blocks = (
        blocks_df.dropna().orderBy(F.desc("low")).limit(_MAX_LOOKUP_RANGES).collect()
    )
    ranges = [
        f"{id_col} >= {block.low} AND {id_col} <= {block.high}"
        for block in top_blocks[: _MAX_LOOKUP_RANGES - 1]
    ]
    catch_all_range = [
        f"{id_col} <= {block.high}" for block in top_blocks[_MAX_LOOKUP_RANGES - 1 :]
    ]
    return F.expr(" OR ".join([*ranges, *catch_all_range, "false"]))
