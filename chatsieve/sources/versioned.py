"""Versioned Parquet tables with atomic commits.

Each version is written to a hidden staging directory and published with a single rename, so readers
never see a partial write. Nothing is overwritten or deleted, so every version stays readable. As
with streaming checkpoints, the file system must support atomic renames.
"""

import logging
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatsieve.sources.paths import SharedPath

logger = logging.getLogger(__name__)

CommitMetadata = dict[str, Any]

# Maximum number of entries in each table's LRU cache of commit metadata.
_METADATA_CACHE_SIZE = 128


class BatchId(NamedTuple):
    """Identifies a batch for idempotent writes. Batch numbers increase monotonically per writer."""

    writer: str
    number: int = 0


class VersionedTable:
    """A single-writer table that supports appends and full overwrites.

    `schema` is required only to read the table before its first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None = None,
        partition_by: Sequence[str] = (),
        retries: int = 0,
    ):
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self._schema = schema
        self._partition_by = list(partition_by)
        self._retries = retries
        self._newest = 0
        self._notes: dict[int, CommitMetadata] = {}

    def version(self) -> int:
        """Return the latest committed version, or 0 if none. Versions are contiguous, allowing exponential search."""
        latest_version, step = self._newest, 1
        while step:
            found = self.location(latest_version + step).exists()
            latest_version, step = (
                (latest_version + step, 2 * step)
                if found
                else (latest_version, step // 2)
            )
        self._newest = latest_version
        return latest_version

    def location(self, version: int) -> SharedPath:
        """Return the plain Parquet directory containing the rows added by `version`."""
        return self.folder / f"v{version:010d}"

    def notes(self, version: int) -> CommitMetadata:
        """Return the commit metadata for `version`."""
        if not version:
            return {"batches": {}}
        metadata = (
            self._notes.pop(version, None)
            or (self.location(version) / "_notes.json").read_json()
        )
        return self._remember(version, metadata)

    def last_batch(self, writer: str) -> int | None:
        """Return the last batch number committed by `writer`, if any."""
        return self.notes(self.version())["batches"].get(writer)

    def has(self, batch: BatchId | None) -> bool:
        """Return whether `batch` has already been committed."""
        last_committed = None if batch is None else self.last_batch(batch.writer)
        return last_committed is not None and last_committed >= batch.number

    def parts(self, version: int | None = None) -> list[int]:
        """Return the versions whose rows make up the snapshot at `version`, newest first."""
        version = self.version() if version is None else version
        parts = []
        while version:
            parts.append(version)
            version = self.notes(version)["parent"]
        return parts

    def scan(self, parts: Sequence[int]) -> DataFrame:
        """Read the rows added by the given versions."""
        schema = self._schema or self._stored_schema()
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema)
        if self._partition_by:
            reader = reader.option("ignoreInvalidPartitionPaths", "true")
        return reader.parquet(*(str(self.location(part)) for part in parts))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at `version`, which defaults to the latest."""
        return self.scan(self.parts(version))

    def append(
        self, df: DataFrame, batch: BatchId | None = None, **metadata: Any
    ) -> int:
        """Append `df` as a new version unless `batch` is already committed. Return the latest version."""
        latest_version = self.version()
        if self.has(batch):
            return latest_version
        return self.commit(df, latest_version, batch, parent=latest_version, **metadata)

    def replace(self, df: DataFrame, after: int | None = None) -> int:
        """Overwrite the table with `df`. Fails if `after` is given and is no longer the latest version."""
        return self.commit(
            df, self.version() if after is None else after, None, parent=0
        )

    def commit(
        self,
        df: DataFrame,
        after: int,
        batch: BatchId | None,
        parent: int,
        **metadata: Any,
    ) -> int:
        """Commit version `after + 1`, consisting of the snapshot at version `parent` plus `df`."""
        staging_path = self._stage(df)
        batches = self.notes(after)["batches"] | (
            {batch.writer: batch.number} if batch else {}
        )
        metadata |= self._describe(staging_path, df.schema)
        metadata |= {
            "parent": parent,
            "batches": batches,
            "schema": df.schema.jsonValue(),
        }
        (staging_path / "_notes.json").write_json(metadata)
        staging_path.move_to(self.location(after + 1))
        self._remember(after + 1, metadata)
        return after + 1

    def _remember(self, version: int, metadata: CommitMetadata) -> CommitMetadata:
        self._notes[version] = metadata
        for evicted_version in list(self._notes)[:-_METADATA_CACHE_SIZE]:
            self._notes.pop(evicted_version, None)
        return metadata

    def _describe(self, staging_path: SharedPath, schema: StructType) -> CommitMetadata:
        """Return additional commit metadata for the staged rows. Subclasses may override this."""
        return {}

    def _stage(self, df: DataFrame) -> SharedPath:
        """Write `df` to a new hidden staging directory. Output from failed attempts is never read."""
        retries_left = self._retries
        while True:
            staging_path = self.folder.unused_child("_staged")
            try:
                df.write.parquet(
                    str(staging_path), partitionBy=self._partition_by or None
                )
                return staging_path
            except (OSError, Py4JJavaError, PySparkException) as error:
                if not retries_left:
                    raise
                retries_left -= 1
                logger.warning(
                    "writing to %s failed and is tried again: %s", self.folder, error
                )

    def _stored_schema(self) -> StructType:
        version = self.version()
        if not version:
            raise FileNotFoundError(f"{self.folder} holds no table")
        return StructType.fromJson(self.notes(version)["schema"])


class MergeOnReadTable(VersionedTable):
    """A table of partial aggregates, such as counts or latest values, combined on read by `merge`.

    An append writes only its delta. Every `FAN_IN` parts in the same tier (`rank`) are compacted into one,
    so after n appends a reader opens O(log n) parts and a row has been rewritten O(log n) times.
    `merge` must give the same result regardless of how the rows are split into parts.
    """

    FAN_IN = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._merge = merge

    def read(self, version: int | None = None) -> DataFrame:
        parts = self.parts(version)
        return self._merge(self.scan(parts)) if len(parts) > 1 else self.scan(parts)

    def append(
        self, df: DataFrame, batch: BatchId | None = None, **metadata: Any
    ) -> int:
        latest_version = self.version()
        if self.has(batch):
            return latest_version
        retained, to_compact, rank, n_parts = (
            self.parts(latest_version),
            [],
            0,
            self.FAN_IN - 1,
        )
        while [self.notes(part).get("rank") for part in retained[:n_parts]] == [
            rank
        ] * n_parts:
            to_compact, retained, rank = (
                to_compact + retained[:n_parts],
                retained[n_parts:],
                rank + 1,
            )
        if to_compact:
            existing_df = self.scan(to_compact)
            df = existing_df.union(df.select(*existing_df.columns))
        return self.commit(
            self._merge(df),
            latest_version,
            batch,
            retained[0] if retained else 0,
            rank=rank,
            **metadata,
        )


class TieredTable(VersionedTable):
    """An append-only table that uses tiered compaction to keep O(log n) parts.

    Unlike in `MergeOnReadTable`, compaction is committed as a separate version before the append. The version
    returned by an append therefore contains only the appended rows.
    """

    def append(
        self, df: DataFrame, batch: BatchId | None = None, **metadata: Any
    ) -> int:
        while not self.has(batch):
            parts, fan_in = self.parts(), MergeOnReadTable.FAN_IN
            part_metadata = [self.notes(part) for part in parts[:fan_in]]
            ranks = {entry.get("rank", 0) for entry in part_metadata}
            if len(part_metadata) < fan_in or len(ranks) > 1:
                break
            compacted_df, merged_metadata = self._gathered(
                self.scan(parts[:fan_in]), part_metadata
            )
            self.commit(
                compacted_df,
                parts[0],
                None,
                part_metadata[-1]["parent"],
                rank=ranks.pop() + 1,
                **merged_metadata,
            )
        return super().append(df, batch, **metadata)

    def _gathered(
        self, df: DataFrame, part_metadata: list[CommitMetadata]
    ) -> tuple[DataFrame, CommitMetadata]:
        """Return the rows and merged metadata for a compacted part. `part_metadata` is ordered newest first."""
        return df, {}
