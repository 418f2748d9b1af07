"""Day-indexed state that a streaming job keeps across micro-batches."""

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, unix_date
from pyspark.sql.types import StructType

from chatsieve.functions.clock import utc_day
from chatsieve.sources.paths import SharedPath
from chatsieve.sources.versioned import BatchId, CommitMetadata, TieredTable


def collect_epoch_days(df: DataFrame) -> list[int]:
    """Return the distinct UTC dates of `ts` as epoch days. Dates have low cardinality, so collecting is safe."""
    return sorted(df.agg(collect_set(unix_date(utc_day()))).first()[0])


def with_adjacent_days(days: Collection[int]) -> set[int]:
    """Add the day before and after each day, for results that span midnight."""
    return {day + offset for day in days for offset in (-1, 0, 1)}


class DayIndexedTable(TieredTable):
    """An append-only table with a `ts` column, where each version's metadata lists the days it contains.

    A batch reads only the days that its rows can affect, so the amount scanned depends on how late
    data arrives, not on how long the job has been running.
    """

    def append(
        self, df: DataFrame, batch: BatchId | None = None, **metadata: Any
    ) -> int:
        return super().append(
            df.withColumn("day", utc_day()).sortWithinPartitions("day"),
            batch,
            **metadata,
        )

    def days(self, version: int) -> list[int]:
        """Return the epoch days of the rows added by `version`."""
        return self.notes(version)["days"]

    def added(self, version: int) -> DataFrame:
        """Return the rows added by `version`."""
        return self.scan([version]).drop("day")

    def on_days(self, days: Collection[int], version: int | None = None) -> DataFrame:
        """Return the rows for the given epoch days, as of `version`."""
        days = set(days)
        parts = [
            part for part in self.parts(version) if not days.isdisjoint(self.days(part))
        ]
        dates_sql = ", ".join(f"date_from_unix_date({day})" for day in sorted(days))
        return self.scan(parts).filter(f"day IN ({dates_sql or 'NULL'})").drop("day")

    def from_day(self, start_day: int) -> DataFrame:
        """Return the rows on or after `start_day`."""
        return self.on_days(
            {
                day
                for part in self.parts()
                for day in self.days(part)
                if day >= start_day
            }
        )

    def _gathered(
        self, df: DataFrame, metadata: list[CommitMetadata]
    ) -> tuple[DataFrame, CommitMetadata]:
        return df.hint("rebalance", "day").sortWithinPartitions("day"), {}

    def _describe(self, staging_path: SharedPath, schema: StructType) -> CommitMetadata:
        return {
            "days": collect_epoch_days(
                self.spark.read.schema(schema).parquet(str(staging_path))
            )
        }
