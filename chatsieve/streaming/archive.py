"""Streaming jobs that write messages to tables exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatsieve.concurrency import run_concurrently
from chatsieve.functions.clock import utc_day
from chatsieve.operators.records import get_bad_records
from chatsieve.schemas import (
    MESSAGE_COLUMNS,
    MESSAGE_FIELDS,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    RECORD_SCHEMA,
)
from chatsieve.sources.topics import OffsetRange
from chatsieve.sources.versioned import BatchId, VersionedTable
from chatsieve.streaming.batches import start_foreach_batch
from chatsieve.streaming.intake import DeduplicatingConsumer
from chatsieve.streaming.memory import DayIndexedTable, collect_epoch_days

# Rows that match on these columns (using null-safe equality) are duplicates of the same message.
_DEDUP_KEY_COLUMNS = ("ts", "msg_key", *MESSAGE_FIELDS)


def open_archive_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the output table for `archive_messages`, partitioned by UTC day."""
    schema = (
        "log_partition int, log_offset bigint, ts timestamp, msg_key int, "
        "author string, message string, recipient string, day date"
    )
    return VersionedTable(spark, path, schema, partition_by=["day"])


def open_quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a table of bad records with their original bytes and status."""
    return VersionedTable(spark, path, f"{RECORD_SCHEMA}, status string")


def archive_messages(
    records: DataFrame,
    archive: VersionedTable,
    quarantine: VersionedTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Decode and archive valid records from a raw message stream and quarantine the rest, each exactly once."""
    consumer = DeduplicatingConsumer(records.sparkSession, progress)

    def write_batch(decoded: DataFrame, batch: BatchId, _: OffsetRange) -> None:
        valid_df = decoded.filter("status = 'ok'").select(
            *POSITION_COLUMNS, "ts", "msg_key", *MESSAGE_FIELDS, utc_day().alias("day")
        )
        run_concurrently(
            lambda: archive.append(valid_df.hint("rebalance", "day"), batch),
            lambda: quarantine.append(get_bad_records(decoded), batch),
        )

    return start_foreach_batch(
        records,
        lambda batch_df, batch: consumer.process(batch_df, batch, write_batch),
        progress,
        interval,
        archive,
    )


def open_deduplicated_messages_table(spark: SparkSession, path: str) -> DayIndexedTable:
    """Open the output table for `drop_retries`, which stores messages with their UTC day."""
    return DayIndexedTable(spark, path, f"{MESSAGE_SCHEMA}, day date")


def drop_retries(
    messages: DataFrame,
    sends: DayIndexedTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate retried messages, appending the first occurrence of each to `sends`.

    The output table is the job's only state. Duplicates share the same `ts`, so each micro-batch is
    compared only with stored messages from the days it covers.
    """
    dedup_key_expr = f"struct({', '.join(_DEDUP_KEY_COLUMNS)}) AS send"

    def exclude_existing(deduplicated: DataFrame, existing: DataFrame) -> DataFrame:
        # Put the timestamp first in the join key: sorting by a number is much faster than by a struct.
        deduplicated = deduplicated.selectExpr("seq", "ts", dedup_key_expr)
        join_keys = ["ts", "send"]
        # Semi-join first so that a small batch can be broadcast instead of shuffling the stored data.
        duplicates = existing.selectExpr("ts", dedup_key_expr).join(
            deduplicated, join_keys, "left_semi"
        )
        return deduplicated.join(duplicates, join_keys, "left_anti").select(
            "seq", "send.*"
        )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        deduplicated = batch_df.groupBy(*_DEDUP_KEY_COLUMNS).agg(
            F.min("seq").alias("seq")
        )
        if sends.version():
            deduplicated = exclude_existing(
                deduplicated, sends.on_days(collect_epoch_days(batch_df))
            )
        sends.append(deduplicated.select(*MESSAGE_COLUMNS), batch)

    return start_foreach_batch(messages, process_batch, progress, interval, sends)
