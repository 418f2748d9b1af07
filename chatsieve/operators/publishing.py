"""Serialize typed rows to log topics and deserialize log records back into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from chatsieve.errors import OnError
from chatsieve.functions.lists import serialize_list
from chatsieve.functions.wire import encode_key, encode_payload
from chatsieve.operators.records import (
    decode_messages,
    deduplicate_records,
    encode_messages,
)
from chatsieve.operators.rules import decode_changelog
from chatsieve.sources.topics import OffsetRange, Topic
from chatsieve.sources.versioned import BatchId, VersionedTable


def read_messages(
    source: Topic, streaming: bool = False, on_error: OnError = "quarantine"
) -> DataFrame:
    """Read and decode a message log. Batch reads are deduplicated.

    Malformed records are returned with their `status`, or fail the reading job in "fail" mode.
    """
    records = source.read(streaming)
    return decode_messages(
        records if streaming else deduplicate_records(records), on_error
    )


def read_changelog(source: Topic, streaming: bool = False) -> DataFrame:
    """Read a rule log as a changelog. Batch reads are deduplicated.

    Each change includes its log position, so a stream can process a backlog in bounded batches in any order.
    """
    records = source.read(streaming, any_order=True)
    return decode_changelog(records if streaming else deduplicate_records(records))


def assign_partition(key: str, row_id: str, num_partitions: int) -> Column:
    """Assign a partition by hashing the key, falling back to the row ID for null keys."""
    return expr(
        f"pmod(if({key} IS NULL, hash({row_id}), hash({key})), {num_partitions})"
    )


def _publish_records(
    df: DataFrame,
    row_id: str,
    key: Column,
    value: Column,
    sink: Topic,
    batch_id: BatchId | None,
) -> None:
    """Append one record per row, ordered by `row_id`, which is stored in the log as source_id."""
    records = df.select(
        expr(f"{row_id} AS source_id"),
        expr(f"{row_id} AS position"),
        "ts",
        key.cast("binary").alias("record_key"),
        value.cast("binary").alias("record_value"),
    )
    partition = assign_partition("record_key", "source_id", sink.partitions)
    sink.append(records.withColumn("log_partition", partition), batch_id)


def publish_messages(
    messages: DataFrame, sink: Topic, batch_id: BatchId | None = None
) -> None:
    """Append typed messages to a log in `seq` order, including duplicates and messages with null fields."""
    _publish_records(messages, "seq", encode_key(), encode_payload(), sink, batch_id)


def publish_block_lists(
    requests: DataFrame,
    sink: Topic,
    rejects: VersionedTable,
    batch_id: BatchId | None = None,
) -> None:
    """Append each request as an upsert of the user's full block list, in request_id order.

    A null list would be read as a tombstone, so those requests are written to `rejects` instead.
    """
    rejects.append(
        requests.filter("blocked_users IS NULL").selectExpr(
            "*", "'null list' AS reason"
        ),
        batch_id,
    )
    valid_df = requests.filter("blocked_users IS NOT NULL")
    _publish_records(
        valid_df,
        "request_id",
        col("user_name"),
        serialize_list("blocked_users"),
        sink,
        batch_id,
    )


def publish_banned_words(
    requests: DataFrame, sink: Topic, batch_id: BatchId | None = None
) -> None:
    """Append each word as both key and value, so that republishing is idempotent."""
    _publish_records(requests, "request_id", col("word"), col("word"), sink, batch_id)


def write_filtered(
    delivered_df: DataFrame,
    sink: Topic,
    batch_id: BatchId | None = None,
    span: OffsetRange | None = None,
) -> None:
    """Append moderated records, preserving keys, timestamps, headers and order within each source partition.

    Each output record tracks its lineage in source_partition and source_offset.
    """
    records = encode_messages(delivered_df).selectExpr(
        "log_partition",
        "log_offset AS position",
        "ts",
        "record_key",
        "record_value",
        "log_partition AS source_partition",
        "log_offset AS source_offset",
        *(name for name in ("source_id", "headers") if name in delivered_df.columns),
    )
    sink.append(records, batch_id, span)
