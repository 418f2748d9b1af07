"""Streaming sessionization of two-person conversations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatsieve.operators.conversations import merge_sessions, to_single_message_sessions
from chatsieve.operators.matching import WordIndex
from chatsieve.operators.moderation import get_complete_messages
from chatsieve.sources.versioned import BatchId, MergeOnReadTable
from chatsieve.streaming.batches import start_foreach_batch


def open_sessions_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table that `track_sessions` writes to."""
    schema = (
        "user_a string, user_b string, first_ts timestamp, last_ts timestamp, n_messages bigint, "
        "n_flagged bigint, first_offence struct<ts: timestamp, seq: bigint, author: string>"
    )
    return MergeOnReadTable(spark, path, schema, merge_sessions)


def track_sessions(
    messages: DataFrame,
    banned: WordIndex,
    sessions: MergeOnReadTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the sessions of every user pair, including open sessions.

    Each batch appends the sessions of its own messages. The table merges overlapping or adjacent
    sessions, which also lets a late message bridge the gap between two existing sessions.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        sessions.append(
            to_single_message_sessions(banned.flag(get_complete_messages(batch_df))),
            batch_id,
        )

    return start_foreach_batch(messages, process_batch, progress, interval, sessions)
