"""Stream-stream join of block list updates with the messages that may have prompted them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr
from pyspark.sql.streaming import StreamingQuery

from chatsieve.functions.clock import HOUR, MICROS_PER_SECOND, slot
from chatsieve.operators.blocking import PAIR_COLUMNS, get_block_edges
from chatsieve.operators.joins import join_skewed
from chatsieve.operators.moderation import get_complete_messages
from chatsieve.sources.versioned import BatchId, VersionedTable
from chatsieve.streaming.batches import start_foreach_batch
from chatsieve.streaming.memory import DayIndexedTable, with_adjacent_days


def open_evidence_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the output table for `collect_evidence`."""
    schema = (
        "block_seq bigint, seq bigint, recipient string, author string, lead_us bigint"
    )
    return VersionedTable(spark, path, schema)


def _join_blocks_to_messages(blocks: DataFrame, messages: DataFrame) -> DataFrame:
    """Join the block events in `blocks` to the message events in `messages` from the preceding hour.

    Including the hour bucket in the join key spreads out hot pairs and limits comparisons to nearby events.
    """
    hour_bucket = slot("ts", HOUR)
    block_entries = blocks.filter("is_block").select(
        *PAIR_COLUMNS,
        expr("seq AS block_seq"),
        expr("ts AS block_ts"),
        explode(array(hour_bucket - 1, hour_bucket)).alias("hour"),
    )
    return (
        join_skewed(
            messages.filter("NOT is_block").withColumn("hour", hour_bucket),
            block_entries,
            [*PAIR_COLUMNS, "hour"],
        )
        .selectExpr(
            "block_seq",
            "seq",
            *PAIR_COLUMNS,
            "unix_micros(block_ts) - unix_micros(ts) AS lead_us",
        )
        .filter(f"lead_us BETWEEN 0 AND {HOUR * MICROS_PER_SECOND}")
    )


def collect_evidence(
    block_log: DataFrame,
    messages: DataFrame,
    evidence: VersionedTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each match between a block list update and a listed author's message to that user in the preceding hour.

    Either side may arrive first; a match is emitted by the micro-batch in which the second side arrives.
    """
    state_table = DayIndexedTable(messages.sparkSession, f"{progress}/events")
    block_entries = get_block_edges(block_log, "seq", "ts").withColumnRenamed(
        "user_name", "recipient"
    )
    events = block_entries.selectExpr(
        *PAIR_COLUMNS, "seq", "ts", "true AS is_block"
    ).union(
        get_complete_messages(messages).selectExpr(*PAIR_COLUMNS, "seq", "ts", "false")
    )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        version = state_table.append(batch_df, batch)
        new_events = state_table.added(version)
        history = state_table.on_days(
            with_adjacent_days(state_table.days(version)), version - 1
        )
        evidence.append(
            _join_blocks_to_messages(new_events, new_events.union(history)).union(
                _join_blocks_to_messages(history, new_events)
            ),
            batch,
        )

    return start_foreach_batch(events, process_batch, progress, interval, evidence)
