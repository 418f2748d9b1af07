"""Streaming counters. Each micro-batch writes only its deltas, which the table sums on read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from chatsieve.functions.clock import HOUR, time_bucket_start
from chatsieve.operators.blocking import get_block_edges
from chatsieve.operators.matching import WordIndex
from chatsieve.operators.moderation import with_verdict
from chatsieve.operators.rules import banned_words, last_changes
from chatsieve.sources.versioned import BatchId, MergeOnReadTable
from chatsieve.streaming.batches import start_foreach_batch
from chatsieve.streaming.rule_tables import StoredRules


def _sum_counts(rows: DataFrame) -> DataFrame:
    """Sum the last column grouped by all other columns, dropping zero totals."""
    *keys, count_col = rows.columns
    return (
        rows.groupBy(*keys)
        .agg(F.sum(count_col).alias(count_col))
        .filter(f"{count_col} <> 0")
    )


def open_verdict_counts_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the output table for `count_verdicts`."""
    return MergeOnReadTable(
        spark,
        path,
        "hour_start timestamp, verdict string, n_messages bigint",
        _sum_counts,
    )


def count_verdicts(
    messages: DataFrame,
    blocks: StoredRules,
    words: StoredRules,
    counts: MergeOnReadTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count messages by UTC hour and verdict, using the rules in effect when each micro-batch runs."""

    def process_batch(rows: DataFrame, batch: BatchId) -> None:
        verdicts = with_verdict(
            rows, blocks.live(), WordIndex(banned_words(words.live()))
        )
        hour_start = time_bucket_start("ts", HOUR).alias("hour_start")
        counts.append(
            verdicts.select(hour_start, "verdict", expr("1L AS n_messages")), batch
        )

    return start_foreach_batch(messages, process_batch, progress, interval, counts)


def open_blocker_counts_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the output table for `count_blockers`."""
    return MergeOnReadTable(
        spark, path, "author string, n_blockers bigint", _sum_counts
    )


def count_blockers(
    changelog: DataFrame,
    counts: MergeOnReadTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count the users who block each author, from a streaming changelog of block lists.

    For each user in a micro-batch, emit -1 for every author on their old list and +1 for those on the new one.
    """
    block_lists = StoredRules(changelog.sparkSession, f"{progress}/lists")

    def to_deltas(block_rows: DataFrame, delta: int) -> DataFrame:
        return get_block_edges(block_rows).selectExpr(
            "author", f"{delta}L AS n_blockers"
        )

    def process_batch(rows: DataFrame, batch: BatchId) -> None:
        changes = last_changes(rows)
        old_lists = (
            block_lists.read().join(changes, "rule_key", "left_semi")
            if block_lists.version()
            else changes.limit(0)
        )
        new_lists = last_changes(changes.unionByName(old_lists))
        # Commit the counts first: a retried batch needs the block lists as they were before it.
        counts.append(to_deltas(new_lists, 1).union(to_deltas(old_lists, -1)), batch)
        block_lists.append(rows, batch)

    return start_foreach_batch(changelog, process_batch, progress, interval, counts)
