"""Approximate jobs that use compact sketches with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from chatsieve.analytics import sketches
from chatsieve.operators.blocking import mark_blocked
from chatsieve.operators.history import block_periods
from chatsieve.operators.moderation import get_complete_messages, judge
from chatsieve.operators.rules import rule_table
from chatsieve.plans.workspace import Workspace
from chatsieve.sources.tables import Tables


def approx_moderation_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct authors, recipients and pairs per verdict from stored daily sketches.

    Distinct counts are not additive across days, but sketches can be merged. Rows cover each UTC day, each
    month and 'all'. n_messages is exact, and the estimates have about 1% error.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    daily_sketches = workspace.store(
        "daily-reach",
        sketches.build_daily_reach_sketches(judge(*workspace.tables.archive())),
    )
    return sketches.estimate_reach_by_period(daily_sketches)


def approx_blocked_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent two-word phrases (bigrams) in blocked messages.

    These are candidates for phrase bans. A phrase is reported if its relative frequency is at least 1 in 2,000.
    """
    tables = Tables(spark, data_dir)
    return sketches.find_frequent_blocked_phrases(
        tables["messages"], rule_table(tables["block_log"])
    )


def approx_block_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate block duration quantiles, grouped by the week in which each block started.

    This shows whether blocks are long-term or temporary. Counts of ended and open blocks are exact, and
    the quantiles cover ended blocks only.
    """
    return sketches.compute_block_duration_quantiles(
        block_periods(Tables(spark, data_dir)["block_log"])
    )


def approx_block_screen(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store a Bloom filter of all block lists, and run the exact check only on messages that match it.

    The filter has no false negatives and a false positive rate well under 1%. Returns the candidate
    messages, with the result of the exact check in `blocked`.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    block_table = rule_table(workspace.tables["block_log"])
    bloom_filter = workspace.store(
        "screen", sketches.build_block_bloom_filter(block_table)
    )
    messages = get_complete_messages(workspace.tables["messages"]).select(
        "seq", "author", "recipient"
    )
    return mark_blocked(
        sketches.filter_possibly_blocked(messages, bloom_filter), block_table
    )
