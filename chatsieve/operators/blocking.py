"""Applies block lists. Blocking is one-way and requires an exact match on the full name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, expr

from chatsieve.functions.lists import split_list_items, distinct_list_names
from chatsieve.operators.joins import join_skewed

PAIR_COLUMNS = ["recipient", "author"]

# Jobs whose cost grows with list length handle lists longer than this separately.
LONG_LIST_THRESHOLD = 64


def get_blocked_pairs(block_table: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per (recipient, author) pair in which the recipient blocks the author.

    Using the pair as the join key distributes a high-volume recipient's messages by author and avoids a
    list scan per message. The result grows with the number of users, so it never gets a broadcast hint.
    """
    authors = explode(array_distinct(split_list_items("rule_value")))
    return block_table.select(
        expr("rule_key AS recipient"), authors.alias("author"), *extra_columns
    )


def get_block_edges(block_rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the block graph's edges: one row per `user_name` and distinct non-empty author on their list."""
    authors = explode(distinct_list_names("rule_value"))
    return block_rows.filter("rule_key IS NOT NULL").select(
        expr("rule_key AS user_name"), authors.alias("author"), *extra_columns
    )


def drop_blocked(messages: DataFrame, block_table: DataFrame) -> DataFrame:
    """Drop messages whose recipient blocks the author. A null name is never blocked."""
    return drop_blocked_pairs(messages, get_blocked_pairs(block_table))


def drop_blocked_pairs(messages: DataFrame, blocked_pairs: DataFrame) -> DataFrame:
    """Like `drop_blocked`, but takes precomputed pairs from `get_blocked_pairs`."""
    return join_skewed(messages, blocked_pairs, PAIR_COLUMNS, "left_anti")


def mark_blocked(df: DataFrame, block_table: DataFrame) -> DataFrame:
    """Add a boolean `blocked` column to a DataFrame with `author` and `recipient` columns."""
    blocked_pairs = get_blocked_pairs(block_table).selectExpr("*", "true AS _listed")
    return join_skewed(df, blocked_pairs, PAIR_COLUMNS, "left").select(
        *df.columns, expr("_listed IS NOT NULL AS blocked")
    )


def blocked_users_for(users: DataFrame, block_table: DataFrame) -> DataFrame:
    """Add `has_list` and `blocked_users` for each `user_name`. The array is empty if the user has no list."""
    block_lists = block_table.selectExpr("rule_key AS user_name", "rule_value AS _list")
    return join_skewed(users, block_lists, ["user_name"], "left").select(
        *users.columns,
        expr("_list IS NOT NULL AS has_list"),
        split_list_items("_list").alias("blocked_users"),
    )
