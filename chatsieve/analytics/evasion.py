"""Block evasion detection: finds likely alternate accounts of blocked authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, size

from chatsieve.functions import named_exprs
from chatsieve.functions.lists import distinct_list_names
from chatsieve.operators.blocking import LONG_LIST_THRESHOLD, get_block_edges
from chatsieve.operators.history import rule_versions
from chatsieve.operators.intervals import IntervalLookup
from chatsieve.operators.joins import join_skewed, join_tiled
from chatsieve.operators.moderation import get_complete_messages
from chatsieve.sources.scratch import materialize

_SUSPECT_KEY_COLUMNS = ["suspect", "blocked_author"]


def find_evasion_suspects(
    messages: DataFrame,
    block_log: DataFrame,
    min_shared: int = 3,
    long_list: int = LONG_LIST_THRESHOLD,
) -> DataFrame:
    """Return accounts for which at least half of the recipients had blocked the same other author.

    Block lists are evaluated as of the account's first message. If an account has too few long lists to
    reach the threshold on their own, they are only probed for the candidates found on its short lists.
    This avoids exploding a popular recipient's long list for every sender.
    """
    threshold_sql = f"greatest({min_shared}, n_recipients / 2)"
    lists = materialize(
        _get_recipient_lists_at_first_message(messages, block_log, min_shared), "lists"
    )
    list_counts = lists.groupBy("suspect").agg(
        *named_exprs(n_lists="count(*)", n_long=f"count_if(size > {long_list})")
    )
    lists = join_skewed(
        lists, list_counts, ["suspect"], where=f"n_lists >= {threshold_sql}"
    )
    is_probed = expr(f"size > {long_list} AND n_long < {threshold_sql}")

    entries = get_block_edges(block_log, "seq").selectExpr(
        "seq AS list_id", "author AS blocked_author"
    )
    candidates = (
        join_tiled(lists.filter(~is_probed), entries, "list_id", "suspect")
        .filter("suspect <> blocked_author")
        .groupBy(*_SUSPECT_KEY_COLUMNS, "first_ts", "n_recipients", "n_long")
        .agg(count("*").alias("n_expanded"))
        .filter(f"n_expanded + n_long >= {threshold_sql}")
    )
    probe_counts = (
        join_skewed(
            lists.filter(is_probed).select("suspect", "list_id"),
            candidates,
            ["suspect"],
        )
        .join(entries, ["list_id", "blocked_author"], "left_semi")
        .groupBy(*_SUSPECT_KEY_COLUMNS)
        .agg(count("*").alias("n_probed"))
    )
    return (
        candidates.join(probe_counts, _SUSPECT_KEY_COLUMNS, "left")
        .selectExpr(
            *_SUSPECT_KEY_COLUMNS,
            "first_ts",
            "n_recipients",
            "n_expanded + coalesce(n_probed, 0) AS n_shared",
        )
        .filter(f"n_shared >= {threshold_sql}")
    )


def _get_recipient_lists_at_first_message(
    messages: DataFrame, block_log: DataFrame, min_recipients: int
) -> DataFrame:
    """For each author (`suspect`), return their recipients' non-empty block lists as of the author's first message."""
    contacts = (
        get_complete_messages(messages)
        .groupBy(expr("author AS suspect"), "recipient")
        .agg(F.min("ts").alias("ts"))
    )
    accounts = (
        contacts.groupBy("suspect")
        .agg(*named_exprs(first_ts="min(ts)", n_recipients="count(*)"))
        .filter(f"n_recipients >= {min_recipients}")
    )
    versions = (
        rule_versions(block_log)
        .withColumn("size", size(distinct_list_names("rule_value")))
        .selectExpr(
            "rule_key AS recipient", "valid_from", "valid_to", "seq AS list_id", "size"
        )
    )
    contacts = join_skewed(contacts.drop("ts"), accounts, ["suspect"])
    recipient_lists = IntervalLookup(versions, ["recipient"]).attach(
        contacts, "first_ts"
    )
    return recipient_lists.filter("size > 0").drop("recipient")
