"""Per-author and per-recipient moderation reports under the current rules."""

from pyspark.sql import DataFrame

from chatsieve.functions import named_exprs
from chatsieve.operators.blocking import drop_blocked, mark_blocked
from chatsieve.operators.masking import build_banned_word_index, mask_words
from chatsieve.operators.moderation import get_complete_messages
from chatsieve.operators.ordering import top_per_group
from chatsieve.operators.rules import rule_table


def aggregate_pair_traffic(
    messages: DataFrame, block_log: DataFrame, word_log: DataFrame
) -> DataFrame:
    """Aggregate messages by (author, recipient) under the current rules, as input to the user reports.

    Aggregating before the join with the block lists prevents high-volume pairs from skewing that join.
    """
    pair_stats = (
        build_banned_word_index(word_log)
        .flag(get_complete_messages(messages))
        .groupBy("author", "recipient")
        .agg(
            *named_exprs(
                n_messages="count(*)",
                n_flagged="count_if(flagged)",
                last_ts="max(ts)",
                last_flagged_ts="max(if(flagged, ts, NULL))",
            )
        )
    )
    return mark_blocked(pair_stats, rule_table(block_log))


def author_scorecard(traffic: DataFrame) -> DataFrame:
    """Summarize sent, blocked and masked messages per author from `aggregate_pair_traffic` output."""
    return traffic.groupBy("author").agg(
        *named_exprs(
            n_sent="sum(n_messages)",
            n_blocked="sum(if(blocked, n_messages, 0))",
            n_masked="sum(if(blocked, 0, n_flagged))",
            n_recipients="count(*)",
            n_blocking_recipients="count_if(blocked)",
            moderated_share="sum(if(blocked, n_messages, n_flagged)) / sum(n_messages)",
            last_moderated_ts="max(if(blocked, last_ts, last_flagged_ts))",
        )
    )


def compute_recipient_exposure(traffic: DataFrame) -> DataFrame:
    """Count each recipient's blocked and delivered flagged messages, and find the top sender of the latter."""
    exposure_condition = "NOT blocked AND n_flagged > 0"
    return (
        traffic.groupBy("recipient")
        .agg(
            *named_exprs(
                n_addressed="sum(n_messages)",
                n_shielded="sum(if(blocked, n_flagged, 0))",
                n_exposed="sum(if(blocked, 0, n_flagged))",
                worst_author=f"min(if({exposure_condition}, struct(-n_flagged, author), NULL)).author",
                n_from_worst="max(if(blocked, 0, n_flagged))",
            )
        )
        .filter("n_shielded + n_exposed > 0")
    )


def build_inboxes(
    messages: DataFrame, block_log: DataFrame, word_log: DataFrame, size: int = 20
) -> DataFrame:
    """Return the latest `size` delivered messages per recipient. Masking runs only on the selected rows."""
    delivered = drop_blocked(get_complete_messages(messages), rule_table(block_log))
    latest_messages = top_per_group(delivered, ["recipient"], "ts DESC, seq DESC", size)
    return mask_words(
        latest_messages.select("recipient", "place", "seq", "ts", "author", "message"),
        rule_table(word_log),
    )
