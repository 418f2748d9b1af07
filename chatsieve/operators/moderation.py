"""Core moderation: drop messages whose author is blocked by the recipient, then mask the rest."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chatsieve.concurrency import run_concurrently
from chatsieve.errors import BadRecordError, OnError, validate_on_error
from chatsieve.functions import named_exprs
from chatsieve.operators.blocking import (
    PAIR_COLUMNS,
    get_blocked_pairs,
    drop_blocked,
    mark_blocked,
)
from chatsieve.operators.history import active_entries_sql, build_rule_histories
from chatsieve.operators.joins import split_by_bloom_filter
from chatsieve.operators.masking import build_banned_word_index, mask_words, masked
from chatsieve.operators.matching import WordIndex
from chatsieve.operators.rules import rule_table
from chatsieve.schemas import MESSAGE_FIELDS
from chatsieve.sources.versioned import VersionedTable

IS_COMPLETE_SQL = " AND ".join(f"{name} IS NOT NULL" for name in MESSAGE_FIELDS)

_NULL_FIELDS_SQL = ", ".join(
    f"if({name} IS NULL, 'null {name}', NULL)" for name in MESSAGE_FIELDS
)
_REJECTION_REASON_SQL = f"concat_ws(', ', {_NULL_FIELDS_SQL})"

_VERDICT_SQL = f"""CASE WHEN NOT ({IS_COMPLETE_SQL}) THEN 'rejected' WHEN blocked THEN 'blocked'
                    WHEN flagged THEN 'masked' ELSE 'clean' END"""


def get_complete_messages(
    messages: DataFrame, on_error: OnError = "quarantine"
) -> DataFrame:
    """Return the messages with a non-null author, text and recipient.

    In "quarantine" mode the others are filtered out (see `get_incomplete_messages`). In "fail" mode they
    raise `BadRecordError`.
    """
    validate_on_error(on_error)
    if on_error == "quarantine":
        return messages.filter(IS_COMPLETE_SQL)
    invalid_row = get_incomplete_messages(messages).select("seq", "reason").first()
    if invalid_row:
        raise BadRecordError(
            f"message {invalid_row.seq} cannot be moderated: {invalid_row.reason}"
        )
    return messages


def get_incomplete_messages(messages: DataFrame) -> DataFrame:
    """Return the messages with a null required field, adding a rejection `reason` column."""
    return messages.filter(f"NOT ({IS_COMPLETE_SQL})").withColumn(
        "reason", expr(_REJECTION_REASON_SQL)
    )


def _validate_messages(
    messages: DataFrame, on_error: OnError, quarantine: VersionedTable | None
) -> DataFrame:
    valid_df = get_complete_messages(messages, on_error)
    if quarantine:
        quarantine.append(get_incomplete_messages(messages))
    return valid_df


def moderate(
    messages: DataFrame,
    block_log: DataFrame,
    word_log: DataFrame,
    on_error: OnError = "quarantine",
    quarantine: VersionedTable | None = None,
) -> DataFrame:
    """Drop blocked messages and mask the rest using the current rules. Other columns pass through.

    Messages with a null field are appended to `quarantine` with the rejection reason, or skipped if no
    quarantine table is given.
    """
    delivered_df = drop_blocked(
        _validate_messages(messages, on_error, quarantine), rule_table(block_log)
    )
    return mask_words(delivered_df, rule_table(word_log))


def backfill(
    messages: DataFrame,
    block_log: DataFrame,
    word_log: DataFrame,
    delivered: VersionedTable,
    quarantine: VersionedTable,
    on_error: OnError = "quarantine",
) -> None:
    """Write the output of `moderate` to `delivered` and incomplete messages to `quarantine`, overwriting both."""
    moderated_df = moderate(messages, block_log, word_log, on_error)
    rejected_df = get_incomplete_messages(messages)
    run_concurrently(
        lambda: delivered.replace(moderated_df), lambda: quarantine.replace(rejected_df)
    )


def moderate_as_of(
    messages: DataFrame,
    block_log: DataFrame,
    word_log: DataFrame,
    on_error: OnError = "quarantine",
    quarantine: VersionedTable | None = None,
) -> DataFrame:
    """Like `moderate`, but apply the rules that were active at each message's `ts`."""
    messages = _validate_messages(messages, on_error, quarantine)
    block_history, word_history = build_rule_histories(block_log, word_log)
    candidates_df = word_history.find(
        block_history.attach(messages).filter("block_seq IS NULL"), into="_found"
    )
    masked_text = expr(masked("message", active_entries_sql("_found")))
    return candidates_df.withColumn("message", masked_text).select(*messages.columns)


def screened(
    operator: Callable[..., DataFrame],
    messages: DataFrame,
    block_log: DataFrame,
    word_log: DataFrame,
) -> DataFrame:
    """Run `moderate` or `moderate_as_of` with a Bloom prefilter, replacing a full shuffle with a second scan.

    Most authors have never been on their recipient's block list, so their messages can skip the block list join.
    """
    maybe_blocked_df, never_blocked_df = split_by_bloom_filter(
        messages, get_blocked_pairs(block_log), PAIR_COLUMNS
    )
    return operator(maybe_blocked_df, block_log, word_log).unionByName(
        operator(never_blocked_df, block_log.limit(0), word_log)
    )


def with_verdict(
    messages: DataFrame, block_table: DataFrame, word_index: WordIndex
) -> DataFrame:
    """Add the `blocked`, `flagged` (text contains a banned word) and `verdict` columns.

    Verdicts in order of precedence are 'rejected' (a null field), 'blocked', 'masked' and 'clean'.
    The text is searched before the join, so callers that drop the text column avoid shuffling it.
    """
    return mark_blocked(word_index.flag(messages), block_table).withColumn(
        "verdict", expr(_VERDICT_SQL)
    )


def judge(messages: DataFrame, block_log: DataFrame, word_log: DataFrame) -> DataFrame:
    """Apply `with_verdict` to the complete messages using the current rules."""
    return with_verdict(
        get_complete_messages(messages),
        rule_table(block_log),
        build_banned_word_index(word_log),
    )


def judge_as_of(
    messages: DataFrame, block_log: DataFrame, word_log: DataFrame
) -> DataFrame:
    """Add the `verdict` as of each message's timestamp, along with the rules that caused it.

    `block_seq` identifies the log row that blocked the message, and `words` is the sorted array of
    banned words that caused it to be masked.
    """
    matched_words_sql = (
        f"filter({active_entries_sql('_found')}.word, word -> contains(message, word))"
    )
    block_history, word_history = build_rule_histories(block_log, word_log)
    searched_df = (
        word_history.find(messages, into="_found")
        .withColumn("_words", expr(f"sort_array(array_distinct({matched_words_sql}))"))
        .drop("_found")
    )
    return (
        block_history.attach(searched_df)
        .selectExpr(
            "*", "block_seq IS NOT NULL AS blocked", "size(_words) > 0 AS flagged"
        )
        .withColumn("verdict", expr(_VERDICT_SQL))
        .select(
            *messages.columns,
            "verdict",
            *named_exprs(
                block_seq="if(verdict = 'blocked', block_seq, NULL)",
                words="if(verdict = 'masked', _words, array())",
            ),
        )
    )
