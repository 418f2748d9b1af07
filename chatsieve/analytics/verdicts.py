"""Reports on moderation verdicts over time: per day, and before and after each block."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from chatsieve.functions import named_exprs
from chatsieve.functions.clock import MICROS_PER_SECOND, utc_day
from chatsieve.operators.blocking import PAIR_COLUMNS, get_blocked_pairs
from chatsieve.operators.history import (
    build_block_history,
    active_entries_sql,
    build_rule_histories,
    build_unblocked_periods,
)
from chatsieve.operators.intervals import IntervalLookup
from chatsieve.operators.joins import join_skewed
from chatsieve.operators.masking import build_banned_word_index
from chatsieve.operators.moderation import get_complete_messages, judge, judge_as_of
from chatsieve.operators.ordering import top_per_group
from chatsieve.sources.scratch import materialize


def summarize_moderation(
    messages: DataFrame, block_log: DataFrame, word_log: DataFrame
) -> DataFrame:
    """Count verdicts under point-in-time rules, per UTC day and overall (period 'all')."""
    verdicts = ("rejected", "blocked", "masked", "clean")
    count_exprs = {
        "n_messages": "count(*)",
        **{f"n_{v}": f"count_if(verdict = '{v}')" for v in verdicts},
    }
    offender_col = expr(
        "if(verdict IN ('blocked', 'masked'), author, NULL) AS offender"
    )
    counts_by_offender = (
        judge_as_of(messages, block_log, word_log)
        .groupBy(utc_day().alias("day"), offender_col)
        .agg(*named_exprs(**count_exprs))
        .selectExpr("*", "explode(array(string(day), 'all')) AS period")
    )
    # Ensure the overall row exists even when there are no messages.
    overall_row = messages.sparkSession.sql("SELECT 'all' AS period")
    total_exprs = {name: f"coalesce(sum({name}), 0)" for name in count_exprs}
    return (
        counts_by_offender.unionByName(overall_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(*named_exprs(**total_exprs, n_offenders="count(DISTINCT offender)"))
    )


def find_blocked_attempts(messages: DataFrame, block_log: DataFrame) -> DataFrame:
    """Find pairs whose author wrote while blocked, and count deliveries before and after the first attempt."""
    sent_messages = get_complete_messages(messages).select("author", "recipient", "ts")
    blocked_attempts = (
        build_block_history(block_log)
        .attach(sent_messages)
        .filter("block_seq IS NOT NULL")
        .withColumn("day", utc_day())
        .groupBy("author", "recipient")
        .agg(
            *named_exprs(
                n_blocked="count(*)",
                n_days="count(DISTINCT day)",
                first_ts="min(ts)",
                last_ts="max(ts)",
            )
        )
    )
    # No message before first_ts is blocked, so deliveries can be counted without a second history lookup.
    return (
        join_skewed(sent_messages, blocked_attempts, PAIR_COLUMNS)
        .groupBy(*blocked_attempts.columns)
        .agg(
            *named_exprs(
                n_delivered_before="count_if(ts < first_ts)",
                n_delivered_after="count_if(ts >= first_ts) - n_blocked",
            )
        )
    )


def summarize_unblock_outcomes(
    messages: DataFrame, block_log: DataFrame, word_log: DataFrame
) -> DataFrame:
    """Summarize the messages an author sent a user between each unblock and the next block, if any.

    A message is flagged if it contains a currently banned word.
    """
    unblocked_periods = materialize(
        build_unblocked_periods(block_log), "reprieves"
    ).selectExpr("*", "valid_from AS unblocked_ts")
    sent_messages = get_complete_messages(messages).selectExpr(
        "recipient AS user_name", "author", "ts", "message"
    )
    post_unblock = (
        IntervalLookup(unblocked_periods, ["user_name", "author"])
        .attach(sent_messages)
        .filter("unblocked_ts IS NOT NULL")
    )
    join_keys = ["user_name", "author", "unblocked_ts"]
    agg_exprs = named_exprs(
        n_messages="count(*)",
        n_flagged="count_if(flagged)",
        relapse_ts="min(if(flagged, ts, NULL))",
    )
    return (
        unblocked_periods.selectExpr(*join_keys, "valid_to AS reblocked_ts")
        .join(
            build_banned_word_index(word_log)
            .flag(post_unblock)
            .groupBy(*join_keys)
            .agg(*agg_exprs),
            join_keys,
            "left",
        )
        .fillna(0)
    )


def compute_staleness_cost(
    messages: DataFrame,
    block_log: DataFrame,
    word_log: DataFrame,
    lags: Sequence[int] = (5, 60, 3600, 86400),
) -> DataFrame:
    """Count the messages that would get the wrong verdict if the rule tables lagged by each of `lags` seconds."""
    lag_array = f"array({', '.join(map(str, lags))})"

    def lagged_ts_sql(seconds: str) -> str:
        return f"timestamp_micros(unix_micros(ts) - {seconds} * {MICROS_PER_SECOND}L)"

    block_history, word_history = build_rule_histories(block_log, word_log)
    message_flags = (
        word_history.find(get_complete_messages(messages))
        .selectExpr(
            *PAIR_COLUMNS,
            "ts",
            "filter(found, e -> contains(message, e.word)) AS present",
        )
        .selectExpr(
            *PAIR_COLUMNS,
            "ts",
            f"size({active_entries_sql('present')}) > 0 AS flagged",
            f"transform({lag_array}, s -> size({active_entries_sql('present', lagged_ts_sql('s'))}) > 0) AS stale",
        )
    )
    # A verdict can only change if the pair was ever blocked or the message's flag depends on the lag.
    ever_blocked = (
        get_blocked_pairs(block_log).distinct().selectExpr("*", "true AS ever_blocked")
    )
    candidates = join_skewed(message_flags, ever_blocked, PAIR_COLUMNS, "left").filter(
        "ever_blocked OR array_contains(stale, NOT flagged)"
    )
    candidates_by_lag = block_history.attach(candidates).selectExpr(
        *PAIR_COLUMNS,
        "ts",
        "flagged",
        "block_seq IS NOT NULL AS blocked",
        f"inline(arrays_zip({lag_array}, stale)) AS (lag_seconds, was_flagged)",
    )
    # Ensure each lag has a row even when there are no messages.
    lag_rows = messages.sparkSession.sql(f"SELECT explode({lag_array}) AS lag_seconds")
    return (
        block_history.attach(candidates_by_lag, lagged_ts_sql("lag_seconds"))
        .selectExpr("*", "block_seq IS NOT NULL AS was_blocked")
        .unionByName(lag_rows, allowMissingColumns=True)
        .groupBy("lag_seconds")
        .agg(
            *named_exprs(
                n_leaked="count_if(blocked AND NOT was_blocked)",
                n_lost="count_if(was_blocked AND NOT blocked)",
                n_unmasked="count_if(NOT (blocked OR was_blocked) AND flagged AND NOT was_flagged)",
                n_overmasked="count_if(NOT (blocked OR was_blocked) AND was_flagged AND NOT flagged)",
            )
        )
    )


def sample_for_review(
    messages: DataFrame,
    block_log: DataFrame,
    word_log: DataFrame,
    reviews: DataFrame,
    size: int = 20,
) -> DataFrame:
    """Draw a deterministic sample of unreviewed messages, stratified by UTC day and verdict.

    `weight` is the sampling weight: the number of messages that each sampled row represents.
    """
    verdicts = judge(messages, block_log, word_log).select(
        "seq", utc_day().alias("day"), "verdict"
    )
    unreviewed = materialize(
        verdicts.join(reviews.select("seq").distinct(), "seq", "left_anti"), "strata"
    )
    stratum_sizes = unreviewed.groupBy("day", "verdict").agg(
        count("*").alias("stratum_size")
    )
    return (
        top_per_group(unreviewed, ["day", "verdict"], "md5(string(seq)), seq", size)
        .join(stratum_sizes, ["day", "verdict"])
        .select("seq", "day", "verdict", "stratum_size")
        .withColumn("weight", expr(f"stratum_size / least(stratum_size, {size})"))
    )
