"""Sessionization per user pair and repeat-offence detection per author.

Both first pre-aggregate each key's messages into a few rows per time bucket. Only those rows, whose count
is bounded by the time range, are sorted across the whole key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from chatsieve.functions import named_exprs
from chatsieve.functions.clock import DAY, HOUR, MICROS_PER_SECOND, MINUTE, slot
from chatsieve.operators.ordering import partition_by_range

SESSION_GAP_SECONDS = 30 * MINUTE
STRIKE_WINDOW_SECONDS = DAY


def to_single_message_sessions(messages: DataFrame) -> DataFrame:
    """Convert each message to a single-message session. Requires a `flagged` column."""
    return messages.selectExpr(
        "least(author, recipient) AS user_a",
        "greatest(author, recipient) AS user_b",
        "ts AS first_ts",
        "ts AS last_ts",
        "1L AS n_messages",
        "if(flagged, 1L, 0L) AS n_flagged",
        "if(flagged, struct(ts, seq, author), NULL) AS first_offence",
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge a user pair's sessions that overlap or are at most `SESSION_GAP_SECONDS` apart."""
    aggregations = named_exprs(
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        n_messages="sum(n_messages)",
        n_flagged="sum(n_flagged)",
        first_offence="min(first_offence)",
    )
    window_prefix = "PARTITION BY user_a, user_b ORDER BY first_ts ROWS BETWEEN UNBOUNDED PRECEDING AND"
    gap_micros_sql = f"unix_micros(first_ts) - unix_micros(max(last_ts) OVER ({window_prefix} 1 PRECEDING))"
    return (
        sessions.groupBy(
            "user_a", "user_b", slot("first_ts", SESSION_GAP_SECONDS).alias("slot")
        )
        .agg(*aggregations)
        .selectExpr(
            "*",
            f"{gap_micros_sql} > {SESSION_GAP_SECONDS * MICROS_PER_SECOND} AS begins",
        )
        .selectExpr(
            "*", f"count_if(begins) OVER ({window_prefix} CURRENT ROW) AS session_no"
        )
        .groupBy("user_a", "user_b", "session_no")
        .agg(*aggregations)
        .drop("session_no")
    )


def find_third_strike_alerts(strikes: DataFrame) -> DataFrame:
    """Return an alert for every three consecutive unused strikes (author, ts, seq) within a day.

    An alert consumes its three strikes, so whether a strike triggers one depends on all earlier strikes.
    However, within a chunk (`stretch`) of at most an hour, every third strike after the first alert also
    triggers one, and the first alert depends only on the number of unused strikes (0, 1 or 2) carried into
    the chunk. Only that count is propagated across an author's chunks, so the strikes stay distributed.
    """
    chunk_key = struct(slot("ts", HOUR).alias("hour"), "_range")
    chunk_window = "PARTITION BY author, stretch ORDER BY ts, seq"
    ranked_strikes = (
        partition_by_range(
            strikes.select("author", "ts", "seq"), ["author", "ts", "seq"]
        )
        .select("author", "ts", "seq", chunk_key.alias("stretch"))
        .selectExpr(
            "*",
            f"row_number() OVER ({chunk_window}) AS place",
            f"lag(seq, 2) OVER ({chunk_window}) AS two_back",
            f"lead(seq, 2) OVER ({chunk_window}) AS two_ahead",
        )
    )
    return (
        ranked_strikes.join(
            _find_alerting_chunks(_summarize_strike_chunks(ranked_strikes)),
            ["author", "stretch"],
        )
        .filter("place >= first_alert AND (place - first_alert) % 3 = 0")
        .selectExpr(
            "seq",
            "author",
            "ts",
            "CASE place WHEN 1 THEN opener_1 WHEN 2 THEN opener_2 ELSE two_back END AS first_seq",
            "alerts_before + (place - first_alert) div 3 + 1 AS alert_no",
        )
    )


def _summarize_strike_chunks(ranked_strikes: DataFrame) -> DataFrame:
    """Return the strike count `n`, `opener_1` and `opener_2` for each chunk.

    `opener_i` is the `seq` of the strike two positions before the chunk's i-th strike, or null if that
    strike is outside the strike window. Computing it requires only the first two and last two strikes of
    each chunk.
    """
    lagged_strike_sql = (
        "lag(struct(ts, seq), 2) OVER (PARTITION BY author ORDER BY ts, seq)"
    )
    within_window_sql = f"unix_micros(ts) - unix_micros(earlier.ts) <= {STRIKE_WINDOW_SECONDS * MICROS_PER_SECOND}"
    opener_exprs = {
        f"opener_{i}": f"max(if(place = {i} AND {within_window_sql}, earlier.seq, NULL))"
        for i in (1, 2)
    }
    return (
        ranked_strikes.filter("two_back IS NULL OR two_ahead IS NULL")
        .selectExpr("*", f"{lagged_strike_sql} AS earlier")
        .groupBy("author", "stretch")
        .agg(*named_exprs(n="max(place)", **opener_exprs))
    )


def _find_alerting_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunks that trigger an alert, with the `first_alert` position and the `alerts_before` count."""

    def build_first_alert_sql(unused_count: str) -> str:
        return f"""CASE WHEN {unused_count} = 2 AND s.opener_1 IS NOT NULL THEN 1
                        WHEN {unused_count} >= 1 AND s.opener_2 IS NOT NULL THEN 2 ELSE 3 END"""

    def build_carryover_sql(unused_count: str) -> str:
        first_alert_sql = build_first_alert_sql(unused_count)
        return f"if(s.n < {first_alert_sql}, least({unused_count} + s.n, 2), (s.n - {first_alert_sql}) % 3)"

    # Summarize each week as a transition table from its initial to its final count of unused strikes.
    transitions_sql = f"transform(array(0, 1, 2), entry -> aggregate(line, entry, (held, s) -> {build_carryover_sql('held')}))"
    prior_weeks_window = "PARTITION BY author ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    initial_state_sql = f"aggregate(collect_list({transitions_sql}) OVER ({prior_weeks_window}), 0, (held, leaves) -> leaves[held])"
    chunk_states_sql = f"aggregate(line, array(entry), (held, s) -> array_append(held, {build_carryover_sql('element_at(held, -1)')}))"
    running_total_sql = "sum(alerts) OVER (PARTITION BY author ORDER BY stretch)"
    return (
        chunks.groupBy("author", expr(f"stretch.hour div {7 * DAY // HOUR} AS week"))
        .agg(
            expr(
                "sort_array(collect_list(struct(stretch, n, opener_1, opener_2))) AS line"
            )
        )
        .selectExpr("author", "line", f"{initial_state_sql} AS entry")
        .selectExpr(
            "author", f"inline(arrays_zip(line, {chunk_states_sql})) AS (s, unused)"
        )
        .selectExpr(
            "author", "s.*", f"{build_first_alert_sql('unused')} AS first_alert"
        )
        .filter("n >= first_alert")
        .selectExpr("*", "(n - first_alert) div 3 + 1 AS alerts")
        .selectExpr("*", f"{running_total_sql} - alerts AS alerts_before")
    )
