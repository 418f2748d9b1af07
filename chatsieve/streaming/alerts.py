"""Streaming alerts for message floods, pile-ons and repeat offenders.

Each job stores a few columns per message as state. A micro-batch re-evaluates only the windows or
authors that it affects, and upserts the resulting alerts by key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, unix_date
from pyspark.sql.streaming import StreamingQuery

from chatsieve.functions import named_exprs
from chatsieve.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    time_bucket_start,
    utc_day,
)
from chatsieve.operators.conversations import (
    STRIKE_WINDOW_SECONDS,
    find_third_strike_alerts,
)
from chatsieve.operators.joins import join_skewed
from chatsieve.operators.matching import WordIndex
from chatsieve.operators.moderation import get_complete_messages
from chatsieve.operators.ordering import get_latest_records, top_per_group
from chatsieve.sources.scratch import materialize
from chatsieve.sources.versioned import BatchId, MergeOnReadTable
from chatsieve.streaming.batches import start_foreach_batch
from chatsieve.streaming.memory import DayIndexedTable, with_adjacent_days

# Slide interval of the flood windows. Each window is two intervals long.
FLOOD_STEP_SECONDS = 5 * MINUTE

_FLOOD_KEY = ["author", "window_start"]
_PILE_ON_KEY = ["recipient", "hour_start"]


class AlertTable(MergeOnReadTable):
    """An alert table that keeps the row from the latest batch for each key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str]):
        super().__init__(
            spark,
            path,
            f"{schema}, batch_no bigint",
            lambda df: get_latest_records(df, keys, ["batch_no"]),
        )

    def upsert(self, alerts: DataFrame, batch: BatchId) -> None:
        self.append(alerts.selectExpr("*", f"{batch.number}L AS batch_no"), batch)

    def read(self, version: int | None = None) -> DataFrame:
        return super().read(version).drop("batch_no")


def _union_matching_history(
    new: DataFrame, history: DataFrame, keys: list[str]
) -> DataFrame:
    """Union the new rows with the historical rows that match them on `keys`."""
    return new.unionByName(
        join_skewed(history, new.select(*keys).distinct(), keys, "left_semi")
    )


def open_flood_table(spark: SparkSession, path: str) -> AlertTable:
    """Open the output table for `alert_on_floods`."""
    schema = "author string, window_start timestamp, n_messages bigint, n_recipients bigint, n_texts bigint"
    return AlertTable(spark, path, schema, _FLOOD_KEY)


def alert_on_floods(
    messages: DataFrame,
    alerts: AlertTable,
    progress: str,
    interval: str | None = None,
    min_messages: int = 20,
    min_recipients: int = 10,
) -> StreamingQuery:
    """Alert on authors who send many messages to many recipients within one sliding window."""
    state_table = DayIndexedTable(messages.sparkSession, f"{progress}/facts")

    def assign_windows(df: DataFrame) -> DataFrame:
        previous_start = f"timestamp_seconds(unix_seconds(ts) - {FLOOD_STEP_SECONDS})"
        return df.selectExpr(
            "*", f"explode(array(ts, {previous_start})) AS window_start"
        )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        projected = get_complete_messages(batch_df).select(
            time_bucket_start("ts", FLOOD_STEP_SECONDS).alias("ts"),
            "author",
            "recipient",
            expr("unhex(sha2(message, 256)) AS digest"),
        )
        version = state_table.append(projected, batch)
        history = state_table.on_days(
            with_adjacent_days(state_table.days(version)), version - 1
        )
        windows = _union_matching_history(
            assign_windows(state_table.added(version)),
            assign_windows(history),
            _FLOOD_KEY,
        )
        # Distinct counts are expensive, so prefilter with a plain count to the few windows that can alert.
        candidate_windows = (
            windows.groupBy(*_FLOOD_KEY).count().filter(f"count >= {min_messages}")
        )
        counts = (
            join_skewed(windows, candidate_windows, _FLOOD_KEY, "left_semi")
            .groupBy(*_FLOOD_KEY)
            .agg(
                *named_exprs(
                    n_messages="count(*)",
                    n_recipients="count(DISTINCT recipient)",
                    n_texts="count(DISTINCT digest)",
                )
            )
        )
        alerts.upsert(counts.filter(f"n_recipients >= {min_recipients}"), batch)

    return start_foreach_batch(messages, process_batch, progress, interval, alerts)


def open_pile_on_table(spark: SparkSession, path: str) -> AlertTable:
    """Open the output table for `alert_on_pile_ons`."""
    schema = "recipient string, hour_start timestamp, n_authors bigint, n_flagged bigint, n_messages bigint"
    return AlertTable(spark, path, schema, _PILE_ON_KEY)


def alert_on_pile_ons(
    messages: DataFrame,
    banned: WordIndex,
    alerts: AlertTable,
    progress: str,
    interval: str | None = None,
    min_authors: int = 3,
) -> StreamingQuery:
    """Alert when several authors send banned words to one recipient within a UTC clock hour."""
    state_table = DayIndexedTable(messages.sparkSession, f"{progress}/facts")

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        offender = expr("if(flagged, author, NULL) AS offender")
        partial_counts = (
            banned.flag(get_complete_messages(batch_df))
            .groupBy("recipient", time_bucket_start("ts", HOUR).alias("ts"), offender)
            .agg(count("*").alias("n"))
        )
        version = state_table.append(partial_counts, batch)
        history = state_table.on_days(state_table.days(version), version - 1)
        counts = (
            _union_matching_history(
                state_table.added(version), history, ["recipient", "ts"]
            )
            .groupBy("recipient", expr("ts AS hour_start"))
            .agg(
                *named_exprs(
                    n_authors="count(DISTINCT offender)",
                    n_flagged="sum(if(offender IS NULL, 0, n))",
                    n_messages="sum(n)",
                )
            )
        )
        alerts.upsert(counts.filter(f"n_authors >= {min_authors}"), batch)

    return start_foreach_batch(messages, process_batch, progress, interval, alerts)


def open_offender_table(spark: SparkSession, path: str) -> AlertTable:
    """Open the output table for `alert_on_repeat_offenders`."""
    schema = (
        "seq bigint, author string, ts timestamp, first_seq bigint, alert_no bigint"
    )
    return AlertTable(spark, path, schema, ["author", "alert_no"])


def alert_on_repeat_offenders(
    messages: DataFrame,
    banned: WordIndex,
    alerts: AlertTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Alert on an author's third message with banned words within a day, then reset the strike count.

    Per-author state holds the alert count, the latest strike timestamp, and the open strikes not yet part
    of an alert. Historical strikes and alerts are read only for authors with a late-arriving strike.
    """
    spark = messages.sparkSession
    strikes = DayIndexedTable(spark, f"{progress}/strikes")
    schema = "author string, n_alerts bigint, last_ts timestamp, open array<struct<ts: timestamp, seq: bigint>>"
    state_table = AlertTable(spark, f"{progress}/resume-points", schema, ["author"])

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        flagged = banned.flag(get_complete_messages(batch_df)).filter("flagged")
        version = strikes.append(flagged.select("author", "ts", "seq"), batch)
        if state_table.has(batch) or not strikes.days(version):
            return
        new_strikes = strikes.added(version)
        affected = (
            new_strikes.groupBy("author")
            .agg(F.min("ts").alias("since"))
            .join(state_table.read(), "author", "left")
        )
        affected = materialize(
            affected.withColumn("late", expr("(since <= last_ts) IS TRUE")), "touched"
        )
        on_time = affected.filter("NOT late")
        late = affected.filter("late").select("author", "since")
        candidate_strikes = on_time.selectExpr(
            "author", "n_alerts", "inline(open)"
        ).unionByName(
            join_skewed(new_strikes, on_time.select("author", "n_alerts"), ["author"])
        )
        (first_day,) = late.agg(F.min(unix_date(utc_day("since")))).first()
        if first_day is not None:
            candidate_strikes = candidate_strikes.unionByName(
                _unsettled(late, strikes.from_day(first_day - 1), alerts.read())
            )
        candidate_strikes = materialize(
            candidate_strikes.fillna(0, ["n_alerts"]), "counted"
        )
        authors = candidate_strikes.groupBy("author").agg(
            *named_exprs(n_alerts="max(n_alerts)", last_ts="max(ts)")
        )
        new_alerts = join_skewed(
            find_third_strike_alerts(candidate_strikes), authors, ["author"]
        )
        new_alerts = new_alerts.selectExpr(
            "seq", "author", "ts", "first_seq", "n_alerts + alert_no AS alert_no"
        )
        new_alerts = materialize(new_alerts, "raised")
        alerts.upsert(new_alerts, batch)
        state_table.upsert(
            _compute_offender_state(authors, candidate_strikes, new_alerts), batch
        )

    return start_foreach_batch(messages, process_batch, progress, interval, alerts)


def _unsettled(late: DataFrame, strikes: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the strikes to reprocess for authors with late data, with the prior alert count as n_alerts.

    Counting resumes after the author's last alert before `since`, the time of their earliest new strike. Adding
    strikes never reduces the alert count, so every stale alert is overwritten by one with the same number.
    """
    last_valid_alerts = (
        join_skewed(alerts, late, ["author"], where="ts < since")
        .groupBy("author")
        .agg(*named_exprs(n_alerts="max(alert_no)", settled_at="max(struct(ts, seq))"))
    )
    resume_points = materialize(
        late.join(last_valid_alerts, "author", "left"), "resume"
    )
    strikes_to_reprocess = join_skewed(strikes, resume_points, ["author"]).filter(
        f"""unix_micros(since) - unix_micros(ts) <= {STRIKE_WINDOW_SECONDS * MICROS_PER_SECOND}
            AND (settled_at IS NULL OR struct(ts, seq) > settled_at)"""
    )
    return strikes_to_reprocess.select("author", "n_alerts", "ts", "seq")


def _compute_offender_state(
    authors: DataFrame, candidate_strikes: DataFrame, new_alerts: DataFrame
) -> DataFrame:
    """Compute each author's updated state. Of their last two strikes, those after the latest alert stay open."""
    last_alerts = new_alerts.groupBy("author").agg(
        *named_exprs(alert_no="max(alert_no)", used="max(struct(ts, seq))")
    )
    last_two = top_per_group(
        candidate_strikes, ["author"], "ts DESC, seq DESC", 2
    ).groupBy("author")
    return (
        authors.join(
            last_two.agg(*named_exprs(last_two="collect_list(struct(ts, seq))")),
            "author",
        )
        .join(last_alerts, "author", "left")
        .selectExpr(
            "author",
            "coalesce(alert_no, n_alerts) AS n_alerts",
            "last_ts",
            "filter(last_two, strike -> used IS NULL OR strike > used) AS open",
        )
    )
