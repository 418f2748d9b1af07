"""Point-in-time rule history. A key's value at a given time is its latest row by (ts, seq) at or before that time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    concat,
    expr,
    greatest,
    inline,
    lit,
    shiftright,
    struct,
    transform,
    unix_micros,
)

from chatsieve.concurrency import run_concurrently
from chatsieve.functions.clock import MINUTE, next_monday, slot
from chatsieve.functions.lists import distinct_list_names
from chatsieve.operators.blocking import PAIR_COLUMNS, get_blocked_pairs
from chatsieve.operators.intervals import IntervalLookup
from chatsieve.operators.masking import build_masking_index
from chatsieve.operators.matching import WordIndex
from chatsieve.operators.ordering import get_latest_records, range_bucket, with_previous

# Running ban counts are computed in time buckets of this length to limit skew from hot words.
_TIME_BUCKET_SECONDS = 10 * MINUTE


def time_bucket_columns() -> list[Column]:
    """Return fine (2^14 microseconds) and coarse (2^28 microseconds, about four minutes) buckets of `ts`.

    A key has at most one effective row per microsecond, so even during a burst no window partition at
    either level exceeds 2^15 rows.
    """
    return [shiftright(unix_micros("ts"), bits) for bits in (14, 28)]


def _get_effective_rows(changelog: DataFrame) -> DataFrame:
    """Deduplicate by key and timestamp, keeping the row that takes effect (the highest `seq`)."""
    keyed_df = changelog.filter("rule_key IS NOT NULL").selectExpr(
        "rule_key", "ts", "seq", "rule_value"
    )
    return get_latest_records(keyed_df, ["rule_key", "ts"], ["seq"])


def _drop_unchanged_rows(changelog: DataFrame) -> DataFrame:
    """Return the effective rows whose value differs from the `previous` row for the same key."""
    df = with_previous(
        _get_effective_rows(changelog),
        ["rule_key"],
        "ts",
        time_bucket_columns(),
        ["rule_value"],
    )
    return df.filter("NOT (rule_value <=> previous.rule_value)")


def _events_to_intervals(events: DataFrame, keys: list[str]) -> DataFrame:
    """Convert each event to an interval from its `ts` to the next event for the same key."""
    df = with_previous(events, keys, "ts DESC", time_bucket_columns(), ["ts"], "_next")
    return df.selectExpr("*", "ts AS valid_from", "_next.ts AS valid_to").drop(
        "ts", "_next"
    )


def rule_versions(changelog: DataFrame) -> DataFrame:
    """Return every rule version that took effect, with valid_from and valid_to (null if still active)."""
    return _events_to_intervals(_get_effective_rows(changelog), ["rule_key"]).filter(
        "rule_value IS NOT NULL"
    )


def build_rule_intervals(changelog: DataFrame) -> DataFrame:
    """Like `rule_versions`, but merge consecutive versions with the same value into one interval."""
    changes = _drop_unchanged_rows(changelog).drop("previous")
    return _events_to_intervals(changes, ["rule_key"]).filter("rule_value IS NOT NULL")


def build_block_history(block_log: DataFrame) -> IntervalLookup:
    """Build a point-in-time lookup of block_seq, the log row under which a recipient blocks an author."""
    pairs = get_blocked_pairs(rule_versions(block_log), "valid_from", "valid_to", "seq")
    return IntervalLookup(pairs.withColumnRenamed("seq", "block_seq"), PAIR_COLUMNS)


def build_word_history(word_log: DataFrame) -> WordIndex:
    """Build a masking index of all historical entries. Use `active_entries_sql` to filter them by time."""
    return build_masking_index(
        build_rule_intervals(word_log),
        "unix_micros(valid_from) AS from_us",
        "unix_micros(valid_to) AS to_us",
    )


def build_rule_histories(
    block_log: DataFrame, word_log: DataFrame
) -> tuple[IntervalLookup, WordIndex]:
    """Run `build_block_history` and `build_word_history` concurrently and return both results."""
    block_history, word_history = run_concurrently(
        lambda: build_block_history(block_log), lambda: build_word_history(word_log)
    )
    return block_history, word_history


def active_entries_sql(entries: str, ts_col: str = "ts") -> str:
    """Return SQL that filters an array of `build_word_history` entries to those active at `ts_col`."""
    ts_micros = f"unix_micros({ts_col})"
    return f"filter({entries}, e -> e.from_us <= {ts_micros} AND (e.to_us IS NULL OR {ts_micros} < e.to_us))"


def _explode_list_diff() -> Column:
    """Generate an (author, change) row for each name added or removed since the `previous` list."""
    current = distinct_list_names("rule_value")
    previous = distinct_list_names("previous.rule_value")

    def to_events(names: Column, change: str) -> Column:
        return transform(
            names,
            lambda name: struct(name.alias("author"), lit(change).alias("change")),
        )

    added = to_events(array_except(current, previous), "block")
    removed = to_events(array_except(previous, current), "unblock")
    return inline(concat(added, removed))


def extract_block_list_changes(block_log: DataFrame) -> DataFrame:
    """Convert full-list upserts to individual 'block' and 'unblock' events by diffing them in arrival order."""
    keyed_df = block_log.filter("rule_key IS NOT NULL")
    return (
        with_previous(
            keyed_df,
            ["rule_key"],
            "seq",
            range_bucket(block_log, "seq"),
            ["rule_value"],
        )
        .filter("NOT (rule_value <=> previous.rule_value)")
        .select("seq", "ts", "rule_key", _explode_list_diff())
        .selectExpr("seq", "author", "ts", "rule_key AS user_name", "change")
    )


def _build_pair_periods(block_log: DataFrame, change: str) -> DataFrame:
    """Return the interval from each `change` event to the next opposite event, per (user_name, author)."""
    events = _drop_unchanged_rows(block_log).select(
        expr("rule_key AS user_name"), "ts", _explode_list_diff()
    )
    return (
        _events_to_intervals(events, ["user_name", "author"])
        .filter(f"change = '{change}'")
        .drop("change")
    )


def block_periods(block_log: DataFrame) -> DataFrame:
    """Return each continuous interval during which a user_name blocks an author."""
    return _build_pair_periods(block_log, "block")


def build_unblocked_periods(block_log: DataFrame) -> DataFrame:
    """Return the interval from each unblock to the next block, open-ended if there is none."""
    return _build_pair_periods(block_log, "unblock")


def build_ban_periods(word_log: DataFrame) -> DataFrame:
    """Return each continuous interval during which at least one rule key bans a word.

    Each rule interval contributes +1 at its start and -1 at its end. A word is banned while the running
    total is positive.
    """
    deltas = (
        build_rule_intervals(word_log)
        .filter("rule_value <> ''")
        .selectExpr(
            "rule_value AS word", "stack(2, valid_from, 1, valid_to, -1) AS (ts, step)"
        )
        .filter("ts IS NOT NULL")
        .groupBy("word", "ts")
        .agg(F.sum("step").alias("step"))
        .withColumn("piece", slot("ts", _TIME_BUCKET_SECONDS))
    )
    bucket_offsets = (
        deltas.groupBy("word", "piece")
        .agg(F.sum("step").alias("net"))
        .selectExpr(
            "word",
            "piece",
            "sum(net) OVER (PARTITION BY word ORDER BY piece) - net AS held",
        )
    )
    running_total_sql = "held + sum(step) OVER (PARTITION BY word, piece ORDER BY ts)"
    transitions = (
        deltas.join(bucket_offsets, ["word", "piece"])
        .selectExpr("word", "ts", "step", f"{running_total_sql} AS holders")
        .filter("(holders > 0) <> (holders - step > 0)")
    )
    return (
        _events_to_intervals(transitions, ["word"])
        .filter("holders > 0")
        .drop("step", "holders")
    )


def build_weekly_snapshots(changelogs: DataFrame) -> DataFrame:
    """Snapshot the active rules for each log_name at 00:00 UTC every Monday.

    Snapshots run from the first Monday after the oldest row to the first Monday after the newest. Each
    key is first reduced to one row per week, which bounds its window partition by the number of weeks.
    """
    snapshot_bounds = changelogs.agg(F.min(next_monday()), F.max(next_monday())).first()
    first_date, last_date = (lit(monday).cast("date") for monday in snapshot_bounds)
    effective_date = greatest(next_monday("ts - INTERVAL 1 MICROSECOND"), first_date)
    weekly_df = get_latest_records(
        changelogs.filter("rule_key IS NOT NULL").withColumn("due", effective_date),
        ["log_name", "rule_key", "due"],
        ["ts", "seq"],
    )
    end_date = expr(
        "date_sub(lead(due) OVER (PARTITION BY log_name, rule_key ORDER BY due), 7)"
    )
    return (
        weekly_df.withColumn("until", coalesce(end_date, last_date))
        .filter("rule_value IS NOT NULL")
        .selectExpr("*", "explode(sequence(0, datediff(until, due), 7)) AS days")
        .selectExpr(
            "date_add(due, days) AS snapshot_date",
            "log_name",
            "rule_key",
            "rule_value",
            "seq",
        )
    )
