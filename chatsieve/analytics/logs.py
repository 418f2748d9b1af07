"""Data quality reports for the logs: offset gaps, late data, duplicates and bad records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from chatsieve.functions import named_exprs
from chatsieve.functions.clock import DAY, HOUR, MICROS_PER_SECOND, MINUTE, utc_day
from chatsieve.operators.ordering import range_bucket, with_previous, with_running_max
from chatsieve.operators.records import (
    decode_messages,
    deduplicate_records,
    get_first_bad_records,
)
from chatsieve.schemas import POSITION_COLUMNS
from chatsieve.sources.scratch import materialize


def audit_offsets(logs: DataFrame) -> DataFrame:
    """Report missing and duplicate offsets per `table_name` and `log_partition`.

    Each bucket of 64 consecutive offsets is aggregated into one bitmask before the shuffle. Gaps within
    a bucket are the zero bits of its mask; the remaining gaps lie between adjacent buckets.
    """
    keys = ["table_name", "log_partition"]
    offset_buckets = logs.groupBy(*keys, expr("shiftright(log_offset, 6) AS run")).agg(
        *named_exprs(
            present="bit_or(shiftleft(1L, int(log_offset & 63)))",
            low="min(log_offset)",
            high="max(log_offset)",
            n_rows="count(*)",
        )
    )
    inner_gaps_sql = (
        "transform(split(trim('0' FROM bin(present)), '1+'), zeros -> length(zeros))"
    )
    gaps_sql = f"filter(concat({inner_gaps_sql}, array(low - previous.high - 1)), gap -> gap > 0)"
    return (
        with_previous(
            offset_buckets, keys, "run", expr("shiftright(run, 16)"), ["high"]
        )
        .selectExpr("*", f"{gaps_sql} AS gaps", "bit_count(present) AS n_present")
        .groupBy(*keys)
        .agg(
            *named_exprs(
                first_offset="min(low)",
                last_offset="max(high)",
                n_records="sum(n_present)",
                n_repeats="sum(n_rows - n_present)",
                n_gaps="sum(size(gaps))",
                n_missing="max(high) - min(low) + 1 - sum(n_present)",
                longest_gap="coalesce(max(array_max(gaps)), 0)",
            )
        )
    )


def compute_daily_lateness(messages: DataFrame) -> DataFrame:
    """Summarize daily message lateness, measured against the running maximum `ts` in arrival order."""
    with_max_ts = with_running_max(messages.select("seq", "ts"), "seq", "ts", "newest")
    lateness = expr("unix_micros(newest) - unix_micros(ts) AS late_us")
    return (
        with_max_ts.select(utc_day().alias("day"), lateness)
        .groupBy("day")
        .agg(
            *named_exprs(
                n_messages="count(*)",
                n_over_minute=f"count_if(late_us > {MINUTE * MICROS_PER_SECOND})",
                n_over_hour=f"count_if(late_us > {HOUR * MICROS_PER_SECOND})",
                n_over_day=f"count_if(late_us > {DAY * MICROS_PER_SECOND})",
                max_late_us="max(late_us)",
            )
        )
    )


def summarize_rule_log_health(changelogs: DataFrame) -> DataFrame:
    """Count changelog rows per `log_name` and day by change type: insert, update, resend, delete or no-op."""
    # Rows with a null key have no real predecessor, so `kind` and `n_backdated` ignore their `previous` value.
    changes = with_previous(
        changelogs,
        ["log_name", "rule_key"],
        "seq",
        range_bucket(changelogs, "seq"),
        ["ts", "rule_value"],
    )
    kind_sql = """CASE WHEN rule_key IS NULL THEN 'skipped'
                   WHEN previous.rule_value IS NULL THEN if(rule_value IS NULL, 'void_delete', 'insert')
                   WHEN rule_value IS NULL THEN 'delete'
                   WHEN rule_value = previous.rule_value THEN 'resend' ELSE 'update' END"""
    return changes.groupBy(
        "log_name", utc_day().alias("day"), *named_exprs(kind=kind_sql)
    ).agg(
        *named_exprs(
            n_rows="count(*)",
            n_keys="count(DISTINCT rule_key)",
            n_backdated="count_if(rule_key IS NOT NULL AND ts < previous.ts)",
        )
    )


def build_halt_report(records: DataFrame) -> DataFrame:
    """Report the offset at which a fail-fast job stops in each partition, and the resulting backlog."""
    statuses = decode_messages(deduplicate_records(records)).select(
        *POSITION_COLUMNS, "status"
    )
    statuses = materialize(statuses, "statuses")
    # Safe to broadcast: at most one row per log partition.
    first_bad_records = broadcast(get_first_bad_records(statuses))
    return (
        statuses.selectExpr(*POSITION_COLUMNS, "status <> 'ok' AS bad")
        .join(first_bad_records, "log_partition", "left")
        .groupBy("log_partition", "halt_offset", "status")
        .agg(
            *named_exprs(
                n_before="count_if(halt_offset IS NULL OR log_offset < halt_offset)",
                n_waiting="count_if(log_offset >= halt_offset)",
                n_bad="count_if(bad)",
            )
        )
    )


def summarize_archive(archive: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Summarize archived and quarantined records by day, log partition and status."""
    valid_records = archive.selectExpr(
        "day", *POSITION_COLUMNS, "'ok' AS status", "length(message) AS n_chars"
    )
    bad_records = quarantine.select(utc_day(), *POSITION_COLUMNS, "status", lit(0))
    return (
        valid_records.union(bad_records)
        .groupBy("day", "log_partition", "status")
        .agg(
            *named_exprs(
                n_records="count(*)",
                first_offset="min(log_offset)",
                last_offset="max(log_offset)",
                n_chars="sum(n_chars)",
            )
        )
    )
