"""Repairs stored results: delivery corrections, incremental backfill and quarantine replay."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chatsieve.concurrency import run_concurrently
from chatsieve.functions import named_exprs
from chatsieve.operators.blocking import mark_blocked
from chatsieve.operators.joins import join_skewed, split_by_bloom_filter
from chatsieve.operators.masking import mask_words
from chatsieve.operators.publishing import write_filtered
from chatsieve.operators.records import (
    get_bad_records,
    decode_messages,
    deduplicate_records,
    salvage_messages,
)
from chatsieve.schemas import POSITION_COLUMNS
from chatsieve.sources.scratch import materialize
from chatsieve.sources.topics import Topic
from chatsieve.sources.versioned import BatchId, VersionedTable


def find_corrections(delivered: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the 'retract', 'release' and 'rewrite' corrections that turn `delivered` into `expected`.

    `new_row` holds the expected row, or null for a retraction.
    """
    old = delivered.selectExpr("seq", "message AS old_message")
    new = expected.selectExpr("seq", "struct(*) AS new_row")
    return (
        old.join(new, "seq", "full")
        .filter("NOT (old_message <=> new_row.message)")
        .selectExpr(
            "seq",
            """CASE WHEN new_row IS NULL THEN 'retract' WHEN old_message IS NULL THEN 'release'
                    ELSE 'rewrite' END AS correction""",
            "old_message",
            "new_row.message AS new_message",
            "new_row",
        )
    )


def apply_corrections(delivered: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge the corrections into the deliveries. The merge is idempotent."""
    upserts = corrections.filter("new_row IS NOT NULL").select("new_row.*")
    candidates, unchanged = split_by_bloom_filter(delivered, corrections, ["seq"])
    return (
        candidates.join(corrections, "seq", "left_anti")
        .unionByName(unchanged)
        .unionByName(upserts)
    )


def correct_deliveries(table: VersionedTable, expected: DataFrame) -> DataFrame:
    """Write a version of `table` that matches `expected`, and return the corrections applied."""
    version = table.version()
    corrections = materialize(
        find_corrections(table.read(version), expected), "corrections"
    )
    table.replace(apply_corrections(table.read(version), corrections), after=version)
    return corrections


def exclude_processed_records(records: DataFrame, *tables: VersionedTable) -> DataFrame:
    """Return the records whose partition and offset are not in any of the tables."""
    for table in tables:
        if table.version():
            records = join_skewed(records, table.read(), POSITION_COLUMNS, "left_anti")
    return records


def moderate_new_records(
    records: DataFrame,
    block_table: DataFrame,
    word_table: DataFrame,
    sink: Topic,
    blocked: VersionedTable,
    quarantine: VersionedTable,
) -> None:
    """Moderate, in one batch, the raw records that earlier calls have not processed.

    Each record is written to `sink`, to `blocked` (position only) or to `quarantine` (with its bytes and status).
    These outputs are the only progress state, so a call that fails between writes is safe to retry.
    """
    if not sink.is_unused():
        sent_positions = (
            sink.read()
            .select("source_partition", "source_offset")
            .toDF(*POSITION_COLUMNS)
        )
        records = join_skewed(records, sent_positions, POSITION_COLUMNS, "left_anti")
    decoded = decode_messages(
        deduplicate_records(exclude_processed_records(records, blocked, quarantine))
    )
    decoded = decoded.withColumn(
        "record_value", expr("if(status = 'ok', NULL, record_value)")
    )
    classified = materialize(mark_blocked(decoded, block_table), "judged")
    valid = classified.filter("status = 'ok'")
    offset_range = classified.selectExpr("min(log_offset)", "max(log_offset)").first()
    run_concurrently(
        lambda: write_filtered(
            mask_words(valid.filter("NOT blocked"), word_table), sink, span=offset_range
        ),
        lambda: blocked.append(valid.filter("blocked").select(*POSITION_COLUMNS)),
        lambda: quarantine.append(get_bad_records(classified.drop("blocked"))),
    )


def replay_quarantine(
    quarantine: VersionedTable,
    block_table: DataFrame,
    word_table: DataFrame,
    sink: Topic,
    recovered: VersionedTable | None = None,
) -> DataFrame:
    """Moderate the quarantined records whose only errors are a bad key or extra fields.

    Returns all quarantined records with their `outcome`: 'delivered' records are appended to `sink`, 'blocked'
    ones are dropped, and 'unrecoverable' ones stay in quarantine. If given, `recovered` stores the first two kinds.
    """
    version = quarantine.version()
    quarantined = quarantine.read(version)
    replayed = mask_words(
        mark_blocked(salvage_messages(quarantined), block_table), word_table
    ).select(
        *quarantined.columns,
        "msg_key",
        "author",
        "recipient",
        *named_exprs(
            outcome="""CASE WHEN NOT recovered THEN 'unrecoverable' WHEN blocked THEN 'blocked'
                            ELSE 'delivered' END""",
            message="if(blocked, NULL, message)",
        ),
    )
    replayed = materialize(replayed, "replayed")

    # The sink tracks the last quarantine version replayed into it. Excluding that version's records
    # prevents duplicates if a replay failed after writing to the sink but before updating the quarantine.
    writer_id = f"replay of {quarantine.folder}"
    delivered = replayed.filter("outcome = 'delivered'")
    if last_replayed_version := sink.last_batch(writer_id):
        delivered = delivered.join(
            quarantine.read(last_replayed_version), list(POSITION_COLUMNS), "left_anti"
        )
    write_filtered(delivered, sink, BatchId(writer_id, version))
    if recovered:
        recovered.append(
            exclude_processed_records(
                replayed.filter("outcome <> 'unrecoverable'"), recovered
            )
        )
    quarantine.replace(
        replayed.filter("outcome = 'unrecoverable'").select(*quarantined.columns),
        after=version,
    )
    return replayed
