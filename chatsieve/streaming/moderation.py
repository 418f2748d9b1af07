"""Streaming moderation using rule tables that may change while the job runs."""

from weakref import finalize

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chatsieve.concurrency import run_concurrently
from chatsieve.errors import OnError, validate_on_error
from chatsieve.operators.blocking import get_blocked_pairs, drop_blocked_pairs
from chatsieve.operators.masking import mask_words, build_masking_index
from chatsieve.operators.matching import WordIndex
from chatsieve.operators.moderation import (
    get_complete_messages,
    get_incomplete_messages,
)
from chatsieve.operators.publishing import assign_partition, write_filtered
from chatsieve.operators.records import get_bad_records
from chatsieve.sources.paths import SharedPath
from chatsieve.sources.topics import BATCH_RECORDS, OffsetRange, Topic
from chatsieve.sources.versioned import BatchId, VersionedTable
from chatsieve.streaming.batches import start_foreach_batch
from chatsieve.streaming.intake import DeduplicatingConsumer
from chatsieve.streaming.rule_tables import StoredRules


class LiveRuleModerator:
    """Moderates each batch using the latest rule versions as of its first attempt.

    The versions are pinned before any output is written, so a retried batch produces the same rows.
    Blocked pairs and word indexes are reused until the rule version changes.
    """

    def __init__(self, blocks: StoredRules, words: StoredRules, progress: str):
        blocks.folder.require()
        words.folder.require()
        self._blocks = blocks
        self._words = words
        self._records = SharedPath(blocks.spark, progress) / "rule-versions"
        self._pairs: dict[int, DataFrame] = {}
        self._indexes: dict[int, WordIndex] = {}
        finalize(self, _uncache, self._pairs).atexit = False

    def versions(self, batch_id: BatchId) -> dict[str, int]:
        """Return the block table and word table versions for a batch, pinning them on first use."""
        versions_path = self._records / f"{batch_id.writer}-{batch_id.number}.json"
        if not versions_path.exists():
            temp_path = self._records.unused_child("_draft")
            temp_path.write_json(
                {"blocks": self._blocks.version(), "words": self._words.version()}
            )
            temp_path.move_to(versions_path)
        return versions_path.read_json()

    def moderate(self, messages: DataFrame, batch_id: BatchId) -> DataFrame:
        versions = self.versions(batch_id)
        unblocked_df = drop_blocked_pairs(
            messages, self._blocked_pairs(versions["blocks"])
        )
        return mask_words(unblocked_df, self._index(versions["words"]))

    def _blocked_pairs(self, version: int) -> DataFrame:
        """Return the blocked pairs, caching them only on second use since block lists may change every batch."""
        if version not in self._pairs:
            _uncache(self._pairs)
            self._pairs[version] = get_blocked_pairs(self._blocks.live(version))
        elif not self._pairs[version].is_cached:
            self._pairs[version].cache()
        return self._pairs[version]

    def _index(self, version: int) -> WordIndex:
        if version not in self._indexes:
            for stale_index in self._indexes.values():
                stale_index.release()
            self._indexes = {version: build_masking_index(self._words.live(version))}
        return self._indexes[version]


def _uncache(tables: dict[int, DataFrame]) -> None:
    for df in tables.values():
        if df.is_cached:
            df.unpersist()
    tables.clear()


def moderate_stream(
    records: DataFrame,
    blocks: StoredRules,
    words: StoredRules,
    sink: Topic,
    quarantine: VersionedTable,
    progress: str,
    on_error: OnError = "quarantine",
    interval: str | None = None,
    max_records: int = BATCH_RECORDS,
) -> StreamingQuery:
    """Moderate a stream of raw message records and write them to `sink`. Output is append-only.

    A bad record is written to `quarantine` with its raw bytes and status, or stops the job in "fail" mode.
    A backlog is moderated and committed in chunks of at most `max_records`.
    """
    moderator = LiveRuleModerator(blocks, words, progress)
    consumer = DeduplicatingConsumer(
        records.sparkSession, progress, on_error, max_records
    )
    sink.create()

    def process_batch(
        decoded_df: DataFrame, batch_id: BatchId, offset_range: OffsetRange
    ) -> None:
        valid_df = decoded_df.filter("status = 'ok'")
        run_concurrently(
            lambda: write_filtered(
                moderator.moderate(valid_df, batch_id), sink, batch_id, offset_range
            ),
            lambda: quarantine.append(get_bad_records(decoded_df), batch_id),
        )

    return start_foreach_batch(
        records,
        lambda batch_df, batch_id: consumer.process(batch_df, batch_id, process_batch),
        progress,
        interval,
    )


def moderate_typed_stream(
    messages: DataFrame,
    blocks: StoredRules,
    words: StoredRules,
    sink: Topic,
    quarantine: VersionedTable,
    progress: str,
    on_error: OnError = "quarantine",
    interval: str | None = None,
) -> StreamingQuery:
    """Like `moderate_stream`, but for typed messages identified and ordered by a unique `seq`."""
    validate_on_error(on_error)
    moderator = LiveRuleModerator(blocks, words, progress)
    sink.create()

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        valid_df = (
            get_complete_messages(batch_df, on_error)
            .withColumn(
                "log_partition", assign_partition("msg_key", "seq", sink.partitions)
            )
            .selectExpr("*", "seq AS log_offset", "seq AS source_id")
        )
        moderated_df, offset_range, _ = run_concurrently(
            lambda: moderator.moderate(valid_df, batch_id),
            lambda: batch_df.selectExpr("min(seq)", "max(seq)").first(),
            lambda: quarantine.append(get_incomplete_messages(batch_df), batch_id),
        )
        write_filtered(moderated_df, sink, batch_id, offset_range)

    return start_foreach_batch(messages, process_batch, progress, interval)
