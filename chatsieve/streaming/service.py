"""The end-to-end service: four topics, two rule tables and the moderation stream that connects them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from chatsieve.operators.joins import join_skewed
from chatsieve.operators.moderation import OnError
from chatsieve.operators.publishing import (
    publish_banned_words,
    publish_block_lists,
    publish_messages,
    read_changelog,
)
from chatsieve.sources import topics
from chatsieve.sources.versioned import BatchId, VersionedTable
from chatsieve.streaming.batches import run_streaming_jobs
from chatsieve.streaming.moderation import moderate_stream
from chatsieve.streaming.rule_tables import StoredRules, maintain_rule_table


@dataclass(frozen=True)
class ServiceSettings:
    """Service configuration. A topic location is a directory or `kafka://host:port[,host:port][/topic]`."""

    messages: str
    block_lists: str
    banned_words: str
    filtered_messages: str
    progress: str
    on_error: OnError = "quarantine"
    partitions: int = topics.PARTITIONS
    retries: int = topics.RETRIES
    acks: str = topics.ACKS
    max_batch_records: int = topics.BATCH_RECORDS
    kafka_options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def in_folder(cls, base_dir: str) -> ServiceSettings:
        """Create settings that store all data under `base_dir`, using the default names."""
        return cls(
            messages=f"{base_dir}/{topics.MESSAGES_TOPIC}",
            block_lists=f"{base_dir}/{topics.BLOCKS_TOPIC}",
            banned_words=f"{base_dir}/{topics.WORDS_TOPIC}",
            filtered_messages=f"{base_dir}/{topics.OUTPUT_TOPIC}",
            progress=f"{base_dir}/progress",
        )


class ModerationService:
    """Publishes to the input topics and writes moderated messages to the output topic."""

    def __init__(self, spark: SparkSession, settings: ServiceSettings):
        def make_topic(location: str, name: str) -> topics.Topic:
            producer_args = (
                settings.partitions,
                settings.kafka_options,
                settings.retries,
                settings.acks,
            )
            return topics.open_topic(spark, location, name, *producer_args)

        self.settings = settings
        self.messages = make_topic(settings.messages, topics.MESSAGES_TOPIC)
        self.block_lists = make_topic(settings.block_lists, topics.BLOCKS_TOPIC)
        self.banned_words = make_topic(settings.banned_words, topics.WORDS_TOPIC)
        self.filtered_messages = make_topic(
            settings.filtered_messages, topics.OUTPUT_TOPIC
        )
        self.block_table = StoredRules(spark, f"{settings.progress}/blocks/table")
        self.word_table = StoredRules(spark, f"{settings.progress}/words/table")
        self.quarantine = VersionedTable(spark, f"{settings.progress}/quarantine")
        self.rejected_requests = VersionedTable(
            spark, f"{settings.progress}/rejected-requests"
        )

    def publish(
        self,
        messages: DataFrame | None = None,
        block_requests: DataFrame | None = None,
        word_requests: DataFrame | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Append rules, then messages, to their topics. Writes to file-based topics are idempotent per batch ID."""
        if block_requests is not None:
            publish_block_lists(
                block_requests, self.block_lists, self.rejected_requests, batch
            )
        if word_requests is not None:
            publish_banned_words(word_requests, self.banned_words, batch)
        if messages is not None:
            publish_messages(messages, self.messages, batch)

    def publish_new(
        self, messages: DataFrame, block_requests: DataFrame, word_requests: DataFrame
    ) -> None:
        """Incrementally publish the rows of the three source tables whose IDs are not yet in the topics.

        A block list is skipped if its user has a newer published request, which it would otherwise overwrite.
        """

        def filter_unpublished(
            df: DataFrame, id_col: str, topic: topics.Topic
        ) -> DataFrame:
            if topic.is_unused():
                return df
            return df.join(
                topic.read().selectExpr(f"source_id AS {id_col}"), id_col, "left_anti"
            )

        new_blocks_df = filter_unpublished(
            block_requests, "request_id", self.block_lists
        )
        if self.rejected_requests.version():
            new_blocks_df = new_blocks_df.join(
                self.rejected_requests.read(), "request_id", "left_anti"
            )
        if not self.block_lists.is_unused():
            by_user = self.block_lists.read().groupBy(
                expr("string(record_key) AS user_name")
            )
            is_stale = "blocked_users IS NOT NULL AND request_id < newest"
            latest_ids_df = by_user.agg(F.max("source_id").alias("newest"))
            new_blocks_df = join_skewed(
                new_blocks_df, latest_ids_df, ["user_name"], "left_anti", is_stale
            )
        new_words_df = filter_unpublished(
            word_requests, "request_id", self.banned_words
        )
        self.publish(
            filter_unpublished(messages, "seq", self.messages),
            new_blocks_df,
            new_words_df,
        )

    def run(self, interval: str | None = None) -> None:
        """Moderate all available messages or, given an `interval`, keep running until a query fails.

        Both rule tables are updated first. If either update fails, nothing is moderated.
        """
        rule_jobs = [self.follow_block_lists, self.follow_banned_words]
        run_streaming_jobs(rule_jobs)
        run_streaming_jobs(
            [*rule_jobs, self.moderate] if interval else [self.moderate], interval
        )

    def follow_block_lists(self, interval: str | None = None) -> StreamingQuery:
        changelog = read_changelog(self.block_lists, streaming=True)
        return maintain_rule_table(
            changelog, self.block_table, f"{self.settings.progress}/blocks", interval
        )

    def follow_banned_words(self, interval: str | None = None) -> StreamingQuery:
        changelog = read_changelog(self.banned_words, streaming=True)
        return maintain_rule_table(
            changelog, self.word_table, f"{self.settings.progress}/words", interval
        )

    def moderate(self, interval: str | None = None) -> StreamingQuery:
        return moderate_stream(
            self.messages.read(streaming=True),
            self.block_table,
            self.word_table,
            self.filtered_messages,
            self.quarantine,
            f"{self.settings.progress}/moderation",
            self.settings.on_error,
            interval,
            self.settings.max_batch_records,
        )
