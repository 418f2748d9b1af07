"""Spark-based moderation of user-to-user messages: block list filtering, word masking and analytics."""

from chatsieve.errors import BadRecordError
from chatsieve.operators.blocking import blocked_users_for, drop_blocked
from chatsieve.operators.masking import mask_words
from chatsieve.operators.moderation import (
    backfill,
    judge,
    judge_as_of,
    moderate,
    moderate_as_of,
)
from chatsieve.operators.publishing import (
    publish_banned_words,
    publish_block_lists,
    publish_messages,
    read_changelog,
    read_messages,
    write_filtered,
)
from chatsieve.operators.records import decode_messages, encode_messages
from chatsieve.operators.rules import rule_table, word_dictionary
from chatsieve.session import build_session
from chatsieve.sources.tables import Tables
from chatsieve.sources.topics import open_topic
from chatsieve.sources.versioned import VersionedTable
from chatsieve.streaming.moderation import moderate_stream
from chatsieve.streaming.rule_tables import StoredRules, maintain_rule_table
from chatsieve.streaming.service import ModerationService, ServiceSettings

__all__ = [
    "BadRecordError",
    "ModerationService",
    "ServiceSettings",
    "StoredRules",
    "Tables",
    "VersionedTable",
    "backfill",
    "blocked_users_for",
    "build_session",
    "decode_messages",
    "drop_blocked",
    "encode_messages",
    "judge",
    "judge_as_of",
    "maintain_rule_table",
    "mask_words",
    "moderate",
    "moderate_as_of",
    "moderate_stream",
    "open_topic",
    "publish_banned_words",
    "publish_block_lists",
    "publish_messages",
    "read_changelog",
    "read_messages",
    "rule_table",
    "word_dictionary",
    "write_filtered",
]
