"""Schemas of the input tables and logs."""

MESSAGE_SCHEMA = "seq bigint, ts timestamp, msg_key int, author string, message string, recipient string"
MESSAGE_COLUMNS = ("seq", "ts", "msg_key", "author", "message", "recipient")

# Message payload fields, in serialization order.
MESSAGE_FIELDS = ("author", "message", "recipient")

# Each row upserts the rule for its key. A null value is a tombstone; rows with a null key are ignored.
CHANGELOG_SCHEMA = "seq bigint, ts timestamp, rule_key string, rule_value string"

RECORD_SCHEMA = (
    "log_offset bigint, log_partition int, topic string, ts timestamp, "
    "record_key binary, record_value binary"
)

# Columns that uniquely identify a record in a raw log.
POSITION_COLUMNS = ("log_partition", "log_offset")

BLOCK_REQUEST_SCHEMA = (
    "request_id bigint, ts timestamp, user_name string, blocked_users array<string>"
)
WORD_REQUEST_SCHEMA = "request_id bigint, ts timestamp, word string"
MESSAGE_REVIEW_SCHEMA = "review_id bigint, seq bigint, ts timestamp, abusive boolean"
