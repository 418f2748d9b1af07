"""Shared CTEs and SQL fragments for the jobs' DuckDB queries."""

UTC_DAY_EXPR = "CAST(ts AT TIME ZONE 'UTC' AS DATE)"
TOKENS_EXPR = r"regexp_extract_all(message, '[\p{L}\p{Nd}]+')"
DISTINCT_NAMES_EXPR = "list_distinct(list_filter(string_split(coalesce(rule_value, ''), ';'), lambda n: n <> ''))"
LIST_ITEMS_EXPR = """CASE WHEN rule_value = '' THEN ['']
                WHEN rtrim(rule_value, ';') <> '' THEN string_split(rtrim(rule_value, ';'), ';')
                ELSE [] END"""
PAYLOAD_EXPR = """CAST(json_object('author', author, 'message', message, 'recipient', recipient)
                  AS VARCHAR)"""


def masked(words_expr: str, text_expr: str = "message") -> str:
    """Return a SQL expression that replaces each word in `text_expr` with `*`, in list order."""
    return f"list_reduce(coalesce({words_expr}, []), lambda t, w: replace(t, w, '*'), {text_expr})"


def ordered_words_sql(table: str, order_by: str = "rule_key") -> str:
    """Return a subquery that collects a rule table's non-empty words into an ordered list."""
    return f"(SELECT list(rule_value ORDER BY {order_by}) FROM {table} WHERE rule_value <> '')"


def live(changelog: str, order_by: str = "seq DESC") -> str:
    """Return a query for the latest rule per key, excluding tombstones. `order_by` must sort newest first."""
    return f"""SELECT * FROM (
        SELECT * FROM {changelog} WHERE rule_key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY rule_key ORDER BY {order_by}) = 1
    ) WHERE rule_value IS NOT NULL"""


def _lossy_decode_sql(blob: str) -> str:
    utf8_sequence_pattern = (
        "[CD].(?:[89AB].)?|E.(?:[89AB].){0,2}|F[0-4](?:[89AB].){0,3}|.."
    )
    return f"""coalesce(try(decode({blob})), array_to_string(list_transform(
        regexp_extract_all(hex({blob}), '{utf8_sequence_pattern}'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), ''))"""


def _changelog_sql(topic: str) -> str:
    return f"""SELECT DISTINCT log_partition, log_offset, ts, record_key, record_value,
        {_lossy_decode_sql("record_key")} AS rule_key, {_lossy_decode_sql("record_value")} AS rule_value FROM {topic}"""


# Regex patterns for JSON objects whose values are nested at most one level deep.
_JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_JSON_SCALAR_PATTERN = rf"{_JSON_STRING_PATTERN}|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"


def _build_container_pattern(opening: str, item: str, closing: str) -> str:
    return rf"\{opening}{_JSON_WHITESPACE_PATTERN}(?:(?:{item}){_JSON_WHITESPACE_PATTERN}(?:,{_JSON_WHITESPACE_PATTERN}(?:{item}){_JSON_WHITESPACE_PATTERN})*)?\{closing}"


_JSON_FLAT_OBJECT_PATTERN = _build_container_pattern(
    "{",
    f"{_JSON_STRING_PATTERN}{_JSON_WHITESPACE_PATTERN}:{_JSON_WHITESPACE_PATTERN}(?:{_JSON_SCALAR_PATTERN})",
    "}",
)
_JSON_MEMBER_PATTERN = f"({_JSON_STRING_PATTERN}){_JSON_WHITESPACE_PATTERN}:{_JSON_WHITESPACE_PATTERN}({_JSON_SCALAR_PATTERN}|{_JSON_FLAT_OBJECT_PATTERN}|{_build_container_pattern('[', _JSON_SCALAR_PATTERN, ']')})"
_JSON_OBJECT_PATTERN = f"^{_JSON_WHITESPACE_PATTERN}{_build_container_pattern('{', _JSON_MEMBER_PATTERN, '}')}"


def _json_field_sql(field_name: str) -> str:
    last_value_expr = (
        f"list_reverse(texts)[list_position(list_reverse(names), '{field_name}')]"
    )
    return f"json_extract_string({last_value_expr}, '$') AS {field_name}"


WITH = f"""
WITH RECURSIVE
block_table AS ({live("block_log")}),
word_table AS ({live("word_log")}),
banned AS (SELECT DISTINCT rule_value AS word FROM word_table WHERE rule_value <> ''),
pairs AS (SELECT DISTINCT rule_key AS recipient, unnest({LIST_ITEMS_EXPR}) AS author FROM block_table),
edges AS (SELECT rule_key AS user_name, unnest({DISTINCT_NAMES_EXPR}) AS author FROM block_table),
log_edges AS (
    SELECT seq, ts, rule_key AS user_name, unnest({DISTINCT_NAMES_EXPR}) AS author
    FROM block_log WHERE rule_key IS NOT NULL
),
complete AS (
    SELECT * FROM messages WHERE author IS NOT NULL AND message IS NOT NULL AND recipient IS NOT NULL
),
hits AS (SELECT m.*, word FROM messages m JOIN banned ON contains(message, word)),
judged AS (
    SELECT m.*, p.author IS NOT NULL AS blocked, seq IN (SELECT seq FROM hits) AS flagged,
           CASE WHEN blocked THEN 'blocked'
                WHEN seq IN (SELECT seq FROM hits) THEN 'masked' ELSE 'clean' END AS verdict
    FROM complete m LEFT JOIN pairs p ON p.recipient = m.recipient AND p.author = m.author
),
delivered AS (
    SELECT seq, ts, msg_key, author, {masked("words")} AS message, recipient
    FROM (SELECT *, {ordered_words_sql("word_table")} AS words FROM complete ANTI JOIN pairs USING (recipient, author))
),
block_states AS (
    SELECT * FROM block_log WHERE rule_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rule_key, ts ORDER BY seq DESC) = 1
),
block_runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY user_name, author ORDER BY ts) AS run
    FROM (SELECT rule_key AS user_name, unnest({DISTINCT_NAMES_EXPR}) AS author, ts, next_ts, step
          FROM (SELECT *, row_number() OVER by_time AS step, lead(ts) OVER by_time AS next_ts
                FROM block_states WINDOW by_time AS (PARTITION BY rule_key ORDER BY ts)))
),
block_periods AS (
    SELECT user_name, author, min(ts) AS valid_from, arg_max_null(next_ts, step) AS valid_to
    FROM block_runs GROUP BY user_name, author, run
),
word_spans AS (
    SELECT * FROM (
        SELECT rule_key, rule_value AS word, ts AS valid_from,
               lead(ts) OVER (PARTITION BY rule_key ORDER BY ts, seq) AS valid_to
        FROM word_log WHERE rule_key IS NOT NULL
    ) WHERE word <> ''
),
dictionaries AS (
    SELECT ts, list(word ORDER BY rule_key) FILTER (word IS NOT NULL) AS words
    FROM (SELECT DISTINCT ts FROM word_log)
    LEFT JOIN word_spans ON valid_from <= ts AND ts < coalesce(valid_to, 'infinity')
    GROUP BY ts
),
judged_then AS (
    SELECT m.*, b.seq AS block_seq, coalesce(list_contains({LIST_ITEMS_EXPR}, author), false) AS blocked,
           list_filter(coalesce(d.words, []), lambda w: contains(message, w)) AS present,
           {masked("d.words")} AS masked_text,
           CASE WHEN author IS NULL OR message IS NULL OR recipient IS NULL THEN 'rejected'
                WHEN blocked THEN 'blocked' WHEN len(present) > 0 THEN 'masked'
                ELSE 'clean' END AS verdict
    FROM messages m
    ASOF LEFT JOIN block_states b ON m.recipient = b.rule_key AND m.ts >= b.ts
    ASOF LEFT JOIN dictionaries d ON m.ts >= d.ts
),
block_changes AS ({_changelog_sql("block_topic")}),
word_changes AS ({_changelog_sql("word_topic")}),
topic_blocks AS ({live("block_changes", "log_offset DESC, log_partition DESC")}),
topic_words AS ({live("word_changes", "log_offset DESC, log_partition DESC")}),
topic_pairs AS (SELECT DISTINCT rule_key AS recipient, unnest({LIST_ITEMS_EXPR}) AS author FROM topic_blocks),
members AS (
    SELECT *,
           list_transform(regexp_extract_all(object, '{_JSON_MEMBER_PATTERN}', 1),
                          lambda name: json_extract_string(name, '$')) AS names,
           regexp_extract_all(object, '{_JSON_MEMBER_PATTERN}', 2) AS texts
    FROM (SELECT DISTINCT *, regexp_extract(try(decode(record_value)), '{_JSON_OBJECT_PATTERN}') AS object
          FROM message_topic)
),
parsed AS (SELECT *, {_json_field_sql("author")}, {_json_field_sql("message")}, {_json_field_sql("recipient")} FROM members),
classified AS (
    SELECT *, CASE
        WHEN octet_length(record_key) <> 4 THEN 'bad_key'
        WHEN record_value IS NULL OR regexp_matches(try(decode(record_value)), '^{_JSON_WHITESPACE_PATTERN}null')
            THEN 'null_payload'
        WHEN coalesce(object, '') = '' THEN 'malformed'
        WHEN NOT list_has_all(['author', 'message', 'recipient'], names) THEN 'unknown_field'
        WHEN len(list_filter(texts, lambda t: t[1] IN ('{{', '['))) > 0 THEN 'nested_field'
        WHEN author IS NULL OR message IS NULL OR recipient IS NULL THEN 'null_field'
        ELSE 'ok' END AS status
    FROM parsed
),
decoded AS (
    SELECT log_partition, log_offset, ts, record_key, record_value,
           CASE WHEN octet_length(record_key) = 4 THEN
               CAST(xor(CAST('0x' || hex(record_key) AS BIGINT), 2147483648) - 2147483648 AS INTEGER)
           END AS msg_key,
           if(status IN ('ok', 'null_field'), author, NULL) AS author,
           if(status IN ('ok', 'null_field'), message, NULL) AS message,
           if(status IN ('ok', 'null_field'), recipient, NULL) AS recipient,
           status
    FROM classified
)"""
