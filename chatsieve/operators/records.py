"""Converts between raw message logs and typed messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, regexp_replace, when

from chatsieve.errors import BAD_RECORD_TEMPLATE, OnError, validate_on_error
from chatsieve.functions import named_exprs, once
from chatsieve.functions.wire import (
    encode_key,
    decode_key,
    encode_payload,
    decode_utf8_prefix,
)
from chatsieve.schemas import MESSAGE_FIELDS, POSITION_COLUMNS

_KNOWN_FIELDS_SQL = ", ".join(f"'{name}'" for name in MESSAGE_FIELDS)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Regexes for the JSON text. Possessive quantifiers keep matching linear in the length of the input.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_OBJECT_START_PATTERN = rf"\A{_WHITESPACE_PATTERN}\{{"
_NULL_PATTERN = rf"\A{_WHITESPACE_PATTERN}null"
_NESTED_VALUE_PATTERN = (
    rf'{_OBJECT_START_PATTERN}(?:[^"{{}}\[]++|{_STRING_PATTERN})*+[{{\[]'
)
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NUMBER_HINT_PATTERN = rf":{_WHITESPACE_PATTERN}[-\d]"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?={_WHITESPACE_PATTERN}[,}}\]])'

# from_json returns nested values as text, so only the raw JSON can distinguish them from strings.
_STARTS_WITH_BRACKET_SQL = " OR ".join(
    f"startswith(_{name}, '{bracket}')" for name in MESSAGE_FIELDS for bracket in "{["
)
_STATUS_SQL = f"""CASE
    WHEN length(record_key) <> 4 THEN 'bad_key'
    WHEN record_value IS NULL THEN 'null_payload'
    WHEN _pairs IS NULL THEN if(_text RLIKE r'{_NULL_PATTERN}', 'null_payload', 'malformed')
    WHEN NOT _standard AND size(array_except(map_keys(_pairs), array({_KNOWN_FIELDS_SQL}))) > 0 THEN 'unknown_field'
    WHEN (NOT _standard OR {_STARTS_WITH_BRACKET_SQL}) AND _text RLIKE r'{_NESTED_VALUE_PATTERN}' THEN 'nested_field'
    WHEN _author IS NULL OR _message IS NULL OR _recipient IS NULL THEN 'null_field'
    ELSE 'ok' END"""


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate records. Rows with the same partition and offset are exact copies from re-reading the log."""
    return records.distinct()


def _with_json_entries(records: DataFrame) -> DataFrame:
    """Add the decoded value as _text and, for a JSON object, its entries as _pairs, including duplicate keys.

    The text is truncated at the first invalid byte, so invalid UTF-8 only matters inside the first JSON value.
    If a field may be numeric, numbers are quoted before parsing, because the parser would lose digits.
    """
    quote_numbers_sql = (
        f"""regexp_replace(_text, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    )
    return (
        records.withColumn("_text", decode_utf8_prefix("record_value"))
        .withColumn(
            "_text",
            expr(
                f"if(_text RLIKE r'{_NUMBER_HINT_PATTERN}', {quote_numbers_sql}, _text)"
            ),
        )
        .withColumn(
            "_pairs", from_json("_text", "map<string, string>", _STRICT_JSON_OPTIONS)
        )
    )


def _with_message_fields(parsed: DataFrame) -> DataFrame:
    """Add the last value of each field as _author, _message and _recipient.

    Most records have exactly these three fields in order (_standard), so they skip the key lookup.
    """
    field_exprs = {}
    for index, name in enumerate(MESSAGE_FIELDS):
        last_index_sql = (
            f"size(_pairs) - int(array_position(reverse(map_keys(_pairs)), '{name}'))"
        )
        field_exprs[f"_{name}"] = (
            f"get(map_values(_pairs), if(_standard, {index}, {last_index_sql}))"
        )
    is_standard = expr(f"map_keys(_pairs) = array({_KNOWN_FIELDS_SQL})")
    return parsed.withColumn("_standard", is_standard).select(
        "*", *named_exprs(**field_exprs)
    )


def decode_messages(records: DataFrame, on_error: OnError = "quarantine") -> DataFrame:
    """Add msg_key, author, message, recipient and `status` to batch or streaming raw records.

    Only the first JSON value of a record is parsed. A duplicate field keeps its last value, and numbers
    and booleans are converted to strings. The status is the first of these that applies:

    bad_key        the key is neither null nor four bytes long
    null_payload   the value is null, or JSON null
    malformed      the value is not a strict JSON object in valid UTF-8
    unknown_field  the object has a field other than the three message fields
    nested_field   a field's value is an object or an array
    null_field     one of the three message fields is null or missing
    ok             none of the above

    The message fields are populated only for 'null_field' and 'ok'. With on_error="fail", any status
    other than 'ok' fails the job that reads the result.
    """
    validate_on_error(on_error)
    status_sql = _STATUS_SQL
    if on_error == "fail":
        error_sql = (
            f"printf('{BAD_RECORD_TEMPLATE}', log_partition, log_offset, {_STATUS_SQL})"
        )
        status_sql = f"if({_STATUS_SQL} = 'ok', 'ok', raise_error({error_sql}))"
    classified = _with_message_fields(_with_json_entries(records)).withColumn(
        "status", once(expr(status_sql))
    )
    return classified.select(
        *records.columns,
        decode_key().alias("msg_key"),
        *(
            expr(f"if(status IN ('ok', 'null_field'), _{name}, NULL) AS {name}")
            for name in MESSAGE_FIELDS
        ),
        "status",
    )


def get_bad_records(decoded: DataFrame) -> DataFrame:
    """Return the records to quarantine: those that are not 'ok', with their original bytes and status."""
    return decoded.filter("status <> 'ok'").drop("msg_key", *MESSAGE_FIELDS)


def get_first_bad_records(decoded: DataFrame) -> DataFrame:
    """Return the halt_offset and status of the first bad record in each log partition that has one."""
    return (
        get_bad_records(decoded)
        .groupBy("log_partition")
        .agg(
            *named_exprs(
                halt_offset="min(log_offset)", status="min_by(status, log_offset)"
            )
        )
    )


def salvage_messages(records: DataFrame) -> DataFrame:
    """Decode records leniently, treating keys of the wrong length as null and ignoring unknown fields.

    Adds msg_key, the three message fields and `recovered`. The message fields are null unless `recovered` is true.
    """
    message_schema = ", ".join(f"{name} string" for name in MESSAGE_FIELDS)
    parsed = _with_json_entries(records).withColumns(
        {
            "_fields": from_json("_text", message_schema, _STRICT_JSON_OPTIONS),
            # Prefix every string with a letter so that only nested values start with a bracket.
            "_marked": from_json(
                regexp_replace("_text", r'"((?:[^"\\]++|\\.)*+)"', '"s$1"'),
                "map<string, string>",
            ),
        }
    )
    has_nested_sql = f"""exists(map_entries(_marked), pair ->
        substr(pair.key, 2) IN ({_KNOWN_FIELDS_SQL}) AND (left(pair.value, 1) IN ('{{', '[')) IS TRUE)"""
    is_complete_sql = " AND ".join(
        f"_fields.{name} IS NOT NULL" for name in MESSAGE_FIELDS
    )
    is_recovered_sql = (
        f"(_pairs IS NOT NULL AND {is_complete_sql} AND NOT {has_nested_sql}) IS TRUE"
    )
    return parsed.withColumn("recovered", once(expr(is_recovered_sql))).select(
        *records.columns,
        decode_key().alias("msg_key"),
        *(
            expr(f"if(recovered, _fields.{name}, NULL) AS {name}")
            for name in MESSAGE_FIELDS
        ),
        "recovered",
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """Serialize each typed message to the wire format, as record_key and record_value."""
    return messages.withColumns(
        {"record_key": encode_key(), "record_value": encode_payload()}
    )


def standardize_records(records: DataFrame) -> DataFrame:
    """Re-encode a message log's decodable records in the canonical wire format, preserving their positions.

    `changed` is true if the re-encoded value differs from the original bytes.
    """
    decodable = decode_messages(deduplicate_records(records)).filter(
        "status IN ('ok', 'null_field', 'null_payload')"
    )
    encoded_value = when(expr("status <> 'null_payload'"), encode_payload())
    return decodable.withColumn("_value", encoded_value).selectExpr(
        *POSITION_COLUMNS,
        "topic",
        "ts",
        "record_key",
        "_value AS record_value",
        "NOT (_value <=> record_value) AS changed",
    )
