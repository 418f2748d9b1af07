"""The message wire format: a four-byte big-endian key and a compact JSON value."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, to_json

from chatsieve.schemas import MESSAGE_FIELDS


def encode_key(key: str = "msg_key") -> Column:
    """Encode an integer as four big-endian two's-complement bytes, preserving nulls."""
    return expr(f"unhex(lpad(hex(bigint({key}) & 4294967295), 8, '0'))")


def decode_key(key: str = "record_key") -> Column:
    """Decode four big-endian bytes as a signed integer. Any other length yields null."""
    unsigned = f"bigint(conv(hex({key}), 16, 10))"
    return expr(
        f"if(length({key}) = 4, int(shiftright(shiftleft({unsigned}, 32), 32)), NULL)"
    )


def encode_payload() -> Column:
    """Serialize the message fields of a row as UTF-8 JSON, including null fields."""
    return to_json(struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def decode_utf8_lossy(value: str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated sequence with U+FFFD."""
    return expr(f"make_valid_utf8(string({value}))")


def decode_utf8_prefix(value: str) -> Column:
    """Decode bytes as UTF-8, truncating at the first invalid byte, if any."""
    text = f"string({value})"
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    # Swap any literal U+FFFD for a placeholder of equal byte length, so that U+FFFD marks only decoding errors.
    sanitized = f"make_valid_utf8(replace({text}, '{replacement_char}', '...'))"
    prefix_length = (
        f"octet_length(substring_index({sanitized}, '{replacement_char}', 1))"
    )
    return expr(
        f"if(is_valid_utf8({text}), {text}, string(substr({value}, 1, {prefix_length})))"
    )
