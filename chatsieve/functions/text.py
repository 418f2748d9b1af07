"""Text tokenization, and normalization for matching spelling variants."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, lower, regexp_replace, translate


def tokens(text: str = "message") -> Column:
    """Tokenize text into maximal runs of Unicode letters and decimal digits, in order."""
    return expr(rf"regexp_extract_all({text}, r'[\p{{L}}\p{{Nd}}]+', 0)")


def split_on_whitespace(text: str = "message") -> Column:
    """Split text on spaces, tabs and line breaks, keeping punctuation."""
    return expr(rf"regexp_extract_all({text}, r'[^ \t\n\r]+', 0)")


def skeleton(text: str) -> Column:
    """Normalize a word: lowercase it, map leetspeak digits, strip accents and non-letters, collapse repeats.

    'D.4.r.r.r.n' and 'dárn' both normalize to 'darn'.
    """

    @arrow_udf("string")
    def normalize_nfkd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFKD")

    normalized = translate(lower(normalize_nfkd(expr(text))), "01345", "oieas")
    letters_only = regexp_replace(normalized, r"\P{L}+", "")
    return regexp_replace(letters_only, r"(.)(?=\1)", "")
