"""Per-document word, symbol and repetition counts, computed with built-in functions and no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct

from chatsieve.llm.documents import unpack_rows

_WORD_PATTERN_SQL = r"r'[^\x20\x09-\x0D]+'"


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add five count columns for `text`, replacing existing columns with the same names. All are 0 for null text.

    - `n_words`: words, split on ASCII whitespace;
    - `word_chars`: code points in words;
    - `n_symbols`: occurrences of the characters `#*$%&|<>`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.

    Trigrams are sorted so that duplicates are adjacent, which takes O(n log n) per text. They are first
    sorted as integer keys, with the hash in the high bits and the position in the low bits. Only trigrams
    with a duplicate hash are then sorted by their words.
    """
    sort_key_sql = "shiftleft(xxhash64(word, words[at + 1], words[at + 2]), 31) | at"
    same_hash_sql = " OR ".join(
        f"shiftright(number ^ get(numbers, i {sign} 1), 31) = 0" for sign in "-+"
    )
    candidates_sql = f"transform(filter(numbers, (number, i) -> {same_hash_sql}), number -> int(number & {2**31 - 1}))"
    trigram_sql = (
        "struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS phrase, at)"
    )
    tokenized = (
        docs.select(struct("*").alias("row"), coalesce("text", lit("")).alias("text"))
        .withColumn("words", expr(f"regexp_extract_all(text, {_WORD_PATTERN_SQL}, 0)"))
        .withColumn(
            "lines",
            expr(rf"filter(split(text, '\n'), line -> line RLIKE {_WORD_PATTERN_SQL})"),
        )
        .withColumn("starts", expr("slice(words, 1, greatest(size(words) - 2, 0))"))
        .withColumn(
            "numbers",
            expr(f"sort_array(transform(starts, (word, at) -> {sort_key_sql}))"),
        )
        .withColumn(
            "windows",
            expr(f"sort_array(transform({candidates_sql}, at -> {trigram_sql}))"),
        )
    )
    repeated_trigrams_sql = "filter(windows, (w, i) -> w.phrase IN (get(windows, i - 1).phrase, get(windows, i + 1).phrase))"
    repeated_positions_sql = f"array_distinct(flatten(transform({repeated_trigrams_sql}, w -> array(w.at, w.at + 1, w.at + 2))))"
    return unpack_rows(
        tokenized,
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols="bigint(regexp_count(text, '[#*$%&|<>]'))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=f"bigint(size({repeated_positions_sql}))",
    )
