"""Mask banned words with asterisks.

Dictionary entries are applied sequentially in UTF-8 key order. Each entry replaces every literal,
non-overlapping match in the partially masked text with a single '*'. Rather than applying every entry
to every text, a single search finds the few candidate entries, and only those are applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chatsieve.functions import once
from chatsieve.operators.matching import WordIndex
from chatsieve.operators.rules import banned_words, rule_table


def build_masking_index(word_table: DataFrame, *extra_cols: str) -> WordIndex:
    """Build an index that finds a text's candidate (rule_key, word) entries in application order.

    Masking only ever inserts asterisks, so a word can match only if each of its asterisk-free segments
    occurs in the original text. The index searches for the longest segment.
    """
    longest_segment_sql = "array_max(transform(split(rule_value, '[*]'), part -> (length(part), part))).part"
    entries = word_table.filter("rule_value <> ''").selectExpr(
        "rule_key",
        "rule_value AS word",
        *extra_cols,
        f"{longest_segment_sql} AS needle",
    )
    return WordIndex(entries, "needle")


def build_banned_word_index(word_log: DataFrame) -> WordIndex:
    """Build an index of the words banned as of the end of the log, for matching against unmasked text."""
    return WordIndex(banned_words(rule_table(word_log)))


def masked(text: str, entries: str) -> str:
    """Return SQL that masks `text` by applying each element of the `entries` array in order."""
    return f"aggregate({entries}, {text}, (so_far, entry) -> replace(so_far, entry.word, '*'))"


def mask_words(
    df: DataFrame, words: DataFrame | WordIndex, column: str = "message"
) -> DataFrame:
    """Mask a column using a word table or an index from `build_masking_index`. Nulls are preserved."""
    index = words if isinstance(words, WordIndex) else build_masking_index(words)
    candidates_df = index.find(df, column, "_found")
    return candidates_df.withColumn(column, expr(masked(f"`{column}`", "_found"))).drop(
        "_found"
    )


def _find_masking_differences(
    messages: DataFrame, index: WordIndex, **variants: str
) -> DataFrame:
    """Mask with each variant (SQL over the `found` entries) and return the messages whose results differ."""
    candidates_df = index.find(messages.select("seq", "message")).filter(
        "size(found) > 0"
    )
    variants_sql = ", ".join(
        f"{masked('message', sql)} AS {name}" for name, sql in variants.items()
    )
    baseline, *others = variants
    return (
        candidates_df.select(
            "seq", once(expr(f"struct({variants_sql})")).alias("texts")
        )
        .select("seq", "texts.*")
        .filter(" OR ".join(f"{baseline} <> {other}" for other in others))
    )


def compare_word_table_masking(
    messages: DataFrame, old_table: DataFrame, new_table: DataFrame
) -> DataFrame:
    """Return the messages that two word tables mask differently, searching each text only once."""
    entries = old_table.selectExpr("rule_key", "rule_value", "false AS is_new").union(
        new_table.selectExpr("rule_key", "rule_value", "true AS is_new")
    )
    return _find_masking_differences(
        messages,
        build_masking_index(entries, "is_new"),
        old_message="filter(found, e -> NOT e.is_new)",
        new_message="filter(found, e -> e.is_new)",
    )


def find_mask_order_conflicts(messages: DataFrame, word_table: DataFrame) -> DataFrame:
    """Return the messages whose masked text depends on the order in which entries are applied."""
    length_keyed_sql = (
        "transform(found, e -> struct(-length(e.word), e.rule_key, e.word AS word))"
    )
    return _find_masking_differences(
        messages,
        build_masking_index(word_table),
        by_key="found",
        by_key_reversed="reverse(found)",
        longest_first=f"sort_array({length_keyed_sql})",
    )


def mask_until_stable(messages: DataFrame, word_table: DataFrame) -> DataFrame:
    """Apply masking until it reaches a fixed point, and return only the messages that changed.

    After the first pass only words containing an asterisk can match, and each such match shortens the
    text. The number of passes is therefore bounded by the text length, and all run in one per-row expression.
    """
    changed_df = (
        build_masking_index(word_table)
        .find(messages.select("seq", "message"))
        .filter("size(found) > 0")
        .withColumn("text", once(expr(masked("message", "found"))))
        .filter("text <> message")
        .selectExpr(
            "seq",
            "text",
            "filter(found, e -> contains(e.word, '*') AND e.word <> '*') AS starred",
        )
    )

    def has_match_sql(text: str) -> str:
        return f"exists(starred, e -> contains({text}, e.word))"

    fixed_point_sql = f"""aggregate(
        if({has_match_sql("text")}, sequence(1, length(text)), array()),
        struct(text AS message, 1 AS n_passes, false AS stable),
        (state, step) -> CASE
            WHEN state.stable THEN state
            WHEN {has_match_sql("state.message")} THEN struct(
                {masked("state.message", "starred")} AS message,
                state.n_passes + 1 AS n_passes,
                false AS stable)
            ELSE struct(state.message AS message, state.n_passes AS n_passes, true AS stable) END)"""
    return changed_df.select("seq", once(expr(fixed_point_sql)).alias("final")).select(
        "seq", "final.message", "final.n_passes"
    )
