"""False positives and false negatives of exact substring masking.

Messages are first reduced to their distinct tokens, so the expensive comparisons run once per token.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, concat, desc, explode, expr

from chatsieve.functions import named_exprs, once
from chatsieve.functions.text import skeleton, split_on_whitespace, tokens
from chatsieve.operators.blocking import mark_blocked
from chatsieve.operators.joins import join_skewed
from chatsieve.operators.matching import WordIndex
from chatsieve.operators.moderation import get_complete_messages
from chatsieve.operators.rules import banned_words
from chatsieve.sources.scratch import materialize


def find_overmasked_tokens(messages: DataFrame, word_table: DataFrame) -> DataFrame:
    """Return the tokens that contain a banned word as a proper substring, with usage counts."""
    is_substring_sql = "word -> contains(token, word) AND token <> word"
    return (
        WordIndex(banned_words(word_table))
        .find(messages)
        .filter("size(found) > 0")
        .select(
            "seq", "author", expr("found.word AS words"), once(tokens()).alias("tokens")
        )
        .selectExpr(
            "*",
            f"explode(filter(tokens, token -> exists(words, {is_substring_sql}))) AS token",
        )
        .selectExpr(
            "seq",
            "author",
            "token",
            f"explode(filter(words, {is_substring_sql})) AS word",
        )
        .groupBy("word", "token")
        .agg(
            *named_exprs(
                n_occurrences="count(*)",
                n_messages="count(DISTINCT seq)",
                n_authors="count(DISTINCT author)",
            )
        )
    )


def disguised_words(
    messages: DataFrame, word_table: DataFrame, min_length: int = 3
) -> DataFrame:
    """Return the unmasked spellings that normalize to the same `skeleton` as a banned word."""
    banned = banned_words(word_table)
    usages = messages.select(
        "author", explode(array_distinct(split_on_whitespace())).alias("spelling")
    )
    banned_skeletons = banned.withColumn("skeleton", once(skeleton("word"))).filter(
        f"length(skeleton) >= {min_length}"
    )
    spellings = (
        usages.select("spelling")
        .distinct()
        .withColumn("skeleton", once(skeleton("spelling")))
    )
    obfuscations = (
        WordIndex(banned)
        .flag(spellings.join(banned_skeletons, "skeleton"), "spelling")
        .filter("NOT flagged")
    )
    # Rescanning the messages is cheaper than shuffling every author's full vocabulary.
    return (
        join_skewed(
            usages,
            materialize(obfuscations.select("word", "spelling"), "disguises"),
            ["spelling"],
        )
        .groupBy("word", "spelling")
        .agg(*named_exprs(n_messages="count(*)", n_authors="count(DISTINCT author)"))
    )


def find_near_miss_spellings(
    messages: DataFrame, word_table: DataFrame, min_length: int = 5
) -> DataFrame:
    """Return the unmasked tokens at Levenshtein distance 1 from a banned word.

    A single edit leaves either the first or the second half of a word unchanged, so the halves serve as
    join keys and the edit distance is computed only for the resulting candidate pairs.
    """

    def explode_halves_sql(column: str) -> str:
        prefix = f"left({column}, size div 2)"
        suffix = f"right({column}, size - size div 2)"
        return f"posexplode(array({prefix}, {suffix})) AS (side, half)"

    banned = banned_words(word_table)
    word_halves = (
        banned.selectExpr("word", "length(word) AS size")
        .filter(f"size >= {min_length}")
        .selectExpr("*", explode_halves_sql("word"))
    )
    near_misses = (
        messages.select("ts", explode(array_distinct(tokens())).alias("token"))
        .filter(f"length(token) >= {min_length - 1}")
        .groupBy("token")
        .agg(*named_exprs(n_messages="count(*)", first_ts="min(ts)"))
        .selectExpr(
            "*", "explode(sequence(length(token) - 1, length(token) + 1)) AS size"
        )
        .selectExpr("*", explode_halves_sql("token"))
        .join(word_halves, ["size", "side", "half"])
        .filter("levenshtein(word, token, 1) = 1")
        .select("word", "token", "n_messages", "first_ts")
        .distinct()
    )
    return (
        WordIndex(banned)
        .flag(near_misses, "token")
        .filter("NOT flagged")
        .drop("flagged")
    )


def find_ban_candidates(
    messages: DataFrame,
    block_table: DataFrame,
    word_table: DataFrame,
    top_n: int = 200,
    min_blocked: int = 5,
) -> DataFrame:
    """Return the `top_n` unmasked tokens most associated with blocked messages, ranked by smoothed odds ratio."""
    # Append an empty sentinel token to every message, so its counts give the message totals.
    exploded_tokens = explode(concat(array_distinct(tokens()), expr("array('')")))
    token_counts = materialize(
        mark_blocked(get_complete_messages(messages), block_table)
        .select("blocked", exploded_tokens.alias("token"))
        .groupBy("token")
        .agg(
            *named_exprs(n_blocked="count_if(blocked)", n_other="count_if(NOT blocked)")
        )
        .filter(f"n_blocked >= {min_blocked}"),
        "tokens",
    )
    total_blocked, total_other = token_counts.filter("token = ''").select(
        "n_blocked", "n_other"
    ).first() or (0, 0)
    odds_ratio_sql = f"""(n_blocked + 0.5D) * ({total_other}L - n_other + 0.5D)
                     / (({total_blocked}L - n_blocked + 0.5D) * (n_other + 0.5D))"""
    return (
        WordIndex(banned_words(word_table))
        .flag(token_counts.filter("token <> ''"), "token")
        .filter("NOT flagged")
        .selectExpr("token", "n_blocked", "n_other", f"{odds_ratio_sql} AS odds_ratio")
        .orderBy(desc("odds_ratio"), "token")
        .limit(top_n)
    )
