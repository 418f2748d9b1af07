"""Match statistics for banned words, and impact estimates for proposed ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, max_by

from chatsieve.functions import named_exprs
from chatsieve.functions.clock import utc_day
from chatsieve.operators.history import build_ban_periods, active_entries_sql
from chatsieve.operators.masking import build_masking_index
from chatsieve.operators.matching import WordIndex
from chatsieve.operators.ordering import top_per_group
from chatsieve.operators.rules import banned_words
from chatsieve.sources.scratch import materialize


def count_word_hits(messages: DataFrame, word_table: DataFrame) -> DataFrame:
    """Count, per dictionary entry, the messages containing its word and the matches it masks.

    Entries apply in order, so each masks only what earlier entries left intact. `shadowed_by` is the
    first earlier entry whose word is a substring of this entry's word.
    """
    index = build_masking_index(word_table)
    match_count_sql = "(octet_length(s.text) - octet_length(replace(s.text, e.word))) div octet_length(e.word)"
    counts_per_entry_sql = f"""aggregate(
        found,
        struct(message AS text, CAST(array() AS array<bigint>) AS counts),
        (s, e) -> struct(replace(s.text, e.word, '*') AS text, concat(s.counts, array({match_count_sql})) AS counts)
    ).counts"""
    hits = (
        index.find(messages.select("message"))
        .filter("size(found) > 0")
        .selectExpr(
            "message",
            f"inline(arrays_zip(found, {counts_per_entry_sql})) AS (entry, n)",
        )
        .groupBy("entry.rule_key")
        .agg(
            *named_exprs(
                n_containing="count_if(contains(message, entry.word))",
                n_masked="count_if(n > 0)",
                n_replacements="sum(n)",
            )
        )
    )
    entries = word_table.filter("rule_value <> ''").selectExpr(
        "rule_key", "rule_value AS word"
    )
    shadowing_entries_sql = (
        "filter(found, e -> e.rule_key < rule_key AND contains(word, e.word))"
    )
    return (
        index.find(entries, "word")
        .join(hits, "rule_key", "left")
        .fillna(0)
        .selectExpr(
            "rule_key",
            "word",
            *hits.columns[1:],
            f"get({shadowing_entries_sql}, 0).rule_key AS shadowed_by",
        )
    )


def summarize_usage_during_bans(messages: DataFrame, word_log: DataFrame) -> DataFrame:
    """Count the messages and authors that used a word during each of its ban periods."""
    ban_periods = materialize(build_ban_periods(word_log), "bans").selectExpr(
        "*", "unix_micros(valid_from) AS from_us", "unix_micros(valid_to) AS to_us"
    )
    usage_counts = (
        WordIndex(ban_periods.select("word", "from_us", "to_us"))
        .find(messages)
        .selectExpr("author", f"inline({active_entries_sql('found')})")
        .groupBy("word", "from_us")
        .agg(*named_exprs(n_messages="count(*)", n_authors="count(DISTINCT author)"))
    )
    return (
        ban_periods.join(usage_counts, ["word", "from_us"], "left")
        .drop("from_us", "to_us")
        .fillna(0)
    )


def compute_proposed_word_impact(
    messages: DataFrame, word_table: DataFrame, requests: DataFrame
) -> DataFrame:
    """Count the messages each proposed word would match, and how many of them no banned word matches yet."""
    proposed_words = (
        requests.filter("word <> ''")
        .groupBy("word")
        .agg(count("*").alias("n_requests"))
    )
    words = proposed_words.join(
        banned_words(word_table).selectExpr("word", "true AS banned"), "word", "full"
    )
    words = words.selectExpr(
        "word", "n_requests", "banned IS NOT NULL AS already_banned"
    )
    match_counts = (
        WordIndex(words.drop("n_requests"))
        .find(messages)
        .selectExpr(
            "author",
            "NOT array_contains(found.already_banned, true) AS is_new",
            "found",
        )
        .selectExpr("author", "is_new", "explode(found.word) AS word")
        .groupBy("word")
        .agg(
            *named_exprs(
                n_messages="count(*)",
                n_authors="count(DISTINCT author)",
                n_new="count_if(is_new)",
            )
        )
    )
    return words.filter("n_requests > 0").join(match_counts, "word", "left").fillna(0)


def find_trending_words(
    messages: DataFrame, word_table: DataFrame, per_day: int = 10
) -> DataFrame:
    """Return, per UTC day, the banned words whose usage most exceeds their trailing 7-day average."""
    prior_week_count_sql = """coalesce(sum(n_messages) OVER (
        PARTITION BY word ORDER BY unix_date(day) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING), 0)"""
    trending_words = (
        WordIndex(banned_words(word_table))
        .matches(messages)
        .groupBy(utc_day().alias("day"), "word")
        .agg(count("*").alias("n_messages"))
        .selectExpr("*", f"{prior_week_count_sql} AS n_week_before")
        .filter("7 * n_messages > n_week_before")
    )
    return top_per_group(
        trending_words, ["day"], "7 * n_messages - n_week_before DESC, word", per_day
    ).select("day", "word", "place", "n_messages", "n_week_before")


def get_review_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null review verdict for each message as `label`."""
    decided_reviews = reviews.filter("abusive IS NOT NULL")
    return decided_reviews.groupBy("seq").agg(
        max_by("abusive", "review_id").alias("label")
    )


def compute_review_precision(
    messages: DataFrame, word_table: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each banned word's precision: the share of its reviewed matches labelled abusive."""
    banned_df = banned_words(word_table)
    labelled_messages = messages.select("seq", "message").join(
        get_review_labels(reviews), "seq"
    )
    review_stats = (
        WordIndex(banned_df)
        .find(labelled_messages)
        .selectExpr("label", "size(found) = 1 AS alone", "explode(found.word) AS word")
        .groupBy("word")
        .agg(
            *named_exprs(
                n_reviewed="count(*)",
                n_abusive="count_if(label)",
                abusive_share="count_if(label) / count(*)",
                n_sole_catches="count_if(label AND alone)",
            )
        )
    )
    return banned_df.join(review_stats, "word", "left").fillna(
        0, ["n_reviewed", "n_abusive", "n_sole_catches"]
    )
