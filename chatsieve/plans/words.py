"""Reports for maintaining the banned-word dictionary."""

from pyspark.sql import DataFrame, SparkSession

from chatsieve.analytics import spellings, words
from chatsieve.operators.rules import rule_table
from chatsieve.plans.shared_sql import (
    TOKENS_EXPR,
    UTC_DAY_EXPR,
    WITH,
    ordered_words_sql,
    masked,
)
from chatsieve.sources.tables import Tables


def _load_messages_and_words(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return tables["messages"], rule_table(tables["word_log"])


def word_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each dictionary entry and identify entries shadowed by earlier ones.

    Entries that mask nothing can be removed. `n_containing` counts messages containing the word, `n_masked`
    those that still contain it after earlier entries are applied, and `n_replacements` the occurrences masked.
    """
    return words.count_word_hits(*_load_messages_and_words(Tables(spark, data_dir)))


WORD_HIT_COUNTS_SQL = f"""{WITH},
entries AS (
    SELECT rule_key, rule_value AS word,
           list_slice({ordered_words_sql("word_table")}, 1, row_number() OVER (ORDER BY rule_key) - 1) AS earlier
    FROM word_table WHERE rule_value <> ''
),
turns AS (
    SELECT rule_key, contains(message, word) AS held, len(string_split({masked("earlier")}, word)) - 1 AS n
    FROM (FROM messages SEMI JOIN hits USING (seq))
    JOIN entries ON contains(message, word) OR contains(word, '*')
)
SELECT rule_key, word, count(*) FILTER (held) AS n_containing, count(*) FILTER (n > 0) AS n_masked,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_replacements,
       (SELECT min(o.rule_key) FROM entries o
        WHERE o.rule_key < e.rule_key AND contains(e.word, o.word)) AS shadowed_by
FROM entries e LEFT JOIN turns USING (rule_key) GROUP BY e.rule_key, e.word"""


def word_ban_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each word's ban periods and how often it was sent during each one.

    This shows whether bans deter usage. Returns one row per continuous ban period, merged across rule keys.
    `valid_to` is null while the ban is active.
    """
    tables = Tables(spark, data_dir)
    return words.summarize_usage_during_bans(tables["messages"], tables["word_log"])


WORD_BAN_PERIODS_SQL = f"""{WITH},
spans AS (
    SELECT word, valid_from, max(coalesce(valid_to, 'infinity')) AS ends FROM word_spans
    WHERE valid_to IS DISTINCT FROM valid_from GROUP BY ALL
),
breaks AS (
    SELECT *, valid_from > max(ends) OVER (PARTITION BY word ORDER BY valid_from
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_break
    FROM spans
),
bans AS (
    SELECT word, min(valid_from) AS valid_from, max(ends) AS ends
    FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY word ORDER BY valid_from) AS ban_no
          FROM breaks)
    GROUP BY word, ban_no
)
SELECT word, valid_from, nullif(ends, 'infinity') AS valid_to, count(seq) AS n_messages,
       count(DISTINCT author) AS n_authors
FROM bans LEFT JOIN messages ON ts >= valid_from AND ts < ends AND contains(message, word)
GROUP BY ALL"""


def proposed_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many messages each proposed word would affect beyond the current dictionary.

    Run this before banning to catch common or redundant words. `n_new` counts messages that contain the
    proposed word and no currently banned word.
    """
    tables = Tables(spark, data_dir)
    return words.compute_proposed_word_impact(
        *_load_messages_and_words(tables), tables["word_requests"]
    )


PROPOSED_WORD_IMPACT_SQL = f"""{WITH}
SELECT word, n_requests, already_banned, count(seq) AS n_messages,
       count(DISTINCT author) AS n_authors, count(*) FILTER (is_new) AS n_new
FROM (SELECT word, count(*) AS n_requests, word IN (FROM banned) AS already_banned
      FROM word_requests WHERE word <> '' GROUP BY word)
LEFT JOIN (SELECT *, seq NOT IN (SELECT seq FROM hits) AS is_new FROM messages) ON contains(message, word)
GROUP BY ALL"""


def trending_banned_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten banned words with the largest increase in usage each day.

    A spike often indicates a campaign. Words are ranked by seven times the day's message count minus the
    total for the previous seven days.
    """
    return words.find_trending_words(*_load_messages_and_words(Tables(spark, data_dir)))


TRENDING_BANNED_WORDS_SQL = f"""{WITH},
daily AS (SELECT {UTC_DAY_EXPR} AS day, word, count(*) AS n_messages FROM hits GROUP BY ALL),
compared AS (
    SELECT d.*, CAST(coalesce(sum(e.n_messages), 0) AS BIGINT) AS n_week_before
    FROM daily d LEFT JOIN daily e ON e.word = d.word AND d.day - e.day BETWEEN 1 AND 7 GROUP BY ALL
)
SELECT day, word,
       CAST(row_number() OVER (PARTITION BY day ORDER BY n_week_before - 7 * n_messages, word)
            AS INTEGER) AS place,
       n_messages, n_week_before
FROM compared WHERE 7 * n_messages > n_week_before QUALIFY place <= 10"""


def word_review_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each banned word's precision against moderator reviews.

    A low `abusive_share` indicates a word that mostly produces false positives. `n_sole_catches` counts
    abusive messages that match no other banned word.
    """
    tables = Tables(spark, data_dir)
    return words.compute_review_precision(
        *_load_messages_and_words(tables), tables["message_reviews"]
    )


WORD_REVIEW_PRECISION_SQL = f"""{WITH},
labelled AS (
    SELECT word, label, count(*) OVER (PARTITION BY seq) AS n_words
    FROM hits JOIN (SELECT seq, arg_max(abusive, review_id) AS label
                    FROM message_reviews WHERE abusive IS NOT NULL GROUP BY seq) USING (seq)
)
SELECT word, count(label) AS n_reviewed, count(*) FILTER (label) AS n_abusive,
       n_abusive / nullif(n_reviewed, 0) AS abusive_share,
       count(*) FILTER (label AND n_words = 1) AS n_sole_catches
FROM banned LEFT JOIN labelled USING (word) GROUP BY word"""


def overmasked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tokens that are partially masked because they contain a banned word as a substring.

    Moderators review the list for false positives. Returns one row per banned word and longer token
    containing it, with the token's occurrence, message and author counts.
    """
    return spellings.find_overmasked_tokens(
        *_load_messages_and_words(Tables(spark, data_dir))
    )


OVERMASKED_TOKENS_SQL = f"""{WITH}
SELECT word, token, n_occurrences, n_messages, n_authors
FROM (SELECT token, count(*) AS n_occurrences, count(DISTINCT seq) AS n_messages,
             count(DISTINCT author) AS n_authors
      FROM (SELECT seq, author, unnest({TOKENS_EXPR}) AS token FROM messages) GROUP BY token)
JOIN banned ON contains(token, word) AND token <> word"""


def disguised_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spellings that evade masking through case, digits, accents, separators or repeated characters.

    Returns one row per banned word and unmasked spelling with the same normalized form (see
    `functions.text`), with message and author counts.
    """
    return spellings.disguised_words(*_load_messages_and_words(Tables(spark, data_dir)))


def near_miss_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmasked tokens at edit distance 1 from a banned word.

    These are typos or deliberate evasions. Only banned words of five or more characters are considered.
    `first_ts` is when the spelling was first seen.
    """
    return spellings.find_near_miss_spellings(
        *_load_messages_and_words(Tables(spark, data_dir))
    )


NEAR_MISS_SPELLINGS_SQL = f"""{WITH},
vocabulary AS (
    SELECT * FROM (
        SELECT token, count(DISTINCT seq) AS n_messages, min(ts) AS first_ts
        FROM (SELECT seq, ts, unnest({TOKENS_EXPR}) AS token FROM messages) GROUP BY token
    ) ANTI JOIN banned ON contains(token, word)
),
cut_tokens AS (
    SELECT *, if(i = 0, token, left(token, i - 1) || substr(token, i + 1)) AS rest
    FROM (SELECT *, unnest(generate_series(0, length(token))) AS i FROM vocabulary)
),
cut_words AS (
    SELECT *, if(j = 0, word, left(word, j - 1) || substr(word, j + 1)) AS rest
    FROM (SELECT word, unnest(generate_series(0, length(word))) AS j FROM banned WHERE length(word) >= 5)
)
SELECT DISTINCT word, token, n_messages, first_ts
FROM cut_tokens JOIN cut_words USING (rest) WHERE i = j OR i = 0 OR j = 0"""


def ban_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new banned words: the 200 unmasked tokens most strongly associated with blocked messages.

    Recipients' blocks serve as implicit labels. A token must appear in at least five blocked messages.
    `odds_ratio` compares its odds of appearing in blocked messages with its odds in all others.
    """
    messages, block_log, word_log = Tables(spark, data_dir).archive()
    return spellings.find_ban_candidates(
        messages, rule_table(block_log), rule_table(word_log)
    )


BAN_CANDIDATES_SQL = f"""{WITH}
SELECT token, n_blocked, n_other,
       (n_blocked + 5e-1) * ((SELECT count(*) FROM judged WHERE NOT blocked) - n_other + 5e-1)
           / (((SELECT count(*) FROM judged WHERE blocked) - n_blocked + 5e-1) * (n_other + 5e-1))
           AS odds_ratio
FROM (SELECT token, count(DISTINCT seq) FILTER (blocked) AS n_blocked,
             count(DISTINCT seq) FILTER (NOT blocked) AS n_other
      FROM (SELECT seq, blocked, unnest({TOKENS_EXPR}) AS token FROM judged)
      GROUP BY token HAVING n_blocked >= 5)
ANTI JOIN banned ON contains(token, word)
ORDER BY odds_ratio DESC, token LIMIT 200"""
