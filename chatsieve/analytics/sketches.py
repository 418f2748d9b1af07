"""Approximate analytics with documented error bounds, based on compact data sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_sub, expr, lit, spark_partition_id

from chatsieve.functions import named_exprs
from chatsieve.functions.clock import MICROS_PER_SECOND, next_monday, utc_day
from chatsieve.functions.text import tokens
from chatsieve.operators.blocking import PAIR_COLUMNS, get_blocked_pairs
from chatsieve.operators.joins import join_skewed
from chatsieve.operators.moderation import get_complete_messages

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
_REACH = {"authors": "author", "recipients": "recipient", "pairs": "author, recipient"}

# Phrase sketches are merged in a two-level tree, so no single task has to read every task's sketch.
SKETCHES_PER_MERGE = 512

# With 6 bits per pair and 3 pairs per 64-bit word, the Bloom filter's false positive rate is about 0.15%.
_SCREEN_BITS = 6
_SCREEN_PAIRS_PER_WORD = 3

# With smaller files, Parquet footers would add noticeably to the size of the Bloom filter.
_SCREEN_WORDS_PER_FILE = 50_000


def build_daily_reach_sketches(judged_messages: DataFrame) -> DataFrame:
    """Return message counts and HyperLogLog sketches of authors, recipients and pairs per UTC day and verdict."""
    sketches = {
        name: f"hll_sketch_agg(xxhash64({columns}), {_HLL_BITS})"
        for name, columns in _REACH.items()
    }
    return judged_messages.groupBy(utc_day().alias("day"), "verdict").agg(
        *named_exprs(n_messages="count(*)", **sketches)
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors, recipients and pairs per day, month and 'all' by merging the daily sketches."""
    estimates = {
        f"n_{name}": f"hll_sketch_estimate(hll_union_agg({name}))" for name in _REACH
    }
    return (
        daily_sketches.selectExpr(
            "*", "explode(array(string(day), left(string(day), 7), 'all')) AS period"
        )
        .groupBy("period", "verdict")
        .agg(*named_exprs(n_messages="sum(n_messages)", **estimates))
    )


def find_frequent_blocked_phrases(
    messages: DataFrame, block_table: DataFrame, inverse_support: int = 2000
) -> DataFrame:
    """Return the bigrams that account for at least 1 / `inverse_support` of all bigrams in blocked messages.

    Each task keeps a fixed-size frequent-items sketch, so the long tail of rare phrases is never
    shuffled. Estimates never undercount, and overcount by less than an eighth of the threshold.
    """
    # The sketch's error is at most 8/3 of the total count divided by the number of tracked items.
    max_items_tracked = 22 * inverse_support
    bigrams_sql = "transform(slice(tokens, 2, size(tokens)), (token, i) -> concat(tokens[i], ' ', token))"
    return (
        join_skewed(
            get_complete_messages(messages),
            get_blocked_pairs(block_table),
            PAIR_COLUMNS,
            "left_semi",
        )
        .select(tokens().alias("tokens"), spark_partition_id().alias("task"))
        .selectExpr("task", f"explode({bigrams_sql}) AS phrase")
        .groupBy(expr(f"task div {SKETCHES_PER_MERGE}"))
        .agg(
            *named_exprs(
                sketch=f"approx_top_k_accumulate(phrase, {max_items_tracked})",
                total="count(*)",
            )
        )
        .groupBy(lit(True))
        .agg(
            *named_exprs(
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
                total="sum(total)",
            )
        )
        .selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (phrase, n_estimated)",
        )
        .filter(f"n_estimated * {inverse_support} >= total")
        .drop("total")
    )


def compute_block_duration_quantiles(periods: DataFrame) -> DataFrame:
    """Compute approximate duration quantiles of `block_periods` by start week, with a rank error of at most 0.01%."""
    duration_seconds_sql = (
        f"(unix_micros(valid_to) - unix_micros(valid_from)) / {MICROS_PER_SECOND}"
    )
    return (
        periods.groupBy(date_sub(next_monday("valid_from"), 7).alias("week_start"))
        .agg(
            *named_exprs(
                n_ended="count(valid_to)",
                n_open="count_if(valid_to IS NULL)",
                q=f"percentile_approx({duration_seconds_sql}, array(0.5, 0.9, 0.99), 10000)",
            )
        )
        .selectExpr(
            "*", "q[0] AS p50_seconds", "q[1] AS p90_seconds", "q[2] AS p99_seconds"
        )
        .drop("q")
    )


def _bloom_position_sql(n_words: int) -> list[str]:
    """Return SQL expressions for a pair's word index in the Bloom filter and its bitmask within that word."""
    hash_sql = "xxhash64(1, recipient, author)"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
        for i in range(_SCREEN_BITS)
    )
    return [
        f"pmod(xxhash64(recipient, author), {n_words}L) AS word_no",
        f"{bitmask_sql} AS pair_bits",
    ]


def build_block_bloom_filter(block_table: DataFrame) -> DataFrame:
    """Build a Bloom filter of all blocked pairs as a table of 64-bit words, using under 6 bytes per pair.

    All bits for a pair fall in one word, so the filter is built with an aggregation and probed with
    an equi-join, and never has to fit on one machine.
    """
    pairs = get_blocked_pairs(block_table)
    n_words = pairs.count() // _SCREEN_PAIRS_PER_WORD + 1024
    return (
        pairs.selectExpr(*_bloom_position_sql(n_words))
        .groupBy("word_no")
        .agg(*named_exprs(bits="bit_or(pair_bits)", n_words=f"{n_words}L"))
        .coalesce(n_words // _SCREEN_WORDS_PER_FILE + 1)
    )


def filter_possibly_blocked(messages: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the messages that match the Bloom filter. False positives are possible, but false negatives are not."""
    (n_words,) = bloom_filter.select("n_words").first() or (1,)
    hashed_messages = messages.selectExpr("*", *_bloom_position_sql(n_words))
    matches = join_skewed(
        hashed_messages, bloom_filter, ["word_no"], where="bits & pair_bits = pair_bits"
    )
    return matches.select(*messages.columns)
