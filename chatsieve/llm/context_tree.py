"""Score texts with a byte-level context-tree weighting language model (Willems et al., 1995).

Each byte is encoded as eight binary decisions. Each decision is identified by the preceding bits of that
byte and has a tree whose nodes are the last 0, 1, 2, ... bytes of context. A node predicts using the
Krichevsky-Trofimov estimator on its counts, and is weighted against its children by their likelihood on
the training text. The trees are stored as one DataFrame per depth, with aggregations for the bottom-up
pass and joins for the top-down pass.

A node ID packs the oldest context byte into the lowest bits and the decision into the highest, so
shifting right by one byte gives the parent ID.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, shiftright

from chatsieve.functions import named_exprs
from chatsieve.llm import buffers
from chatsieve.llm.buffers import TextBuffer
from chatsieve.llm.documents import select_keyed_texts, stored_step, materialize_summary
from chatsieve.llm.key_tables import count_keys, sum_key_values
from chatsieve.operators.joins import repartition_for_fanout

# Never occurs in valid UTF-8. Used to left-pad the context and as the end-of-text marker.
BOUNDARY_BYTE = 0xFF


def compute_code_lengths(
    docs: DataFrame, train_filter: Column, depth: int = 5
) -> DataFrame:
    """Train on the rows matching `train_filter`, then score all rows using `depth` bytes of context.

    Each text is encoded as UTF-8 with A-Z lowercased, followed by an end-of-text marker. Each output row has
    `doc_id`, `text_hash` (distinguishes texts that share an ID), `learned_from`, `n_bytes`, the text's
    `log10_probability`, and `bits_per_byte` (code length divided by byte count, including the marker). The
    model is frozen during scoring, so results do not depend on row order.

    A null or empty text consists of the marker only. Duplicate rows each count in training and each appear
    in the output. With no training data, every byte costs 8 bits. Other columns are ignored.
    """
    if not 0 <= depth <= 6:
        raise ValueError("depth must be from 0 to 6")
    keyed_texts = select_keyed_texts(
        docs, coalesce(train_filter, lit(False)).alias("learn")
    )
    ngram_extractor = partial(_extract_ngrams, depth=depth)
    costs = stored_step(
        keyed_texts,
        lambda df: _with_ngram_costs(count_keys(df, ngram_extractor), depth),
        "costs",
    )
    return sum_key_values(keyed_texts, ngram_extractor, costs).selectExpr(
        "doc.id AS doc_id",
        "doc.version AS text_hash",
        "learn AS learned_from",
        "n_keys - 1 AS n_bytes",
        f"-bits * {math.log10(2)!r}D AS log10_probability",
        "bits / n_keys AS bits_per_byte",
    )


def _extract_ngrams(texts: TextBuffer, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and end-of-text marker with its `depth` preceding bytes into a little-endian integer."""
    ngram_size = depth + 1
    padded = np.insert(
        buffers.ascii_lower(texts).data,
        np.repeat(texts.bounds, ngram_size),
        BOUNDARY_BYTE,
    )
    counts = np.diff(texts.bounds) + 1
    starts = texts.bounds[:-1] + ngram_size * np.arange(len(counts)) + 1
    ngrams = buffers.pack_byte_ngrams(padded, ngram_size)[
        buffers.ranges(starts, counts)
    ]
    return ngrams.view(np.int64), buffers.counts_to_bounds(counts)


def _with_ngram_costs(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add `bits`, the code length of the last byte of each n-gram `key` given the preceding bytes.

    N-grams unseen in training are included with a count of zero. This leaves the weights unchanged and gives
    every context a path to a leaf. The joins have no hot keys, since a node has at most 256 children.
    """

    def decision_sql(bit_pos: int | str) -> str:
        return f"shiftright(256 + byte, {bit_pos} + 1)"

    def bit_probability_sql(bit_pos: int) -> str:
        return f"abs(1 - getbit(byte, {bit_pos}) - chances[{decision_sql(bit_pos)}])"

    context_mask = f"{256**depth - 1}L"
    ngrams = ngrams.selectExpr(
        "*", f"key & {context_mask} AS context", f"shiftright(key, {8 * depth}) AS byte"
    )
    leaves = (
        repartition_for_fanout(ngrams, "context")
        .selectExpr("*", "explode(sequence(0, 7)) AS place")
        .groupBy(
            "context",
            expr(f"shiftleft({decision_sql('place')}, {8 * depth}) | context AS node"),
        )
        .agg(
            *named_exprs(
                zeros="sum(n - n * getbit(byte, place))",
                ones="sum(n * getbit(byte, place))",
            )
        )
    )
    by_context = _compute_leaf_probabilities(leaves.drop("context"), depth).groupBy(
        expr(f"node & {context_mask} AS context")
    )
    probability_map = expr(
        f"map_from_entries(collect_list((shiftright(node, {8 * depth}), chance))) AS chances"
    )
    bits_sql = f"-log2({' * '.join(map(bit_probability_sql, range(8)))})"
    return ngrams.join(by_context.agg(probability_map), "context").selectExpr(
        "key", "n", f"{bits_sql} AS bits"
    )


def _compute_leaf_probabilities(leaves: DataFrame, depth: int) -> DataFrame:
    """Compute `chance`, the probability of a 1 bit at each leaf `node`, as a mixture of the estimates on its path."""
    levels = [
        materialize_summary(
            leaves.withColumn("log_children", lit(None).cast("double")), "level"
        )
    ]
    agg_exprs = named_exprs(
        zeros="sum(zeros)", ones="sum(ones)", log_children="sum(log_weighted)"
    )
    for _ in range(depth):
        by_parent = _weighted(levels[-1]).groupBy(shiftright("node", 8).alias("node"))
        levels.append(materialize_summary(by_parent.agg(*agg_exprs), "level"))

    def update_mixture(nodes: DataFrame) -> DataFrame:
        kt_estimate_sql = "(ones + 0.5D) / (zeros + ones + 1)"
        return _weighted(nodes).selectExpr(
            "node",
            f"chance + unspent * own_share * {kt_estimate_sql} AS chance",
            "unspent * (1 - own_share) AS unspent",
        )

    paths = update_mixture(
        levels.pop().selectExpr("*", "0D AS chance", "1D AS unspent")
    )
    for level in reversed(levels):
        paths = update_mixture(
            level.join(
                paths.withColumnRenamed("node", "parent"),
                expr("shiftright(node, 8) = parent"),
            )
        )
    return paths.select("node", "chance")


def _weighted(nodes: DataFrame) -> DataFrame:
    """Add each node's log weighted probability (`log_weighted`) and its own estimate's weight (`own_share`).

    The weighted probability is the mean of the node's Krichevsky-Trofimov probability and the product of its
    children's weighted probabilities. Leaves use only their own probability.
    """
    lgamma_zeros, lgamma_ones, lgamma_total = map(
        _log_gamma_sql, ("zeros + 0.5D", "ones + 0.5D", "zeros + ones + 1D")
    )
    log_own = expr(f"{lgamma_zeros} + {lgamma_ones} - {lgamma_total} - ln(pi())")
    log_mean_sql = "greatest(log_own, log_children) + ln((1 + exp(-abs(log_own - log_children))) / 2)"
    return nodes.withColumn("log_own", log_own).selectExpr(
        "*",
        f"coalesce({log_mean_sql}, log_own) AS log_weighted",
        "coalesce(1 / (1 + exp(log_children - log_own)), 1) AS own_share",
    )


def _log_gamma_sql(x: str) -> str:
    """Build SQL for ln(gamma(x)) using Stirling's series at x + 4. Accurate to about 1e-8 for x >= 0.5."""
    z = f"({x} + 4)"
    rising_factorial = " * ".join(f"({x} + {i})" for i in range(4))
    series = f"(1 / 12 - (1 / 360 - 1 / (1260 * {z} * {z})) / ({z} * {z})) / {z}"
    return f"(({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + {series} - ln({rising_factorial}))"
