"""Finds unlisted tokens that occur in similar contexts to a banned word, as candidates for new slang.

Each token is represented by a vector of its context tokens, weighted by shifted positive pointwise
mutual information (PMI), which skip-gram embeddings approximate (Levy and Goldberg, 2014). Computing it
from co-occurrence counts takes only a few aggregations and keeps the vocabulary distributed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from chatsieve.functions import named_exprs, once
from chatsieve.functions.text import tokens
from chatsieve.operators.joins import join_skewed
from chatsieve.operators.matching import WordIndex
from chatsieve.operators.ordering import top_per_group
from chatsieve.operators.rules import banned_words
from chatsieve.sources.scratch import materialize

# Shrinkage constants: the token co-occurrence count and shared context count at which similarity is halved.
_HALF_TRUSTED_TOKEN, _HALF_TRUSTED_PAIR = 30, 4

# Banned word vectors are broadcast one block at a time, in blocks of about this many entries.
BROADCAST_WEIGHTS = 1_000_000

# Approximate limit on (word, token) pairs per task, so that the dot product aggregation fits in memory.
_PAIRS_PER_TASK = 500_000

# PMI shift: a context is kept if it co-occurs with the token more than this many times as often as by chance.
_MIN_LIFT = 2


def _count_token_contexts(texts: DataFrame, window: int) -> DataFrame:
    """Count co-occurrences (`n`) of each `token` with each other token (`context`) within `window` positions."""
    offsets = range(1, window + 1)
    shifted_arrays = ", ".join(
        f"slice(tokens, {1 + offset}, size(tokens))" for offset in offsets
    )
    next_columns = ", ".join(f"next_{offset}" for offset in offsets)
    cooccurrences = (
        texts.select(once(tokens()).alias("tokens"))
        .selectExpr(
            f"inline(arrays_zip(tokens, {shifted_arrays})) AS (token, {next_columns})"
        )
        .selectExpr("token", f"explode(array({next_columns})) AS next")
        .filter("token <> next")
        .groupBy(*named_exprs(one="least(token, next)", other="greatest(token, next)"))
        .agg(count("*").alias("n"))
    )
    symmetric_pairs_sql = (
        "stack(2, one, xxhash64(other), other, xxhash64(one)) AS (token, context)"
    )
    return materialize(cooccurrences, "contexts").selectExpr(symmetric_pairs_sql, "n")


def _count_banned_word_contexts(
    texts: DataFrame, banned_df: DataFrame, window: int
) -> DataFrame:
    """Count context co-occurrences for each banned word (as `token`), including phrase and substring matches.

    Each match is replaced by an uppercase sentinel, which cannot otherwise occur in the lowercased texts.
    """
    context_tokens_sql = ", ".join(
        f"get(tokens, at + {offset})" for offset in range(-window, window + 1) if offset
    )
    counts = (
        WordIndex(banned_df.selectExpr("word", "lower(word) AS needle"), "needle")
        .matches(texts)
        .select("word", once(tokens("replace(message, needle, 'X')")).alias("tokens"))
        .selectExpr("*", "posexplode(tokens) AS (at, used)")
        .filter("contains(used, 'X')")
        .selectExpr("word", f"explode(array({context_tokens_sql})) AS beside")
        .filter("NOT contains(beside, 'X')")
        .groupBy(*named_exprs(token="word", context="xxhash64(beside)"))
        .agg(count("*").alias("n"))
    )
    return materialize(counts, "contexts")


def _build_context_vectors(counts: DataFrame, context_probs: DataFrame) -> DataFrame:
    """Build a sparse unit vector (token, context, weight) per token, with its total co-occurrences as `seen`.

    `context_probs` holds each context's marginal probability. A token with no positive shifted PMI keeps
    only its highest-scoring context. Token totals are materialized because Spark would otherwise shuffle
    all of `counts` before discovering how small the totals are.
    """
    token_totals = materialize(
        counts.groupBy("token").agg(F.sum("n").alias("seen")), "seen"
    )
    shifted_pmi = join_skewed(
        join_skewed(counts, context_probs, ["context"]), token_totals, ["token"]
    ).selectExpr(
        "token",
        "context",
        "seen",
        f"ln((n + 1) / ({_MIN_LIFT} * seen * share + 1)) AS lift",
    )
    shifted_pmi = materialize(shifted_pmi, "lifts")
    norms = shifted_pmi.groupBy("token").agg(
        *named_exprs(
            norm="sqrt(sum(pow(greatest(lift, 0), 2)))",
            best="max(struct(lift, context)).context",
        )
    )
    vector_entries = join_skewed(
        shifted_pmi,
        materialize(norms, "norms"),
        ["token"],
        where="lift > 0 OR context = best",
    )
    return vector_entries.selectExpr(
        "token", "context", "seen", "if(norm > 0, lift / norm, 1) AS weight"
    )


def _find_nearest_tokens(
    vectors: DataFrame, targets: DataFrame, typicality: DataFrame, top_k: int
) -> DataFrame:
    """Return the `top_k` highest-scoring tokens for each word in one block of `targets`.

    `vectors` is partitioned by token, so each (word, token) dot product is computed within a single task
    and only each task's top results are shuffled.
    """
    similarity_sql = (
        f"bround(sum(weight * pull) * count(*) / (count(*) + {_HALF_TRUSTED_PAIR}), 9)"
    )
    similarities = (
        vectors.join(broadcast(targets), "context")
        .groupBy("word_id", "token")
        .agg(*named_exprs(similarity=similarity_sql, n_contexts="count(*)"))
        .join(typicality.hint("shuffle_hash"), "token")
    )
    return materialize(
        top_per_group(
            similarities, ["word_id"], "similarity * typicality DESC, token", top_k
        ),
        "nearest",
    )


def find_word_neighbours(
    messages: DataFrame, word_table: DataFrame, top_k: int = 10, window: int = 2
) -> DataFrame:
    """Find the `top_k` most similar unmasked tokens for each banned word or phrase that has a context.

    Texts are lowercased and deduplicated so that message floods do not bias the counts. `similarity` is the
    cosine similarity of the two vectors, discounted if the token is rare or few contexts are shared.
    `typicality` is the token's mean discounted cosine similarity to all banned words. Tokens are ranked by
    the product of the two, which demotes spurious matches with a single word.
    """
    banned_df = banned_words(word_table)
    texts = materialize(
        messages.selectExpr("lower(message) AS message").distinct(), "texts"
    )
    counts = _count_token_contexts(texts, window)
    (total,) = counts.selectExpr("coalesce(sum(n), 1)").first()
    context_probs = materialize(
        counts.groupBy("context").agg(expr(f"sum(n) / {total}D AS share")), "shares"
    )

    targets = _build_context_vectors(
        _count_banned_word_contexts(texts, banned_df, window), context_probs
    )
    targets = materialize(
        targets.selectExpr("xxhash64(token) AS word_id", "context", "weight AS pull"),
        "targets",
    )
    n_weights, n_words = targets.selectExpr(
        "count(*)", "greatest(count(DISTINCT word_id), 1)"
    ).first()
    candidates = _build_context_vectors(
        WordIndex(banned_df).flag(counts, "token").filter("NOT flagged"), context_probs
    )
    discounted_weight_sql = f"weight * seen / (seen + {_HALF_TRUSTED_TOKEN}) AS weight"
    candidates = materialize(
        candidates.selectExpr("token", "context", discounted_weight_sql), "vectors"
    )

    centroid = targets.groupBy("context").agg(expr(f"sum(pull) / {n_words} AS pull"))
    typicality = join_skewed(
        candidates, materialize(centroid, "centre"), ["context"]
    ).groupBy("token")
    typicality = materialize(
        typicality.agg(*named_exprs(typicality="bround(sum(weight * pull), 9)")),
        "typical",
    )
    n_blocks = n_weights // BROADCAST_WEIGHTS + 1
    n_partitions = typicality.count() * n_words // (n_blocks * _PAIRS_PER_TASK)
    n_partitions = max(
        n_partitions,
        int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    vectors = candidates.repartition(n_partitions, "token")
    blocks = (
        targets.filter(f"pmod(word_id, {n_blocks}) = {block_id}")
        for block_id in range(n_blocks)
    )
    neighbours = reduce(
        DataFrame.union,
        (_find_nearest_tokens(vectors, block, typicality, top_k) for block in blocks),
    )
    return neighbours.join(banned_df, expr("word_id = xxhash64(word)")).selectExpr(
        "word", "place", "token AS neighbour", "similarity", "typicality", "n_contexts"
    )
