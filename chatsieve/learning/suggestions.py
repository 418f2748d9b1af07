"""Recommend authors to block based on all users' block lists.

Authors are clustered into communities (the `circle` column) that tend to be blocked together. A user's
candidates are the most-blocked authors in the communities they already block from, the most-blocked
authors overall, and authors who block that user. The ranking within a community is the same for all
users, so the exact top N per user can be computed without a cross join of users and authors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, count, expr

from chatsieve.functions import named_exprs
from chatsieve.functions.lists import distinct_list_names
from chatsieve.operators.joins import join_skewed
from chatsieve.operators.ordering import top_per_group
from chatsieve.sources.scratch import materialize

# Every author also belongs to this global community. Detected community IDs are never negative.
_GLOBAL_COMMUNITY_ID = -1

# Score for an author who blocks the user, expressed as the probability of a reciprocal block.
_RECIPROCAL_BLOCK_WEIGHT = 0.3

# Added to each community's total block count to avoid overconfident scores in tiny communities.
_SMOOTHING = 2


def split_holdout_edges(block_table: DataFrame, min_list_size: int = 3) -> DataFrame:
    """Build the block graph without self-loops, marking one holdout edge per user as `hidden`.

    Only lists with at least `min_list_size` authors get a holdout edge. It is selected by hashing the
    user and author names, so evaluation is reproducible.
    """
    blocked_authors = array_remove(distinct_list_names("rule_value"), col("rule_key"))
    holdout_sql = "array_min(transform(names, name -> (md5(concat(user_name, ';', name)), name))).name"
    return (
        block_table.select(
            expr("rule_key AS user_name"), blocked_authors.alias("names")
        )
        .selectExpr(
            "*", f"if(size(names) >= {min_list_size}, {holdout_sql}, NULL) AS chosen"
        )
        .selectExpr("user_name", "chosen", "explode(names) AS author")
        .selectExpr("user_name", "author", "author <=> chosen AS hidden")
    )


def _propagate_labels(
    edges: DataFrame, labels: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Assign each `dst_col` node the most frequent `circle` label among its neighbours."""
    label_counts = (
        join_skewed(edges, labels, [src_col]).groupBy(dst_col, "circle").count()
    )
    agg_exprs = named_exprs(
        circle="max(struct(count, circle)).circle", degree="sum(count)"
    )
    return label_counts.groupBy(dst_col).agg(*agg_exprs)


def _detect_communities(edges: DataFrame) -> DataFrame:
    """Compute each author's `circle` and `degree` by label propagation on the bipartite user-author graph."""
    seed_labels = edges.groupBy("author").agg(
        expr("max(shiftrightunsigned(xxhash64(user_name), 1)) AS circle")
    )
    return _propagate_labels(
        edges,
        _propagate_labels(edges, seed_labels, "author", "user_name"),
        "user_name",
        "author",
    )


def _score_community_candidates(
    user_edges: DataFrame, members: DataFrame, top_n: int
) -> DataFrame:
    """Score enough top authors from each community a user blocks from to yield `top_n` suggestions."""
    volumes = members.groupBy("circle").agg(F.sum("degree").alias("volume"))
    affinities = (
        join_skewed(user_edges, members, ["author"])
        .groupBy("user_name", "circle")
        .agg(count("*").alias("n_own"))
    )
    affinities = materialize(join_skewed(affinities, volumes, ["circle"]), "interests")

    # Over-fetch, because already blocked authors and the user themselves are filtered out later.
    rank_limit_sql = f"int(n_own) + {top_n + 1}"
    (max_rank,) = affinities.selectExpr(f"coalesce(max({rank_limit_sql}), 1)").first()
    ranked = top_per_group(members, ["circle"], "degree DESC, author", max_rank, "rank")
    candidate_ranks = affinities.selectExpr(
        "*", f"explode(sequence(1, {rank_limit_sql})) AS rank"
    )
    return join_skewed(candidate_ranks, ranked, ["circle", "rank"]).selectExpr(
        "user_name", "author", f"n_own * degree / (volume + {_SMOOTHING}) AS score"
    )


def suggest_blocks(edges: DataFrame, users: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` suggestions for each of `users`, drawn from authors that only others have blocked."""
    authors = materialize(_detect_communities(edges), "circles")
    members = authors.selectExpr(
        "author", "degree", f"explode(array(circle, {_GLOBAL_COMMUNITY_ID})) AS circle"
    )
    community_candidates = _score_community_candidates(
        edges.join(users, "user_name", "left_semi"), members, top_n
    )
    blockers = edges.selectExpr(
        "author AS user_name",
        "user_name AS author",
        f"{_RECIPROCAL_BLOCK_WEIGHT}D AS score",
    )
    blockers = join_skewed(blockers, users, ["user_name"], "left_semi").join(
        authors, "author", "left_semi"
    )
    candidates = (
        community_candidates.unionByName(blockers)
        .filter("author <> user_name")
        .groupBy("user_name", "author")
        .agg(F.max("score").alias("score"))
        .join(edges, ["user_name", "author"], "left_anti")
    )
    top_candidates = top_per_group(
        candidates, ["user_name"], "score DESC, author", top_n
    )
    return top_candidates.select("user_name", "place", "author")
