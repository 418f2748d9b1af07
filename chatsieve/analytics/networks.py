"""Graph analytics on the block graph and the message graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from chatsieve.analytics.blocks import find_mutual_block_pairs
from chatsieve.functions import named_exprs
from chatsieve.operators.blocking import get_block_edges
from chatsieve.operators.graph import (
    find_bipartite_core,
    connected_components,
    find_forest_roots,
    page_rank,
)
from chatsieve.operators.joins import join_skewed
from chatsieve.operators.matching import WordIndex
from chatsieve.operators.moderation import get_complete_messages
from chatsieve.operators.rules import banned_words
from chatsieve.sources.scratch import materialize


def find_conflict_groups(block_table: DataFrame) -> DataFrame:
    """Group users into connected components of the mutual block graph, each labeled with its smallest user name."""
    edges = materialize(find_mutual_block_pairs(block_table).toDF("a", "b"), "links")
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        *named_exprs(group_name="min(node)", group_size="count(*)")
    )
    degrees = edges.selectExpr("explode(array(a, b)) AS node").groupBy("node").count()
    return join_skewed(
        components.join(degrees, "node"), groups, ["component"]
    ).selectExpr("node AS user_name", "group_name", "group_size", "count AS n_links")


def harassment_core(block_table: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the blockers and authors in the k-core of the bipartite block graph, where k is `min_degree`."""
    core_edges = find_bipartite_core(
        get_block_edges(block_table).filter("user_name <> author"), min_degree
    )
    return (
        core_edges.selectExpr(
            "stack(2, 'blocker', user_name, 'author', author) AS (side, user_name)"
        )
        .groupBy("side", "user_name")
        .agg(count("*").alias("degree"))
    )


def sender_reputation(traffic: DataFrame) -> DataFrame:
    """Run PageRank on `aggregate_pair_traffic` output, with an edge for each unblocked pair with an unflagged message."""
    is_edge_sql = (
        "NOT blocked AND n_flagged < n_messages AND author <> recipient AS vouches"
    )
    pairs = materialize(
        traffic.selectExpr("author AS source", "recipient AS target", is_edge_sql),
        "pairs",
    )
    users = pairs.selectExpr("explode(array(source, target)) AS node").distinct()
    return page_rank(users, pairs.filter("vouches")).toDF("user_name", "reputation")


def trace_word_propagation(messages: DataFrame, word_table: DataFrame) -> DataFrame:
    """For each banned word and user who used it, find who last sent it to them before first use, and its origin."""
    usages = WordIndex(banned_words(word_table)).matches(
        get_complete_messages(messages)
    )
    usages = materialize(
        usages.select("word", "author", "recipient", "ts", "seq"), "uses"
    )
    first_usages = usages.groupBy("word", expr("author AS user_name")).agg(
        F.min("ts").alias("first_ts")
    )
    parents = (
        join_skewed(
            usages.withColumnRenamed("recipient", "user_name"),
            first_usages,
            ["word", "user_name"],
        )
        .filter("ts < first_ts")
        .groupBy("word", "user_name")
        .agg(expr("max_by(author, struct(ts, seq)) AS parent"))
    )
    parents = materialize(parents, "parents")
    # A parent's first use is always earlier than its child's, so there are no cycles.
    roots = find_forest_roots(
        parents.selectExpr(
            "struct(word, user_name) AS node",
            "struct(word, parent AS user_name) AS parent",
        )
    ).selectExpr("node.*", "root.user_name AS origin", "depth")
    return (
        first_usages.join(parents, ["word", "user_name"], "left")
        .join(roots, ["word", "user_name"], "left")
        .withColumns(
            {
                "origin": coalesce("origin", "user_name"),
                "depth": expr("coalesce(depth, 0)"),
            }
        )
    )
