"""Exact set similarity join of block lists, using prefix filtering.

If two sets share k names, then under any global ordering they share one that is not among the last k - 1
of either set. Sorting the most frequently blocked names last keeps them out of candidate generation (Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, sort_array

from chatsieve.functions import named_exprs
from chatsieve.functions.lists import distinct_list_names
from chatsieve.operators.graph import connected_components
from chatsieve.operators.joins import join_skewed, join_tiled
from chatsieve.sources.scratch import materialize


def find_similar_block_lists(
    block_table: DataFrame, threshold: Fraction = Fraction(7, 10), min_names: int = 5
) -> DataFrame:
    """Return all pairs of users whose block lists have a Jaccard similarity of at least `threshold`.

    Identical lists are deduplicated before comparison and expanded into owner pairs only at the end.
    """
    owners = _get_name_sets_by_owner(block_table, min_names)
    sets = owners.select("set_id", "names").distinct()
    candidates = _find_candidate_pairs(
        _build_prefix_index(sets, threshold), threshold
    ).union(sets.select("set_id", "set_id"))
    similar_pairs = _verified(candidates, sets, threshold)
    left_owners = join_skewed(
        owners.selectExpr("rule_key AS one", "set_id"), similar_pairs, ["set_id"]
    )
    right_owners = owners.selectExpr("rule_key AS other", "set_id AS other_id")
    return (
        join_tiled(materialize(left_owners, "similar"), right_owners, "other_id", "one")
        .filter("set_id <> other_id OR one < other")
        .selectExpr(
            "least(one, other) AS user_a",
            "greatest(one, other) AS user_b",
            "n_shared",
            "similarity",
        )
    )


def cluster_users_by_block_list(
    block_table: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Cluster users with non-empty block lists by single linkage at a Jaccard similarity of at least `threshold`.

    Identical lists are deduplicated first, so the cost and output size stay linear in their number of owners.
    """
    owners = _get_name_sets_by_owner(block_table, 1)
    sets = owners.groupBy("set_id").agg(
        *named_exprs(names="first(names)", n_equal="count(*)", owner="min(rule_key)")
    )
    sets = materialize(sets, "sets")
    clusters = _cluster_similar_sets(sets.select("set_id", "names"), threshold)
    sets = sets.join(clusters, "set_id", "left").selectExpr(
        "set_id",
        "bigint(size(names)) AS n_names",
        "n_equal",
        "owner",
        "coalesce(group, set_id) AS group",
    )
    groups = sets.groupBy("group").agg(
        *named_exprs(
            group_name="min(owner)", group_size="sum(n_equal)", n_lists="count(*)"
        )
    )
    users = owners.selectExpr("rule_key AS user_name", "set_id")
    return join_skewed(users, join_skewed(sets, groups, ["group"]), ["set_id"]).select(
        "user_name", "n_names", "n_equal", "group_name", "group_size", "n_lists"
    )


def _get_name_sets_by_owner(block_table: DataFrame, min_names: int) -> DataFrame:
    """Return each `rule_key` with its sorted, distinct `names` and their hash, `set_id`."""
    return materialize(
        block_table.select(
            "rule_key", sort_array(distinct_list_names("rule_value")).alias("names")
        )
        .filter(f"size(names) >= {min_names}")
        .selectExpr("*", "unhex(sha2(array_join(names, ';'), 256)) AS set_id"),
        "owners",
    )


def _cluster_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected component (`group`) of each `set_id` that is similar to another set.

    Sets that share a prefix name are first compared with one pivot set for that name, which clusters near
    duplicates in linear time. Only sets outside the pivot's group are then compared with that name's other sets.
    """

    def build_similarity_edges(candidates: DataFrame) -> DataFrame:
        pairs = candidates.selectExpr(
            "least(set_id, other_id) AS set_id",
            "greatest(set_id, other_id) AS other_id",
        )
        similar_pairs = _verified(
            pairs.filter("set_id <> other_id").distinct(), sets, threshold
        )
        return materialize(
            similar_pairs.selectExpr("set_id AS a", "other_id AS b"), "links"
        )

    prefix_index = _build_prefix_index(sets, threshold)
    hash_order_sql = "struct(xxhash64(name, set_id), set_id)"
    pivots = prefix_index.groupBy("name").agg(
        *named_exprs(other_id=f"min_by(set_id, {hash_order_sql})")
    )
    initial_clusters = connected_components(
        build_similarity_edges(join_skewed(prefix_index, pivots, ["name"]))
    ).toDF("set_id", "group")

    members = join_skewed(
        prefix_index, initial_clusters, ["set_id"], "left"
    ).withColumn("group", coalesce("group", "set_id"))
    members = materialize(members, "members")
    pivots = members.groupBy("name").agg(
        *named_exprs(pivot_group=f"min_by(group, {hash_order_sql})")
    )
    unmatched = join_skewed(
        members, pivots, ["name"], where="group <> pivot_group"
    ).selectExpr(
        "set_id AS other_id",
        "size AS other_size",
        "rest AS other_rest",
        "name",
        "group AS other_group",
    )
    candidates = join_tiled(members, unmatched, "name", "set_id").filter(
        f"group <> other_group AND {_positional_filter_sql(threshold)}"
    )
    return connected_components(
        build_similarity_edges(candidates).union(initial_clusters)
    ).toDF("set_id", "group")


def _verified(candidates: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate (set_id, other_id) pairs whose Jaccard similarity is at least `threshold`."""
    candidates = join_skewed(candidates, sets, ["set_id"])
    return (
        join_skewed(candidates, sets.toDF("other_id", "other_names"), ["other_id"])
        .selectExpr(
            "*", "bigint(size(array_intersect(names, other_names))) AS n_shared"
        )
        .selectExpr("*", "size(names) + size(other_names) - n_shared AS n_either")
        .filter(
            f"n_shared * {threshold.denominator} >= n_either * {threshold.numerator}"
        )
        .selectExpr(
            "set_id", "other_id", "n_shared", "n_shared / n_either AS similarity"
        )
    )


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's `size` and prefix: every `name` that could be the first it shares with a similar set.

    Names are sorted by ascending frequency, and `rest` is the suffix length including the current name.
    """
    entries = sets.selectExpr("set_id", "explode(names) AS name")
    name_frequencies = entries.groupBy("name").agg(count("*").alias("n_sets"))
    numerator = threshold.numerator
    denominator = threshold.denominator
    return materialize(
        join_skewed(entries, name_frequencies, ["name"])
        .groupBy("set_id")
        .agg(
            *named_exprs(
                size="count(*)", ranked="sort_array(collect_list(struct(n_sets, name)))"
            )
        )
        .selectExpr("set_id", "size", "posexplode(ranked) AS (at, entry)")
        .filter("entry.n_sets > 1")
        .selectExpr("set_id", "size", "size - at AS rest", "entry.name")
        .filter(f"rest * {denominator} >= size * {numerator}"),
        "rarest",
    )


def _positional_filter_sql(threshold: Fraction) -> str:
    """Return a SQL predicate that both suffixes can hold the required overlap, t / (1 + t) of the combined set sizes."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return f"least(rest, other_rest) * {numerator + denominator} >= (size + other_size) * {numerator}"


def _find_candidate_pairs(prefix_index: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of distinct sets that pass the prefix and positional filters."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    smaller_sets = prefix_index.filter(
        f"rest * {numerator + denominator} >= size * {2 * numerator}"
    )
    larger_sets = prefix_index.toDF("other_id", "other_size", "other_rest", "name")
    return (
        join_tiled(smaller_sets, larger_sets, "name", "set_id")
        .filter("size < other_size OR (size = other_size AND set_id < other_id)")
        .filter(_positional_filter_sql(threshold))
        .select("set_id", "other_id")
        .distinct()
    )
