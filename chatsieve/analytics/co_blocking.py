"""Exact co-occurrence counts of blocked authors, computed without exploding long lists into pairs.

Identical lists are deduplicated and weighted by their number of copies. Short lists are exploded into
pairs directly, at a bounded cost per name. For long lists, authors who appear on exactly the same lists
are grouped into a cohort, and only cohorts are compared. A partner who shares no short list with an author
ties with the rest of the partner's cohort, so only the first few names of each cohort can rank in the top N.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from chatsieve.functions import named_exprs, once
from chatsieve.operators.blocking import LONG_LIST_THRESHOLD, get_block_edges
from chatsieve.operators.joins import join_skewed, join_tiled
from chatsieve.operators.ordering import top_per_group
from chatsieve.sources.scratch import materialize

# Columns of an author pair. Each degree is that author's number of blockers.
_AUTHORS = ["author", "degree", "partner", "partner_degree"]

# Maximum number of long lists for which a cohort's list IDs are collected into an array and shuffled with it.
CARRIED_LISTS = 1024


def find_co_blocked_authors(
    block_table: DataFrame,
    max_partners: int = 5,
    min_shared: int = 3,
    long_list: int = LONG_LIST_THRESHOLD,
) -> DataFrame:
    """For each author, return up to `max_partners` other authors who share the most blockers with them.

    `overlap` is the Jaccard similarity of the two authors' sets of blockers.
    """
    lists = materialize(_deduplicate_block_lists(block_table, min_shared), "lists")
    pair_counts = _count_short_list_overlaps(lists.filter(f"size <= {long_list}"))
    long_lists = lists.filter(f"size > {long_list}")
    if not long_lists.isEmpty():
        pair_counts = _add_long_list_overlaps(
            pair_counts, long_lists, max_partners, min_shared
        )
    eligible_pairs = pair_counts.filter(f"n_shared >= {min_shared}")
    return top_per_group(
        eligible_pairs, ["author"], "n_shared DESC, partner", max_partners
    ).selectExpr(
        "author",
        "partner",
        "place",
        "n_shared",
        "n_shared / (degree + partner_degree - n_shared) AS overlap",
    )


def _deduplicate_block_lists(block_table: DataFrame, min_shared: int) -> DataFrame:
    """Drop authors with fewer than `min_shared` blockers, then deduplicate the lists and count their `copies`."""
    edges = get_block_edges(block_table)
    degrees = (
        edges.groupBy("author")
        .agg(count("*").alias("degree"))
        .filter(f"degree >= {min_shared}")
    )
    # collect_list is bounded here: each group is one block list, which arrived as a single record.
    return (
        join_skewed(edges, degrees, ["author"])
        .groupBy("user_name")
        .agg(*named_exprs(members="sort_array(collect_list(struct(author, degree)))"))
        .filter("size(members) > 1")
        .groupBy("members")
        .agg(count("*").alias("copies"))
        .selectExpr("*", "size(members) AS size")
    )


def _count_short_list_overlaps(lists: DataFrame) -> DataFrame:
    return (
        lists.selectExpr("copies", "inline(members)", "members")
        .selectExpr(
            "copies", "author", "degree", "inline(members) AS (partner, partner_degree)"
        )
        .filter("author <> partner")
        .groupBy(*_AUTHORS)
        .agg(F.sum("copies").alias("n_shared"))
    )


def _add_long_list_overlaps(
    short_pairs: DataFrame, lists: DataFrame, max_partners: int, min_shared: int
) -> DataFrame:
    """Add long-list overlaps to the short-list counts, and include the top partners from long lists alone."""
    cohorts, memberships = _build_cohorts(lists)
    partner_cohorts = cohorts.selectExpr(
        "author AS partner", "degree AS partner_degree", "cohort AS other"
    )

    short_pairs = join_skewed(short_pairs, cohorts, ["author", "degree"], "left")
    short_pairs = join_skewed(
        short_pairs, partner_cohorts, ["partner", "partner_degree"], "left"
    )
    upper_bound_sql = (
        "least(coalesce(cohort.n_blockers, 0), coalesce(other.n_blockers, 0))"
    )
    short_pairs = materialize(
        short_pairs.filter(f"n_shared + {upper_bound_sql} >= {min_shared}"), "pairs"
    )

    cohort_pairs = _find_candidate_cohort_pairs(
        cohorts, memberships, max_partners + 1, min_shared
    ).union(short_pairs.select("cohort", "other").dropna())
    overlaps = _count_long_list_overlaps(cohort_pairs, memberships)
    total_counts = join_skewed(
        short_pairs, overlaps, ["cohort", "other"], "left"
    ).selectExpr(*_AUTHORS, "n_shared + coalesce(n_long, 0) AS n_shared")

    # Keep one extra name, since an author may be among their own cohort's top matches.
    first_members = top_per_group(
        partner_cohorts, ["other"], "partner", max_partners + 1
    )
    candidates = join_skewed(
        overlaps.filter(f"n_long >= {min_shared}"), first_members, ["other"]
    )
    top_candidates = top_per_group(
        candidates, ["cohort"], "n_long DESC, partner", max_partners + 1
    )
    long_pairs = join_skewed(
        cohorts, top_candidates, ["cohort"], where="author <> partner"
    )

    all_pairs = total_counts.union(long_pairs.select(*_AUTHORS, "n_long"))
    return all_pairs.groupBy(*_AUTHORS).agg(F.max("n_shared").alias("n_shared"))


def _build_cohorts(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each listed author's `cohort`, and the memberships: one row per cohort and list that contains it."""
    list_id_sql = "unhex(sha2(array_join(members.author, ';'), 256)) AS list_id"
    entries = lists.selectExpr("*", list_id_sql).selectExpr(
        "list_id", "size", "copies", "inline(members)"
    )
    # The cohort key holds a 128-bit digest of the cohort's lists and sorts by list count first.
    cohort_sql = """struct(count(*) AS n_lists, sum(copies) AS n_blockers,
                       bit_xor(xxhash64(list_id)) AS low, bit_xor(xxhash64(1, list_id)) AS high)"""
    cohorts = materialize(
        entries.groupBy("author", "degree").agg(*named_exprs(cohort=cohort_sql)),
        "cohorts",
    )
    memberships = join_skewed(entries, cohorts, ["author", "degree"]).select(
        "cohort", "list_id", "size", "copies"
    )
    return cohorts, materialize(memberships.distinct(), "seats")


def _find_candidate_cohort_pairs(
    cohorts: DataFrame, memberships: DataFrame, top_n: int, min_shared: int
) -> DataFrame:
    """Return (cohort, other) pairs covering each cohort's `top_n` matches with `min_shared` or more long-list blockers.

    Uses prefix filtering: a qualifying pair still shares a list after each side drops its `min_shared` - 1
    longest single-owner lists. Those lists would generate the most pairs, so they are skipped. The few
    cohorts on more than `CARRIED_LISTS` lists are paired with every cohort they share a remaining list with.
    """
    longest_lists = top_per_group(
        memberships.filter("copies = 1"),
        ["cohort"],
        "size DESC, list_id",
        min_shared - 1,
    )
    prefix_index = memberships.select("cohort", "list_id").join(
        longest_lists, ["cohort", "list_id"], "left_anti"
    )
    prefix_index = materialize(prefix_index, "searched")
    has_signature = expr(f"cohort.n_lists <= {CARRIED_LISTS}")
    oversized_cohorts = prefix_index.filter(~has_signature).withColumnRenamed(
        "cohort", "other"
    )
    unscored_pairs = join_tiled(
        prefix_index, oversized_cohorts, "list_id", "cohort"
    ).select("cohort", "other")
    signatures = materialize(
        prefix_index.join(
            _build_cohort_signatures(cohorts, memberships.filter(has_signature)),
            "cohort",
        ),
        "carriers",
    )
    return _find_top_cohort_matches(signatures, top_n, min_shared).union(unscored_pairs)


def _build_cohort_signatures(cohorts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each cohort's first `name`, its `lists`, the duplicated ones (`copied`) and a 64-bit `sketch` of its lists."""
    signature_aggs = named_exprs(
        lists="collect_list(xxhash64(list_id))",
        copied="collect_list(if(copies > 1, struct(xxhash64(list_id) AS id, copies), NULL))",
        sketch="bit_or(shiftleft(1L, hash(list_id)))",
    )
    names = cohorts.groupBy("cohort").agg(F.min("author").alias("name"))
    return memberships.groupBy("cohort").agg(*signature_aggs).join(names, "cohort")


def _find_top_cohort_matches(
    signatures: DataFrame, top_n: int, min_shared: int
) -> DataFrame:
    """Return the `top_n` matches for each cohort. Overlaps are counted and pruned within each join tile.

    Two cohorts share at most one blocker per bit set in both sketches, plus the smaller of their counts of
    blockers without a bit of their own. This upper bound prunes most pairs before their lists are intersected.
    """
    other_signatures = signatures.select(
        "list_id", *(col(name).alias(f"other_{name}") for name in signatures.columns)
    )
    collisions_sql = "least(cohort.n_blockers - bit_count(sketch), other_cohort.n_blockers - bit_count(other_sketch))"
    extra_copies_sql = "aggregate(array_intersect(copied, other_copied), 0L, (n, list) -> n + list.copies - 1)"
    n_long = once(
        expr(f"size(array_intersect(lists, other_lists)) + {extra_copies_sql}")
    )
    return (
        join_tiled(signatures, other_signatures, "list_id", "cohort")
        .filter(f"bit_count(sketch & other_sketch) + {collisions_sql} >= {min_shared}")
        .select("cohort", "other_cohort", "other_name", n_long.alias("n_long"))
        .filter(f"n_long >= {min_shared}")
        .selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY cohort ORDER BY n_long DESC, other_name) AS place",
        )
        .filter(f"place <= {top_n}")
        .selectExpr("cohort", "other_cohort AS other")
    )


def _count_long_list_overlaps(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute `n_long` for each cohort pair, in both directions. The cohort with fewer lists is the probe side."""
    canonical_pairs = pairs.selectExpr(
        "least(cohort, other) AS cohort", "greatest(cohort, other) AS other"
    )
    counts = (
        join_skewed(canonical_pairs.distinct(), memberships, ["cohort"])
        .join(
            memberships.selectExpr("list_id", "cohort AS other"),
            ["list_id", "other"],
            "left_semi",
        )
        .groupBy("cohort", "other")
        .agg(F.sum("copies").alias("n_long"))
    )
    counts = materialize(counts, "overlaps")
    return counts.union(
        counts.filter("cohort <> other").select("other", "cohort", "n_long")
    )
