"""Block list analytics: data quality checks, most-blocked authors and mutual blocks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, desc

from chatsieve.functions import named_exprs
from chatsieve.operators.blocking import get_block_edges
from chatsieve.operators.joins import join_skewed
from chatsieve.operators.rules import rule_table
from chatsieve.sources.scratch import materialize

_USER_PAIR_COLUMNS = ["user_a", "user_b"]


def find_block_list_faults(block_table: DataFrame, messages: DataFrame) -> DataFrame:
    """Return invalid or redundant items in the current block lists, each with the first `fault` that applies.

    A name is considered known if it is the author or the recipient of any message.
    """
    items = (
        block_table.filter("rule_value <> ''")
        .selectExpr(
            "rule_key AS user_name", "posexplode(split(rule_value, ';')) AS (at, item)"
        )
        .selectExpr(
            "user_name",
            "at + 1 AS item_no",
            "item",
            "at > min(at) OVER (PARTITION BY user_name, item) AS repeated",
            "trim(item) AS trimmed",
            "lower(item) AS lowered",
        )
    )
    known_names = (
        messages.selectExpr("explode(array(author, recipient)) AS name")
        .dropna()
        .distinct()
    )
    lowercase_names = known_names.selectExpr("lower(name) AS name").distinct()
    for join_key, names in (
        ("item", known_names),
        ("trimmed", known_names),
        ("lowered", lowercase_names),
    ):
        lookup = names.selectExpr(f"name AS {join_key}", f"true AS {join_key}_known")
        items = join_skewed(items, lookup, [join_key], "left")
    fault_sql = """CASE WHEN item = '' THEN 'empty'
                    WHEN repeated THEN 'repeated'
                    WHEN item = user_name THEN 'self'
                    WHEN item_known THEN NULL
                    WHEN trimmed_known THEN 'padded'
                    WHEN lowered_known THEN 'wrong_case'
                    ELSE 'unknown' END"""
    return items.selectExpr(
        "user_name", "item_no", "item", f"{fault_sql} AS fault"
    ).filter("fault IS NOT NULL")


def find_most_blocked_authors(
    block_log: DataFrame, messages: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` most-blocked authors, with counts of the blockers they messaged and of former blockers."""
    current_edges = get_block_edges(rule_table(block_log)).filter("user_name <> author")
    historical_edges = get_block_edges(block_log).filter("user_name <> author")
    top_authors = materialize(
        current_edges.groupBy("author")
        .agg(count("*").alias("n_blockers"))
        .orderBy(desc("n_blockers"), "author")
        .limit(top_n)
        .selectExpr(
            "author",
            "row_number() OVER (ORDER BY n_blockers DESC, author) AS place",
            "n_blockers",
        ),
        "leaders",
    )
    relationships = (
        current_edges.selectExpr("user_name", "author", "'blocks' AS tie")
        .union(historical_edges.selectExpr("user_name", "author", "'named'"))
        .union(messages.selectExpr("recipient", "author", "'contacted'"))
    )
    per_user_aggs = named_exprs(
        blocks="bool_or(tie = 'blocks')",
        named="bool_or(tie = 'named')",
        contacted="bool_or(tie = 'contacted')",
    )
    return (
        relationships.join(broadcast(top_authors), "author")
        .groupBy(*top_authors.columns, "user_name")
        .agg(*per_user_aggs)
        .groupBy(*top_authors.columns)
        .agg(
            *named_exprs(
                n_contacted="count_if(blocks AND contacted)",
                n_former="count_if(named AND NOT blocks)",
            )
        )
    )


def _with_canonical_pair(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Drop self-pairs and add `user_a` and `user_b`, the two names sorted in UTF-8 order."""
    return df.filter(f"{left_col} <> {right_col}").selectExpr(
        "*",
        f"least({left_col}, {right_col}) AS user_a",
        f"greatest({left_col}, {right_col}) AS user_b",
    )


def find_mutual_block_pairs(block_table: DataFrame) -> DataFrame:
    """Return the pairs of distinct users who block each other."""
    edge_counts = (
        _with_canonical_pair(get_block_edges(block_table), "user_name", "author")
        .groupBy(*_USER_PAIR_COLUMNS)
        .count()
    )
    return edge_counts.filter("count = 2").drop("count")


def summarize_mutual_blocks(block_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each mutually blocking pair with the first blocker and the message count in each direction."""
    mutual_pairs = materialize(find_mutual_block_pairs(rule_table(block_log)), "links")
    block_events = _with_canonical_pair(
        get_block_edges(block_log, "ts", "seq"), "user_name", "author"
    )
    first_blocks = (
        join_skewed(block_events, mutual_pairs, _USER_PAIR_COLUMNS, "left_semi")
        .groupBy(*_USER_PAIR_COLUMNS)
        .agg(
            *named_exprs(
                first_blocker="min_by(user_name, struct(ts, seq))", first_ts="min(ts)"
            )
        )
    )
    message_counts = (
        join_skewed(
            _with_canonical_pair(messages, "author", "recipient"),
            mutual_pairs,
            _USER_PAIR_COLUMNS,
            "left_semi",
        )
        .groupBy(*_USER_PAIR_COLUMNS)
        .agg(
            *named_exprs(
                n_a_to_b="count_if(author = user_a)",
                n_b_to_a="count_if(author = user_b)",
            )
        )
    )
    return first_blocks.join(message_counts, _USER_PAIR_COLUMNS, "left").fillna(0)
