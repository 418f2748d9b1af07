"""Graph analytics jobs on the block graph and the messaging graph."""

from pyspark.sql import DataFrame, SparkSession

from chatsieve.analytics import blocks, co_blocking, evasion, networks, similar_lists
from chatsieve.analytics.users import aggregate_pair_traffic
from chatsieve.operators.rules import rule_table
from chatsieve.plans.shared_sql import DISTINCT_NAMES_EXPR, WITH
from chatsieve.sources.tables import Tables


def most_blocked_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 authors by number of users blocking them.

    n_contacted counts the blockers the author has ever messaged, so a low value suggests shared block lists
    rather than the author's own behavior. n_former counts the users who have since unblocked the author.
    """
    tables = Tables(spark, data_dir)
    return blocks.find_most_blocked_authors(tables["block_log"], tables["messages"])


MOST_BLOCKED_AUTHORS_SQL = f"""{WITH}
SELECT author, CAST(row_number() OVER (ORDER BY n_blockers DESC, author) AS INTEGER) AS place,
       n_blockers, n_contacted,
       (SELECT count(DISTINCT user_name) FROM log_edges l
        WHERE l.author = c.author AND user_name <> l.author) - n_blockers AS n_former
FROM (SELECT author, count(*) AS n_blockers, count(wrote) AS n_contacted
      FROM edges LEFT JOIN (SELECT DISTINCT author, recipient AS user_name, true AS wrote FROM messages)
          USING (author, user_name)
      WHERE user_name <> author GROUP BY author) c
QUALIFY place <= 100"""


def mutual_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who block each other, with message counts in each direction.

    Mutual blocks indicate a dispute rather than one-sided abuse. first_blocker is the user who blocked first.
    """
    tables = Tables(spark, data_dir)
    return blocks.summarize_mutual_blocks(tables["block_log"], tables["messages"])


MUTUAL_BLOCKS_SQL = f"""{WITH}
SELECT user_a, user_b, first(user_name ORDER BY ts, seq) AS first_blocker, min(ts) AS first_ts,
       (SELECT count(*) FROM messages WHERE author = user_a AND recipient = user_b) AS n_a_to_b,
       (SELECT count(*) FROM messages WHERE author = user_b AND recipient = user_a) AS n_b_to_a
FROM (SELECT user_name AS user_a, author AS user_b FROM edges WHERE user_name < author
      INTERSECT SELECT author, user_name FROM edges)
JOIN log_edges ON least(user_name, author) = user_a AND greatest(user_name, author) = user_b
GROUP BY user_a, user_b"""


def co_blocked_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each blocked author, find the top five authors blocked by the same users.

    Coordinated accounts tend to be blocked together. A pair must share at least three blockers, and
    `overlap` is the Jaccard similarity of their blocker sets.
    """
    return co_blocking.find_co_blocked_authors(
        rule_table(Tables(spark, data_dir)["block_log"])
    )


CO_BLOCKED_AUTHORS_SQL = f"""{WITH},
counted AS (SELECT *, count(*) OVER (PARTITION BY author) AS degree FROM edges),
shared AS (
    SELECT a.author, b.author AS partner, count(*) AS n_shared, a.degree + b.degree AS degrees
    FROM counted a JOIN counted b ON a.user_name = b.user_name AND a.author <> b.author
    GROUP BY ALL HAVING n_shared >= 3
)
SELECT author, partner,
       CAST(row_number() OVER (PARTITION BY author ORDER BY n_shared DESC, partner) AS INTEGER) AS place,
       n_shared, n_shared / (degrees - n_shared) AS overlap
FROM shared QUALIFY place <= 5"""


def similar_block_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with near-duplicate block lists.

    Such users either share a list or are targeted by the same group. Both lists must contain at least five
    names, and their Jaccard similarity must be at least 0.7.
    """
    return similar_lists.find_similar_block_lists(
        rule_table(Tables(spark, data_dir)["block_log"])
    )


SIMILAR_BLOCK_LISTS_SQL = f"""{WITH},
counted AS (SELECT *, count(*) OVER (PARTITION BY user_name) AS size FROM edges QUALIFY size >= 5)
SELECT a.user_name AS user_a, b.user_name AS user_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS similarity
FROM counted a JOIN counted b ON a.author = b.author AND a.user_name < b.user_name
GROUP BY user_a, user_b, a.size, b.size HAVING 10 * n_shared >= 7 * (a.size + b.size - n_shared)"""


def shared_list_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users with identical or near-duplicate block lists.

    Two users are linked if their lists have a Jaccard similarity of at least 0.7, and each connected component
    is a group. Returns one row per user with a non-empty list: the list size, the number of users with exactly
    that set of names, and the group's minimum user name, size and number of distinct lists.
    """
    return similar_lists.cluster_users_by_block_list(
        rule_table(Tables(spark, data_dir)["block_log"])
    )


SHARED_LIST_GROUPS_SQL = f"""{WITH},
lists AS (SELECT user_name, list(author ORDER BY author) AS names, count(*) AS size FROM edges GROUP BY user_name),
counted AS (SELECT user_name, author, size FROM edges JOIN lists USING (user_name)),
links AS (
    SELECT a.user_name, b.user_name AS other FROM counted a JOIN counted b USING (author)
    GROUP BY a.user_name, b.user_name, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
),
reached AS (FROM links UNION SELECT r.user_name, l.other FROM reached r JOIN links l ON l.user_name = r.other),
grouped AS (SELECT user_name, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY user_name)
SELECT user_name, size AS n_names, count(*) OVER (PARTITION BY names) AS n_equal, group_name, group_size,
       count(DISTINCT names) OVER (PARTITION BY group_name) AS n_lists
FROM lists JOIN grouped USING (user_name)"""


def block_evasion_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new accounts that mostly message users who had all blocked the same other author.

    The `suspect` may be an alternate account of blocked_author. n_shared counts the suspect's recipients who
    were blocking that author at the time of the suspect's first message.
    """
    tables = Tables(spark, data_dir)
    return evasion.find_evasion_suspects(tables["messages"], tables["block_log"])


BLOCK_EVASION_SUSPECTS_SQL = f"""{WITH},
contacts AS (
    SELECT author AS suspect, recipient, min(min(ts)) OVER (PARTITION BY author) AS first_ts,
           count(*) OVER (PARTITION BY author) AS n_recipients
    FROM complete GROUP BY author, recipient
)
SELECT suspect, blocked_author, first_ts, n_recipients, count(*) AS n_shared
FROM (SELECT c.*, unnest({DISTINCT_NAMES_EXPR}) AS blocked_author
      FROM contacts c ASOF JOIN block_states b ON recipient = rule_key AND first_ts >= b.ts)
WHERE suspect <> blocked_author GROUP BY ALL HAVING n_shared >= 3 AND 2 * n_shared >= n_recipients"""


def conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the mutual block graph, so each dispute can be handled as one case.

    Returns one row per user in a mutual block, with the group's minimum user name, the group size, and the
    user's number of mutual blocks.
    """
    return networks.find_conflict_groups(
        rule_table(Tables(spark, data_dir)["block_log"])
    )


CONFLICT_GROUPS_SQL = f"""{WITH},
links AS (
    SELECT * FROM (FROM edges INTERSECT SELECT author, user_name FROM edges) WHERE user_name <> author
),
reached AS (
    SELECT user_name, author AS other FROM links
    UNION
    SELECT r.user_name, l.author FROM reached r JOIN links l ON l.user_name = r.other
)
SELECT user_name, min(other) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.user_name = r.user_name) AS n_links
FROM reached r GROUP BY user_name"""


def harassment_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core (k = 3) of the bipartite graph of blockers and blocked authors.

    Every member has at least three neighbors within the core, counted by `degree`. A user can appear as a
    'blocker', an 'author', or both.
    """
    return networks.harassment_core(rule_table(Tables(spark, data_dir)["block_log"]))


def sender_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by PageRank over the graph of clean, unblocked messages.

    Established accounts receive messages, whereas throwaway accounts only send them. `reputation` is
    normalized to a mean of 1.
    """
    return networks.sender_reputation(
        aggregate_pair_traffic(*Tables(spark, data_dir).archive())
    )


def banned_word_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the propagation of each banned word between users back to its origin.

    Returns one row per word and user who used it. `parent` is the last user to send them the word before
    their own first use, and `origin` is the root of that chain, `depth` hops away.
    """
    tables = Tables(spark, data_dir)
    return networks.trace_word_propagation(
        tables["messages"], rule_table(tables["word_log"])
    )


BANNED_WORD_SPREAD_SQL = f"""{WITH},
uses AS (FROM hits SEMI JOIN complete USING (seq)),
parents AS (
    SELECT f.word, user_name, first_ts, last(author ORDER BY ts, seq) AS parent
    FROM (SELECT word, author AS user_name, min(ts) AS first_ts FROM uses GROUP BY ALL) f
    LEFT JOIN uses u ON u.word = f.word AND recipient = user_name AND ts < first_ts
    GROUP BY ALL
),
chains AS (
    SELECT *, user_name AS origin, 0 AS depth FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT p.*, origin, depth + 1
    FROM parents p JOIN chains c ON c.word = p.word AND c.user_name = p.parent
)
SELECT * FROM chains"""
