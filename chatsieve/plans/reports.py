"""Moderation verdict reports by day, author-recipient pair, author and recipient."""

from pyspark.sql import DataFrame, SparkSession

from chatsieve.analytics import users, verdicts
from chatsieve.plans.shared_sql import LIST_ITEMS_EXPR, UTC_DAY_EXPR, WITH
from chatsieve.sources.tables import Tables


def moderation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, blocked, masked and clean messages per day and overall.

    Messages are evaluated against the rules in effect at their event time. n_offenders counts the distinct
    authors with a blocked or masked message in the period.
    """
    return verdicts.summarize_moderation(*Tables(spark, data_dir).archive())


MODERATION_SUMMARY_SQL = f"""{WITH}
SELECT coalesce(CAST(day AS VARCHAR), 'all') AS period, count(*) AS n_messages,
       count(*) FILTER (verdict = 'rejected') AS n_rejected,
       count(*) FILTER (verdict = 'blocked') AS n_blocked,
       count(*) FILTER (verdict = 'masked') AS n_masked,
       count(*) FILTER (verdict = 'clean') AS n_clean,
       count(DISTINCT author) FILTER (verdict IN ('blocked', 'masked')) AS n_offenders
FROM (SELECT *, {UTC_DAY_EXPR} AS day FROM judged_then) GROUP BY ROLLUP (day)"""


def blocked_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors who keep messaging a recipient after being blocked.

    Repeated attempts distinguish harassment from a one-off dispute. Returns one row per author and recipient,
    with the number of messages blocked at event time, the number of days with an attempt, the first and last
    attempt timestamps, and the delivery counts before and after the first attempt.
    """
    tables = Tables(spark, data_dir)
    return verdicts.find_blocked_attempts(tables["messages"], tables["block_log"])


BLOCKED_ATTEMPTS_SQL = f"""{WITH}
SELECT author, recipient, count(*) FILTER (blocked) AS n_blocked,
       count(DISTINCT {UTC_DAY_EXPR}) FILTER (blocked) AS n_days,
       first_ts, max(ts) FILTER (blocked) AS last_ts,
       count(*) FILTER (NOT blocked AND ts < first_ts) AS n_delivered_before,
       count(*) FILTER (NOT blocked AND ts >= first_ts) AS n_delivered_after
FROM (SELECT *, min(ts) FILTER (blocked) OVER (PARTITION BY author, recipient) AS first_ts
      FROM judged_then WHERE verdict <> 'rejected')
WHERE first_ts IS NOT NULL GROUP BY ALL"""


def unblock_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcome of each unblock: no messages, clean messages, a repeat offense or a new block.

    Shows whether authors behave better once unblocked. Returns one row per unblock event, with the time of
    the next block (if any), the author's message counts in between, and relapse_ts, the time of the first
    such message containing a banned word.
    """
    return verdicts.summarize_unblock_outcomes(*Tables(spark, data_dir).archive())


UNBLOCK_OUTCOMES_SQL = f"""{WITH},
reprieves AS (
    SELECT user_name, author, valid_to AS unblocked_ts,
           lead(valid_from) OVER (PARTITION BY user_name, author ORDER BY valid_from) AS reblocked_ts
    FROM block_periods QUALIFY valid_to IS NOT NULL
)
SELECT r.*, count(seq) AS n_messages, count(*) FILTER (flagged) AS n_flagged,
       min(ts) FILTER (flagged) AS relapse_ts
FROM reprieves r LEFT JOIN judged m ON recipient = user_name AND m.author = r.author
    AND ts >= unblocked_ts AND ts < coalesce(reblocked_ts, 'infinity')
GROUP BY ALL"""


def rule_staleness_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that are misclassified when the rule tables are stale.

    Quantifies the cost of refreshing rules less often. For lags from 5 seconds to one day, counts the
    messages wrongly delivered (leaked), wrongly blocked (lost), left unmasked and unnecessarily masked.
    """
    return verdicts.compute_staleness_cost(*Tables(spark, data_dir).archive())


RULE_STALENESS_COST_SQL = f"""{WITH},
lagged AS (
    SELECT author, message, recipient, blocked, len(present) > 0 AS flagged, lag_seconds,
           ts - to_seconds(lag_seconds) AS stale_ts
    FROM (SELECT *, unnest([5, 60, 3600, 86400]) AS lag_seconds FROM judged_then)
    WHERE verdict <> 'rejected'
),
compared AS (
    SELECT m.*, coalesce(list_contains({LIST_ITEMS_EXPR}, author), false) AS was_blocked,
           len(list_filter(coalesce(d.words, []), lambda w: contains(message, w))) > 0 AS was_flagged
    FROM lagged m
    ASOF LEFT JOIN block_states b ON m.recipient = b.rule_key AND stale_ts >= b.ts
    ASOF LEFT JOIN dictionaries d ON stale_ts >= d.ts
)
SELECT lag_seconds, count(*) FILTER (blocked > was_blocked) AS n_leaked,
       count(*) FILTER (blocked < was_blocked) AS n_lost,
       count(*) FILTER (NOT blocked AND NOT was_blocked AND flagged > was_flagged) AS n_unmasked,
       count(*) FILTER (NOT blocked AND NOT was_blocked AND flagged < was_flagged) AS n_overmasked
FROM (SELECT unnest([5, 60, 3600, 86400]) AS lag_seconds) LEFT JOIN compared USING (lag_seconds)
GROUP BY ALL"""


def author_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's sent, blocked and masked messages under the current rules.

    This is the starting point for investigating a reported account. moderated_share is the fraction of the
    author's messages that are blocked or masked.
    """
    return users.author_scorecard(
        users.aggregate_pair_traffic(*Tables(spark, data_dir).archive())
    )


AUTHOR_SCORECARD_SQL = f"""{WITH}
SELECT author, count(*) AS n_sent, count(*) FILTER (blocked) AS n_blocked,
       count(*) FILTER (verdict = 'masked') AS n_masked, count(DISTINCT recipient) AS n_recipients,
       count(DISTINCT recipient) FILTER (blocked) AS n_blocking_recipients,
       (n_blocked + n_masked) / n_sent AS moderated_share,
       max(ts) FILTER (verdict <> 'clean') AS last_moderated_ts
FROM judged GROUP BY author"""


def recipient_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how effectively each recipient's block list filters out messages with banned words.

    Returns one row per recipient of such messages, with the number blocked and the number delivered.
    worst_author is the top sender of the delivered ones, and so the best candidate to block next.
    """
    return users.compute_recipient_exposure(
        users.aggregate_pair_traffic(*Tables(spark, data_dir).archive())
    )


RECIPIENT_EXPOSURE_SQL = f"""{WITH},
worst AS (
    SELECT recipient, author AS worst_author, count(*) AS n FROM judged WHERE verdict = 'masked'
    GROUP BY recipient, author
    QUALIFY row_number() OVER (PARTITION BY recipient ORDER BY n DESC, author) = 1
)
SELECT recipient, count(*) AS n_addressed, count(*) FILTER (flagged AND blocked) AS n_shielded,
       count(*) FILTER (verdict = 'masked') AS n_exposed, worst_author, coalesce(n, 0) AS n_from_worst
FROM judged LEFT JOIN worst USING (recipient) GROUP BY ALL HAVING bool_or(flagged)"""


def recipient_inboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent delivered messages for each recipient.

    Uses the current rules: blocked messages do not count toward the limit, and the rest are masked. `place`
    is the rank, with 1 for the most recent message.
    """
    return users.build_inboxes(*Tables(spark, data_dir).archive())


RECIPIENT_INBOXES_SQL = f"""{WITH}
SELECT recipient,
       CAST(row_number() OVER (PARTITION BY recipient ORDER BY ts DESC, seq DESC) AS INTEGER) AS place,
       seq, ts, author, message
FROM delivered QUALIFY place <= 20"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of unreviewed messages, stratified by UTC day and verdict.

    Moderators review it to estimate the error rate of the rules. Each stratum contributes up to 20 messages,
    selected by a hash of `seq`. `weight` is the sampling weight for extrapolating to the full stratum.
    """
    tables = Tables(spark, data_dir)
    return verdicts.sample_for_review(*tables.archive(), tables["message_reviews"])


REVIEW_SAMPLE_SQL = f"""{WITH}
SELECT seq, day, verdict, count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 20) AS weight
FROM (SELECT *, {UTC_DAY_EXPR} AS day FROM judged) ANTI JOIN message_reviews USING (seq)
WINDOW stratum AS (PARTITION BY day, verdict)
QUALIFY row_number() OVER (stratum ORDER BY md5(CAST(seq AS VARCHAR)), seq) <= 20"""
