"""Predicts which authors will be blocked by additional users.

To avoid data leakage, the model is trained on features as of an earlier cutoff, labelled by whether
the author gained a blocker between that cutoff and the prediction cutoff.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chatsieve.functions import named_exprs
from chatsieve.operators.blocking import get_block_edges
from chatsieve.operators.masking import build_banned_word_index
from chatsieve.sources.scratch import materialize

_RECENT_WINDOW = timedelta(days=7)
_COUNT_COLUMNS = (
    "n_sent",
    "n_recent",
    "n_flagged",
    "n_recipients",
    "n_blockers",
    "n_recent_blockers",
)


def _timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP '{timestamp.isoformat()}'"


def _get_first_block_times(block_log: DataFrame) -> DataFrame:
    """Return the time at which each user first blocked each author."""
    return (
        get_block_edges(block_log, "ts")
        .groupBy("user_name", "author")
        .agg(F.min("ts").alias("ts"))
    )


def _build_author_features(
    messages: DataFrame,
    block_log: DataFrame,
    word_log: DataFrame,
    cutoffs: list[datetime],
) -> DataFrame:
    """Build author features as of each cutoff, with `target` marking a new blocker at or after it."""
    cutoff_literals = ", ".join(
        f"{_timestamp_literal(cutoff)}, {_timestamp_literal(cutoff - _RECENT_WINDOW)}"
        for cutoff in cutoffs
    )
    stack_cutoffs_sql = f"stack({len(cutoffs)}, {cutoff_literals}) AS (cutoff, recent)"
    message_features = (
        build_banned_word_index(word_log)
        .flag(messages.filter("author IS NOT NULL"))
        .selectExpr("*", stack_cutoffs_sql)
        .filter("ts < cutoff")
        .groupBy("author", "cutoff")
        .agg(
            *named_exprs(
                n_sent="count(*)",
                n_recent="count_if(ts >= recent)",
                n_flagged="count_if(flagged)",
                n_recipients="count(DISTINCT recipient)",
            )
        )
    )
    block_features = (
        _get_first_block_times(block_log)
        .selectExpr("*", stack_cutoffs_sql)
        .groupBy("author", "cutoff")
        .agg(
            *named_exprs(
                n_blockers="count_if(ts < cutoff)",
                n_recent_blockers="count_if(ts >= recent AND ts < cutoff)",
                target="double(bool_or(ts >= cutoff))",
            )
        )
    )
    return message_features.join(block_features, ["author", "cutoff"], "left").fillna(0)


def predict_block_risk(
    messages: DataFrame,
    block_log: DataFrame,
    word_log: DataFrame,
    cutoff: datetime,
    horizon: timedelta = timedelta(days=14),
) -> DataFrame:
    """Return each author's n_sent before `cutoff` and their `risk` of gaining a blocker within `horizon`."""
    if cutoff.tzinfo is None:
        raise ValueError("the cutoff needs a time zone")
    pre_cutoff_tables = [
        table.filter(f"ts < {_timestamp_literal(cutoff)}")
        for table in (messages, block_log, word_log)
    ]
    author_features = materialize(
        _build_author_features(*pre_cutoff_tables, [cutoff - horizon, cutoff]),
        "author-counts",
    )
    feature_exprs = [f"ln(1 + {name})" for name in _COUNT_COLUMNS]

    # One all-zero example per class keeps the model well defined when the data is empty or single-class.
    dummy_examples = messages.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS target"
    )
    training_df = (
        author_features.filter(f"cutoff < {_timestamp_literal(cutoff)}")
        .unionByName(dummy_examples, allowMissingColumns=True)
        .fillna(0)
        .select(
            "target",
            array_to_vector(expr(f"array({', '.join(feature_exprs)})")).alias(
                "features"
            ),
        )
    )
    model = LogisticRegression(labelCol="target", regParam=0.05).fit(training_df)

    # Six decimals are precise enough, and hide floating-point noise from nondeterministic summation order.
    terms = zip([model.intercept, *model.coefficients.toArray()], ["1", *feature_exprs])
    logit = " + ".join(f"({weight:.6f}D) * {feature}" for weight, feature in terms)
    return author_features.filter(f"cutoff = {_timestamp_literal(cutoff)}").selectExpr(
        "author", "n_sent", f"1 / (1 + exp(-({logit}))) AS risk"
    )


def with_outcome(
    predictions: DataFrame, block_log: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add `newly_blocked`: whether any user first blocked the author at or after `cutoff`."""
    newly_blocked = (
        _get_first_block_times(block_log)
        .filter(f"ts >= {_timestamp_literal(cutoff)}")
        .select("author")
        .distinct()
    )
    return predictions.join(
        newly_blocked.selectExpr("*", "true AS newly_blocked"), "author", "left"
    ).fillna(False)
