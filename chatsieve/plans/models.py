"""Machine learning jobs that train on the stored tables."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from chatsieve.analytics.users import author_scorecard, aggregate_pair_traffic
from chatsieve.learning import (
    abuse,
    communities,
    neighbours,
    risk,
    segments,
    suggestions,
)
from chatsieve.operators.masking import build_banned_word_index
from chatsieve.operators.rules import rule_table
from chatsieve.plans.workspace import Workspace
from chatsieve.sources.paths import SharedPath
from chatsieve.sources.scratch import materialize
from chatsieve.sources.tables import Tables

RISK_CUTOFF = datetime(2025, 4, 14, tzinfo=UTC)


def abuse_classifier(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train an abuse classifier on moderator labels, save it, and score every text with the saved model.

    `score` detects abuse that the dictionary-based `flagged` misses. 20% of the labelled messages are
    held out as the 'test' subset so that the two can be compared.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    banned_word_index = build_banned_word_index(workspace.tables["word_log"])
    texts = abuse.with_labels(
        workspace.tables["messages"], workspace.tables["message_reviews"]
    )
    model = abuse.train_abuse_model(texts.filter("subset = 'train'"), banned_word_index)
    model_path = abuse.save_model(model, SharedPath(spark, workspace.path("models")))
    scored = abuse.score_abuse(texts, banned_word_index, PipelineModel.load(model_path))
    return scored.select("seq", "subset", "label", "flagged", "score")


def block_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = RISK_CUTOFF
) -> DataFrame:
    """Predict which authors will be newly blocked after a cutoff, and include the actual outcome.

    Moderators can review the highest-risk authors first. `risk` uses only rows before the cutoff, and
    newly_blocked is the ground truth for evaluating it.
    """
    messages, block_log, word_log = Tables(spark, data_dir).archive()
    predictions = risk.predict_block_risk(messages, block_log, word_log, cutoff)
    return risk.with_outcome(predictions, block_log, cutoff).select(
        "author", "n_sent", "newly_blocked", "risk"
    )


def block_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten authors to block for each user with three or more blocks, holding one block out.

    `place` is the rank, with 1 the best. The hit rate on the held-out authors measures suggestion quality.
    """
    edges = materialize(
        suggestions.split_holdout_edges(
            rule_table(Tables(spark, data_dir)["block_log"])
        ),
        "edges",
    )
    return suggestions.suggest_blocks(
        edges.filter("NOT hidden").drop("hidden"),
        edges.filter("hidden").select("user_name"),
    )


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into five segments by message volume, recipient spread and moderation rate.

    Segments separate ordinary users from bulk senders and harassers. Segment IDs are arbitrary; use the
    feature columns to interpret each segment.
    """
    return segments.author_segments(
        author_scorecard(aggregate_pair_traffic(*Tables(spark, data_dir).archive()))
    )


def banned_word_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten non-banned tokens most similar in usage to each banned word.

    These may be new slang. See `learning.neighbours.find_word_neighbours` for the scores.
    """
    tables = Tables(spark, data_dir)
    return neighbours.find_word_neighbours(
        tables["messages"], rule_table(tables["word_log"])
    )


def messaging_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect user communities, and compare block and mask rates within and between them.

    This shows whether abuse comes from friends or from strangers. Returns one row per user, with the
    metrics for their community.
    """
    return communities.messaging_communities(
        aggregate_pair_traffic(*Tables(spark, data_dir).archive())
    )
