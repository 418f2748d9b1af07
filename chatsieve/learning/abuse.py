"""An abuse classifier trained on moderator verdicts, using text features only."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chatsieve.analytics.words import get_review_labels
from chatsieve.functions.text import tokens
from chatsieve.operators.matching import WordIndex
from chatsieve.sources.paths import SharedPath
from chatsieve.sources.scratch import materialize

# Number of buckets for feature hashing of tokens.
_NUM_TOKEN_FEATURES = 1 << 16
# Precision of the Gaussian prior on each weight (L2 regularization); keeps rare tokens' weights near zero.
_PRIOR_PRECISION = 8.0


def with_labels(
    messages: DataFrame, reviews: DataFrame, test_one_in: int = 5
) -> DataFrame:
    """Return messages with non-null text, adding `label` and `subset` ('train', 'test' or 'unlabelled')."""
    subset_sql = f"""CASE WHEN label IS NULL THEN 'unlabelled'
                      WHEN seq % {test_one_in} = 0 THEN 'test' ELSE 'train' END"""
    texts = messages.filter("message IS NOT NULL").select("seq", "message")
    return texts.join(get_review_labels(reviews), "seq", "left").withColumn(
        "subset", expr(subset_sql)
    )


def _with_features(df: DataFrame, banned_index: WordIndex) -> DataFrame:
    """Add `flagged`, `banned` (the log-scaled banned word count) and `terms` (the lowercased tokens)."""
    return banned_index.find(df).select(
        *df.columns,
        expr("size(found) > 0 AS flagged"),
        expr("log2(1 + size(found)) AS banned"),
        tokens("lower(message)").alias("terms"),
    )


def train_abuse_model(
    labelled_messages: DataFrame, banned_index: WordIndex
) -> PipelineModel:
    """Fit a logistic regression on the text features of rows with a `message` and a boolean `label`."""
    # Blank examples of both classes keep the model well defined when the data is empty or single-class.
    dummy_examples = labelled_messages.sparkSession.range(0, 4, 1, 1).selectExpr(
        "array('')", "0D", "id % 2"
    )
    training_df = _with_features(labelled_messages, banned_index).selectExpr(
        "terms", "banned", "double(label) AS target"
    )
    training_df = materialize(
        training_df.union(dummy_examples).hint("rebalance"), "examples"
    )
    reg_param = _PRIOR_PRECISION / training_df.count()
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="hashed",
            numFeatures=_NUM_TOKEN_FEATURES,
            binary=True,
        ),
        VectorAssembler(inputCols=["hashed", "banned"], outputCol="features"),
        LogisticRegression(
            labelCol="target",
            regParam=reg_param,
            standardization=False,
            tol=1e-3,
            maxIter=2**31 - 1,
        ),
    ]
    return Pipeline(stages=stages).fit(training_df)


def save_model(model: PipelineModel, model_dir: SharedPath) -> str:
    """Save a model as the next version in `model_dir` and return its path."""
    path = str(model_dir / f"v{len(model_dir.names()) + 1:04d}")
    model.save(path)
    return path


def score_abuse(
    df: DataFrame, banned_index: WordIndex, model: PipelineModel
) -> DataFrame:
    """Add `flagged` and `score`, the probability that each `message` is abusive."""
    predictions = model.transform(_with_features(df, banned_index))
    return predictions.select(
        *df.columns, "flagged", vector_to_array("probability")[1].alias("score")
    )
