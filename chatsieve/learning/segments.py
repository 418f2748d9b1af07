"""Clusters authors by behaviour to distinguish ordinary users from bulk senders and harassers."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from chatsieve.functions import named_exprs
from chatsieve.sources.scratch import materialize

_MAX_FIT_ATTEMPTS = 20
# Each k-means iteration lowers the cost, so it always converges without an iteration limit.
_UNLIMITED_ITERATIONS = 2**31 - 1

FEATURES = {
    "volume": "ln(n_sent)",
    "spread": "n_recipients / n_sent",
    "blocked_share": "n_blocked / n_sent",
    "masked_share": "n_masked / n_sent",
}


def author_segments(scorecard: DataFrame, n_segments: int = 5) -> DataFrame:
    """Return each author's features and `segment`, assigned by k-means on the standardised features.

    Many authors have identical features, so the model is fitted on the distinct points, weighted by
    their counts.
    """
    author_features = materialize(
        scorecard.select("author", *named_exprs(**FEATURES)), "author-features"
    )
    feature_stats = author_features.selectExpr(
        *(
            f"array(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
            for name in FEATURES
        )
    ).first()
    scaled_features_sql = ", ".join(
        f"({name} - ({mean!r}D)) / {stddev!r}D" if stddev else "0D"
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    feature_vector = array_to_vector(expr(f"array({scaled_features_sql})"))
    points = materialize(
        author_features.groupBy(*FEATURES).count(), "points"
    ).withColumn("features", feature_vector)
    n_segments = min(n_segments, points.count())
    if n_segments < 2:
        return author_features.withColumn("segment", lit(0))
    model = _fit_kmeans(points, n_segments)
    return model.transform(author_features.withColumn("features", feature_vector)).drop(
        "features"
    )


def _fit_kmeans(points: DataFrame, n_segments: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new initialisation in the rare case of an empty cluster."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=n_segments,
            weightCol="count",
            predictionCol="segment",
            maxIter=_UNLIMITED_ITERATIONS,
            tol=1e-3,
            initSteps=2 + attempt,
            seed=attempt,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_segments:
            return model
    raise RuntimeError(f"k-means left a segment empty in {_MAX_FIT_ATTEMPTS} attempts")
