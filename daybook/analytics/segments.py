"""User segmentation by operation count, mean value and share of credits."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.model import Ledger
from daybook.operators.pricing import filter_known_keys, with_rates
from daybook.sources.scratch import stage

_FEATURE_EXPRS = ("ln(n_operations)", "ln(1 + mean_value)", "credit_share")

# Maximum within-cluster share of the total variance, and the number of seeds to try to meet it.
MAX_UNEXPLAINED_VARIANCE = 0.7
_ATTEMPTS = 20

# Dispersion up to this threshold is treated as floating-point error.
_EPSILON = 1e-12


def compute_user_features(ledger: Ledger) -> DataFrame:
    """Compute each user's operation count, mean absolute value and share of credits."""
    totals = (
        filter_known_keys(ledger.operations, ledger.type_opers, "id_type_oper")
        .groupBy("id_user")
        .agg(
            F.expr("count(*) AS n_operations"),
            F.expr("sum(abs(amount_oper)) AS moved"),
            F.expr("count_if(move = 1) AS n_credits"),
        )
    )
    return with_rates(
        totals.join(ledger.users, "id_user"), ledger.currencies
    ).selectExpr(
        "id_user",
        "n_operations",
        "DOUBLE(moved) * DOUBLE(abs(coalesce(base_rate, 0))) / n_operations AS mean_value",
        "n_credits / n_operations AS credit_share",
    )


def segment_users(
    user_features: DataFrame,
    n_segments: int,
    max_unexplained: float = MAX_UNEXPLAINED_VARIANCE,
) -> DataFrame:
    """Add ``segment`` using k-means on standardised features. Segment 1 is the least active.

    No segment is empty if there are enough distinct feature vectors, and the within-cluster share
    of the variance is at most ``max_unexplained``. Raises ``ValueError`` if no such fit is found.
    """
    user_features = stage(user_features)
    n_users, means, stddevs = user_features.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({feature})' for feature in _FEATURE_EXPRS)})",
        f"array({', '.join(f'stddev_pop({feature})' for feature in _FEATURE_EXPRS)})",
    ).first()
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, mean, stddev in zip(_FEATURE_EXPRS, means, stddevs)
        if (stddev or 0) > _EPSILON
    ]
    if not scaled_features:
        return user_features.withColumn("segment", F.lit(1))

    points = user_features.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = _fit_kmeans(
        points, n_segments, n_users * len(scaled_features), max_unexplained
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    segmented = model.transform(points).withColumn(
        "segment", segment_ids[F.col("prediction")]
    )
    return segmented.select(*user_features.columns, "segment")


def _fit_kmeans(
    points: DataFrame, n_segments: int, total_variance: float, max_unexplained: float
) -> KMeansModel:
    for seed in range(_ATTEMPTS):
        model = KMeans(
            k=n_segments, seed=seed, initSteps=3 + seed, maxIter=200, tol=1e-3
        ).fit(points)
        unexplained_ratio = model.summary.trainingCost / total_variance
        no_empty_clusters = 0 not in model.summary.clusterSizes
        if unexplained_ratio <= (max_unexplained if no_empty_clusters else _EPSILON):
            return model
    raise ValueError(
        f"found no {n_segments} segments that explain enough of the users' habits"
    )
