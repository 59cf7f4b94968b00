"""K-means clustering that handles inputs with fewer distinct points than clusters."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def with_clusters(
    df: DataFrame,
    features_col: str,
    prediction_col: str,
    num_clusters: int,
    max_iterations: int,
    seed: int,
) -> DataFrame:
    """Replace the array column ``features_col`` with a zero-based cluster id in ``prediction_col``.

    Spark's k-means fails if initialization finds fewer centroids than requested, so k is capped at
    the number of distinct points and initialization runs one step per centroid.
    """
    num_clusters = df.select(features_col).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return df.withColumn(prediction_col, lit(0)).drop(features_col)
    k_means = KMeans(
        featuresCol=features_col,
        predictionCol=prediction_col,
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=max_iterations,
        tol=5e-3,
        seed=seed,
    )
    vectors = df.withColumn(features_col, array_to_vector(col(features_col)))
    return k_means.fit(vectors).transform(vectors).drop(features_col)
