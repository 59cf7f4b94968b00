"""Models that predict lead time and late delivery risk at order time.

Both models train on orders before a cutoff date and score orders on or after it. All features are
categorical, so orders are pre-aggregated to one weighted row per combination. Training then
iterates over that small table regardless of the number of orders.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile,
    percentile_approx,
    weekday,
)

from orderloom import model
from orderloom.analytics import views
from orderloom.analytics.delivery import lead_days
from orderloom.analytics.views import Tables
from orderloom.feed import ORDER_DATE
from orderloom.functions.dates import timestamp_literal
from orderloom.operators.skew import join_lookup
from orderloom.scratch import materialize, materialize_with_metrics

FEATURES = ("shipping_mode_id", "region_id", "weekday")
NUM_HASH_FEATURES = 2**14

REGULARIZATION_STRENGTH = 4.0
"""Pseudo-count, in orders, used to shrink the effects of rare categories towards zero."""


def _split(tables: Tables, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split orders into train and test sets at ``cutoff``, adding the features known at order time."""
    regions = views.places(tables, top=model.COUNTRY).select("city_id", "region_id")
    orders = tables[model.ORDERS.name].withColumn("weekday", weekday(ORDER_DATE))
    is_before_cutoff = col(ORDER_DATE) < timestamp_literal(cutoff)
    train, test = (
        join_lookup(
            orders.filter(condition).dropDuplicates([model.ORDERS.key]),
            regions,
            ["city_id"],
            [model.ORDERS.key],
        )
        for condition in (is_before_cutoff, ~is_before_cutoff)
    )
    return train, test


def _with_hashed_features(df: DataFrame) -> DataFrame:
    """Add hashed ``features``. No vocabulary is needed, and null or unseen categories have no effect."""
    feature_cols = list(FEATURES)
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
    )
    return hasher.transform(df)


def predict_late_delivery(tables: Tables, cutoff: date) -> DataFrame:
    """Predict ``late_probability`` for new orders with logistic regression; 0.5 without training data."""
    train, test = _split(tables, cutoff)
    weighted_train, metrics = materialize_with_metrics(
        train.dropna(subset="late_delivery_risk")
        .groupBy(*FEATURES, col("late_delivery_risk").cast("double").alias("label"))
        .agg(count("*").alias("orders")),
        orders=F.sum("orders"),
    )
    probability = lit(0.5)
    if metrics["orders"]:
        regression = LogisticRegression(
            family="binomial",
            weightCol="orders",
            regParam=REGULARIZATION_STRENGTH / metrics["orders"],
            standardization=False,
            maxIter=50,
            tol=1e-4,
        )
        test = regression.fit(_with_hashed_features(weighted_train)).transform(
            _with_hashed_features(test)
        )
        probability = 1 - vector_to_array(col("probability"))[0]
    return test.select(
        "order_id", "late_delivery_risk", probability.alias("late_probability")
    )


def predict_lead_time(tables: Tables, cutoff: date) -> DataFrame:
    """Predict lead time (``predicted_days``) for new orders with median polish; 0 without training data.

    Starting from the overall median, each feature in turn adds its median residual. Medians are
    robust to outliers such as a mistyped year, but still capture a rare, consistently slow shipping mode.
    """
    train, test = (
        df.withColumn("lead_days", lead_days()) for df in _split(tables, cutoff)
    )
    weighted_train, metrics = materialize_with_metrics(
        train.dropna(subset="lead_days")
        .groupBy(*FEATURES)
        .agg(
            percentile_approx("lead_days", 0.5).alias("lead_days"),
            count("*").alias("orders"),
        ),
        typical=percentile("lead_days", 0.5, col("orders")),
    )
    prediction = col("predicted_days")
    weighted_train, test = (
        df.withColumn("predicted_days", lit(metrics["typical"] or 0.0))
        for df in (weighted_train, test)
    )
    for feature in FEATURES:
        penalty = 0 if feature == model.SHIPPING_MODE.key else REGULARIZATION_STRENGTH
        median_residual = percentile(col("lead_days") - prediction, 0.5, col("orders"))
        effect = median_residual * F.sum("orders") / (F.sum("orders") + penalty)
        effects = materialize(
            weighted_train.groupBy(feature).agg(effect.alias("effect"))
        )
        weighted_train, test = (
            df.join(effects, feature, "left")
            .withColumn("predicted_days", prediction + coalesce("effect", lit(0.0)))
            .drop("effect")
            for df in (weighted_train, test)
        )
    return test.select(
        "order_id", "lead_days", greatest(prediction, lit(0.0)).alias("predicted_days")
    )
