"""Customer preference vectors from a truncated SVD of the purchase matrix.

The SVD uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011). Each iteration runs
two sparse matrix multiplications, each implemented as a join and a sum. Map-side aggregation and
salted joins keep a hot product or customer key from concentrating its purchases in a single task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from orderloom.functions.numbers import safe_ratio
from orderloom.scratch import materialize, materialize_with_metrics

RANK = 8
NUM_ITERATIONS = 6
PURCHASES_PER_SALT = 100_000
"""Target purchases per salt bucket. Affects only work distribution, not the resulting vectors."""

_FACTOR_COLUMNS = [f"x{axis}" for axis in range(RANK)]
_OPPOSITE_KEY = {"customer_id": "product_id", "product_id": "customer_id"}


def _with_salts(purchases: DataFrame, purchases_per_salt: int) -> DataFrame:
    """Add salt columns for the customer and product keys. The salt is 0 except for hot keys."""
    salted = purchases
    for key, opposite_key in _OPPOSITE_KEY.items():
        num_salts = ceil(count("*") / purchases_per_salt).alias("salts")
        hot_keys = materialize(
            purchases.groupBy(key).agg(num_salts).filter(F.col("salts") > 1)
        )
        salt = coalesce(pmod(xxhash64(opposite_key), "salts"), lit(0))
        salted = (
            salted.join(hot_keys, key, "left")
            .withColumn(f"{key}_salt", salt)
            .drop("salts")
        )
    return materialize(salted)


def _orthonormalize(vectors: DataFrame) -> DataFrame:
    """Orthonormalize the factor columns. Only the fixed-size Gram matrix is collected to the driver."""
    gram_sql = ", ".join(
        f"sum({left} * {right})"
        for left in _FACTOR_COLUMNS
        for right in _FACTOR_COLUMNS
    )
    vectors, metrics = materialize_with_metrics(
        vectors, gram=expr(f"array({gram_sql})")
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.array([value or 0.0 for value in metrics["gram"]]).reshape(RANK, RANK)
    )
    scales = (
        np.where(eigenvalues > 1e-12 * eigenvalues.max(), eigenvalues, np.inf) ** -0.5
    )
    projections = (
        " + ".join(
            f"{col} * {weight}D" for col, weight in zip(_FACTOR_COLUMNS, weights)
        )
        for weights in (eigenvectors * scales).T
    )
    return vectors.withColumns(dict(zip(_FACTOR_COLUMNS, map(expr, projections))))


def compute_preference_vectors(
    purchases: DataFrame, seed: int, purchases_per_salt: int = PURCHASES_PER_SALT
) -> DataFrame:
    """Return ``customer_id``, ``bought`` (product count) and ``point`` (a unit-length or zero vector)."""
    salted = _with_salts(purchases, purchases_per_salt)

    def sum_factors(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(
            count("*").alias("count"), *(F.sum(x).alias(x) for x in _FACTOR_COLUMNS)
        )

    def propagate_factors(vectors: DataFrame, key: str) -> DataFrame:
        salts = sequence(lit(0), ceil(F.col("count") / purchases_per_salt) - 1)
        replicated = vectors.select(
            key, explode(salts).alias(f"{key}_salt"), *_FACTOR_COLUMNS
        )
        return sum_factors(
            salted.join(replicated, [key, f"{key}_salt"]), _OPPOSITE_KEY[key]
        )

    initial_factors = {
        x: xxhash64(lit(seed), lit(x), "product_id") / 2.0**63 for x in _FACTOR_COLUMNS
    }
    customers = sum_factors(salted.withColumns(initial_factors), "customer_id")
    for _ in range(NUM_ITERATIONS):
        # Normalize by purchase count so that every customer has the same weight.
        means = customers.withColumns(
            {x: F.col(x) / F.col("count") for x in _FACTOR_COLUMNS}
        )
        customers = propagate_factors(
            _orthonormalize(propagate_factors(means, "customer_id")), "product_id"
        )
    norm = sqrt(sum(F.col(x) * F.col(x) for x in _FACTOR_COLUMNS))
    unit_vector = array(*(safe_ratio(F.col(x), norm) for x in _FACTOR_COLUMNS))
    return materialize(
        customers.select(
            "customer_id", F.col("count").alias("bought"), unit_vector.alias("point")
        )
    )
