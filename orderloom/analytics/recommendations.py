"""Product recommendations based on purchase history.

Matrix factorization produces a preference vector per customer, and k-means clusters those vectors.
A product's score for a customer is its smoothed purchase rate in the customer's cluster. Each
cluster therefore has a single ranking, and a customer's top N unpurchased products are guaranteed
to be within its first (purchased + N) ranks. This avoids a cross join of customers and products.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sequence,
)

from orderloom.analytics import views
from orderloom.analytics.clustering import with_clusters
from orderloom.analytics.tastes import compute_preference_vectors
from orderloom.analytics.views import Tables
from orderloom.feed import ORDER_DATE
from orderloom.functions.dates import timestamp_literal
from orderloom.operators.ordered import position, scan_in_order
from orderloom.operators.rows import top_per_key
from orderloom.scratch import materialize, materialize_with_metrics

NUM_PREFERENCE_CLUSTERS = 16
PRIOR_CUSTOMERS = 200
"""Pseudo-count, in customers, used to smooth cluster purchase rates towards the global rates."""

MAX_BROADCAST_RANK = 1_000
"""Rankings are broadcast up to this rank, because nearly every customer joins to the top ranks."""


def recommend_products(
    tables: Tables, cutoff: date, count: int = 10, seed: int = 42
) -> DataFrame:
    """Recommend up to ``count`` unpurchased products per customer, based on orders before ``cutoff``."""
    purchases = materialize(
        views.items_with_orders(tables, "customer_id", ORDER_DATE)
        .filter(
            (col(ORDER_DATE) < timestamp_literal(cutoff))
            & col("product_id").isNotNull()
        )
        .select("customer_id", "product_id")
        .distinct()
    )
    counts_by_cluster = array(
        *(
            count_if(col("taste") == cluster)
            for cluster in range(NUM_PREFERENCE_CLUSTERS)
        )
    )
    customers, metrics = materialize_with_metrics(
        with_clusters(
            compute_preference_vectors(purchases, seed),
            "point",
            "taste",
            NUM_PREFERENCE_CLUSTERS,
            10,
            seed,
        ),
        group_sizes=counts_by_cluster,
    )
    cluster_sizes = metrics["group_sizes"]

    prior = col("buyers") * (PRIOR_CUSTOMERS / max(sum(cluster_sizes), 1))
    cluster_size = get(lit(cluster_sizes), "taste")
    scores = (
        purchases.join(customers, "customer_id")
        .groupBy("product_id")
        .agg(F.count("*").alias("buyers"), counts_by_cluster.alias("per_group"))
        .select(
            "product_id",
            "buyers",
            posexplode("per_group").alias("taste", "group_buyers"),
        )
        .withColumn(
            "score", (col("group_buyers") + prior) / (cluster_size + PRIOR_CUSTOMERS)
        )
        .select("taste", "product_id", "score", (-col("score")).alias("falling"))
    )
    rankings = scan_in_order(
        scores, ["taste"], ["falling", "product_id"], place=position()
    )

    ranks = explode(sequence(lit(1), col("bought") + count))
    candidate_ranks = customers.select("customer_id", "taste", ranks.alias("place"))
    join_keys = ["taste", "place"]
    is_top_rank = col("place") <= MAX_BROADCAST_RANK
    candidates = (
        candidate_ranks.join(broadcast(rankings.filter(is_top_rank)), join_keys)
        .union(candidate_ranks.filter(~is_top_rank).join(rankings, join_keys))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    recommendations = top_per_key(
        candidates, ["customer_id"], ["place"], count, "position"
    )
    return recommendations.select("customer_id", "position", "product_id", "score")
