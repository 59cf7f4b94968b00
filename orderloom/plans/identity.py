"""Identity resolution: find the customer ids that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    forall,
    lit,
    when,
)

from orderloom.functions.text import normalize_for_matching
from orderloom.operators.components import connected_components
from orderloom.operators.skew import join_lookup, with_group_minimum
from orderloom.scratch import materialize

HOUSEHOLD_COLUMNS = ("customer_lname", "customer_street", "customer_zipcode")


def resolve_customer_identities(customers_df: DataFrame) -> DataFrame:
    """Group customer ids that are transitively linked by a shared email address or household.

    Returns ``customer_id``, the group's lowest id as ``master_id``, and ``group_size``. Customers
    that share a match key are linked only to the lowest id with that key, so the number of edges
    for a common key grows linearly rather than quadratically.
    """
    email = normalize_for_matching(col("customer_email"))
    household = array(
        *(normalize_for_matching(col(name)) for name in HOUSEHOLD_COLUMNS)
    )
    normalized_df = customers_df.select(
        "customer_id", email.alias("mail"), household.alias("home")
    )
    valid_match_keys = array(
        when(col("mail").contains("@"), array("mail")),
        when(forall("home", lambda part: part != ""), col("home")),
    )
    match_keys_df = materialize(
        normalized_df.select(
            "customer_id", explode(array_compact(valid_match_keys)).alias("trait")
        )
    )
    edges_df = with_group_minimum(match_keys_df, ["trait"], "customer_id", "lowest_id")
    components_df = connected_components(edges_df, "customer_id", "lowest_id").toDF(
        "customer_id", "master_id"
    )
    group_sizes_df = materialize(
        components_df.groupBy("master_id").agg((count("*") + 1).alias("group_size"))
    )
    resolved_df = customers_df.join(components_df, "customer_id", "left").select(
        "customer_id", coalesce("master_id", "customer_id").alias("master_id")
    )
    return join_lookup(
        resolved_df, group_sizes_df, ["master_id"], ["customer_id"]
    ).select(
        "customer_id", "master_id", coalesce("group_size", lit(1)).alias("group_size")
    )
