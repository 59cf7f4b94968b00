"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, count_if, expr, greatest, lit, spark_partition_id

from orderloom.analytics import views
from orderloom.operators import ordered
from orderloom.operators.skew import (
    LOOKUP_BROADCAST_BYTES_SETTING,
    join_lookup,
    with_group_minimum,
)
from orderloom.queries import (
    ingestion,
    maintenance,
    modelling,
    modelling_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from orderloom.scratch import materialize
from orderloom.session import changed_settings
from tests.builders import values
from tests.comparison import assert_matches_sql

DISABLED_OPTIMIZATION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
    ordered.SINGLE_RANGE_BYTES_SETTING: "1000",
    LOOKUP_BROADCAST_BYTES_SETTING: "0",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one hot key."""
    return spark.range(40_000).withColumn("key", greatest(col("id") - 20_000, lit(0)))


def largest_partition_share(df, column):
    row_counts = values(
        df.groupBy(spark_partition_id()).agg(count_if(col(column) >= 0).alias("n")), "n"
    )
    return max(row_counts) / sum(row_counts)


def test_dimension_prunes_columns_and_deduplicates_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(modelling.dim_department(spark, data_dir))
    assert len(re.search(r"ReadSchema: struct<(.*)>", plan)[1].split(",")) == 8
    assert "IsNotNull(order_id)" in re.search(r"PushedFilters: .*", plan)[0]
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (modelling.silver_clean, 1),
        (modelling.fact_item_order, 1),
        (maintenance.check_foreign_keys, 1),
        (maintenance.check_primary_keys, 2),
        (quality.strict_date_check, 0),
        (ingestion.sample_rows, 0),
    ],
)
def test_query_has_expected_shuffle_count(spark, data_dir, plan_of, query, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(query(spark, data_dir)), re.M))
        == shuffles
    )


def test_group_minimum_distributes_hot_key_across_partitions(spark, skewed):
    with changed_settings(spark, DISABLED_OPTIMIZATION_SETTINGS):
        assert (
            largest_partition_share(
                with_group_minimum(skewed, ["key"], "id", "least"), "least"
            )
            < 0.1
        )


@pytest.mark.parametrize("hot_key", ["key", "nullif(key, 0)"])
def test_join_lookup_distributes_hot_or_null_key_across_partitions(
    spark, skewed, hot_key
):
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id AS found")
    with changed_settings(
        spark,
        DISABLED_OPTIMIZATION_SETTINGS
        | {"spark.sql.adaptive.skewJoin.enabled": "false"},
    ):
        joined_df = join_lookup(
            skewed.withColumn("key", expr(hot_key)), lookup_df, ["key"], ["id"]
        )
        assert largest_partition_share(joined_df.fillna(0, "found"), "found") < 0.1


def test_small_filtered_subset_of_large_table_is_broadcast(spark, skewed, plan_of):
    large_df = materialize(
        spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS found")
    )
    with changed_settings(
        spark,
        DISABLED_OPTIMIZATION_SETTINGS | {LOOKUP_BROADCAST_BYTES_SETTING: "20000"},
    ):
        assert "SortMergeJoin" in plan_of(
            join_lookup(skewed, large_df, ["key"], ["id"])
        )
        assert "SortMergeJoin" not in plan_of(
            join_lookup(skewed, large_df.filter("key < 5"), ["key"], ["id"])
        )


@pytest.mark.parametrize(
    "count, found, shuffled",
    [
        (20_000, "id % 7", True),
        (2_000, "repeat('x', 1000)", True),
        (2_000, "xxhash64(id)", False),
    ],
    ids=["many_rows", "long_texts", "truly_small"],
)
def test_broadcast_depends_on_in_memory_size_not_file_size(
    spark, plan_of, count, found, shuffled
):
    lookup_df = materialize(
        spark.range(count).selectExpr("id AS key", f"{found} AS found")
    )
    with changed_settings(
        spark,
        {
            LOOKUP_BROADCAST_BYTES_SETTING: "500000",
            "spark.sql.autoBroadcastJoinThreshold": "10m",
        },
    ):
        joined_df = join_lookup(
            spark.range(count).selectExpr("id AS key", "id"), lookup_df, ["key"], ["id"]
        )
        assert sorted((row.key, row.found) for row in joined_df.collect()) == sorted(
            map(tuple, lookup_df.collect())
        )
        final_plan = plan_of(joined_df).partition("== Initial Plan ==")[0]
    assert ("SortMergeJoin" in final_plan) == shuffled


@pytest.mark.parametrize(
    "query, sql",
    [
        (modelling.fact_order, modelling_sql.FACT_ORDER),
        (quality.misplaced_orders, quality_sql.MISPLACED_ORDERS),
        (reports.order_item_wide_view, reports_sql.ORDER_ITEM_WIDE_VIEW),
        (reports.top_products_per_market, reports_sql.TOP_PRODUCTS_PER_MARKET),
        (streams.stream_fact_append, streams_sql.STREAM_FACT_APPEND),
    ],
    ids=["orders", "places", "view", "ranking", "stream"],
)
def test_results_match_sql_with_lookup_broadcast_disabled(spark, data_dir, query, sql):
    with changed_settings(spark, {LOOKUP_BROADCAST_BYTES_SETTING: "0"}):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_ordered_scan_distributes_hot_key_across_partitions(spark, skewed):
    with changed_settings(spark, DISABLED_OPTIMIZATION_SETTINGS):
        scanned_df = ordered.scan_in_order(
            skewed, ["key"], ["id"], place=ordered.position()
        )
        assert largest_partition_share(scanned_df, "place") < 0.25


@pytest.mark.parametrize("count", [10_000, 40_000])
def test_ordered_scan_partition_size_stays_bounded_as_input_grows(spark, count):
    df = spark.range(count).withColumn("key", col("id") % 7)
    with changed_settings(
        spark,
        {
            ordered.SINGLE_RANGE_BYTES_SETTING: "0",
            "spark.orderloom.rowsPerRange": "1000",
        },
    ):
        scanned_df = ordered.scan_in_order(
            df, ["key"], ["id"], place=ordered.position()
        )
        assert largest_partition_share(scanned_df, "place") * count < 2000
        assert scanned_df.filter("place = id DIV 7 + 1").count() == count


def test_items_with_orders_uses_aqe_skew_join_for_large_order(spark, skewed, plan_of):
    tables = {
        "fact_item_order": skewed.toDF("order_item_id", "order_id"),
        "fact_order": skewed.toDF("order_id", "customer_id"),
    }
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with changed_settings(spark, DISABLED_OPTIMIZATION_SETTINGS | skew_join_settings):
        joined_df = views.items_with_orders(tables, "customer_id")
        assert len(joined_df.collect()) == 40_000
        assert "skew=true" in plan_of(joined_df)
