"""Erase the personally identifiable information (PII) of inactive customers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, lit, when

from orderloom import model
from orderloom.feed import ORDER_DATE
from orderloom.functions.dates import timestamp_literal
from orderloom.scratch import materialize
from orderloom.sources.bronze import PARTITION_COLUMNS, Bronze
from orderloom.sources.warehouse import Warehouse

PII_COLUMNS = (
    *model.CUSTOMER.columns[1:-1],
    "customer_city",
    "customer_state",
    "order_note",
)


def _get_pii_columns(df: DataFrame) -> list[str]:
    return [name for name in PII_COLUMNS if name in df.columns]


def _has_pii(df: DataFrame) -> Column:
    return array_contains(
        array(*(col(name).isNotNull() for name in _get_pii_columns(df))), True
    )


def erase_inactive_customers(
    bronze: Bronze, warehouse: Warehouse, cutoff: date
) -> DataFrame:
    """Null out inactive customers' PII in Bronze and the customer dimension, and return their ids.

    A customer is inactive if their latest order date, across Bronze and the order fact, is before
    ``cutoff``. All rows, keys and amounts are preserved. Only partitions that still contain their PII
    are rewritten, so a rerun writes nothing. Quarantined data and reports are not scanned.
    """
    key = model.CUSTOMER.key
    dates_df = (
        bronze.read()
        .select(key, ORDER_DATE)
        .union(warehouse.read(model.ORDERS.name).select(key, ORDER_DATE))
    )
    inactive_df = materialize(
        dates_df.dropna()
        .groupBy(key)
        .agg(F.max(ORDER_DATE).alias("latest"))
        .filter(col("latest") < timestamp_literal(cutoff))
        .select(key)
    )

    def find_unerased(df: DataFrame) -> DataFrame:
        return df.filter(_has_pii(df)).join(inactive_df, key, "left_semi")

    def erase_pii(df: DataFrame) -> DataFrame:
        masked = {
            name: when(col("_lapsed").isNull(), col(name))
            for name in _get_pii_columns(df)
        }
        return (
            df.join(inactive_df.withColumn("_lapsed", lit(True)), key, "left")
            .withColumns(masked)
            .drop("_lapsed")
        )

    bronze.rewrite(
        materialize(find_unerased(bronze.read()).select(*PARTITION_COLUMNS).distinct()),
        erase_pii,
    )
    warehouse.upsert(
        model.CUSTOMER.name,
        materialize(erase_pii(find_unerased(warehouse.read(model.CUSTOMER.name)))),
    )
    return inactive_df
