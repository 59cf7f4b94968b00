"""Streaming jobs that ingest CSV files into Bronze and append item facts."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from orderloom import model
from orderloom.concurrency import run_concurrently
from orderloom.feed import ROW_NO, RUN_TS
from orderloom.operators.conformance import conform
from orderloom.operators.skew import join_lookup
from orderloom.plans import silver
from orderloom.plans.cleaning import PER_BATCH, filter_accepted_rows
from orderloom.plans.run import run_time
from orderloom.scratch import materialize, short_lived_scratch
from orderloom.sources.bronze import STREAM_LOAD
from orderloom.sources.delivery import Delivery
from orderloom.sources.lake import Lake
from orderloom.streaming.epochs import EPOCH, EpochTable, KeyedTable
from orderloom.streaming.job import StreamingJob

APPENDED = "appended"


class CsvToBronze(StreamingJob):
    """Ingests each CSV file in ``inbox`` once into the lake at ``folder``, partitioned by order month.

    Start it on ``inbox.lines(spark.readStream)``. Each epoch writes a separate Bronze load to every
    month it has data for. A file with an invalid header fails the query before anything is written.
    """

    def __init__(self, spark: SparkSession, folder: str, inbox: Delivery):
        super().__init__(spark, folder)
        lake = Lake(spark, folder)
        self.inbox = inbox
        self.bronze = lake.bronze
        self.bad_lines = EpochTable(spark, lake.quarantine_path("streamed_lines"))

    def publish(self, batch_df: DataFrame, epoch: int) -> None:
        # Zero-byte files have no header, so parse an empty micro-batch by position.
        inbox = (
            self.inbox
            if self.inbox.by_position
            else replace(self.inbox, by_position=batch_df.isEmpty())
        )
        with short_lived_scratch(self.spark):
            records_df, bad_lines_df = inbox.parse(batch_df)
            self.bad_lines.write(bad_lines_df, epoch)
            self.bronze.land_by_month(records_df, run_time(), f"{STREAM_LOAD}_{epoch}")

    def result(self) -> DataFrame:
        return self.bronze.read([STREAM_LOAD])


class ItemAppender(StreamingJob):
    """Appends each batch's accepted items and quarantines those that cannot be loaded.

    A batch must arrive in a single micro-batch; redeliveries are ignored. A quarantined row never
    blocks the rest of its batch. ``tables`` holds the stored customer and product dimensions; after
    they are rewritten, restart the job with the new versions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
    ):
        super().__init__(spark, folder)
        self.tables = tables
        self.items = EpochTable(spark, f"{folder}/{model.ITEMS.name}")
        self.parked = EpochTable(spark, f"{folder}/parked")
        self.batches = KeyedTable(spark, f"{folder}/batches", [RUN_TS])

    def publish(self, batch_df: DataFrame, epoch: int) -> None:
        if epoch:
            batch_df = batch_df.join(
                self.batches.current(epoch - 1), RUN_TS, "left_anti"
            )
        with short_lived_scratch(self.spark):
            classified_df = materialize(self._with_outcomes(batch_df))
            is_loadable = col("outcome") == APPENDED
            facts_df = silver.with_prefixed_ids(
                classified_df.filter(is_loadable).drop("outcome")
            )
            run_concurrently(
                self.spark,
                lambda: self.items.write(conform(facts_df, model.ITEMS.fields), epoch),
                lambda: self.parked.write(classified_df.filter(~is_loadable), epoch),
            )
            self.batches.upsert(classified_df.select(RUN_TS).distinct(), epoch)

    def result(self) -> DataFrame:
        """Return the appended and quarantined rows, each with its ``outcome``."""
        last_epoch = self.batches.epochs.last_epoch()
        appended_df = self.items.read(last=last_epoch).withColumn(
            "outcome", lit(APPENDED)
        )
        return appended_df.unionByName(self.parked.read(last=last_epoch)).drop(EPOCH)

    def _with_outcomes(self, batch_df: DataFrame) -> DataFrame:
        items_df = silver.items(
            filter_accepted_rows(batch_df, PER_BATCH), (RUN_TS, ROW_NO, "customer_id")
        )
        joined_df = items_df
        for table in (model.CUSTOMER, model.PRODUCT):
            lookup_df = self.tables[table.name].select(
                table.key, lit(True).alias(table.name)
            )
            joined_df = join_lookup(joined_df, lookup_df, [table.key], [ROW_NO])
        is_unknown_product = (
            col("product_id").isNotNull() & col(model.PRODUCT.name).isNull()
        )
        outcome = (
            when(silver.has_unprefixable_id(), "bad_id")
            .when(col(model.CUSTOMER.name).isNull(), "unknown_customer")
            .when(is_unknown_product, "unknown_product")
            .otherwise(APPENDED)
        )
        return joined_df.select(*items_df.columns, outcome.alias("outcome"))
