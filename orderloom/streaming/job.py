"""Base class and state store defaults for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.session import changed_settings

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
"""State grows with the number of keys, so it is kept off-heap unless the session overrides this."""


class StreamingJob(ABC):
    """A streaming query with an optional stateful transform and a sink, stored in the shared ``folder``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def publish(self, batch_df: DataFrame, epoch: int) -> None:
        """Write one micro-batch. May be called again for the same epoch after a crash."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 minute"``.

        Without an interval, the query processes all available data and stops.

        ``partitions`` sets the number of state partitions and defaults to the session's shuffle
        partition count. It cannot be changed after the first start.
        """
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in ROCKSDB_STATE_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.publish)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        # A streaming query keeps a copy of the session settings it was started with.
        with changed_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame, partitions: int | None = None) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        query = self.start(stream_df, partitions=partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()
