"""Directory layout of the data lake, which stores all load outputs except the warehouse."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from orderloom.sources.bronze import Bronze


@dataclass(frozen=True)
class Lake:
    """A data lake with ``bronze/``, ``quarantine/``, ``reports/`` and ``journal/`` under ``root``."""

    spark: SparkSession
    root: str

    @property
    def bronze(self) -> Bronze:
        return Bronze(self.spark, self.root)

    def journal_path(self, job_name: str) -> str:
        return f"{self.root}/journal/{job_name}"

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Append rejected rows to a quarantine table and return the full table."""
        return self._save(self.quarantine_path(name), df, "append")

    def quarantine_runs(self, name: str, df: DataFrame, run_key: Column) -> DataFrame:
        """Like :meth:`quarantine`, but overwrite one partition per ``run_key`` so reruns are idempotent."""
        path = self.quarantine_path(name)
        output_df = df.withColumn("run", run_key)
        output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", ["run"]
        )
        return self.spark.read.schema(output_df.schema).parquet(path)

    def refused_delivery(self, run_id: str) -> Bronze:
        """Return a separate Bronze store, excluded from replays, for a delivery that failed validation."""
        return Bronze(self.spark, self.quarantine_path(f"refused_deliveries/{run_id}"))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report, overwriting any with the same name, and read it back."""
        return self._save(f"{self.root}/reports/{name}", df, "overwrite")

    def read_report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/reports/{name}")

    def _save(self, path: str, df: DataFrame, mode: str) -> DataFrame:
        df.write.parquet(path, mode)
        return self.spark.read.schema(df.schema).parquet(path)
