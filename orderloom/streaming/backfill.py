"""Backfill a streaming job from historical data, one delivery at a time.

Each delivery is written to the job's input directory. The job then resumes from its checkpoint,
processes the delivery and stops, just as it would under a scheduler.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from orderloom.sources.line_archive import restore_files
from orderloom.sources.positions import FILE_NAME
from orderloom.streaming.job import StreamingJob
from orderloom.streaming.loads import CsvToBronze


def backfill_feed(
    job: StreamingJob,
    df: DataFrame,
    input_dir: str,
    group_col: str,
    num_deliveries: int = 3,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay ``df`` through ``job`` and return the job's result.

    Rows with the same ``group_col`` value arrive in the same delivery. ``state_partitions``
    permanently sets the number of state partitions and defaults to one per cluster core.
    """
    num_partitions = state_partitions or job.spark.sparkContext.defaultParallelism
    hash_bucket = pmod(xxhash64(group_col), lit(num_deliveries))
    for delivery_index in range(num_deliveries):
        df.filter(hash_bucket == delivery_index).write.parquet(input_dir, "append")
        job.catch_up(
            job.spark.readStream.schema(df.schema).parquet(input_dir), num_partitions
        )
    return job.result()


def backfill_files(job: CsvToBronze, lines_df: DataFrame) -> DataFrame:
    """Replay archived CSV files through ``job``, restarting it before the last file."""
    is_last_file = col(FILE_NAME) == lines_df.agg(F.max(FILE_NAME)).first()[0]
    for file_filter in (~is_last_file, is_last_file):
        restore_files(lines_df.filter(file_filter), job.inbox.path)
        job.catch_up(job.inbox.lines(job.spark.readStream))
    return job.result()
