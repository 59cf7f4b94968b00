"""Read and restore CSV deliveries archived as a table of lines: ``line_id``, ``file_name``, ``content``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    decode,
    explode,
    floor,
    least,
    lit,
    lpad,
    sequence,
    try_divide,
)

from orderloom.scratch import broadcast_if_small, materialize_with_metrics
from orderloom.sources.csv_files import ENCODING
from orderloom.sources.positions import FILE_NAME

LINES_PER_CHUNK = 100_000


def _summarize_files(lines_df: DataFrame) -> DataFrame:
    """Return the line ID range, line count and ``header`` bytes of each file."""
    file_stats_df = lines_df.groupBy(FILE_NAME).agg(
        F.min("line_id").alias("first_id"),
        F.max("line_id").alias("last_id"),
        count("*").alias("line_count"),
    )
    header_candidates_df = lines_df.select(
        col("line_id").alias("first_id"), col("content").alias("header")
    )
    return broadcast_if_small(file_stats_df).join(header_candidates_df, "first_id")


def get_header_lines(lines_df: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Return the ``file_name`` and decoded first ``line`` of each archived file."""
    return _summarize_files(lines_df).select(
        FILE_NAME, decode("header", encoding).alias("line")
    )


def restore_files(
    lines_df: DataFrame,
    output_dir: str,
    lines_per_piece: int = LINES_PER_CHUNK,
    compression: str | None = None,
) -> None:
    """Append each archived file, byte for byte, to a ``file_name=NAME`` partition of ``output_dir``.

    Large files are split into consecutive chunks that each repeat the header, so they can be written
    in parallel. The lines are shuffled once, into roughly one partition per chunk. ``compression``
    is the output codec, such as ``gzip``; readers decompress the chunks automatically.
    """
    summaries_df, metrics = materialize_with_metrics(
        _summarize_files(lines_df), lines=F.sum("line_count")
    )
    num_partitions = max(
        (metrics["lines"] or 0) // lines_per_piece,
        lines_df.sparkSession.sparkContext.defaultParallelism,
    )
    files_df = summaries_df.withColumn(
        "pieces", ceil(col("line_count") / lines_per_piece)
    )
    headers_df = files_df.select(
        FILE_NAME,
        explode(sequence(lit(0), col("pieces") - 1)).alias("piece"),
        col("first_id").alias("line_id"),
        col("header").alias("content"),
    )
    first_id = col("first_id").cast("double")
    relative_position = try_divide(col("line_id") - first_id, col("last_id") - first_id)
    chunk_index = least(floor(relative_position * col("pieces")), col("pieces") - 1)
    body_df = (
        lines_df.join(broadcast_if_small(files_df.drop("header")), FILE_NAME)
        .filter(col("line_id") > col("first_id"))
        .select(FILE_NAME, chunk_index.alias("piece"), "line_id", "content")
    )
    (
        headers_df.unionByName(body_df)
        .withColumn("piece", lpad(col("piece").cast("string"), 10, "0"))
        .repartition(num_partitions, FILE_NAME, "piece")
        .sortWithinPartitions(FILE_NAME, "piece", "line_id")
        .select(FILE_NAME, "piece", col("content").cast("string"))
        .write.mode("append")
        .partitionBy(FILE_NAME, "piece")
        .text(output_dir, compression)
    )
