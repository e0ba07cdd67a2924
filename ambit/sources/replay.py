"""Replay of a stored table as a stream, to backfill a streaming job with historical data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.runtime import new_scratch_path


def replay_as_stream(
    spark: SparkSession, path: str, n_batches: int, order_by: str | None = None
) -> DataFrame:
    """Stream each row of a Parquet table once, unchanged, in about ``n_batches`` micro-batches.

    A table with enough files is streamed in place. If ``order_by`` is given, it must be a non-null
    timestamp column; the rows are first copied so that earlier rows land in earlier files.
    """
    df = spark.read.parquet(path)
    if order_by or len(df.inputFiles()) < n_batches:
        path = new_scratch_path(spark, "replay")
        n_partitions = max(df.rdd.getNumPartitions(), 1)
        if order_by:
            # The file source processes files in the order they were written.
            for batch_df in _split_by_time(df, order_by, n_batches):
                batch_df.repartition(n_partitions).write.mode("append").parquet(path)
        else:
            rows_per_file = math.ceil(df.count() / (n_batches * n_partitions))
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    n_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    reader = spark.readStream.option(
        "maxFilesPerTrigger", math.ceil(n_files / n_batches)
    )
    return reader.schema(df.schema).parquet(path)


def _split_by_time(df: DataFrame, ts_col: str, n_buckets: int) -> list[DataFrame]:
    """Split ``df`` into consecutive time ranges with roughly equal row counts."""
    epoch_seconds = F.expr(
        f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {ts_col})"
    )
    quantiles = [(i + 1) / n_buckets for i in range(n_buckets)]
    upper_bounds = (
        df.agg(F.percentile_approx(epoch_seconds, quantiles)).first()[0] or []
    )
    bucket = sum(
        ((epoch_seconds > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    return [df.filter(bucket == i) for i in range(n_buckets)]
