"""Sinks that apply every micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ambit.sources.store import TableStore, TableSpec, TableWriter

# State that is never evicted must stay off the JVM heap. Explicit session settings take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Applies one micro-batch: reads what it needs from the store and writes the changes.
BatchUpdateFn = Callable[[DataFrame, TableStore, TableWriter], None]


def open_result_store(spark: SparkSession, output_dir: str) -> TableStore:
    """Open the table store maintained by the stream writing to ``output_dir``."""
    return TableStore(spark, f"{output_dir}/tables")


def read_events(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Read all rows appended by the stream writing to ``output_dir``."""
    return spark.read.schema(schema).parquet(f"{output_dir}/events")


def _create_stream_writer(stream_df: DataFrame, output_dir: str) -> DataStreamWriter:
    conf = stream_df.sparkSession.conf
    for key, value in STATE_STORE_DEFAULTS.items():
        conf.set(key, conf.get(key, value))
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )


def append_events(stream_df: DataFrame, output_dir: str) -> DataStreamWriter:
    return (
        _create_stream_writer(stream_df, output_dir)
        .format("parquet")
        .option("path", f"{output_dir}/events")
    )


def update_store(
    stream_df: DataFrame, output_dir: str, update_fn: BatchUpdateFn
) -> DataStreamWriter:
    """Commit micro-batch N as version N of the store, skipping batches already committed."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = open_result_store(batch_df.sparkSession, output_dir)
        if batch_id < store.versions():
            # A replayed batch must still run, or stateful operators would miss its rows.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.batch() as write:
            update_fn(batch_df, store, write)

    return _create_stream_writer(stream_df, output_dir).foreachBatch(commit_batch)


def upsert_aggregate(
    aggregate_df: DataFrame, table: TableSpec, output_dir: str
) -> DataStreamWriter:
    """Upsert the changed rows of a streaming aggregate into a keyed table."""
    writer = update_store(
        aggregate_df,
        output_dir,
        lambda updates_df, store, write: write(table, updates_df),
    )
    return writer.outputMode("update")


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all currently available input."""
    writer.trigger(availableNow=True).start().awaitTermination()
