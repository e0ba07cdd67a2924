"""Apply per-row decisions to a wide Parquet table without shuffling it.

Joining to a decisions table that is too large to broadcast would shuffle the wide table. Instead,
only the decisions are shuffled: they are grouped into one lookup list per file chunk (the
``stretch`` column), and each task loads the lists for its chunks from shared storage. A chunk is a
fixed row range within a file, so results do not depend on input splits or task retries.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.kernels.blocks import group_indices_by_value
from ambit.llm.batches import resolve_file_system
from ambit.operators import skew
from ambit.runtime import materialize_as_parquet, new_scratch_path, compute_num_tasks
from ambit.sources.files import get_qualified_uri

STRETCH_ROWS = 65_536
VALUES_PER_FOLDER = 250_000
# A chunk spread over more tasks than this was already shuffled, and each task would load its list.
MAX_READERS = 64


def row_index(df: DataFrame) -> Column:
    """Return each row's index within its Parquet file."""
    return df.metadataColumn("_metadata")["row_index"]


def row_chunk_id(df: DataFrame) -> Column:
    """Return a chunk id (``stretch``) shared by up to ``STRETCH_ROWS`` adjacent rows of a file."""
    file_path = df.metadataColumn("_metadata")["file_path"]
    return F.xxhash64(file_path, F.floor(row_index(df) / STRETCH_ROWS)).alias("stretch")


def lookup_row_values(
    df: DataFrame, key: Column, decisions: DataFrame, n_values: int
) -> Column:
    """Look up each row's integer ``value`` by ``stretch`` and ``key``, or null if there is none.

    ``decisions`` holds about ``n_values`` values. It must cover every chunk, even if only with a
    null value, so that a missing lookup list fails the job instead of being treated as empty.
    """
    n_partitions = compute_num_tasks(df.sparkSession, n_values, VALUES_PER_FOLDER)
    uri = _write_lists(decisions, n_partitions)

    def load_entries(chunk_id: int) -> list[pa.Array]:
        fs, path = resolve_file_system(f"{uri}/folder={chunk_id % n_partitions}")
        in_chunk = pc.field("stretch") == chunk_id
        (entries,) = pq.read_table(
            path, filesystem=fs, filters=in_chunk, use_threads=False
        )["entries"]
        return entries.values.flatten()

    @F.arrow_udf("bigint")
    def lookup_values(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        load_cached = functools.lru_cache(4)(load_entries)
        for chunk_ids, keys in batches:
            groups = group_indices_by_value(chunk_ids.to_numpy())
            results = []
            for chunk_id, indices in groups.items():
                lookup_keys, values = load_cached(int(chunk_id))
                results.append(
                    values.take(pc.index_in(keys.take(indices), lookup_keys))
                )
            yield pa.concat_arrays(results).take(
                np.argsort(np.concatenate([*groups.values()]))
            )

    return lookup_values(row_chunk_id(df), key)


def exclude_keys(
    df: DataFrame, key: Column, excluded: DataFrame, n_excluded: int
) -> DataFrame:
    """Drop rows whose ``key`` appears in ``excluded``. The key must not be null.

    Small key sets are broadcast. For larger sets, ``df`` is shuffled unless it is read directly
    from Parquet files.
    """
    if (
        n_excluded > skew.BROADCAST_ROWS
        and (locations := _row_locations(df, key)) is not None
    ):
        flags = excluded.select("key", F.lit(1).alias("value")).hint("merge")
        flag = lookup_row_values(
            df, key, locations.join(flags, "key", "left"), n_excluded
        )
        return df.filter(F.isnull(flag))
    excluded_keys = skew.broadcast_if_small(excluded, n_excluded)
    return df.join(excluded_keys, key == excluded["key"], "left_anti")


def _row_locations(df: DataFrame, key: Column) -> DataFrame | None:
    """Return each row's ``stretch`` and ``key``, or None if ``df`` has lost its file layout."""
    try:
        locations = df.select(row_chunk_id(df), key.alias("key"))
    except AnalysisException:
        return None
    locations = materialize_as_parquet(
        locations.withColumn("reader", F.spark_partition_id())
    )
    reader_counts = locations.groupBy("stretch").agg(
        F.count_distinct("reader").alias("readers")
    )
    return (
        locations
        if reader_counts.filter(F.col("readers") > MAX_READERS).isEmpty()
        else None
    )


def _write_lists(decisions: DataFrame, n_partitions: int) -> str:
    path = new_scratch_path(decisions.sparkSession, "decisions")
    entry = F.when(F.isnotnull("value"), F.struct("key", F.col("value").cast("bigint")))
    (
        decisions.groupBy("stretch")
        .agg(F.collect_list(entry).alias("entries"))
        .withColumn("folder", F.pmod("stretch", F.lit(n_partitions)))
        .repartition("folder")
        .write.partitionBy("folder")
        .parquet(path)
    )
    return get_qualified_uri(decisions.sparkSession, path)
