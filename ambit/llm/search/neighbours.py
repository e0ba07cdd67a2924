"""Nearest neighbours by cosine: route each query to its most probable partitions, then rerank.

The number of partitions to probe is calibrated against an exact search. Adjacent partitions are
grouped into buckets (the ``shelf`` column), so a query is shuffled once per bucket rather than once
per partition.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ambit.functions.hashing import salt
from ambit.kernels.blocks import group_indices_by_value
from ambit.llm.batches import broadcast_model
from ambit.llm.search.cosine import Block, to_scaled_matrix, normalize_rows
from ambit.llm.search.index import VectorIndex, select_valid_vectors
from ambit.llm.search.partitions import RouterTree
from ambit.runtime import create_local_df, materialize_as_parquet, compute_num_tasks

# Approximate limits on the queries and candidates that a task compares at a time.
TILE_QUERIES = 16_384
TILE_ROWS = 8_192
MIN_BUCKETS = 16
QUERY_BATCH_SIZE = 256
CHANCES_AT_ONCE = 2_000_000

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double, part bigint"


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    max_trials: int = 400,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest indexed rows, or all rows if there are fewer.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and the exact cosine similarity as
    ``score``. Ties go to the smaller id, and a query never matches its own id. Queries are cleaned
    like indexed rows: null, zero and non-finite vectors, null ids, mismatched dimensions and
    duplicates are dropped. The result is empty if the index or the queries are empty.

    The number of partitions to probe is tuned to reach ``recall`` on ``max_trials`` trial queries.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and the recall above 0 and at most 1")
    spark = queries.sparkSession
    queries = select_valid_vectors(queries).filter(
        F.size("embedding") == index.dimension
    )
    queries = materialize_as_parquet(queries)
    if not index.sizes.any() or queries.isEmpty():
        return create_local_df(spark, [], _RESULT_SCHEMA)
    n_probes = 1 + int(
        np.searchsorted(measure_recall(index, queries, k, max_trials), recall)
    )
    routed_df = materialize_as_parquet(_route(index, queries, k, n_probes))
    top_k_df = _select_top_k(_rerank(index, routed_df, k), k)
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int, max_trials: int
) -> np.ndarray:
    """Return recall@k after probing the 1, 2, 3, ... most probable partitions of each query.

    Trials are sampled from the valid ``queries`` and padded with indexed rows if there are too few.
    The ground truth comes from one exact search over the whole index.
    """
    pool = queries.withColumn("spare", F.lit(False)).union(
        index.rows.select("vec_id", "embedding", F.lit(True))
    )
    trials = (
        pool.orderBy("spare", F.xxhash64("vec_id", F.lit("trial")))
        .limit(max_trials)
        .toArrow()
    )
    ids, first_idx = np.unique(trials["vec_id"].to_numpy(), return_index=True)
    vectors = to_scaled_matrix(trials["embedding"])[first_idx]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_candidates(
                ids, vectors, pa.Table.from_batches([batch]), k
            )

    ground_truth = _select_top_k(
        index.rows.mapInArrow(search, _CANDIDATE_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return np.ones(len(index.sizes))
    query_ids = ground_truth["query_id"].to_numpy()
    parts = ground_truth["part"].to_numpy()
    orders = zip(ids, _iter_probe_orders(index.router, vectors), strict=True)
    ranks = np.concatenate(
        [np.argsort(order)[parts[query_ids == qid]] for qid, order in orders]
    )
    return np.cumsum(np.bincount(ranks, minlength=len(index.sizes))) / len(ranks)


def _iter_probe_orders(router: RouterTree, vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each vector's probe order, batching to bound memory for any number of partitions."""
    batch_size = max(CHANCES_AT_ONCE // int(router.bounds[-1]), 1)
    for start in range(0, len(vectors), batch_size):
        yield from router.routes(normalize_rows(vectors[start : start + batch_size]))


def _assign_buckets(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each partition's bucket and the number of equal-sized row tiles per bucket."""
    capacity = min(TILE_ROWS, math.ceil(sizes.sum() / MIN_BUCKETS))
    buckets = (np.cumsum(sizes) - sizes) // capacity + np.cumsum(sizes > capacity)
    return buckets, np.maximum(
        np.rint(np.bincount(buckets, sizes) / capacity), 1
    ).astype(int)


def _route(index: VectorIndex, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
    """Add a ``stops`` column listing the partitions to probe, grouped by bucket.

    Takes the ``n_probes`` most probable partitions, and more if needed to cover over k rows.
    """
    router_bc = broadcast_model(queries.sparkSession, index.router)
    sizes = index.sizes
    buckets, _ = _assign_buckets(sizes)

    def select_probes(order: np.ndarray) -> list[dict]:
        min_probes = 1 + np.searchsorted(np.cumsum(sizes[order]), k, "right")
        order = order[: max(n_probes, min_probes)]
        order = order[sizes[order] > 0]
        by_bucket = group_indices_by_value(buckets[order])
        return [
            {"shelf": bucket, "parts": order[idx]} for bucket, idx in by_bucket.items()
        ]

    @F.arrow_udf("array<struct<shelf: bigint, parts: array<bigint>>>")
    def plan_probes(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            [
                select_probes(order)
                for order in _iter_probe_orders(
                    router_bc.value, to_scaled_matrix(embeddings)
                )
            ]
        )

    return queries.withColumn("stops", plan_probes("embedding"))


def _rerank(index: VectorIndex, routed_df: DataFrame, k: int) -> DataFrame:
    """Score queries against their probed partitions, splitting buckets into tiles to avoid skew."""
    spark, (buckets, heights) = routed_df.sparkSession, _assign_buckets(index.sizes)
    routed_df = routed_df.select("vec_id", "embedding", F.inline("stops"))
    grids = [
        {
            "shelf": bucket,
            "n_rows": heights[bucket],
            "n_columns": math.ceil(count / TILE_QUERIES),
        }
        for bucket, count in routed_df.groupBy("shelf").count().collect()
    ]
    grid_df = F.broadcast(
        create_local_df(spark, grids, "shelf bigint, n_rows bigint, n_columns bigint")
    )
    bucket_lookup = [
        {"part": part, "shelf": bucket} for part, bucket in enumerate(buckets)
    ]
    bucket_lookup = F.broadcast(
        create_local_df(spark, bucket_lookup, "part bigint, shelf bigint")
    )
    n_tiles = sum(grid["n_rows"] * grid["n_columns"] for grid in grids)
    n_tasks = compute_num_tasks(spark, n_tiles, rows_per_task=4)
    keys = ["shelf", "row", "column"]

    def group_by_tile(df: DataFrame, axis: str, replica_axis: str):
        replica_ids = F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_axis}s") - 1))
        salted_df = df.join(grid_df, "shelf").withColumn(
            axis, salt(F.col(f"n_{axis}s"), "vec_id")
        )
        salted_df = salted_df.withColumn(replica_axis, replica_ids).drop(
            "n_rows", "n_columns"
        )
        return salted_df.repartition(n_tasks, *keys).groupBy(*keys)

    def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        batches = (
            list(_score_by_partition(queries, candidates, k)) if len(queries) else []
        )
        return pa.Table.from_batches(batches) if batches else pa.table({})

    bucketed_df = index.rows.join(bucket_lookup, "part")
    tiles = group_by_tile(routed_df, "column", "row").cogroup(
        group_by_tile(bucketed_df, "row", "column")
    )
    return tiles.applyInArrow(score_tile, _CANDIDATE_SCHEMA)


def _score_by_partition(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Score each query against only the candidates in the partitions listed in its ``parts``."""
    ids = queries["vec_id"].to_numpy()
    vectors = to_scaled_matrix(queries["embedding"])
    probe_lists = queries["parts"].combine_chunks()
    query_idx = pc.list_parent_indices(probe_lists).to_numpy()
    rows_by_part = group_indices_by_value(candidates["part"].to_numpy())
    for part, idx in group_indices_by_value(probe_lists.flatten().to_numpy()).items():
        if part in rows_by_part:
            yield from _score_candidates(
                ids[query_idx[idx]],
                vectors[query_idx[idx]],
                candidates.take(rows_by_part[part]),
                k,
            )


def _score_candidates(
    ids: np.ndarray, vectors: np.ndarray, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    candidate_ids = candidates["vec_id"].to_numpy()
    parts = candidates["part"].to_numpy()
    block = Block(candidate_ids, to_scaled_matrix(candidates["embedding"]), k)
    for start in range(0, len(ids), QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + QUERY_BATCH_SIZE)
        query_idx, match_idx, scores = block.nearest(
            ids[batch_slice], vectors[batch_slice]
        )
        columns = [
            ids[batch_slice][query_idx],
            candidate_ids[match_idx],
            scores,
            parts[match_idx],
        ]
        yield pa.record_batch(columns, names=["query_id", "vec_id", "score", "part"])


def _select_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored_df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
