"""A vector index that stores each vector in the partition predicted by learned routers.

A bounded sample can train a router for only a few hundred partitions. The root router therefore
predicts coarse regions, and each region is subdivided in a separate task. This lets the partition
count scale with the table.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ambit.functions.hashing import in_sample
from ambit.llm.batches import broadcast_model
from ambit.llm.search.cosine import to_scaled_matrix, normalize_rows
from ambit.llm.search.partitions import (
    SAMPLE_PER_PARTITION,
    Router,
    RouterTree,
    fit_router,
)
from ambit.runtime import materialize_as_parquet, compute_num_tasks

# Limit on the total number of branch router weights, since they are collected and broadcast.
BRANCH_WEIGHTS = 1 << 24


@dataclass(frozen=True)
class VectorIndex:
    """The stored ``rows`` (``vec_id``, ``embedding``, ``part``) and each partition's size."""

    rows: DataFrame
    router: RouterTree
    sizes: np.ndarray

    @property
    def dimension(self) -> int:
        return len(self.router.root.weights)


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors without nulls, and deduplicate by id, taking the minimum."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return by_id.agg(F.min("embedding").alias("embedding"))


def build_index(vectors: DataFrame, max_sample: int = 8_192) -> VectorIndex:
    """Index the valid vectors (see ``select_valid_vectors``) of the most common dimension.

    Each router is fitted to the distinct unit vectors of at most ``max_sample`` rows, sampled
    deterministically by id hash. There are about sqrt(rows) partitions; the default supports up to
    65,536. Columns other than ``vec_id`` and ``embedding`` are ignored.
    """
    valid_df = materialize_as_parquet(select_valid_vectors(vectors))
    dimension_counts = valid_df.groupBy(F.size("embedding").alias("dimension")).count()
    dimension, n_rows = dimension_counts.orderBy(
        F.desc("count"), "dimension"
    ).first() or (0, 0)
    if not n_rows:
        empty_root = fit_router(np.zeros((0, 0)))
        return VectorIndex(
            valid_df, RouterTree(empty_root, [empty_root]), np.zeros(1, np.int64)
        )
    valid_df = valid_df.filter(F.size("embedding") == dimension)
    n_samples = 2 * math.isqrt(n_rows) * SAMPLE_PER_PARTITION
    root_sample = (
        valid_df.orderBy(F.xxhash64("vec_id"))
        .limit(min(n_samples, max_sample))
        .toArrow()
    )
    root = fit_router(normalize_rows(to_scaled_matrix(root_sample["embedding"])))
    sample_df = valid_df.filter(in_sample(n_samples / n_rows, "vec_id"))
    n_tasks = compute_num_tasks(vectors.sparkSession, n_samples, max_sample)
    router = RouterTree(root, _fit_branches(sample_df, root, max_sample, n_tasks))

    indexed_df = materialize_as_parquet(_assign_partitions(valid_df, router, "part"))
    sizes = np.zeros(router.bounds[-1], np.int64)
    for part, size in indexed_df.groupBy("part").count().collect():
        sizes[part] = size
    return VectorIndex(indexed_df, router, sizes)


def _fit_branches(
    df: DataFrame, root: Router, max_sample: int, n_tasks: int
) -> list[Router]:
    """Fit one router per region. Larger regions have more samples and so get more partitions."""
    dimension, n_regions = root.weights.shape
    max_region_rows = min(
        max_sample, BRANCH_WEIGHTS // root.weights.size * SAMPLE_PER_PARTITION
    )

    def fit_branch(rows: pa.Table) -> pa.Table:
        branch = fit_router(normalize_rows(to_scaled_matrix(rows["embedding"])))
        params = {"weights": [branch.weights.ravel()], "biases": [branch.biases]}
        return pa.table({"region": rows["region"][:1]} | params)

    row_number = F.row_number().over(
        Window.partitionBy("region").orderBy(F.xxhash64("vec_id"))
    )
    branch_params = (
        _assign_partitions(df, root, "region")
        .repartition(n_tasks, "region")
        .withColumn("place", row_number)
        .filter(F.col("place") <= max_region_rows)
        .groupBy("region")
        .applyInArrow(
            fit_branch, "region bigint, weights array<double>, biases array<double>"
        )
        .toArrow()
    )
    branches = [fit_router(np.zeros((0, dimension)))] * n_regions
    for region, weights, biases in zip(
        *(column.to_numpy() for column in branch_params.columns)
    ):
        branches[region] = Router(weights.reshape(dimension, -1), biases)
    return branches


def _assign_partitions(
    df: DataFrame, router: Router | RouterTree, output_col: str
) -> DataFrame:
    router_bc = broadcast_model(df.sparkSession, router)

    @F.arrow_udf("bigint")
    def predict_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router_bc.value.homes(normalize_rows(to_scaled_matrix(embeddings)))
        )

    return df.withColumn(output_col, predict_partition("embedding"))
