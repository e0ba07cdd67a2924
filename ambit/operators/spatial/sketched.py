"""Large sets of high-dimensional vectors, materialized once and prefiltered using sketches.

In high dimensions all bounding boxes touch, so they cannot prune anything. Sketches are compared
instead to find a small set of candidates, and only those are compared as full vectors. Both stages
run on tiles of bounded size.

A ``question`` id identifies one independent search with its own query and target points.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.functions.hashing import salt
from ambit.kernels.blocks import (
    Block,
    column_to_numpy,
    group_indices_by_value,
    to_block,
)
from ambit.kernels.geometry import (
    ABSOLUTE_ERROR,
    RELATIVE_ERROR,
    find_closest_distinct_pair,
    partition_into_cells,
    distances,
    approx_farthest_pair,
    farthest,
)
from ambit.kernels.sketches import CELL_QUERIES, SKETCH_AXES, Sketcher
from ambit.operators.groups import deduplicate_points, map_blocks, map_groups
from ambit.operators.skew import broadcast_if_small
from ambit.runtime import (
    MAX_TASKS,
    materialize,
    materialize_as_parquet,
    compute_num_tasks,
)

# Each set's sketch axes are fitted on a sample of about this many points.
SAMPLE_POINTS = 512
# Approximate maximum bytes of coordinates on each side of a tile.
TILE_BYTES = 32_000_000
# A tile side with this many points or fewer is not split just to increase parallelism.
MIN_TILE_ROWS = 2_000
PACKED_ROW_BYTES = 1_000_000

_PACKED_SCHEMA = (
    "question int, asks boolean, tiles array<int>, point_id array<bigint>, weight array<bigint>, "
    "x binary"
)

# Takes a ``group_id`` and a block of its points. Yields (question id, is_query, points) tuples,
# where is_query is False for targets.
SideSplitter = Callable[[int, Block], Iterable[tuple[int, bool, Block]]]
# Takes a question id and one tile's queries and targets, and yields dicts of columns.
TileKernel = Callable[[int, Block, Block], Iterable[dict]]
# Maps each question id to its (query count, target count).
Sizes = dict[int, tuple[int, int]]


class SketchedSets:
    """Non-empty point sets of equal dimension and given ``sizes``, with 0-based ``group_id``."""

    def __init__(self, points: DataFrame, sizes: Sequence[int], dimension: int) -> None:
        self.spark = points.sparkSession
        self.dimension = dimension
        strides = np.array([math.ceil(size / SAMPLE_POINTS) for size in sizes])
        stride = F.get(F.lit(strides), F.col("group_id").cast("int"))
        sampled_rows = points.filter(salt(stride, "point_id") == 0).toArrow()
        self.samples = [
            to_block(
                sampled_rows.filter(column_to_numpy(sampled_rows, "group_id") == group),
                dimension,
            )
            for group in range(len(sizes))
        ]
        self.sketchers = [Sketcher.fit(sample.x) for sample in self.samples]
        n_tasks = compute_num_tasks(self.spark, 8 * dimension * sum(sizes), TILE_BYTES)
        self.sites = materialize(
            deduplicate_points(points.repartition(n_tasks, "v"), ["group_id"])
        )
        totals = (
            self.sites.groupBy("group_id").agg(F.count("*"), F.sum("weight")).collect()
        )
        _, self.n_sites, self.weights = zip(*sorted(totals))

    def subset(
        self,
        points: DataFrame,
        predicate: Callable[[int, Block], np.ndarray],
        max_rows: int,
    ) -> DataFrame:
        """Materialize the points that match ``predicate`` so that later scans can skip the rest.

        ``max_rows`` is an upper bound on the number of matches, used to size the partitions.
        """

        def filter_block(group: int, block: Block) -> Iterator[dict]:
            block = block.take(predicate(group, block))
            yield block.columns() | {"weight": block.weights}

        filtered = map_blocks(
            points, filter_block, "point_id bigint, v array<double>, weight bigint"
        )
        n_tasks = compute_num_tasks(
            self.spark, 8 * self.dimension * max_rows, TILE_BYTES
        )
        return materialize(filtered.repartition(n_tasks, "point_id"))

    def meet(
        self,
        sources: Sequence[tuple[DataFrame, SideSplitter]],
        sizes: Sizes,
        kernel: TileKernel,
        schema: str,
        sketchers: dict[int, Sketcher] | None = None,
    ) -> DataFrame:
        """Apply ``kernel`` over a tiled cross join of each ``question``'s queries and targets.

        Each pair is seen exactly once. If per-question ``sketchers`` are given, only the sketches
        are shuffled and compared.
        """
        dtype, width = (
            (np.float32, SKETCH_AXES + 1) if sketchers else (np.float64, self.dimension)
        )
        row_bytes = np.dtype(dtype).itemsize * width
        cores = self.spark.sparkContext.defaultParallelism
        grids, n_tiles = {}, 0
        for question, side_sizes in sizes.items():
            shape = _choose_grid_shape(
                side_sizes, math.ceil(TILE_BYTES / row_bytes), cores / len(sizes)
            )
            grids[question] = n_tiles + np.arange(math.prod(shape)).reshape(shape)
            n_tiles += math.prod(shape)

        def pack_source(points: DataFrame, split_sides: SideSplitter) -> DataFrame:
            def pack_block(group: int, block: Block) -> Iterator[dict]:
                for question, is_query, side in split_sides(group, block):
                    if sketchers:
                        side = side._replace(x=sketchers[question].sketch(side.x))
                    for packed_row in _pack(
                        side, grids[question] if is_query else grids[question].T
                    ):
                        yield {"question": [question], "asks": [is_query]} | packed_row

            return map_blocks(points, pack_block, _PACKED_SCHEMA)

        def apply_kernel(tile: pa.Table) -> Iterator[dict]:
            is_query = column_to_numpy(tile, "asks")
            if is_query.any() and not is_query.all():
                sides = _unpack(tile.filter(is_query), dtype), _unpack(
                    tile.filter(~is_query), dtype
                )
                yield from kernel(tile["question"][0].as_py(), *sides)

        tiles = (
            reduce(DataFrame.union, (pack_source(*source) for source in sources))
            .withColumn("tile", F.explode("tiles"))
            .drop("group_id", "tiles")
            .repartitionById(min(n_tiles, MAX_TASKS), "tile")
        )
        return map_groups(tiles, ["tile", "question"], apply_kernel, schema).drop(
            "tile"
        )

    def contenders(
        self,
        points: DataFrame,
        split_sides: SideSplitter,
        sizes: Sizes,
        ball_specs: dict[int, tuple[int, float, int]],
    ) -> tuple[DataFrame, dict[int, int]]:
        """Return the queries whose ball may reach a weight threshold, and their count per question.

        ``ball_specs`` maps each question id to its (group id, radius, weight threshold). In the
        returned rows, ``group_id`` holds the question id.
        """
        sketchers = {
            question: self.sketchers[spec[0]] for question, spec in ball_specs.items()
        }

        def compute_upper_bounds(
            question: int, queries: Block, targets: Block
        ) -> Iterator[dict]:
            _, radius, _ = ball_specs[question]
            upper_bounds = sketchers[question].ball_ceilings(
                queries.x, targets.x, targets.weights, radius
            )
            yield {
                "point_id": queries.ids[upper_bounds > 0],
                "ceiling": upper_bounds[upper_bounds > 0],
            }

        padded_specs = [
            ball_specs.get(question, (0, 0.0, 0))
            for question in range(max(ball_specs) + 1)
        ]
        group, _, min_weight = (
            F.get(F.lit(np.array(values)), "question") for values in zip(*padded_specs)
        )
        schema = "point_id bigint, ceiling bigint"
        candidate_ids = materialize_as_parquet(
            self.meet(
                [(points, split_sides)], sizes, compute_upper_bounds, schema, sketchers
            )
            .groupBy("question", "point_id")
            .agg(F.sum("ceiling").alias("ceiling"))
            .filter(F.col("ceiling") >= min_weight)
            .select("question", group.alias("group_id"), "point_id")
        )
        counts = dict(candidate_ids.groupBy("question").count().collect())
        candidate_ids = broadcast_if_small(candidate_ids, sum(counts.values()))
        candidates = points.join(candidate_ids, ["group_id", "point_id"])
        return (
            candidates.withColumn("group_id", F.col("question").cast("bigint")),
            counts,
        )

    def least_distances(self, groups: Sequence[int]) -> dict[int, float]:
        """Return the minimum positive distance in each of ``groups``, omitting those without one.

        Nearby points in the same block give an upper bound. Only points that may have a neighbor
        within that bound are compared exactly.
        """
        sketchers = self.sketchers

        def find_min_distance(_, queries: Block, targets: Block) -> Iterator[dict]:
            if pair := find_closest_distinct_pair(queries, targets):
                yield {"distance": [pair[0]]}

        def search_cells(group: int, block: Block) -> Iterator[dict]:
            for row_idx in partition_into_cells(
                sketchers[group].sketch(block.x), CELL_QUERIES
            ):
                yield from find_min_distance(group, *[block.take(row_idx)] * 2)

        def emit_unit_weight_sides(
            group: int, block: Block
        ) -> Iterable[tuple[int, bool, Block]]:
            return _emit_both_sides(
                group, block._replace(weights=np.ones_like(block.weights))
            )

        points = self.sites.filter(F.col("group_id").isin(groups))
        cell_distances = map_blocks(points, search_cells, "distance double")
        upper_bounds = dict(
            cell_distances.groupBy("group_id").min("distance").collect()
        )
        ball_specs = {
            group: (group, upper_bounds.get(group, math.inf), 2) for group in groups
        }
        sizes = {group: (self.n_sites[group],) * 2 for group in groups}
        candidates, counts = self.contenders(
            points, emit_unit_weight_sides, sizes, ball_specs
        )
        if not counts:
            return {}
        sizes = {group: (count, count) for group, count in counts.items()}
        tile_distances = self.meet(
            [(candidates, _emit_both_sides)],
            sizes,
            find_min_distance,
            "distance double",
        )
        return dict(tile_distances.groupBy("question").min("distance").collect())

    def diameters(self, groups: Sequence[int]) -> dict[int, float]:
        """Return the maximum pairwise distance in each of ``groups``.

        An approximate farthest pair gives a lower bound. Both endpoints of any longer pair must be
        far from that pair's midpoint, so only such points are compared exactly.
        """

        def estimate_diameter(_, block: Block) -> Iterator[dict]:
            endpoints, length = approx_farthest_pair(block.x)
            yield {"length": [length], "middle": [(endpoints / 2).sum(axis=1)]}

        points = self.sites.filter(F.col("group_id").isin(groups))
        block_estimates = map_blocks(
            points, estimate_diameter, "length double, middle array<double>"
        )
        estimates = dict(
            block_estimates.groupBy("group_id")
            .agg(F.max(F.struct("length", "middle")))
            .collect()
        )

        def compute_midpoint_distances(group: int, block: Block) -> np.ndarray:
            return distances(np.array([estimates[group].middle]).T, block.x)[0]

        def compute_radius(group: int, block: Block) -> Iterator[dict]:
            yield {"reach": [compute_midpoint_distances(group, block).max()]}

        radii = map_blocks(points, compute_radius, "reach double")
        radii = dict(radii.groupBy("group_id").max("reach").collect())

        def select_candidates(group: int, block: Block) -> Iterator[dict]:
            upper_bounds = (compute_midpoint_distances(group, block) + radii[group]) * (
                1 + RELATIVE_ERROR
            )
            yield block.take(
                upper_bounds + ABSOLUTE_ERROR >= estimates[group].length
            ).columns()

        def find_max_distance(_, queries: Block, targets: Block) -> Iterator[dict]:
            yield {"distance": [farthest(queries.x, targets.x)[1].max()]}

        candidates = materialize_as_parquet(
            map_blocks(points, select_candidates, "point_id bigint, v array<double>")
        )
        sizes = {
            group: (n, n)
            for group, n in candidates.groupBy("group_id").count().collect()
        }
        max_distances = {group: estimates[group].length for group in groups}
        if sizes:
            tile_distances = self.meet(
                [(candidates, _emit_both_sides)],
                sizes,
                find_max_distance,
                "distance double",
            )
            for group, length in (
                tile_distances.groupBy("question").max("distance").collect()
            ):
                max_distances[group] = max(max_distances[group], length)
        return max_distances


def _emit_both_sides(question: int, block: Block) -> Iterable[tuple[int, bool, Block]]:
    return (question, True, block), (question, False, block)


def _choose_grid_shape(
    sizes: tuple[int, int], tile_rows: int, cores: float
) -> list[int]:
    """Return the number of query partitions and target partitions.

    If cores would be idle, the side with the larger partitions is split further.
    """
    shape = [max(math.ceil(size / tile_rows), 1) for size in sizes]
    while (
        math.prod(shape) < cores
        and (partition_rows := np.divide(sizes, shape)).max() > MIN_TILE_ROWS
    ):
        shape[partition_rows.argmax()] += 1
    return shape


def _pack(side: Block, grid: np.ndarray) -> Iterator[dict]:
    """Hash-partition points by id across the tile grid's rows, packing many per output row."""
    hashes = side.ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    chunk_size = math.ceil(PACKED_ROW_BYTES / (len(side.x) * side.x.itemsize))
    for grid_row, point_idx in group_indices_by_value(
        hashes % np.uint64(len(grid))
    ).items():
        for start in range(0, point_idx.size, chunk_size):
            ids, x, weights = side.take(point_idx[start : start + chunk_size])
            points = {"point_id": [ids], "weight": [weights], "x": [x.T.tobytes()]}
            yield {"tiles": [grid[grid_row].tolist()]} | points


def _unpack(packed_rows: pa.Table, dtype: type) -> Block:
    ids, weights = (
        pc.list_flatten(packed_rows[name]).to_numpy() for name in ("point_id", "weight")
    )
    x = np.frombuffer(b"".join(packed_rows["x"].to_pylist()), dtype)
    return Block(ids, x.reshape(ids.size, -1).T, weights)
