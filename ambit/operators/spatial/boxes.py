"""Large point sets, materialized once and indexed by bounding boxes so joins can prune box pairs.

The total number of boxes across all sets is bounded. All requests against any of the sets share a
single shuffle and are processed in tiles of bounded size.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.functions.hashing import salt
from ambit.functions.vectors import compute_bounding_boxes
from ambit.kernels.blocks import (
    Batches,
    Block,
    column_to_matrix,
    column_to_numpy,
    group_indices_by_value,
    to_block,
)
from ambit.kernels.geometry import box_distance_bounds
from ambit.operators.groups import deduplicate_points, map_groups
from ambit.operators.spatial.regions import SAMPLES_PER_PART, SplitTree
from ambit.operators.spatial.shortlists import Shortlist, Shortlists
from ambit.runtime import ddl_to_arrow_schema, materialize, compute_num_tasks

# Maximum spatial partitions for a single 2D set. With more sets or dimensions, each set gets fewer.
MAX_PARTS = 1_000
MIN_BOX_ROWS = 16
# Approximate limits on the number of points and coordinates on each side of a tile.
TILE_ROWS = 250_000
VALUES_PER_TILE = 4_000_000

_PACKED_SCHEMA = (
    "meeting int, asks boolean, tile bigint, copies bigint, box array<bigint>, "
    "point_id array<bigint>, weight array<bigint>, x array<double>"
)


class Boxes:
    """One set's bounding boxes, their pairwise distance bounds, and a sample of its points."""

    def __init__(self, stats: pa.Table, sample: Block) -> None:
        self.ids = column_to_numpy(stats, "box")
        self.n_rows = column_to_numpy(stats, "n_rows")
        self.weight = column_to_numpy(stats, "weight")
        self.sample = sample
        self.low = column_to_matrix(stats, "low")
        self.high = column_to_matrix(stats, "high")
        self.near, self.far = np.empty((2, stats.num_rows, stats.num_rows))
        for i in range(stats.num_rows):
            self.near[i], self.far[i] = self.distances(
                self.low[:, [i]], self.high[:, [i]]
            )

    def distances(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return box_distance_bounds(low, high, self.low, self.high)


class Meeting(NamedTuple):
    """A join for one request: adjacent query boxes, their target boxes, and tile counts per side.

    If a box has an entry in ``shortlists``, only its shortlisted points are used as query points.
    """

    question: int
    askers: np.ndarray
    targets: np.ndarray
    asker_tiles: int
    target_tiles: int
    shortlists: dict[int, Shortlist]


# Takes a join and one tile's query points, query box ids and targets. Yields dicts of columns.
TileKernel = Callable[[Meeting, Block, np.ndarray, Block], Iterable[dict]]


class BoxedSets:
    """A bounding-box index over non-empty point sets of the same dimension.

    Sets are numbered from 0 by ``group_id``, and ``sizes`` gives their point counts.
    """

    def __init__(self, points: DataFrame, sizes: Sequence[int], dimension: int) -> None:
        self.spark = points.sparkSession
        self.dimension = dimension
        max_parts_per_set = math.ceil(
            MAX_PARTS / math.sqrt(len(sizes) * max(dimension / 2, 1))
        )
        parts = [min(max_parts_per_set, 1 + size // MIN_BOX_ROWS) for size in sizes]
        strides = [
            max(size // (n * SAMPLES_PER_PART), 1) for size, n in zip(sizes, parts)
        ]
        stride = F.get(F.lit(np.array(strides)), F.col("group_id").cast("int"))
        sampled = points.filter(salt(stride, "point_id") == 0).toArrow()
        samples = [
            sampled.filter(column_to_numpy(sampled, "group_id") == group_id)
            for group_id in range(len(sizes))
        ]
        self.sites = materialize(
            _with_boxes(deduplicate_points(points, ["group_id"]), samples, parts)
        )
        agg_exprs = F.count("*").alias("n_rows"), F.sum("weight").alias("weight")
        box_stats = compute_bounding_boxes(
            self.sites, ["group_id", "box"], dimension, *agg_exprs
        ).toArrow()
        self.boxes = [
            Boxes(
                box_stats.filter(
                    column_to_numpy(box_stats, "group_id") == group_id
                ).sort_by("box"),
                to_block(sample, dimension),
            )
            for group_id, sample in enumerate(samples)
        ]

    def plan(
        self,
        requests: Sequence[tuple[int, np.ndarray]],
        shortlists: Shortlists | None = None,
    ) -> list[Meeting]:
        """Plan the joins for ``requests``, each a group id and a mask of box pairs to compare."""
        tile_rows = max(min(TILE_ROWS, VALUES_PER_TILE // self.dimension), 1)
        query_counts = [
            self.boxes[group_id].n_rows * pair_mask.any(axis=1)
            for group_id, pair_mask in requests
        ]
        request_shortlists = [{} for _ in requests]
        for (request_id, box_id), shortlist in (shortlists or {}).items():
            query_counts[request_id][
                self.boxes[requests[request_id][0]].ids == box_id
            ] = shortlist.n_rows
            request_shortlists[request_id][box_id] = shortlist
        n_queries = sum(counts.sum() for counts in query_counts)
        queries_per_task = max(
            math.ceil(n_queries / compute_num_tasks(self.spark, n_queries, tile_rows)),
            1,
        )
        joins = []
        for request_id, ((group_id, pair_mask), counts) in enumerate(
            zip(requests, query_counts)
        ):
            boxes = self.boxes[group_id]
            active = np.flatnonzero(counts)
            offsets = np.cumsum(counts[active]) - counts[active]
            for chunk in group_indices_by_value(offsets // queries_per_task).values():
                query_indices = active[chunk]
                target_mask = pair_mask[active[chunk]].any(axis=0)
                sizes = counts[query_indices].sum(), boxes.n_rows[target_mask].sum()
                box_ids = boxes.ids[query_indices], boxes.ids[target_mask]
                tile_counts = [math.ceil(size / tile_rows) for size in sizes]
                joins.append(
                    Meeting(
                        request_id,
                        *box_ids,
                        *tile_counts,
                        request_shortlists[request_id],
                    )
                )
        return joins

    def meet(
        self, joins: Sequence[Meeting], kernel: TileKernel, schema: str
    ) -> DataFrame:
        """Apply ``kernel`` tile by tile, covering each (query, target) pair of a join once."""
        routes_by_box = defaultdict(list)
        for join_id, join in enumerate(joins):
            for is_query, box_ids in ((True, join.askers), (False, join.targets)):
                for box_id in box_ids.tolist():
                    routes_by_box[box_id].append((join_id, is_query))

        def route_points(batches: Batches) -> Batches:
            for batch in batches:
                indices_by_route = defaultdict(list)
                for box_id, indices in group_indices_by_value(
                    column_to_numpy(batch, "box")
                ).items():
                    for join_id, is_query in routes_by_box[box_id]:
                        selected = indices
                        if is_query and (
                            shortlist := joins[join_id].shortlists.get(box_id)
                        ):
                            selected = indices[
                                shortlist.locate(column_to_matrix(batch.take(indices)))
                                >= 0
                            ]
                        if selected.size:
                            indices_by_route[join_id, is_query].append(selected)
                for (join_id, is_query), indices in indices_by_route.items():
                    packed_row = _pack(
                        batch.take(np.concatenate(indices)), joins[join_id], is_query
                    )
                    yield pa.RecordBatch.from_pydict(
                        {"meeting": [join_id]} | packed_row, arrow_schema
                    )

        def process_tile(packed_rows: pa.Table) -> Iterator[dict]:
            is_query = column_to_numpy(packed_rows, "asks")
            if is_query.any() and not is_query.all():
                join = joins[packed_rows["meeting"][0].as_py()]
                targets, _ = _unpack(packed_rows.filter(~is_query))
                yield from kernel(join, *_unpack(packed_rows.filter(is_query)), targets)

        arrow_schema = ddl_to_arrow_schema(_PACKED_SCHEMA)
        box_mask = np.zeros(max(routes_by_box, default=0) + 1, dtype=bool)
        box_mask[list(routes_by_box)] = True
        is_needed = F.substring(
            F.lit(box_mask.tobytes()), F.col("box") + 1, 1
        ) == F.lit(b"\x01")
        n_tasks = compute_num_tasks(
            self.spark, sum(j.asker_tiles * j.target_tiles - 1 for j in joins), 1
        )
        tiles = (
            self.sites.filter(is_needed)
            .mapInArrow(route_points, _PACKED_SCHEMA)
            .withColumn("copy", F.expr("explode(sequence(0, copies - 1))"))
            .selectExpr(
                "*", "if(asks, tile, copy) AS row", "if(asks, copy, tile) AS column"
            )
            .withColumn(
                "task",
                F.expr(f"int(pmod(meeting + bigint(hash(row, column)), {n_tasks}))"),
            )
            .repartitionById(n_tasks, "task")
        )
        keys = ["task", "meeting", "row", "column"]
        return map_groups(tiles, keys, process_tile, schema).drop(*keys)


def _with_boxes(
    sites: DataFrame, samples: Sequence[pa.Table], parts: Sequence[int]
) -> DataFrame:
    """Add a ``box`` id that is unique across sets. Adjacent boxes get similar ids."""
    trees = [
        SplitTree.fit(sample, n) if sample.num_rows else None
        for sample, n in zip(samples, parts)
    ]
    leaf_positions = [
        tree.leaf_places() if tree else np.zeros(1, np.intp) for tree in trees
    ]
    offsets = np.cumsum([0, *(positions.max() + 1 for positions in leaf_positions)])

    @F.arrow_udf("bigint")
    def assign_box(group_ids: pa.Array, vectors: pa.Array) -> pa.Array:
        table = pa.table({"group_id": group_ids, "v": vectors})
        box_ids = offsets[group_ids.to_numpy()]
        for group_id, indices in group_indices_by_value(group_ids.to_numpy()).items():
            if trees[group_id]:
                box_ids[indices] += leaf_positions[group_id][
                    trees[group_id].locate(table.take(indices))
                ]
        return pa.array(box_ids)

    return sites.withColumn("box", assign_box("group_id", "v"))


def _pack(batch: pa.RecordBatch, meeting: Meeting, asks: bool) -> dict:
    """Pack sites with the same destination into one row, so replicas are cheap to shuffle."""
    n_tiles, n_replicas = (meeting.asker_tiles, meeting.target_tiles)[
        :: 1 if asks else -1
    ]
    values = {name: batch[name] for name in ("box", "point_id", "weight")}
    values["x"] = batch["v"].flatten()
    routing_cols = {
        "asks": [asks],
        "tile": [hash((batch["point_id"][0].as_py(),)) % n_tiles],
    }
    array_cols = {
        name: pa.ListArray.from_arrays([0, len(flat)], flat)
        for name, flat in values.items()
    }
    return routing_cols | {"copies": [n_replicas]} | array_cols


def _unpack(packed_rows: pa.Table) -> tuple[Block, np.ndarray]:
    names = ("point_id", "x", "weight", "box")
    ids, x, weights, box_ids = (
        pc.list_flatten(packed_rows[name]).to_numpy() for name in names
    )
    return Block(ids, np.ascontiguousarray(x.reshape(ids.size, -1).T), weights), box_ids
