"""Solve point sets that are too large for a single task, batching them into shared Spark jobs.

A report is a plain function that queries one ``PointSet``. Here it runs until a query requires a
scan. Pending queries from all sets are batched into the same jobs, and the reports are then rerun
against the cached results. Only results of bounded size are collected to the driver.
Scans prune with bounding boxes in low dimensions and with sketches in high dimensions.
"""

import itertools
import math
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.kernels.blocks import Block, column_to_matrix, column_to_numpy
from ambit.kernels.geometry import (
    MAX_LOW_DIMENSION,
    find_closest_distinct_pair,
    approx_farthest_pair,
    farthest,
    find_two_nearest,
    uncoverable_weight,
)
from ambit.operators.clustering import sketched_cover
from ambit.operators.clustering.disk_cover import (
    MAX_WITNESS_VALUES,
    cover,
    uncoverable_weight_from_boxes,
    uncoverable_weight_from_sample,
)
from ambit.operators.clustering.radius_search import (
    Attempt,
    Coordinates,
    Problem,
    Report,
)
from ambit.operators.groups import map_blocks
from ambit.operators.ordering import get_top_n_per_group
from ambit.operators.spatial.boxes import BoxedSets, Meeting, TileKernel
from ambit.operators.spatial.sketched import SketchedSets

# Extra radius guesses evaluated in the same scans. Tracing cannot skip guesses, so it batches more.
LOOKAHEAD_GUESSES = 1
TRACE_LOOKAHEAD_GUESSES = 7
# Maximum number of highest-weight sites per sketched set used to prove a guess infeasible.
HEAVY_WITNESSES = 500


def report_with_shared_scans(
    points: DataFrame, sizes: Sequence[int], dimension: int, report: Report
) -> list[list[dict]]:
    """Return the ``report`` records for each set. The input format is that of ``BoxedSets``."""
    if dimension <= MAX_LOW_DIMENSION:
        scans = _Scans(points, BoxedSets(points, sizes, dimension))
    else:
        scans = _SketchedScans(points, SketchedSets(points, sizes, dimension))
    sets = [_LargeSet(size, scans, group) for group, size in enumerate(sizes)]
    records = {}
    pending_queries = {}
    batch = range(len(sets))
    while True:
        for group in batch:
            try:
                records[group] = report(sets[group])
            except _NeedsScan as exc:
                pending_queries[group] = exc.args
        if not pending_queries:
            return [records[group] for group in range(len(sets))]
        # Run the earliest pending scan first so the sets stay in sync and can share later scans.
        scan = min(
            (scan for scan, _ in pending_queries.values()), key=_Scans.ORDER.index
        )
        batch = {
            group: params
            for group, (method, params) in pending_queries.items()
            if method is scan
        }
        start = time.perf_counter()
        results = getattr(scans, scan.__name__)(batch)
        for group in batch:
            sets[group].answers[pending_queries.pop(group)] = (
                results.get(group),
                time.perf_counter() - start,
            )


class _NeedsScan(Exception):
    """Raised on a cache miss, with the ``_Scans`` method to run and its query parameters."""


class _Scans:
    """Batched scans. Each takes the parameters of one query per set and returns results by set."""

    _cover = staticmethod(cover)

    def __init__(self, points: DataFrame, sets: BoxedSets | SketchedSets) -> None:
        self.points, self.sets = points, sets

    def total_weight(self, group: int) -> int:
        return int(self.sets.boxes[group].weight.sum())

    def surely_uncovered(
        self, group: int, k: int, disk_radius: float, threshold: int
    ) -> int:
        return uncoverable_weight_from_boxes(
            self.sets.boxes[group], k, disk_radius, threshold
        )

    def head(self, counts: dict[int, int]) -> dict:
        df = self.points.select("group_id", "point_id", "v")
        return _collect_top_rows(df, F.col("point_id"), max(counts.values()))

    def least_distance(self, queries: dict) -> dict:
        group_boxes = [self.sets.boxes[group] for group in queries]
        upper_bounds = [
            (find_closest_distinct_pair(boxes.sample, boxes.sample) or [math.inf])[0]
            for boxes in group_boxes
        ]

        def find_min_distance(
            box_join: Meeting, query_points: Block, _, targets: Block
        ) -> Iterator[dict]:
            if pair := find_closest_distinct_pair(
                query_points, targets, upper_bounds[box_join.question]
            ):
                yield {"question": [box_join.question], "distance": [pair[0]]}

        pair_masks = [
            boxes.near <= bound for boxes, bound in zip(group_boxes, upper_bounds)
        ]
        return self._extreme(F.min, dict(zip(queries, pair_masks)), find_min_distance)

    def covers(self, configs: dict[int, tuple]) -> dict:
        run_configs = [
            (group, *config) for group in configs for config in configs[group]
        ]
        results = iter(self._cover(self.sets, run_configs))
        return {group: [next(results) for _ in configs[group]] for group in configs}

    def positions(self, ids: dict[int, tuple]) -> dict:
        def compute_partial_ranks(group: int, block: Block) -> Iterator[dict]:
            if query_ids := ids.get(group):
                yield {
                    "point_id": query_ids,
                    "n": np.searchsorted(block.ids, query_ids, side="right"),
                }

        partial_ranks = map_blocks(
            self.points, compute_partial_ranks, "point_id bigint, n bigint"
        )
        totals = partial_ranks.groupBy("group_id", "point_id").sum("n").collect()
        ranks = {(group, point_id): n for group, point_id, n in totals}
        return {
            group: [ranks[group, point_id] for point_id in ids[group]] for group in ids
        }

    def farthest_from(self, plans: dict[int, tuple]) -> dict:
        def compute_top_distances(group: int, block: Block) -> Iterator[dict]:
            if group in plans and block.weights.any():
                (centers, n), (_, x, weights) = plans[group], block.take(
                    block.weights > 0
                )
                _, dists, _ = find_two_nearest(x, np.array(centers).T)
                top_indices = np.argsort(-dists)[:n]
                yield {"distance": dists[top_indices], "weight": weights[top_indices]}

        distances_df = map_blocks(
            self.sets.sites, compute_top_distances, "distance double, weight bigint"
        )
        return _collect_top_rows(
            distances_df, F.desc("distance"), max(n for _, n in plans.values())
        )

    def diameter(self, queries: dict) -> dict:
        group_boxes = [self.sets.boxes[group] for group in queries]
        lower_bounds = [
            approx_farthest_pair(boxes.sample.x)[1] if boxes.sample.ids.size else 0
            for boxes in group_boxes
        ]
        lower_bounds = [
            max(bound, boxes.near.max())
            for bound, boxes in zip(lower_bounds, group_boxes)
        ]

        def find_max_distance(
            box_join: Meeting, query_points: Block, _, targets: Block
        ) -> Iterator[dict]:
            bound = max(
                lower_bounds[box_join.question],
                approx_farthest_pair(np.hstack([query_points.x, targets.x]))[1],
            )
            _, dists = farthest(query_points.x, targets.x, bound)
            yield {
                "question": [box_join.question],
                "distance": [max(dists.max(), bound)],
            }

        pair_masks = [
            boxes.far >= bound for boxes, bound in zip(group_boxes, lower_bounds)
        ]
        return self._extreme(F.max, dict(zip(queries, pair_masks)), find_max_distance)

    def _extreme(
        self, agg_func: Callable, pair_masks: dict[int, np.ndarray], kernel: TileKernel
    ) -> dict:
        box_joins = self.sets.plan(
            [(group, np.triu(mask)) for group, mask in pair_masks.items()]
        )
        distances_df = self.sets.meet(
            box_joins, kernel, "question int, distance double"
        )
        extrema = dict(
            distances_df.groupBy("question").agg(agg_func("distance")).collect()
        )
        return {
            group: extrema.get(query_id) for query_id, group in enumerate(pair_masks)
        }

    ORDER = (head, least_distance, covers, positions, farthest_from, diameter)


class _SketchedScans(_Scans):
    """Batched scans backed by ``SketchedSets``."""

    _cover = staticmethod(sketched_cover.cover)

    def total_weight(self, group: int) -> int:
        return self.sets.weights[group]

    def surely_uncovered(
        self, group: int, k: int, disk_radius: float, threshold: int
    ) -> int:
        _, x, weights = self._heaviest[group]
        min_uncovered = uncoverable_weight(x, x, weights, k, disk_radius, threshold)
        if min_uncovered > threshold:
            return min_uncovered
        return uncoverable_weight_from_sample(
            self.sets.samples[group], k, disk_radius, threshold
        )

    def least_distance(self, queries: dict) -> dict:
        return self.sets.least_distances(list(queries))

    def diameter(self, queries: dict) -> dict:
        return self.sets.diameters(list(queries))

    @cached_property
    def _heaviest(self) -> list[Block]:
        order_by = [F.desc("weight"), F.xxhash64("point_id")]
        n = min(MAX_WITNESS_VALUES // self.sets.dimension + 1, HEAVY_WITNESSES)
        table = (
            get_top_n_per_group(self.sets.sites, ["group_id"], order_by, n)
            .toArrow()
            .sort_by("top_rank")
        )
        sites = Block(
            column_to_numpy(table, "point_id"),
            column_to_matrix(table),
            column_to_numpy(table, "weight"),
        )
        groups = column_to_numpy(table, "group_id")
        return [sites.take(groups == group) for group in np.unique(groups)]


def _collect_top_rows(
    df: DataFrame, order_by: Column, n: int
) -> dict[int, list[tuple]]:
    rows_by_group = {}
    top_rows = get_top_n_per_group(df, ["group_id"], [order_by], n).collect()
    for group, *values, _ in sorted(top_rows, key=lambda row: row.top_rank):
        rows_by_group.setdefault(group, []).append(tuple(values))
    return rows_by_group


class _LargeSet:
    """A ``PointSet`` backed by summary statistics and cached scan results."""

    def __init__(self, n_points: int, scans: _Scans, group: int) -> None:
        self.n_points = n_points
        self.total_weight = scans.total_weight(group)
        self.answers: dict[tuple, tuple[object, float]] = {}
        self._scans = scans
        self._group = group
        self._lost = {}
        self._waited = 0.0

    def clock(self) -> float:
        return time.perf_counter() + self._waited

    def head(self, n: int) -> tuple[list[int], Coordinates]:
        ids, vectors = zip(*self._ask(_Scans.head, n)[:n])
        return list(ids), list(vectors)

    def least_distance(self) -> float | None:
        return self._ask(_Scans.least_distance)

    def attempts(
        self, radii: Iterable[float], problem: Problem, trace: bool = False
    ) -> Iterator[Attempt]:
        radii = iter(radii)
        for radius in radii:
            if (
                not trace
                and (min_uncovered := self._surely_uncovered(radius, problem))
                > problem.z
            ):
                yield Attempt(radius, [], [], min_uncovered)
                continue
            lookahead = TRACE_LOOKAHEAD_GUESSES if trace else LOOKAHEAD_GUESSES
            guesses = [radius, *itertools.islice(radii, lookahead)]
            configs = tuple((problem.k, *problem.disks(guess)) for guess in guesses)
            for guess, centers in zip(
                guesses, self._ask(_Scans.covers, configs), strict=True
            ):
                uncovered_weight = self.total_weight - sum(
                    center.newly_covered for center in centers
                )
                yield Attempt(
                    guess,
                    [c.point_id for c in centers],
                    [c.v for c in centers],
                    uncovered_weight,
                )

    def farthest_from(
        self, centers: Coordinates, n: int
    ) -> Iterable[tuple[float, int]]:
        return (self._ask(_Scans.farthest_from, (tuple(map(tuple, centers)), n)) or [])[
            :n
        ]

    def diameter(self) -> float:
        return self._ask(_Scans.diameter)

    def positions(self, ids: Sequence[int]) -> list[int]:
        return self._ask(_Scans.positions, tuple(ids))

    def _surely_uncovered(self, radius: float, problem: Problem) -> int:
        if (radius, problem) not in self._lost:
            _, disk_radius = problem.disks(radius)
            min_uncovered = self._scans.surely_uncovered(
                self._group, problem.k, disk_radius, problem.z
            )
            self._lost[radius, problem] = min_uncovered
        return self._lost[radius, problem]

    def _ask(self, scan: Callable, params: object = None):
        if (scan, params) not in self.answers:
            raise _NeedsScan(scan, params)
        result, seconds = self.answers[scan, params]
        self._waited += seconds
        return result
