"""Exact greedy disk cover over a distributed point table.

Recomputing every ball weight for each center would be too expensive, so the table is summarised
once as a bounded number of boxes. Their weights give an upper bound on each box's heaviest ball,
and Spark computes exact weights only in boxes that cannot be pruned. A box's result stays valid
until a center is selected nearby, so one scan often yields several centers. Scans are shared across
all sets and radii, and only the best candidate per box is collected to the driver. Dense boxes are
first pruned to their best cells.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.kernels.blocks import Block, column_to_matrix, column_to_numpy
from ambit.kernels.geometry import (
    ball_sums,
    detour_limit,
    distances,
    uncoverable_weight,
    sum_masked_weights,
)
from ambit.operators.groups import (
    as_single_group,
    select_point_columns,
    map_blocks,
    get_size_and_dimension,
)
from ambit.operators.spatial.boxes import BoxedSets, Boxes, Meeting
from ambit.operators.spatial.shortlists import BallSearch, Shortlist, build_shortlists
from ambit.runtime import create_local_df

# Maximum number of sampled coordinate values used to prove a radius guess infeasible.
MAX_WITNESS_VALUES = 150_000

BALL_SCHEMA = (
    "run int, box bigint, point_id bigint, v array<double>, ball_weight bigint"
)


class SelectedCenter(NamedTuple):
    point_id: int
    v: list[float]
    ball_weight: int
    newly_covered: int = 0


def greedy_cover(
    points: DataFrame, k: int, ball_radius: float, disk_radius: float
) -> DataFrame:
    """Return the centers of one greedy cover, with the weight each covers and leaves uncovered."""
    points = as_single_group(select_point_columns(points))
    records = []
    n_points, dimension = get_size_and_dimension(points)
    if n_points:
        sets = BoxedSets(points, [n_points], dimension)
        uncovered_weight = int(sets.boxes[0].weight.sum())
        for rank, center in enumerate(
            cover(sets, [(0, k, ball_radius, disk_radius)])[0], start=1
        ):
            uncovered_weight -= center.newly_covered
            records.append(
                center._asdict()
                | {"center_rank": rank, "uncovered_after": uncovered_weight}
            )
    schema = (
        "center_rank int, point_id bigint, ball_weight bigint, newly_covered bigint, "
        "uncovered_after bigint"
    )
    return create_local_df(points.sparkSession, records, schema)


def uncoverable_weight_from_boxes(
    boxes: Boxes, k: int, disk_radius: float, threshold: int
) -> int:
    """Return a lower bound on the weight any ``k`` disks leave uncovered, without a table scan."""
    size_order = np.argsort(boxes.far.diagonal())
    low = boxes.low[:, size_order]
    high = boxes.high[:, size_order]
    weights = boxes.weight[size_order]
    bound = uncoverable_weight(low, high, weights, k, disk_radius, threshold)
    return (
        bound
        if bound > threshold
        else uncoverable_weight_from_sample(boxes.sample, k, disk_radius, threshold)
    )


def uncoverable_weight_from_sample(
    sample: Block, k: int, disk_radius: float, threshold: int
) -> int:
    """Like ``uncoverable_weight_from_boxes``, but using the outermost points of a sample."""
    if not sample.ids.size:
        return 0
    median = np.median(sample.x, axis=1, keepdims=True)
    outermost = np.argsort(-distances(median, sample.x)[0])
    _, x, weights = sample.take(outermost[: MAX_WITNESS_VALUES // len(median) + 1])
    return uncoverable_weight(x, x, weights, k, disk_radius, threshold)


def cover(
    sets: BoxedSets, configs: Sequence[tuple[int, int, float, float]]
) -> list[list[SelectedCenter]]:
    """Select up to k centers for each (set index, k, ball radius, disk radius) config.

    Each step selects the point, covered or not, with the most uncovered weight in its ball (ties go
    to the lowest ``point_id``) and covers everything in its disk. Stops once all weight is covered.
    """
    runs = [_Run(group, sets.boxes[group], *params) for group, *params in configs]
    while active_runs := [run for run in runs if run.advance()]:
        _update_heaviest_balls(sets, active_runs)
    return _with_coverage(sets, runs)


def _update_heaviest_balls(sets: BoxedSets, runs: Sequence["_Run"]) -> None:
    """Update every run with the heaviest ball of each box it queries, in a single scan."""
    queries = [(run.group, run.question()) for run in runs]
    run_params = [(run.ball, run.disks()) for run in runs]
    searches = [
        search
        for i, run in enumerate(runs)
        for search in run.searches(i, queries[i][1])
    ]
    shortlists = build_shortlists(
        sets.sites, searches, lambda i, x: run_params[i][1].covering_turn(x) == 0
    )
    box_joins = sets.plan(queries, shortlists)

    def compute_ball_weights(
        box_join: Meeting, candidates: Block, box_ids: np.ndarray, targets: Block
    ) -> Iterator[dict]:
        ball_radius, disks = run_params[box_join.question]
        _, x, weights = targets.take(disks.covering_turn(targets.x) == 0)
        ball_weights = ball_sums(candidates.x, x, weights, ball_radius)
        best_idx = np.lexsort((candidates.ids, -ball_weights, box_ids))
        if box_join.target_tiles == 1:
            best_idx = best_idx[np.unique(box_ids[best_idx], return_index=True)[1]]
        key_cols = {
            "run": np.full(best_idx.size, box_join.question),
            "box": box_ids[best_idx],
        }
        yield key_cols | candidates.take(best_idx).columns() | {
            "ball_weight": ball_weights[best_idx]
        }

    balls = sets.meet(box_joins, compute_ball_weights, BALL_SCHEMA)
    if any(box_join.target_tiles > 1 for box_join in box_joins):
        sort_key = F.struct("ball_weight", F.bitwise_not("point_id"), "point_id", "v")
        balls = (
            balls.groupBy("run", "box", "point_id", "v")
            .agg(F.sum("ball_weight").alias("ball_weight"))
            .groupBy("run", "box")
            .agg(F.max(sort_key).alias("best"))
            .select("run", "box", "best.*")
        )
    best_balls = balls.toArrow().sort_by("box")
    for box_join in box_joins:
        is_queried = np.isin(column_to_numpy(best_balls, "box"), box_join.askers)
        join_results = best_balls.filter(
            is_queried & (column_to_numpy(best_balls, "run") == box_join.question)
        )
        runs[box_join.question].learn(join_results, box_join.targets)


def _with_coverage(
    sets: BoxedSets, runs: Sequence["_Run"]
) -> list[list[SelectedCenter]]:
    run_disks = [(run.group, run.disks()) for run in runs]

    def sum_covered_weights(group: int, block: Block) -> Iterator[dict]:
        for run_idx, (run_group, disks) in enumerate(run_disks):
            if run_group == group:
                totals = np.zeros(len(disks.centers) + 1, dtype=np.int64)
                np.add.at(totals, disks.covering_turn(block.x), block.weights)
                ranks = np.arange(totals.size)
                yield {
                    "run": np.full_like(ranks, run_idx),
                    "turn": ranks,
                    "weight": totals,
                }

    partial_sums = map_blocks(
        sets.sites, sum_covered_weights, "run bigint, turn bigint, weight bigint"
    )
    totals = partial_sums.groupBy("run", "turn").sum("weight").collect()
    covered_weights = {(run_idx, rank): weight for run_idx, rank, weight in totals}
    return [
        [
            center._replace(newly_covered=covered_weights[run_idx, rank])
            for rank, center in enumerate(run.picks, start=1)
        ]
        for run_idx, run in enumerate(runs)
    ]


class _Disks(NamedTuple):
    centers: list[list[float]]
    radius: float

    def covering_turn(self, x: np.ndarray) -> np.ndarray:
        """Return the 1-based index of the first disk covering each point, or 0 if uncovered."""
        if not self.centers:
            return np.zeros(x.shape[1], dtype=np.int64)
        in_disk = distances(np.array(self.centers).T, x) <= self.radius
        return np.where(in_disk.any(axis=0), in_disk.argmax(axis=0) + 1, 0)


class _Run:
    """Per-box state for a single greedy cover."""

    def __init__(
        self, group: int, boxes: Boxes, k: int, ball_radius: float, disk_radius: float
    ) -> None:
        self.group = group
        self.boxes = boxes
        self.k = k
        self.ball = ball_radius
        self.disk = disk_radius
        self.picks: list[SelectedCenter] = []
        self.touches = boxes.near <= ball_radius
        self.encloses = boxes.far <= ball_radius
        # A new center cannot reduce the weight of balls centered beyond this distance from it.
        self.wake = detour_limit(ball_radius + disk_radius)
        self.open_at_most = boxes.weight.copy()
        self.open_at_least = boxes.weight.copy()
        self.ceiling = sum_masked_weights(self.touches, self.open_at_most)
        # True where a box's upper bound is the exact ball weight of its best point.
        self.known = np.zeros(boxes.weight.size, dtype=bool)
        self.best_id = np.zeros_like(boxes.weight)
        self.best_x = np.zeros_like(boxes.low)

    def disks(self) -> _Disks:
        return _Disks([center.v for center in self.picks], self.disk)

    def advance(self) -> bool:
        """Select all centers the current bounds determine. Return True if a scan is needed."""
        while len(self.picks) < self.k and self.ceiling.any():
            top_boxes = np.flatnonzero(self.ceiling == self.ceiling.max())
            if not self.known[top_boxes].all():
                return True
            self._pick(top_boxes[self.best_id[top_boxes].argmin()])
        return False

    def question(self) -> np.ndarray:
        """Return a mask pairing unresolved candidate boxes with the target boxes they must scan.

        A target is skipped if it is entirely within the ball radius and no disk intersects it.
        """
        lower_bound = np.where(
            self.known,
            self.ceiling,
            sum_masked_weights(self.encloses, self.open_at_least),
        )
        is_queried = np.zeros_like(self.known)
        is_unaffected = self.ceiling > 0
        for _ in range(self.k - len(self.picks)):
            top_box = np.where(is_unaffected, lower_bound, -1).argmax()
            is_queried |= (
                is_unaffected & ~self.known & (self.ceiling >= lower_bound[top_box])
            )
            is_unaffected &= self.boxes.near[top_box] > self.wake
        has_exact_weight = self.encloses & (self.open_at_least == self.open_at_most)
        needs_scan = self.touches & (self.open_at_most > 0) & ~has_exact_weight
        return is_queried[:, None] & (needs_scan | np.eye(is_queried.size, dtype=bool))

    def searches(self, query_id: int, pairs: np.ndarray) -> Iterator[BallSearch]:
        """Yield a search over the full extent of each box queried in ``pairs``."""
        boxes = self.boxes
        for idx in np.flatnonzero(pairs.any(axis=1)):
            full_box = Shortlist(
                boxes.low[:, [idx]], boxes.high[:, [idx]], int(boxes.n_rows[idx])
            )
            yield BallSearch(
                query_id,
                int(boxes.ids[idx]),
                boxes.ids[pairs[idx]],
                self.ball,
                full_box,
            )

    def learn(self, best_balls: pa.Table, scanned_box_ids: np.ndarray) -> None:
        """Record each box's heaviest ball, adding the weight of enclosed boxes the scan skipped."""
        idx = np.searchsorted(self.boxes.ids, column_to_numpy(best_balls, "box"))
        skipped_weights = np.where(
            np.isin(self.boxes.ids, scanned_box_ids), 0, self.open_at_most
        )
        self.known[idx], self.best_id[idx] = True, column_to_numpy(
            best_balls, "point_id"
        )
        self.ceiling[idx] = column_to_numpy(
            best_balls, "ball_weight"
        ) + sum_masked_weights(self.encloses[idx], skipped_weights)
        self.best_x[:, idx] = column_to_matrix(best_balls)

    def _pick(self, box_idx: int) -> None:
        center = self.best_x[:, [box_idx]]
        weight = int(self.ceiling[box_idx])
        self.picks.append(
            SelectedCenter(int(self.best_id[box_idx]), center[:, 0].tolist(), weight)
        )
        min_distances, max_distances = self.boxes.distances(center, center)
        self.open_at_most[max_distances <= self.disk] = 0
        self.open_at_least[min_distances <= self.disk] = 0
        self.known &= distances(center, self.best_x)[0] > self.wake
        self.ceiling = np.minimum(
            self.ceiling, sum_masked_weights(self.touches, self.open_at_most)
        )
