"""Exact greedy disk cover for large sets of high-dimensional vectors.

At each step, the balls around a few sampled points give a lower bound on the maximum ball weight,
and sketches give an upper bound for every point. Exact ball weights are computed only for the
candidates that these bounds cannot prune. Scans are shared across all sets and radii, and points
whose ball is fully inside a selected disk are filtered out once there are enough of them.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.kernels.blocks import Block
from ambit.kernels.geometry import ABSOLUTE_ERROR, RELATIVE_ERROR, ball_sums
from ambit.operators.clustering.disk_cover import SelectedCenter
from ambit.operators.groups import map_blocks
from ambit.operators.spatial.sketched import SideSplitter, SketchedSets

# Up to this many candidates, computing all weights exactly is cheaper than an extra pruning join.
DIRECT_CANDIDATES = 12_000


class _Run(NamedTuple):
    """The parameters of one greedy cover and the centers selected so far."""

    group: int
    k: int
    ball: float
    disk: float
    picks: list[SelectedCenter]

    def uncovered(self, block: Block) -> np.ndarray:
        return (block.weights > 0) & self._beyond(block, self.disk)

    def candidates(self, block: Block) -> np.ndarray:
        """Return a mask that excludes points whose ball is fully inside a selected disk."""
        inner_radius = self.disk * (1 - RELATIVE_ERROR) - self.ball - ABSOLUTE_ERROR
        return self._beyond(block, inner_radius)

    def _beyond(self, block: Block, radius: float) -> np.ndarray:
        if not self.picks:
            return np.ones(block.ids.size, dtype=bool)
        centers = np.array([center.v for center in self.picks]).T
        return (
            ball_sums(block.x, centers, np.ones(len(self.picks), np.int64), radius) == 0
        )


class _RunStats(NamedTuple):
    """Statistics for selecting a run's next center, whose ball weight is at least ``floor``."""

    n_candidates: int
    n_uncovered: int
    uncovered_weight: int
    floor: int


def cover(
    sets: SketchedSets, configs: Sequence[tuple[int, int, float, float]]
) -> list[list[SelectedCenter]]:
    """Select centers for each (group, k, ball radius, disk radius), matching ``disk_cover.cover``."""
    runs = [_Run(*config, []) for config in configs]
    active, uncovered_weights = dict(enumerate(runs)), {}
    sites, n_sites = sets.sites, sum(sets.n_sites)
    while active:
        run_stats = _collect_run_stats(sets, sites, active)
        for run_id, stats in run_stats.items():
            if centers := runs[run_id].picks:
                centers[-1] = centers[-1]._replace(
                    newly_covered=uncovered_weights[run_id] - stats.uncovered_weight
                )
            uncovered_weights[run_id] = stats.uncovered_weight
        if active := {
            i: run
            for i, run in active.items()
            if uncovered_weights[i] and len(run.picks) < run.k
        }:
            n_candidates = sum(run_stats[run_id].n_candidates for run_id in active)
            if n_sites > max(2 * n_candidates, DIRECT_CANDIDATES):
                sites = sets.subset(
                    sites, partial(_select_candidates, active), n_candidates
                )
                n_sites = n_candidates
            for run_id, center in _find_heaviest_balls(
                sets, sites, active, run_stats
            ).items():
                runs[run_id].picks.append(center)
    return [run.picks for run in runs]


def _select_candidates(runs: dict[int, _Run], group: int, block: Block) -> np.ndarray:
    """Return a mask of points that are candidates in any run. It includes all uncovered points."""
    masks = [run.candidates(block) for run in runs.values() if run.group == group]
    return np.any([np.zeros(block.ids.size, dtype=bool), *masks], axis=0)


def _collect_run_stats(
    sets: SketchedSets, sites: DataFrame, runs: dict[int, _Run]
) -> dict[int, _RunStats]:
    sketchers, probes = sets.sketchers, {}
    for run_id, run in runs.items():
        sample = sets.samples[run.group]
        probes[run_id] = sample.x[:, run.candidates(sample) & (len(run.picks) < run.k)]

    def compute_partial_stats(group: int, block: Block) -> Iterator[dict]:
        for run_id, run in runs.items():
            if run.group == group:
                _, x, weights = block.take(run.uncovered(block))
                sums = [run.candidates(block).sum(), weights.size, weights.sum()]
                if weights.size and probes[run_id].size:
                    sums.extend(
                        sketchers[group].ball_sums(probes[run_id], x, weights, run.ball)
                    )
                yield {
                    "run": [run_id] * len(sums),
                    "figure": np.arange(len(sums)),
                    "n": sums,
                }

    partial_stats = map_blocks(
        sites, compute_partial_stats, "run int, figure bigint, n bigint"
    )
    totals_by_run = {run_id: [] for run_id in runs}
    for run_id, _, total in sorted(
        partial_stats.groupBy("run", "figure").sum("n").collect()
    ):
        totals_by_run[run_id].append(total)
    return {
        run_id: _RunStats(*totals[:3], max([1, *totals[3:]]))
        for run_id, totals in totals_by_run.items()
    }


def _make_side_splitter(
    query_runs: dict[int, _Run], target_runs: dict[int, _Run]
) -> SideSplitter:
    def split_sides(group: int, block: Block) -> Iterator[tuple[int, bool, Block]]:
        for run_id, run in target_runs.items():
            if run.group == group:
                yield run_id, False, block.take(run.uncovered(block))
                if run_id in query_runs:
                    yield run_id, True, block.take(run.candidates(block))

    return split_sides


def _find_heaviest_balls(
    sets: SketchedSets,
    sites: DataFrame,
    runs: dict[int, _Run],
    run_stats: dict[int, _RunStats],
) -> dict[int, SelectedCenter]:
    """Select the next center for each run. Every run must still have uncovered weight."""
    sizes = {i: (run_stats[i].n_candidates, run_stats[i].n_uncovered) for i in runs}
    direct_runs = {
        i: run
        for i, run in runs.items()
        if run_stats[i].n_candidates <= DIRECT_CANDIDATES
    }
    sketchers = sets.sketchers
    sources = [(sites, _make_side_splitter(direct_runs, runs))]
    if large_runs := {i: run for i, run in runs.items() if i not in direct_runs}:
        ball_queries = {
            i: (run.group, run.ball, run_stats[i].floor)
            for i, run in large_runs.items()
        }
        large_run_sizes = {i: sizes[i] for i in large_runs}
        candidates_df, counts = sets.contenders(
            sites,
            _make_side_splitter(large_runs, large_runs),
            large_run_sizes,
            ball_queries,
        )
        sources.append((candidates_df, lambda run_id, block: [(run_id, True, block)]))
        sizes |= {i: (count, run_stats[i].n_uncovered) for i, count in counts.items()}

    def sum_ball_weights(
        run_id: int, query_points: Block, targets: Block
    ) -> Iterator[dict]:
        run = runs[run_id]
        sums = sketchers[run.group].ball_sums(
            query_points.x, targets.x, targets.weights, run.ball
        )
        yield {"point_id": query_points.ids[sums > 0], "weight": sums[sums > 0]}

    best_by_run = dict(
        sets.meet(sources, sizes, sum_ball_weights, "point_id bigint, weight bigint")
        .groupBy("question", "point_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("question")
        .agg(F.max(F.struct("weight", F.bitwise_not("point_id"), "point_id")))
        .collect()
    )
    centers_df = sets.sites.filter(
        F.col("point_id").isin([best.point_id for best in best_by_run.values()])
    )
    center_coords = {
        (row.group_id, row.point_id): row.v for row in centers_df.collect()
    }
    return {
        run_id: SelectedCenter(
            best.point_id, center_coords[runs[run_id].group, best.point_id], best.weight
        )
        for run_id, best in best_by_run.items()
    }
