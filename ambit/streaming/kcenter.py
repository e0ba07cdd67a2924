"""k-center with outliers over an unbounded stream, using one small weighted summary per group.

Each summary entry is an input point with the total ``weight`` of the points it represents and a
``spread``, an upper bound on their distance from it. The ``scale`` of a group is its largest
farthest-first radius so far, which is provably at most ``alpha / 2`` times the optimal radius.
Entries merge only while their spread stays within twice the scale, so the error does not grow with
the number of batches. New entries are retained only if farther than the scale from all others.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ambit.kernels.blocks import column_to_numpy, to_block
from ambit.kernels.traversal import compact_summary, farthest_first_traversal
from ambit.operators.clustering.coreset import (
    hash_partition_id,
    required_coreset_size,
    solve_summaries,
)
from ambit.operators.clustering.kcenter import CENTERS_SCHEMA
from ambit.operators.clustering.radius_search import Problem
from ambit.operators.clustering.traversal import traverse_groups
from ambit.operators.groups import map_groups
from ambit.sources.store import TableStore, TableSpec, TableWriter
from ambit.streaming.sinks import update_store

# Each group's rows in a batch are summarized in this many partitions to bound the merge input size.
PARTITIONS_PER_BATCH = 8
BISECTION_STEPS = 3
CORESET_ENTRY_SCHEMA = (
    "point_id bigint, v array<double>, weight bigint, spread double, scale double"
)


@dataclass(frozen=True)
class StreamingKCenter:
    """Clusters a point stream per group, keyed by column ``by`` of SQL type ``by_type``.

    For any batching and order, the objective stays below ``3.28 + 5.37 * alpha`` times the optimum.
    """

    problem: Problem
    dimension: int
    by: str
    by_type: str

    @property
    def summaries(self) -> TableSpec:
        return TableSpec(
            "summaries",
            f"{self.by} {self.by_type}, {CORESET_ENTRY_SCHEMA}",
            key=(self.by,),
        )

    @property
    def solutions(self) -> TableSpec:
        schema = f"{self.by} {self.by_type}, n_points bigint, {CENTERS_SCHEMA}"
        return TableSpec("solutions", schema, key=(self.by,))

    def writer(self, points: DataFrame, output_dir: str) -> DataStreamWriter:
        """Return a writer that upserts ``summaries`` and ``solutions`` for each batch's groups."""
        return update_store(
            points.select(self.by, "point_id", "v"), output_dir, self._update
        )

    def _update(
        self, batch_df: DataFrame, store: TableStore, write: TableWriter
    ) -> None:
        coreset_size = required_coreset_size(
            self.problem, self.dimension, self.problem.alpha / 2
        )

        def merge_entries(entries: pa.Table) -> Iterator[dict]:
            entries = entries.sort_by("point_id")
            block = to_block(entries)
            scale = max(
                column_to_numpy(entries, "scale").max(),
                farthest_first_traversal(block, coreset_size)["radius"][-1],
            )
            merged = compact_summary(
                block, column_to_numpy(entries, "spread"), 2 * scale
            )
            yield merged | {"scale": np.full(len(merged["weight"]), scale)}

        partitioned_df = batch_df.withColumn(
            "part", hash_partition_id(PARTITIONS_PER_BATCH)
        )
        existing_summaries = store.lookup(
            self.summaries, batch_df.select(self.by).distinct()
        )
        batch_coresets = traverse_groups(
            partitioned_df, [self.by, "part"], coreset_size
        ).filter("weight > 0")
        entries = existing_summaries.union(
            batch_coresets.withColumn("scale", F.col("spread")).select(
                *existing_summaries.columns
            )
        )
        summaries = write(
            self.summaries,
            map_groups(entries, [self.by], merge_entries, CORESET_ENTRY_SCHEMA),
        )
        write(
            self.solutions,
            solve_summaries(summaries, self.by, self.problem, BISECTION_STEPS),
        )
