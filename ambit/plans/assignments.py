"""Maintain a stored table of point-to-center assignments as the centers change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.operators.spatial.assignment import Centers
from ambit.sources.store import TableStore, TableSpec

ASSIGNMENTS = TableSpec(
    "assignments",
    "point_id bigint, v array<double>, center_id bigint, distance double, "
    "previous struct<center_id: bigint, distance: double>",
    replaced=True,
)


def assign_points(points: DataFrame, centers: Centers, store: TableStore) -> None:
    """Store each point with its nearest center."""
    with store.batch() as write:
        write(
            ASSIGNMENTS,
            centers.assign(points, "point_id", "v").withColumn("previous", F.lit(None)),
        )


def switch_plan(centers: Centers, store: TableStore) -> None:
    """Reassign the stored points to new centers in a single scan, without a join.

    Changed rows record their ``previous`` center and distance. Other rows are left as they are,
    so the operation is idempotent. An empty set of centers is a no-op.
    """
    if centers.is_empty:
        return
    assignment = F.struct("center_id", "distance")
    stored = store.read(ASSIGNMENTS).select(
        "point_id", "v", "previous", assignment.alias("before")
    )
    previous = F.when(assignment == F.col("before"), F.col("previous")).otherwise(
        F.col("before")
    )
    with store.batch() as write:
        write(
            ASSIGNMENTS,
            centers.assign(stored, *stored.columns).withColumn("previous", previous),
        )


def summarize_reassignments(store: TableStore) -> DataFrame:
    """Return counts and mean distances by old and new center, from each point's latest change."""
    return (
        store.read(ASSIGNMENTS)
        .filter(F.isnotnull("previous"))
        .groupBy(
            F.col("previous.center_id").alias("from_center_id"),
            F.col("center_id").alias("to_center_id"),
        )
        .agg(
            F.count("*").alias("n_points"),
            F.avg("previous.distance").alias("mean_distance_before"),
            F.avg("distance").alias("mean_distance_after"),
        )
    )
