"""Streaming coverage metrics for fixed plans of centers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ambit.functions.calendar import hour_start
from ambit.operators.clustering.objective import top_distances_per_plan
from ambit.operators.spatial.assignment import Centers
from ambit.sources.store import TableStore, TableSpec, TableWriter
from ambit.streaming.sinks import update_store

HOURLY_LOAD = TableSpec(
    "hourly_load",
    "hour_start timestamp_ntz, center_id bigint, n_points bigint, n_uncovered bigint, "
    "max_distance double",
    key=("hour_start", "center_id"),
)
ALERTS = TableSpec(
    "alerts", "point_id bigint, ts timestamp_ntz, center_id bigint, distance double"
)
TOP_DISTANCES = TableSpec(
    "farthest", "plan_name string, distance double", replaced=True
)
OBJECTIVES = TableSpec(
    "objectives",
    "plan_name string, n_points bigint, objective double, max_distance double",
    replaced=True,
)


def hourly_load(
    points: DataFrame, plan: Centers, radius: float, output_dir: str
) -> DataStreamWriter:
    """Incrementally update ``HOURLY_LOAD`` by event-time hour, with no cutoff for late data."""

    def process_batch(
        batch_df: DataFrame, store: TableStore, write: TableWriter
    ) -> None:
        batch_metrics = (
            plan.assign(batch_df, "ts")
            .groupBy(hour_start("ts").alias("hour_start"), "center_id")
            .agg(
                F.count("*").alias("n_points"),
                F.count_if(F.col("distance") > radius).alias("n_uncovered"),
                F.max("distance").alias("max_distance"),
            )
        )
        write(HOURLY_LOAD, store.plus(HOURLY_LOAD, batch_metrics, max_distance=F.max))

    return update_store(points.filter(F.isnotnull("ts")), output_dir, process_batch)


def outlier_alerts(
    points: DataFrame, plan: Centers, radius: float, output_dir: str
) -> DataStreamWriter:
    """Append to ``ALERTS`` every point that lies more than ``radius`` from its nearest center."""

    def process_batch(
        batch_df: DataFrame, store: TableStore, write: TableWriter
    ) -> None:
        write(
            ALERTS,
            plan.assign(batch_df, "point_id", "ts").filter(F.col("distance") > radius),
        )

    return update_store(points, output_dir, process_batch)


def stream_running_objectives(
    points: DataFrame, plans: Centers, z: int, output_dir: str
) -> DataStreamWriter:
    """Maintain exact ``OBJECTIVES`` from each plan's running top z + 1 distances."""

    def process_batch(
        batch_df: DataFrame, store: TableStore, write: TableWriter
    ) -> None:
        previous_count = F.zeroifnull(
            store.read(OBJECTIVES).agg(F.max("n_points")).scalar()
        )
        distances = store.read(TOP_DISTANCES).union(
            plans.long_distances(batch_df, z + 1)
        )
        objectives = (
            write(TOP_DISTANCES, top_distances_per_plan(distances, z + 1))
            .groupBy("plan_name")
            .agg(
                F.min("distance").alias("objective"),
                F.max("distance").alias("max_distance"),
            )
        )
        write(
            OBJECTIVES,
            objectives.withColumn("n_points", previous_count + batch_df.count()),
        )

    return update_store(points, output_dir, process_batch)
