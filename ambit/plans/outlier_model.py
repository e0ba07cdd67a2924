"""Fit a k-center outlier detection model and use it to flag anomalous readings."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.operators.clustering.coreset import (
    CORESET_ALPHA,
    DEFAULT_PARTITIONS,
    build_partition_coresets,
    hash_partition_id,
    solve_coreset,
)
from ambit.operators.clustering.kcenter import CENTERS_SCHEMA
from ambit.operators.clustering.objective import score_plans
from ambit.operators.clustering.radius_search import Problem
from ambit.operators.spatial.assignment import Centers
from ambit.runtime import create_local_df, materialize, write_table

MODEL_SCHEMA = f"{CENTERS_SCHEMA}, radius double"


@dataclass(frozen=True)
class OutlierModel:
    """Cluster centers and the radius that covers all but the z farthest training points."""

    center_ids: list[int]
    centers: list[list[float]]
    radius: float

    @classmethod
    def fit(
        cls, points: DataFrame, k: int, z: int, n_partitions: int = DEFAULT_PARTITIONS
    ) -> "OutlierModel":
        """Fit up to ``k`` centers on a coreset. Empty input gives a model that scores nothing."""
        problem = Problem(k, z, CORESET_ALPHA)
        coreset = materialize(
            build_partition_coresets(
                points, hash_partition_id(n_partitions), problem.witnesses
            )
        )
        solutions = solve_coreset(coreset, [problem])
        if not solutions:
            return cls([], [], 0.0)
        radius = score_plans(points, [solutions[0].centers], [z])[0][z]
        return cls(solutions[0].center_ids, solutions[0].centers, radius)

    def save(self, spark: SparkSession, path: str) -> None:
        create_local_df(spark, [asdict(self)], MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OutlierModel":
        return cls(**spark.read.schema(MODEL_SCHEMA).parquet(path).first().asDict())

    def transform(self, points: DataFrame) -> DataFrame:
        """Add the nearest ``center_id``, its ``distance``, and whether the point is ``flagged``."""
        centers = Centers.of(
            points.sparkSession, {"model": dict(zip(self.center_ids, self.centers))}
        )
        flagged = (F.col("distance") > self.radius).alias("flagged")
        assigned = centers.assign(points, *points.columns)
        return assigned.select(*points.columns, "center_id", "distance", flagged)


def flag_readings(readings: DataFrame, model: OutlierModel, output: str) -> DataFrame:
    """Write the flagged readings with their distances, and return a summary per ``file_id``."""
    readings = readings.select("file_id", "point_id", "v")
    if not model.centers:
        readings = readings.limit(0)
    scored = model.transform(readings)
    flagged = write_table(scored.filter("flagged").drop("flagged"), output)
    flagged_ids = flagged.groupBy("file_id").agg(
        F.sort_array(F.collect_list("point_id")).alias("ids")
    )
    return (
        readings.groupBy("file_id")
        .agg(F.count("*").alias("n_scored"))
        .join(flagged_ids, "file_id", "left")
        .withColumn("ids", F.coalesce("ids", F.array()))
        .selectExpr(
            "file_id", "n_scored", "bigint(size(ids)) n_flagged", "ids flagged_line_ids"
        )
    )
