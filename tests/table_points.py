"""Load the valid points from the test tables as plain Python values, without Spark."""

from collections import defaultdict

import numpy as np

from ambit.queries.ingestion import POINT_LINES_SQL
from ambit.queries.sql_views import points_sql
from tests.support import connect_duckdb

PICKUPS_SQL = points_sql("pickups", 2)
SENSOR_POINTS_SQL = points_sql("sensor_points", 7)
WEIGHTED_POINTS_SQL = points_sql("(SELECT * FROM weighted_points WHERE weight >= 0)", 3)
EMBEDDINGS_SQL = points_sql(
    "(SELECT vec_id AS point_id, embedding::DOUBLE[] AS v FROM embeddings)", 64
)
SENSOR_LINES_SQL = POINT_LINES_SQL.replace("point_files", "sensor_lines")
SENSOR_READINGS_SQL = points_sql(
    f"(SELECT line_id AS point_id, * FROM {SENSOR_LINES_SQL})", 7
)


def point_sets(
    data_dir: str, source_sql: str, key_expr: str = "0", weight_expr: str = "1"
) -> dict:
    """Return (id, vector, weight) tuples grouped by ``key_expr`` and sorted by ID."""
    points_by_key = defaultdict(list)
    with connect_duckdb(data_dir) as connection:
        rows = connection.sql(
            f"SELECT {key_expr}, point_id, v, {weight_expr} FROM {source_sql} ORDER BY 2"
        )
        for group_key, *point in rows.fetchall():
            points_by_key[group_key].append(tuple(point))
    return dict(points_by_key)


def extract_vectors(points) -> np.ndarray:
    return np.array([point[1] for point in points])
