"""SQL subqueries and expressions shared by the query modules."""

from ambit.queries.tables import PICKUP_DIMENSION, SENSOR_DIMENSION


def points_sql(table_name: str, dimension: int) -> str:
    finite_predicate = f"len(list_filter(v, lambda x: isfinite(x))) = {dimension}"
    return f"(SELECT * FROM {table_name} WHERE len(v) = {dimension} AND {finite_predicate})"


def distance_sql(a: str, b: str, dimension: int) -> str:
    """Build a SQL expression for the Euclidean distance between two vectors."""
    diffs = (f"({a}[{axis}] - {b}[{axis}])" for axis in range(1, dimension + 1))
    return "sqrt(" + " + ".join(f"{diff} * {diff}" for diff in diffs) + ")"


def words_sql(relation: str) -> str:
    return f"""(
    SELECT *, unnest(string_split(rtrim(line_text, ' '), ' ')) AS word
    FROM {relation} WHERE line_text = '' OR rtrim(line_text, ' ') <> '')"""


def assigned_sql(plan_name: str | None = None) -> str:
    """Build a subquery assigning each pickup to its nearest center in the given plan (default: each plan)."""
    return f"""(
    SELECT p.point_id, p.ts, p.v, c.plan_name,
           min({{'d': {distance_sql("p.v", "c.v", 2)}, 'id': c.center_id}}).id AS center_id,
           min({distance_sql("p.v", "c.v", 2)}) AS distance
    FROM {PICKUPS_SQL} p JOIN {DEPOTS_SQL} c
      ON c.plan_name = {f"'{plan_name}'" if plan_name else "c.plan_name"}
    GROUP BY ALL)"""


PICKUPS_SQL = points_sql("pickups", PICKUP_DIMENSION)
DEPOTS_SQL = points_sql("depot_plans", PICKUP_DIMENSION)
SENSORS_SQL = points_sql("sensor_points", SENSOR_DIMENSION)
WORDS_SQL = words_sql("text_lines")
WORD_LENGTH_SQL = r"length(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', '..', 'g'))"

PURCHASES_SQL = """(
    SELECT * FROM invoice_rows
    WHERE quantity > 0 AND product IS NOT NULL AND customer_id IS NOT NULL)"""

FEED_SQL = r"""(
    SELECT *, n_fields = 8 AND quantity IS NOT NULL AND customer_id IS NOT NULL AS good
    FROM (
        SELECT line_id, file_id, arrived_at, len(f) AS n_fields,
               f[1] AS invoice, f[2] AS product, f[3] AS description,
               if(f[4] SIMILAR TO '[+-]?\d+', try_cast(f[4] AS INTEGER), NULL) AS quantity,
               if(strftime(try_cast(f[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[5],
                  try_cast(f[5] AS TIMESTAMP), NULL) AS ts,
               if(f[6] SIMILAR TO '[+-]?\d+(\.\d+)?', try_cast(f[6] AS DOUBLE), NULL) AS price,
               if(f[7] SIMILAR TO '[+-]?\d+', try_cast(f[7] AS BIGINT), NULL) AS customer_id,
               f[8] AS country
        FROM (SELECT *, string_split(line_text, ',') AS f FROM invoice_feed)))"""

FEED_PURCHASES_SQL = f"(SELECT * FROM {FEED_SQL} WHERE good AND quantity > 0)"
