"""Column expressions for points stored as ``array<double>``.

Distance is Euclidean: the square root of the squared differences summed in coordinate order. The
NumPy kernels run the same operations in the same order, so results are bit-identical, including
for ties and for points on the boundary of a ball.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.kernels.geometry import ABSOLUTE_ERROR, RELATIVE_ERROR

# The name of a vector column, or the coordinates of a literal point.
Vector = str | Sequence[float]

# Up to this dimension, expressions are unrolled per axis so that they stay eligible for codegen.
MAX_UNROLLED_DIMENSION = 16
# A cell has 3 ** dimension neighbours, so grids are impractical above this dimension.
GRID_DIMENSION = 3

# Cell indices are clamped to this value, where doubles are still accurate to 1/4000 of a cell.
MAX_CELL_INDEX = 2**40
# Widening or narrowing cells by this factor compensates for that rounding error.
CELL_MARGIN = 1.001


def is_valid_point(vector: str, dimension: int | None = None) -> Column:
    """Check that all coordinates are finite and that the size matches ``dimension``, if given."""
    # NaN sorts above infinity, and array_contains returns null when the array contains a null.
    is_finite = (F.array_max(vector) < math.inf) & ~F.array_contains(vector, -math.inf)
    return is_finite if dimension is None else (F.size(vector) == dimension) & is_finite


def _coordinates_sql(vector: Vector, dimension: int) -> list[str]:
    if isinstance(vector, str):
        return [f"get({vector}, {axis})" for axis in range(dimension)]
    return [f"({float(value)!r}D)" for value in vector]


def _unrolled_norm_sql(components: list[str]) -> str:
    return (
        "sqrt(" + " + ".join(f"pow({component}, 2)" for component in components) + ")"
    )


def _array_norm_sql(components: str) -> str:
    return f"sqrt(aggregate({components}, 0D, (_sum, _part) -> _sum + _part * _part))"


def _difference_sql(left: Vector, right: Vector) -> str:
    left, right = (
        (
            vector
            if isinstance(vector, str)
            else f"array({', '.join(_coordinates_sql(vector, 0))})"
        )
        for vector in (left, right)
    )
    return f"zip_with({left}, {right}, (_a, _b) -> _a - _b)"


def distance_sql(left: Vector, right: Vector, dimension: int) -> str:
    """Build the SQL expression for the Euclidean distance between two points."""
    if dimension > MAX_UNROLLED_DIMENSION:
        return _array_norm_sql(_difference_sql(left, right))
    pairs = zip(
        _coordinates_sql(left, dimension),
        _coordinates_sql(right, dimension),
        strict=True,
    )
    return _unrolled_norm_sql([f"{a} - {b}" for a, b in pairs])


def distance(left: Vector, right: Vector, dimension: int) -> Column:
    """Return the Euclidean distance between two points with ``dimension`` coordinates each."""
    return F.expr(distance_sql(left, right, dimension))


def with_distances_to(
    df: DataFrame, centers: Sequence[Sequence[float]], output_col: str
) -> DataFrame:
    """Add an array column of the distances from ``v`` to each of a small set of fixed centers.

    The point and centers are first projected to non-null struct fields. The generated code then has
    no null checks or coordinate literals, so it compiles once for all center lists of one shape.
    """
    dimension = len(centers[0])
    point_sql = ", ".join(
        f"coalesce({value}, 0)" for value in _coordinates_sql("v", dimension)
    )
    centers_sql = ", ".join(
        value for center in centers for value in _coordinates_sql(center, dimension)
    )
    distance_exprs = (
        _unrolled_norm_sql(
            [
                f"_own.col{1 + axis} - _fixed.col{offset + axis}"
                for axis in range(dimension)
            ]
        )
        for offset in range(1, len(centers) * dimension + 1, dimension)
    )
    return (
        df.selectExpr(
            "*",
            f"inline(array(struct(struct({point_sql}) _own, struct({centers_sql}) _fixed)))",
        )
        .withColumn(output_col, F.expr(f"array({', '.join(distance_exprs)})"))
        .drop("_own", "_fixed")
    )


def aggregate_per_axis(
    df: DataFrame,
    keys: Sequence[str],
    dimension: int,
    *metrics: Column,
    **aggregates: str,
) -> DataFrame:
    """Group by non-null ``keys`` and compute per-axis SQL aggregates of ``v``, plus ``metrics``."""
    if dimension <= MAX_UNROLLED_DIMENSION:
        values = _coordinates_sql("v", dimension)
        vectors = (
            F.expr(
                f"array({', '.join(f'{agg_fn}({value})' for value in values)}) AS {name}"
            )
            for name, agg_fn in aggregates.items()
        )
        return df.groupBy(*keys).agg(*vectors, *metrics)
    sorted_by_axis = F.sort_array(F.collect_list(F.struct("axis", *aggregates)))
    vectors = (
        df.select(*keys, F.posexplode("v").alias("axis", "value"))
        .groupBy(*keys, "axis")
        .agg(
            *(
                F.expr(f"{agg_fn}(value) AS {name}")
                for name, agg_fn in aggregates.items()
            )
        )
        .groupBy(*keys)
        .agg(*(sorted_by_axis[name].alias(name) for name in aggregates))
    )
    return (
        vectors.join(df.groupBy(*keys).agg(*metrics), list(keys))
        if metrics
        else vectors
    )


def compute_bounding_boxes(
    df: DataFrame, keys: Sequence[str], dimension: int, *metrics: Column
) -> DataFrame:
    """Compute each group's bounding box corners, ``low`` and ``high``, plus ``metrics``."""
    return aggregate_per_axis(df, keys, dimension, *metrics, low="min", high="max")


def max_distance_to_box(vector: str, low: str, high: str, dimension: int) -> Column:
    """Return the maximum distance from a point to any point in a bounding box."""
    if dimension > MAX_UNROLLED_DIMENSION:
        diffs = f"{_difference_sql(vector, low)}, {_difference_sql(high, vector)}"
        return F.expr(
            _array_norm_sql(f"zip_with({diffs}, (_down, _up) -> greatest(_down, _up))")
        )
    axes = zip(
        *(_coordinates_sql(name, dimension) for name in (vector, low, high)),
        strict=True,
    )
    return F.expr(
        _unrolled_norm_sql(
            [f"greatest({value} - {a}, {b} - {value})" for value, a, b in axes]
        )
    )


def triangle_upper_bound(path_length: Column) -> Column:
    """Return the triangle inequality bound for a two-segment path, allowing for rounding error."""
    return F.sqrt(F.pow(path_length * (1 + RELATIVE_ERROR) + ABSOLUTE_ERROR, 2))


def grid_cell(vector: str, cell_width: float, dimension: int) -> Column:
    """Return the uniform grid cell containing the point, as a struct with one index per axis."""
    indices = (
        f"least(greatest(floor({value} / {cell_width!r}D), {-MAX_CELL_INDEX}), {MAX_CELL_INDEX}) AS c{axis}"
        for axis, value in enumerate(_coordinates_sql(vector, dimension))
    )
    return F.expr(f"struct({', '.join(indices)})")


def adjacent_cells(cell: str, dimension: int) -> Column:
    """Return an array containing a grid cell and all of its adjacent cells."""
    cells = (
        ", ".join(
            f"{cell}.c{axis} + {offset} AS c{axis}"
            for axis, offset in enumerate(offsets)
        )
        for offsets in itertools.product((-1, 0, 1), repeat=dimension)
    )
    return F.expr("array(" + ", ".join(f"struct({indices})" for indices in cells) + ")")


def is_bounded_cell(cell: str, dimension: int) -> Column:
    """Return false for the outermost grid cells, which extend to infinity."""
    return F.expr(
        " AND ".join(
            f"abs({cell}.c{axis}) < {MAX_CELL_INDEX}" for axis in range(dimension)
        )
    )


def cell_colour(cell: str, period: int, dimension: int) -> Column:
    """Assign one of ``period ** dimension`` colours, repeating every ``period`` cells per axis."""
    digits = (
        f"pmod({cell}.c{axis}, {period}) * {period**axis}" for axis in range(dimension)
    )
    return F.expr(" + ".join(digits))
