"""Reading and validation of points from vector tables and lines of comma-separated numbers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.functions.parsing import prevent_inlining, parse_decimals
from ambit.functions.vectors import is_valid_point
from ambit.operators.ordering import get_top_n_per_group
from ambit.operators.skew import lookup_join
from ambit.runtime import with_min_partitions
from ambit.sources.text import Source, line_order, read_source, store_numbered

NOT_NUMERIC = "not_numeric"
WRONG_DIMENSION = "wrong_dimension"
ERROR_TYPES = (NOT_NUMERIC, WRONG_DIMENSION)


def filter_valid_points(df: DataFrame, dimension: int) -> DataFrame:
    """Return the rows whose ``v`` consists of exactly ``dimension`` finite numbers.

    All geometric operators expect their input to have passed this filter.
    """
    return df.filter(is_valid_point("v", dimension))


def _with_parsed_vector(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the vector ``v``, or null if it is not a list of decimals."""
    return lines.withColumn("v", prevent_inlining(parse_decimals(F.col("line_text"))))


def _with_validation_error(df: DataFrame, dimension: Column) -> DataFrame:
    """Add the validation error as ``fault``, retaining ``line_text`` only for invalid rows."""
    dimension_error = F.when(F.size("v") != dimension, WRONG_DIMENSION)
    df = df.withColumn(
        "fault", F.when(is_valid_point("v"), dimension_error).otherwise(NOT_NUMERIC)
    )
    if "line_text" not in df.columns:
        return df
    return df.withColumn("line_text", F.when(F.isnotnull("fault"), F.col("line_text")))


def parse_point_files(lines: DataFrame, id_offset: int = 0) -> DataFrame:
    """Parse and materialize ordered lines with ``v``, ``dimension`` and ``fault`` (null if valid).

    Each file's dimension is inferred from its first numeric line. Lines without an ID are
    numbered starting at ``id_offset + 1``.
    """
    parsed_df = _with_parsed_vector(lines)
    dimensions = (
        parsed_df.filter(is_valid_point("v"))
        .groupBy("file_id")
        .agg(F.min_by(F.size("v"), line_order(lines)).alias("dimension"))
    )
    joined_df = lookup_join(parsed_df, dimensions, ["file_id"])
    return store_numbered(
        _with_validation_error(joined_df, F.col("dimension")), id_offset
    )


def read_point_set(
    spark: SparkSession, source: Source, dimension: int | None = None
) -> DataFrame:
    """Read a point set with columns ``point_id``, ``v`` and ``fault`` (null if valid).

    ``source`` can be text files, a table of lines or a table with ``point_id`` and ``v``. Lines are
    read once and materialized as vectors. If ``dimension`` is omitted, an extra pass infers the
    most common one.
    """
    df = read_source(spark, source)
    needs_parsing = "v" not in df.columns
    if needs_parsing:
        df = _with_parsed_vector(with_min_partitions(df))
    if dimension is None:
        dimension_counts = (
            df.filter(is_valid_point("v"))
            .groupBy(F.size("v").alias("dimension"))
            .count()
        )
        dimension, _ = dimension_counts.orderBy(
            F.desc("count"), F.desc("dimension")
        ).first() or (0, 0)
    df = _with_validation_error(df, F.lit(dimension))
    return (
        store_numbered(df).withColumnRenamed("line_id", "point_id")
        if needs_parsing
        else df
    )


def validate_point_files(lines: DataFrame, k: int, z: int) -> DataFrame:
    """Report each file's line counts by error type and two warnings for k-center with z outliers.

    The radius search is initialized from the first ``k + z + 1`` points. ``too_short`` flags files
    with fewer points, and ``zero_start`` flags duplicates among them. In either case, the initial
    radius guess is 0.
    """
    min_points = k + z + 1
    parsed_df = parse_point_files(lines)
    is_valid = F.isnull("fault")
    counts = parsed_df.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        F.max("dimension").alias("dimension"),
        F.count_if(F.col("fault") == NOT_NUMERIC).alias("n_not_numeric"),
        F.count_if(F.col("fault") == WRONG_DIMENSION).alias("n_wrong_dimension"),
        F.count_if(is_valid).alias("n_points"),
        F.count_distinct(F.when(is_valid, F.col("v"))).alias("n_distinct_points"),
    )
    zero_start_flags = (
        get_top_n_per_group(
            parsed_df.filter(is_valid), ["file_id"], ["line_id"], min_points
        )
        .groupBy("file_id")
        .agg((F.count_distinct("v") < F.count("*")).alias("zero_start"))
    )
    return (
        counts.withColumn("too_short", F.col("n_points") < min_points)
        .join(zero_start_flags, "file_id", "left")
        .fillna({"zero_start": False})
    )
