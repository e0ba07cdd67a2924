"""Readers for lines of text from text files or a Parquet landing table.

A landing table has the columns ``line_id``, ``file_id`` and ``line_text``. Text input is a UTF-8
file, a directory or a glob, and uses each file's URI as its ``file_id``.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.operators.ordering import with_running_totals
from ambit.operators.skew import lookup_join
from ambit.runtime import materialize_as_parquet

FORMATS = ("text", "parquet")
# Start of a Parquet file: the magic bytes, then the first field of a page header or the footer.
PARQUET_MAGIC_PREFIX = "PAR1\x15"


class Input(NamedTuple):
    """An input path and its format, which must be one of ``FORMATS``."""

    path: str
    format: str


# A plain path is read as Parquet if it ends in ``.parquet``, and as text otherwise.
Source = Input | str


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a Parquet table as is, or read text files as lines with a ``place`` sort key.

    Reading a Parquet file as text raises an error rather than returning garbled rows.
    """
    if isinstance(source, str):
        source = Input(
            source, "parquet" if source.rstrip("/").endswith(".parquet") else "text"
        )
    if source.format not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}, not {source.format!r}")
    if source.format == "parquet":
        return spark.read.parquet(source.path)
    file_path = F.col("_metadata.file_path")
    line = F.col("value")
    format_error = F.raise_error(
        F.concat(file_path, F.lit(" is a Parquet file; give its format as parquet"))
    )
    split_key = F.concat(
        file_path, F.lit("\0"), F.lpad("_metadata.file_block_start", 19, "0")
    )
    row_id = F.monotonically_increasing_id()
    return spark.read.text(source.path).select(
        F.struct(split_key.alias("split"), row_id.alias("serial")).alias("place"),
        file_path.alias("file_id"),
        F.when(line.startswith(PARQUET_MAGIC_PREFIX), format_error)
        .otherwise(line)
        .alias("line_text"),
    )


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``file_id`` and ``line_text`` for all lines, including empty ones, in any order."""
    return read_source(spark, source).select("file_id", "line_text")


def read_ordered_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read lines along with their ``line_order`` sort key."""
    lines = read_source(spark, source)
    return lines.select(line_order(lines), "file_id", "line_text")


def line_order(lines: DataFrame) -> Column:
    """Return the sort key for ``lines``: ``line_id`` if present, otherwise ``place``."""
    return F.col("line_id" if "line_id" in lines.columns else "place")


def store_numbered(df: DataFrame, id_offset: int = 0) -> DataFrame:
    """Materialize ``df``, which has one row per input line, and add ``line_id`` if it is missing.

    IDs are consecutive from ``id_offset + 1``, ordered by file name and then by line. Large files
    are still read in parallel: each split is numbered independently, then offset by the line count
    of the preceding splits.
    """
    df = materialize_as_parquet(df)
    if "line_id" in df.columns:
        return df
    df = df.select("*", "place.*").drop("place")
    split_stats = df.groupBy("split").agg(
        F.count("*").alias("n"), F.max("serial").alias("last")
    )
    split_offsets = with_running_totals(
        split_stats, "split", {"lines_so_far": F.col("n")}
    ).selectExpr("split", f"{id_offset} + lines_so_far - last AS shift")
    numbered_df = lookup_join(df, split_offsets, ["split"]).selectExpr(
        "serial + shift AS line_id", "*"
    )
    return numbered_df.drop("split", "serial", "shift")
