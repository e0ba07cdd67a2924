"""Select marked rows from a Parquet table without shuffling it. No Python runs on executors.

Marks are encoded as bitmaps with one bit per stored row. To scale to any number of marks, files are
hashed into batches whose bitmaps can be broadcast, and each batch scans only its own files.
"""

import math
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.runtime import materialize_as_parquet

# Size of a Spark bitmap in bits (4 KB).
BITMAP_ROWS = 32_768
BROADCAST_BITMAPS = 16_384

_IS_MARKED = "getbit(int(conv(hex(substring(bitmap, int(bit div 8) + 1, 1)), 16, 10)), bit % 8) = 1"


def row_location(df: DataFrame) -> Column | None:
    """Return a ``place`` struct (``file`` hash, ``row`` index), or None for non-Parquet input."""
    try:
        metadata = df.metadataColumn("_metadata")
        file_id = F.xxhash64(metadata["file_path"])
        row_index = F.zeroifnull(metadata["row_index"])
        df.select(file_id, row_index)
    except AnalysisException:
        return None
    return F.struct(file_id.alias("file"), row_index.alias("row")).alias("place")


def iter_marked_batches(
    df: DataFrame, marks: DataFrame, label_col: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the rows with a marked ``place`` and the corresponding marks for each batch of files.

    Each row gets the ``label_col`` column of its mark, which should have low cardinality. Rows
    derived from the same stored row share a location and therefore the same marks.
    """
    address_cols = {
        "file": F.col("place.file"),
        "stretch": F.expr(f"place.row div {BITMAP_ROWS}"),
        "bit": F.expr(f"int(place.row % {BITMAP_ROWS})"),
    }
    by_chunk = marks.withColumns(address_cols).groupBy("file", "stretch", label_col)
    bitmaps = materialize_as_parquet(
        by_chunk.agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    n_batches = F.lit(max(math.ceil(2 * bitmaps.count() / BROADCAST_BITMAPS), 1))
    bitmaps = bitmaps.withColumn("portion", F.pmod("file", n_batches))
    for batch_id, count in sorted(bitmaps.groupBy("portion").count().collect()):
        in_batch = F.pmod("place.file", n_batches) == batch_id
        batch_bitmaps = bitmaps.filter(F.col("portion") == batch_id)
        batch_bitmaps = batch_bitmaps.hint(
            "broadcast" if count <= BROADCAST_BITMAPS else "merge"
        )
        joined = (
            df.filter(in_batch)
            .withColumns(address_cols)
            .join(batch_bitmaps, ["file", "stretch"])
        )
        yield joined.filter(_IS_MARKED).select(*df.columns, label_col), marks.filter(
            in_batch
        )
