from pyspark.sql import functions as F

from ambit.llm import marks
from ambit.runtime import materialize_as_parquet, write_table
from tests.support import collect_tuples


def select_row_positions(parquet_df):
    return parquet_df.select("id", marks.row_location(parquet_df))


def test_selects_marked_rows_without_shuffle(spark, capsys):
    df = select_row_positions(
        materialize_as_parquet(spark.range(0, 150_000, numPartitions=2))
    )
    marked_df = df.filter("id % 7 = 0").withColumn("label", F.col("id") % 3)
    ((selected_df, _),) = marks.iter_marked_batches(df, marked_df, "label")
    assert sorted(collect_tuples(selected_df.drop("place"))) == [
        (i, i % 3) for i in range(0, 150_000, 7)
    ]
    selected_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_batch_scans_only_its_own_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(marks, "BROADCAST_BITMAPS", 12)
    df = select_row_positions(
        write_table(spark.range(0, 24, numPartitions=24), f"{tmp_path}/rows")
    )
    marked_df = materialize_as_parquet(df.withColumn("label", F.lit(0)))
    selected_df, batch_marks = next(marks.iter_marked_batches(df, marked_df, "label"))
    ids_in_batch = sorted(collect_tuples(batch_marks.select("id")))
    for file_index, path in enumerate(sorted(tmp_path.glob("rows/*.parquet"))):
        if (file_index,) not in ids_in_batch:
            # Deliberately corrupt files outside the batch so that reading one would fail.
            path.write_bytes(b"no table")
    assert (
        0 < len(ids_in_batch) < 24
        and sorted(collect_tuples(selected_df.select("id"))) == ids_in_batch
    )


def test_row_location_is_none_for_non_parquet_sources(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("a line")
    assert marks.row_location(spark.read.text(str(tmp_path))) is None
    assert marks.row_location(spark.range(3)) is None
