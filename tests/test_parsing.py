"""Test that words, numbers and lines are parsed as documented. All test data is synthetic."""

import gzip
from datetime import datetime

from pyspark.sql import functions as F

from ambit.functions.parsing import (
    parse_decimals,
    parse_integer,
    parse_price,
    parse_timestamp,
)
from ambit.functions.text import split_words, utf16_length
from ambit.sources.text import read_lines, read_ordered_lines, store_numbered
from tests.support import create_df, session_settings, collect_tuples


def assert_parses_to(spark, expression, expected: dict) -> None:
    input_df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(collect_tuples(input_df.select("text", expression))) == expected


def test_split_words(spark):
    expected = {
        "": [""],
        " ": [],
        "a b": ["a", "b"],
        " a": ["", "a"],
        "a  b": ["a", "", "b"],
        "a b  ": ["a", "b"],
        "a\tb\t": ["a\tb\t"],
        "a \n": ["a", "\n"],
    }
    assert_parses_to(spark, split_words("text"), expected)


def test_word_length_counts_utf16_units(spark):
    assert_parses_to(
        spark, utf16_length("text"), {"": 0, "é": 1, "é": 2, "a\U0001d400": 3}
    )


def test_parse_integer(spark):
    expected = {"+6": 6, "-0": 0, "0" * 30 + "7": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["2147483648", "6.0", " 6", "6\n", "", "-", "1e3", "٦"])
    assert_parses_to(spark, parse_integer(F.col("text"), "int"), expected)


def test_parse_price(spark):
    expected = {"2": 2.0, "+2.50": 2.5} | dict.fromkeys(
        ["2.", ".5", "1e3", "NaN", "1d", ""]
    )
    assert_parses_to(spark, parse_price(F.col("text")), expected)


def test_parse_timestamp(spark):
    expected = {"2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30)}
    expected |= dict.fromkeys(
        ["2023-02-29 10:00:00", "2024-01-02 24:00:00", "2024-01-02", ""]
    )
    assert_parses_to(spark, parse_timestamp(F.col("text")), expected)


def test_parse_decimals(spark):
    expected = {
        " -3 ,+.5,2.,1.25E+01,,": [-3.0, 0.5, 2.0, 12.5],
        "1," * 20_000: [1.0] * 20_000,
    }
    expected |= dict.fromkeys(["", ",", "1,,2", ",1", "1, ", "NaN", "1f", "0x1p3"])
    expected["1" * 9_000 + "x"] = None
    assert_parses_to(spark, parse_decimals(F.col("text")), expected)


def test_preserves_line_order_across_files_and_splits(spark, tmp_path, tiny_limits):
    large_file_lines = [
        f"line {number}" if number % 7 else "" for number in range(1, 400)
    ]
    (tmp_path / "a.txt").write_text("first\r\n\r\nlast without a break")
    (tmp_path / "b.txt").write_text("\n".join(large_file_lines) + "\n")
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("päcked\n".encode()))
    expected = ["first", "", "last without a break", *large_file_lines, "päcked"]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        numbered_df = store_numbered(read_ordered_lines(spark, str(tmp_path))).drop(
            "file_id"
        )
        assert sorted(collect_tuples(numbered_df)) == list(enumerate(expected, start=1))
        unordered_df = read_lines(spark, str(tmp_path))
        assert sorted(row.line_text for row in unordered_df.collect()) == sorted(
            expected
        )
