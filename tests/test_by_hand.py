"""Test queries on small synthetic tables against hand-computed expected results."""

from datetime import date, datetime

import pytest

from ambit.queries import coverage, geometry, popularity, words
from tests.support import assert_rows_equal, create_df

JANUARY = datetime(2023, 1, 10)
FEBRUARY = datetime(2023, 2, 14)
FAR_READING = [3.0, 0.0, 0.0, 0.0, 0.0, 0.0, 4.0]
TABLES = {
    "invoice_rows": (
        "product string, customer_id bigint, quantity int, ts timestamp_ntz, country string",
        [
            ("MUG", 1, 2, JANUARY, "North"),
            ("MUG", 1, 1, FEBRUARY, "North"),
            ("MUG", 2, 1, JANUARY, "North"),
            ("MUG", 3, 4, FEBRUARY, "South"),
            ("CUP", 1, 1, JANUARY, "North"),
            ("CUP", 3, 1, FEBRUARY, "South"),
            ("CUP", 3, -1, FEBRUARY, "South"),
            ("JUG", 2, 1, FEBRUARY, "North"),
            ("JUG", None, 5, JANUARY, "South"),
        ],
    ),
    "text_lines": (
        "line_id bigint, file_id bigint, line_text string",
        [(1, 1, "to be  to "), (2, 1, ""), (3, 2, "be"), (4, 2, "  ")],
    ),
    "pickups": (
        "point_id bigint, v array<double>",
        [
            (1, [0.0, 0.0]),
            (2, [0.0, 0.0]),
            (3, [3.0, 4.0]),
            (4, [12.0, 0.0]),
            (5, [1.0]),
        ],
    ),
    "sensor_points": (
        "point_id bigint, v array<double>",
        [
            (1, [0.0] * 7),
            (2, FAR_READING),
            (3, FAR_READING),
            (4, [1.0] * 7),
            (5, [99.0]),
        ],
    ),
    "depot_plans": (
        "center_id bigint, plan_name string, v array<double>",
        [
            (7, "stands", [0.0, 0.0]),
            (8, "stands", [6.0, 0.0]),
            (9, "current", [0.0, 0.0]),
        ],
    ),
}

EXPECTED = {
    popularity.product_popularity: [("MUG", 3), ("CUP", 2), ("JUG", 1)],
    popularity.product_customer_pairs: [
        ("MUG", 1),
        ("MUG", 2),
        ("MUG", 3),
        ("CUP", 1),
        ("CUP", 3),
        ("JUG", 2),
    ],
    popularity.country_top_products: [
        ("North", 1, "MUG", 2),
        ("North", 2, "CUP", 1),
        ("North", 3, "JUG", 1),
        ("South", 1, "CUP", 1),
        ("South", 2, "MUG", 1),
    ],
    popularity.popularity_totals: [
        (False, "North", 5, 5, 4, 3, 2),
        (False, "South", 4, 2, 2, 2, 1),
        (True, "all", 9, 7, 6, 3, 3),
    ],
    popularity.product_reach_growth: [
        ("MUG", date(2023, 1, 1), 2, 0, 2),
        ("MUG", date(2023, 2, 1), 1, 1, 3),
        ("CUP", date(2023, 1, 1), 1, 0, 1),
        ("CUP", date(2023, 2, 1), 1, 0, 2),
        ("JUG", date(2023, 2, 1), 1, 0, 1),
    ],
    popularity.also_bought: [
        ("MUG", 1, "CUP", 2),
        ("MUG", 2, "JUG", 1),
        ("CUP", 1, "MUG", 2),
        ("JUG", 1, "MUG", 1),
    ],
    popularity.monthly_top_products: [
        (date(2023, 1, 1), 1, "MUG", 2, None, None),
        (date(2023, 1, 1), 2, "CUP", 1, None, None),
        (date(2023, 2, 1), 1, "MUG", 2, 1, 2),
        (date(2023, 2, 1), 2, "CUP", 1, 2, 1),
        (date(2023, 2, 1), 3, "JUG", 1, None, None),
    ],
    popularity.popularity_net_of_returns: [("MUG", 3, 3), ("CUP", 2, 1), ("JUG", 1, 1)],
    popularity.popularity_distribution: [
        (3, 1, 1, 3 / 6),
        (2, 1, 2, 5 / 6),
        (1, 1, 3, 1.0),
    ],
    popularity.customer_breadth: [(1, 2, 2.5, 0), (2, 2, 2.0, 1), (3, 2, 2.5, 0)],
    words.word_counts: [("to", 2), ("be", 2), ("", 2)],
    words.line_word_counts: [
        (1, "to", 2),
        (1, "be", 1),
        (1, "", 1),
        (2, "", 1),
        (3, "be", 1),
    ],
    words.word_count_job: [(4, 3, 1)],
    words.top_words: [(1, "", 2, 1 / 3), (2, "be", 2, 2 / 3), (3, "to", 2, 1.0)],
    words.file_vocabulary: [(1, 2, 5, 3, 3, 3), (2, 2, 1, 1, 0, 3)],
    words.word_length_profile: [(0, 1, 2, 0), (2, 2, 4, 0)],
    geometry.point_diameter: [(5.0, 1, 2, 4)],
    geometry.ball_weights: [(1, 2), (2, 2), (3, 1), (4, 1)],
    coverage.nearest_center: [(1, 7, 0.0), (2, 7, 0.0), (3, 7, 5.0), (4, 8, 6.0)],
    coverage.uncovered_points: [(3, [3.0, 4.0]), (4, [12.0, 0.0])],
    coverage.outlier_points: [
        (1, 4, 9, 12.0),
        (2, 3, 9, 5.0),
        (3, 1, 9, 0.0),
        (4, 2, 9, 0.0),
    ],
    coverage.center_weights: [(7, "stands", 3), (8, "stands", 1), (9, "current", 4)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("by_hand")
    for name, (schema, rows) in TABLES.items():
        create_df(spark, schema, rows).coalesce(1).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    return str(tables_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tables, query):
    assert_rows_equal(query(spark, tables), EXPECTED[query])
