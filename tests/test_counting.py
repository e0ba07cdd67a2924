"""Tests for the ranking, basket and sketch operators on skewed inputs."""

import itertools
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ambit.operators.counting import baskets as basket_counts
from ambit.operators.counting import popularity, sketches
from ambit.operators.counting.baskets import find_top_copurchases
from ambit.operators.ordering import with_running_totals, get_top_n_per_group
from ambit.operators.skew import lookup_join
from tests.support import assert_rows_equal, create_df, session_settings, collect_tuples

# Key 0 is the hot key and accounts for most of the rows.
SKEWED_ROWS = [(0 if i % 3 else i % 7, i * 1_000_003 % 997) for i in range(200)]


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_across_range_partitions(spark, tiny_limits, descending):
    df = create_df(spark, "key int, value bigint", SKEWED_ROWS)
    totals_df = with_running_totals(
        df, "value", {"total": F.col("value")}, ["key"], descending
    )
    sign = -1 if descending else 1
    expected = [
        (
            key,
            value,
            sum(v for k, v in SKEWED_ROWS if k == key and sign * v <= sign * value),
        )
        for key, value in SKEWED_ROWS
    ]
    assert_rows_equal(totals_df, expected)


def test_top_n_per_group_above_window_group_limit_threshold(spark):
    df = create_df(spark, "key int, value bigint", SKEWED_ROWS)
    expected = [
        (*row, rank)
        for _, group in itertools.groupby(sorted(SKEWED_ROWS), key=lambda row: row[0])
        for rank, row in enumerate(list(group)[:4], start=1)
    ]
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        assert_rows_equal(get_top_n_per_group(df, ["key"], ["value"], 4), expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_handles_hot_cold_and_unmatched_keys(spark, tiny_limits, how):
    names_by_key = {key: f"key {key}" for key in (0, 1, 2, 3, 99)}
    rows = [*SKEWED_ROWS, (None, 5)]
    joined_df = lookup_join(
        create_df(spark, "key int, value bigint", rows),
        create_df(spark, "key int, name string", names_by_key.items()),
        ["key"],
        how,
    )
    expected_left_rows = [
        (key, value) for key, value in rows if how == "left" or key in names_by_key
    ]
    assert_rows_equal(
        joined_df,
        [(key, value, names_by_key.get(key)) for key, value in expected_left_rows],
    )


@pytest.mark.parametrize("n_wholesalers", [1, 30, 70])
def test_large_baskets_are_not_expanded_into_pairs(
    spark, tiny_limits, monkeypatch, n_wholesalers
):
    def count_pairs_with_size_check(
        encoded_df, sizes, original_fn=basket_counts._count_links
    ):
        assert encoded_df.groupBy("customer_id").count().filter("count > 4").isEmpty()
        return original_fn(encoded_df, sizes)

    monkeypatch.setattr(basket_counts, "_count_links", count_pairs_with_size_check)
    rng = random.Random(n_wholesalers)
    products = [f"P{i}" for i in range(80)]
    baskets = [rng.sample(products, 45) for _ in range(n_wholesalers)]
    baskets += [rng.sample(products[:30], rng.randint(1, 4)) for _ in range(25)]
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )
    ranking = sorted(
        (product, -n, other) for (product, other), n in pair_counts.items()
    )
    expected = [
        (product, rank, other, -n)
        for _, group in itertools.groupby(ranking, key=lambda entry: entry[0])
        for rank, (product, n, other) in enumerate(list(group)[:3], start=1)
    ]
    rows = [
        (product, customer)
        for customer, basket in enumerate(baskets)
        for product in basket
    ]
    purchases_df = create_df(spark, "product string, customer_id bigint", rows)
    assert_rows_equal(find_top_copurchases(purchases_df, 3), expected)


def brute_force_top_copurchases(rows: list[tuple], n: int) -> list[tuple]:
    pairs = {row for row in rows if None not in row}
    baskets = [
        [p for p, c in pairs if c == customer] for customer in {c for _, c in pairs}
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )
    ranking = sorted(
        (product, -count, other) for (product, other), count in pair_counts.items()
    )
    return [
        (product, rank, other, -count)
        for _, group in itertools.groupby(ranking, key=lambda entry: entry[0])
        for rank, (product, count, other) in enumerate(list(group)[:n], start=1)
    ]


def make_random_purchases(n_products: int, basket_sizes: list[int]) -> list[tuple]:
    rng = random.Random(0)
    baskets = [rng.sample(range(n_products), size) for size in basket_sizes]
    return [
        (f"P{code}", customer)
        for customer, basket in enumerate(baskets)
        for code in basket
    ]


def test_large_catalog_pairs_are_counted_without_shuffle(spark, capsys):
    rows = make_random_purchases(400, [40] * 30)
    copurchases_df = find_top_copurchases(
        create_df(spark, "product string, customer_id bigint", rows), 3
    )
    copurchases_df.explain()
    assert not re.search(r"hashpartitioning\(code#\w+, other#", capsys.readouterr().out)
    assert_rows_equal(copurchases_df, brute_force_top_copurchases(rows, 3))


def test_small_catalog_baskets_are_not_replicated(spark):
    encoded_df = spark.range(200_000).selectExpr(
        "id % 20 AS code", "id DIV 10 AS customer_id"
    )
    assert basket_counts._tiling(encoded_df, n_links=2_000_000, tasks=50) == (1, 50)


@pytest.mark.parametrize("tiling", [(1, 3), (3, 2), (5, 1)])
def test_all_tilings_handle_split_baskets_and_edge_case_rows(
    spark, monkeypatch, tiling
):
    monkeypatch.setattr(basket_counts, "BASKET_PART", 4)
    monkeypatch.setattr(basket_counts, "_widest_to_expand", lambda *_: (math.inf, 0))
    monkeypatch.setattr(basket_counts, "_tiling", lambda *_: tiling, raising=False)
    rows = make_random_purchases(30, [1, 2, 3, 4, 5, 9, 17, 30] * 3)
    rows += rows[::3] + [("", customer) for customer in range(30)]
    rows += [
        (None, 7),
        (None, 99),
        (None, None),
        ("P1", None),
        ("P2", None),
        ("unsold", None),
    ]
    purchases_df = create_df(spark, "product string, customer_id bigint", rows)
    assert_rows_equal(
        find_top_copurchases(purchases_df, 40), brute_force_top_copurchases(rows, 40)
    )


def test_popularity_sketches_are_accurate_at_high_cardinality(spark):
    purchases_df = spark.range(1, 300_000).selectExpr(
        "string(floor(log2(id))) AS product",
        "id AS customer_id",
        "explode(array(TIMESTAMP_NTZ '2023-01-05', TIMESTAMP_NTZ '2023-03-05')) AS ts",
    )
    exact_counts = Counter(str(i.bit_length() - 1) for i in range(1, 300_000))
    quarterly_df = sketches.estimate_quarterly_popularity(
        sketches.build_monthly_customer_sketches(purchases_df)
    )
    for result_df in (sketches.estimate_popularity(purchases_df), quarterly_df):
        estimates = dict(
            collect_tuples(result_df.select("product", "popularity_estimate"))
        )
        assert estimates == pytest.approx(dict(exact_counts), rel=0.05, abs=2)


def test_word_sketches_with_more_words_than_counters(spark):
    n = 600_000
    lines_df = spark.range(n, numPartitions=3).selectExpr(
        """CASE WHEN id % 3 = 0 THEN '' WHEN id % 600 = 1 THEN 'often'
                WHEN id % 1500 = 2 THEN 'seldom' ELSE string(id) END AS line_text"""
    )
    exact_counts = Counter(lines_df.toArrow()["line_text"].to_pylist())
    heavy_hitters = dict(
        collect_tuples(sketches.find_heavy_hitters(lines_df, 0.0009).drop("n_words"))
    )
    assert heavy_hitters == pytest.approx(
        {"": exact_counts[""], "often": exact_counts["often"]},
        abs=math.ceil(n / 10_000),
    )
    expected = (n, len(exact_counts), sum(map(len, exact_counts)) / len(exact_counts))
    assert collect_tuples(sketches.estimate_vocabulary(lines_df)) == [
        pytest.approx(expected, rel=0.05)
    ]


def test_summary_counts_scale_shuffle_partitions_with_input_size(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(popularity, "DISTINCT_ROWS_PER_TASK", 20, raising=False)
    rng = random.Random(0)
    column_values = (
        ["a", "A", "all", None],
        ["p", "q", "r", None],
        [*range(40), None],
        [2, 1, 0, None],
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(1_999)] + [
        ("returns", "p", 1, -1)
    ]

    def compute_expected_counts(group_rows: list[tuple]) -> tuple:
        pairs = [
            (p, c)
            for _, p, c, quantity in group_rows
            if (quantity or 0) > 0 and None not in (p, c)
        ]
        keys = pairs, [p for p, _ in pairs], [c for _, c in pairs]
        return len(group_rows), len(pairs), *(len(set(key)) for key in keys)

    expected = [(True, "all", *compute_expected_counts(rows))] + [
        (
            False,
            country,
            *compute_expected_counts([row for row in rows if row[0] == country]),
        )
        for country in ("a", "A", "all", "returns")
    ]
    schema = "country string, product string, customer_id bigint, quantity int"
    counts_df = popularity.compute_summary_counts(create_df(spark, schema, rows))
    counts_df.explain()
    plan = capsys.readouterr().out
    assert_rows_equal(counts_df, expected)
    assert "Expand" not in plan
    partitioning_match = re.search(
        r"hashpartitioning\(product#\d+, customer_id#\d+L, (\d+)\)", plan
    )
    assert int(partitioning_match[1]) >= 100
