"""Test that physical plans have the properties needed to scale to large inputs."""

import re
from types import SimpleNamespace

import pytest

from ambit.operators.counting import baskets
from ambit.queries import coverage, geometry, popularity, words
from ambit.runtime import materialize, get_checkpoint_dir
from tests.support import parametrize_queries


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(query) -> str:
        query(spark, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(popularity.product_popularity)
    assert re.search(r"PushedFilters: .*GreaterThan\(quantity,0\)", plan)
    assert "ReadSchema: struct<product:string,quantity:int,customer_id:bigint>" in plan


@parametrize_queries(words.line_word_counts, coverage.uncovered_points)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Arrow|Python", plan_of(query))


def test_each_warehouse_table_is_scanned_once(plan_of, tiny_limits):
    scanned_tables = re.findall(
        r"Location: .*/(\w+)\.parquet", plan_of(popularity.warehouse_top_parts)
    )
    assert sorted(scanned_tables) == ["customer", "lineitem", "nation", "orders"]


def test_greedy_product_cover_materializes_pairs_once(spark, odd_tables, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        baskets,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    assert (
        popularity.greedy_product_cover(spark, odd_tables).count()
        > len(materialized_dfs)
        == 1
    )


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(popularity.country_top_products)
    )


@parametrize_queries(
    popularity.also_bought, geometry.pairwise_distances, coverage.center_closure_impact
)
def test_pairwise_queries_avoid_cartesian_and_nested_loop_joins(plan_of, query):
    assert not re.search("Cartesian|NestedLoop", plan_of(query))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///scratch"
