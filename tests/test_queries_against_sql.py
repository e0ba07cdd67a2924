"""Test that every query expressible in SQL exactly matches its reference SQL result."""

from ambit.queries import (
    clustering,
    coverage,
    geometry,
    ingestion,
    popularity,
    streams,
    words,
)
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql, parametrize_queries

REFERENCE_SQL = {
    popularity.popularity_listing_job: popularity.POPULARITY_LISTING_SQL,
    popularity.popularity_top_job: popularity.POPULARITY_TOP_SQL,
    popularity.popularity_strategies_job: popularity.POPULARITY_BY_STRATEGY_SQL,
    popularity.purchases_in_country: popularity.PURCHASES_IN_COUNTRY_SQL,
    popularity.product_customer_pairs: popularity.PRODUCT_CUSTOMER_PAIRS_SQL,
    popularity.product_popularity: popularity.PRODUCT_POPULARITY_SQL,
    popularity.popularity_by_partition: popularity.PRODUCT_POPULARITY_SQL,
    popularity.popularity_salted: popularity.PRODUCT_POPULARITY_SQL,
    popularity.warehouse_top_parts: popularity.WAREHOUSE_TOP_PARTS_SQL,
    popularity.country_top_products: popularity.COUNTRY_TOP_PRODUCTS_SQL,
    popularity.popularity_totals: popularity.POPULARITY_TOTALS_SQL,
    popularity.monthly_top_products: popularity.MONTHLY_TOP_PRODUCTS_SQL,
    popularity.rolling_popularity: popularity.ROLLING_POPULARITY_SQL,
    popularity.product_reach_growth: popularity.PRODUCT_REACH_GROWTH_SQL,
    popularity.popularity_net_of_returns: popularity.POPULARITY_NET_OF_RETURNS_SQL,
    popularity.popularity_distribution: popularity.POPULARITY_DISTRIBUTION_SQL,
    popularity.customer_breadth: popularity.CUSTOMER_BREADTH_SQL,
    popularity.also_bought: popularity.ALSO_BOUGHT_SQL,
    popularity.description_word_popularity: popularity.DESCRIPTION_WORD_POPULARITY_SQL,
    words.word_count_job: words.VOCABULARY_SUMMARY_SQL,
    words.word_counts: words.WORD_COUNTS_SQL,
    words.word_count_by_partition: words.WORD_COUNTS_SQL,
    words.word_count_salted: words.WORD_COUNTS_SQL,
    words.line_word_counts: words.LINE_WORD_COUNTS_SQL,
    words.top_words: words.TOP_WORDS_SQL,
    words.document_word_summary: words.DOCUMENT_WORD_SUMMARY_SQL,
    words.file_vocabulary: words.FILE_VOCABULARY_SQL,
    words.word_length_profile: words.WORD_LENGTH_PROFILE_SQL,
    ingestion.invoice_feed_check: ingestion.INVOICE_FEED_CHECK_SQL,
    ingestion.invoice_feed_load: ingestion.LOADED_INVOICES_SQL,
    ingestion.point_files_check: ingestion.POINT_FILES_CHECK_SQL,
    ingestion.point_files_load: ingestion.LOADED_POINTS_SQL,
    ingestion.popularity_merge: ingestion.POPULARITY_CHANGES_SQL,
    ingestion.popularity_withdrawal_job: ingestion.POPULARITY_LOSSES_SQL,
    ingestion.word_count_merge: ingestion.WORD_AND_FILE_COUNTS_SQL,
    geometry.pairwise_distances: geometry.PAIRWISE_DISTANCES_SQL,
    geometry.radius_pairs: geometry.RADIUS_PAIRS_SQL,
    geometry.ball_weights: geometry.BALL_WEIGHTS_SQL,
    geometry.densest_ball_by_day: geometry.DENSEST_BALL_BY_DAY_SQL,
    geometry.isolated_points: geometry.ISOLATED_POINTS_SQL,
    geometry.point_diameter: geometry.POINT_DIAMETER_SQL,
    coverage.nearest_center: coverage.NEAREST_CENTER_SQL,
    coverage.uncovered_points: coverage.UNCOVERED_POINTS_SQL,
    coverage.center_weights: coverage.CENTER_WEIGHTS_SQL,
    coverage.kcenter_objective: coverage.KCENTER_OBJECTIVE_SQL,
    coverage.daily_plan_objective: coverage.DAILY_PLAN_OBJECTIVE_SQL,
    coverage.outlier_points: coverage.OUTLIER_POINTS_SQL,
    coverage.cluster_profile: coverage.CLUSTER_PROFILE_SQL,
    coverage.cluster_recenter: coverage.CLUSTER_RECENTER_SQL,
    coverage.center_closure_impact: coverage.CENTER_CLOSURE_IMPACT_SQL,
    coverage.next_center_site: coverage.NEXT_CENTER_SITE_SQL,
    coverage.solution_diameter: coverage.SOLUTION_DIAMETER_SQL,
    coverage.assignment_refresh: coverage.ASSIGNMENT_MOVES_SQL,
    clustering.radius_search_start: clustering.RADIUS_SEARCH_START_SQL,
    streams.stream_popularity: streams.COUNTRY_POPULARITY_SQL,
    streams.stream_new_pairs: popularity.PRODUCT_CUSTOMER_PAIRS_SQL,
    streams.stream_daily_popularity: streams.DAILY_POPULARITY_SQL,
    streams.stream_word_counts: streams.WORD_AND_LINE_COUNTS_SQL,
    streams.stream_center_load: streams.HOURLY_LOAD_SQL,
    streams.stream_outlier_alerts: streams.OUTLIER_ALERTS_SQL,
    streams.stream_objective: streams.PLAN_OBJECTIVES_SQL,
}

# These queries use a different code path when a table, group or lookup exceeds its size limit.
LARGE_PATH_QUERIES = [
    popularity.popularity_listing_job,
    popularity.monthly_top_products,
    popularity.popularity_distribution,
    popularity.customer_breadth,
    popularity.also_bought,
    words.file_vocabulary,
    ingestion.point_files_load,
    ingestion.popularity_merge,
    geometry.pairwise_distances,
    geometry.radius_pairs,
    geometry.ball_weights,
    geometry.densest_ball_by_day,
    geometry.isolated_points,
    coverage.daily_plan_objective,
    coverage.cluster_profile,
    coverage.cluster_recenter,
    coverage.next_center_site,
    clustering.radius_search_start,
]

DEPOT_PLAN_QUERIES = [
    query for query in REFERENCE_SQL if "depot_plans" in REFERENCE_SQL[query]
]


@parametrize_queries(*REFERENCE_SQL)
def test_matches_sql(answer, data_dir, query):
    assert_matches_sql(answer, REFERENCE_SQL[query], data_dir)


@parametrize_queries(*LARGE_PATH_QUERIES)
def test_matches_sql_above_size_limits(spark, odd_tables, tiny_limits, query):
    assert_matches_sql(query(spark, odd_tables), REFERENCE_SQL[query], odd_tables)


@parametrize_queries(coverage.outlier_points, coverage.center_closure_impact)
def test_matches_sql_when_centers_exceed_broadcast_limit(
    spark, odd_tables, monkeypatch, query
):
    monkeypatch.setattr("ambit.operators.spatial.assignment.BROADCAST_CENTERS", 6)
    assert_matches_sql(query(spark, odd_tables), REFERENCE_SQL[query], odd_tables)


@parametrize_queries(*DEPOT_PLAN_QUERIES)
def test_matches_sql_without_centers(spark, tmp_path, query):
    tables_dir = write_edge_case_tables(tmp_path, n_rows=0, keep=["pickups"])
    assert_matches_sql(query(spark, tables_dir), REFERENCE_SQL[query], tables_dir)
