"""Build a text report of distinct customers per product from raw invoice lines."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ambit.operators.counting.popularity import (
    ALL_COUNTRIES,
    filter_by_country,
    is_purchase,
    popularity,
    popularity_by_partition,
    popularity_salted,
    get_top_products,
)
from ambit.operators.ordering import with_row_number
from ambit.plans.results import JobResult, write_summary, quarantine_invalid_rows
from ambit.runtime import (
    create_local_df,
    materialize_as_parquet,
    with_min_partitions,
    write_table,
)
from ambit.sources.invoices import ERROR_TYPES, parse_invoice_lines
from ambit.sources.text import Source, read_lines

# Line formats for the full listing and the top-N report.
LISTING_FORMAT = "Product: %s Popularity: %d;"
TOP_FORMAT = "Product %s Popularity %d;"

# Aggregation strategies, each taking purchases and a partition count. All give the same result.
STRATEGIES = {
    "plain": lambda purchases_df, n_partitions: popularity(purchases_df),
    "by_partition": lambda purchases_df, n_partitions: popularity_by_partition(
        purchases_df
    ),
    "salted": popularity_salted,
}
CROSS_CHECK_STRATEGIES = ("by_partition", "salted")


class InvoiceFeed(NamedTuple):
    """Purchases parsed from invoice files, with input and rejected line counts."""

    n_rows: int
    partitions: int
    bought: DataFrame
    rejected: dict[str, int]


def read_feed(
    spark: SparkSession,
    n_partitions: int,
    source: Source,
    output: str,
    country: str = ALL_COUNTRIES,
    strict: bool = False,
) -> InvoiceFeed:
    """Count input lines and extract the required columns of the country's purchases in one pass.

    Invalid lines are quarantined in ``rejected`` under the output directory.
    """
    observation = Observation()
    lines = with_min_partitions(read_lines(spark, source), n_partitions)
    parsed = parse_invoice_lines(
        lines.observe(observation, F.count("*").alias("n_rows"))
    )
    is_invalid = F.isnotnull("fault")
    matches_country = F.lit(country == ALL_COUNTRIES) | (F.col("country") == country)
    raw_cols = [F.when(is_invalid, F.col(name)).alias(name) for name in lines.columns]
    filtered = parsed.filter((is_purchase() & matches_country) | is_invalid)
    staged = materialize_as_parquet(
        filtered.select(*raw_cols, "fault", "country", "product", "customer_id")
    )
    validated = quarantine_invalid_rows(
        staged, lines.columns, ERROR_TYPES, output, strict
    )
    return InvoiceFeed(observation.get["n_rows"], n_partitions, *validated)


def write_report(
    feed: InvoiceFeed,
    top_n: int,
    country: str,
    output: str,
    strategies: Sequence[str] = ("plain",),
) -> JobResult:
    """Write a text ``report`` of the ``top_n`` products by popularity, or of all by name if 0.

    With multiple strategies, the summary counts come first, followed by one section per strategy.
    """
    _validate_options(top_n, strategies)
    rank_col, line_format = (
        ("top_rank", TOP_FORMAT) if top_n else ("list_rank", LISTING_FORMAT)
    )
    listings = []
    for strategy in strategies:
        popularity_df = STRATEGIES[strategy](
            filter_by_country(feed.bought, country), feed.partitions
        )
        counts = write_table(popularity_df, f"{output}/popularity/strategy={strategy}")
        ranked = (
            get_top_products(counts, top_n)
            if top_n
            else with_row_number(counts, "product", rank_col)
        )
        listings.append(ranked.select(F.lit(strategy).alias("strategy"), "*"))
    n_pairs = counts.agg(F.sum("popularity")).first()[0] or 0
    report = reduce(DataFrame.union, listings).withColumns(
        {
            "report_text": F.format_string(line_format, "product", "popularity"),
            "n_rows": F.lit(feed.n_rows).cast("bigint"),
            "n_pairs": F.lit(n_pairs).cast("bigint"),
        }
    )
    metrics = {"Number of rows": feed.n_rows, "Product-Customer Pairs": n_pairs}
    lines = report.selectExpr(
        "strategy AS section", f"{rank_col} AS place", "report_text AS text"
    )
    if len(strategies) > 1:
        lines = lines.union(_build_headings(report.sparkSession, metrics, strategies))
    lines.orderBy("section", "place").select("text").write.text(f"{output}/report")
    return write_summary(report, output, metrics | feed.rejected)


def _build_headings(
    spark: SparkSession, metrics: dict, strategies: Sequence[str]
) -> DataFrame:
    rows = [
        ("", position, f"{label} = {metrics[label]}")
        for position, label in enumerate(metrics)
    ]
    rows += [(strategy, 0, f"{strategy}:") for strategy in strategies]
    records = [dict(zip(("section", "place", "text"), row)) for row in rows]
    return create_local_df(spark, records, "section string, place bigint, text string")


def _validate_options(top_n: int, strategies: Sequence[str]) -> None:
    if top_n < 0:
        raise ValueError("the number of top products must be 0 or more")
    if not strategies or len(STRATEGIES.keys() & strategies) < len(strategies):
        raise ValueError(
            f"strategies must be some of {tuple(STRATEGIES)}, not {strategies!r}"
        )


def run(
    spark: SparkSession,
    n_partitions: int,
    top_n: int,
    country: str,
    source: Source,
    output: str,
    strategies: Sequence[str] = ("plain",),
    strict: bool = False,
) -> JobResult:
    """Run the report for one country, or for ``"all"``, on at least ``n_partitions`` partitions."""
    _validate_options(top_n, strategies)
    feed = read_feed(spark, n_partitions, source, output, country, strict)
    return write_report(feed, top_n, country, output, strategies)


def extract_purchases(invoices: DataFrame, country: str, output: str) -> DataFrame:
    """Write the typed rows with a positive quantity from one country, or from ``"all"``."""
    return write_table(
        filter_by_country(invoices, country).filter("quantity > 0"), output
    )
