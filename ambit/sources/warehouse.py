"""Purchases derived from normalized order tables instead of invoice rows."""

from pyspark.sql import DataFrame


def get_purchases_by_nation(
    line_items: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame
) -> DataFrame:
    """Return ``nation_name``, ``product`` and ``customer_id`` for positive-quantity line items.

    Line items with no matching nation are dropped. Each table is scanned once; Spark broadcasts
    small join sides and splits partitions skewed by a very large order or customer.
    """
    nations = nations.selectExpr("n_nationkey AS nation_id", "n_name AS nation_name")
    customers = customers.selectExpr(
        "c_custkey AS customer_id", "c_nationkey AS nation_id"
    )
    orders = orders.selectExpr("o_orderkey AS order_id", "o_custkey AS customer_id")
    line_items = line_items.filter(
        "l_quantity > 0 AND NOT isnan(l_quantity) AND l_partkey IS NOT NULL"
    )
    line_items = line_items.selectExpr("l_orderkey AS order_id", "l_partkey AS product")

    enriched_orders = orders.join(customers.join(nations, "nation_id"), "customer_id")
    return line_items.join(enriched_orders, "order_id").select(
        "nation_name", "product", "customer_id"
    )
