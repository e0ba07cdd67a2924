"""Parsing of raw invoice lines: eight comma-separated fields, no header, quoting or trimming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.functions.parsing import (
    prevent_inlining,
    parse_integer,
    parse_price,
    parse_timestamp,
)

# Invoice field names and types, in input order.
INVOICE_FIELDS = {
    "invoice": "string",
    "product": "string",
    "description": "string",
    "quantity": "int",
    "ts": "timestamp_ntz",
    "price": "double",
    "customer_id": "bigint",
    "country": "string",
}
INVOICE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in INVOICE_FIELDS.items())

# Validation errors, in the order they are checked.
ERROR_TYPES = ("bad_shape", "bad_quantity", "bad_customer")


def parse_invoice_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns and record the first validation error in ``fault``.

    ``fault`` is null for valid lines. An unparseable timestamp or price becomes null and does not
    invalidate the line.
    """
    raw_cols = {
        name: F.get("_fields", index) for index, name in enumerate(INVOICE_FIELDS)
    }
    typed_cols = raw_cols | {
        "quantity": parse_integer(raw_cols["quantity"], INVOICE_FIELDS["quantity"]),
        "ts": parse_timestamp(raw_cols["ts"]),
        "price": parse_price(raw_cols["price"]),
        "customer_id": parse_integer(
            raw_cols["customer_id"], INVOICE_FIELDS["customer_id"]
        ),
    }
    bad_shape, bad_quantity, bad_customer = ERROR_TYPES
    validation_error = (
        F.when(F.size("_fields") != len(INVOICE_FIELDS), bad_shape)
        .when(F.isnull("quantity"), bad_quantity)
        .when(F.isnull("customer_id"), bad_customer)
    )
    return (
        lines.withColumn("_fields", prevent_inlining(F.split("line_text", ",")))
        .withColumns(typed_cols)
        .withColumn("fault", validation_error)
        .drop("_fields")
    )


def filter_valid_invoice_lines(lines: DataFrame) -> DataFrame:
    """Parse invoice lines and return only the valid ones."""
    return parse_invoice_lines(lines).filter(F.isnull("fault")).drop("fault")


def validate_invoice_files(lines: DataFrame) -> DataFrame:
    """Report each file's line counts by error type, first invalid line and pass/fail status."""
    return (
        parse_invoice_lines(lines)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(F.col("fault") == error).alias(f"n_{error}")
                for error in ERROR_TYPES
            ),
            F.count_if(F.isnull("fault")).alias("n_good"),
            F.min(F.when(F.isnotnull("fault"), F.col("line_id"))).alias(
                "first_bad_line_id"
            ),
        )
        .withColumn("passed", F.isnull("first_bad_line_id"))
    )
