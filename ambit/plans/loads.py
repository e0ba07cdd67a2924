"""Incrementally load input files into typed tables, quarantining invalid lines.

Valid lines, invalid lines and the list of processed files are committed atomically. A rerun, after
an interruption or with new files, therefore ingests only unprocessed files. Line numbering for text
files continues from the highest ``line_id`` of earlier loads, so ids are stable and unique.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.operators.groups import build_keyed_schema
from ambit.operators.ordering import with_row_number
from ambit.plans.results import BadLineError
from ambit.sources.invoices import INVOICE_SCHEMA, parse_invoice_lines
from ambit.sources.points import parse_point_files
from ambit.sources.store import (
    PROCESSED_FILES,
    TableStore,
    TableSpec,
    filter_unprocessed_files,
)
from ambit.sources.text import store_numbered

QUARANTINE = TableSpec(
    "quarantine", "line_id bigint, file_id string, line_text string, fault string"
)
LAST_LINE = TableSpec("last_line", "line_id bigint", replaced=True)


def _get_last_line_id(store: TableStore) -> int:
    return max((row.line_id or 0 for row in store.read(LAST_LINE).collect()), default=0)


def _load(
    parsed: DataFrame,
    valid_df: DataFrame,
    table: TableSpec,
    store: TableStore,
    strict: bool,
) -> DataFrame:
    invalid_df = parsed.filter(F.isnotnull("fault"))
    if strict and (line := invalid_df.orderBy("line_id").first()):
        raise BadLineError(f"{line.fault} in file {line.file_id}: {line.line_text!r}")
    with store.batch() as write:
        loaded = write(table, valid_df)
        rejected = write(QUARANTINE, invalid_df)
        files = loaded.select(F.col("file_id").cast("string")).union(
            rejected.select("file_id")
        )
        write(PROCESSED_FILES, files.distinct())
        line_ids = loaded.select("line_id").union(rejected.select("line_id"))
        line_ids = line_ids.union(store.read(LAST_LINE))
        write(LAST_LINE, line_ids.agg(F.max("line_id").alias("line_id")))
    return store.read(table)


def load_invoices(
    lines: DataFrame, store: TableStore, strict: bool = False
) -> DataFrame:
    """Load whole files of invoice lines and return the typed table.

    A ``strict`` load fails on the first invalid line and commits nothing.
    """
    parsed = parse_invoice_lines(filter_unprocessed_files(store, lines))
    if "line_id" not in lines.columns:
        invalid_text = F.when(F.isnotnull("fault"), F.col("line_text"))
        parsed = store_numbered(
            parsed.withColumn("line_text", invalid_text), _get_last_line_id(store)
        )
    table = TableSpec(
        "invoices", build_keyed_schema(parsed, ["line_id", "file_id"], INVOICE_SCHEMA)
    )
    return _load(parsed, parsed.filter(F.isnull("fault")), table, store, strict)


def load_points(lines: DataFrame, store: TableStore, strict: bool = False) -> DataFrame:
    """Load whole point files and return the vectors, numbered from 1 within each file.

    A ``strict`` load fails on the first invalid line and commits nothing.
    """
    parsed = parse_point_files(
        filter_unprocessed_files(store, lines), _get_last_line_id(store)
    )
    schema = build_keyed_schema(
        parsed, ["line_id", "file_id"], "point_position bigint, v array<double>"
    )
    valid_df = parsed.filter(F.isnull("fault")).select("line_id", "file_id", "v")
    numbered = with_row_number(valid_df, "line_id", "point_position", by=["file_id"])
    return _load(parsed, numbered, TableSpec("points", schema), store, strict)
