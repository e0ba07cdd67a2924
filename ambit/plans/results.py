"""Result types and output helpers shared by all report jobs."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ambit.sources.files import write_text


class BadLineError(ValueError):
    """Raised when a job in strict mode encounters an invalid line."""


class JobResult(NamedTuple):
    """A job's result table and the lines of its ``summary.txt``."""

    table: DataFrame
    summary: list[str]


class ValidatedInput(NamedTuple):
    """The valid input rows, and rejected row counts for the job summary."""

    rows: DataFrame
    rejected: dict[str, int]


def write_summary(
    table: DataFrame, output: str, metrics: Mapping[str, object]
) -> JobResult:
    """Write the metrics to ``summary.txt`` under ``output``, one ``label = value`` per line."""
    summary = [f"{label} = {value}" for label, value in metrics.items()]
    write_text(table.sparkSession, f"{output}/summary.txt", summary)
    return JobResult(table, summary)


def quarantine_invalid_rows(
    parsed: DataFrame,
    columns: list[str],
    error_types: Sequence[str],
    output: str,
    strict: bool = False,
) -> ValidatedInput:
    """Write the rows with a ``fault`` to the output's ``rejected`` table, and count them.

    In ``strict`` mode, raise ``BadLineError`` if any rows are rejected.
    """
    observation = Observation()
    count_exprs = (
        F.count_if(F.col("fault") == error).alias(error) for error in error_types
    )
    invalid_df = parsed.filter(F.isnotnull("fault")).select(*columns, "fault")
    invalid_df.observe(observation, *count_exprs).write.parquet(f"{output}/rejected")
    error_counts = {
        f"Rejected as {error}": count
        for error, count in observation.get.items()
        if count
    }
    if strict and error_counts:
        raise BadLineError(
            f"{sum(error_counts.values())} unusable lines; see {output}/rejected"
        )
    total = {"Rejected lines": sum(error_counts.values())}
    return ValidatedInput(parsed.filter(F.isnull("fault")), total | error_counts)
