"""Command-line interface for the end-to-end jobs: ``python -m ambit JOB ARGUMENTS``."""

import argparse
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import SparkSession

from ambit.operators.counting.popularity import purchases
from ambit.plans import (
    adoption,
    coreset_kcenter,
    kcenter,
    loads,
    merges,
    popularity_report,
    withdrawals,
    word_count,
)
from ambit.runtime import create_local_df, new_output_dir
from ambit.sources.files import get_qualified_uri
from ambit.sources.invoices import filter_valid_invoice_lines
from ambit.sources.store import TableStore
from ambit.sources.text import FORMATS, Input, read_lines, read_ordered_lines

Arguments = argparse.Namespace


def _run_popularity(spark: SparkSession, args: Arguments) -> Iterable[str]:
    """Report how many distinct customers bought each product."""
    selected = args.strategy.replace("-", "_")
    strategies = (
        popularity_report.CROSS_CHECK_STRATEGIES if selected == "both" else [selected]
    )
    job_args = args.partitions, args.top, args.country, args.path, args.output
    job = popularity_report.run(spark, *job_args, strategies, args.strict)
    yield from job.summary
    for strategy in strategies if args.top else ():
        if len(strategies) > 1:
            yield f"{strategy}:"
        ranked_df = job.table.filter(job.table.strategy == strategy).orderBy("top_rank")
        yield from (row.report_text for row in ranked_df.toLocalIterator())


def _run_word_count(spark: SparkSession, args: Arguments) -> Iterable[str]:
    """Count every word and summarise the vocabulary."""
    return word_count.run(
        spark, args.partitions, args.path, args.output, args.strategy
    ).summary


def _run_kcenter(spark: SparkSession, args: Arguments) -> Iterable[str]:
    """Solve k-center with outliers directly on all points."""
    return kcenter.solve_dataset(
        spark, args.path, args.k, args.z, args.output, args.dimension, args.strict
    ).summary


def _run_kcenter_per_file(spark: SparkSession, args: Arguments) -> Iterable[str]:
    """Solve k-center with outliers for each point file independently."""
    job = kcenter.solve_each_file(
        spark, args.path, args.k, args.z, args.output, args.strict
    )
    return job.summary


def _run_coreset_kcenter(spark: SparkSession, args: Arguments) -> Iterable[str]:
    """Solve k-center with outliers using one coreset per partition."""
    return coreset_kcenter.run(
        spark,
        args.path,
        args.k,
        args.z,
        args.partitions,
        args.output,
        args.dimension,
        args.strict,
    ).summary


def _run_resumable_kcenter(spark: SparkSession, args: Arguments) -> Iterable[str]:
    """Solve k-center with outliers using one stored coreset per file."""
    return coreset_kcenter.run_resumable(
        spark, args.path, args.k, args.z, args.store, args.dimension, args.strict
    ).summary


def _run_adoption_kcenter(spark: SparkSession, args: Arguments) -> Iterable[str]:
    """Cluster products by their daily adoption curves."""
    return adoption.run(spark, args.invoices, args.k, args.z, args.output).summary


def _run_load(load_fn: Callable, spark: SparkSession, args: Arguments) -> Iterable[str]:
    store = TableStore(spark, args.store)
    loaded_df = load_fn(read_ordered_lines(spark, args.path), store, args.strict)
    yield f"Lines loaded so far = {loaded_df.count()}"
    yield f"Lines in quarantine = {store.read(loads.QUARANTINE).count()}"


def _load_invoices(spark: SparkSession, args: Arguments) -> Iterable[str]:
    """Load new invoice files into a typed table."""
    return _run_load(loads.load_invoices, spark, args)


def _load_points(spark: SparkSession, args: Arguments) -> Iterable[str]:
    """Load new point files into a vector table."""
    return _run_load(loads.load_points, spark, args)


def _merge_popularity(spark: SparkSession, args: Arguments) -> Iterable[str]:
    """Merge invoice files into stored product popularity."""
    store = TableStore(spark, args.store)
    merges.merge_purchases(
        purchases(filter_valid_invoice_lines(read_lines(spark, args.path))), store
    )
    yield f"Products = {store.read(merges.POPULARITY).count()}"


def _merge_word_counts(spark: SparkSession, args: Arguments) -> Iterable[str]:
    """Merge new text files into stored word counts."""
    store = TableStore(spark, args.store)
    merges.merge_text_files(read_lines(spark, args.path), store)
    yield f"Number of distinct words = {store.read(merges.WORD_COUNTS).count()}"


def _add_invoices(spark: SparkSession, args: Arguments) -> Iterable[str]:
    """Add new invoice files to a popularity table that supports retraction."""
    store = TableStore(spark, args.store)
    withdrawals.add_files(read_lines(spark, args.path), store)
    yield f"Products = {store.read(withdrawals.POPULARITY).count()}"


def _retract_invoices(spark: SparkSession, args: Arguments) -> Iterable[str]:
    """Retract invoice files from the popularity table written by add-invoices."""
    store = TableStore(spark, args.store)
    uris = [
        get_qualified_uri(spark, name).replace(":///", ":/", 1) for name in args.files
    ]
    files_df = create_local_df(
        spark, [{"file_id": name} for name in args.files + uris], "file_id string"
    )
    yield f"Files withdrawn = {withdrawals.withdraw_files(files_df, store)}"
    yield f"Products = {store.read(withdrawals.POPULARITY).count()}"


def _int_at_least(min_value: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < min_value:
            raise argparse.ArgumentTypeError(f"must be at least {min_value}")
        return int(text)

    return integer


ARGUMENTS = {
    "path": {"help": "a text file, a folder or glob of them, or a Parquet table"},
    "invoices": {"help": "a Parquet table of typed invoice rows"},
    "files": {
        "nargs": "+",
        "help": "paths of text files, or ids as in the store's seen_files",
    },
    "partitions": {
        "type": _int_at_least(1),
        "help": "how many parts to split the input into",
    },
    "top": {
        "type": _int_at_least(0),
        "help": "how many products to report; 0 lists them all",
    },
    "country": {"help": "a country as written in the invoices, or 'all'"},
    "k": {"type": _int_at_least(1), "help": "the number of centers"},
    "z": {"type": _int_at_least(0), "help": "the number of outliers"},
    "store": {"help": "the folder that keeps the job's tables from run to run"},
    "--output": {"help": "a new folder; default: under spark.ambit.output.dir"},
    "--dimension": {
        "type": _int_at_least(1),
        "help": "default: the commonest, at one more pass",
    },
    "--format": {
        "choices": FORMATS,
        "help": "default: parquet for a path that ends in .parquet",
    },
    "--strategy": {"choices": word_count.STRATEGIES, "default": "plain"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad line and publish nothing",
    },
}

# Per-job overrides of the default argument settings.
ARGUMENT_OVERRIDES = {
    ("popularity", "--strategy"): {"choices": (*word_count.STRATEGIES, "both")}
}

JOBS = {
    "popularity": (
        _run_popularity,
        "partitions top country path --format --strategy --strict --output",
    ),
    "word-count": (_run_word_count, "partitions path --format --strategy --output"),
    "kcenter": (_run_kcenter, "path k z --format --dimension --strict --output"),
    "kcenter-per-file": (_run_kcenter_per_file, "path k z --format --strict --output"),
    "coreset-kcenter": (
        _run_coreset_kcenter,
        "path k z partitions --format --dimension --strict --output",
    ),
    "resumable-kcenter": (
        _run_resumable_kcenter,
        "path k z store --format --dimension --strict",
    ),
    "adoption-kcenter": (_run_adoption_kcenter, "invoices k z --output"),
    "load-invoices": (_load_invoices, "path store --format --strict"),
    "load-points": (_load_points, "path store --format --strict"),
    "merge-popularity": (_merge_popularity, "path store --format"),
    "merge-word-counts": (_merge_word_counts, "path store --format"),
    "add-invoices": (_add_invoices, "path store --format"),
    "withdraw-invoices": (_retract_invoices, "store files"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ambit")
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, (job, arguments) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments.split():
            settings = ARGUMENTS[argument] | ARGUMENT_OVERRIDES.get(
                (name, argument), {}
            )
            subparser.add_argument(argument, **settings)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ambit {args.name}").getOrCreate()
    if getattr(args, "format", None):
        args.path = Input(args.path, args.format)
    if "output" in args:
        args.output = args.output or new_output_dir(spark, args.name)
        print(f"Output = {args.output}")
    for line in args.job(spark, args):
        print(line)
