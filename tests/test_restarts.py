"""Table writes are atomic and idempotent: failures and retries neither lose nor duplicate rows."""

import pytest
from pyspark.sql import functions as F

from ambit.operators.clustering.coreset import coreset_of_files
from ambit.plans import assignments, coreset_kcenter, loads, merges, withdrawals
from ambit.queries.coverage import ASSIGNMENT_MOVES_SQL
from ambit.queries.ingestion import POPULARITY_LOSSES_SQL, WORD_AND_FILE_COUNTS_SQL
from ambit.queries.popularity import PRODUCT_POPULARITY_SQL
from ambit.queries.tables import bought, read_depots, read_pickups, table
from ambit.sources.invoices import validate_invoice_files
from ambit.sources.store import TableStore, TableSpec, _get_snapshot_dirs
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    stop_at_commit,
    collect_tuples,
)

LOAD_JOBS = {"invoice_feed": loads.load_invoices, "point_files": loads.load_points}


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


def test_append_overwrite_and_upsert_across_snapshots(spark, store, monkeypatch):
    monkeypatch.setattr("ambit.sources.store.SNAPSHOT_INTERVAL", 2)
    schema = "name string, n bigint"
    log = TableSpec("log", schema, partitioned_by=("name",))
    latest = TableSpec("last", schema, replaced=True)
    totals = TableSpec("totals", schema, key=("name",))
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [], [("a", 4), ("a", 1)]]
    for batch in batches:
        batch_df = create_df(spark, schema, batch)
        with store.batch() as write:
            write(log, batch_df)
            write(latest, batch_df)
            write(totals, store.plus(totals, batch_df))
    assert_rows_equal(store.read(log), [row for batch in batches for row in batch])
    assert_rows_equal(store.read(latest), batches[-1])
    assert_rows_equal(store.read(totals), [("a", 8), ("b", 1), ("c", 5)])
    assert_rows_equal(store.read(totals, versions=2), [("a", 3), ("b", 1)])
    assert all("version=4" in path for path in store.read(totals).inputFiles())
    scanned_dirs = {
        path.split("store/")[1].rpartition("/")[0]
        for path in store.read(log).inputFiles()
    }
    compacted_dirs = {f"version=3/table=log-merged/name={name}" for name in "abc"}
    assert scanned_dirs == compacted_dirs | {"version=4/table=log/name=a"}


@pytest.mark.parametrize(
    "batches, folders", [(15, 15), (16, 1), (100, 10), (100_000, 25)]
)
def test_log_compaction_limits_directories_scanned(batches, folders):
    assert len(_get_snapshot_dirs(merges.PAIRS, batches)) == folders


def test_withdrawals_are_idempotent_across_failures_and_snapshots(
    spark, odd_tables, store, monkeypatch
):
    monkeypatch.setattr("ambit.sources.store.SNAPSHOT_INTERVAL", 2)
    lines = table(spark, odd_tables, "invoice_feed")
    invalid_files = validate_invoice_files(lines).filter("NOT passed")
    withdrawals.add_files(lines, store)
    with stop_at_commit(1):
        withdrawals.withdraw_files(invalid_files, store)
    assert (
        withdrawals.withdraw_files(invalid_files.orderBy("file_id").limit(1), store)
        == 1
    )
    assert (
        withdrawals.withdraw_files(invalid_files.union(invalid_files), store)
        == invalid_files.count() - 1
    )
    withdrawals.add_files(lines, store)
    assert_matches_sql(
        withdrawals.get_popularity_losses(store, 1), POPULARITY_LOSSES_SQL, odd_tables
    )
    assert collect_tuples(store.read(withdrawals.POPULARITY)) == [("A", 1)]


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_every_line_is_loaded_or_quarantined_once(spark, odd_tables, store, name):
    lines = table(spark, odd_tables, name)
    LOAD_JOBS[name](lines.filter("file_id % 2 = 0"), store)
    with stop_at_commit(1):
        LOAD_JOBS[name](lines, store)
    LOAD_JOBS[name](lines, store)
    loaded = LOAD_JOBS[name](lines, store)
    rejected = store.read(loads.QUARANTINE)
    assert loaded.count() + rejected.count() == lines.count()
    unmatched = lines.join(loaded, "line_id", "left_anti").select(
        "line_id", "line_text"
    )
    assert_rows_equal(
        rejected.filter("fault IS NOT NULL").select(*unmatched.columns),
        collect_tuples(unmatched),
    )


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_strict_load_is_atomic(spark, odd_tables, store, tmp_path, name):
    lines = table(spark, odd_tables, name)
    with pytest.raises(loads.BadLineError):
        LOAD_JOBS[name](lines, store, strict=True)
    assert store.versions() == 0
    loaded = LOAD_JOBS[name](lines, TableStore(spark, f"{tmp_path}/lenient"))
    valid_lines = lines.join(loaded, "line_id", "left_semi")
    assert (
        LOAD_JOBS[name](valid_lines, store, strict=True).count()
        == valid_lines.count()
        > 0
    )


def test_popularity_merge_is_atomic_and_idempotent(spark, odd_tables, store):
    first_batch, second_batch = (
        bought(spark, odd_tables).filter(f"quantity {cond}") for cond in ("< 5", "> 1")
    )
    merges.merge_purchases(first_batch, store)
    rows_before = collect_tuples(store.read(merges.POPULARITY))
    with stop_at_commit(1):
        merges.merge_purchases(second_batch, store)
    assert_rows_equal(store.read(merges.POPULARITY), rows_before)
    merges.merge_purchases(second_batch, store)
    merges.merge_purchases(second_batch, store)
    assert_matches_sql(
        store.read(merges.POPULARITY), PRODUCT_POPULARITY_SQL, odd_tables
    )
    assert {
        row.outcome for row in merges.get_popularity_changes(store, 2).collect()
    } == {"unchanged"}


def test_word_count_merge_is_idempotent_after_failure(spark, odd_tables, store):
    lines = table(spark, odd_tables, "text_lines")
    merges.merge_text_files(lines.filter("file_id % 2 = 0"), store)
    with stop_at_commit(1):
        merges.merge_text_files(lines, store)
    merges.merge_text_files(lines, store)
    merges.merge_text_files(lines, store)
    assert_matches_sql(
        store.read(merges.WORD_COUNTS), WORD_AND_FILE_COUNTS_SQL, odd_tables
    )


def test_only_missing_coresets_are_built(spark, odd_tables, store, monkeypatch):
    points = read_pickups(spark, odd_tables)
    file_counts = []

    def coreset_spy(df, size):
        file_counts.append(df.agg(F.count_distinct("file_id")).first()[0])
        return coreset_of_files(df, size)

    with stop_at_commit(1):
        coreset_kcenter.store_file_coresets(points, 20, store, files_per_commit=3)
    monkeypatch.setattr(coreset_kcenter, "coreset_of_files", coreset_spy)
    coreset_kcenter.store_file_coresets(points, 20, store)
    stored_coresets = coreset_kcenter.store_file_coresets(points, 20, store)
    assert file_counts == [1]
    assert_rows_equal(stored_coresets, collect_tuples(coreset_of_files(points, 20)))
    with pytest.raises(ValueError, match="another size"):
        coreset_kcenter.store_file_coresets(points, 21, store)


def test_switch_plan_is_idempotent(spark, odd_tables, store):
    current, proposed = (
        read_depots(spark, odd_tables, name) for name in ("current", "proposed")
    )
    assignments.assign_points(read_pickups(spark, odd_tables), current, store)
    assignments.switch_plan(proposed, store)
    first_result = collect_tuples(store.read(assignments.ASSIGNMENTS))
    assignments.switch_plan(proposed, store)
    assert_rows_equal(store.read(assignments.ASSIGNMENTS), first_result)
    assert_matches_sql(
        assignments.summarize_reassignments(store), ASSIGNMENT_MOVES_SQL, odd_tables
    )
