"""End-to-end CLI tests, from input text files to output reports. All test data is synthetic."""

from pathlib import Path

import pytest

from ambit.cli import main
from ambit.runtime import OUTPUT_DIR_CONFIG_KEY, get_checkpoint_dir
from tests import brute_force as brute
from tests.support import (
    collect_dicts,
    session_settings,
    stop_at_commit,
    collect_tuples,
)

INVOICES = """\
1,B7,MUG,2,2024-01-02 10:00:00,1.5,11,Orsenia
1,A1,CUP,1,2024-01-02 10:00:00,1.5,11,Orsenia
2,B7,MUG,+6,2024-01-03 10:00:00,1.5,012,Orsenia
3,B7,MUG,4,2024-01-04 10:00:00,1.5,12,Orsenia
R4,C3,JUG,-1,2024-01-04 11:00:00,3,12,Orsenia
5,C3,JUG,1,not a time,n/a,13,Pelloria

6,A1,CUP, BOXED,1,2024-01-05 10:00:00,1.5,14,Orsenia
"""
POINTS = [
    (0, 0),
    (10, 0),
    (0, 1),
    (1, 0),
    (10, 1),
    (50, 50),
    (11, 0),
    (0, 10),
    (1, 10),
    (0, 11),
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a job runner that maps uppercase arguments (IN, OUT) to temp paths and parses stdout into a dict."""

    def run_job(command: str, files: dict[str, str]) -> dict[str, str]:
        (tmp_path / "IN").mkdir(exist_ok=True)
        for name, text in files.items():
            (tmp_path / "IN" / name).write_text(text, encoding="utf-8")
        main([str(tmp_path / arg) if arg.isupper() else arg for arg in command.split()])
        return dict(
            line.partition(" = ")[::2] for line in capsys.readouterr().out.splitlines()
        )

    return run_job


def format_points(points) -> str:
    return "".join(",".join(map(str, point)) + "\n" for point in points)


def read_output_lines(output_dir: Path) -> list[str]:
    return "".join(
        part_file.read_text() for part_file in sorted(output_dir.glob("part-*"))
    ).splitlines()


def test_popularity_listing(spark, run, tmp_path):
    run("popularity 4 0 Orsenia IN --output OUT", {"day.csv": INVOICES})
    summary = (tmp_path / "OUT/summary.txt").read_text()
    assert summary.splitlines() == [
        "Number of rows = 8",
        "Product-Customer Pairs = 3",
        "Rejected lines = 2",
        "Rejected as bad_shape = 2",
    ]
    report = read_output_lines(tmp_path / "OUT/report")
    assert report == ["Product: A1 Popularity: 1;", "Product: B7 Popularity: 2;"]
    rejected_df = spark.read.parquet(f"{tmp_path}/OUT/rejected").select(
        "line_text", "fault"
    )
    assert sorted(collect_tuples(rejected_df)) == [
        (line, "bad_shape") for line in INVOICES.splitlines()[-2:]
    ]


def test_popularity_top_n(run):
    output = run("popularity 1 2 all IN", {"day.csv": INVOICES})
    assert output["Product-Customer Pairs"] == "4"
    assert list(output)[-2:] == ["Product B7 Popularity 2;", "Product A1 Popularity 1;"]


@pytest.mark.parametrize("strategy", ["plain", "salted", "by-partition"])
def test_word_count(spark, run, tmp_path, strategy):
    text = "la città la \n\n   \nlontanissima"
    output = run(
        f"word-count 3 IN --strategy {strategy} --output OUT", {"verse.txt": text}
    )
    assert list(output.values())[1:] == ["4", "4", "4"]
    counts = dict(collect_tuples(spark.read.parquet(f"{tmp_path}/OUT/counts")))
    assert counts == {"la": 2, "città": 1, "": 1, "lontanissima": 1}


def test_kcenter(spark, run, tmp_path):
    files = {
        "a.csv": "x,y\n" + format_points(POINTS[:4]),
        "b.csv": format_points([(1, 2, 3), *POINTS[4:]]),
    }
    output = run("kcenter IN 3 1 --output OUT", files)
    assert output["Number of points"] == "10"
    guesses = brute.guesses(POINTS, [1] * 10, 3, 1)
    objective = brute.compute_objective(
        POINTS, [POINTS[index] for index in guesses[-1].chosen], 1
    )
    labels = ("Initial guess", "Final guess", "Number of guesses", "Objective function")
    assert [float(output[label]) for label in labels] == [
        *brute.summarize_search(guesses),
        objective,
    ]
    assert "Time of solver (ms)" in output
    assert spark.read.parquet(f"{tmp_path}/OUT/rejected").count() == 2
    centers = (
        spark.read.parquet(f"{tmp_path}/OUT/centers").orderBy("center_rank").collect()
    )
    assert [tuple(row.v) for row in centers] == [
        POINTS[index] for index in guesses[-1].chosen
    ]


def test_kcenter_per_file(spark, run, tmp_path):
    files = {
        "flat.csv": format_points(POINTS),
        "line.csv": "oops\n1\n2\n4\n8\n16\n",
        "none.csv": "x\n",
    }
    assert run("kcenter-per-file IN 2 1 --output OUT", files)["Files solved"] == "2"
    centers_df = spark.read.parquet(f"{tmp_path}/OUT/centers").orderBy(
        "file_id", "center_rank"
    )
    expected = [
        list(points[index])
        for points in (POINTS, [[1], [2], [4], [8], [16]])
        for index in brute.guesses(points, [1] * len(points), 2, 1)[-1].chosen
    ]
    assert [row.v for row in centers_df.collect()] == expected


@pytest.mark.parametrize("n_parts", [1, 4, 50])
def test_coreset_kcenter_handles_small_and_empty_partitions(
    spark, run, tmp_path, n_parts
):
    output = run(
        f"coreset-kcenter IN 3 1 {n_parts} --output OUT",
        {"p.csv": format_points(POINTS)},
    )
    centers = [row.v for row in spark.read.parquet(f"{tmp_path}/OUT/centers").collect()]
    objective = float(output["Objective function"])
    assert (
        objective
        == brute.compute_objective(POINTS, centers, 1)
        <= 24 * brute.optimum(POINTS, 3, 1)
    )
    assert (
        sum(
            row.weight
            for row in spark.read.parquet(f"{tmp_path}/OUT/coreset").collect()
        )
        == 10
    )
    phases = ("reading", "coreset", "solver", "scoring")
    assert all(output[f"Time of {phase} (ms)"].isdigit() for phase in phases)


def test_resumable_kcenter_ingests_new_file_after_crash(run, tmp_path):
    first_run = run(
        "resumable-kcenter IN 3 1 STORE", {"a.csv": format_points(POINTS[:6])}
    )
    with stop_at_commit(1):
        run("resumable-kcenter IN 3 1 STORE", {"b.csv": format_points(POINTS[6:])})
    resumed_run = run("resumable-kcenter IN 3 1 STORE", {})
    assert "Coreset size = 10" in (tmp_path / "STORE/runs/2/summary.txt").read_text()
    assert (first_run["Number of points"], first_run["Coreset size"]) == ("6", "5")
    assert (resumed_run["Number of points"], resumed_run["Coreset size"]) == (
        "10",
        "10",
    )


@pytest.mark.parametrize(
    "job, text, once, twice",
    [
        ("load-invoices", INVOICES, ["6", "2"], ["12", "4"]),
        ("load-points", "x,y\n1,2\n3,4\n", ["2", "1"], ["4", "2"]),
        ("merge-popularity", INVOICES, ["3"], ["3"]),
        ("merge-word-counts", "a b a\n", ["2"], ["2"]),
    ],
    ids=lambda value: value if isinstance(value, str) and "\n" not in value else "",
)
def test_incremental_load_ingests_only_new_files(run, job, text, once, twice):
    assert list(run(f"{job} IN STORE", {"m.txt": text}).values()) == once
    assert list(run(f"{job} IN STORE", {"a.txt": text}).values()) == twice


def test_popularity_report_labels_results_by_strategy(run, tmp_path):
    run("popularity 4 0 Orsenia IN --strategy both --output OUT", {"day.csv": INVOICES})
    product_lines = ["Product: A1 Popularity: 1;", "Product: B7 Popularity: 2;"]
    header = ["Number of rows = 8", "Product-Customer Pairs = 3"]
    expected = [*header, "by_partition:", *product_lines, "salted:", *product_lines]
    assert read_output_lines(tmp_path / "OUT/report") == expected
    assert "Product B7 Popularity 2;" in run(
        "popularity 4 1 all IN --strategy by-partition", {}
    )


@pytest.mark.parametrize(
    "job, text",
    [("load-invoices", INVOICES), ("load-points", "x\n1,2\n3,4\n")],
    ids=["invoices", "points"],
)
def test_line_ids_are_unique_and_stable_across_loads(spark, run, tmp_path, job, text):
    (tmp_path / "LATER").mkdir()
    (tmp_path / "LATER/m.txt").write_text(text)
    run(f"{job} IN STORE", {"m.txt": text})
    run(f"{job} IN STORE", {"a.txt": text})
    run(f"{job} LATER STORE", {})
    path_glob = (
        f"{tmp_path}/STORE/version=*/table={{{job.removeprefix('load-')},quarantine}}"
    )
    lines_df = spark.read.schema("line_id bigint, file_id string").parquet(path_glob)
    expected_files = [
        name
        for name in ("IN/m.txt", "IN/a.txt", "LATER/m.txt")
        for _ in text.splitlines()
    ]
    actual = [
        (line_id, uri.split(f"{tmp_path.name}/")[1])
        for line_id, uri in sorted(collect_tuples(lines_df))
    ]
    assert actual == list(enumerate(expected_files, start=1))


def test_resumed_run_matches_fresh_run_when_new_file_sorts_first(spark, run, tmp_path):
    near_points = [(0, 0), (0, 1), (1, 0), (2, 2)]
    far_points = [(900, 0), (900, 1), (901, 0), (902, 2)]
    run("resumable-kcenter IN 2 0 STORE", {"m.txt": format_points(near_points)})
    run("resumable-kcenter IN 2 0 STORE", {"a.txt": "x\n" + format_points(far_points)})
    run("resumable-kcenter IN 2 0 FRESH", {})
    resumed_path, fresh_path = (
        f"{tmp_path}/{name}/report" for name in ("STORE/runs/1", "FRESH/runs/0")
    )
    (row,) = collect_dicts(spark.read.parquet(resumed_path))
    assert [row] == collect_dicts(spark.read.parquet(fresh_path)) and row[
        "center_ids"
    ] == [3, 7]


@pytest.mark.parametrize(
    "command, text, n_kept",
    [
        ("popularity 2 0 Pelloria IN", INVOICES, 1),
        ("coreset-kcenter IN 3 1 2", format_points(POINTS) + "x\n1\n", 10),
    ],
    ids=["popularity", "coreset"],
)
def test_filtered_input_is_materialized_once_with_raw_text_only_for_rejects(
    spark, run, tmp_path, command, text, n_kept
):
    scratch_dir = Path(get_checkpoint_dir(spark).removeprefix("file:")) / "ambit"
    existing_paths = set(scratch_dir.glob("*"))
    run(command, {"day.txt": text})
    (materialized_path,) = set(scratch_dir.glob("*")) - existing_paths
    rows = spark.read.parquet(str(materialized_path)).collect()
    assert [row.line_text for row in rows if not row.fault] == [None] * n_kept
    assert sorted(row.line_text for row in rows if row.fault) == sorted(
        text.splitlines()[-2:]
    )


def test_truncated_first_line_is_rejected_and_counted(run, tmp_path):
    output = run("kcenter IN 3 1", {"p.csv": "40.7\n" + format_points(POINTS)})
    assert (output["Number of points"], output["Rejected as wrong_dimension"]) == (
        "10",
        "1",
    )


@pytest.mark.parametrize(
    "command",
    [
        "popularity 1 0 all IN",
        "kcenter IN 1 0",
        "kcenter-per-file IN 1 0",
        "coreset-kcenter IN 1 0 1",
    ],
)
def test_strict_mode_fails_without_report_on_malformed_line(run, tmp_path, command):
    with pytest.raises(ValueError, match="unusable lines"):
        run(f"{command} --strict --output OUT", {"p.csv": "1,2\nx\n"})
    assert [path.name for path in (tmp_path / "OUT").iterdir()] == ["rejected"]


def test_parquet_without_extension_requires_format_option(spark, run, tmp_path):
    lines_df = spark.range(3).selectExpr(
        "id AS line_id", "id AS file_id", "'a b' AS line_text"
    )
    lines_df.write.parquet(f"{tmp_path}/T")
    with pytest.raises(Exception, match="is a Parquet file"):
        run("word-count 1 T", {})
    assert run("word-count 1 T --format parquet", {})["Number of documents"] == "3"


def test_writes_results_to_configured_output_dir(spark, run, tmp_path):
    with session_settings(spark, {OUTPUT_DIR_CONFIG_KEY: f"{tmp_path}/results"}):
        output_dir = Path(run("word-count 1 IN", {"verse.txt": "a"})["Output"])
    assert (
        output_dir.parent == tmp_path / "results/word-count"
        and (output_dir / "summary.txt").exists()
    )


def test_withdraw_invoice_file(spark, run, tmp_path):
    mug_line, jug_line = (INVOICES.splitlines(keepends=True)[index] for index in (0, 5))
    assert run(
        "add-invoices IN STORE", {"a.txt": mug_line, "b.txt": mug_line + jug_line}
    ) == {"Products": "2"}
    output = run(f"withdraw-invoices STORE {tmp_path}/IN/b.txt unknown", {})
    assert output == {"Files withdrawn": "1", "Products": "1"}


def test_existing_output_is_not_overwritten(run, tmp_path):
    run("word-count 1 IN --output OUT", {"verse.txt": "a"})
    with pytest.raises(Exception, match="already exists"):
        run("word-count 1 IN --output OUT", {"more.txt": "b c"})
    assert "Number of distinct words = 1" in (tmp_path / "OUT/summary.txt").read_text()


@pytest.mark.parametrize(
    "command",
    [
        "",
        "popularity 4 0 Orsenia",
        "popularity 0 0 Orsenia in",
        "popularity 4 -1 Orsenia in",
        "popularity 4 0 all in --strategy fastest",
        "word-count 4 in --strategy both",
        "word-count 4 in --format csv",
        "adoption-kcenter in 0 1",
        "withdraw-invoices store",
        "word-count 4",
        "word-count 4 in extra",
        "kcenter in 0 1",
        "kcenter-per-file in 1 -1",
        "coreset-kcenter in 3 1",
        "coreset-kcenter in 3 1 0",
    ],
)
def test_rejects_missing_or_invalid_arguments(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2
