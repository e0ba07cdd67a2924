import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ambit.llm import queries
from ambit.llm.dedup.simhash import find_near_duplicates
from ambit.queries.tables import table
from ambit.runtime import write_table
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import parametrize_queries, collect_tuples


def collect_doc_ids(df) -> set[int]:
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_consumes_previous_stage_output(spark, sample_tables, tmp_path):
    original_df = table(spark, sample_tables, "documents")
    tables_dir = f"{tmp_path}/tables"
    column_updates = {
        "doc_id": F.col("doc_id") + 10**6,
        "text": F.concat("text", F.lit(" end")),
    }
    near_duplicates_df = original_df.where("n_chars > 8000").withColumns(column_updates)
    docs_df = write_table(
        original_df.union(near_duplicates_df), f"{tables_dir}/documents.parquet"
    )
    write_table(table(spark, sample_tables, "labels"), f"{tables_dir}/labels.parquet")
    packed_df = corpus_pipeline.run_and_save_stages(spark, tables_dir, str(tmp_path))
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for input_df, output_df in zip([docs_df, *stage_outputs], stage_outputs):
        assert output_df.dtypes == docs_df.dtypes and set(
            collect_tuples(output_df)
        ) < set(collect_tuples(input_df))
        assert output_df.count() == len(collect_doc_ids(output_df))
    filtered_df, exact_deduped_df, near_deduped_df, mixed_df = stage_outputs

    accepted_df = queries.quality_scores(spark, tables_dir).where("predicted = 1")
    assert collect_doc_ids(filtered_df) == collect_doc_ids(accepted_df)
    normalized_text = F.regexp_replace("text", r"\s+", " ")
    assert collect_doc_ids(exact_deduped_df) == collect_doc_ids(
        filtered_df.groupBy(normalized_text).agg(F.min("doc_id").alias("doc_id"))
    )
    assert collect_doc_ids(near_deduped_df) == {
        row.component_id for row in find_near_duplicates(exact_deduped_df).collect()
    }
    sampled_chars, total_chars = (
        df.agg(F.sum("n_chars")).first()[0] for df in (mixed_df, near_deduped_df)
    )
    assert sampled_chars / total_chars == pytest.approx(0.9, abs=0.05)
    assert collect_doc_ids(packed_df) == collect_doc_ids(mixed_df)
    assert packed_df.where(
        "length(ids) != 4 * length OR offset + length > 2048"
    ).isEmpty()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd_rows", "no_rows"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, sample_tables, tmp_path, name, stage, rows
):
    docs_df = write_table(
        with_conflicting_columns(create_documents_df(spark, rows)),
        f"{tmp_path}/documents",
    )
    output_df = write_table(stage(spark, docs_df, sample_tables), f"{tmp_path}/{name}")
    assert output_df.isEmpty() == (not rows)
    if stage is corpus_pipeline.pack_sequences:
        assert output_df.where("piece = 0").count() == len(rows)
    else:
        assert output_df.dtypes == docs_df.dtypes and set(
            collect_tuples(output_df)
        ) <= set(collect_tuples(docs_df))


@parametrize_queries(
    queries.source_mixture, queries.secret_findings, queries.balanced_shards
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, sample_tables, query):
    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        java_executions = store.executionsList(max(store.executionsCount() - 50, 0), 50)
        executions = map(java_executions.apply, range(java_executions.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    last_execution_id = max(get_recent_plans(), default=-1)
    query(spark, sample_tables).write.format("noop").mode("append").save()
    executed_plans = "".join(
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id > last_execution_id
    )
    assert "Window" in executed_plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", executed_plans
    )
