"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_reserved_columns,
)
from tests.support.compare import assert_rows_equal, get_physical_plan
from tierhouse.cli import find_module_jobs, main
from tierhouse.llm import jobs
from tierhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tierhouse.sources.stored import StoredTable

FOOTER = "Subscribe to our made-up newsletter"
ITEM = random_text(40, "item")
CLEAN = range(100, 160)
TOXIC = range(200, 210)
COPY = 300
LEAK = 400


def write_corpus(spark, output_dir, docs_df):
    labels = [(n, int(n in TOXIC)) for n in (*CLEAN, *TOXIC)]
    tables = {
        "documents": with_reserved_columns(
            docs_df.withColumn("n_chars", length("text"))
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return tables["documents"]


def test_stages_remove_expected_content_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    rows = [
        *((n, f"{random_text(100, n)}\n{FOOTER}") for n in CLEAN),
        *((n, f"{random_text(50, n)} you stupid idiot") for n in TOXIC),
        (COPY, random_text(100, CLEAN[0]).capitalize()),
        (LEAK, f"{random_text(70, 'before')} {ITEM} {random_text(70, 'after')}"),
        *edge_case_rows(),
    ]
    input_df = write_corpus(spark, tmp_path, documents(spark, rows))
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_dirs = [f"{tmp_path}/out/{name}" for name, _ in corpus_pipeline.STAGES]
    stage_dfs = [StoredTable(spark, stage_dir).read() for stage_dir in stage_dirs]
    ids = [
        {row.doc_id for row in df.select("doc_id").collect()}
        for df in (input_df, *stage_dfs)
    ]
    assert [a - b for a, b in zip(ids, ids[1:])] == [
        set(TOXIC),
        set(),
        {COPY, 2, 3},
        {LEAK},
        set(),
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    assert (
        stage_dfs[1]
        .filter(f"contains(text, '{FOOTER}') OR n_chars <> length(text)")
        .isEmpty()
    )

    failing_stages = [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"), packed_df
    )


def test_empty_corpus_returns_empty_packing_plan(spark, tmp_path, no_documents):
    write_corpus(spark, tmp_path, no_documents)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_corpus_jobs_run_from_cli(spark, small_dir):
    arguments = ["--fail-if", "group_size > 1", "exact_copies", "--data-dir", small_dir]
    assert main(arguments, find_module_jobs(jobs)) == 1


@pytest.mark.parametrize(
    "job",
    [
        jobs.exact_copies,
        jobs.near_copies,
        jobs.texts_without_boilerplate,
        jobs.archive_pages,
    ],
)
def test_results_are_unchanged_when_broadcast_joins_are_disabled(
    spark, small_dir, configure, job
):
    expected = job(spark, small_dir).collect()
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = job(spark, small_dir)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, expected)
