"""Tests for atomic table writes and scratch storage in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.failures import SimulatedCrash, stop_before_commit
from tierhouse.errors import ConcurrentWriteError, ConfigurationError, MissingTableError
from tierhouse.sources import scratch
from tierhouse.sources.stored import Commit, StoredTable

ROWS = [(1, "a"), (2, "b=c/d %"), (3, None)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "id bigint, part string")


def test_missing_table_is_distinct_from_empty_table(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), "part")
    assert not table.exists() and table.read_if_exists() is None
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(rows.limit(0))
    assert (
        table.exists() and table.read().isEmpty() and table.read().dtypes == rows.dtypes
    )


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_replace_and_append(spark, tmp_path, rows, file_format):
    table = StoredTable(spark, str(tmp_path), file_format=file_format)
    before_df = table.replace(rows).replace(rows).read()
    after_df = table.append(rows).read()
    assert_rows_equal(before_df, ROWS)
    assert_rows_equal(after_df, ROWS * 2)
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())


def test_empty_append_is_noop(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path)).append(rows)
    previous_commit = table.last_commit()
    assert table.append(rows.filter("id > 9")).last_commit() == previous_commit


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path)).replace(rows)
    failing_expr = when(col("id") == 3, raise_error("task failed")).otherwise(col("id"))
    with pytest.raises(Exception, match="task failed"):
        table.replace(rows.withColumn("id", failing_expr))
    with stop_before_commit(), pytest.raises(SimulatedCrash):
        table.append(rows)
    assert_rows_equal(table.read(), ROWS)


def test_replayed_batch_is_skipped(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1):
        table.append(rows, batch_id).compact()
    assert_rows_equal(table.read(), ROWS * 2)


def test_partition_overwrite_and_pruning_handle_nulls_and_special_characters(
    spark, tmp_path, rows
):
    table = StoredTable(spark, str(tmp_path), "part").replace(rows)
    table.replace_partitions(
        rows.filter("id = 2").withColumn("id", col("id") + 5), ["b=c/d %", None]
    )
    assert_rows_equal(table.read(), [(1, "a"), (7, "b=c/d %")])
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(
        table.read().filter("part = 'a'")
    )


def test_append_rejects_schema_or_partitioning_mismatch(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path)).replace(rows)
    with pytest.raises(ConfigurationError, match="holds"):
        table.append(rows.withColumn("id", lit("text")))
    with pytest.raises(ConfigurationError, match="partitioned"):
        StoredTable(spark, str(tmp_path), "part").append(rows)


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path, rows, monkeypatch):
    table = StoredTable(spark, str(tmp_path)).replace(rows)
    monkeypatch.setattr(StoredTable, "last_commit", lambda self: Commit())
    with pytest.raises(ConcurrentWriteError):
        table.replace(rows)


def test_superseded_folders_are_listed_but_not_deleted(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path)).replace(rows).append(rows)
    with stop_before_commit(), pytest.raises(SimulatedCrash):
        table.append(rows)
    assert table.superseded_folders() == []
    superseded = table.replace(rows).superseded_folders()
    assert len(superseded) == 3 and all(Path(folder).exists() for folder in superseded)


def test_intermediate_results_are_written_to_checkpoint_dir(spark, rows):
    materialized_df = scratch.pinned(rows)
    assert_rows_equal(materialized_df, ROWS)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_short_lived_intermediates_are_deleted_on_context_exit(spark, rows):
    with scratch.short_lived_intermediates(spark):
        folder = Path(scratch.write_intermediate(rows))
        assert folder.exists()
    assert not folder.exists() and Path(scratch.write_intermediate(rows)).exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
