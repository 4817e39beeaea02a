"""Tests for incremental filters, appends and merges."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import assert_rows_equal, row_multiset
from tests.support.failures import SimulatedCrash, stop_before_commit
from tests.support.made_up import write_extracts
from tierhouse.errors import AmbiguousMergeError
from tierhouse.jobs import builds, incremental
from tierhouse.operators import deltas
from tierhouse.operators.merge import (
    append_incremental,
    merge_incremental,
    merge_into,
    merge_newer,
)
from tierhouse.operators.versions import Versioning
from tierhouse.plans.context import RunContext
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.scratch import new_scratch_folder
from tierhouse.sources.stored import StoredTable

SCHEMA = "id bigint, changed_on date, value string"
BOUNDARY_DATE = date(2024, 1, 10)
SOURCE = [
    (0, date(2024, 1, 1), "z"),
    (1, date(2024, 1, 1), "a"),
    (2, BOUNDARY_DATE, "b2"),
    (3, date(2024, 1, 5), "c"),
    (4, None, "d"),
    (5, date(2024, 1, 11), "e"),
]
TARGET = [(1, date(2024, 1, 1), "a"), (2, date(2024, 1, 2), "b")]
BY_ID = deltas.new_ids("id")
BY_DATE = deltas.changed_since("changed_on", BOUNDARY_DATE)
VERSIONING = Versioning(["id"], ["changed_on"])


@pytest.fixture
def source(spark):
    return spark.createDataFrame(SOURCE, SCHEMA)


@pytest.fixture(params=[None, "changed_on"])
def target(spark, tmp_path, request):
    return StoredTable(spark, str(tmp_path), request.param).replace(
        spark.createDataFrame(TARGET, SCHEMA)
    )


@pytest.mark.parametrize(
    ("condition", "target_rows", "ids"),
    [
        (BY_DATE, TARGET, [2, 5]),
        (BY_ID, TARGET, [3, 4, 5]),
        (BY_ID, [], [1, 2, 3, 4, 5]),
        (BY_ID, None, [0, 1, 2, 3, 4, 5]),
        (deltas.above_high_water_mark("id"), [], []),
        (deltas.new_extracts("changed_on"), [], [0, 1, 2, 3, 5]),
        (deltas.or_conditions(BY_ID, BY_DATE), TARGET, [2, 3, 4, 5]),
    ],
)
def test_incremental_filters(spark, source, condition, target_rows, ids):
    target_df = (
        None if target_rows is None else spark.createDataFrame(target_rows, SCHEMA)
    )
    assert_rows_equal(
        deltas.filter_incremental(source, target_df, condition),
        [SOURCE[key] for key in ids],
    )


def test_cutoff_is_inclusive(source):
    assert_rows_equal(
        deltas.filter_up_to_cutoff(source, BOUNDARY_DATE, "changed_on"), SOURCE[:4]
    )


def test_append_preserves_existing_rows(source, target):
    for _ in range(2):
        append_incremental(target, source, BY_ID)
        assert_rows_equal(target.read(), TARGET + SOURCE[3:])


def test_interrupted_merge_leaves_target_intact_and_succeeds_on_retry(source, target):
    condition = deltas.or_conditions(BY_ID, BY_DATE)
    with stop_before_commit(), pytest.raises(SimulatedCrash):
        merge_incremental(target, source, VERSIONING, condition)
    assert_rows_equal(target.read(), TARGET)
    for _ in range(2):
        merge_incremental(target, source, VERSIONING, condition)
        assert_rows_equal(target.read(), SOURCE[1:])


def test_merge_key_matching_is_null_safe(spark, target):
    for value in ("first", "second"):
        merge_into(target, spark.createDataFrame([(None, None, value)], SCHEMA), ["id"])
    assert_rows_equal(target.read(), [*TARGET, (None, None, "second")])


def test_merge_rejects_duplicate_source_keys(source, target):
    with pytest.raises(AmbiguousMergeError):
        merge_into(target, source.union(source), ["id"])
    assert_rows_equal(target.read(), TARGET)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, source):
    table = StoredTable(spark, str(tmp_path), "changed_on").replace(source)
    partitions_before = set(table.last_commit().folders)
    merge_into(
        table, spark.createDataFrame([(4, BOUNDARY_DATE, "moved")], SCHEMA), ["id"]
    )
    assert_rows_equal(
        table.read(), [*SOURCE[:4], (4, BOUNDARY_DATE, "moved"), SOURCE[5]]
    )
    partitions_after = set(table.last_commit().folders)
    assert (
        len(partitions_before - partitions_after),
        len(partitions_after - partitions_before),
    ) == (2, 1)


INCOMING_ROWS = st.tuples(
    st.none() | st.integers(0, 3),
    st.none() | st.dates(BOUNDARY_DATE, date(2024, 1, 12)),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(INCOMING_ROWS, max_size=6), min_size=2, max_size=3))
def test_merging_batches_in_any_order_matches_full_load(spark, batches):
    table, all_rows = (
        StoredTable(spark, new_scratch_folder(spark, "table"), "changed_on"),
        [],
    )
    for batch in [*batches, batches[0]]:
        rows = [(key, day, f"{key} {day}") for key, day in batch]
        merge_newer(table, spark.createDataFrame(rows, SCHEMA), VERSIONING)
        all_rows += rows
    latest_by_key = {
        row[0]: row for row in sorted(all_rows, key=lambda row: row[1] or date.min)
    }
    assert_rows_equal(table.read(), latest_by_key.values())


@pytest.mark.parametrize(
    "job",
    [
        incremental.incremental_append_by_id,
        incremental.incremental_merge_by_date,
        incremental.incremental_merge_combined,
    ],
)
def test_rerunning_last_load_is_idempotent(spark, small_dir, tmp_path, job):
    initial_rows = row_multiset(job(spark, small_dir, str(tmp_path)))
    assert (
        row_multiset(job(spark, small_dir, str(tmp_path), cutoffs=())) == initial_rows
    )


def test_customer_merge_is_idempotent(spark, small_dir, tmp_path):
    first_df, second_df = (
        incremental.incremental_merge_by_key(spark, small_dir, str(tmp_path))
        for _ in "12"
    )
    assert_rows_equal(second_df.drop("action"), first_df.drop("action"))


def test_merge_rejects_duplicate_source_keys_on_initial_load(spark, tmp_path, source):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(AmbiguousMergeError):
        merge_into(table, source.union(source), ["id"])
    assert not table.exists()


CROSS_BLOCK_IDS = [1, deltas.IDS_PER_BLOCK, 2 * deltas.IDS_PER_BLOCK]


def postings(*versions):
    return [
        {"posting_id": key, "process_date": date(2024, 7, day)} for key, day in versions
    ]


def test_posting_update_rewrites_only_its_fact_partition(spark, tmp_path):
    initial_versions = [(key, 1) for key in CROSS_BLOCK_IDS]
    fact_table = Warehouse(spark, str(tmp_path / "out")).table("f_posting")
    files_by_run = []
    for run, versions in enumerate([initial_versions, [*initial_versions, (1, 2)]]):
        extracts_dir = write_extracts(
            tmp_path / str(run), posting_extracts=postings(*versions)
        )
        builds.warehouse_run_all(spark, extracts_dir, str(tmp_path / "out"))
        files_by_run.append(set(fact_table.read().inputFiles()))
    assert (len(files_by_run[0] & files_by_run[1]), len(files_by_run[1])) == (2, 3)
    assert_rows_equal(
        fact_table.read().selectExpr("posting_id", "day(process_date)"),
        [(1, 2), *initial_versions[1:]],
    )


def test_customer_update_rewrites_only_its_partition(spark, tmp_path):
    results = []
    for run, keys in enumerate([[None, *CROSS_BLOCK_IDS], [1]]):
        rows = [
            {"row_id": run, "customer_id": key, "process_date": BOUNDARY_DATE}
            for key in keys
        ]
        extracts_dir = write_extracts(tmp_path / str(run), customer_extracts=rows)
        results.append(
            incremental.incremental_merge_by_key(
                spark, extracts_dir, f"{tmp_path}/out", ()
            )
        )
    files_before, files_after = (set(df.inputFiles()) for df in results)
    assert (len(files_before & files_after), len(files_after)) == (3, 4)
    assert_rows_equal(
        results[1].select("row_id", "action"), [(1, "updated"), *[(0, "kept")] * 3]
    )


def test_late_arriving_extracts_load_into_audit_fact_exactly_once(spark, tmp_path):
    all_versions = [(1, 2), (1, 1), (2, 2)]
    for run_id, versions in {
        "a": all_versions[:1],
        "b": all_versions,
        "c": all_versions,
    }.items():
        extracts_dir = write_extracts(
            tmp_path / run_id, posting_extracts=postings(*versions)
        )
        fact_df = builds.refresh_posting_fact(
            spark, extracts_dir, f"{tmp_path}/out", [RunContext(run_id)]
        )
    actual_df = fact_df.selectExpr("posting_id", "day(process_date)", "run_id")
    assert_rows_equal(actual_df, [(1, 2, "a"), (1, 1, "b"), (2, 2, "b")])
