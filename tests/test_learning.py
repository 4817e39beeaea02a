"""Validate estimates against exact values and predictions against held-out labels."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime
from statistics import fmean

import pytest

from tests.support.compare import assert_rows_equal, row_multiset, read_records
from tests.support.fixtures import sample_dir
from tests.support.made_up import REGISTRY, write_extracts
from tierhouse.jobs.definitions import variable_kind_from_usage
from tierhouse.jobs.history import failure_cause_classifier, stage_duration_percentiles
from tierhouse.operators.classifier import NaiveBayes
from tierhouse.sources.stored import StoredTable

EARLY = datetime(2024, 6, 30, 23, 59)
LATE = datetime(2024, 7, 1)


def failures(*rows):
    return [
        (n, "e", 1, "parse", "failed", ts, None, *rest)
        for n, (ts, *rest) in enumerate(rows)
    ]


def test_approximate_percentiles_are_within_rank_error(spark, data_dir):
    durations = defaultdict(list)
    for event in {
        e["event_id"]: e for e in read_records(data_dir, "migration_events")
    }.values():
        seconds = event["duration_s"]
        if (
            event["status"] == "completed"
            and seconds is not None
            and math.isfinite(seconds)
        ):
            durations[event["stage"]].append(seconds)
    stage_stats = stage_duration_percentiles(spark, data_dir).collect()
    assert sorted(row.stage for row in stage_stats) == sorted(durations)
    for row in stage_stats:
        values = sorted(durations[row.stage])
        assert (row.attempt_count, row.mean_s) == (
            len(values),
            pytest.approx(fmean(values)),
        )
        for quantile, estimate in ((0.5, row.median_s), (0.95, row.p95_s)):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.01 * len(values) + 1
            )


@pytest.mark.parametrize(("sample", "accuracy"), [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_failure_classifier_accuracy_on_held_out_events(spark, sample, accuracy):
    causes = {
        e["event_id"]: e["cause"]
        for e in read_records(sample_dir(sample), "migration_events")
    }
    predictions = failure_cause_classifier(spark, sample_dir(sample)).collect()
    assert all(0 <= row.confidence <= 1 for row in predictions)
    labelled = [row for row in predictions if causes[row.event_id]]
    assert (
        fmean(row.predicted_cause == causes[row.event_id] for row in labelled)
        >= accuracy
    )


def test_failure_classifier_ignores_case_and_held_out_labels_and_persists_model(
    spark, tmp_path
):
    # Synthetic failure messages. The shorter message is contained in the longer one.
    train_rows = [
        (EARLY, "cannot bind 'a'", "column"),
        (EARLY, "cannot bind 'b', a twin exists", "case"),
    ]
    test_rows = [
        (LATE, "CANNOT BIND 'c'", "decoy"),
        (LATE, "cannot bind 'd', A TWIN exists", "decoy"),
    ]
    combined_dir = write_extracts(
        tmp_path / "a", migration_events=failures(*test_rows, *train_rows * 3) * 2
    )
    test_only_dir = write_extracts(
        tmp_path / "b", migration_events=failures(*test_rows)
    )

    predictions_df = failure_cause_classifier(spark, combined_dir, str(tmp_path))
    assert_rows_equal(predictions_df.drop("confidence"), [(0, "column"), (1, "case")])
    assert row_multiset(
        failure_cause_classifier(spark, test_only_dir, str(tmp_path))
    ) == row_multiset(predictions_df)
    assert_rows_equal(
        failure_cause_classifier(spark, test_only_dir),
        [(0, None, None), (1, None, None)],
    )


def test_variable_kind_accuracy_on_held_out_files(spark):
    extracts_dir = sample_dir("sf0.01")
    kinds = {
        entry["entry_name"]: entry["kind"]
        for entry in read_records(extracts_dir, "registry_entries")
    }
    predictions = [
        row
        for row in variable_kind_from_usage(spark, extracts_dir).collect()
        if row.variable in kinds
    ]
    assert (
        fmean(row.predicted_kind == kinds[row.variable] for row in predictions) >= 0.97
    )


def test_variable_kind_is_predicted_from_usage_not_name(spark, tmp_path):
    files = [
        (
            "e/old.ktr",
            "e",
            EARLY,
            "from ${SRC_A_SCHEMA}.t a where d >= ${LOAD_FROM_DATE}",
        ),
        (
            "e/new.ktr",
            "e",
            LATE,
            "from ${LOAD_FROM_DATE}.t a where d >= ${SRC_A_SCHEMA}",
        ),
    ]
    extracts_dir = write_extracts(tmp_path, etl_files=files, registry_entries=REGISTRY)
    assert_rows_equal(
        variable_kind_from_usage(spark, extracts_dir).select(
            "variable", "predicted_kind"
        ),
        [("LOAD_FROM_DATE", "external"), ("SRC_A_SCHEMA", "incremental")],
    )


def test_classifier_supports_high_cardinality_labels(spark, tmp_path):
    columns = ("id", "string(id) AS label", "array('w' || id, 'a') AS features")
    train_df = spark.range(1001).selectExpr(*columns)
    classifier = NaiveBayes(StoredTable(spark, str(tmp_path)))
    classifier.fit(train_df)
    test_df = train_df.selectExpr("id", "array('w' || id, 'new') AS features")
    predictions_df = classifier.predict(test_df, ["id"])
    assert_rows_equal(predictions_df.drop("confidence"), train_df.drop("features"))
