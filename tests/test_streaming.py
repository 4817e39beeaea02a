"""Tests for streaming queries across failures, restarts and micro-batch replays."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_rows_equal
from tests.support.failures import stop_before_commit
from tests.support.made_up import write_extracts, write_rows
from tierhouse.lease.rules import POSTING_VERSIONING, read_code_tables
from tierhouse.operators.deltas import ID_BLOCK, IDS_PER_BLOCK
from tierhouse.sources.extracts import SCHEMAS, Extracts
from tierhouse.sources.stored import StoredTable, parse_partition_folder
from tierhouse.streaming import loads, monitors
from tierhouse.streaming.landing import LandingZone

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def make_posting(
    posting_id, day, amount, value_date=JANUARY, contract=1, status="BOOKED"
):
    changed_at = datetime(2024, 3, day)
    amount = amount and Decimal(amount)
    return (
        posting_id,
        contract,
        7,
        status,
        amount,
        value_date,
        None,
        changed_at,
        date(2024, 3, 2 * day - 1),
    )


class StreamHarness:
    """Test harness that runs a streaming query from a landing directory into a target table."""

    def __init__(self, spark, folder, extract, start):
        self.folder = folder
        self.extract = extract
        self.start = start
        self.files = 0
        self.table = StoredTable(spark, str(folder / "target"))

    def land(self, *rows):
        self.files += 1
        write_rows(
            self.folder / "landing" / f"{self.files}.parquet", self.extract, list(rows)
        )
        return self

    def run(self, **options):
        landing = LandingZone(
            str(self.folder / "landing"), SCHEMAS[self.extract], **options
        )
        self.start(landing, self.table).awaitTermination()
        return self.table.read().drop(ID_BLOCK)

    def run_until_stopped_at(self, path_fragment):
        with stop_before_commit(path_fragment), pytest.raises(StreamingQueryException):
            self.run()

    def forget_last_batch(self):
        """Delete the last checkpoint commit to simulate a crash just before it was written."""
        commits_dir = self.folder / "target" / "_stream" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_each_file_is_appended_exactly_once(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "posting_extracts", loads.append_stream)
    rows = [make_posting(1, 1, 5), make_posting(1, 1, 5), make_posting(2, 1, None)]
    assert_rows_equal(
        stream.land(rows[0]).land(rows[1]).run(max_batch_bytes=1), rows[:2]
    )
    stream.land(rows[2]).run_until_stopped_at("target/_commits")
    assert_rows_equal(stream.run(), rows)
    previous_commit = stream.table.last_commit()
    stream.forget_last_batch()
    stream.run()
    stream.run()
    assert stream.table.last_commit() == previous_commit and previous_commit.number == 3


def test_upsert_ignores_stale_versions(spark, tmp_path):
    stream = StreamHarness(
        spark,
        tmp_path,
        "posting_extracts",
        lambda *args: loads.merge_stream(*args, POSTING_VERSIONING),
    )
    stream.land(make_posting(1, 2, 20), make_posting(2, 1, 10)).run()
    expected = [make_posting(1, 2, 20), make_posting(2, 3, None)]
    assert_rows_equal(
        stream.land(make_posting(1, 1, 99), make_posting(2, 3, None)).run(), expected
    )
    previous_commit = stream.table.last_commit()
    stream.forget_last_batch()
    assert_rows_equal(stream.run(), expected)
    assert stream.table.last_commit() == previous_commit


@pytest.mark.parametrize("stop_at", ["target/_commits", "_versions/_commits"])
def test_correction_retracts_previous_version_exactly_once(spark, tmp_path, stop_at):
    code_tables = read_code_tables(
        Extracts(
            spark, write_extracts(tmp_path / "codes", enum_codes=[(7, None, "fee")])
        )
    )
    stream = StreamHarness(
        spark,
        tmp_path,
        "posting_extracts",
        lambda *args: monitors.posting_totals_stream(*args, code_tables),
    )
    initial_df = stream.land(
        make_posting(1, 1, 10), make_posting(2, 2, None, None)
    ).run()
    assert_rows_equal(initial_df, [(JANUARY, 7, "fee", 1, 10), (None, 7, "fee", 1, 0)])
    stream.land(
        make_posting(1, 2, 12, FEBRUARY), make_posting(2, 1, 99)
    ).run_until_stopped_at(stop_at)
    assert_rows_equal(
        stream.run(), [(FEBRUARY, 7, "fee", 1, 12), (None, 7, "fee", 1, 0)]
    )
    final_df = stream.land(
        make_posting(1, 2, 12, FEBRUARY), make_posting(1, 3, 1, None)
    ).run()
    assert_rows_equal(final_df, [(None, 7, "fee", 2, 1)])


def test_quality_counts_are_idempotent_on_replay(spark, tmp_path):
    contracts_df = spark.createDataFrame([(1,), (1,)], "contract_id long")
    stream = StreamHarness(
        spark,
        tmp_path,
        "posting_extracts",
        lambda *args: monitors.posting_quality_stream(*args, contracts_df),
    )
    stream.land(
        make_posting(1, 2, None), make_posting(2, 1, 1, contract=None, status=None)
    ).run()
    stream.land(make_posting(3, 2, 1, contract=9, status="booked")).run()
    stream.forget_last_batch()
    assert_rows_equal(
        stream.run(),
        [(date(2024, 3, 1), 1, 0, 0, 0, 0), (date(2024, 3, 3), 2, 1, 1, 1, 2)],
    )


def test_late_arriving_failure_updates_circuit_breaker_trip_point(spark, tmp_path):
    def make_event(day, status="failed"):
        return day, "e", 1, "parse", status, datetime(2024, 1, day)

    stream = StreamHarness(spark, tmp_path, "migration_events", monitors.retry_breaker)
    assert (
        stream.land(
            make_event(2), make_event(3), make_event(3), make_event(4, "completed")
        )
        .run()
        .isEmpty()
    )
    assert_rows_equal(
        stream.land(make_event(2), make_event(5)).run(),
        [(1, "parse", 3, 5, datetime(2024, 1, 5), False)],
    )
    stream.land(make_event(1)).run_until_stopped_at("target/_commits")
    assert_rows_equal(stream.run(), [(1, "parse", 4, 3, datetime(2024, 1, 3), True)])


@pytest.mark.parametrize("extract", ["posting_extracts", "migration_events"])
def test_batch_reads_only_affected_state_partitions(
    spark, tmp_path, monkeypatch, extract
):
    def make_row(block, day):
        if extract == "posting_extracts":
            return make_posting(block * IDS_PER_BLOCK, day, day)
        run_id = block * IDS_PER_BLOCK
        return run_id + day, "e", run_id, "parse", "failed", datetime(2024, 1, day)

    code_tables = read_code_tables(Extracts(spark, write_extracts(tmp_path / "codes")))
    query_factories = {
        "posting_extracts": lambda *args: monitors.posting_totals_stream(
            *args, code_tables
        ),
        "migration_events": monitors.retry_breaker,
    }
    stream = StreamHarness(spark, tmp_path, extract, query_factories[extract])
    for block in range(20):
        stream.land(*(make_row(block, day) for day in (1, 2, 3)))
    stream.run(max_batch_bytes=1)

    partitions_read = set()
    original_read = StoredTable._read

    def read_spy(table, folders, schema):
        partitions_read.update(
            parse_partition_folder(folder)[1]
            for folder in folders
            if table.partition_by
        )
        return original_read(table, folders, schema)

    monkeypatch.setattr(StoredTable, "_read", read_spy)
    result_df = stream.land(make_row(0, 4), make_row(20, 4)).run()
    assert len(partitions_read) <= 2 and "0" in partitions_read
    if extract == "posting_extracts":
        assert_rows_equal(result_df, [(JANUARY, 7, None, 21, 19 * 3 + 2 * 4)])
    else:
        assert sorted(row.failure_count for row in result_df.collect()) == [3] * 19 + [
            4
        ]
