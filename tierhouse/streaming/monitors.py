"""Streaming warehouse monitors: posting totals, data quality metrics and a retry circuit breaker."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.dates import month_start
from tierhouse.lease.rules import VALID_STATUS_CHECK, POSTING_VERSIONING
from tierhouse.migration.history import ATTEMPT_KEY, flag_exhausted_retries
from tierhouse.operators.deltas import ID_BLOCK, id_block
from tierhouse.operators.joins import prepare_lookup, semi_join
from tierhouse.operators.lookups import CodeTables
from tierhouse.operators.merge import (
    add_to_totals,
    merge_distinct,
    read_candidate_partitions,
)
from tierhouse.sources.scratch import pinned
from tierhouse.sources.stored import StoredTable
from tierhouse.streaming.landing import LandingZone
from tierhouse.streaming.loads import corrected_totals_stream, running_totals_stream

_RUNS_PER_BLOCK = 100_000


def posting_totals_stream(
    postings: LandingZone, totals: StoredTable, codes: CodeTables
) -> StreamingQuery:
    """Maintain posting counts and total amounts by month and type, with type labels.

    A correction retracts the previous version's contribution, and empty groups are dropped.
    """
    labels_df = prepare_lookup(codes.labels().select("enum_id", "label")).toDF(
        "type_id", "posting_type"
    )

    def update_totals(totals_df: DataFrame | None, changes_df: DataFrame) -> DataFrame:
        signed_amount = col("sign") * coalesce("amount", lit(0))
        deltas_df = changes_df.select(
            month_start("value_date").alias("value_month"),
            "type_id",
            col("sign").cast("bigint").alias("posting_count"),
            signed_amount.cast("decimal(28,2)").alias("amount_total"),
        )
        return (
            add_to_totals(totals_df, deltas_df, ["value_month", "type_id"])
            .filter(col("posting_count") > 0)
            .join(labels_df, "type_id", "left")
            .select(
                "value_month",
                "type_id",
                "posting_type",
                "posting_count",
                "amount_total",
            )
        )

    columns = ["value_date", "type_id", "amount"]
    return corrected_totals_stream(
        postings, totals, POSTING_VERSIONING, columns, update_totals
    )


def posting_quality_stream(
    postings: LandingZone, counts: StoredTable, contracts_df: DataFrame
) -> StreamingQuery:
    """Maintain the number of postings that fail each data quality check, per daily extract."""
    lookup_df = prepare_lookup(
        contracts_df.select("contract_id", lit(True).alias("is_known")).distinct()
    )
    conditions = {
        "row_count": lit(True),
        "null_amounts": col("amount").isNull(),
        "bad_statuses": VALID_STATUS_CHECK.offends(),
        "orphan_rows": col("contract_id").isNotNull() & col("is_known").isNull(),
        "late_rows": col("changed_at").cast("date") < col("process_date"),
    }

    def compute_metrics(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.join(lookup_df, "contract_id", "left")
            .groupBy("process_date")
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in conditions.items()
                )
            )
        )

    return running_totals_stream(postings, counts, ["process_date"], compute_metrics)


def retry_breaker(events: LandingZone, flags: StoredTable) -> StreamingQuery:
    """Flag each migration stage that has exhausted its retries.

    A late event can change which failure reached the retry limit, so outcomes are persisted and
    the stages in each batch are re-evaluated. Outcomes and ``flags`` are partitioned by run ID
    range, and a batch reads and rewrites only the affected partitions.
    """
    outcomes = StoredTable(flags.spark, f"{flags.path}/_outcomes", ID_BLOCK)
    flags, event_key = replace(flags, partition_by=ID_BLOCK), ["event_id", ID_BLOCK]
    partition_column = id_block("run_id", _RUNS_PER_BLOCK)

    def load_batch(batch_df: DataFrame, _: int) -> None:
        events_df = batch_df.select(
            "event_id", *ATTEMPT_KEY, "status", "logged_at", partition_column
        )
        events_df = pinned(events_df.dropDuplicates(event_key))
        merge_distinct(outcomes, events_df, event_key)
        attempts_df = semi_join(
            read_candidate_partitions(outcomes, events_df, event_key),
            events_df,
            ATTEMPT_KEY,
        )
        exhausted_df = pinned(
            flag_exhausted_retries(attempts_df).select("*", partition_column)
        )
        merge_distinct(flags, exhausted_df, [*ATTEMPT_KEY, ID_BLOCK])

    return events.feed(flags, load_batch)
