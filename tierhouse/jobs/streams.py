"""Incremental jobs that load files landed since the last run and return their target table.

Each runs a streaming query that stops after processing the available data, so it can be scheduled
at any frequency. Progress is checkpointed in the warehouse under ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.lease.landing import feed_parser, open_bronze
from tierhouse.lease.rules import (
    CONTRACT_VERSIONING,
    START_QUARTER,
    by_start_quarter,
    read_code_tables,
)
from tierhouse.operators.deltas import ID_BLOCK
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.extracts import SCHEMAS, Extracts
from tierhouse.streaming import loads, monitors
from tierhouse.streaming.landing import LandingZone


def append_landed_postings(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Append each landed file of postings to bronze, exactly once."""
    table = Warehouse(spark, output_dir).bronze_table("SRC_A_POSTING_EXTRACTS")
    loads.append_stream(_get_postings_landing(landing_dir), table).awaitTermination()
    return table.read()


def append_landed_feed(
    spark: SparkSession, landing_dir: str, output_dir: str, data_dir: str, feed: str
) -> DataFrame:
    """Append each landed file of ``calls`` or ``approvals`` to bronze, quarantining bad lines."""
    bronze = open_bronze(spark, data_dir, output_dir)
    landing = LandingZone.of_lines(landing_dir)
    loads.ingest_stream(landing, bronze, feed, feed_parser(feed)).awaitTermination()
    return bronze.read(feed)


def merge_landed_contracts(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Upsert the latest version of each contract, handling out-of-order arrivals."""
    table = Warehouse(spark, output_dir).table("mas_current_contracts", START_QUARTER)
    landing = LandingZone(landing_dir, SCHEMAS["contract_extracts"])
    loads.merge_stream(
        landing, table, CONTRACT_VERSIONING, by_start_quarter
    ).awaitTermination()
    return table.read().drop(START_QUARTER)


def update_posting_totals(
    spark: SparkSession, landing_dir: str, output_dir: str, data_dir: str
) -> DataFrame:
    """Update monthly totals by translated posting type as postings and corrections arrive."""
    totals = Warehouse(spark, output_dir).table("f_type_month")
    codes = read_code_tables(Extracts(spark, data_dir))
    monitors.posting_totals_stream(
        _get_postings_landing(landing_dir), totals, codes
    ).awaitTermination()
    return totals.read()


def update_quality_counts(
    spark: SparkSession, landing_dir: str, output_dir: str, data_dir: str
) -> DataFrame:
    """Validate incoming postings and update the failure counts for each daily extract."""
    counts = Warehouse(spark, output_dir).table("f_posting_quality")
    contracts = Extracts(spark, data_dir).read("contract_extracts")
    monitors.posting_quality_stream(
        _get_postings_landing(landing_dir), counts, contracts
    ).awaitTermination()
    return counts.read()


def update_retry_flags(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Stream the migration log and flag failing stages that have exhausted their retries."""
    flags = Warehouse(spark, output_dir).table("f_exhausted_retries")
    landing = LandingZone(landing_dir, SCHEMAS["migration_events"])
    monitors.retry_breaker(landing, flags).awaitTermination()
    return flags.read().drop(ID_BLOCK)


def _get_postings_landing(landing_dir: str) -> LandingZone:
    return LandingZone(landing_dir, SCHEMAS["posting_extracts"])
