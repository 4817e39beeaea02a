"""Jobs that run incremental loads and report which rows those loads select or miss.

The load jobs backfill period by period: one run per date in ``cutoffs``, reading the extracts up
to that date, then a final run with no cutoff. A daily schedule passes no cutoffs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from tierhouse.functions.dates import moment, month_start
from tierhouse.lease.rules import (
    CONTRACT_COLUMNS,
    CONTRACT_VERSIONING,
    CUSTOMER_VERSIONING,
    DAILY_EXTRACTS,
    PERIOD_CLOSE,
    POSTING_VERSIONING,
    RELOAD_FROM,
    START_QUARTER,
    by_start_quarter,
)
from tierhouse.operators import deltas
from tierhouse.operators.joins import union_all
from tierhouse.operators.merge import (
    append_incremental,
    merge_incremental,
    merge_into,
    with_merge_actions,
)
from tierhouse.plans.context import RunContext
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.extracts import Extracts


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily extract's ID and date high-water marks, where the next load would start."""
    extracts = Extracts(spark, data_dir)
    return union_all(
        extracts.read(name).agg(
            lit(name).alias("table_name"),
            deltas.high_water_mark(versioning.key[0], default=0).alias("max_id"),
            deltas.high_water_mark("changed_at").alias("max_changed_at"),
            deltas.high_water_mark("process_date").alias("max_process_date"),
        )
        for name, versioning in DAILY_EXTRACTS.items()
    )


def process_date_cutoff(
    spark: SparkSession, data_dir: str, cutoff: date = PERIOD_CLOSE
) -> DataFrame:
    """Return the latest version of each contract as of ``cutoff``, with its version count."""
    snapshot = deltas.filter_up_to_cutoff(
        Extracts(spark, data_dir).read("contract_extracts"), cutoff
    )
    version_count = count_distinct("process_date")
    return CONTRACT_VERSIONING.latest(
        snapshot.select(*CONTRACT_COLUMNS), version_count=version_count
    )


def delta_by_id(
    spark: SparkSession, data_dir: str, loaded_until: date = PERIOD_CLOSE
) -> DataFrame:
    """Return the postings above the ID high-water mark, for both a loaded and an empty target."""
    postings = Extracts(spark, data_dir).read("posting_extracts")
    targets = _targets_by_state(postings, loaded_until, "loaded", "empty")
    delta_df = _union_deltas(postings, targets, deltas.new_ids("posting_id"))
    return delta_df.select("target_state", "posting_id", "process_date", "amount")


def delta_by_condition(
    spark: SparkSession,
    data_dir: str,
    loaded_until: date = PERIOD_CLOSE,
    condition: deltas.Condition | None = None,
) -> DataFrame:
    """Return the contracts matching ``condition`` for each target state (default: newly changed)."""
    contracts = Extracts(spark, data_dir).read("contract_extracts")
    targets = _targets_by_state(contracts, loaded_until, "loaded", "empty", "missing")
    delta_df = _union_deltas(
        contracts, targets, condition or deltas.above_high_water_mark("changed_at")
    )
    return delta_df.select("target_state", "contract_id", "changed_at", "process_date")


def delta_by_date(
    spark: SparkSession, data_dir: str, changed_from: datetime = RELOAD_FROM
) -> DataFrame:
    """Return the contracts selected by a date filter, for both an incremental and an initial load."""
    contracts = Extracts(spark, data_dir).read("contract_extracts")
    targets = _targets_by_state(contracts, changed_from.date(), "loaded", "missing")
    delta_df = _union_deltas(
        contracts, targets, deltas.changed_since("changed_at", changed_from)
    )
    return delta_df.select("target_state", "contract_id", "changed_at", "process_date")


def delta_combined(
    spark: SparkSession,
    data_dir: str,
    loaded_until: date = PERIOD_CLOSE,
    changed_from: datetime = RELOAD_FROM,
) -> DataFrame:
    """Return the postings with a new ID or a recent change, flagging which conditions matched."""
    postings = Extracts(spark, data_dir).read("posting_extracts")
    target = deltas.filter_up_to_cutoff(postings, loaded_until)
    is_new = deltas.new_ids("posting_id")
    is_recent = deltas.changed_since("changed_at", changed_from)
    return deltas.filter_incremental(
        postings, target, deltas.or_conditions(is_new, is_recent)
    ).select(
        "posting_id",
        "process_date",
        is_new(target).alias("has_new_id"),
        coalesce(is_recent(target), lit(False)).alias("changed_recently"),
    )


def incremental_append_by_id(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2024, 3, 31), PERIOD_CLOSE),
) -> DataFrame:
    """Append postings above the ID high-water mark. Corrections to earlier IDs are never loaded."""
    target = Warehouse(spark, output_dir).table("f_posting_log")
    for snapshot in _source_snapshots(
        Extracts(spark, data_dir).read("posting_extracts"), cutoffs
    ):
        append_incremental(target, snapshot, deltas.new_ids("posting_id"))
    return target.read()


def incremental_merge_by_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (PERIOD_CLOSE,),
    changed_from: datetime = RELOAD_FROM,
) -> DataFrame:
    """Upsert contracts changed since ``changed_from`` into a table partitioned by start quarter."""
    target = Warehouse(spark, output_dir).table("mas_contract_terms", START_QUARTER)
    contracts = by_start_quarter(Extracts(spark, data_dir).read("contract_extracts"))
    for snapshot in _source_snapshots(contracts, cutoffs):
        merge_incremental(
            target,
            snapshot,
            CONTRACT_VERSIONING,
            deltas.changed_since("changed_at", changed_from),
        )
    return target.read().drop(START_QUARTER)


def incremental_merge_combined(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (PERIOD_CLOSE,),
    changed_from: datetime = RELOAD_FROM,
) -> DataFrame:
    """Upsert new and recently changed postings into a fact table partitioned by ``value_month``."""
    target = Warehouse(spark, output_dir).table("f_posting_by_month", "value_month")
    postings = Extracts(spark, data_dir).read("posting_extracts")
    condition = deltas.or_conditions(
        deltas.new_ids("posting_id"), deltas.changed_since("changed_at", changed_from)
    )
    for snapshot in _source_snapshots(
        postings.withColumn("value_month", month_start("value_date")), cutoffs
    ):
        merge_incremental(target, snapshot, POSTING_VERSIONING, condition)
    return target.read()


def incremental_merge_by_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (PERIOD_CLOSE,),
) -> DataFrame:
    """Upsert each period's customers by key only, and report the last run's merge action per row.

    Changed rows store their run ID, so the rest can be reported as ``kept`` without a rewrite.
    """
    target = Warehouse(spark, output_dir).table("mas_customer_merges", deltas.ID_BLOCK)
    customers = Extracts(spark, data_dir).read("customer_extracts")
    merge_key = [*CUSTOMER_VERSIONING.key, deltas.ID_BLOCK]
    for previous_cutoff, cutoff in zip([None, *cutoffs], [*cutoffs, None]):
        batch_df = deltas.filter_up_to_cutoff(
            deltas.filter_after_cutoff(customers, previous_cutoff), cutoff
        )
        run_id = lit(RunContext().run_id).alias("run_id")
        changes = CUSTOMER_VERSIONING.latest(batch_df).select(
            "*", deltas.id_block("customer_id"), run_id
        )
        merge_into(target, with_merge_actions(target, changes, merge_key), merge_key)
    action = when(col("run_id") == run_id, col("action")).otherwise("kept")
    return target.read().select(*customers.columns, action.alias("action"))


def incremental_drift_audit(
    spark: SparkSession, data_dir: str, rebuilt_on: date = PERIOD_CLOSE
) -> DataFrame:
    """Report, by month, the postings missed or left stale by ID-based loads since the last rebuild.

    An ID-based load captures only the first version of each new posting. A single aggregation per
    posting derives both the incremental and full-refresh states, so neither table has to be built.
    """
    postings = Extracts(spark, data_dir).read("posting_extracts")
    version = struct(*POSTING_VERSIONING.order_by, "value_date", "amount")
    posting_states = postings.groupBy("posting_id").agg(
        F.max(version).alias("full"),
        F.max(when(col("process_date") <= moment(rebuilt_on), version)).alias(
            "rebuilt"
        ),
        min_by(version, "process_date").alias("first"),
    )
    is_new = deltas.new_ids("posting_id")(
        deltas.filter_up_to_cutoff(postings, rebuilt_on)
    )
    loaded_version = coalesce("rebuilt", when(is_new, col("first")))
    is_stale = col("loaded.process_date") != col("full.process_date")
    amount_gap = coalesce("full.amount", lit(0)) - coalesce("loaded.amount", lit(0))
    return (
        posting_states.withColumn("loaded", loaded_version)
        .groupBy(month_start("full.value_date").alias("value_month"))
        .agg(
            count("*").alias("posting_count"),
            count_if(col("loaded").isNull()).alias("missing_count"),
            count_if(is_stale).alias("stale_count"),
            F.sum(amount_gap).cast("decimal(28,2)").alias("amount_gap"),
        )
    )


def _source_snapshots(
    source: DataFrame, cutoffs: Sequence[date]
) -> Iterator[DataFrame]:
    return (deltas.filter_up_to_cutoff(source, cutoff) for cutoff in [*cutoffs, None])


def _targets_by_state(
    source: DataFrame, loaded_until: date, *states: str
) -> dict[str, DataFrame | None]:
    loaded_df = deltas.filter_up_to_cutoff(source, loaded_until)
    targets = {"loaded": loaded_df, "empty": source.filter(lit(False)), "missing": None}
    return {state: targets[state] for state in states}


def _union_deltas(
    source: DataFrame,
    targets: Mapping[str, DataFrame | None],
    condition: deltas.Condition,
) -> DataFrame:
    return union_all(
        deltas.filter_incremental(source, target, condition).withColumn(
            "target_state", lit(state)
        )
        for state, target in targets.items()
    )
