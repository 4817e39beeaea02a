"""Analyse the migration event log for progress, stage durations and recurring failures.

Events are ordered by ``logged_at``, then ``event_id``. Duplicate events are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    lower,
    percentile_approx,
    regexp_replace,
    row_number,
    struct,
    substring_index,
    transform,
    trim,
)

from tierhouse.functions.columns import first_match, let
from tierhouse.functions.text import find_all
from tierhouse.operators.joins import prepare_lookup, pack_group_key
from tierhouse.sources.scratch import pinned

STAGES = ("parse", "analyze", "dependencies", "translate", "write_models", "validate")
MAX_RETRIES = 2
ATTEMPT_KEY = ["run_id", "stage"]


def filter_events_by_status(
    events: DataFrame, status: str, *columns: str | Column
) -> DataFrame:
    """Return ``event_id`` and ``columns`` for the events with this status, deduplicated."""
    return (
        events.filter(col("status") == status).select("event_id", *columns).distinct()
    )


def get_entity_status(events: DataFrame, files: DataFrame) -> DataFrame:
    """Return each entity's state, next stage and number of files changed since its last event."""
    is_completed = col("status") == "completed"
    completions = (bool_or(is_completed & (col("stage") == s)).alias(s) for s in STAGES)
    runs = events.groupBy("entity", "run_id").agg(
        F.max(struct("logged_at", "event_id", "status", "stage")).alias("last"),
        struct(*completions).alias("done"),
    )
    latest_runs = pinned(
        runs.groupBy("entity")
        .agg(F.max(struct("last", "run_id", "done")).alias("run"))
        .select("entity", "run.run_id", "run.done", "run.last.*")
    )
    is_changed = coalesce(col("modified_at") > col("logged_at"), lit(True))
    change_counts = (
        files.join(latest_runs, "entity", "left")
        .groupBy(pack_group_key("entity"))
        .agg(count_if(is_changed).alias("changed_files"))
        .select("key.entity", "changed_files")
    )
    states = [
        (col("status").isNull(), "not_started"),
        (col("status").isin("paused", "failed"), col("status")),
        (is_completed & (col("stage") == STAGES[-1]), "completed"),
    ]
    done_flags = {stage: coalesce(col("done")[stage], lit(False)) for stage in STAGES}
    return latest_runs.join(change_counts, "entity", "full").select(
        "entity",
        first_match(states, "in_progress").alias("state"),
        col("run_id").alias("last_run_id"),
        col("logged_at").alias("last_event_at"),
        sum(is_done.cast("int") for is_done in done_flags.values()).alias(
            "stages_completed"
        ),
        first_match((~is_done, stage) for stage, is_done in done_flags.items()).alias(
            "next_stage"
        ),
        coalesce("changed_files", lit(0)).alias("changed_files"),
    )


def compute_stage_durations(events: DataFrame) -> DataFrame:
    """Compute the mean, median and 95th percentile duration of completed attempts per stage."""
    seconds = col("duration_s")
    percentiles = percentile_approx(seconds, [0.5, 0.95], accuracy=10_000)
    return (
        filter_events_by_status(
            events.filter(F.abs(seconds) < float("inf")), "completed", "stage", seconds
        )
        .groupBy("stage")
        .agg(
            count("*").alias("attempt_count"),
            avg(seconds).alias("mean_s"),
            percentiles[0].alias("median_s"),
            percentiles[1].alias("p95_s"),
        )
    )


def normalise_message(message: Column) -> Column:
    """Lowercase a message and mask quoted names and numbers, so that similar failures match."""
    masked = regexp_replace(regexp_replace(message, "'[^']*'", "?"), "[0-9]+", "0")
    return trim(regexp_replace(lower(masked), " +", " "))


def extract_message_features(message: Column | str) -> Column:
    """Extract unigrams and bigrams from the full normalised message."""

    def append_bigrams(tokens: Column) -> Column:
        bigrams = transform(
            tokens, lambda word, i: concat_ws(" ", word, get(tokens, i + 1))
        )
        return concat(tokens, bigrams)

    text = normalise_message(coalesce(message, lit("")))
    return let(find_all(text, r"[\p{L}0_]++|\?"), append_bigrams)


def find_recurring_failures(events: DataFrame) -> DataFrame:
    """List failure patterns that affect multiple entities, and how often a retry succeeded."""
    pattern = normalise_message(substring_index("message", "\n", 1)).alias("pattern")
    events_with_message = events.filter(col("message").isNotNull())
    return (
        filter_events_by_status(
            events_with_message, "failed", *ATTEMPT_KEY, "entity", "logged_at", pattern
        )
        .join(prepare_lookup(_get_latest_completions(events)), ATTEMPT_KEY, "left")
        .groupBy("pattern")
        .agg(
            count("*").alias("failure_count"),
            count_distinct("entity").alias("entity_count"),
            count_if(col("last_completion") > _position()).alias("cured_count"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
        .filter(col("entity_count") > 1)
    )


def flag_exhausted_retries(
    events: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Flag each run's stages that failed on the first attempt and on all allowed retries."""
    failures = filter_events_by_status(events, "failed", *ATTEMPT_KEY, "logged_at")
    # Filtering on the row number lets each task keep only the first few rows per group.
    attempt = row_number().over(
        Window.partitionBy(*ATTEMPT_KEY).orderBy("logged_at", "event_id")
    )
    attempts = failures.withColumn("attempt", attempt)
    exhausted = attempts.filter(col("attempt") == max_retries + 1)
    failure_counts = failures.groupBy(*ATTEMPT_KEY).agg(
        count("*").alias("failure_count")
    )
    return (
        exhausted.join(failure_counts, ATTEMPT_KEY)
        .join(_get_latest_completions(events), ATTEMPT_KEY, "left")
        .select(
            *ATTEMPT_KEY,
            "failure_count",
            col("event_id").alias("tripped_event_id"),
            col("logged_at").alias("tripped_at"),
            coalesce(col("last_completion") > _position(), lit(False)).alias(
                "recovered"
            ),
        )
    )


def _position() -> Column:
    return struct("logged_at", "event_id")


def _get_latest_completions(events: DataFrame) -> DataFrame:
    completed = events.filter(col("status") == "completed")
    return completed.groupBy(*ATTEMPT_KEY).agg(
        F.max(_position()).alias("last_completion")
    )
