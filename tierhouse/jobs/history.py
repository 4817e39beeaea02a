"""Jobs that analyse the migration event log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierhouse.functions.dates import moment
from tierhouse.migration import history
from tierhouse.migration.estate import Estate
from tierhouse.operators.classifier import NaiveBayes
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.extracts import Extracts


def migration_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each entity's status, the stage to resume from, and files modified since it ran."""
    files = Estate.load(spark, data_dir).active_files()
    return history.get_entity_status(_read_events(spark, data_dir), files)


def recurring_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failures that recur across entities, and how often a retry resolved them."""
    return history.find_recurring_failures(_read_events(spark, data_dir))


def stage_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration percentiles for each migration stage."""
    return history.compute_stage_durations(_read_events(spark, data_dir))


def failure_cause_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predict_from: datetime = datetime(2024, 7, 1),
    retrain: bool = False,
) -> DataFrame:
    """Predict the cause of new failures from their messages, training on older hand-labelled ones.

    The trained model is saved in the warehouse and reused by later runs unless ``retrain`` is set.
    """
    events = _read_events(spark, data_dir)
    is_new = col("logged_at") >= moment(predict_from)
    features = history.extract_message_features("message").alias("features")
    classifier = NaiveBayes(
        Warehouse(spark, output_dir).report("failure_cause_model", "parquet")
    )
    if retrain or not classifier.counts.exists():
        labelled_events = events.filter(~is_new & col("cause").isNotNull())
        training_df = history.filter_events_by_status(
            labelled_events, "failed", "message", col("cause").alias("label")
        )
        classifier.fit(training_df.select("label", features))
    new_failures = history.filter_events_by_status(
        events.filter(is_new), "failed", "message"
    )
    predictions = classifier.predict(
        new_failures.select("event_id", features), ["event_id"]
    )
    return predictions.withColumnRenamed("label", "predicted_cause")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extracts(spark, data_dir).read("migration_events")
