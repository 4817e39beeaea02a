"""Trial migration: apply regenerated models to a copy of production and report the differences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    explode,
    lit,
    size,
    sort_array,
)

from tierhouse.functions.columns import first_match, string_array
from tierhouse.functions.naming import choose_materialization
from tierhouse.functions.templates import extract_inputs
from tierhouse.migration.generate import models_to_nodes
from tierhouse.migration.model_needs import get_max_source_rows
from tierhouse.migration.repository import TRIAL, ModelTree
from tierhouse.migration.validation import build_source_nodes


def build_trial_tree(production: ModelTree, models: DataFrame) -> DataFrame:
    """Copy the production tree, upsert the generated models by name, and declare their sources.

    Manual materialization overrides in production are preserved.
    """
    overrides = production.models.select("node_name", "materialized_as")
    regenerated = models_to_nodes(models, TRIAL).drop("materialized_as")
    regenerated = regenerated.join(overrides, "node_name", "left")
    copied = production.nodes.withColumn("tree", lit(TRIAL))
    copied = copied.join(regenerated, "node_name", "anti")
    source_nodes = build_source_nodes(models.select(explode("sources"), lit(TRIAL)))
    source_nodes = source_nodes.join(production.nodes, "node_name", "anti")
    return copied.unionByName(regenerated).unionByName(
        source_nodes, allowMissingColumns=True
    )


def diff_trial_models(
    production: ModelTree, trial: ModelTree, models: DataFrame, row_counts: DataFrame
) -> DataFrame:
    """Compare each generated model in the trial tree with its production version.

    ``change`` is ``added`` if production has no model of that name, ``rewired`` if the legacy file
    and the production model read different tables, and ``same_inputs`` otherwise. Each version's
    default materialization is derived from its own sources.
    """
    model_name = col("node_name").alias("model_name")
    default_materialization = choose_materialization(
        col("model_name"), col("source_rows")
    )
    prod_models = (
        production.models.select(
            model_name, "materialized_as", extract_inputs("body").alias("prod_inputs")
        )
        .join(
            get_max_source_rows(production.source_reads(), row_counts),
            "model_name",
            "left",
        )
        .withColumn(
            "prod_materialization", coalesce("materialized_as", default_materialization)
        )
    )
    trial_models = trial.models.select(model_name, col("body").alias("trial_body"))
    line_changes = ModelTree(production.models).changes_in(ModelTree(trial.models))

    def sorted_difference(left: Column, right: Column) -> Column:
        return sort_array(array_except(left, right))

    inputs = concat("sources", "refs")
    prod_inputs = coalesce("prod_inputs", string_array())
    added = sorted_difference(inputs, prod_inputs)
    removed = sorted_difference(prod_inputs, inputs)
    change_cases = [
        (col("prod_inputs").isNull(), "added"),
        (size(added) + size(removed) > 0, "rewired"),
    ]
    return (
        models.join(trial_models, "model_name")
        .join(prod_models, "model_name", "left")
        .join(
            line_changes.select(model_name, "lines_added", "lines_removed"),
            "model_name",
            "left",
        )
        .fillna({"lines_added": 0, "lines_removed": 0})
        .select(
            "model_name",
            first_match(change_cases, "same_inputs").alias("change"),
            added.alias("inputs_added"),
            removed.alias("inputs_removed"),
            "prod_materialization",
            coalesce("materialized_as", "materialization").alias(
                "trial_materialization"
            ),
            "lines_added",
            "lines_removed",
            "trial_body",
        )
    )
