"""Lineage and dependencies between the estate's tables, files and entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    floor,
    inline,
    lit,
    lower,
    map_from_entries,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from tierhouse.functions.columns import evaluate_once, first_match, string_array
from tierhouse.functions.naming import ROLES
from tierhouse.migration.tables import collect_step_tables, table_names
from tierhouse.operators import graph
from tierhouse.operators.joins import prepare_lookup, pack_group_key
from tierhouse.operators.ranking import with_row_number
from tierhouse.sources.registry import Registry
from tierhouse.sources.scratch import pinned

SMALL_ENTITY_FILES = 50


def extract_file_tables(steps: DataFrame, registry: Registry) -> DataFrame:
    """Collect the ``tables`` referenced by each well-formed file."""
    valid_steps = steps.filter(~col("malformed"))
    return valid_steps.groupBy("file_path", "entity").agg(
        collect_step_tables(registry).alias("tables")
    )


def build_table_links(files: DataFrame) -> DataFrame:
    """Link each table that a file only reads (``src``) to each table that it writes (``dst``)."""
    reads = files.withColumn("outputs", _output_tables()).withColumn(
        "src", explode(_inputs())
    )
    return reads.select("file_path", "entity", "src", explode("outputs").alias("dst"))


def aggregate_table_edges(links: DataFrame) -> DataFrame:
    """Aggregate links into distinct edges, each with its file count and first file path."""
    return links.groupBy("src", "dst").agg(
        count("*").alias("file_count"), F.min("file_path").alias("first_file")
    )


def suggest_cycle_breaks(links: DataFrame) -> DataFrame:
    """List the edges on cycles, and flag those that point against the staging-to-fact order.

    Ties within a role are broken by name. The order is total, so removing the flagged edges breaks
    every cycle.
    """

    def sort_key(table: str) -> Column:
        prefix_matches = (
            upper(table).startswith(role.model_prefix.upper()) for role in ROLES
        )
        rank = first_match(
            ((match, rank) for rank, match in enumerate(prefix_matches, start=1)), 0
        )
        return struct(rank.alias("rank"), col(table).alias("name"))

    return graph.cycle_edges(links).withColumn(
        "is_break_candidate", sort_key("dst") <= sort_key("src")
    )


def compute_execution_order(
    files: DataFrame, limit: int = SMALL_ENTITY_FILES
) -> DataFrame:
    """Topologically sort each entity's files so that a table is written before it is read.

    An entity with a cycle has no safe order, so ``run_order`` is null for all its files. Entities
    with at most ``limit`` files (nearly all of them) get their levels and order in one shuffle.
    """
    files = pinned(
        files.select(
            "file_path",
            "entity",
            _inputs().alias("inputs"),
            _output_tables().alias("outputs"),
        )
    )
    large_entities = prepare_lookup(
        files.groupBy("entity").count().filter(col("count") > limit)
    )
    order = _order_files_in_row(files.join(large_entities, "entity", "anti"))
    if large_entities.isEmpty():
        return order
    return order.unionByName(
        _order_files_distributed(files.join(large_entities, "entity", "semi"))
    )


def get_model_usage(references: DataFrame) -> DataFrame:
    """Return one row per internal table (``model_name``) and entity that reads or writes it."""
    return (
        references.filter(col("origin") == "internal")
        .groupBy(lower("table_name").alias("model_name"), "entity")
        .agg(bool_or(col("access") == "write").alias("writes"))
    )


def find_shared_models(usage: DataFrame, existing: DataFrame) -> DataFrame:
    """List the models that several entities use, which must be built once and not per entity.

    ``existing`` has one column, the names of the models that have been built already.
    """
    built_models = existing.toDF("model_name").withColumn("already_exists", lit(True))
    return (
        usage.groupBy("model_name")
        .agg(
            count("*").alias("entity_count"),
            count_if("writes").alias("writer_count"),
            F.min(when(col("writes"), col("entity"))).alias("first_writer"),
        )
        .filter(col("entity_count") > 1)
        .join(built_models, "model_name", "left")
        .fillna({"already_exists": False})
    )


def find_independent_groups(
    entities: DataFrame, usage: DataFrame, existing: DataFrame
) -> DataFrame:
    """Group entities into connected components, linked by shared models not in ``existing``.

    Each entity that uses a model is linked to the first such entity, to avoid all-pairs edges.
    """
    unbuilt = pinned(usage.join(existing.toDF("model_name"), "model_name", "anti"))
    first_entities = unbuilt.groupBy("model_name").agg(F.min("entity").alias("dst"))
    edges = unbuilt.join(
        prepare_lookup(first_entities), "model_name"
    ).withColumnRenamed("entity", "src")
    components = graph.connected_components(edges.filter(col("src") != col("dst")))
    return entities.join(
        components.withColumnRenamed("node", "entity"), "entity", "left"
    ).select(
        "entity",
        coalesce("component", "entity").alias("group_name"),
        coalesce("component_size", lit(1)).alias("group_size"),
    )


def _order_files_in_row(files: DataFrame) -> DataFrame:
    def with_dependencies(file: Column) -> Column:
        writers = F.filter(
            "files", lambda x: arrays_overlap(x["outputs"], file["inputs"])
        )
        return struct(
            file["file_path"].alias("path"), writers["file_path"].alias("depends_on")
        )

    def build_edges(file: Column) -> Column:
        # Link every file from a common start node, so that isolated files also get a level.
        predecessors = array_append(file["depends_on"], "")
        dst = file["path"].alias("dst")
        return transform(predecessors, lambda src: struct(src.alias("src"), dst))

    file_struct = struct("file_path", "inputs", "outputs")
    levels = graph.levels_within(col("links"))
    ranked = sort_array(transform(levels, lambda x: struct(x["level"], x["node"])))
    ranked = ranked.cast("array<struct<level: int, file_path: string>>")
    has_cycle = col("ranked")[0]["level"].isNull()
    return (
        files.groupBy(pack_group_key("entity"))
        .agg(sort_array(collect_list(file_struct)).alias("files"))
        .withColumn("files", evaluate_once(transform("files", with_dependencies)))
        .withColumn("links", evaluate_once(flatten(transform("files", build_edges))))
        .withColumn(
            "ranked", evaluate_once(F.filter(ranked, lambda x: x["file_path"] != ""))
        )
        .select("*", posexplode("ranked").alias("place", "file"))
        .select(
            "file.file_path",
            "key.entity",
            element_at(map_from_entries("files"), col("file.file_path")).alias(
                "depends_on"
            ),
            (col("file.level") - 1).alias("run_level"),
            when(~has_cycle, col("place") + 1).alias("run_order"),
        )
    )


def _order_files_distributed(files: DataFrame) -> DataFrame:
    levels = pinned(_compute_run_levels(files))
    cyclic_entities = prepare_lookup(
        levels.filter(col("run_level").isNull()).groupBy("entity").count()
    )
    return (
        with_row_number(levels, "entity", ["run_level", "file_path"], "position")
        .join(cyclic_entities, "entity", "left")
        .join(_get_file_dependencies(files), "file_path", "left")
        .select(
            "file_path",
            "entity",
            coalesce("depends_on", string_array()).alias("depends_on"),
            "run_level",
            when(col("count").isNull(), col("position").cast("int")).alias("run_order"),
        )
    )


def _compute_run_levels(files: DataFrame) -> DataFrame:
    """Compute topological levels on a bipartite file-table graph, avoiding a writer-reader join.

    Every file is linked from a common start node, which puts files on the graph's odd levels.
    """
    file_node = concat(lit("file "), "file_path")

    def make_edge(src: Column, dst: Column) -> Column:
        return struct(src.alias("src"), dst.alias("dst"))

    edges = concat(
        array(make_edge(lit("start"), file_node)),
        transform(
            "inputs", lambda name: make_edge(concat(lit("table "), name), file_node)
        ),
        transform(
            "outputs", lambda name: make_edge(file_node, concat(lit("table "), name))
        ),
    )
    levels = graph.levels_by_group(files.select("entity", inline(edges)), "entity")
    return levels.filter(col("node").startswith("file ")).select(
        regexp_replace("node", r"\Afile ", "").alias("file_path"),
        "entity",
        floor(col("level") / 2).cast("int").alias("run_level"),
    )


def _get_file_dependencies(files: DataFrame) -> DataFrame:
    """For each file, list the files in the same entity that write its input tables."""
    join_keys = ["entity", "table_name"]
    writers = files.select("entity", explode("outputs"), "file_path").toDF(
        *join_keys, "writer"
    )
    return (
        files.withColumn("table_name", explode("inputs"))
        .join(prepare_lookup(writers), join_keys)
        .groupBy("file_path")
        .agg(sort_array(collect_set("writer")).alias("depends_on"))
    )


def _output_tables() -> Column:
    return table_names("tables", access="write")


def _inputs() -> Column:
    # A file that reads its own target is loading incrementally, so that read is not a dependency.
    return array_except(table_names("tables", access="read"), _output_tables())
