"""A legacy ETL estate: its definition files together with the migration registry."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, explode, lit

from tierhouse.functions.naming import file_role, file_stem, model_name
from tierhouse.functions.sql_text import extract_variables
from tierhouse.sources.definitions import (
    DEFAULT_LAYOUT,
    XmlLayout,
    file_kind,
    parse_steps,
    read_definition_tree,
)
from tierhouse.sources.extracts import Extracts
from tierhouse.sources.registry import Registry
from tierhouse.sources.scratch import pinned


@dataclass(frozen=True)
class Estate:
    """``definitions`` has one row per file: path, entity, modification time and content."""

    definitions: DataFrame
    registry: Registry
    layout: XmlLayout = DEFAULT_LAYOUT

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        definitions_dir: str | None = None,
        layout: XmlLayout = DEFAULT_LAYOUT,
    ) -> Estate:
        """Load the estate from the extracts, reading files from ``definitions_dir`` if given."""
        extracts = Extracts(spark, data_dir)
        if definitions_dir is None:
            definitions = extracts.read_for_parsing("etl_files")
        else:
            definitions = pinned(read_definition_tree(spark, definitions_dir))
        return cls(definitions, Registry(extracts.read("registry_entries")), layout)

    def of_entity(self, entity: str) -> Estate:
        """Filter the estate to one entity's files."""
        return replace(
            self, definitions=self.definitions.filter(col("entity") == entity)
        )

    def active_files(self) -> DataFrame:
        """Return the transformations and jobs that the registry does not exclude."""
        is_definition = file_kind(col("file_path")).isNotNull()
        return self.definitions.filter(is_definition).join(
            self._excluded(), "file_path", "anti"
        )

    def listing(self) -> DataFrame:
        """Return the kind, role and target model name of each active file."""
        stem = file_stem(col("file_path"))
        return self.active_files().select(
            "file_path",
            "entity",
            file_kind(col("file_path")).alias("file_kind"),
            file_role(stem).alias("role"),
            model_name(stem).alias("model_name"),
        )

    def exclusion_findings(self) -> DataFrame:
        """List exclusions that match no file, and active files that may need to be excluded.

        A file that uses a deprecated variable depends on a decommissioned system.
        """
        deprecated = self.registry.entries("variable").filter(
            col("kind") == "deprecated"
        )
        stale = self._excluded().join(self.definitions, "file_path", "anti")
        variable_usage = self.active_files().select(
            "file_path",
            lit("uses_deprecated").alias("finding"),
            explode(array_distinct(extract_variables("content"))).alias("variable"),
        )
        obsolete = variable_usage.join(
            deprecated, col("variable") == col("entry_name"), "semi"
        )
        stale = stale.withColumn("finding", lit("no_such_file"))
        return obsolete.unionByName(stale, allowMissingColumns=True)

    def steps(self) -> DataFrame:
        """Parse the active files into one row per step."""
        return parse_steps(self.active_files(), self.layout)

    def _excluded(self) -> DataFrame:
        return self.registry.entries("exclusion").select(
            col("entry_name").alias("file_path")
        )
