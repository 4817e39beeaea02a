"""Storage layout and publishing for an environment's tables, views and reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tierhouse.errors import ConfigurationError
from tierhouse.functions.naming import get_model_role
from tierhouse.operators.merge import merge_into
from tierhouse.sources import files
from tierhouse.sources.catalog import register_view
from tierhouse.sources.scratch import new_scratch_folder
from tierhouse.sources.stored import StoredTable
from tierhouse.sources.views import ViewDefinition, define_view, drop_view

LAYERS = ("bronze", "silver", "gold")


class Warehouse:
    """A single environment (such as ``dev``, ``prod``, a trial or a branch) under a root folder.

    Each layer is a schema named ``<environment>_<schema>``, with one folder per materialized model.
    Published models can be queried in the session as ``<schema>_<model>``. If ``root`` is omitted,
    the warehouse uses a new folder in the cluster's shared storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        environment: str = "dev",
        schemas: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root or new_scratch_folder(spark, "warehouse")
        self.environment = environment
        self.schemas = dict(schemas or {})
        self._definitions: dict[str, ViewDefinition] = {}
        self._exposed: set[str] = set()

    def beside(self, environment: str) -> Warehouse:
        """Return a warehouse for another environment under the same root."""
        return Warehouse(self.spark, self.root, environment, self.schemas)

    def schema(self, layer: str) -> str:
        """Return a layer's schema name."""
        return f"{self.environment}_{self.schemas.get(layer, layer)}"

    def folder(self, layer: str) -> str:
        """Return the folder of a layer's schema."""
        return f"{self.root}/{self.schema(layer)}"

    def sql_name(self, model: str) -> str:
        """Return the view name used to query a model in SQL."""
        return f"{self.schema(get_model_role(model).layer)}_{model}"

    def table(self, model: str, partition_by: str | None = None) -> StoredTable:
        """Return a model's table, inferring the layer from the model name."""
        return StoredTable(
            self.spark,
            f"{self.folder(get_model_role(model).layer)}/{model}",
            partition_by,
        )

    def bronze_table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return a bronze table by its physical name, including the prefix."""
        return StoredTable(self.spark, f"{self.folder('bronze')}/{name}", partition_by)

    def report(self, name: str, file_format: str = "json") -> StoredTable:
        """Return a report table, intended for review and downstream stages rather than queries."""
        return StoredTable(
            self.spark, f"{self.folder('reports')}/{name}", file_format=file_format
        )

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a JSON report and read it back."""
        return self.report(name).replace(df).read()

    def ref(self, model: str) -> DataFrame:
        """Read a published model by name."""
        return self._definitions.get(model, self.table(model).read)()

    def publish(
        self,
        model: str,
        definition: ViewDefinition,
        materialization: str,
        unique_key: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> DataFrame:
        """Publish a model with the given materialization and return the published DataFrame.

        A ``view`` stores no data and is recomputed from its current sources on every read.
        An ``ephemeral`` model works the same way but is not registered in SQL. A ``table`` is
        fully overwritten. An ``incremental`` model is upserted on ``unique_key``, or appended to
        if it has no key.
        """
        table = self.table(model, partition_by)
        self._definitions.pop(model, None)
        match materialization:
            case "view":
                self._definitions[model] = definition
            case "ephemeral":
                self._definitions[model] = definition
                self._exposed.discard(model)
                drop_view(self.spark, self.sql_name(model))
                return definition()
            case "table":
                table.replace(definition())
            case "incremental" if unique_key:
                merge_into(table, definition(), unique_key)
            case "incremental":
                table.append(definition())
            case _:
                raise ConfigurationError(
                    f"{model}: unknown materialization {materialization}"
                )
        return self.expose(model)

    def expose(self, model: str) -> DataFrame:
        """Register a model as a session view that reflects later commits from this process."""
        self._exposed.add(model)
        return define_view(self.spark, self.sql_name(model), lambda: self.ref(model))

    def register_in_catalog(self) -> list[str]:
        """Register a ``<schema>.<table>`` catalog view for each stored table and return the names.

        Other sessions and SQL tools can then query the current snapshot of each table. Each view
        is replaced atomically, so registering after a run never exposes partially built data.
        """
        view_names = []
        for layer in LAYERS:
            for name in files.list_names(self.spark, self.folder(layer)):
                table = StoredTable(self.spark, f"{self.folder(layer)}/{name}")
                if table.exists():
                    register_view(table, self.schema(layer), name)
                    view_names.append(f"{self.schema(layer)}.{name}")
        return view_names

    def withdraw(self) -> None:
        """Drop this warehouse's session views. Stored tables are not affected."""
        while self._exposed:
            drop_view(self.spark, self.sql_name(self._exposed.pop()))
