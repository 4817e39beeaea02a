"""File-based projects: one ``.sql`` file per model, with data tests declared in ``.yml`` files."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame

from tierhouse.functions.naming import ROLES
from tierhouse.operators.checks import suite_from_config
from tierhouse.plans.model import Project
from tierhouse.plans.sql_model import sql_model
from tierhouse.plans.warehouse import Warehouse
from tierhouse.sources.stored import StoredTable


@dataclass(frozen=True)
class StoredInputs:
    """External inputs available to SQL models: bronze tables and previously built models."""

    warehouse: Warehouse

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the warehouse."""
        return self._table(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read the table."""
        return self._table(name).read()

    def _table(self, name: str) -> StoredTable:
        is_model = name.startswith(tuple(role.model_prefix for role in ROLES))
        return (
            self.warehouse.table(name)
            if is_model
            else self.warehouse.bronze_table(name)
        )


def load_project(folder: str) -> Project:
    """Load models and tests from a local folder, such as a repository checkout."""
    import yaml

    paths = sorted(Path(folder).rglob("*.sql"))
    models = [sql_model(path.stem, path.read_text(encoding="utf-8")) for path in paths]
    checks = {}
    for path in sorted(Path(folder).rglob("*.yml")):
        for model_config in yaml.safe_load(path.read_text(encoding="utf-8")).get(
            "models", ()
        ):
            checks[model_config["name"]] = [
                _parse_check_config(column["name"], test)
                for column in model_config.get("columns") or ()
                for test in column.get("tests", ())
            ]
    return Project(models, suite_from_config(checks))


def _parse_check_config(
    column: str, test: str | Mapping[str, Mapping]
) -> dict[str, object]:
    """Parse ``unique``, ``accepted_values: {values: [...]}`` or ``relationships: {to, field}``."""
    ((test_type, settings),) = ({test: {}} if isinstance(test, str) else test).items()
    if test_type == "relationships":
        parent = re.findall(r"\w+", settings["to"])[-1]
        settings = {"parent": parent, "parent_column": settings["field"]}
    return {"test": test_type, "column": column, **settings}
