"""Register stored tables as Spark catalog views for other sessions and SQL tools."""

from __future__ import annotations

from collections import defaultdict

from tierhouse.sources import files
from tierhouse.sources.stored import StoredTable, parse_partition_folder


def register_view(table: StoredTable, schema: str, name: str) -> None:
    """Atomically point the view ``schema.name`` at a Parquet table's current files."""
    table.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    table.spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{name}` AS {_query(table)}")


def _query(table: StoredTable) -> str:
    """Build the view query, selecting partition values as literals to allow partition pruning."""
    dtypes = dict(table.read().dtypes)
    root = files.qualify_path(table.spark, table.path)

    def build_select(constants: dict[str, str | None]) -> str:
        literals = {
            name: "NULL" if val is None else repr(val)
            for name, val in constants.items()
        }
        return "SELECT " + ", ".join(
            (
                f"CAST({literals[name]} AS {dtype}) AS `{name}`"
                if name in literals
                else f"`{name}`"
            )
            for name, dtype in dtypes.items()
        )

    folders_by_partition = defaultdict(list)
    for folder in table.last_commit().folders:
        folders_by_partition[parse_partition_folder(folder)].append(folder)
    partition_queries = [
        f"{build_select({column: value})} FROM parquet.`{root}/{{{','.join(folders)}}}`"
        for (column, value), folders in folders_by_partition.items()
    ]
    return (
        " UNION ALL ".join(partition_queries)
        or f"{build_select(dict.fromkeys(dtypes))} WHERE false"
    )
