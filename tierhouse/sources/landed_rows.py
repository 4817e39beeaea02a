"""Source tables landed as string cells, with the catalog schema applied on read."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, map_from_entries

from tierhouse.functions.columns import evaluate_once
from tierhouse.sources.stored import StoredTable

_PLAIN_TYPES = {"FLOAT": "decimal(24,6)", "DATE": "timestamp_ntz", "BOOLEAN": "boolean"}
_VALUE_PATTERNS = {
    "string": "(?s).+",
    "boolean": "true|false",
    "timestamp_ntz": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def spark_type(legacy_type: str | None, min_places: int = 0) -> str | None:
    """Map a legacy catalog type to a Spark SQL type, or return None if it is unsupported."""
    if match := re.fullmatch(r"NUMBER\((\d+),(\d+)\)", legacy_type or ""):
        integer_digits = int(match[1]) - int(match[2])
        scale = max(int(match[2]), min(min_places, 38 - integer_digits))
        is_valid = integer_digits >= 0 and 0 < integer_digits + scale <= 38
        return f"decimal({integer_digits + scale},{scale})" if is_valid else None
    if re.fullmatch(r"VARCHAR\(\d+\)", legacy_type or ""):
        return "string"
    return _PLAIN_TYPES.get(legacy_type)


@dataclass(frozen=True)
class LandedRows:
    """Rows from many source tables, stored in a single table partitioned by table name."""

    store: StoredTable

    def land(self, rows: DataFrame) -> None:
        """Store each row's ``cells`` as a map, keeping the first cell for each column name."""
        rows = rows.withColumn("names", evaluate_once("cells.column_name"))
        names = col("names")
        deduped = F.filter(
            "cells", lambda _, i: array_position(names, get(names, i)) == i + 1
        )
        self.store.replace(
            rows.select("table_name", map_from_entries(deduped).alias("cells"))
        )

    def table_names(self) -> DataFrame:
        """Return the distinct ``table_name`` values of the stored rows."""
        return self.store.read().select("table_name").distinct()

    def read(self, table_name: str, columns: list[Row]) -> DataFrame:
        """Read one table, given each column's ``column_name``, ``data_type`` and ``stored_as``.

        Cells that are missing, empty or invalid for their type become null. Columns with an
        unknown type remain strings.
        """
        df = self.store.read_partitions([table_name])
        return df.selectExpr(*map(_cast_cell_sql, columns))


def _cast_cell_sql(column: Row) -> str:
    """Build a column's cast as SQL, which plans much faster than the Column API on wide tables."""
    data_type = spark_type(column.data_type) or "string"
    if match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
        pattern = f"-?[0-9]+([.](?=[0-9])[0-9]{{0,{match[2]}}})?"
    else:
        pattern = _VALUE_PATTERNS[data_type]
    cell = f"try_element_at(cells, string(X'{column.column_name.encode().hex()}'))"
    cast_expr = (
        rf"IF({cell} RLIKE r'\A(?:{pattern})\z', try_cast({cell} AS {data_type}), NULL)"
    )
    return f"{cast_expr} AS `{column.stored_as.replace('`', '``')}`"
