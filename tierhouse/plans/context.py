"""Run parameters, fixed at the start of a run so that all models see the same values."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tierhouse.functions.dates import moment
from tierhouse.operators.lookups import FILTER_LANGUAGE, LABEL_LANGUAGE


@dataclass(frozen=True)
class RunContext:
    """A run's ID and parameters. ``variables`` supplies the ``var()`` values for SQL models."""

    run_id: str = field(default_factory=lambda: f"run-{uuid.uuid4().hex[:12]}")
    started_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )
    process_until: date | None = None
    label_language: int = LABEL_LANGUAGE
    filter_language: int = FILTER_LANGUAGE
    variables: Mapping[str, object] = field(default_factory=dict)

    @property
    def stamp(self) -> str:
        """The start time as a compact string, such as ``20240203_160506``."""
        return self.started_at.strftime("%Y%m%d_%H%M%S")

    @property
    def parameters(self) -> dict[str, object]:
        """Named parameter values for translated SQL and SQL models."""
        time_params = {"run_stamp": self.stamp, "run_started_at": str(self.started_at)}
        return {"run_id": self.run_id, **time_params, **self.variables}

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add the ``run_id`` and ``loaded_at`` audit columns to record which run wrote each row."""
        audit_cols = {"run_id": lit(self.run_id), "loaded_at": moment(self.started_at)}
        return df.withColumns(audit_cols)


# A fixed run ID and start time make builds reproducible. Schedulers pass their own context.
FIRST_RUN = RunContext("run-0001", datetime(2024, 2, 3, 4, 5, 6))
