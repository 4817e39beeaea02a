"""Custom scalar functions that SQL models call by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SqlFunction:
    """A scalar SQL UDF. Catalyst inlines the body, so calls add no overhead."""

    name: str
    parameters: str
    returns: str
    body: str

    def deploy(self, spark: SparkSession) -> None:
        """Register the function in this session, replacing any existing definition."""
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({self.parameters}) "
            f"RETURNS {self.returns} RETURN {self.body}"
        )
