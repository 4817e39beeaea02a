"""Helpers for building synthetic test corpora. No text here comes from a real document."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally for intermediate results.
RESERVED_COLUMN_NAMES = (
    "key row kept count content digest lines dropped fingerprint score toxic piece id size overlap"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def random_text(num_words: int, seed: object) -> str:
    """Generate deterministic random text that shares no passage with text from other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_reserved_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit(f"own {name}") for name in RESERVED_COLUMN_NAMES})


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long text, duplicate rows and IDs, and a null ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, random_text(120_000, "long")),
        (5, random_text(40, "twice")),
        (5, random_text(40, "twice")),
        (6, random_text(40, "one")),
        (6, random_text(40, "other")),
        (None, random_text(40, "nameless")),
        (7, "İstanbul ΣΊΣΥΦΟΣ 😀 \x00   ß"),
    ]


def table(data_dir: str, name: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts, without Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
