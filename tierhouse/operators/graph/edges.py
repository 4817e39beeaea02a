"""Utilities for reshaping edge tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, stack, xxhash64

from tierhouse.sources.scratch import pinned


def explode_rows(
    df: DataFrame, output_cols: Sequence[str], *output_rows: tuple
) -> DataFrame:
    """Expand each row into several in one scan. Strings in ``output_rows`` are column names."""
    values = (
        col(v) if isinstance(v, str) else lit(v) for row in output_rows for v in row
    )
    return df.select(stack(lit(len(output_rows)), *values).alias(*output_cols))


def join_endpoint_values(edges: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join a two-column lookup to both edge endpoints, adding ``at_src`` and ``at_dst``."""
    return edges.join(lookup.toDF("src", "at_src"), "src").join(
        lookup.toDF("dst", "at_dst"), "dst"
    )


@dataclass(frozen=True)
class NumberedGraph:
    """A graph with non-negative integer node IDs.

    Integers aggregate and shuffle much faster than names. The IDs are hashes, so assigning them
    needs no join. In the rare case of a collision they are regenerated with a new seed.
    """

    named_edges: DataFrame
    seed: int

    @classmethod
    def of(cls, edges: DataFrame) -> NumberedGraph:
        """Materialize the edges and assign each node a unique ID."""
        edges = pinned(edges.select("src", "dst"))
        candidates = (cls(edges, seed) for seed in count())
        return next(
            g
            for g in candidates
            if g.nodes.groupBy("id").count().filter("count > 1").isEmpty()
        )

    def number(self, column: str) -> Column:
        """Return the ID of the node in ``column``."""
        return shiftrightunsigned(xxhash64(lit(self.seed), column), 1)

    @property
    def edges(self) -> DataFrame:
        """The edges with node IDs as endpoints."""
        return self.named_edges.select(
            *(self.number(c).alias(c) for c in ("src", "dst"))
        )

    @property
    def nodes(self) -> DataFrame:
        """Each distinct ``node`` with its ``id``."""
        names = explode_rows(self.named_edges, ["node"], ("src",), ("dst",)).distinct()
        return names.withColumn("id", self.number("node"))
