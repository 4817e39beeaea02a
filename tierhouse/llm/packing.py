"""Packing documents into training sequences with bulk-synchronous best-fit bin packing.

Each pass range-sorts the pending chunks together with the gaps (free space) in open sequences,
largest first. In that order, each gap is pushed onto a stack and each chunk pops the top one, the
smallest gap that fits it. When chunks compete for a gap, the longest is therefore assigned first
and the others get the next gaps. The stack is never materialised: a row's height is a running sum
that each partition computes independently from one carry value per size, and a chunk's gap is the
preceding row at the same height. The gaps are then shrunk and the remaining rows are sorted again.

Sequences are opened only when a lower bound proves that they are needed. The number of passes
depends mostly on the length distribution: about ten for web text, regardless of data volume.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tierhouse.errors import ConfigurationError
from tierhouse.llm.tokenizing import ID_BYTES, Tokenizer, serialize_ids
from tierhouse.llm.workers import (
    spark_to_arrow_schema,
    to_record_batch,
    decode_texts,
    map_slices,
)
from tierhouse.operators.joins import union_all
from tierhouse.sources.scratch import pinned

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def chunk_documents(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian
    32-bit integers. A null or empty text yields one chunk containing ``end_id``. A null ``doc_id``
    stays null, duplicate rows are chunked independently, and other columns are ignored.
    """
    arrow_schema = spark_to_arrow_schema(_CHUNKS_SCHEMA)
    end_token_bytes = serialize_ids([end_id])

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), decode_texts(batch["text"])
        ):
            ids = tokenizer.encode(text) + end_token_bytes
            for chunk_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, capacity)
            ):
                chunk = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                yield doc_id, chunk_index, start, len(chunk) // ID_BYTES, chunk

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(iter_chunks(batch), arrow_schema) for batch in batches)

    return map_slices(documents.select("doc_id", "text"), chunk_batches, _CHUNKS_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset``, based on its ``length``.

    Every row is placed exactly once, including duplicates, and sequences are contiguous. Ties are
    broken by row hash, so packing is deterministic. Empty input returns empty output. Other columns
    are shuffled in every pass, so omit large ones; existing columns with the two output names are
    replaced. A length that is null or outside 1 to ``capacity`` raises ``ConfigurationError``.
    """
    chunks = chunks.drop("sequence_id", "offset")
    pending = chunks.select(
        lit(False).alias("is_gap"),
        coalesce(col("length").cast("long"), lit(0)).alias("size"),
        xxhash64(struct("*")).alias("id"),
        struct("*").alias("piece"),
    )
    pending, sequence_count = pinned(pending), 0
    null_long = lit(None).cast("long")
    placements = [
        pending.limit(0).select(
            "piece", null_long.alias("id"), null_long.alias("offset")
        )
    ]
    while sweep := _Sweep.over(pending, capacity):
        pass_result = pinned(
            _assign_chunks_to_gaps(sweep.stack(sequence_count), capacity)
        )
        sequence_count += sweep.new_sequences
        is_gap = col("is_gap")
        has_chunk = col("piece").isNotNull()
        placements.append(
            pass_result.filter(is_gap & has_chunk).select("piece", "id", "offset")
        )
        is_usable = col("is_first_seat") & (col("size") >= sweep.shortest)
        pending = pass_result.filter(~is_gap | is_usable).select(
            "is_gap", "size", "id", when(~is_gap, col("piece")).alias("piece")
        )
        deferred = sweep.rows.filter(
            col("size").between(sweep.shortest, sweep.resting_size)
        )
        pending = pending.union(deferred.select(*pending.columns))
        if pending.filter(~is_gap).isEmpty():
            break
    return union_all(placements).select(
        "piece.*", col("id").alias("sequence_id"), "offset"
    )


def build_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Pack chunks and return ``ids``, ``doc_ids`` and their ``offsets`` for each ``sequence_id``.

    Token ids are written once and shuffled once; only the lengths go through the packing passes.
    """
    indexed_chunks = pinned(chunks.withColumn("number", monotonically_increasing_id()))
    placements = pack_chunks(indexed_chunks.select("number", "length"), capacity).drop(
        "length"
    )
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        indexed_chunks.join(placements, "number")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            concatenated_ids.alias("ids"),
        )
    )


@dataclass(frozen=True)
class _Sweep:
    """Chunks and gaps in sorted range partitions, with a row count for each run of equal size.

    There are at most two runs per size plus one per partition, regardless of the number of rows.
    """

    rows: DataFrame
    capacity: int
    part: np.ndarray
    size: np.ndarray
    is_gap: np.ndarray
    first: np.ndarray
    count: np.ndarray

    @classmethod
    def over(cls, pending: DataFrame, capacity: int) -> _Sweep | None:
        """Sort the pending rows into a sweep, or return None if they contain no chunks."""
        sort_order = [desc("size"), desc("is_gap"), asc("id")]
        position_cols = {
            "part": spark_partition_id(),
            "position": monotonically_increasing_id(),
        }
        sorted_rows = pending.repartitionByRange(*sort_order).sortWithinPartitions(
            *sort_order
        )
        rows = pinned(sorted_rows.withColumns(position_cols))
        run_aggregates = [F.min("position").alias("first"), F.count("*").alias("count")]
        runs = (
            rows.groupBy("part", "size", "is_gap")
            .agg(*run_aggregates)
            .toArrow()
            .sort_by("first")
        )
        sweep = cls(rows, capacity, *(column.to_numpy() for column in runs.columns))
        if sweep.is_gap.all():
            return None
        if sweep.shortest < 1 or sweep.longest > capacity:
            raise ConfigurationError(f"every length must lie between 1 and {capacity}")
        return sweep

    @property
    def longest(self) -> int:
        return int(self.size[~self.is_gap].max())

    @property
    def shortest(self) -> int:
        return int(self.size[~self.is_gap].min())

    @property
    def resting_size(self) -> int:
        """The size at or below which rows are deferred to a later pass.

        While long chunks are pending, only those close to the longest are placed. A much shorter
        chunk would take a gap that a long one fills better in the next pass.
        """
        if 4 * self.longest <= self.capacity:
            return 0
        return min(self.longest, self.capacity // 2) * 3 // 4

    @property
    def new_sequences(self) -> int:
        """A lower bound on the number of sequences that must be opened.

        Chunks of at least a given size fit only into gaps of at least that size, and no two chunks
        over half the capacity can share a gap.
        """
        net_demand = np.where(self.is_gap, -self.count, self.count)
        token_bound = -(-np.cumsum(net_demand * self.size).max() // self.capacity)
        count_bound = np.cumsum(net_demand[2 * self.size > self.capacity]).max(
            initial=0
        )
        return int(max(token_bound, count_bound))

    def stack(self, first_new_id: int) -> DataFrame:
        """Return the chunks and gap slots, including new sequences, with their stack ``height``.

        A gap gets one slot for each time the longest pending chunk fits into it, and at least one,
        so that short chunks fill it in few passes.
        """
        spark = self.rows.sparkSession
        slots_per_sequence = self.capacity // self.longest
        step = np.where(self.is_gap, np.maximum(self.size // self.longest, 1), -1)
        height_after = self.new_sequences * slots_per_sequence + np.cumsum(
            step * self.count
        )
        runs = {
            name: getattr(self, name) for name in ("part", "size", "is_gap", "first")
        }
        run_offsets = pa.table(
            {**runs, "step": step, "carry": height_after - step * self.count}
        )
        height_before = col("carry") + (col("position") - col("first")) * col("step")
        rows = (
            self.rows.filter(col("size") > self.resting_size)
            .join(
                broadcast(spark.createDataFrame(run_offsets)),
                ["part", "size", "is_gap"],
            )
            .select(
                "is_gap", "size", "id", "piece", "step", height_before.alias("before")
            )
        )
        new_gaps = spark.range(self.new_sequences).select(
            lit(True).alias("is_gap"),
            lit(self.capacity).alias("size"),
            (col("id") + first_new_id).alias("id"),
            lit(slots_per_sequence).alias("step"),
            (col("id") * slots_per_sequence).alias("before"),
        )
        # Avoid generating rows for slots below the lowest height that any chunk reaches.
        min_chunk_height = (
            int(height_after[~self.is_gap & (self.size > self.resting_size)].min()) + 1
        )
        max_height = col("before") + greatest("step", lit(0))
        min_height = least(
            max_height, greatest(col("before") + 1, lit(min_chunk_height))
        )
        return rows.unionByName(new_gaps, allowMissingColumns=True).select(
            "is_gap",
            "size",
            "id",
            "piece",
            explode(sequence(min_height, max_height)).alias("height"),
        )


def _assign_chunks_to_gaps(stack: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk to the preceding slot at the same stack height, and shrink the gaps.

    At each height, slots and chunks alternate with each size at most once, so windows stay small.
    """
    is_gap = col("is_gap")
    height_window = Window.partitionBy("height").orderBy(desc("size"), desc("is_gap"))
    matched = stack.withColumns(
        {
            "piece": when(is_gap, lead("piece").over(height_window)).otherwise(
                col("piece")
            ),
            "taken": when(
                is_gap, lead("size", default=0).over(height_window)
            ).otherwise(0),
            "is_seated": ~is_gap & lag("is_gap", default=False).over(height_window),
        }
    ).filter(~col("is_seated"))

    partition_key = when(is_gap, col("id")).otherwise(col("height"))
    slot_window = Window.partitionBy("is_gap", "owner").orderBy(desc("height"))
    full_slot_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_tokens = F.sum("taken").over(slot_window) - col("taken")
    return matched.withColumn("owner", partition_key).select(
        "is_gap",
        "id",
        "piece",
        (capacity - col("size") + preceding_tokens).alias("offset"),
        (row_number().over(slot_window) == 1).alias("is_first_seat"),
        (col("size") - F.sum("taken").over(full_slot_window)).alias("size"),
    )
