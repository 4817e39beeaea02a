"""Streaming file source for a landing folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierhouse.sources.feeds import as_lines
from tierhouse.sources.scratch import short_lived_intermediates
from tierhouse.sources.stored import StoredTable


@dataclass(frozen=True)
class LandingZone:
    """A landing folder whose files share a declared schema.

    Without ``poll_every`` (e.g. ``"1 minute"``), the stream processes all available files and
    stops, which suits scheduled jobs. ``max_batch_bytes`` splits a large backlog into micro-batches
    of bounded size.
    """

    folder: str
    schema: str
    file_format: str = "parquet"
    max_batch_bytes: int = 256 * 1024**3
    poll_every: str | None = None

    @classmethod
    def of_lines(cls, folder: str) -> LandingZone:
        """Create a landing zone for text files, read as one row per line with its file name."""
        return cls(folder, "value string", "text")

    def feed(
        self, target: StoredTable, load: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``load`` on each micro-batch. ``load`` must be idempotent.

        The checkpoint is stored under the target table's path, so the two stay in sync and a
        restarted query resumes where the previous one stopped.
        """
        stream_df = target.spark.readStream.load(
            self.folder,
            self.file_format,
            self.schema,
            maxBytesPerTrigger=self.max_batch_bytes,
        )
        if self.file_format == "text":
            stream_df = as_lines(stream_df)

        def load_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_intermediates(target.spark):
                load(batch_df, batch_id)

        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(load_with_cleanup)
            .option("checkpointLocation", f"{target.path}/_stream")
            .trigger(**trigger)
            .start()
        )
