"""Read a landing directory as a stream and write streams to tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylift import filesystem
from staylift.filesystem import PathLike
from staylift.sources.tables import Table


def read_stream(
    spark: SparkSession,
    landing_dir: PathLike,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `landing_dir` using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(filesystem.join(landing_dir))


class StreamingTable(NamedTuple):
    """A stream with callbacks to write its micro-batches under `folder` and read the result.

    Spark may replay a micro-batch after a restart, so `store` must be idempotent. It receives the
    batch DataFrame and a version number starting at 1.
    """

    stream: DataFrame
    folder: PathLike
    store: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start from the last checkpoint, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", filesystem.join(self.folder, "_checkpoint"))
            .foreachBatch(self._store_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only as its rows are consumed. Materialize the batch so
        # state is committed even if `store` skips a replay or one of its joins turns out empty.
        batch_df.persist()
        try:
            batch_df.count()
            self.store(batch_df, batch_id + 1)
        finally:
            batch_df.unpersist()
