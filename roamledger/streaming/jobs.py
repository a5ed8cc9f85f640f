"""Helpers for starting a streaming job that maintains a result table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roamledger.streaming.tables import BatchTable

# A foreachBatch callback that takes a micro-batch and its ID. The last batch may be replayed after a restart.
BatchWriter = Callable[[DataFrame, int], None]


class Sink(NamedTuple):
    """The output path, state path and trigger interval of a streaming job.

    The table and state are coupled: to start from scratch, change both paths. With an `interval` such as
    "10 minutes", the job runs until stopped. Otherwise it processes all available data and terminates.
    """

    table_path: str
    state_path: str
    interval: str | None = None


class RunningJob(NamedTuple):
    """A started streaming query and its result table."""

    spark: SparkSession
    query: StreamingQuery
    table: BatchTable

    def final_rows(self) -> DataFrame:
        """Wait for the query to terminate, then read its result table."""
        self.query.awaitTermination()
        return self.table.read(self.spark)


def start_streaming_job(
    stream_df: DataFrame, table: BatchTable, sink: Sink, write_batch: BatchWriter
) -> RunningJob:
    """Start a query that calls `write_batch` on each micro-batch of `stream_df` to update `table`."""
    trigger = (
        {"processingTime": sink.interval} if sink.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(write_batch).trigger(**trigger)
    return RunningJob(
        stream_df.sparkSession,
        writer.start(checkpointLocation=f"{sink.state_path}/checkpoint"),
        table,
    )
