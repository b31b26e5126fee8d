"""Base class and lifecycle shared by all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from aircheck.analytics.monitoring import delay_s
from aircheck.functions.times import MINUTE

CYCLE_SECONDS = 5 * MINUTE
LATENESS_SECONDS = 10 * MINUTE


def is_late() -> Column:
    """Return whether the delay between a row's poll and its arrival exceeds the allowed lateness.

    Unlike a watermark, this depends only on the row itself, so a replay or backfill rejects the same rows.
    """
    return delay_s() > LATENESS_SECONDS


class StreamJob(ABC):
    """Base class for streaming jobs that write tables under the ``output`` directory.

    Stream progress is checkpointed in ``output/checkpoint``. On restart Spark replays the unfinished
    micro-batch, so :meth:`process` must be idempotent.
    """

    output_mode = "append"
    cycle_seconds = CYCLE_SECONDS

    def __init__(self, stream: DataFrame, output: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.output = output
        self.is_catching_up = False

    @abstractmethod
    def process(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def settle(self) -> None:
        """Run any work that micro-batches deferred while ``is_catching_up`` was set."""

    def start(self, interval_seconds: int | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval_seconds`` until stopped, or immediately if the last one overran."""
        trigger_seconds = (
            self.cycle_seconds if interval_seconds is None else interval_seconds
        )
        return self._start(processingTime=f"{trigger_seconds} seconds")

    def drain(self) -> DataFrame:
        """Process all available data, stop, and return the result. The next run resumes from the checkpoint."""
        self.is_catching_up = True
        try:
            self._start(availableNow=True).awaitTermination()
        finally:
            self.is_catching_up = False
        self.settle()
        return self.result()

    def _start(self, **trigger_options: object) -> StreamingQuery:
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(lambda batch_df, _: self.process(batch_df))
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger_options)
            .start()
        )
