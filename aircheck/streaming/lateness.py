"""Auditing of late-arriving rows that are excluded from aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.analytics.monitoring import delay_s
from aircheck.functions.times import utc_date
from aircheck.sources.tables import Table
from aircheck.sources.workspace import cached, run_concurrently
from aircheck.streaming.job import StreamJob, is_late
from aircheck.streaming.windows import WindowTables, window_start


def append_late_rows(late_df: DataFrame, path: str, id_column: str) -> None:
    """Append late rows to a side table partitioned by poll date, deduplicating on ``id_column``."""
    deduplicated_df = late_df.dropDuplicates([id_column]).withColumn(
        "snapshot_date", utc_date("snapshot_time")
    )
    table = Table(
        deduplicated_df.sparkSession, path, deduplicated_df.schema, "snapshot_date"
    )
    table.append(table.unseen(deduplicated_df, [id_column]))


class LatenessAudit(StreamJob):
    """Counts on-time and late deliveries per window, and stores the full late records in ``late_rows``."""

    def __init__(self, snapshots: DataFrame, output: str, split: str = "hour"):
        deliveries_df = snapshots.select(
            window_start(),
            "seq",
            delay_s().alias("delay_s"),
            is_late().alias("is_late"),
            F.when(is_late(), F.struct(*snapshots.columns)).alias("late_row"),
        )
        super().__init__(deliveries_df, output)
        self._tables = WindowTables(
            deliveries_df.drop("late_row"),
            output,
            lambda df: df.distinct(),
            {"results": self._counts},
            split,
        )

    def process(self, batch_df: DataFrame) -> None:
        with cached(batch_df):
            run_concurrently(
                self.spark,
                lambda: self._tables.update(
                    batch_df.drop("late_row"), self.is_catching_up
                ),
                lambda: append_late_rows(
                    batch_df.filter("is_late").select("late_row.*"),
                    f"{self.output}/late_rows",
                    "seq",
                ),
            )

    def settle(self) -> None:
        self._tables.settle()

    def result(self) -> DataFrame:
        return self._tables.read()

    @staticmethod
    def _counts(deliveries_df: DataFrame) -> DataFrame:
        return deliveries_df.groupBy("window_start").agg(
            F.count_if(~F.col("is_late")).alias("on_time"),
            F.count_if("is_late").alias("late"),
            F.max("delay_s").alias("max_delay_s"),
        )
