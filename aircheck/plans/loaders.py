"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from aircheck.ingest.history import broadcasts
from aircheck.sources.inputs import read_table


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot log from ``data_dir``."""
    return read_table(spark, data_dir, "snapshots")


def load_broadcasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot log, deduplicated to one row per broadcast."""
    return broadcasts(load_snapshots(spark, data_dir))
