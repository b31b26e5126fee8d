"""DataFrame helpers for multi-step jobs, using only built-in Spark functions."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from aircheck.operators.joins import hide_partitioning
from aircheck.sources.files import Folder
from aircheck.sources.workspace import new_run_dir

Materializer = Callable[[DataFrame], DataFrame]

BROADCAST_THRESHOLD_BYTES = 32 << 20

_CELL_BYTES = 16

# Spark config overrides that apply only while a step is being materialized.
_STEP_SPARK_CONF = {
    # The output table survives executor loss, so upstream shuffle files can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: the executor and its Python worker hold several off-heap copies of each text batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def stored(df: DataFrame, path: str | None = None, **options: object) -> DataFrame:
    """Materialize ``df`` as a new Parquet table, by default in the shared directory, and read it back."""
    spark = df.sparkSession
    path = path or new_run_dir(spark, "table")
    with ExitStack() as stack:
        for key, value in _STEP_SPARK_CONF.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``stored`` that writes to a new temporary directory, which is deleted on exit."""
    scratch_dir = new_run_dir(spark, "scratch")
    table_ids = count()
    try:
        yield lambda df: stored(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        Folder(spark, scratch_dir).remove()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is at most ``BROADCAST_THRESHOLD_BYTES``.

    The estimate scans ``df``, so it should be cheap to read. Larger inputs fall back to a shuffle join, where adaptive
    query execution handles skewed keys.
    """
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    concatenated = F.concat_ws(
        "", *(F.col(name).cast("string") for name in non_numeric_cols)
    )
    size_bytes = df.agg(
        F.sum(F.octet_length(concatenated) + _CELL_BYTES * (len(df.columns) + 1))
    ).first()[0]
    return (
        F.broadcast(df)
        if (size_bytes or 0) <= BROADCAST_THRESHOLD_BYTES
        else hide_partitioning(df, df.columns)
    )


def total(df: DataFrame, column: Column) -> int:
    """Return the sum of an integer column, or 0 if ``df`` is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def with_row_index(
    df: DataFrame, order_by: Sequence[Column], index_col: str, store: Materializer
) -> DataFrame:
    """Add a zero-based global row index in ``order_by`` order.

    Avoids a single-partition sort of the data: only the per-partition row counts are shuffled to one task.
    """
    partitioned = store(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", partition_offset.alias("_before"))
    )
    local_index = (
        F.row_number().over(Window.partitionBy("_range").orderBy(*order_by)) - 1
    )
    return (
        partitioned.join(offsets, "_range")
        .withColumn(index_col, F.col("_before") + local_index)
        .drop("_range", "_before")
    )
