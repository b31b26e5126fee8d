"""DataFrame helpers for adding columns and for exploding, unioning and repartitioning rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RANGE_CHUNK_SIZE = 4096
# Spark estimates an input of unknown size at 2**63 bytes, then scales that down when columns are pruned.
_UNKNOWN_BYTES = 2**50


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column from an expensive expression, ensuring it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter on it, but cannot do so through a generator.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def explode_range(
    df: DataFrame, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive. Reversed or null ranges yield no rows.

    The range is exploded in chunks so that a very long one never has to fit in a single array.
    """
    chunk_starts = F.when(
        start <= end, F.sequence(start, end, F.lit(_RANGE_CHUNK_SIZE))
    )
    values = F.sequence(
        "_chunk", F.least(F.col("_chunk") + (_RANGE_CHUNK_SIZE - 1), end)
    )
    return (
        df.withColumn("_chunk", F.explode(chunk_starts))
        .withColumn(output_col, F.explode(values))
        .drop("_chunk")
    )


def explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Replace an array column with one row per pair of its elements at positions i < j."""
    subsequent_elements = F.slice(array_col, F.col("_position") + 2, F.size(array_col))
    return (
        df.select("*", F.posexplode(array_col).alias("_position", first_col))
        .withColumn(second_col, F.explode(subsequent_elements))
        .drop(array_col, "_position")
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, including nested fields. Duplicates are kept and missing fields become null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the optimizer's estimate of the input bytes of ``df``, or ``None`` if unknown. Does not trigger a job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return total_bytes if total_bytes < _UNKNOWN_BYTES else None


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition newly read data to the default parallelism if it has fewer partitions. Large inputs aren't shuffled.

    Raw JSON compresses so well that even one small file can be expensive to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
