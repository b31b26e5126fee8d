"""Join strategies for cases that Spark does not plan efficiently on its own."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircheck.functions.times import period_number
from aircheck.operators.rows import explode_range
from aircheck.sources.workspace import checkpointed

TILE_ROWS = 500
ROWS_PER_TASK = 1_000_000


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    tile_rows: int = TILE_ROWS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run a many-to-many inner equi-join, salting hot keys. Both inputs should be cheap to read twice.

    Spark sizes and splits tasks by input size, which is a poor predictor of this join's output size. Rows are
    therefore counted per key first. Each hot key is salted into tiles of about ``tile_rows`` rows per side, and
    the tiles are repartitioned according to the estimated output size.
    """
    key = list(key)
    tagged_keys = left.select(*key, F.lit(True).alias("_is_left")).union(
        right.select(*key, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(*key).agg(
        F.count_if("_is_left").alias("_left"),
        F.count_if(~F.col("_is_left")).alias("_right"),
    )
    is_hot_key = F.greatest("_left", "_right") > tile_rows
    row_cost = (F.col("_left") + 1.0) * (F.col("_right") + 1.0)
    num_tasks, num_hot_keys = key_counts.agg(
        F.ceil(F.sum(row_cost) / rows_per_task), F.count_if(is_hot_key)
    ).first()
    if (num_tasks or 0) <= 1:
        return left.join(right, key)

    salt_cols = []
    if num_hot_keys:
        salt_counts = key_counts.filter(is_hot_key).select(
            *key,
            *(
                F.ceil(F.col(side) / tile_rows).alias(side)
                for side in ("_left", "_right")
            ),
        )
        salt_counts = checkpointed(salt_counts)
        salt_cols = ["_left", "_right"]
        left = _salt_and_replicate(left, salt_counts, key, *salt_cols)
        right = _salt_and_replicate(right, salt_counts, key, *reversed(salt_cols))
    num_tasks = cap_task_count(left.sparkSession, num_tasks)
    return (
        left.repartition(num_tasks, *key, *salt_cols)
        .join(right.repartition(num_tasks, *key, *salt_cols), [*key, *salt_cols])
        .drop(*salt_cols)
    )


def cap_task_count(spark: SparkSession, num_tasks: int) -> int:
    """Cap tasks at 100 times the default parallelism, beyond which shuffle file overhead outweighs better balance."""
    return min(num_tasks, 100 * spark.sparkContext.defaultParallelism)


def _salt_and_replicate(
    df: DataFrame,
    salt_counts: DataFrame,
    key: list[str],
    salt_col: str,
    replica_col: str,
) -> DataFrame:
    """Assign each row a hash-based salt, and replicate it for every salt value on the other side of the join."""
    salt = F.pmod(F.xxhash64(*df.columns), F.greatest(salt_col, F.lit(1)))
    salted = df.join(salt_counts, key, "left").withColumn(salt_col, salt)
    return explode_range(
        salted, replica_col, F.lit(0), F.greatest(replica_col, F.lit(1)) - 1
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregate grouped by ``key``, allowing Spark to split hot keys across tasks."""
    return df.join(hide_partitioning(agg_df, key), list(key), how)


def hide_partitioning(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the same rows, with their partitioning by ``key`` hidden from the planner.

    AQE only splits a skewed join if both sides are shuffled for it, and an aggregate by the key would skip the shuffle.
    """
    return df.withColumns({name: F.greatest(name, name) for name in key})


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    bucket_seconds: int,
) -> DataFrame:
    """Join rows with the same key whose closed time intervals overlap. Reversed or null bounds never match.

    Both sides are exploded into the time buckets they cover, which turns the range condition into an
    equi-join. To avoid duplicates, a pair is kept only in the bucket where its overlap starts.
    """

    def explode_buckets(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        first_bucket = period_number(start_col, bucket_seconds)
        last_bucket = period_number(end_col, bucket_seconds)
        return explode_range(
            df.filter(F.col(start_col) <= F.col(end_col)),
            "_bucket",
            first_bucket,
            last_bucket,
        )

    overlap_start = F.greatest(left_span[0], right_span[0])
    overlap_end = F.least(left_span[1], right_span[1])
    return (
        tiled_join(
            explode_buckets(left, *left_span),
            explode_buckets(right, *right_span),
            [*key, "_bucket"],
        )
        .filter(
            (overlap_start <= overlap_end)
            & (period_number(overlap_start, bucket_seconds) == F.col("_bucket"))
        )
        .drop("_bucket")
    )


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, treating nulls as equal."""
    right_keys = right.select(F.struct(*key).alias("_key")).distinct()
    return left.join(right_keys, F.struct(*key) == F.col("_key"), "left_anti")
