"""Time-ordered window operations that avoid sorting an entire group in a single task.

Each group is split into fixed time buckets. Only the per-bucket aggregates are sorted across the group, and
their number is bounded by the time range rather than the row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aircheck.functions.times import HOUR, period_number, seconds_between
from aircheck.operators.ranking import earliest


def with_running_sum(
    df: DataFrame,
    group: str,
    time: str,
    tie_break: str,
    value: str,
    output_col: str,
    period_seconds: int = HOUR,
) -> DataFrame:
    """Add the running sum of ``value`` within each group, including the current row."""
    df = df.withColumn("_period", period_number(time, period_seconds))
    bucket_window = Window.partitionBy(group).orderBy("_period")
    bucket_offsets = (
        df.groupBy(group, "_period")
        .agg(F.sum(value).alias("_total"))
        .select(
            group,
            "_period",
            (F.sum("_total").over(bucket_window) - F.col("_total")).alias("_carried"),
        )
    )
    row_window = (
        Window.partitionBy(group, "_period")
        .orderBy(time, tie_break)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(bucket_offsets, [group, "_period"])
        .withColumn(output_col, F.col("_carried") + F.sum(value).over(row_window))
        .drop("_period", "_carried")
    )


def with_preceding_max(
    df: DataFrame,
    group: str,
    time: str,
    value: Column,
    output_col: str,
    period_seconds: int = HOUR,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows. Timestamps must be unique within a group."""

    def preceding_window(partition_cols: list[str], order_col: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    df = df.withColumn("_period", period_number(time, period_seconds))
    prior_bucket_max = (
        df.groupBy(group, "_period")
        .agg(F.max(value).alias("_carried"))
        .withColumn(
            "_carried", F.max("_carried").over(preceding_window([group], "_period"))
        )
    )
    preceding_max = F.greatest(
        "_carried", F.max(value).over(preceding_window([group, "_period"], time))
    )
    return (
        df.join(prior_bucket_max, [group, "_period"])
        .withColumn(output_col, preceding_max)
        .drop("_period", "_carried")
    )


def with_successor(
    df: DataFrame,
    group: str,
    time: str,
    tie_break: Sequence[str],
    columns: Mapping[str, str],
    max_gap: int | None,
    period_seconds: int = HOUR,
) -> DataFrame:
    """Add ``columns`` from the next row, keeping only rows with a successor (within ``max_gap`` seconds, if set).

    ``columns`` maps output names to source columns. The first row of each time bucket is copied into the group's
    previous bucket so that ``lead`` works across bucket boundaries.
    """
    df = df.withColumns(
        {"_period": period_number(time, period_seconds), "_is_lent": F.lit(False)}
    )
    previous_bucket = F.lag("_period").over(
        Window.partitionBy(group).orderBy("_period")
    )
    first_rows = earliest(df, ["_period", group], [time, *tie_break])
    boundary_rows = first_rows.withColumns(
        {"_period": previous_bucket, "_is_lent": F.lit(True)}
    )
    window = Window.partitionBy("_period", group).orderBy(time, *tie_break)
    lead_cols = {
        name: F.lead(source).over(window)
        for name, source in {**columns, "_next": time}.items()
    }
    has_successor = (
        F.isnotnull("_next")
        if max_gap is None
        else seconds_between(time, "_next") <= max_gap
    )
    return (
        df.unionByName(boundary_rows)
        .withColumns(lead_cols)
        .filter(~F.col("_is_lent") & has_successor)
        .drop("_period", "_is_lent", "_next")
    )


def build_partial_runs(
    df: DataFrame, group: str, time: str, max_gap: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate each group into one run per ``max_gap``-second bucket, within which no gap can exceed ``max_gap``."""
    return (
        df.groupBy(group, period_number(time, max_gap).alias("_period"))
        .agg(F.min(time).alias("run_start"), F.max(time).alias("run_end"), *agg_exprs)
        .drop("_period")
    )


def merge_runs(
    runs: DataFrame, group: str, max_gap: int, *agg_exprs: Column
) -> DataFrame:
    """Merge runs that overlap or are at most ``max_gap`` seconds apart; ``back_at`` is the next run's start."""
    window = Window.partitionBy(group).orderBy("run_start", "run_end")
    prior_max_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "_after_gap", seconds_between(prior_max_end, "run_start") > max_gap
        )
        .withColumn("_run", F.count_if("_after_gap").over(window))
        .groupBy(group, "_run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            *agg_exprs
        )
        .withColumn("back_at", F.lead("run_start").over(window))
        .drop("_run")
    )
