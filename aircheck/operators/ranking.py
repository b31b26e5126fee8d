"""Top-k selection and deduplication by key.

Spark plans a filter on ``row_number`` as a window group limit on both sides of the shuffle, so each task sends at
most ``k`` rows per group regardless of group size. Unlike ``max_by`` over a struct of the whole row, this approach
also lets unused columns and nested fields be pruned from the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    rows: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order_by``, with a 1-based rank in ``rank_col``."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )


def top(rows: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, ranked from 1 in ``place``. Only these move to one partition."""
    return (
        rows.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def latest(rows: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``version`` per key. Null keys are equal; null versions sort lowest."""
    return top_k_per_group(
        rows, key, [F.desc(name) for name in version], 1, "_place"
    ).drop("_place")


def earliest(rows: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``version`` per key. Null keys are equal; null versions sort lowest."""
    return top_k_per_group(rows, key, version, 1, "_place").drop("_place")
