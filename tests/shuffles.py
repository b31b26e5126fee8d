"""Helpers to measure a job's shuffle writes and build rows wide enough to stand out in that metric."""

import random
from collections.abc import Callable

from pyspark.sql import SparkSession

from tests.builders import snapshot

TITLE_BYTES = 4000


def wide_snapshot(seed: int, **fields) -> dict:
    # Use a random title so that it compresses poorly.
    return snapshot(
        blank_title=random.Random(seed).randbytes(TITLE_BYTES // 2).hex(), **fields
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of shuffle bytes it wrote."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before
