"""Intermediate results on shared storage that all executors can access and that survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aircheck-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for the output of one run."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, to reuse the result or truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, fill: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lineage is kept, so lost partitions are recomputed.

    The cache is materialized first, so concurrent jobs aren't planned with statistics from a partial cache. ``fill``
    can be disabled if the block starts with a single action over all rows.
    """
    rows.persist()
    try:
        if fill:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


class TemporaryDefault:
    """A session config default that applies within a ``with`` block, unless the caller has already set a value.

    Blocks are reference-counted across threads, so the config is never unset during another thread's job.
    """

    def __init__(self, name: str, value: str):
        self._name = name
        self._value = value
        self._lock = threading.Lock()
        self._blocks = 0
        self._sessions: list[SparkSession] = []

    @contextmanager
    def applied(self, spark: SparkSession) -> Iterator[None]:
        """Apply the default to ``spark`` for the duration of a ``with`` block."""
        with self._lock:
            if spark.conf.get(self._name, None) is None:
                spark.conf.set(self._name, self._value)
                self._sessions.append(spark)
            self._blocks += 1
        try:
            yield
        finally:
            with self._lock:
                self._blocks -= 1
                while self._sessions and not self._blocks:
                    self._sessions.pop().conf.unset(self._name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
