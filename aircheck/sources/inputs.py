"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aircheck.sources.files import Folder
from aircheck.sources.schemas import TABLES
from aircheck.sources.tables import filter_expired_partitions

_FILES_PER_CORE = 16


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``: a Parquet file or a directory of Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_path(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as a stream."""
    return stream_path(spark, table_path(data_dir, name), name, max_files=max_files)


def read_path(
    spark: SparkSession, path: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at ``path`` using the declared schema of table ``name``."""
    return filter_expired_partitions(
        spark.read.schema(TABLES[name]).format(file_format).load(path),
        Folder(spark, path),
    )


def stream_path(
    spark: SparkSession,
    path: str,
    name: str,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream the files arriving at ``path`` in micro-batches of at most ``max_files`` files.

    The default is a few files per core, so a large backlog is processed in bounded micro-batches.
    """
    source = Folder(spark, path)
    if source.is_file():
        # The streaming file source only accepts directories and glob patterns.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    options = {
        "maxFilesPerTrigger": max_files
        or _FILES_PER_CORE * spark.sparkContext.defaultParallelism,
        # A stream's schema is fixed, so disable partition discovery unless partition directories already exist.
        "recursiveFileLookup": not any("=" in entry for entry in source.names()),
    }
    stream_df = spark.readStream.load(path, file_format, TABLES[name], **options)
    return filter_expired_partitions(stream_df, source).select(
        *StructType.fromDDL(TABLES[name]).names
    )
