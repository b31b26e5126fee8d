"""Builders for small test inputs. All stations, titles and names are fictional."""

import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aircheck.sources.schemas import TABLES

NOON = datetime(2026, 3, 13, 12, tzinfo=UTC)

_numbers = itertools.count(1)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(seconds=seconds, **timedelta_kwargs)


def epoch(seconds: float = 0, **timedelta_kwargs: float) -> int:
    return int(at(seconds, **timedelta_kwargs).timestamp())


def snapshot(**fields) -> dict:
    """Build a snapshot of filler content on air at noon with no arrival delay. ``fields`` override the defaults."""
    row = {
        "seq": next(_numbers),
        "step_id": "step",
        "station_id": "ALPHA",
        "station_name": "Alpha",
        "snapshot_time": NOON,
        "broadcast_start": at(-600),
        "broadcast_end": at(600),
        "content_type": "blank",
        "is_local_station": False,
        "themes": [],
        "has_podcast": False,
        "is_current": True,
        **fields,
    }
    return {"received_at": row["snapshot_time"], **row}


def make_broadcast(start: float | None, end: float | None = None, **fields) -> dict:
    """Build a broadcast snapshot with ``start`` and ``end`` given in hours after noon."""
    start, end = (None if hours is None else at(hours=hours) for hours in (start, end))
    return snapshot(broadcast_start=start, broadcast_end=end, **fields)


def response(*steps: dict | None, **fields) -> dict:
    """Build a successful grid response containing ``steps``. ``fields`` override the defaults."""
    return {
        "response_id": next(_numbers),
        "cycle_id": 1,
        "network_id": 1,
        "station_id": "ALPHA",
        "fetched_at": NOON,
        "http_status": 200,
        "body": json.dumps({"data": {"grid": steps}}),
        **fields,
    }


def message(text: str | None = "", received_at: datetime = NOON, **document) -> dict:
    """Build a valid message from the ``document`` fields, or use ``text`` as the raw payload if none are given."""
    if document:
        text = json.dumps(
            {"station_id": "ALPHA", "snapshot_time": NOON.isoformat(), **document}
        )
    return {
        "msg_offset": next(_numbers),
        "msg_key": "ALPHA",
        "msg_value": text,
        "received_at": received_at,
    }


def station(station_id: str = "ALPHA", **fields) -> dict:
    return {
        "station_id": station_id,
        "network_id": 1,
        "station_group": "national",
        "monitored": True,
        **fields,
    }


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the input table ``table_name``. Missing fields are null."""
    return spark.createDataFrame(arrow_table(table_name, rows), TABLES[table_name])


def write_stream_file(source_dir: Path, table: pa.Table) -> None:
    """Write ``table`` as a new Parquet file in a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, source_dir / f"part-{next(_numbers)}.parquet")


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()
