"""Tests for WARC round trips and fixity audits of deliberately corrupted replicas. All pages are synthetic."""

import gzip
import shutil
from collections import Counter
from datetime import UTC, datetime
from random import Random

import pytest

from aircheck.llm.fixity import FixityTree, audit_replica, build_fixity_report
from aircheck.llm.warc import read_warc, write_warc
from tests.llm.brute import random_words

PAGES_SCHEMA = "page_id long, url string, html string, file int"
FETCHED_AT = datetime(2026, 3, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def rows():
    rng = Random(8)
    rows = [
        (page_id, f"http://a.example/{page_id}", " ".join(random_words(rng, 500)), 0)
        for page_id in range(500)
    ]
    edge_cases = [
        (None, None, None),
        (600, "http://a.example/é\r\nX: 1", "é\r\n\r\nWARC/1.1\r\n\r\n"),
        (601, "", ""),
    ] * 2
    return [
        *rows,
        *((*row, 0) for row in edge_cases),
        (602, "http://a.example/", " ".join(random_words(rng, 60_000)), 0),
    ]


@pytest.fixture(scope="module")
def archive(spark, rows, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "first copy"
    files = write_warc(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1),
        str(archive_dir),
        FETCHED_AT,
        200_000,
    ).collect()
    assert sum(file.records for file in files) == len(rows) and len(files) >= 6
    return archive_dir


@pytest.fixture(scope="module")
def trusted(spark, archive):
    return FixityTree.build(spark, str(archive), str(archive.parent / "tree"))


@pytest.mark.parametrize("split_bytes", [50_000, 10**9])
def test_warc_round_trip_is_independent_of_split_size(
    spark, rows, archive, split_bytes
):
    records = read_warc(spark, str(archive), split_bytes=split_bytes).collect()
    assert Counter(bytes(record.payload).decode() for record in records) == Counter(
        row[2] or "" for row in rows
    )
    assert sum(record.length for record in records) == sum(
        file.stat().st_size for file in archive.iterdir()
    )
    assert "http://a.example/%C3%A9%0D%0AX:%201" in {record.url for record in records}


def test_records_are_framed_by_content_length(rows, archive):
    stream = b"".join(gzip.decompress(file.read_bytes()) for file in archive.iterdir())
    record_count = 0
    while stream:
        header, _, rest = stream.partition(b"\r\n\r\n")
        length = int(header.rpartition(b"Content-Length: ")[2])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        stream = rest[length + 4 :]
        record_count = record_count + 1
    assert record_count == len(rows)


def test_fixity_report_locates_each_corruption_type(spark, archive, trusted, tmp_path):
    flipped, truncated, shifted, padded, missing, *_ = sorted(
        file.name for file in archive.iterdir()
    )
    offsets = {name: [] for name in (flipped, truncated, shifted, padded, missing)}
    for span in (
        trusted.spans.filter(trusted.spans.file.isin(*offsets))
        .orderBy("offset")
        .collect()
    ):
        offsets[span.file].append(span.offset)
    replica = shutil.copytree(
        archive, tmp_path / "replica", ignore=shutil.ignore_patterns(missing)
    )
    file_bytes = {
        name: bytearray((archive / name).read_bytes())
        for name in (flipped, truncated, shifted, padded)
    }
    file_bytes[flipped][offsets[flipped][0] + 200] ^= 1
    # Corrupt the gzip header timestamp, which none of the format's checksums cover.
    file_bytes[flipped][offsets[flipped][70] + 5] ^= 1
    del file_bytes[truncated][offsets[truncated][-2] + 10 :]
    del file_bytes[shifted][offsets[shifted][-3] + 100]
    file_bytes[padded] += b"junk"
    for name, content in file_bytes.items():
        (replica / name).write_bytes(content)

    report = build_fixity_report(
        trusted, FixityTree.build(spark, str(replica), str(tmp_path / "tree"))
    ).collect()
    assert len(report) == trusted.spans.count() + 1
    assert {
        (row.file, row.offset): row.status for row in report if row.status != "intact"
    } == {
        (flipped, 0): "corrupt",
        (flipped, offsets[flipped][70]): "corrupt",
        (truncated, offsets[truncated][-2]): "corrupt",
        (truncated, offsets[truncated][-1]): "missing",
        (shifted, offsets[shifted][-3]): "corrupt",
        **{(shifted, offset): "moved" for offset in offsets[shifted][-2:]},
        (padded, len(file_bytes[padded]) - 4): "unexpected",
        **{(missing, offset): "missing" for offset in offsets[missing]},
    }
    split_records, unsplit_records = (
        read_warc(spark, str(replica), False, size).collect()
        for size in (60_000, 10**9)
    )
    assert sorted(split_records) == sorted(unsplit_records)


def test_audit_handles_identical_and_empty_archives(spark, trusted, tmp_path):
    assert audit_replica(trusted, trusted).collect() == []
    assert (
        write_warc(
            spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none"), FETCHED_AT
        ).collect()
        == []
    )
    empty_tree = FixityTree.build(spark, str(tmp_path / "none"), str(tmp_path / "tree"))
    assert audit_replica(trusted, empty_tree).groupBy("status").count().collect() == [
        ("missing", trusted.spans.count())
    ]
