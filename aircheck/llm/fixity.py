"""Fixity audits of WARC archive replicas using Merkle trees.

Each leaf hashes, in offset order, the records that start in one byte range of a file. Each parent hashes a contiguous
range of child nodes, up to one root per file. A replica is scanned once, in place, to build its tree. An audit compares
the roots and descends only into mismatched branches, so its joins scale with the amount of corruption rather than
the archive size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircheck.llm.frames import broadcast_if_small, scratch_tables, stored
from aircheck.llm.warc import read_warc

# A node covers a range of 2 ** bits bytes, listed per level from the leaves up. The root covers the whole file.
_LEVEL_BITS = (16, 22, 28, 63)

_SPANS_SCHEMA = (
    "file string, offset long, length long, digest binary, record_id string, url string"
)
_NODES_SCHEMA = "file string, offset long, end long, digest binary"


@dataclass(frozen=True)
class FixityTree:
    """A replica's persisted Merkle tree: record ``spans`` from ``read_warc`` and ``levels`` from leaves to roots."""

    spans: DataFrame
    levels: tuple[DataFrame, ...]

    @classmethod
    def build(cls, spark: SparkSession, archive_path: str, path: str) -> "FixityTree":
        """Build a tree from the WARC files in ``archive_path`` and write it to the new directory ``path``."""
        spans = stored(
            read_warc(spark, archive_path, payloads=False).drop(
                "record_type", "payload"
            ),
            f"{path}/spans",
        )
        nodes = spans.withColumn("end", F.col("offset") + F.col("length"))
        sorted_children_json = F.to_json(
            F.sort_array(F.collect_list(F.struct("offset", "digest")))
        )
        for level, bits in enumerate(_LEVEL_BITS):
            parents = nodes.groupBy(
                "file", _compute_range_start(bits).alias("start")
            ).agg(
                F.max("end").alias("end"),
                F.unhex(F.sha2(sorted_children_json, 256)).alias("digest"),
            )
            nodes = stored(
                parents.withColumnRenamed("start", "offset"), f"{path}/level-{level}"
            )
        return cls.read(spark, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "FixityTree":
        """Load an existing tree, such as one built when the archive was written."""
        levels = (
            spark.read.schema(_NODES_SCHEMA).parquet(f"{path}/level-{level}")
            for level in range(len(_LEVEL_BITS))
        )
        return cls(
            spark.read.schema(_SPANS_SCHEMA).parquet(f"{path}/spans"), tuple(levels)
        )

    @property
    def roots(self) -> DataFrame:
        """One row per non-empty ``file``, with its ``size`` and root ``digest``."""
        return self.levels[-1].select("file", F.col("end").alias("size"), "digest")


def audit_replica(trusted: FixityTree, replica: FixityTree) -> DataFrame:
    """Return a replica's discrepancies: ``file``, ``offset``, ``length``, ``record_id``, ``url`` and ``status``.

    An unmatched trusted record is ``moved`` if its bytes are at another offset in the file, ``missing`` if the file is
    absent or ends before it, and otherwise ``corrupt``. Any other unmatched bytes in the replica are ``unexpected``.
    Identical or empty archives produce no rows.
    """
    join_keys = ["file", "offset"]
    with scratch_tables(trusted.spans.sparkSession) as store:
        expected, actual = trusted.levels[-1], replica.levels[-1]
        child_levels = zip(
            _LEVEL_BITS,
            (trusted.spans, *trusted.levels),
            (replica.spans, *replica.levels),
        )
        for bits, expected_children, actual_children in reversed(list(child_levels)):
            mismatches = store(
                _find_unmatched_nodes(expected, actual)
                .union(_find_unmatched_nodes(actual, expected))
                .select(*join_keys)
                .distinct()
            )
            mismatches = broadcast_if_small(mismatches.toDF("file", "parent"))
            expected, actual = (
                children.withColumn("parent", _compute_range_start(bits)).join(
                    mismatches, ["file", "parent"], "left_semi"
                )
                for children in (expected_children, actual_children)
            )

        trusted_only = store(_find_unmatched_nodes(expected, actual))
        replica_only = store(_find_unmatched_nodes(actual, expected))
        move_candidates = replica_only.select(
            "file", "digest", F.lit(True).alias("has_moved")
        ).distinct()
        annotated = trusted_only.join(move_candidates, ["file", "digest"], "left").join(
            replica.roots.drop("digest"), "file", "left"
        )
        is_in_file = F.col("offset") < F.col("size")
        status = (
            F.when(F.col("has_moved"), "moved")
            .when(is_in_file, "corrupt")
            .otherwise("missing")
            .alias("status")
        )
        unexpected = replica_only.join(trusted_only, join_keys, "left_anti").join(
            trusted_only, ["file", "digest"], "left_anti"
        )
        columns = [*join_keys, "length", "record_id", "url"]
        return stored(
            annotated.select(*columns, status).union(
                unexpected.select(*columns, F.lit("unexpected"))
            )
        )


def build_fixity_report(trusted: FixityTree, replica: FixityTree) -> DataFrame:
    """Return the findings of ``audit_replica``, plus all remaining trusted records with status ``intact``."""
    findings = audit_replica(trusted, replica)
    intact = trusted.spans.join(
        broadcast_if_small(findings.select("file", "offset")),
        ["file", "offset"],
        "left_anti",
    )
    return findings.unionByName(
        intact.drop("digest").withColumn("status", F.lit("intact"))
    )


def _compute_range_start(bits: int) -> Column:
    return F.shiftleft(F.shiftright("offset", bits), bits)


def _find_unmatched_nodes(nodes: DataFrame, other_nodes: DataFrame) -> DataFrame:
    return nodes.join(other_nodes, ["file", "offset", "digest"], "left_anti")
