"""Similarity edges and connected components from candidate buckets, avoiding all-pairs comparison within a bucket.

Buckets are rows of ``key`` and ``node``; nodes that share a key are candidate pairs.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.llm.arrays import (
    to_list_array,
    iter_bounded_slices,
    get_byte_lengths,
    in_steps,
)
from aircheck.llm.frames import Materializer
from aircheck.llm.shingling import MAX_ROWS, SKETCH_WORDS, Shingling
from aircheck.llm.union_find import union_find, with_root
from aircheck.operators.joins import join_aggregate, tiled_join

PairSide = Mapping[str, Column]
PairPredicate = Callable[[PairSide, PairSide], Column]

# Texts are never empty, so this also bounds the number of rows per batch.
_TEXT_BYTES_PER_STEP = MAX_ROWS // 4


def filter_multi_group_buckets(buckets: DataFrame) -> DataFrame:
    """Keep buckets that span more than one ``group``, and flag each bucket's largest group as ``is_main``."""
    group_counts = buckets.groupBy("key", "group").count()
    main_groups = group_counts.groupBy("key").agg(
        F.max(F.struct("count", "group")).alias("main"), F.count("*").alias("groups")
    )
    main_groups = main_groups.filter(F.col("groups") > 1).select(
        "key", F.col("main.group").alias("main")
    )
    return (
        join_aggregate(buckets, main_groups, "key")
        .withColumn("is_main", F.col("group") == F.col("main"))
        .drop("main")
    )


def pairs_across_groups(mixed: DataFrame, may_link: PairPredicate) -> DataFrame:
    """Return the distinct pairs ``a < b`` from different groups that share a bucket and satisfy ``may_link``.

    ``mixed`` is the materialized output of ``filter_multi_group_buckets``; ``may_link`` receives its columns for both
    nodes. Only nodes outside a bucket's main group are on the probe side of the join, so a large cluster of duplicates
    isn't compared with itself. Large buckets are salted into tiles.
    """
    x_names, y_names = (
        {name: f"{side}_{name}" for name in mixed.columns if name != "key"}
        for side in "xy"
    )
    x, y = (
        {name: F.col(renamed) for name, renamed in names.items()}
        for names in (x_names, y_names)
    )
    probes = mixed.filter(~F.col("is_main")).withColumnsRenamed(x_names)
    members = mixed.withColumnsRenamed(y_names)
    return (
        tiled_join(probes, members, ["key"])
        .filter(
            (x["group"] != y["group"])
            & (y["is_main"] | (x["node"] < y["node"]))
            & may_link(x, y)
        )
        .select(
            F.least(x["node"], y["node"]).alias("a"),
            F.greatest(x["node"], y["node"]).alias("b"),
        )
        .distinct()
    )


def hamming_distance(left: Column, right: Column, num_words: int) -> Column:
    """Count the bits that differ between two arrays of ``num_words`` longs."""
    return sum(F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(num_words))


def group_exact_duplicates(
    df: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Group rows by ``digest``, using the minimum ``id`` as each group's representative.

    Returns a mapping from each ``id`` to its representative ``node``, and each ``node`` with its ``text``.
    """
    nodes = df.groupBy("digest").agg(F.min("id").alias("node"))
    members = materialize(
        join_aggregate(df.select("digest", "id"), nodes, "digest").select("id", "node")
    )
    texts = df.join(members.filter(F.col("id") == F.col("node")), "id").select(
        "node", "text"
    )
    return members, materialize(texts)


@dataclass(frozen=True)
class JaccardLinker:
    """Links ``texts`` (``node``, ``text``) whose non-empty shingle sets meet a Jaccard similarity ``threshold``.

    ``is_candidate`` optionally filters the pairs that share a bucket, using additional bucket columns.
    ``merge_lists`` optionally merges the output of ``filter_multi_group_buckets`` into a materialized table with fewer
    buckets, before sketches are joined to its rows.
    """

    texts: DataFrame
    shingling: Shingling
    threshold: Fraction
    store: Materializer
    is_candidate: PairPredicate | None = None
    merge_lists: Callable[[DataFrame, Materializer], DataFrame] | None = None

    def roots(self, buckets: DataFrame) -> DataFrame:
        """Return the connected components of the verified candidate pairs, in the format of ``union_find``.

        Each node is first compared with at most two hubs, which connects large near-duplicate clusters in linear work.
        Every candidate pair that still spans two components is then checked, so no connection is missed.
        """
        roots = union_find(
            self._verified(self.store(_generate_hub_pairs(buckets))), self.store
        )
        cross_edges = self._links_across_groups(
            self.store(with_root(buckets, roots, "group"))
        )
        return union_find(cross_edges.select("a", "b").union(roots), self.store)

    def links(self, buckets: DataFrame) -> DataFrame:
        """Return every candidate pair ``a < b`` that meets the threshold, with its ``similarity``."""
        return self._links_across_groups(buckets.withColumn("group", F.col("node")))

    def _links_across_groups(self, buckets: DataFrame) -> DataFrame:
        mixed = self.store(filter_multi_group_buckets(buckets))
        if self.merge_lists:
            mixed = self.merge_lists(mixed, self.store)
        sketches = self._sketches(
            self.texts.join(mixed.select("node").distinct(), "node")
        )
        pairs = pairs_across_groups(
            self.store(mixed.join(sketches, "node")), self._may_link
        )
        return self._verified(self.store(pairs))

    def _may_link(self, x: PairSide, y: PairSide) -> Column:
        """Prune pairs by set size and parity sketch, which both give a lower bound on the symmetric difference."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_diff = F.greatest(
            F.abs(x["size"] - y["size"]),
            hamming_distance(x["sketch"], y["sketch"], SKETCH_WORDS),
        )
        within_bound = min_diff * (denominator + numerator) <= (
            x["size"] + y["size"]
        ) * (denominator - numerator)
        return (
            self.is_candidate(x, y) & within_bound
            if self.is_candidate
            else within_bound
        )

    def _sketches(self, texts: DataFrame) -> DataFrame:
        shingling = self.shingling

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in in_steps(batches, _TEXT_BYTES_PER_STEP):
                sizes, sketches = shingling.sketches(batch["text"])
                sketches = to_list_array(
                    sketches.ravel(), np.full(len(sizes), SKETCH_WORDS)
                )
                yield pa.record_batch(
                    {"node": batch["node"], "size": sizes, "sketch": sketches}
                )

        return texts.mapInArrow(
            compute_sketches, "node long, size long, sketch array<long>"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        shingling, (numerator, denominator) = (
            self.shingling,
            self.threshold.as_integer_ratio(),
        )

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = get_byte_lengths(batch["text_a"]) + get_byte_lengths(
                    batch["text_b"]
                )
                for chunk in (
                    batch[row_slice]
                    for row_slice in iter_bounded_slices(sizes, _TEXT_BYTES_PER_STEP)
                ):
                    intersection, union = shingling.overlaps(
                        chunk["text_a"], chunk["text_b"]
                    )
                    scored = pa.record_batch(
                        {
                            "a": chunk["a"],
                            "b": chunk["b"],
                            "similarity": intersection / union,
                        }
                    )
                    yield scored.filter(denominator * intersection >= numerator * union)

        # Hubs are on side b. Join on a last to spread each hub's pairs across all tasks and avoid skew.
        with_texts = pairs.join(self.texts.toDF("b", "text_b"), "b").join(
            self.texts.toDF("a", "text_a"), "a"
        )
        return with_texts.mapInArrow(verify_pairs, "a long, b long, similarity double")


def _generate_hub_pairs(buckets: DataFrame) -> DataFrame:
    """Pair each node ``a`` with the highest-weight hub and the most frequent hub ``b`` among its buckets.

    A bucket's hub is the member that appears in the most and largest buckets: among near-duplicates, the original.
    """
    log_sizes = buckets.groupBy("key").agg(
        F.round(16 * F.log2(F.count("*"))).cast("long").alias("log_length")
    )
    weights = (
        join_aggregate(buckets, log_sizes, "key")
        .groupBy("node")
        .agg(F.sum("log_length").alias("weight"))
    )
    hubs = (
        buckets.join(weights, "node")
        .groupBy("key")
        .agg(F.max(F.struct("weight", "node")).alias("hub"))
    )
    hub_counts = (
        join_aggregate(buckets, hubs, "key")
        .filter(F.col("node") != F.col("hub.node"))
        .groupBy("node", "hub")
        .count()
    )
    top_hubs = F.array_distinct(
        F.array(F.max("hub")["node"], F.max(F.struct("count", "hub"))["hub"]["node"])
    )
    hubs_by_node = hub_counts.groupBy("node").agg(top_hubs.alias("hubs"))
    return hubs_by_node.select(F.col("node").alias("a"), F.explode("hubs").alias("b"))
