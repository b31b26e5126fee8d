"""Exact Jaccard similarity self-join on word shingles, based on partitioning the shingle universe.

Similar sets differ in at most H shingles. Shingles are hash-partitioned into a fixed number of segments per band of
set sizes. Each set then allocates H + 1 probes across its segments: the first probe of a segment finds sets with an
identical subset there, and the second finds those whose subset differs by one shingle, using an inverted index of
one-deletion neighbours. By the pigeonhole principle, a set that no probe finds differs in more than H shingles. Probes
are allocated by the length of the posting lists they scan (Deng, Li, Wen and Feng, "An Efficient Partition Based
Method for Exact Set Similarity Joins", 2015). Candidate pairs are verified against the actual shingles.

Most documents have H + 1 subsets that no other document shares. Probing those has zero cost and returns no matches,
so neighbours are indexed only for the remaining candidate documents (flagged ``is_contested``).

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle width forms a single
shingle. Null or blank texts have no shingles and never match. Rows with a null ``doc_id`` are excluded, and rows are
deduplicated by ``doc_id``, keeping the one with the most shingles and breaking ties by greatest text. Other columns
are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from aircheck.llm.arrays import (
    in_steps,
    concat_ranges,
    get_row_indices,
    mark_run_starts,
    splitmix64,
    get_row_offsets,
)
from aircheck.llm.collisions import IndexEntries, find_colliding_entries
from aircheck.llm.frames import (
    Materializer,
    broadcast_if_small,
    scratch_tables,
    stored,
    total,
)
from aircheck.llm.linking import JaccardLinker, PairSide, group_exact_duplicates
from aircheck.llm.shingling import Shingling, words
from aircheck.llm.union_find import with_root
from aircheck.operators.graph import symmetrize_edges
from aircheck.operators.joins import join_aggregate
from aircheck.operators.ranking import latest

# Segments per probe required by the largest set in a band. The extra segments let a set skip those with boilerplate.
_SEGMENTS_PER_STEP = 1.25
_TEXT_BYTES_PER_SUBSET = 10
_TEXT_BYTES_PER_ENTRY = 3
_ENTRIES_PER_SHARD = 50_000
_TEXT_BYTES_PER_BATCH = 3 << 19
# Cap a merged posting list's pair count at this multiple of its largest input list's, to bound the extra candidates.
_MERGED_PAIRS_FACTOR = 4

# Index entry types. ``offers`` holds an entry's own type; ``seeks`` is a bitmask of the types it probes for.
_SUBSET, _NEIGHBOUR = 1, 2
_LOW_32_BITS_MASK = (1 << 32) - 1


class JaccardJoinResult(NamedTuple):
    """``members``: doc_id, n_shingles, class_id, n_links. ``links``: class pairs ``a < b`` and their similarity."""

    members: DataFrame
    links: DataFrame


def find_jaccard_components(
    docs: DataFrame, threshold: float = 0.8, shingle_width: int = 5
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the minimum id in its connected component."""
    with scratch_tables(docs.sparkSession) as store:
        sizes, members, linker, posting_lists = _generate_candidates(
            docs, _Scheme.of(threshold, shingle_width), store
        )
        components = with_root(
            members, linker.roots(posting_lists), "component_id"
        ).withColumnRenamed("id", "doc_id")
        labelled = sizes.join(components, "doc_id", "left")
        return stored(
            labelled.select(
                *sizes.columns,
                F.coalesce("component_id", "doc_id").alias("component_id"),
            )
        )


def jaccard_join(
    docs: DataFrame, threshold: float = 0.8, shingle_width: int = 5
) -> JaccardJoinResult:
    """Find all pairs with a Jaccard similarity of at least ``threshold``.

    Documents with identical shingle sets form an equivalence class, identified by its minimum id, and aren't paired
    with each other. ``n_links`` counts the other documents that each document matches. The number of links is
    quadratic in the size of a near-duplicate cluster; ``find_jaccard_components`` doesn't need to compute them all.
    """
    with scratch_tables(docs.sparkSession) as store:
        sizes, members, linker, posting_lists = _generate_candidates(
            docs, _Scheme.of(threshold, shingle_width), store
        )
        links = stored(linker.links(posting_lists))
        class_sizes = members.groupBy("node").count()
        neighbour_sizes = join_aggregate(
            symmetrize_edges(links), class_sizes.toDF("neighbour", "count"), "neighbour"
        ).select(*class_sizes.columns)
        link_counts = (
            neighbour_sizes.union(class_sizes)
            .groupBy("node")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        doc_stats = sizes.join(
            join_aggregate(members, link_counts, "node").withColumnRenamed(
                "id", "doc_id"
            ),
            "doc_id",
            "left",
        )
        class_id = F.coalesce("node", "doc_id").alias("class_id")
        return JaccardJoinResult(
            stored(
                doc_stats.select(*sizes.columns, class_id, "n_links").fillna(
                    0, "n_links"
                )
            ),
            links,
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_width: int = 5
) -> DataFrame:
    """Keep one row per connected component, choosing the minimum ``doc_id``.

    All columns are preserved, and rows with a null ``doc_id`` pass through.
    """
    components = find_jaccard_components(docs, threshold, shingle_width)
    near_duplicate_ids = components.filter(
        F.col("doc_id") != F.col("component_id")
    ).select("doc_id")
    deduplicated = docs.join(
        broadcast_if_small(near_duplicate_ids), "doc_id", "left_anti"
    )
    non_unique_ids = stored(
        docs.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    if not non_unique_ids.isEmpty():
        non_unique_rows = deduplicated.join(
            non_unique_ids, "doc_id", "left_semi"
        ).select(F.struct("*").alias("row"))
        canonical_rows = latest(non_unique_rows, ["row.doc_id"], ["row.text"])
        deduplicated = deduplicated.join(
            non_unique_ids, "doc_id", "left_anti"
        ).unionByName(canonical_rows.select("row.*"))
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


class _SegmentedSets(NamedTuple):
    """Partitioned shingle sets. Per segment: set index, band and subset hash. Per shingle: hash and segment index."""

    sets: np.ndarray
    bands: np.ndarray
    subsets: np.ndarray
    shingles: np.ndarray
    segments: np.ndarray


@dataclass(frozen=True)
class _Scheme:
    """Executor-side partitioning, indexing and probe allocation.

    Band ``b`` covers set sizes up to ``2 ** b``. A pair is matched in the band of its larger set.
    """

    threshold: Fraction
    shingling: Shingling

    @classmethod
    def of(cls, threshold: float, shingle_width: int) -> "_Scheme":
        if not 0 < threshold <= 1 or shingle_width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs at least one word."
            )
        return cls(
            Fraction(threshold).limit_denominator(10_000),
            Shingling(words, shingle_width),
        )

    def steps(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the probe count: the maximum symmetric difference of matching sets of these sizes, plus one."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (size + other_size) * (denominator - numerator) // (
            denominator + numerator
        ) + 1

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.threshold.denominator // self.threshold.numerator

    def segment_count(self, band: np.ndarray) -> np.ndarray:
        return np.ceil(_SEGMENTS_PER_STEP * self.steps(1 << band, 1 << band)).astype(
            np.int64
        )

    def partition(self, hashes: np.ndarray, sizes: np.ndarray) -> _SegmentedSets:
        """Partition each set into segments for its own band, then for each higher band that could contain a match."""
        band_counts = np.where(
            sizes > 0,
            _compute_size_band(self.largest_partner(sizes))
            - _compute_size_band(sizes)
            + 1,
            0,
        )
        set_indices = get_row_indices(band_counts)
        bands = concat_ranges(_compute_size_band(sizes), band_counts)
        segment_counts = self.segment_count(bands)
        set_sizes = sizes[set_indices]
        shingles = hashes[concat_ranges(get_row_offsets(sizes)[set_indices], set_sizes)]
        local_segments = (shingles >> 32).astype(np.int64) * np.repeat(
            segment_counts, set_sizes
        ) >> 32
        segments = (
            np.repeat(get_row_offsets(segment_counts), set_sizes) + local_segments
        )
        # A subset's hash is the sum of its shingle hashes, so deleting a shingle is a subtraction.
        subset_hashes = splitmix64(concat_ranges(bands << 32, segment_counts))
        np.add.at(subset_hashes, segments, shingles)
        return _SegmentedSets(
            np.repeat(set_indices, segment_counts),
            np.repeat(bands, segment_counts),
            subset_hashes,
            shingles,
            segments,
        )

    def subset_entries(self, docs: pa.RecordBatch) -> IndexEntries:
        """Index each non-empty subset, tagged with its band and slack (how many the set can skip in that band).

        Unrelated sets share empty subsets, so these count as shared without a lookup. A set with too many to skip
        emits its non-empty subsets twice, so that it collides with itself and becomes a candidate.
        """
        hashes, sizes = self.shingling.hashed_sets(docs["text"])
        segmented = self.partition(hashes, sizes)
        is_run_start = mark_run_starts(segmented.sets, segmented.bands)
        size = sizes[segmented.sets[is_run_start]]
        band = segmented.bands[is_run_start]
        slack = self.segment_count(band) - self.steps(
            size, np.minimum(self.largest_partner(size), 1 << band)
        )
        run_ids = np.cumsum(is_run_start) - 1
        is_empty = (
            np.bincount(segmented.segments, minlength=len(segmented.subsets)) == 0
        )
        slack -= np.bincount(run_ids[is_empty], minlength=len(slack))
        tags = (band << 32 | np.maximum(slack, 0))[run_ids]
        emit_indices = get_row_indices(
            np.select([is_empty, slack[run_ids] < 0], [0, 2], 1)
        )
        return IndexEntries(
            splitmix64(segmented.subsets[emit_indices]),
            docs["doc_id"].to_numpy()[segmented.sets[emit_indices]],
            tags[emit_indices],
        )

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's shingle count, plus the shingle set digest and text for candidate documents."""
        for docs in in_steps(batches, _TEXT_BYTES_PER_BATCH):
            hashes, sizes = self.shingling.hashed_sets(docs["text"])
            digests = pa.array(
                map(xxh3_128_digest, np.split(hashes, np.cumsum(sizes)[:-1])),
                pa.binary(),
            )
            candidate_indices = pa.array(
                np.arange(len(docs)), mask=np.asarray(docs["is_contested"].is_null())
            )
            digest = digests.take(candidate_indices)
            text = docs["text"].take(candidate_indices)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "n_shingles": sizes,
                    "digest": digest,
                    "text": text,
                }
            )

    def all_entries(self, texts: pa.RecordBatch) -> IndexEntries:
        """Index all subsets (as anchors) and one-deletion neighbours, tagged with the set size and segment index."""
        hashes, sizes = self.shingling.hashed_sets(texts["text"])
        segmented = self.partition(hashes, sizes)
        tags = sizes[segmented.sets] << 32 | concat_ranges(
            0, np.bincount(segmented.sets)
        )
        segments = np.append(np.arange(len(tags)), segmented.segments)
        keys = splitmix64(
            np.append(
                segmented.subsets,
                segmented.subsets[segmented.segments] - segmented.shingles,
            )
        )
        node_ids = texts["node"].to_numpy()[segmented.sets[segments]]
        return IndexEntries(
            keys, node_ids, tags[segments], np.arange(len(keys)) < len(tags)
        )

    def allocate(self, entries: pa.Table) -> pa.Table:
        """Select each set's lowest-cost probes and return the ``offers`` and ``seeks`` bitmasks of its entries.

        Probes of segments with no colliding entry have zero cost, so it is enough to discard the most expensive of
        the rest. A segment's second probe requires its first; if the second is cheaper, both get their mean cost.
        """
        entries = entries.sort_by([("owner", "ascending"), ("tag", "ascending")])
        node_ids, tags, is_subset, subset_counts, neighbour_counts = (
            entries[name].to_numpy()
            for name in ("owner", "tag", "is_anchor", "subsets", "neighbours")
        )
        is_run_start = mark_run_starts(node_ids, tags)
        segments = np.cumsum(is_run_start) - 1
        first_cost = np.bincount(segments, np.where(is_subset, subset_counts - 1, 0))
        second_cost = np.bincount(
            segments, np.where(is_subset, neighbour_counts, subset_counts)
        )
        mean_cost = (first_cost + second_cost) / 2
        probe_costs = np.stack(
            [np.maximum(second_cost, mean_cost), np.minimum(first_cost, mean_cost)],
            axis=1,
        ).ravel()

        probe_nodes = np.repeat(node_ids[is_run_start], 2)
        probe_tags = np.repeat(tags[is_run_start], 2)
        set_sizes = probe_tags >> 32
        own_segment_counts = self.segment_count(_compute_size_band(set_sizes))
        in_own_band = (probe_tags & _LOW_32_BITS_MASK) < own_segment_counts
        rank = np.empty(len(probe_costs), np.int64)
        rank[np.lexsort((-probe_costs, ~in_own_band, probe_nodes))] = concat_ranges(
            0, np.unique(probe_nodes, return_counts=True)[1]
        )
        is_selected = in_own_band & (
            rank >= 2 * own_segment_counts - self.steps(set_sizes, set_sizes)
        )

        probe_counts = is_selected.reshape(-1, 2).sum(axis=1)[segments]
        probe_masks = np.where(
            is_subset,
            np.choose(probe_counts, [0, _SUBSET, _SUBSET | _NEIGHBOUR]),
            (probe_counts == 2) * _SUBSET,
        )
        entry_types = np.where(is_subset, _SUBSET, _NEIGHBOUR)
        return pa.table(
            {
                "key": entries["key"],
                "node": node_ids,
                "offers": np.int8(entry_types),
                "seeks": np.int8(probe_masks),
            }
        )


def _compute_size_band(size: np.ndarray) -> np.ndarray:
    return np.frexp(size - 1)[1].astype(np.int64)


def _generate_candidates(
    docs: DataFrame, scheme: _Scheme, store: Materializer
) -> tuple[DataFrame, DataFrame, JaccardLinker, DataFrame]:
    """Return all documents' shingle counts, and the candidates' equivalence classes, linker and posting lists."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    candidate_ids = broadcast_if_small(
        store(_find_candidate_doc_ids(docs, scheme))
    ).withColumn("is_contested", F.lit(True))
    summaries = docs.join(candidate_ids, "doc_id", "left").mapInArrow(
        lambda batches: scheme.describe(batches),
        "doc_id long, n_shingles long, digest binary, text string",
    )
    unique_docs = store(latest(summaries, ["doc_id"], ["n_shingles", "text"]))
    members, texts = group_exact_duplicates(
        unique_docs.dropna(subset="digest").withColumnRenamed("doc_id", "id"), store
    )
    linker = JaccardLinker(
        texts,
        scheme.shingling,
        scheme.threshold,
        store,
        _is_probe_match,
        _merge_posting_lists,
    )
    return (
        unique_docs.select("doc_id", "n_shingles"),
        members,
        linker,
        store(_build_probed_posting_lists(texts, scheme, store)),
    )


def _find_candidate_doc_ids(docs: DataFrame, scheme: _Scheme) -> DataFrame:
    """Return the ids of documents whose number of shared subsets exceeds their slack in at least one band."""
    estimated_entries = total(docs, F.octet_length("text")) // _TEXT_BYTES_PER_SUBSET
    grouped_collisions = find_colliding_entries(
        docs, scheme.subset_entries, estimated_entries, _TEXT_BYTES_PER_BATCH
    ).groupBy("owner", "tag")
    is_candidate = F.col("count") > F.col("tag").bitwiseAND(_LOW_32_BITS_MASK)
    return (
        grouped_collisions.count()
        .filter(is_candidate)
        .select(F.col("owner").alias("doc_id"))
        .distinct()
    )


def _build_probed_posting_lists(
    texts: DataFrame, scheme: _Scheme, store: Materializer
) -> DataFrame:
    """Return the entries of every posting list that at least one set probes."""
    estimated_entries = total(texts, F.octet_length("text")) // _TEXT_BYTES_PER_ENTRY
    entries = store(
        find_colliding_entries(
            texts, scheme.all_entries, estimated_entries, _TEXT_BYTES_PER_BATCH
        )
    )
    list_lengths = entries.groupBy("key").agg(
        F.count_if("is_anchor").alias("subsets"),
        F.count_if(~F.col("is_anchor")).alias("neighbours"),
    )
    shard_id = F.pmod(
        F.xxhash64("owner"), F.lit(estimated_entries // _ENTRIES_PER_SHARD + 1)
    )
    allocated = store(
        join_aggregate(entries, list_lengths.filter(F.col("subsets") > 0), "key")
        .withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(
            lambda shard: scheme.allocate(shard),
            "key long, node long, offers byte, seeks byte",
        )
    )
    return join_aggregate(
        allocated, allocated.filter(F.col("seeks") > 0).select("key").distinct(), "key"
    )


def _merge_posting_lists(mixed: DataFrame, store: Materializer) -> DataFrame:
    """Merge posting lists with the same main group when they overlap enough to reduce the number of pairs.

    Near-duplicates co-occur in one posting list per shared subset, but only need to be compared once. Merging drops no
    candidates, and the extra ones don't change the result, since every matching pair is already a candidate.
    """
    pair_count = (F.count_if(~F.col("is_main")) * F.count("*").cast("double")).alias(
        "pairs"
    )
    list_stats = store(
        mixed.groupBy("key").agg(F.max_by("group", "is_main").alias("main"), pair_count)
    )
    masks = (F.bit_or(name).alias(name) for name in ("offers", "seeks"))
    members = store(
        mixed.join(list_stats, "key")
        .groupBy("main", "node", "group", "is_main")
        .agg(*masks)
    )

    pair_limit = F.least(F.sum("pairs"), _MERGED_PAIRS_FACTOR * F.max("pairs")).alias(
        "limit"
    )
    merge_costs = (
        members.groupBy("main")
        .agg(pair_count)
        .join(list_stats.groupBy("main").agg(pair_limit), "main")
    )
    mergeable_groups = store(
        merge_costs.filter(F.col("pairs") <= F.col("limit")).select("main")
    )
    merged = members.join(mergeable_groups, "main").withColumnRenamed("main", "key")
    unmerged = mixed.join(
        list_stats.join(mergeable_groups, "main", "left_anti").select("key"), "key"
    )
    return store(unmerged.unionByName(merged.select(*mixed.columns)))


def _is_probe_match(x: PairSide, y: PairSide) -> Column:
    return (x["seeks"].bitwiseAND(y["offers"]) > 0) | (
        y["seeks"].bitwiseAND(x["offers"]) > 0
    )
