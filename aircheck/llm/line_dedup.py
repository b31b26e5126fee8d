"""Corpus-wide removal of duplicate and near-duplicate lines.

Lines are lowercased, trimmed and compared as sets of character shingles. MinHash LSH generates candidate pairs, exact
Jaccard similarity verifies them, and union-find groups them into connected components. The first line of each
component, ordered by ``doc_id`` and line number, is kept.

Lines are split on ``\\n``. Blank lines are always kept, and a line shorter than the shingle width forms one shingle.
A null text has no lines. Rows with a null ``doc_id`` are left unchanged, and rows that share a ``doc_id`` have the same
line numbers removed.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.llm.arrays import (
    iter_bounded_slices,
    get_byte_lengths,
    to_code_points,
    concat_ranges,
    splitmix64,
    get_row_offsets,
    hash_windows,
)
from aircheck.llm.collisions import (
    IndexEntries,
    find_colliding_entries,
    find_colliding_tags,
)
from aircheck.llm.frames import broadcast_if_small, scratch_tables, stored, total
from aircheck.llm.linking import JaccardLinker, group_exact_duplicates
from aircheck.llm.shingling import Shingling, characters
from aircheck.llm.union_find import with_root
from aircheck.operators.joins import join_aggregate

# Every hash function scans the same shingles, so each chunk should fit in the CPU cache.
_BYTES_PER_PASS = 96 << 10


@dataclass(frozen=True)
class LineLSHConfig:
    """MinHash LSH parameters for line deduplication.

    Lines with similarity s become candidates with probability ``1 - (1 - s ** rows) ** bands``. The defaults give
    0.988 at s = 0.8 and over 0.9995 for s >= 0.85. Identical lines are always candidates.
    """

    width: int = 5
    bands: int = 24
    rows: int = 8

    def band_entries(self, text_ids: pa.Array, texts: pa.Array) -> IndexEntries:
        """Return the LSH band keys of each non-blank line in ``texts``, tagged with the line number."""
        line_lists = pc.split_pattern(texts.fill_null(""), "\n")
        lines = _normalize_lines(line_lists.flatten())
        is_non_blank = get_byte_lengths(lines) > 0
        lines = lines.filter(is_non_blank)
        keys = np.empty((len(lines), self.bands), np.uint64)
        for chunk in iter_bounded_slices(get_byte_lengths(lines), _BYTES_PER_PASS):
            keys[chunk] = self._band_keys(lines[chunk]).T
        line_counts = line_lists.value_lengths().to_numpy()
        line_text_ids = np.repeat(text_ids.to_numpy(), line_counts)[is_non_blank]
        line_numbers = concat_ranges(0, line_counts)[is_non_blank]
        return IndexEntries(
            keys.ravel(),
            np.repeat(line_text_ids, self.bands),
            np.repeat(line_numbers, self.bands),
        )

    def _band_keys(self, lines: pa.Array) -> np.ndarray:
        hashes, shingle_counts = hash_windows(*to_code_points(lines), self.width)
        hashes *= 0x85EBCA6B
        hashes += 1
        hashes ^= hashes >> 15
        # An odd multiplier permutes the 32-bit hashes. Taking the max as well as the min acts as a second permutation.
        multipliers = splitmix64(np.arange(self.bands * self.rows)) | 1
        offsets = get_row_offsets(shingle_counts)
        permuted = np.empty_like(hashes)
        extrema = np.empty((len(multipliers[::2]), 2, len(shingle_counts)), np.uint32)
        for multiplier, (min_hashes, max_hashes) in zip(
            multipliers.astype(np.uint32), extrema
        ):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), offsets, out=min_hashes
            )
            np.maximum.reduceat(permuted, offsets, out=max_hashes)
        # Assign each permutation's min and max to different bands.
        signatures = np.concatenate([extrema[:, 0], extrema[:, 1]])[: len(multipliers)]
        return splitmix64(
            (signatures * multipliers[:, None])
            .reshape(self.bands, self.rows, -1)
            .sum(axis=1)
        )


def find_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, lsh_config: LineLSHConfig = LineLSHConfig()
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line_no`` of each line to remove.

    ``kept_doc_id`` and ``kept_line_no`` identify the line retained from the same component.
    """

    def build_band_entries(batch: pa.RecordBatch) -> IndexEntries:
        return lsh_config.band_entries(*batch.columns)

    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    with scratch_tables(docs.sparkSession) as store:
        # Only lines that share a band key are shuffled, and exact duplicates are collapsed before rehashing.
        lines = store(
            _lookup_lines(
                docs,
                store(
                    find_colliding_tags(
                        docs, build_band_entries, _count_band_entries(docs, lsh_config)
                    )
                ),
            )
        )
        members, texts = group_exact_duplicates(lines, store)
        collisions = find_colliding_entries(
            texts, build_band_entries, _count_band_entries(texts, lsh_config)
        )
        posting_lists = store(collisions.select("key", F.col("owner").alias("node")))
        shingling = Shingling(characters, lsh_config.width)
        linker = JaccardLinker(
            texts, shingling, Fraction(threshold).limit_denominator(10_000), store
        )
        components = with_root(members, linker.roots(posting_lists), "component")

        occurrences = store(
            lines.join(components, "id").select(
                "component", F.struct("doc_id", "line_no").alias("place")
            )
        )
        first_occurrences = occurrences.groupBy("component").agg(
            F.min("place").alias("kept")
        )
        duplicates = (
            join_aggregate(occurrences, first_occurrences, "component")
            .filter("place != kept")
            .select("place.*", "kept.*")
        )
        return stored(
            duplicates.toDF(
                "doc_id", "line_no", "kept_doc_id", "kept_line_no"
            ).distinct()
        )


def drop_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, lsh_config: LineLSHConfig = LineLSHConfig()
) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, and add ``n_lines`` (the original count) and ``n_removed``.

    Existing columns with those two names are overwritten; all others pass through.
    """
    duplicates = find_duplicate_lines(docs, threshold, lsh_config)
    removals_by_doc = duplicates.groupBy("doc_id").agg(
        F.collect_set("line_no").alias("removed")
    )
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        broadcast_if_small(removals_by_doc), "doc_id", "left"
    )
    joined = joined.select("row", "removed", F.split("row.text", "\n").alias("lines"))
    line_numbers = F.sequence(F.lit(0), F.array_size("lines") - 1)
    joined = joined.withColumn(
        "kept", F.array_except(line_numbers, F.coalesce("removed", F.array()))
    )
    cleaned_row = (
        F.col("row")
        .withField(
            "text",
            F.array_join(
                F.transform("kept", lambda line_no: F.get("lines", line_no)), "\n"
            ),
        )
        .withField("n_lines", F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"))
        .withField(
            "n_removed",
            F.coalesce(F.array_size("lines") - F.array_size("kept"), F.lit(0)).cast(
                "long"
            ),
        )
    )
    return joined.select(F.inline(F.array(cleaned_row)))


def _normalize_lines(lines: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim_whitespace(lines))


def _count_band_entries(texts: DataFrame, lsh_config: LineLSHConfig) -> int:
    return lsh_config.bands * total(
        texts,
        F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1,
    )


def _lookup_lines(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the normalized line ``text`` at each (``owner``, ``tag``) location, with an ``id`` and a ``digest``."""
    line_numbers_by_doc = locations.groupBy(F.col("owner").alias("doc_id")).agg(
        F.collect_list(F.col("tag").cast("int")).alias("at")
    )
    split_docs = docs.join(
        broadcast_if_small(line_numbers_by_doc), "doc_id"
    ).withColumn("lines", F.split("text", "\n"))
    selected_lines = split_docs.withColumn("line_no", F.explode("at")).select(
        "doc_id", "line_no", F.get("lines", "line_no")
    )
    lines = selected_lines.toDF("doc_id", "line_no", "text").mapInArrow(
        lambda batches: (
            batch.set_column(2, "text", _normalize_lines(batch["text"]))
            for batch in batches
        ),
        "doc_id long, line_no int, text string",
    )
    return lines.filter(F.col("text") != "").select(
        "*",
        F.monotonically_increasing_id().alias("id"),
        F.unhex(F.md5("text")).alias("digest"),
    )
