"""Collision detection for large sets of mostly unique hash keys.

Signature indexes have hundreds of entries per document, nearly all of them unique. Shuffling one row per entry would
cost more than shuffling the text itself, so each task packs its entries into one compressed block per key range.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData

from aircheck.llm.arrays import (
    TEXT_BYTES_PER_BATCH,
    to_list_array,
    in_steps,
    mark_run_starts,
    splitmix64,
)

_ENTRIES_PER_BUCKET = 1 << 19
_MIN_BUCKET_BITS = 8
_KEY_BITS_IN_BUCKET = 32
_MAX_KEY_BITS = 61
_LOCAL_HOT_KEY_THRESHOLD = 4

# Flags in the two lowest bits of a packed key. _FOLLOWER marks non-anchors, so anchors sort first.
# _SETTLED marks entries resolved on the map side, which are always returned.
_FOLLOWER, _SETTLED = 1, 2
_ENTRY_BYTES = 24


class IndexEntries(NamedTuple):
    """Index entries, each with a uniformly distributed 64-bit key, owner ID, caller-defined tag and anchor flag."""

    keys: np.ndarray
    owners: np.ndarray
    tags: np.ndarray
    anchors: np.ndarray | bool = True


def find_colliding_entries(
    texts: DataFrame,
    entries_fn: Callable[[pa.RecordBatch], IndexEntries],
    expected_entries: int,
    batch_bytes: int = TEXT_BYTES_PER_BATCH,
) -> DataFrame:
    """Return the entries that share a key with another entry, where at least one of the two is an anchor.

    The ``text`` column is read ``batch_bytes`` at a time. ``expected_entries`` is an estimate used to size the buckets.
    Returns ``key``, ``owner``, ``tag`` and ``is_anchor``. There are no false negatives, but key truncation causes a
    few false positives. Keys from different calls are not comparable.

    Hot keys are salted on the map side to avoid skew: once a key repeats within a batch its entries are marked as
    resolved, so one of them goes to the key's bucket and the rest are spread across all buckets.
    """
    buckets = _group_by_bucket(
        texts, entries_fn, _compute_bucket_bits(expected_entries), batch_bytes
    )
    return buckets.applyInArrow(
        _find_bucket_collisions, "key long, owner long, tag long, is_anchor boolean"
    )


def find_colliding_tags(
    texts: DataFrame,
    entries_fn: Callable[[pa.RecordBatch], IndexEntries],
    expected_entries: int,
) -> DataFrame:
    """Return the distinct ``(owner, tag)`` pairs of :func:`find_colliding_entries`, shuffling duplicates as arrays."""
    bucket_bits = _compute_bucket_bits(expected_entries)

    def shard_by_owner(bucket: pa.Table) -> pa.Table:
        collisions = _find_bucket_collisions(bucket)
        shards = (
            splitmix64(collisions["owner"].to_numpy()) >> (64 - bucket_bits)
        ).astype(np.int64)
        order = np.argsort(shards)
        counts = np.bincount(shards)
        list_cols = {
            name: to_list_array(collisions[name].to_numpy()[order], counts[counts > 0])
            for name in ("owner", "tag")
        }
        return pa.table({"shard": np.flatnonzero(counts), **list_cols})

    def deduplicate_pairs(shard: pa.Table) -> pa.Table:
        pairs = pa.table(
            {name: pc.list_flatten(shard[name]) for name in ("owner", "tag")}
        )
        return pairs.group_by(pairs.column_names, use_threads=False).aggregate([])

    buckets = _group_by_bucket(texts, entries_fn, bucket_bits, TEXT_BYTES_PER_BATCH)
    sharded = buckets.applyInArrow(
        shard_by_owner, "shard long, owner array<long>, tag array<long>"
    )
    return sharded.groupBy("shard").applyInArrow(
        deduplicate_pairs, "owner long, tag long"
    )


def _compute_bucket_bits(expected_entries: int) -> int:
    return max(_MIN_BUCKET_BITS, (expected_entries // _ENTRIES_PER_BUCKET).bit_length())


def _group_by_bucket(
    texts: DataFrame,
    entries_fn: Callable[[pa.RecordBatch], IndexEntries],
    bucket_bits: int,
    batch_bytes: int,
) -> GroupedData:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, batch_bytes):
            entries = entries_fn(batch)
            if len(entries.keys):
                yield _pack_entries(entries, bucket_bits)

    # Sort for determinism, so a retried task sends the same blocks to the same buckets.
    blocks = texts.sortWithinPartitions(*texts.columns).mapInArrow(
        pack_batches, "bucket long, block binary"
    )
    return blocks.groupBy("bucket")


def _runs(packed_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per sorted entry, whether it is the first with its key, the key's count, and whether the key collides."""
    is_first = mark_run_starts(packed_keys >> 2)
    run_ids = np.cumsum(is_first) - 1
    run_lengths = np.bincount(run_ids)
    has_anchor = (
        np.bincount(run_ids[(packed_keys & _FOLLOWER) == 0], minlength=len(run_lengths))
        > 0
    )
    return is_first, run_lengths[run_ids], (has_anchor & (run_lengths > 1))[run_ids]


def _pack_entries(entries: IndexEntries, bucket_bits: int) -> pa.RecordBatch:
    key_bits = min(bucket_bits + _KEY_BITS_IN_BUCKET, _MAX_KEY_BITS)
    keys = (entries.keys >> (64 - key_bits)).astype(np.int64) << 2 | np.where(
        entries.anchors, 0, _FOLLOWER
    )
    key_order = np.argsort(keys)
    keys = keys[key_order]
    is_first, run_lengths, is_collision = _runs(keys)
    is_resolved = is_collision | (run_lengths > _LOCAL_HOT_KEY_THRESHOLD)
    keys[is_resolved] |= _SETTLED

    buckets = keys >> (key_bits + 2 - bucket_bits)
    salted_indices = np.flatnonzero(is_resolved & ~is_first)
    buckets[salted_indices] = (buckets[salted_indices] + salted_indices) % (
        1 << bucket_bits
    )
    bucket_order = np.argsort(buckets, kind="stable")
    buckets = buckets[bucket_order]
    order = key_order[bucket_order]
    entry_bytes = np.stack(
        [keys[bucket_order], entries.owners[order], entries.tags[order]], axis=1
    ).view(np.uint8)

    # Transpose to group bytes of equal significance (byte shuffle), so constant bytes compress to almost nothing.
    starts = np.flatnonzero(mark_run_starts(buckets))
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        compressor.compress(chunk.T.tobytes())
        for chunk in np.split(entry_bytes, starts[1:])
    ]
    return pa.record_batch(
        {"bucket": buckets[starts], "block": pa.array(blocks, pa.binary())}
    )


def _find_bucket_collisions(bucket: pa.Table) -> pa.Table:
    blocks = map(zstandard.ZstdDecompressor().decompress, bucket["block"].to_pylist())
    entry_bytes = np.concatenate(
        [
            np.frombuffer(block, np.uint8).reshape(_ENTRY_BYTES, -1).T.copy()
            for block in blocks
        ]
    )
    entries = entry_bytes.view(np.int64)
    order = np.argsort(entries[:, 0])
    keys = entries[order, 0]
    _, _, is_collision = _runs(keys)
    keys, owners, tags = entries[order[is_collision | ((keys & _SETTLED) > 0)]].T
    return pa.table(
        {
            "key": keys >> 2,
            "owner": owners,
            "tag": tags,
            "is_anchor": (keys & _FOLLOWER) == 0,
        }
    )
