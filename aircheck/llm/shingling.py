"""Sets of word or character shingles, for many texts at once inside a task."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from aircheck.llm.arrays import (
    get_byte_lengths,
    to_code_points,
    fold_windows,
    get_row_indices,
    mark_run_starts,
    splitmix64,
    hash_windows,
)

SKETCH_WORDS = 16

# One sortable integer holds a row number, the code of a shingle and a mark.
_CODE_BITS, _MARK_BITS = 35, 10
MAX_ROWS = 1 << (63 - _CODE_BITS - _MARK_BITS)


class EncodedTexts(NamedTuple):
    """Texts as ragged rows of numbers that are equal for equal symbols, and a hash of each number's symbol."""

    numbers: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


def words(texts: pa.Array) -> EncodedTexts:
    """The runs of anything but ASCII white space, with A-Z lower-cased; none for null."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = get_byte_lengths(split.flatten()) > 0
    coded = split.flatten().dictionary_encode()
    vocabulary = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    lengths = np.bincount(
        split.value_parent_indices().to_numpy()[is_word], minlength=len(texts)
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
    return EncodedTexts(coded.indices.to_numpy()[is_word], lengths, hashes)


def characters(texts: pa.Array) -> EncodedTexts:
    """The code points of non-null texts."""
    points, lengths = to_code_points(texts)
    is_used = np.bincount(points) > 0
    return EncodedTexts(
        (np.cumsum(is_used) - 1).take(points),
        lengths,
        splitmix64(np.flatnonzero(is_used)),
    )


@dataclass(frozen=True)
class Shingling:
    """A text's set is its distinct runs of ``width`` symbols. A shorter text is one shingle, an empty one none."""

    symbols_of: Callable[[pa.Array], EncodedTexts]
    width: int

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The sorted, distinct 64-bit shingle hashes of each text, as ragged rows."""
        hashes, counts = self._hashes(self.symbols_of(texts))
        for row in np.split(hashes, np.cumsum(counts)[:-1]):
            row.sort()
        rows = get_row_indices(counts)
        is_new = mark_run_starts(rows, hashes)
        return hashes[is_new], np.bincount(rows[is_new], minlength=len(texts))

    def overlaps(
        self, left: pa.Array, right: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """The sizes of the intersection and the union of up to ``MAX_ROWS`` pairs of sets. No hash is trusted."""
        codes, counts = self._codes(self.symbols_of(pa.concat_arrays([left, right])))
        sides, pairs = (
            np.repeat(column, counts)
            for column in np.divmod(np.arange(len(counts)), len(left))
        )
        shingles = _pack_distinct(pairs, codes, sides) >> _MARK_BITS
        is_first = mark_run_starts(shingles)
        pairs = shingles >> _CODE_BITS
        return np.bincount(pairs[~is_first], minlength=len(left)), np.bincount(
            pairs[is_first], minlength=len(left)
        )

    def sketches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The size and the parity sketch of up to ``MAX_ROWS`` sets.

        Each shingle flips one bit of the sketch, so sketches differ in no more bits than their sets in shingles.
        """
        symbols = self.symbols_of(texts)
        bits = 64 * SKETCH_WORDS
        codes, counts = self._codes(symbols)
        shingles = _pack_distinct(
            get_row_indices(counts),
            codes,
            (self._hashes(symbols)[0] & (bits - 1)).astype(np.int64),
        )
        places = (shingles >> (_CODE_BITS + _MARK_BITS)) * bits + (
            shingles & (bits - 1)
        )
        flips = np.bincount(places, minlength=len(texts) * bits).reshape(-1, bits)
        return flips.sum(axis=1), np.packbits(flips.astype(np.uint8) & 1, axis=1).view(
            np.int64
        )

    def _hashes(self, symbols: EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = hash_windows(
            symbols.hashes.take(symbols.numbers), symbols.lengths, self.width
        )
        return splitmix64(hashes), counts

    def _codes(self, symbols: EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Each shingle as a number with its symbols for digits; the numbers are made dense when they grow too long."""

        def shifted(codes: np.ndarray) -> np.ndarray:
            return np.multiply(
                _dictionary_encode(codes), len(symbols.hashes) + 1, out=codes
            )

        codes, counts = fold_windows(
            symbols.numbers.astype(np.int64) + 1, symbols.lengths, self.width, shifted
        )
        return _dictionary_encode(codes), counts


def _dictionary_encode(codes: np.ndarray) -> np.ndarray:
    if codes.max(initial=0) < 1 << _CODE_BITS:
        return codes
    return pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)


def _pack_distinct(
    rows: np.ndarray, codes: np.ndarray, marks: np.ndarray
) -> np.ndarray:
    packed = np.sort((rows << _CODE_BITS | codes) << _MARK_BITS | marks)
    return packed[mark_run_starts(packed)]
