"""Encoding whole texts with a ``tokenizers`` file, inside a task."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from aircheck.llm.arrays import (
    get_byte_lengths,
    concat_utf8_bytes,
    concat_ranges,
    get_row_offsets,
)

_MAX_REMEMBERED_PIECES = 1_000_000
_MAX_REMEMBERED_IDS = 16_000_000
_PIECES_PER_CALL = 256


class Encoder:
    """Gives exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated or padded.

    A byte-level BPE encodes each word on its own, and most words repeat. For such a tokenizer, texts are cut where
    its pattern cuts in any case, and the library sees each distinct piece once. Others get the whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _supports_per_word_encoding(json.loads(definition))
        self.forget()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each text as ragged rows, with null as empty."""
        if not self._by_piece:
            encoded = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(chain.from_iterable(one.ids for one in encoded), np.int32)
            return ids, np.fromiter(map(len, encoded), np.int64)

        pieces, piece_counts = _pretokenize(texts)
        coded = pieces.dictionary_encode()
        numbers = self._numbers(coded.dictionary)[coded.indices.to_numpy()]
        starts = self._bounds[numbers]
        lengths = self._bounds[numbers + 1] - starts
        ends = np.append(0, np.cumsum(lengths))[np.cumsum(piece_counts)]
        return self._ids[concat_ranges(starts, lengths)], np.diff(ends, prepend=0)

    def forget(self) -> None:
        """Drop the remembered pieces."""
        self._known = pa.array([], pa.large_binary())
        self._ids, self._bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """The number under which the ids of each distinct piece are remembered. New pieces are encoded first."""
        if (
            len(self._known) > _MAX_REMEMBERED_PIECES
            or len(self._ids) > _MAX_REMEMBERED_IDS
        ):
            self.forget()
        places = pc.index_in(self._known, value_set=pieces)
        numbers = np.full(len(pieces), -1)
        numbers[places.drop_null().to_numpy()] = pc.indices_nonzero(
            places.is_valid()
        ).to_numpy()
        new = pieces.filter(numbers < 0)
        numbers[numbers < 0] = len(self._known) + np.arange(len(new))
        self._known = pa.concat_arrays([self._known, new])

        words = new.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        calls = (
            [list(words[start : start + _PIECES_PER_CALL])]
            for start in range(0, len(words), _PIECES_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        encoded = (
            encode(call, is_pretokenized=True, add_special_tokens=False)[0].ids
            for call in calls
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        # A token's spelling has one character per byte, which tells where the ids of each piece end.
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), np.cumsum(get_byte_lengths(new)), "right"
        )
        self._bounds, self._ids = np.append(
            self._bounds, len(self._ids) + ends
        ), np.append(self._ids, ids)
        return numbers


def _supports_per_word_encoding(definition: dict) -> bool:
    """Whether the tokenizer is a plain byte-level BPE whose added tokens no cut of ``_pieces`` can break."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]

    def is_plain(token: dict) -> bool:
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return (
            token["content"].isascii()
            and not needs_context
            and set(token["content"]).isdisjoint(" \n.,")
        )

    return (
        definition["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(is_plain, definition["added_tokens"]))
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before a space or line break after a visible character, and before ``.`` or ``,`` after a-z."""
    buffer = concat_utf8_bytes(texts)
    data = np.frombuffer(buffer, np.uint8)
    ends_visible = (data > 0x20) & (data < 0x7F)
    # These bytes lead the two-byte characters from U+00C0 on, none of which is white space.
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_gap = (data == ord(" ")) | (data == ord("\n"))
    is_stop = (data == ord(".")) | (data == ord(","))

    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = is_gap[1:] & ends_visible[:-1] | is_stop[1:] & is_letter[:-1]
    text_bounds = np.append(get_row_offsets(get_byte_lengths(texts)), len(data))
    is_cut[text_bounds] = True
    cuts = np.flatnonzero(is_cut)
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), buffer]
    )
    return pieces, np.diff(np.searchsorted(cuts, text_bounds))
