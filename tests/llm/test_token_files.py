"""Tests for token files against per-document encoding with the reference `tokenizers` library."""

import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aircheck.llm import tokenizing
from aircheck.llm.token_files import (
    TokenLayout,
    read_token_span,
    read_tokens,
    with_checksums,
    write_tokens,
)
from tests.llm.brute import DOCS_SCHEMA, get_executed_plan, random_words

BYTE_BPE, WORD_BPE = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
)
TEXT_FRAGMENTS = [
    *" \n\t.,'<|×é😀\xa0 \x85\x1c\x00",
    "  ",
    "a",
    "The",
    "'s",
    "'ll",
    "42",
    "ß",
    "語",
    "<|endoftext|>",
]


def assert_matches_reference_tokenizer(encoder, tokenizer, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    actual = [row.tolist() for row in np.split(ids, np.cumsum(lengths)[:-1])]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("file", [BYTE_BPE, WORD_BPE], ids=["by piece", "whole"])
def test_encoder_matches_reference_tokenizer(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_PIECES", 50)
    encoder = tokenizing.Encoder(file.read_text())
    tokenizer = Tokenizer.from_file(str(file))

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def check_encoding(texts):
        assert_matches_reference_tokenizer(encoder, tokenizer, texts)

    check_encoding()


@pytest.mark.parametrize(
    "encoding, expected",
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trip_layout_and_selective_reads(spark, tmp_path, encoding, expected):
    rng = Random(5)
    tokenizer = Tokenizer.from_file(str(BYTE_BPE))
    rows = [
        (None, "no id"),
        (-3, None),
        (-2, ""),
        (-1, "a"),
        (-1, "a"),
        (-1, "b"),
        (0, "long é " * 50_000),
    ]
    rows += [(doc_id, " ".join(random_words(rng, 80))) for doc_id in range(1, 900)]
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    offsets = list(accumulate(map(len, encoded), initial=0))
    docs_df = spark.createDataFrame(
        [(*row, "x") for row in rng.sample(rows, len(rows))],
        f"{DOCS_SCHEMA}, shard string",
    )
    path = str(tmp_path / "corpus")
    write_tokens(
        docs_df,
        path,
        str(BYTE_BPE),
        2,
        TokenLayout(encoding, row_group_bytes=16 << 10, page_bytes=2 << 10),
    )

    tokens_df = read_tokens(spark, path)
    assert tokens_df.orderBy("start").collect() == [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, encoded)
    ]
    checksums = [
        row.ids_crc32 for row in with_checksums(tokens_df).orderBy("start").collect()
    ]
    assert checksums == [
        zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in encoded
    ]

    files = sorted(Path(path, "documents").glob("*.parquet"))
    stream = [token for ids in encoded for token in ids]
    assert [
        token
        for file in files
        for ids in pq.read_table(file)["ids"].to_pylist()
        for token in ids
    ] == stream
    footer = pq.read_metadata(files[-1])
    column = footer.row_group(0).column(4)
    assert (
        footer.num_row_groups > 1
        and column.has_offset_index
        and column.has_column_index
    )
    assert any(expected in name for name in column.encodings)

    for start, end in [
        (3, 4),
        (7, 250_000),
        (offsets[500], offsets[501]),
        (9, 9),
        (len(stream) - 5, len(stream) + 9),
    ]:
        span = read_token_span(spark, path, start, end).orderBy("start").collect()
        assert [token for row in span for token in row.ids] == stream[start:end]
    assert (
        "ids"
        not in get_executed_plan(tokens_df.select("doc_id", "n_tokens"))
        .partition("ReadSchema")[2]
        .splitlines()[0]
    )
    assert "EqualTo(doc_id,7)" in get_executed_plan(tokens_df.filter("doc_id = 7"))


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_tokens(
        spark.createDataFrame([], DOCS_SCHEMA),
        str(tmp_path / "corpus"),
        str(BYTE_BPE),
        2,
    )
    assert read_tokens(spark, str(tmp_path / "corpus")).collect() == []
