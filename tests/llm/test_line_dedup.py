"""Tests for fuzzy line deduplication against a brute-force all-pairs comparison. All texts are synthetic."""

from random import Random

import pyarrow as pa

from aircheck.llm.line_dedup import (
    LineLSHConfig,
    drop_duplicate_lines,
    find_duplicate_lines,
)
from tests.llm.brute import (
    DOCS_SCHEMA,
    apply_random_edits,
    connected_component_labels,
    random_words,
    similar_pairs,
)


def shingles(line):
    line = line.strip().lower()
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))} - {""}


def test_duplicate_lines_match_brute_force(spark):
    rng = Random(6)
    originals = [random_words(rng, rng.randint(1, 60)) for _ in range(60)]
    lines = [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4)))
        for _ in range(400)
    ]
    lines += ["Share this page"] * 200
    rng.shuffle(lines)
    docs = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]

    shingle_sets = {
        (doc_id, line_no): shingles(line)
        for doc_id, text in docs
        for line_no, line in enumerate(text.split("\n"))
    }
    first_occurrences = connected_component_labels(
        shingle_sets, similar_pairs(shingle_sets)
    )
    expected = [
        (*line_key, *first_key)
        for line_key, first_key in first_occurrences.items()
        if line_key != first_key
    ]
    assert (
        sorted(find_duplicate_lines(spark.createDataFrame(docs, DOCS_SCHEMA)).collect())
        == expected
    )


def test_lsh_recall_at_similarity_threshold():
    rng = Random(7)
    lines = [
        " ".join(random_words(rng, 200))[: 5 * rng.randint(1, 100) + 3] + "."
        for _ in range(1500)
    ]
    prefixes = [line[: (len(line) - 4) * 4 // 5 + 4] for line in lines]
    pairs = [
        (line.replace(" ", "_"), prefix.replace(" ", "_"))
        for line, prefix in zip(lines, prefixes)
    ]
    lsh_config = LineLSHConfig()
    line_keys, prefix_keys = (
        lsh_config.band_entries(pa.array(range(len(side))), pa.array(side)).keys
        for side in zip(*pairs)
    )
    assert (line_keys == prefix_keys).reshape(len(pairs), -1).any(axis=1).mean() > 0.975


def test_handles_edge_case_rows_and_extra_columns(spark):
    long_line = " ".join(random_words(Random(8), 30_000))
    cases = [
        (1, "ok\n\n \nHello there, world", "ok\n\n \nHello there, world", 4, 0),
        (2, "OK \n\n \n  HELLO there, world!\nno", "\n \nno", 5, 2),
        (3, None, None, 0, 0),
        (4, "", "", 1, 0),
        (None, "ok", "ok", 1, 0),
        (5, "Été 🎧\nété 🎧", "Été 🎧", 2, 1),
        (5, "Été 🎧\nété 🎧", "Été 🎧", 2, 1),
        (6, long_line, long_line, 1, 0),
        (7, f"{long_line} more", "", 1, 1),
    ]
    rows = [(doc_id, text, "x", i) for i, (doc_id, text, *_) in enumerate(cases)]
    deduped_df = drop_duplicate_lines(
        spark.createDataFrame(rows, f"{DOCS_SCHEMA}, n_lines string, lines int")
    )
    actual = (
        deduped_df.orderBy("lines").select("text", "n_lines", "n_removed").collect()
    )
    assert actual == [case[2:] for case in cases]


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
