"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison. All texts are synthetic."""

import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from aircheck.llm import linking
from aircheck.llm.frames import scratch_tables
from aircheck.llm.jaccard_join import (
    _merge_posting_lists,
    _Scheme,
    drop_near_duplicates,
    find_jaccard_components,
    jaccard_join,
)
from tests.llm.brute import (
    DOCS_SCHEMA,
    apply_random_edits,
    connected_component_labels,
    random_words,
    similar_pairs,
)


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicate clusters of varying similarity and size, an edit chain, shared boilerplate and edge cases."""
    rng = Random(4)
    texts = []
    for length in (1, 4, 6, 9, 13, 20, 36, 68, 130, 260, 600):
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 30))
            for _ in range(14)
        ]
        texts += [
            original[:end] for end in range(length * 7 // 10, length, 1 + length // 25)
        ]
    edited_words = random_words(rng, 100)
    boilerplate = random_words(rng, 60)
    for _ in range(40):
        edited_words = apply_random_edits(rng, edited_words, 2)
        texts += [edited_words, boilerplate + random_words(rng, rng.randint(5, 30))]
    long_doc = random_words(rng, 20_000)
    texts = [
        " ".join(words)
        for words in (
            *texts,
            long_doc,
            long_doc[:16_001],
            long_doc[:16_000] + ["x"] * 9,
        )
    ]
    texts += [None, "", " \t\n", "A b", " a\x0b\tB ", "É b", "é b", "a\xa0b", "a\x1cb"]
    texts += ["la " * 500, "la " * 5, "la " * 4]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-5))


def test_components_match_brute_force(spark, texts):
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    expected = connected_component_labels(shingle_sets, similar_pairs(shingle_sets))
    components_df = find_jaccard_components(
        spark.createDataFrame(list(texts.items()), DOCS_SCHEMA)
    )
    assert sorted(components_df.collect()) == [
        (doc_id, len(shingle_sets[doc_id]), expected[doc_id]) for doc_id in texts
    ]


@pytest.mark.parametrize("threshold, width", [("0.8", 5), ("0.45", 2)])
def test_join_finds_all_similar_pairs(spark, texts, threshold, width):
    shingle_sets = {
        doc_id: frozenset(shingles(text, width)) for doc_id, text in texts.items()
    }
    pairs = similar_pairs(shingle_sets, threshold)
    class_ids = connected_component_labels(
        shingle_sets, [(a, b) for a, b in pairs if shingle_sets[a] == shingle_sets[b]]
    )
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)

    members_df, edges_df = jaccard_join(
        spark.createDataFrame(list(texts.items()), DOCS_SCHEMA), float(threshold), width
    )
    assert sorted(members_df.collect()) == [
        (doc_id, len(shingle_sets[doc_id]), class_ids[doc_id], degrees[doc_id])
        for doc_id in texts
    ]
    class_pairs = sorted(
        (a, b) for a, b in pairs if (class_ids[a], class_ids[b]) == (a, b)
    )
    assert sorted(edges_df.collect()) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in class_pairs
    ]


def test_near_duplicates_are_not_paired_again_for_each_shared_subset(
    spark, monkeypatch
):
    entry_counts = []
    pairs_across_groups = linking.pairs_across_groups

    def spy_pairs_across_groups(multi_group_df, may_link):
        entry_counts.append(multi_group_df.count())
        return pairs_across_groups(multi_group_df, may_link)

    monkeypatch.setattr(linking, "pairs_across_groups", spy_pairs_across_groups)
    rng = Random(6)
    original = random_words(rng, 400)
    texts = dict(
        enumerate(
            [
                *(
                    " ".join(apply_random_edits(rng, original, edits // 2))
                    for edits in range(40)
                ),
                None,
                "",
            ]
        )
    )
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    expected = connected_component_labels(shingle_sets, similar_pairs(shingle_sets))
    rows = [
        *texts.items(),
        (3, texts[3]),
        (4, "a shorter text"),
        (5, None),
        (None, texts[6]),
    ]
    components_df = find_jaccard_components(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert sorted(components_df.collect()) == [
        (doc_id, len(shingle_sets[doc_id]), expected[doc_id]) for doc_id in texts
    ]
    assert 0 < sum(entry_counts) <= 5 * len(texts)


def test_only_highly_overlapping_posting_lists_are_merged(spark):
    overlapping_postings = [
        (key, node) for key in range(100, 120) for node in (1, 2, 3)
    ]
    star_postings = [(key, node) for key in range(200, 220) for node in (key, 1000)]
    rows = [
        (key, node, node, 1, key % 2)
        for key, node in overlapping_postings + star_postings
    ]
    postings_df = spark.createDataFrame(
        rows, "key long, node long, group long, offers byte, seeks byte"
    )
    with scratch_tables(spark) as materialize:
        merged = (
            _merge_posting_lists(
                materialize(linking.filter_multi_group_buckets(postings_df)),
                materialize,
            )
            .select("key", "node", "seeks")
            .collect()
        )
    assert sorted(merged) == [
        (3, 1, 1),
        (3, 2, 1),
        (3, 3, 1),
        *((key, node, key % 2) for key, node in star_postings),
    ]


def subset_keys(texts, threshold=0.8):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return _Scheme.of(threshold, 5).subset_entries(batch).keys.tolist()


def test_unrelated_documents_share_no_subset_keys():
    rng = Random(7)
    keys = subset_keys([" ".join(random_words(rng, 300)) for _ in range(50)])
    assert len(keys) == len(set(keys)) > 0
    assert subset_keys([None, " "]) == []


def test_set_requiring_empty_subsets_emits_duplicate_keys():
    assert set(Counter(subset_keys(["a b c d e"], 0.2)).values()) == {2}


def test_handles_batch_spanning_multiple_chunks(spark):
    rng = Random(5)
    texts = [" ".join(word * 100 for word in random_words(rng, 3000)) for _ in range(5)]
    docs_df = spark.createDataFrame(
        list(enumerate([*texts, texts[3], f"{texts[4]} more"])), DOCS_SCHEMA
    ).coalesce(1)
    assert [
        row.component_id for row in sorted(find_jaccard_components(docs_df).collect())
    ] == [0, 1, 2, 3, 4, 3, 4]


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (2, "a b c", 1),
        (1, "A B C", 2),
        (1, "A B C", 2),
        (None, "a b c", 3),
        (3, None, 4),
        (4, None, 5),
    ]
    docs_df = spark.createDataFrame(
        [(*row, "x") for row in rows],
        f"{DOCS_SCHEMA}, component_id int, `odd.name` string",
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.component_id for row in deduped_df.collect()) == [2, 3, 4, 5]


def test_empty_input_has_no_components(spark):
    assert (
        find_jaccard_components(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
    )
