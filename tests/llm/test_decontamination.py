"""Tests for phrase search and decontamination against a brute-force scan. All texts are synthetic."""

from random import Random

import pytest

from aircheck.llm.decontamination import detect_contamination, drop_contaminated
from aircheck.llm.frames import stored
from aircheck.llm.phrase_index import PhraseIndex, build_postings
from tests.llm.brute import DOCS_SCHEMA, get_executed_plan

ITEMS_SCHEMA = "item_id long, text string"


def match_end(words, start, terms, slack):
    window = iter(enumerate(words[start : start + len(terms) + slack], start=start + 1))
    ends = [next((end for end, word in window if word == term), None) for term in terms]
    return ends[-1] if terms and words[start] == terms[0] else None


@pytest.mark.parametrize("slack", [0, 2])
def test_phrase_search_matches_brute_force(spark, slack):
    rng = Random(slack)
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(0, 90)) for _ in range(40)
    ]
    phrases = [rng.choices("abcde", k=length % 6) for length in range(30)] + [
        ["a"] * 4,
        ["a", "unknown"],
    ]
    postings_df = build_postings(
        spark.createDataFrame(
            [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)],
            DOCS_SCHEMA,
        )
    )
    assert "Exchange" not in get_executed_plan(
        postings_df
    ) and "Python" not in get_executed_plan(postings_df)

    index = PhraseIndex(stored(postings_df))
    matches_df = index.search(
        spark.createDataFrame(
            list(enumerate(phrases)), "phrase_id long, terms array<string>"
        ),
        slack,
    )
    assert sorted(
        matches_df.join(index.documents(), "doc")
        .select("phrase_id", "doc_id", "start", "end")
        .collect()
    ) == [
        (phrase_id, doc_id, start, end)
        for phrase_id, terms in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for start in range(len(words))
        if (end := match_end(words, start, terms, slack))
    ]


def test_reports_hit_counts_item_ids_and_spans(spark):
    twelve_words = "one two three four five six seven eight nine ten eleven twelve"
    items = [
        (10, twelve_words),
        (9, "Café, noir!"),
        (9, "Café, noir!"),
        (3, None),
        (4, "?!"),
        (None, "nameless"),
    ]
    cases = [
        (
            1,
            f"so {twelve_words.upper().replace(' ', '_')} and café-noir",
            16,
            14,
            [9, 10],
            [(1, 13), (14, 16)],
        ),
        (
            2,
            twelve_words.replace("one ", "").replace(" twelve", ""),
            10,
            10,
            [10],
            [(0, 10)],
        ),
        (3, twelve_words.replace("three", "3"), 12, 0, [], []),
        (4, "CAFÉ noir, nameless", 3, 1, [], [(2, 3)]),
        (5, None, 0, 0, [], []),
        (6, "café", 1, 0, [], []),
        (6, "x noir", 2, 0, [], []),
        (
            7,
            "one " * 100_000 + "café noir café noir",
            100_004,
            4,
            [9],
            [(100_000, 100_004)],
        ),
        (None, "", 0, 0, [], []),
    ]
    docs_df = spark.createDataFrame(
        [(*case[:2], 1, 2) for case in cases], f"{DOCS_SCHEMA}, doc int, term int"
    )
    result_df = detect_contamination(
        docs_df, spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert result_df.orderBy(
        result_df.doc_id.asc_nulls_last(), "n_words"
    ).collect() == [(case[0], *case[2:]) for case in cases]


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = spark.createDataFrame(
        [(1, "a b", 1), (2, "b a", 2), (2, "b a", 2), (None, "a b", 3)],
        f"{DOCS_SCHEMA}, n_hit int",
    )
    assert (
        drop_contaminated(
            docs_df, spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
        ).collect()
        == [(2, "b a", 2)] * 2
    )
    assert (
        drop_contaminated(docs_df, spark.createDataFrame([], ITEMS_SCHEMA)).count() == 4
    )
