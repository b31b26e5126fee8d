"""Tests for forward-backward against brute-force enumeration, and for language ID on two synthetic languages."""

from itertools import product
from random import Random

import numpy as np
import pytest

from aircheck.llm.crf import forward_backward
from aircheck.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    label_words,
    train_language_model,
)

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "ka": ["ka", "ki", "tor", "na", "mi", "ü"],
    "lo": ["lo", "le", "sur", "na", "mi", "é"],
}


def words(rng, lang, count):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(10)
    rows = [(" ".join(words(rng, lang, 100)), lang) for lang in [*SYLLABLES] * 40] + [
        (None, "xx"),
        ("ka", None),
    ]
    return train_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_posterior_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(7, 3))
    transitions = rng.normal(size=(3, 3))
    is_start = np.array([1, 0, 0, 0, 1, 1, 0], bool)
    marginals = np.zeros((7, 3))
    transition_counts = np.zeros((3, 3))
    for labels in map(np.array, product(range(3), repeat=7)):
        label_pairs = labels[:-1][~is_start[1:]], labels[1:][~is_start[1:]]
        weight = np.exp(scores[range(7), labels].sum() + transitions[label_pairs].sum())
        marginals[range(7), labels] += weight
        np.add.at(transition_counts, label_pairs, weight)
    posterior = forward_backward(scores, is_start, transitions)
    assert np.allclose(posterior.marginals, marginals / marginals[0].sum(), atol=1e-5)
    assert np.allclose(
        posterior.expected_transitions(is_start, transitions),
        transition_counts / marginals[0].sum(),
        atol=1e-5,
    )


def test_evidence_propagates_in_both_directions_along_long_chain():
    scores = np.zeros((1000, 2))
    scores[500, 1] = 2
    marginals = forward_backward(scores, np.arange(1000) == 0, 30 * np.eye(2)).marginals
    assert np.allclose(marginals[:, 1], 1 / (1 + np.exp(-2)), atol=1e-4)


def test_labels_words_in_code_switched_text(spark, model):
    rng = Random(11)
    ground_truth = [
        (word, lang)
        for lang in [*SYLLABLES] * 30
        for word in words(rng, lang, rng.randint(6, 20))
    ]
    texts = [
        " ".join(word for word, _ in ground_truth),
        "kator na, 12 kiü",
        "lesur na, 12 loé",
        None,
    ]
    rows = label_words(
        spark.createDataFrame([(text, None) for text in texts], LABELLED_SCHEMA), model
    ).collect()
    assert (
        np.mean(
            [
                actual[:2] == expected
                for actual, expected in zip(rows[0].words, ground_truth, strict=True)
            ]
        )
        > 0.95
    )
    # "na" occurs in both languages, so only the surrounding words can disambiguate it.
    assert [[word.lang for word in row.words] for row in rows[1:]] == [
        ["ka"] * 3,
        ["lo"] * 3,
        [],
    ]


def test_prediction_uses_full_text_and_is_undetermined_without_words(spark, model):
    texts = [
        "kator " * 20_000 + "LESUR " * 60_000,
        "Kitor!",
        "Kitor!",
        None,
        "",
        "12 ?! ²",
    ]
    docs_df = spark.createDataFrame(
        [(text, "x") for text in texts], "text string, score string"
    )
    rows = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in rows] == ["lo", "ka", "ka", "und", "und", "und"]
    assert [row.score for row in rows] == pytest.approx([0.75, 1, 1, 0, 0, 0], abs=0.05)
    assert (
        filter_by_language_score(docs_df, model, min_score=0.8).collect()
        == [("Kitor!", "x")] * 2
    )


def test_identifies_unspaced_script_despite_a_few_foreign_words(spark):
    rng = Random(12)

    def generate_cjk_text(length):
        return "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(length))

    rows = [
        row
        for _ in range(40)
        for row in [
            (generate_cjk_text(200), "zh"),
            (" ".join(words(rng, "ka", 100)), "ka"),
        ]
    ]
    model = train_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    texts = [
        (f"{generate_cjk_text(194)} kator kitor kaki",),
        ("kator " * 8 + generate_cjk_text(4),),
    ]
    predictions = identify_languages(
        spark.createDataFrame(texts, "text string"), model
    ).collect()
    assert [row.lang_pred for row in predictions] == ["zh", "ka"]
    assert [row.score for row in predictions] == pytest.approx([0.97, 0.8], abs=0.1)


def test_model_without_training_examples_predicts_undetermined(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    docs_df = spark.createDataFrame([("word", None), ("1", "xx")], LABELLED_SCHEMA)
    for model in map(train_language_model, (empty_df, docs_df)):
        assert [
            row.lang_pred for row in identify_languages(docs_df, model).collect()
        ] == ["und", "und"]
        assert filter_by_language_score(docs_df, model).collect() == [("word", None)]
        assert identify_languages(empty_df, model).collect() == []
