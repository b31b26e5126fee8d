"""Tests for data mixing against hand-computed targets and a reference that sorts by random draw."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest

from aircheck.llm.mixing import plan_mix
from tests.llm.brute import DOCS_SCHEMA, get_executed_plan

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def get_targets_by_source(mix):
    return {row.source: row.target for row in mix.report().collect()}


def test_excess_budget_from_capped_sources_is_redistributed(spark):
    sizes = {"Z": 10, "a": 500, "b": 190, "é": 200, None: 100}
    docs_df = spark.createDataFrame(
        [(1, "w " * size, source) for source, size in sizes.items()],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    # Split 1,500 words by weights 3, 1, 2, 3, 1. Z and é hit their caps immediately, b and null only after redistribution.
    expected = {"Z": 20, "a": 500, "b": 380, "é": 400, None: 200}
    assert get_targets_by_source(plan_mix(docs_df, (3, 1, 2), [1.5])) == pytest.approx(
        expected
    )
    assert get_targets_by_source(plan_mix(docs_df, {"a": 3, None: 1}, [0.4])) == {
        "Z": 0,
        "a": 300,
        "b": 0,
        "é": 0,
        None: 100,
    }


def test_thresholds_are_optimal_and_samples_are_nested_across_budgets(spark):
    rng = Random(1)
    rows = [
        (doc_id, "w " * rng.randint(1, 40), rng.choice("aaaaaabc"))
        for doc_id in range(30_000)
    ]
    mix = plan_mix(
        spark.createDataFrame(rows, DOCS_WITH_SOURCE_SCHEMA), (3, 1, 2), [0.1, 0.5, 1.3]
    )
    sizes = defaultdict(list)
    targets = {}
    sampled_words = Counter()
    copies = defaultdict(dict)
    for row in mix.sizes.orderBy("draw").select("origin.source", "size").collect():
        sizes[row.source].append(row.size)
    for row in mix.report().toArrow().to_pylist():
        targets[row["source"], row["budget"]] = row["target"]
        sampled_words[row["source"], row["budget"]] += row["taken"]
        copies[row["doc_id"]][row["budget"]] = row["copies"]

    assert len(targets) == 9
    for (source, budget), target in targets.items():
        min_error = min(
            abs(word_count - target)
            for word_count in accumulate(sizes[source] * 2, initial=0)
        )
        assert abs(sampled_words[source, budget] - target) == pytest.approx(min_error)
    assert all(
        by_budget[0.1] <= by_budget[0.5] <= by_budget[1.3] <= 2
        for by_budget in copies.values()
    )


def test_apply_mix_repeats_whole_rows_without_shuffle(spark):
    rows = [(doc_id, "x\ty\x0bz " * (doc_id % 7), "s") for doc_id in range(60)]
    rows += [
        (None, "a b", "s"),
        (70, None, None),
        (71, "a\xa0b", None),
        (71, "a\xa0b", None),
        (72, "w " * 50_000, "t"),
    ]
    docs_df = spark.createDataFrame(
        [(*row, "mine") for row in rows], f"{DOCS_WITH_SOURCE_SCHEMA}, draw string"
    )
    mix = plan_mix(docs_df, (1, 9000), [1.2])
    report = mix.report().collect()
    mixed_df = mix.apply(docs_df, 1.2)
    assert {row.doc_id: row.size for row in report if (row.doc_id or 0) >= 59} == {
        59: 9,
        70: 0,
        71: 1,
        72: 50_000,
    }
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in report for _ in range(row.copies)
    )
    assert not any(
        node in get_executed_plan(mixed_df)
        for node in ("hashpartitioning", "Sort", "Python")
    )


def test_input_without_words_has_empty_or_zero_targets(spark):
    assert (
        get_targets_by_source(
            plan_mix(spark.createDataFrame([], DOCS_WITH_SOURCE_SCHEMA), (1,), [1.5])
        )
        == {}
    )
    assert get_targets_by_source(
        plan_mix(
            spark.createDataFrame([(1, " ", "a")], DOCS_WITH_SOURCE_SCHEMA), (1,), [1.5]
        )
    ) == {"a": 0}
