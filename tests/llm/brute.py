"""Synthetic text generators and pure-Python reference implementations of several operators."""

from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations
from random import Random

DOCS_SCHEMA = "doc_id long, text string"


def random_words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def similar_pairs(sets: Mapping[Hashable, set], threshold: str = "0.8") -> set[tuple]:
    non_empty_keys = sorted(key for key, members in sets.items() if members)
    min_jaccard = Fraction(threshold)
    return {
        (a, b)
        for a, b in combinations(non_empty_keys, 2)
        if len(sets[a] & sets[b]) >= min_jaccard * len(sets[a] | sets[b])
    }


def connected_component_labels(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
