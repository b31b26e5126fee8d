"""Extract the main text of web pages by removing boilerplate: menus, headers, sidebars, ads, forms and comments.

Gradient-boosted trees predict the log-odds that each node's subtree contains main text. The labels for a page are then
decoded jointly, so a node is selected only if all of its ancestors are.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.llm.arrays import iter_bounded_slices, get_byte_lengths
from aircheck.llm.extraction.boosting import BoostedTrees, fit_trees
from aircheck.llm.extraction.dom import parse_pages
from aircheck.llm.extraction.features import compute_node_features
from aircheck.llm.extraction.layouts import labelled_page

_DEFAULT_TRAINING_PAGES = 2000
_MARKUP_BYTES_PER_BATCH = 1 << 20


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Extract the main text from each row's full ``html``, adding or replacing the ``text`` and ``n_chars`` columns.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Null pages and pages without main text yield an empty string. Malformed HTML is parsed on a
    best-effort basis. Rows are processed independently, with no shuffle.
    """
    ensemble = model or default_model()

    @F.arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        batches = (
            html[batch_slice].fill_null("")
            for batch_slice in iter_bounded_slices(
                get_byte_lengths(html), _MARKUP_BYTES_PER_BATCH
            )
        )
        return pa.array(
            [
                text
                for batch in batches
                for text in extract_main_text_batch(batch.to_pylist(), ensemble)
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf("html")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 1000, max_page_bytes: int = 256 << 10
) -> BoostedTrees:
    """Train a model on pages with ``html`` and the expected ``text``, one block per line.

    Training uses a hash-based sample of up to ``max_pages`` pages, each no larger than ``max_page_bytes``. Rows with
    a null in either column are dropped. Returns the default model if no rows remain.
    """
    valid_pages = (
        labelled_pages.select("html", "text")
        .dropna()
        .filter(F.octet_length("html") <= max_page_bytes)
    )
    sample = valid_pages.orderBy(F.xxhash64("html", "text")).take(max_pages)
    return _fit_model(sample) if sample else default_model()


@cache
def default_model() -> BoostedTrees:
    """Return the default model, trained on synthetic pages with common layouts."""
    return _fit_model([labelled_page(seed) for seed in range(_DEFAULT_TRAINING_PAGES)])


def extract_main_text_batch(pages: list[str], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page in a batch."""
    forest = parse_pages(pages)
    is_selected = decode(
        forest.parents.tolist(), model.log_odds(compute_node_features(forest)).tolist()
    )
    blocks = [
        text if selected else "" for text, selected in zip(forest.texts, is_selected)
    ]
    return [
        "\n".join(filter(None, blocks[root : forest.ends[root]]))
        for root in np.flatnonzero(forest.is_root)
    ]


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the most likely node mask in which every selected node's parent is also selected.

    Parents must precede their children in the input.
    """
    subtree_scores = list(log_odds)
    for node in reversed(range(len(parents))):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    is_selected = [True] * len(parents)
    for node, parent in enumerate(parents):
        is_selected[node] = subtree_scores[node] > 0 and is_selected[parent]
    return is_selected


def _fit_model(examples: Sequence[tuple[str, str]]) -> BoostedTrees:
    forest = parse_pages([html for html, _ in examples])
    expected_blocks = [set(text.split("\n")) - {""} for _, text in examples]
    is_main_text = np.array(
        [
            text in expected_blocks[page_idx]
            for text, page_idx in zip(forest.texts, np.cumsum(forest.is_root) - 1)
        ]
    )
    return fit_trees(compute_node_features(forest), forest.below(is_main_text) > 0)
