"""Tests for main-text extraction on hand-written synthetic pages and held-out generated pages."""

from itertools import product
from random import Random

import numpy as np
import pytest

from aircheck.llm.extraction.boosting import fit_trees
from aircheck.llm.extraction.dom import Cue, parse_pages
from aircheck.llm.extraction.layouts import labelled_page
from aircheck.llm.extraction.main_text import (
    decode,
    default_model,
    extract_main_text,
    extract_main_text_batch,
    train_extractor,
)
from tests.llm.site_templates import (
    HELD_OUT_TEMPLATES,
    ADVERSARIAL_TEMPLATES,
    render_template,
)

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday after three weeks of repairs, and the first ferries left before dawn. "
    * 2
)
SECOND = "Officials said that the new wall should last for fifty years, although the fishermen remain doubtful."
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><h2>Doubts</h2><p>{SECOND}</p><p>Time will tell.</p>"
EXPECTED_TEXT = (
    f"Harbour reopens\n{FIRST_PARAGRAPH.strip()}\nDoubts\n{SECOND}\nTime will tell."
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>World news</a><li><a href=/b>Sport</a></ul>"
COMMENTS_HTML = (
    "<p>I have lived here for years and I cannot believe how long all of this has taken them to do.</p>"
    * 4
)
ADVERT = '<div class="ad-slot">Buy two pairs of boots today and get a third pair free of charge.</div>'

LAYOUTS = {
    "semantic": f"<header><h1><a href=/>Daily</a></h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<aside><h3>About</h3>{COMMENTS_HTML}</aside></main><footer>All rights reserved.</footer>",
    "named": f'<div id="cookieNotice"><p>We use cookies to improve this site.</p></div><div class="menu">{NAV_LINKS_HTML}</div>'
    f'<div class="post">{ARTICLE_HTML}</div><div id="comments"><h3>Comments</h3>{COMMENTS_HTML}</div><div class="foot">Bye</div>',
    "unnamed": f'<div class="a1">{NAV_LINKS_HTML}</div><div class="a2">{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>© 2026</div>',
    "table": f"<table><tr><td>{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr><tr><td><a href=/c>Contact</a></td></tr></table>",
    "interrupted": f"<article>{ARTICLE_HTML.replace('<h2>', ADVERT + '<h2>')}<form><p>Get our letter</p><input></form>"
    f'<section class="comments"><article>{COMMENTS_HTML}</article></section></article>',
    "wrapped": f'<form><div class="with-sidebar"><div class="content">{ARTICLE_HTML}</div><div class="side">{NAV_LINKS_HTML}',
    "unnamed comments": f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><section><h3>3 replies</h3>"
    + f"<div><b>Sam</b>{COMMENTS_HTML}</div>" * 3,
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_main_text_batch(
        [f"<html><head><title>T</title></head><body>{LAYOUTS[layout]}"], default_model()
    ) == [EXPECTED_TEXT]


def exact_match_rate(template: str) -> float:
    pages, expected = zip(*(render_template(template, seed) for seed in range(50)))
    return np.mean(
        [
            actual == text
            for actual, text in zip(
                extract_main_text_batch(pages, default_model()), expected
            )
        ]
    )


@pytest.mark.parametrize("template", ADVERSARIAL_TEMPLATES)
def test_handles_adversarial_headlines_and_wrappers(template):
    assert exact_match_rate(ADVERSARIAL_TEMPLATES[template]) == 1


@pytest.mark.parametrize("template", HELD_OUT_TEMPLATES)
def test_exact_match_rate_on_held_out_templates(template):
    assert exact_match_rate(HELD_OUT_TEMPLATES[template]) >= 0.95


@pytest.mark.parametrize(
    "name, cues",
    [
        ("cookiebar", Cue.NOTICE),
        ("mainmenu", Cue.CONTENT | Cue.MENU),
        ("post has-comments tag-social", Cue.CONTENT),
        ("headline platform research inside football", 0),
    ],
)
def test_class_name_cues_match_whole_words(name, cues):
    assert parse_pages([f'<div class="{name}">']).cues[1] == cues


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <b>b</b>c&nbsp;&amp;lt;\n &#233;&#x41;<p>d<br>e",
            ["a bc &lt; éA", "d", "e"],
        ),
        (
            '<script>"</p>x"</script><!-- <p>y --><STYLE>p{}</STYLE><p title="a>b">z < 1',
            ["z < 1"],
        ),
        (
            '<p hidden>a</p><p style="display: none">b</p><svg/><select><option>c</select>d</i></div>',
            ["d"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li><b>d</ul>e<a href='", ["a", "b", "c", "d", "e"]),
    ],
)
def test_markup_is_split_into_text_blocks(markup, blocks):
    assert list(filter(None, parse_pages([markup]).texts)) == blocks


def test_decode_finds_highest_scoring_valid_labelling():
    rng = Random(3)
    for _ in range(40):
        parents, log_odds = [0, *(rng.randrange(node) for node in range(1, 8))], [
            rng.gauss(0, 2) for _ in range(8)
        ]
        masks = product([False, True], repeat=8)
        masks = [
            mask
            for mask in masks
            if all(mask[parent] for selected, parent in zip(mask, parents) if selected)
        ]
        assert tuple(decode(parents, log_odds)) == max(
            masks, key=lambda mask: np.dot(mask, log_odds)
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.float32(np.random.default_rng(0).integers(10, size=(5, 4000)))
    labels = (features[0] > 4) != (features[3] > 6)
    model = fit_trees(features[:, :3000], labels[:3000], trees=30, depth=3)
    assert ((model.log_odds(features[:, 3000:]) > 0) == labels[3000:]).mean() > 0.99


def test_block_precision_and_recall_on_held_out_layouts():
    pages, expected = zip(*map(labelled_page, range(10_000, 10_400)))
    actual, expected = (
        {
            (page_id, block)
            for page_id, text in enumerate(texts)
            for block in text.split("\n")
        }
        for texts in (extract_main_text_batch(pages, default_model()), expected)
    )
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_extractor_learns_from_labelled_pages(spark):
    rows = [
        (
            f"<article><p>story {n}</p></article><aside><p>note {n}</p></aside>",
            f"note {n}",
        )
        for n in range(60)
    ]
    labelled_df = spark.createDataFrame(
        [*rows, (None, "x")], "html string, text string"
    )
    assert extract_main_text_batch(
        [rows[0][0].replace("0", "new")], train_extractor(labelled_df)
    ) == ["note new"]


def test_handles_empty_large_and_malformed_pages(spark):
    long_page = f"<article><h1>Long</h1>{f'<p>{SECOND}' * 20_000}</article>"
    nested_page = f"{'<div>' * 5000}<article>{ARTICLE_HTML}"
    malformed_pages = [
        "<a " * 50_000,
        "<!--" * 50_000,
        f"<nav>&#{'9' * 5000};</nav>{ARTICLE_HTML}",
    ]
    cases = [
        (None, ""),
        ("", ""),
        (long_page, "Long" + f"\n{SECOND}" * 20_000),
        (nested_page, EXPECTED_TEXT),
        (ARTICLE_HTML, EXPECTED_TEXT),
    ] * 2
    cases += zip(malformed_pages, ["", "", EXPECTED_TEXT])
    pages_df = spark.createDataFrame(
        [(html, 1, 2) for html, _ in cases], "html string, text int, n_chars int"
    )
    assert extract_main_text(pages_df).select("text", "n_chars").collect() == [
        (text, len(text)) for _, text in cases
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
