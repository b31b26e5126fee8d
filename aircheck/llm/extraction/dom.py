"""Parse HTML into trees of block elements with text runs as leaves. Malformed HTML is parsed in linear time."""

import re
from enum import IntFlag, auto
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np


class Cue(IntFlag):
    """Semantic hints inferred from an element's tag and attribute tokens."""

    ARTICLE = auto()
    MAIN = auto()
    CONTENT = auto()
    HEADLINE = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    LIST = auto()
    TABLE = auto()
    FIGURE = auto()
    MENU = auto()
    HEADER = auto()
    FOOTER = auto()
    SIDEBAR = auto()
    ADVERT = auto()
    NOTICE = auto()
    FORM = auto()
    COMMENT = auto()
    TEASER = auto()
    BYLINE = auto()


# Tag names and common class, id and role tokens for each cue.
TAG_CUES = {
    Cue.ARTICLE: "article",
    Cue.MAIN: "main",
    Cue.HEADLINE: "h1",
    Cue.HEADING: "h2 h3 h4 h5 h6",
    Cue.PARAGRAPH: "p pre blockquote",
    Cue.LIST: "ul ol li dl dt dd",
    Cue.TABLE: "table thead tbody tfoot tr td th caption",
    Cue.FIGURE: "figure figcaption",
    Cue.MENU: "nav menu",
    Cue.HEADER: "header",
    Cue.FOOTER: "footer address",
    Cue.SIDEBAR: "aside",
    Cue.NOTICE: "dialog",
    Cue.FORM: "form fieldset legend search",
}
TOKEN_CUES = {
    Cue.CONTENT: "article body content entry main post prose story text",
    Cue.MENU: "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination skip tabs toc toolbar",
    Cue.HEADER: "brand head header logo masthead top topbar",
    Cue.FOOTER: "bottom colophon contentinfo copyright foot footer imprint legal",
    Cue.SIDEBAR: "aside complementary rail side sidebar widget widgets",
    Cue.ADVERT: "ad ads adsbygoogle adsense advert advertisement advertising banner promo promotion sponsor sponsored",
    Cue.NOTICE: "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    Cue.FORM: "form login newsletter search signin signup subscribe subscription",
    Cue.COMMENT: "comment comments discussion disqus feedback replies reply respond responses reviews thread",
    Cue.TEASER: "more popular recommended related share sharing social tags teaser teasers trending",
    Cue.BYLINE: "author byline date dateline meta timestamp",
}
# Tokens that carry no cue but often form compounds with one that does, e.g. adbox, pagefooter.
_NEUTRAL_TOKENS = frozenset(
    "area bar block box col container global item left list page panel reader right s section site slot space sub "
    "unit user wrap wrapper zone".split()
)

_BY_TAG, _BY_TOKEN = (
    {word: int(cue) for cue, words in table.items() for word in words.split()}
    for table in (TAG_CUES, TOKEN_CUES)
)
_BLOCK_TAGS = frozenset(
    [*_BY_TAG, "div", "section", "center", "details", "summary", "hgroup"]
)
_BREAK_TAGS = frozenset(["br", "hr"])
_FORM_CONTROL_TAGS = frozenset(["input", "button", "select"])
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CONTENTLESS_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

# Open blocks that each start tag implicitly closes. Any block closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(["dt", "dd"], {"p", "dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys([*_HEADING_TAGS, "p"], {"p", *_HEADING_TAGS}),
}

# Every alternative can also terminate at the end of input, so unclosed markup never causes a rescan.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_CUE_ATTRIBUTE_PATTERN = re.compile("class|id|role|itemprop|style", re.IGNORECASE)
_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names like has-sidebar and tag-social describe an element's contents or topic, not its role.
_QUALIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,}")


class DomForest(NamedTuple):
    """The DOM nodes of a batch of pages, in document order.

    ``ends`` holds the exclusive end index of each node's subtree, and a root is its own parent. Only leaves have
    non-empty ``texts``. A leaf's cues come from the inline elements that enclose all of its text.
    """

    texts: list[str]
    parents: np.ndarray
    ends: np.ndarray
    cues: np.ndarray
    link_chars: np.ndarray
    controls: np.ndarray

    @property
    def is_root(self) -> np.ndarray:
        """Boolean mask of the page root nodes."""
        return self.parents == np.arange(len(self.parents))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes selected by ``mask`` among each node and its ancestors."""
        return np.cumsum(
            mask - np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        )


def parse_pages(pages: list[str]) -> DomForest:
    """Parse pages into blocks of visible text, decoding character references and collapsing whitespace."""
    builder = _ForestBuilder()
    for page in pages:
        builder.add_page(page)
    return DomForest(
        builder.texts, *np.array(builder.nodes, np.int64).reshape(-1, 5).T.copy()
    )


class _OpenElement(NamedTuple):
    """A parser stack entry holding the nearest block's node index and depth, and the state its text inherits."""

    tag: str
    node: int
    block_depth: int
    is_link: bool = False
    is_unseen: bool = False
    inline_cues: int = 0


class _ForestBuilder:
    _END, _CONTROL_COUNT = 1, 4

    def __init__(self) -> None:
        self.texts: list[str] = []
        self.nodes: list[list[int]] = []
        self._open: list[_OpenElement] = []
        self._depths: dict[str, list[int]] = {}
        self._run: list[str] = []
        self._run_cues, self._run_link_chars = -1, 0

    def add_page(self, page: str) -> None:
        self._push(_OpenElement("", self._add_node(len(self.nodes), 0), 0))
        parts = _MARKUP_PATTERN.split(page.removeprefix("\ufeff"))
        self._text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._text(text)
        self._close_to(0)

    def _add_node(
        self, parent: int, cues: int, text: str = "", link_chars: int = 0
    ) -> int:
        self.texts.append(text)
        self.nodes.append([parent, len(self.texts), cues, link_chars, 0])
        return len(self.texts) - 1

    def _push(self, element: _OpenElement) -> None:
        self._depths.setdefault(element.tag, []).append(len(self._open))
        self._open.append(element)

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].block_depth == len(self._open) - 1:
                self._end_run()
                self.nodes[self._open[-1].node][self._END] = len(self.nodes)
            self._depths[self._open.pop().tag].pop()

    def _text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.is_unseen:
            return
        self._run.append(
            unescape(_LONG_CHAR_REF_PATTERN.sub("&#0", text)) if "&" in text else text
        )
        if text and not text.isspace():
            self._run_cues &= parent.inline_cues
            self._run_link_chars += len(text) * parent.is_link

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add_node(
                    self._open[-1].node,
                    self._run_cues,
                    text,
                    min(self._run_link_chars, len(text)),
                )
            self._run, self._run_cues, self._run_link_chars = [], -1, 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._open[-1].node][self._CONTROL_COUNT] += 1
        if tag in _BREAK_TAGS:
            self._end_run()
        if (
            tag in _BREAK_TAGS
            or tag in _CONTENTLESS_TAGS
            or (tag in _SKIPPED_TAGS and attributes.endswith("/"))
        ):
            return
        is_block = tag in _BLOCK_TAGS or "-" in tag
        while is_block and self._open[
            self._open[-1].block_depth
        ].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close_to(self._open[-1].block_depth)

        cues, is_hidden = (
            _parse_attributes(attributes)
            if _CUE_ATTRIBUTE_PATTERN.search(attributes)
            else (0, False)
        )
        parent = self._open[-1]
        is_link = parent.is_link or tag == "a"
        skip_text = parent.is_unseen or is_hidden or tag in _SKIPPED_TAGS
        if is_block:
            self._end_run()
            node = self._add_node(parent.node, cues | _BY_TAG.get(tag, 0))
            self._push(_OpenElement(tag, node, len(self._open), is_link, skip_text))
        else:
            self._push(
                _OpenElement(
                    tag,
                    parent.node,
                    parent.block_depth,
                    is_link,
                    skip_text,
                    parent.inline_cues | cues,
                )
            )

    def _end_tag(self, tag: str) -> None:
        """Close the matching element and any open descendants. Inline end tags never cross a block boundary."""
        if depths := self._depths.get(tag):
            if self._open[depths[-1]].block_depth in (
                depths[-1],
                self._open[-1].block_depth,
            ):
                self._close_to(depths[-1])
        elif tag in ("p", "br"):
            self._end_run()


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the cues in an element's attribute tokens and whether the element is hidden."""
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    cue_text = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    cues = 0
    for token in _TOKEN_PATTERN.findall(_QUALIFIER_PATTERN.sub("", cue_text)):
        cues |= _get_token_cues(token.lower())
    return cues, "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )


@lru_cache(maxsize=1 << 12)
def _get_token_cues(token: str) -> int:
    """Return the cues for a known token or a compound of two known tokens."""
    if token in _BY_TOKEN:
        return _BY_TOKEN[token]
    cues = 0
    for prefix in filter(token.startswith, (*_BY_TOKEN, *_NEUTRAL_TOKENS)):
        suffix = token.removeprefix(prefix)
        if suffix in _BY_TOKEN or suffix in _NEUTRAL_TOKENS:
            cues |= _BY_TOKEN.get(prefix, 0) | _BY_TOKEN.get(suffix, 0)
    return cues
