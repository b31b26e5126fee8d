"""Feature extraction for DOM nodes. All features are independent of the text's language and vocabulary."""

from collections.abc import Iterator

import numpy as np

from aircheck.llm.extraction.dom import Cue, DomForest

_PAGE_CHROME_CUES = (
    Cue.MENU
    | Cue.FOOTER
    | Cue.SIDEBAR
    | Cue.ADVERT
    | Cue.NOTICE
    | Cue.FORM
    | Cue.COMMENT
    | Cue.TEASER
)
_BOILERPLATE_CUES = _PAGE_CHROME_CUES | Cue.HEADER | Cue.BYLINE
_TEXT_LEVEL_CUES = Cue.HEADLINE | Cue.HEADING | Cue.PARAGRAPH
_MAIN_CONTENT_CUES = Cue.ARTICLE | Cue.MAIN | Cue.CONTENT


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix of shape ``(n_features, n_nodes)``."""
    builder = _NodeFeatureBuilder(forest)
    groups = (
        builder.own_cues(),
        builder.density(),
        builder.siblings(),
        builder.ancestry(),
        builder.landmarks(),
    )
    return np.array([feature for group in groups for feature in group], np.float32)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class _NodeFeatureBuilder:
    def __init__(self, forest: DomForest):
        self.forest = forest
        self.numbers = np.arange(len(forest.parents))
        self.roots = np.flatnonzero(forest.is_root)
        self.page = np.cumsum(forest.is_root) - 1
        self.root = self.roots[self.page]
        self.own_chars = np.fromiter(map(len, forest.texts), np.int64)
        self.is_leaf = self.own_chars > 0
        self.chars, self.leaves = forest.below(self.own_chars), forest.below(
            self.is_leaf
        )
        self.link_density = _safe_divide(forest.below(forest.link_chars), self.chars)
        self.share = _safe_divide(self.chars, self.chars[self.root])
        # Text nodes also inherit the cues of their parent block's tag and attributes.
        self.cues = forest.cues | np.where(self.is_leaf, forest.cues[forest.parents], 0)
        self.in_story = (
            forest.within(self.has(_MAIN_CONTENT_CUES) & ~self.has(_PAGE_CHROME_CUES))
            > 0
        )
        self.remoteness = self.count_frames()
        self.headline = self.find_headline()
        self.holds_headline = (
            forest.below((self.numbers == self.headline) & ~forest.is_root) > 0
        )

    def has(self, cues: Cue) -> np.ndarray:
        return (self.forest.cues & int(cues)) > 0

    def over_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.forest.parents, values * ~self.forest.is_root, len(values)
        )

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of the highest-scoring node on its page, taking the first on ties."""
        is_page_max = scores == np.maximum.reduceat(scores, self.roots)[self.page]
        return np.minimum.reduceat(
            np.where(is_page_max, self.numbers, len(scores)), self.roots
        )[self.page]

    def count_frames(self) -> np.ndarray:
        """Return each node's depth in page chrome (menus, sidebars, etc.) minus the minimum for its page's prose."""
        chrome_depth = self.forest.within(
            self.has(_PAGE_CHROME_CUES) | self.has(Cue.HEADER) & ~self.in_story
        )
        is_prose = self.is_leaf & (self.link_density < 0.5)
        min_depth = np.minimum.reduceat(
            np.where(is_prose, chrome_depth, len(chrome_depth)), self.roots
        )
        return (
            chrome_depth
            - np.where(min_depth < len(chrome_depth), min_depth, 0)[self.page]
        )

    def find_headline(self) -> np.ndarray:
        """For each node, return the index of its page's most likely article headline, falling back to the root.

        Sites also use ``h1`` for logos, sidebars and comments, so a heading's location outweighs its level.
        """
        is_h1 = self.has(Cue.HEADLINE)
        is_candidate = (self.chars > 0) & (
            is_h1 | self.has(Cue.HEADING) & (self.remoteness <= 0)
        )
        parent_text_share = self.share[self.forest.parents]
        scores = (
            2 * is_h1
            + self.in_story
            + parent_text_share
            - 3 * self.link_density
            - 4 * self.remoteness
        )
        return self.best_of_page(np.where(is_candidate, scores, -np.inf))

    def outermost_wrappers(self) -> np.ndarray:
        """Return each node's highest non-root ancestor containing no other text, falling back to the node itself."""
        parents = self.forest.parents
        is_wrapped = (self.leaves[parents] == self.leaves) & ~self.forest.is_root[
            parents
        ]
        wrappers = np.where(is_wrapped, parents, self.numbers)
        while not np.array_equal(next_wrappers := wrappers[wrappers], wrappers):
            wrappers = next_wrappers
        return wrappers

    def own_cues(self) -> Iterator[np.ndarray]:
        yield from (
            (self.cues & int(cues)) > 0
            for cues in (*Cue, _PAGE_CHROME_CUES, _BOILERPLATE_CUES, _TEXT_LEVEL_CUES)
        )
        yield from (self.cues == 0, self.is_leaf)

    def density(self) -> Iterator[np.ndarray]:
        forest = self.forest
        yield from (
            self.chars,
            self.leaves,
            self.share,
            self.link_density,
            self.holds_headline,
        )
        yield from (
            _safe_divide(self.chars, self.leaves),
            _safe_divide(self.chars, forest.ends - self.numbers),
        )
        yield from (
            forest.below(self.has(cues))
            for cues in (Cue.PARAGRAPH, Cue.ARTICLE | Cue.MAIN, Cue.CONTENT)
        )
        yield forest.below(forest.controls)

    def siblings(self) -> Iterator[np.ndarray]:
        """Yield features comparing each node's block with its siblings."""
        parent = self.forest.parents[self.outermost_wrappers()]
        child_count = self.over_children(self.chars > 0)[parent]
        char_offsets = np.cumsum(self.own_chars) - self.own_chars
        yield from (
            child_count,
            _safe_divide(self.chars[parent], child_count),
            _safe_divide(self.chars, self.chars[parent]),
        )
        yield from (
            self.link_density[parent],
            self.share[parent],
            self.holds_headline[parent],
            self.in_story[parent],
        )
        yield _safe_divide(
            self.over_children(self.has(_TEXT_LEVEL_CUES))[parent], child_count
        )
        yield _safe_divide(char_offsets - char_offsets[parent], self.chars[parent])
        yield _safe_divide(
            char_offsets - char_offsets[self.root], self.chars[self.root]
        )

    def ancestry(self) -> Iterator[np.ndarray]:
        """Yield features of each node's ancestors. Cues on a wrapper containing the headline are less reliable."""
        count_enclosing = self.forest.within
        lacks_headline = ~self.holds_headline
        yield from (count_enclosing(~self.is_leaf), self.in_story, self.remoteness)
        yield from (
            self.remoteness - self.remoteness[self.headline],
            self.has(Cue.HEADLINE)[self.headline],
        )
        yield from (
            count_enclosing(self.has(cues))
            for cues in (
                Cue.ARTICLE,
                Cue.MAIN,
                Cue.CONTENT,
                Cue.HEADER,
                _PAGE_CHROME_CUES,
            )
        )
        yield from (
            count_enclosing(self.has(cues) & lacks_headline)
            for cues in (Cue.COMMENT, _PAGE_CHROME_CUES, _BOILERPLATE_CUES)
        )
        yield count_enclosing(self.has(Cue.ARTICLE) & self.holds_headline)
        yield count_enclosing((self.link_density > 0.5) & lacks_headline)
        yield count_enclosing(
            (self.forest.below(self.forest.controls) > 0) & lacks_headline
        )
        for cues in (Cue.ARTICLE, _MAIN_CONTENT_CUES):
            is_content = self.has(cues) & (
                count_enclosing(self.has(_BOILERPLATE_CUES) & lacks_headline) == 0
            )
            content_counts = self.forest.below(is_content)
            yield (content_counts[self.root] > 0) & (
                count_enclosing(is_content) + content_counts == 0
            )

    def landmarks(self) -> Iterator[np.ndarray]:
        """Yield position features relative to the densest prose block, the headline's container and the headline."""
        forest = self.forest
        is_outside_chrome = (
            forest.within(self.has(_PAGE_CHROME_CUES) & ~self.holds_headline) == 0
        )
        prose_chars = forest.below(
            (self.own_chars - forest.link_chars) * is_outside_chrome
        )
        child_prose_chars = self.over_children(
            prose_chars * ((self.leaves == 1) | self.has(_TEXT_LEVEL_CUES))
        ) * ~self.has(_TEXT_LEVEL_CUES)
        has_prose = (
            forest.below(
                self.has(Cue.PARAGRAPH) & (forest.within(self.has(Cue.BYLINE)) == 0)
            )
            > 0
        )
        article_container = self.best_of_page(
            np.where(
                self.holds_headline & (has_prose | (self.leaves > 3)), self.numbers, 0
            )
        )
        text_depth = _safe_divide(
            forest.below(self.own_chars * forest.within(~self.is_leaf)), self.chars
        )
        for landmark in (
            self.best_of_page(child_prose_chars),
            article_container,
            self.headline,
        ):
            is_before = forest.ends <= landmark
            is_after = self.numbers >= forest.ends[landmark]
            yield from (is_before, is_after, is_before | is_after, self.share[landmark])
            parent = forest.parents[landmark]
            yield (parent <= self.numbers) & (self.numbers < forest.ends[parent])
            yield text_depth - text_depth[landmark]
