"""Synthetic training pages for the default model, generated from filler text and common web layouts.

Page sections use semantic tags, descriptive class names or neither, so the model learns from structure as well as
names.
"""

from random import Random

from aircheck.llm.extraction.dom import TAG_CUES, TOKEN_CUES, Cue

_FILLER_WORDS = "lorem ipsum dolor sit amet elit sed do tempor ut labore et magna aliqua enim ad minim veniam quis".split()


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and expected main text."""
    page = _SyntheticPage(Random(seed))
    return page.markup(), "\n".join(page.main_text)


class _SyntheticPage:
    def __init__(self, rng: Random):
        self.random = rng
        self.main_text: list[str] = []
        self.semantic, self.named = rng.choice(
            [(1, 0.2), (1, 1), (0.9, 0.8), (0.5, 0.8), (0, 1), (0, 0.6), (0, 0)]
        )
        self.section_heading = self.pick(
            {"h3": 5, "h2": 3, "h1": 2 * (self.named > 0.7 or self.semantic == 1)}
        )
        self.paragraph_wrappers = rng.choice([1, 2]) * self.sometimes(0.12)

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, weights: dict[str, int]) -> str:
        return self.random.choices(list(weights), list(weights.values()))[0]

    def count(self, low: int, high: int) -> int:
        """Sample a count from a log-uniform distribution, which favors small values."""
        return round(low * (high / low) ** self.random.random())

    def words(self, min_words: int, max_words: int) -> str:
        words = self.random.choices(_FILLER_WORDS, k=self.count(min_words, max_words))
        return f"{' '.join(words)}{self.random.randrange(1000)}"

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def part(self, cue: Cue, inner_html: str) -> str:
        """Wrap a page section in an element, randomly signaling ``cue`` through its tag or class name."""
        tag = TAG_CUES.get(cue, self.random.choice(["div", "section"])).split()[0]
        tag = tag if self.sometimes(self.semantic) else "div"
        token = self.random.choice(TOKEN_CUES.get(cue, TOKEN_CUES[Cue.CONTENT]).split())
        has_cue_class = self.sometimes(
            self.named if tag in ("div", "section") else self.named / 2
        )
        inner_html = f"<div>{inner_html}</div>" if self.sometimes(0.15) else inner_html
        return f'<{tag} class="{token if has_cue_class else "x"}">{inner_html}</{tag}>'

    def links(self, max_words: int = 3) -> str:
        links = [self.link(max_words) for _ in range(self.count(2, 9))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.sometimes(0.6)
            else " | ".join(links)
        )

    def blurb(self, max_words: int = 40) -> str:
        text = self.words(2, max_words) + (
            f" {self.link()}" if self.sometimes(0.4) else ""
        )
        return f"<p>{text}</p>" if self.sometimes(0.5) else text

    def heading(self) -> str:
        return (
            f"<{self.section_heading}>{self.words(1, 4)}</{self.section_heading}>"
            * self.sometimes(0.6)
        )

    def form(self) -> str:
        inner_html = f"{self.heading()}{self.blurb(20)}<label>{self.words(1, 2)}<input></label><button>go</button>"
        return (
            f"<form>{inner_html}</form>"
            if self.sometimes(0.7)
            else self.part(Cue.FORM, inner_html)
        )

    def teasers(self) -> str:
        cards = (
            f"<h4>{self.link(9)}</h4>{self.blurb(30)}" for _ in range(self.count(2, 4))
        )
        inner_html = (
            self.links(9)
            if self.sometimes(0.6)
            else "".join(self.part(Cue.ARTICLE, card) for card in cards)
        )
        return self.part(Cue.TEASER, self.heading() + inner_html)

    def insert(self) -> str:
        """Generate a random boilerplate block: an ad, notice, sidebar, teaser list or form."""
        cue = self.random.choice(
            [
                Cue.ADVERT,
                Cue.ADVERT,
                Cue.ADVERT,
                Cue.NOTICE,
                Cue.SIDEBAR,
                Cue.TEASER,
                Cue.FORM,
            ]
        )
        if cue in (Cue.TEASER, Cue.FORM):
            return self.teasers() if cue == Cue.TEASER else self.form()
        if self.sometimes(0.25 * self.named):
            tag = self.pick({"p": 2, "span": 1})
            token = self.random.choice(TOKEN_CUES[cue].split())
            return f'<br><{tag} class="{token}">{self.words(2, 60)}</{tag}><br>'
        return self.part(
            cue, self.blurb() + "<button>ok</button>" * self.sometimes(0.2)
        )

    def comments(self) -> str:
        has_author = self.sometimes(0.7)
        cue = self.random.choice([Cue.COMMENT, Cue.COMMENT, Cue.ARTICLE, None])
        posts = []
        for _ in range(self.count(1, 9)):
            author = (
                f"<div>{self.link() if self.sometimes(0.5) else self.words(1, 4)}</div>"
                * has_author
            )
            post = author + "".join(
                f"<p>{self.words(4, 120)}</p>" for _ in range(self.count(1, 2))
            )
            posts.append(self.part(cue, post) if cue else post)
        return self.part(
            Cue.COMMENT,
            self.heading() + "".join(posts) + self.form() * self.sometimes(0.3),
        )

    def main(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate a main-content block, occasionally with a link, and append its text to ``main_text``."""
        text = self.words(min_words, max_words)
        link_text = self.words(1, 5) * (max_words > 20 and self.sometimes(0.2))
        self.main_text.append(f"{text} {link_text}".strip())
        inner_html = f'{text} <a href="/">{link_text}</a>' if link_text else text
        num_wrappers = self.paragraph_wrappers * (tag == "p")
        return (
            f"{inner_html}<br>"
            if tag == "br"
            else f"{'<div>' * num_wrappers}<{tag}>{inner_html}</{tag}>{'</div>' * num_wrappers}"
        )

    def passage(self, tag: str) -> str:
        kind = self.pick(
            {
                "prose": 24,
                "heading": 3,
                "list": 2,
                "quote": 2,
                "table": 1,
                "figure": 1,
                "lines": 1,
            }
        )
        item_range = range(self.count(2, 5))
        match kind:
            case "heading":
                return self.main("h2", 1, 9)
            case "list":
                return f"<ul>{''.join(self.main('li', 1, 25) for _ in item_range)}</ul>"
            case "quote":
                return f"<blockquote>{self.main('p', 4, 60)}</blockquote>"
            case "table":
                rows = (
                    "<tr>" + self.main("td", 1, 4) + self.main("td", 1, 9)
                    for _ in item_range
                )
                return f"<table>{''.join(rows)}</table>"
            case "figure":
                return f"<figure><img>{self.main('figcaption', 2, 15)}</figure>"
            case "lines":
                return f"<p>{''.join(self.main('br', 1, 40) for _ in item_range)}</p>"
        return self.main(tag, 1 if self.sometimes(0.25) else 15, 250)

    def story(self) -> str:
        header = (
            self.main("h1" if self.sometimes(0.82) else "h2", 1, 14)
            if self.sometimes(0.92)
            else ""
        )
        header += f'<div class="byline">{self.words(2, 7)}</div>' * self.sometimes(
            0.3 * self.named
        )
        header = self.part(Cue.HEADER, header) if self.sometimes(0.2) else header
        tag = self.pick({"p": 10, "div": 2, "br": 1})
        section_template = self.pick(
            {"{}": 15, "<section>{}</section>": 3, "<div>{}</div>": 2}
        )
        body = ""
        for _ in range(self.count(1, 4)):
            section = self.main(tag, 1, 200) + "".join(
                self.passage(tag) for _ in range(self.count(1, 9) - 1)
            )
            if not body and self.sometimes(0.5 * max(self.named, self.semantic)):
                header, section = "", header + section
            body += section_template.format(section)
            body += self.insert() * self.sometimes(0.25 * self.named)
        body = self.part(Cue.CONTENT, body) if self.sometimes(0.3) else body
        if self.sometimes(0.1):
            return self.pick({"{}": 1, "<div>{}</div>": 1}).format(header) + self.part(
                Cue.ARTICLE, body
            )
        footer = self.part(Cue.FOOTER, self.links()) * self.sometimes(0.15)
        footer += self.comments() * self.sometimes(0.15 * self.named)
        return self.part(
            Cue.ARTICLE if self.sometimes(0.85) else Cue.MAIN, header + body + footer
        )

    def markup(self) -> str:
        menu = self.part(Cue.MENU, self.links()) * self.sometimes(0.9)
        logo = self.random.choice(
            [f"<h1>{self.link()}</h1>", self.link(), self.blurb(12), self.blurb(12)]
        )
        if self.sometimes(0.35 * max(self.named, self.semantic)):
            logo = f"<h1>{self.words(1, 3)}</h1>" + self.blurb(12) * self.sometimes(0.5)
        header = self.random.choice(
            [
                self.part(Cue.HEADER, logo + menu),
                self.part(Cue.HEADER, logo) + menu,
                menu,
            ]
        )
        main_column = self.insert() * self.sometimes(0.4) + self.story()
        if self.sometimes(0.04):
            return main_column
        main_column += self.insert() * self.sometimes(
            0.3
        ) + self.comments() * self.sometimes(0.4)
        main_column = (
            self.part(Cue.MAIN, main_column) if self.sometimes(0.4) else main_column
        )
        widgets = (
            self.links(6) if self.sometimes(0.6) else self.blurb(80)
            for _ in range(self.count(1, 3))
        )
        sidebar = self.part(
            Cue.SIDEBAR, "".join(self.heading() + widget for widget in widgets)
        ) * self.sometimes(0.5)
        columns = self.random.sample([main_column, sidebar], 2)
        columns_template = self.pick(
            {"{}{}": 6, "<div>{}{}</div>": 4, "<table><tr><td>{}<td>{}</table>": 1}
        )
        footer_content = (
            self.heading() * self.sometimes(0.3)
            + self.links() * self.sometimes(0.4)
            + self.blurb()
        )
        footer = self.part(Cue.FOOTER, footer_content) * self.sometimes(0.9)
        page = (
            self.insert() * self.sometimes(0.2)
            + header
            + columns_template.format(*columns)
            + footer
        )
        page_template = self.pick(
            {
                "{}": 12,
                "<div>{}</div>": 6,
                '<div class="sidebar-left">{}': 1,
                "<form>{}</form>": 1,
            }
        )
        return page_template.format(page) + self.insert() * self.sometimes(0.15)
