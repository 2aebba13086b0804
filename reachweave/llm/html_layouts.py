"""Generate training data for the block labeller, since no manual labels are available.

Pages with an `<article>` element are weakly labelled from their markup. To cover other kinds of
page, corpus text is inserted into random synthetic layouts that use semantic tags, descriptive
class names only, or no hints at all.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from html import escape
from random import Random

from reachweave.llm.html_blocks import HINT_KEYWORDS, PATH_BIT, Block, split_blocks

# Semantic HTML tag for each kind of page component.
SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}

_BOILERPLATE_MASK = sum(
    PATH_BIT[tag] for kind, tag in SEMANTIC_TAGS.items() if kind != "content"
)
_BOILERPLATE_MASK += sum(
    PATH_BIT[f".{kind}"] for kind in HINT_KEYWORDS if kind != "content"
)
_HEADER_MASK = PATH_BIT["header"] | PATH_BIT[".header"]

# Private-use character that marks main text during layout generation. It is stripped before training.
_MAIN_TEXT_MARKER = ""


def infer_labels_from_markup(blocks: Sequence[Block]) -> list[bool] | None:
    """Label main-text blocks from the markup. Return None unless articles contain most non-boilerplate text."""

    def is_main_text(block: Block) -> bool:
        exclude_mask = (
            _BOILERPLATE_MASK & ~_HEADER_MASK
            if block.element.box.tag == "h1"
            else _BOILERPLATE_MASK
        )
        return (
            block.element.articles == 1
            and not block.element.path & exclude_mask
            and block.linked_share < 0.8
        )

    labels = [is_main_text(block) for block in blocks]
    candidates = [
        block
        for block in blocks
        if not block.element.path & _BOILERPLATE_MASK and block.linked_share < 0.8
    ]
    article_chars = sum(
        len(block.text) for block in candidates if block.element.articles
    )
    return (
        labels
        if 2 * article_chars > sum(len(block.text) for block in candidates)
        else None
    )


class RandomLayout:
    """A synthetic page in a random markup style, filled with contiguous spans of `words`.

    Boilerplate inside an article is always `identifiable` by its tag, class name or links.
    """

    def __init__(self, words: Sequence[str], rng: Random):
        self._words, self._random = words, rng
        self._semantic = rng.choice([0, 0, 0.5, 1])
        self._named = rng.choice([0, 0.6, 1, 1])
        self._paragraph = rng.choice(["p", "p", "p", "p", "div", "br"])
        self._frame = rng.choice(["div", "div", "div", "section", "table"])

    def labelled_blocks(self) -> tuple[list[Block], list[bool]]:
        blocks = split_blocks(self._page())
        labels = [_MAIN_TEXT_MARKER in block.text for block in blocks]
        return [
            block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
            for block in blocks
        ], labels

    def _page(self) -> str:
        if self._chance(0.04):
            return self._repeat(
                1, self._one_of(1, 3, 8), lambda: self._prose(_MAIN_TEXT_MARKER)
            )
        columns = [
            self._main_column(),
            *(self._sidebar() for _ in range(self._one_of(0, 0, 1, 1, 2))),
        ]
        self._random.shuffle(columns)
        middle = "".join(columns)
        if self._frame == "table":
            middle = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        elif self._chance(0.4):
            middle = f"<div class='{self._one_of('', '', '', 'content', 'content-sidebar')}'>{middle}</div>"
        top = self._some(
            {self._notice: 0.4, self._header: 0.6, self._menu: 0.8, self._advert: 0.4}
        )
        bottom = self._some({self._footer: 0.9, self._notice: 0.2, self._menu: 0.15})
        wrapper = "form" if self._chance(0.04) else self._one_of("div", "span", "span")
        return f"<html><body><{wrapper}>{top}{middle}{bottom}</{wrapper}></body></html>"

    def _main_column(self) -> str:
        boilerplate = self._some(
            {
                self._comments: 0.55,
                self._sidebar: 0.3,
                self._form: 0.25,
                self._advert: 0.25,
            }
        )
        if self._named == 1 and self._chance(0.2):
            column = self._article(boilerplate)
        else:
            column = (
                self._some({self._menu: 0.2, self._advert: 0.15, self._notice: 0.1})
                + self._article("")
                + boilerplate
            )
        if self._chance(0.6):
            return column
        return (
            f"<main>{column}</main>"
            if self._chance(self._semantic)
            else self._box("content", column, plain=True)
        )

    def _article(self, boilerplate: str) -> str:
        parts = [self._prose(_MAIN_TEXT_MARKER)]
        for _ in range(self._one_of(0, 1, 2, 3, 4, 6, 9, 14)):
            parts += [
                self._some({self._inset: 0.22, self._intrusion: 0.1}),
                self._prose(_MAIN_TEXT_MARKER),
            ]
        parts.append(self._some({self._inset: 0.1, self._intrusion: 0.12}))
        if self._chance(0.12):
            parts = [
                f"<section>{''.join(parts[start : start + 5])}</section>"
                for start in range(0, len(parts), 5)
            ]
        body = (
            self._box("content", "".join(parts), plain=True)
            if self._chance(0.3)
            else "".join(parts)
        )
        if self._chance(0.2):
            return self._box("content", body + boilerplate)
        title = self._line(
            "h1" if self._chance(0.8) else "h2", 1, 14, _MAIN_TEXT_MARKER
        )
        if self._chance(0.15):
            title = self._box("header", title)
        if self._chance(0.1):
            return self._box(None, title + self._box("content", body + boilerplate))
        return self._box("content", title + body + boilerplate)

    def _inset(self) -> str:
        """Generate a main-text element other than a paragraph."""
        match self._one_of(
            "h2", "h2", "h3", "ul", "ul", "blockquote", "pre", "table", "figure"
        ):
            case "ul":
                return f"<ul>{self._repeat(2, 5, lambda: self._line('li', 1, 25, _MAIN_TEXT_MARKER))}</ul>"
            case "blockquote":
                return f"<blockquote>{self._one_of(self._prose(_MAIN_TEXT_MARKER), self._text(5, 60, _MAIN_TEXT_MARKER))}</blockquote>"
            case "pre":
                return self._line("pre", 3, 40, _MAIN_TEXT_MARKER)
            case "table":
                return f"<table><tr>{self._repeat(2, 6, lambda: self._line('td', 1, 9, _MAIN_TEXT_MARKER))}</table>"
            case "figure":
                return f"<figure>{self._line('figcaption', 3, 15, _MAIN_TEXT_MARKER)}</figure>"
            case heading:
                return self._line(heading, 1, 9, _MAIN_TEXT_MARKER)

    def _intrusion(self) -> str:
        """Generate boilerplate to insert between article paragraphs."""
        builder = self._one_of(
            self._advert,
            self._advert,
            self._form,
            self._sidebar,
            self._notice,
            self._menu,
        )
        return builder() if builder == self._menu else builder(identifiable=True)

    def _menu(self) -> str:
        return self._box("menu", self._links(1, 3))

    def _header(self) -> str:
        tag = self._one_of("div", "div", "p", "h1", "h2")
        site_name = self._line(self._one_of("a", "a", "b"), 1, 3)
        extras = self._some(
            {lambda: self._line("p", 3, 14): 0.4, self._menu: 0.5, self._form: 0.15}
        )
        return self._box("header", f"<{tag}>{site_name}</{tag}>{extras}")

    def _footer(self) -> str:
        legal_text = self._one_of(
            "&copy; {}", "<p>&copy; {}</p>", "{}", "<p>{}</p>"
        ).format(self._text(2, 30))
        return self._box(
            "footer",
            self._some(
                {
                    lambda: legal_text: 1,
                    lambda: self._links(1, 3): 0.5,
                    self._prose: 0.15,
                }
            ),
        )

    def _notice(self, identifiable: bool = False) -> str:
        button = (
            self._line(self._one_of("a", "button"), 1, 2) if self._chance(0.6) else ""
        )
        return self._box(
            "notice",
            f"{self._line(self._one_of('p', 'span'), 6, 45)} {button}",
            named=identifiable,
        )

    def _advert(self, identifiable: bool = False) -> str:
        if self._chance(0.25):
            return self._box("advert", self._line("a", 3, 14))
        ad_html = self._line(self._one_of("span", "p"), 2, 40) + self._some(
            {lambda: self._line("a", 1, 4): 0.3}
        )
        return self._box("advert", ad_html, named=identifiable)

    def _form(self, identifiable: bool = False) -> str:
        fields = (
            f"{self._line('label', 1, 5)}<input><button>{self._text(1, 2)}</button>"
        )
        inner_html = (
            self._some(
                {
                    lambda: self._line("h3", 1, 5): 0.4,
                    lambda: self._line("p", 4, 30): 0.6,
                }
            )
            + fields
        )
        return (
            f"<form>{inner_html}</form>"
            if self._chance(0.6)
            else self._box("form", inner_html, named=identifiable)
        )

    def _sidebar(self, identifiable: bool = False) -> str:
        widgets = self._repeat(
            1, 2, lambda: self._one_of("{}", "<div>{}</div>").format(self._widget())
        )
        if identifiable and self._chance(self._semantic):
            return f"<aside>{widgets}</aside>"
        return self._box("sidebar", widgets, named=identifiable)

    def _widget(self) -> str:
        heading = (
            self._line(self._one_of("h2", "h3", "h4", "div"), 1, 4)
            if self._chance(0.7)
            else ""
        )
        if self._chance(0.55):
            return heading + self._links(1, 10)
        teasers = self._repeat(
            1, 2, lambda: f"<div>{self._line('a', 2, 9)}{self._line('p', 6, 35)}</div>"
        )
        return heading + self._one_of(self._prose(), teasers)

    def _comments(self) -> str:
        heading = (
            self._line(self._one_of("h2", "h3", "h4"), 1, 3)
            if self._chance(0.65)
            else ""
        )
        if self._chance(0.15):
            return self._box(
                "comment",
                heading + self._repeat(1, 4, self._prose),
                named=self._named > 0,
            )
        tag = (
            "article"
            if self._chance(self._semantic / 2)
            else self._one_of("div", "div", "li")
        )
        author_tag = self._one_of("div", "p", "h4", "b", "span", "a", None, None)
        has_reply_link = self._chance(0.4)
        class_name = "comment" if self._chance(self._named) else ""

        def build_comment() -> str:
            byline = self._line(author_tag, 1, 5) if author_tag else ""
            body = self._repeat(1, self._one_of(1, 1, 2), self._prose) + (
                self._line("a", 1, 1) if has_reply_link else ""
            )
            return f"<{tag} class='{class_name}'>{byline} {body}</{tag}>"

        thread = self._repeat(1, 5, build_comment)
        return self._box(
            "comment", heading + (f"<ol>{thread}</ol>" if tag == "li" else thread)
        )

    def _box(
        self,
        kind: str | None,
        inner_html: str,
        plain: bool = False,
        named: bool = False,
    ) -> str:
        """Wrap HTML in a container in this page's style. `plain` disables semantic tags; `named` forces a class name."""
        tag = "section" if self._frame == "section" and self._chance(0.5) else "div"
        if kind in SEMANTIC_TAGS and not plain and self._chance(self._semantic):
            tag = SEMANTIC_TAGS[kind]
        class_name = (
            self._one_of(*HINT_KEYWORDS[kind].split())
            if kind and (named or self._chance(self._named))
            else ""
        )
        return f"<{tag} class='{class_name}'>{inner_html}</{tag}>"

    def _prose(self, marker: str = "") -> str:
        max_words = (
            self._one_of(6, 25, 60, 60, 120, 200)
            if marker
            else self._one_of(12, 25, 60, 60, 120)
        )
        text = self._text(max_words // 6, max_words, marker)
        if max_words > 12 and self._chance(0.2):
            text += f" {self._line('a', 1, 6)} {self._text(2, 20)}"
        return (
            f"{text}<br><br>"
            if self._paragraph == "br"
            else f"<{self._paragraph}>{text}</{self._paragraph}>"
        )

    def _links(self, min_words: int, max_words: int) -> str:
        template = self._one_of(
            "<li>{}</li>", "<li>{}</li>", "<div>{}</div>", "<p>{}</p>", "{} | ", "{} "
        )
        links = self._repeat(
            2, 5, lambda: template.format(self._line("a", min_words, max_words))
        )
        return f"<ul>{links}</ul>" if template.startswith("<li>") else links

    def _line(self, tag: str, min_words: int, max_words: int, marker: str = "") -> str:
        return f"<{tag}>{self._text(min_words, max_words, marker)}</{tag}>"

    def _text(self, min_words: int, max_words: int, marker: str = "") -> str:
        num_words = self._random.randint(min_words, max_words)
        start = self._random.randrange(len(self._words) - num_words)
        text = " ".join(self._words[start : start + num_words]).replace(
            _MAIN_TEXT_MARKER, "?"
        )
        return (
            marker
            + escape(text)
            + ("." if self._chance(0.85 if num_words > 12 else 0.25) else "")
        )

    def _some(self, probabilities: Mapping[Callable[[], str], float]) -> str:
        parts = [
            builder()
            for builder, probability in probabilities.items()
            if self._chance(probability)
        ]
        return "".join(self._random.sample(parts, len(parts)))

    def _repeat(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _one_of(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
