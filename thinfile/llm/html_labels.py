"""Training labels for the block labeller, generated without manual annotation.

Labels have two sources: real pages whose markup identifies the article, and synthetic pages that place sampled text in
random layouts, where the article's position is known by construction. Many synthetic layouts have no semantic tags or
class names, and some have misleading class names, which forces the model to learn from the block sequence as a whole.
"""

import html
from collections.abc import Sequence
from random import Random

from thinfile.llm.html_blocks import (
    CONTENT_WORDS,
    FORM,
    FURNITURE,
    BOILERPLATE_WORDS,
    Block,
    sum_prose_by_key,
    parse_blocks,
)

LabelledPage = tuple[list[Block], list[bool]]

# Private-use character that marks article blocks in generated HTML. It is stripped after parsing.
_CONTENT_MARKER = "\ue000"

_NOTICE_WORDS = ("ad", "cookie notice", "promo", "sponsored", "share")
_MISLEADING_WORDS = sorted(BOILERPLATE_WORDS) + ["comments", "sidebar"] * 10


def label_by_markup(blocks: list[Block]) -> LabelledPage | None:
    """Label the blocks in the largest ``article`` as content, falling back to the element with most of the prose.

    Blocks marked up as boilerplate or forms are never labelled as content. Returns ``None`` if neither rule applies.
    """
    is_candidate = [not block.element.path & (FURNITURE | FORM) for block in blocks]
    prose_by_article = sum_prose_by_key(
        blocks, [block.element.article for block in blocks]
    )
    non_article_prose = prose_by_article.pop(0, 0)
    for article, prose in prose_by_article.most_common(1):
        if prose >= non_article_prose:
            return blocks, [
                candidate and block.element.article == article
                for block, candidate in zip(blocks, is_candidate)
            ]
    prose_by_parent = sum_prose_by_key(blocks, [block.parent for block in blocks])
    for parent, prose in prose_by_parent.most_common(1):
        child_indices = [i for i, block in enumerate(blocks) if block.parent == parent]
        if (
            prose > 0.6 * prose_by_parent.total()
            and blocks[child_indices[0]].element.tag == "h1"
        ):
            return blocks, [
                candidate and child_indices[0] <= i <= child_indices[-1]
                for i, candidate in enumerate(is_candidate)
            ]
    return None


class _RandomLayout:
    """Generator for one synthetic page. Regions use semantic tags, descriptive class names, or generic markup."""

    def __init__(self, words: Sequence[str], rng: Random):
        self.words, self.random = words, rng
        self.styles = rng.choice(
            [
                ["tags"],
                ["tags", "names"],
                ["names"],
                ["plain"],
                ["tags", "names", "plain"],
            ]
        )

    def text(self, max_words: int, min_words: int = 1) -> str:
        start = self.random.randrange(len(self.words))
        text = " ".join(
            self.words[(start + i) % len(self.words)]
            for i in range(self.random.randint(min_words, max_words))
        )
        return html.escape(text) + "." * (max_words > 10 and self.random.random() < 0.8)

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.text(max_words)}</a>'

    def some(self, factories: Sequence, min_count: int, max_count: int) -> str:
        return "".join(
            self.random.choice(factories)()
            for _ in range(self.random.randint(min_count, max_count))
        )

    def nonsense(self) -> str:
        return "".join(self.random.choices("bcfgkqxz", k=4))

    def box(self, inner: str) -> str:
        return self.random.choice(
            [f'<div class="{self.nonsense()}">{inner}</div>', f"<div>{inner}</div>"]
        )

    def with_more_words(self, class_name: str, min_suffixes: int = 0) -> str:
        """Append up to two random suffixes to build a compound class name such as ``post-comments``."""
        suffixes = [
            self.nonsense(),
            self.nonsense(),
            self.nonsense(),
            self.random.choice(CONTENT_WORDS),
        ]
        return "-".join(
            [
                class_name,
                *self.random.sample(suffixes, self.random.randint(min_suffixes, 2)),
            ]
        )

    def misleading(self, inner: str, probability: float, tag: str = "div") -> str:
        """With the given probability, wrap ``inner`` in an element whose class name falsely suggests boilerplate."""
        class_name = self.with_more_words(self.random.choice(_MISLEADING_WORDS), 1)
        return (
            f'<{tag} class="{class_name}">{inner}</{tag}>'
            if self.random.random() < probability
            else inner
        )

    def region(
        self, tag: str, class_name: str, inner: str, styles: Sequence[str] = ()
    ) -> str:
        style = self.random.choice(styles or self.styles)
        generic_tag = self.random.choice(["div", "div", "section"])
        inner = self.box(inner) if self.random.random() < 0.25 else inner
        if style == "plain":
            return (
                self.box(inner)
                if generic_tag == "div"
                else f"<{generic_tag}>{inner}</{generic_tag}>"
            )
        is_semantic = style == "tags" and tag != "div"
        class_attr = (
            ""
            if is_semantic and self.random.random() < 0.7
            else f' class="{self.with_more_words(class_name)}"'
        )
        return (
            f"<{tag}{class_attr}>{inner}</{tag}>"
            if is_semantic
            else f"<{generic_tag}{class_attr}>{inner}</{generic_tag}>"
        )

    def links(self, max_words: int = 3) -> str:
        links = [self.link(max_words) for _ in range(self.random.randint(2, 7))]
        return self.random.choice(
            [" | ".join(links), *["<ul><li>" + "<li>".join(links) + "</ul>"] * 2]
        )

    def menu(self) -> str:
        return self.region("nav", "menu", self.links())

    def header(self) -> str:
        tag = self.random.choice(["h1", "h1", "div", "p"])
        site_name, styles = self.random.choice(
            [(self.link(), ()), (self.text(4), ("tags", "names"))]
        )
        return self.region(
            "header",
            "masthead",
            f"<{tag}>{site_name}</{tag}>" + self.some([self.menu], 0, 1),
            styles,
        )

    def notice(self, styles: Sequence[str] = ()) -> str:
        text = self.text(self.random.choice([12, 60])) + self.some([self.link], 0, 1)
        class_name = self.random.choice(_NOTICE_WORDS)
        return self.region(
            "div", class_name, self.random.choice([text, f"<p>{text}</p>"]), styles
        )

    def sidebar(self, styles: Sequence[str] = ()) -> str:
        widgets = self.some(
            [lambda: self.links(8), lambda: f"<p>{self.text(50)}</p>{self.links(8)}"],
            1,
            2,
        )
        return self.region(
            "aside", "sidebar", f"<h3>{self.text(3)}</h3>{widgets}", styles
        )

    def form(self, styles: Sequence[str] = ("tags",)) -> str:
        return self.region(
            "form",
            "signup",
            f"<p>{self.text(25)}</p><label>{self.text(2)}</label><input>",
            styles,
        )

    def comments(self, styles: Sequence[str] = (), show_count: bool = False) -> str:
        tag = self.random.choice(["div", "div", "li", "article", "span"])
        reply_link = self.some([self.link], 0, 1)
        make_author = self.random.choice(
            [lambda: f"<div>{self.text(3)}</div>", lambda: self.text(3), self.link, str]
        )
        class_attr = self.random.choice(
            ["", "", f' class="{self.with_more_words("comment")}"']
        )
        max_comments, list_tag, heading_tag = map(
            self.random.choice, ([3, 5, 16], ["ol", "ul"], ["h2", "h3"])
        )
        thread = self.some(
            [
                lambda: f"<{tag}{class_attr}>{make_author()}<p>{self.text(70)}</p>{reply_link}</{tag}>"
            ],
            1,
            max_comments,
        )
        if tag == "li" and not styles:
            return f'<{list_tag} class="{self.with_more_words("comments")}">{thread}</{list_tag}>'
        count_heading = f"<{heading_tag}>{self.text(1)} comments</{heading_tag}>"
        show_count = show_count or make_author is str or self.random.random() < 0.4
        heading = (
            count_heading
            if show_count
            else self.some([lambda: f"<h2>{self.text(2)}</h2>"], 0, 1)
        )
        return self.region("div", "comments", heading + thread, styles)

    def inline(self) -> str:
        """Generate a suffix for an article block: nothing, a link, or an inline ad optionally followed by more text."""
        class_name = self.with_more_words(self.random.choice(_NOTICE_WORDS))
        make_ad_text = self.random.choice([self.text, self.link])
        ad = f' <span class="{class_name}">{make_ad_text(12)}</span>' + self.some(
            [lambda: f" {_CONTENT_MARKER}{self.text(30)}"], 0, 1
        )
        return self.random.choices(["", f" {self.link(6)}", ad], [80, 15, 5])[0]

    def footer(self, styles: Sequence[str] = ()) -> str:
        factories = [
            self.links,
            lambda: self.text(15),
            lambda: f"<p>{self.text(30)}</p>",
        ]
        return self.region("footer", "footer", self.some(factories, 1, 2), styles)

    def article(self) -> str:
        def make_block(tag: str, max_words: int) -> str:
            return f"<{tag}>{_CONTENT_MARKER}{self.text(max_words)}{'' if tag == 'pre' else self.inline()}</{tag}>"

        paragraph_tag = self.random.choice(["p", "p", "p", "div"])
        max_paragraph_words = self.random.choice([30, 80, 160])
        code_comment_class = self.with_more_words("comment")
        factories = [lambda: make_block(paragraph_tag, max_paragraph_words)] * 20 + [
            lambda: make_block(self.random.choice(["h2", "h3", "h4"]), 8),
            lambda: make_block(self.random.choice(["h2", "pre", "blockquote"]), 12),
            lambda: "<ul>" + self.some([lambda: make_block("li", 15)], 2, 5) + "</ul>",
            lambda: "<ol>" + self.some([lambda: make_block("li", 15)], 2, 4) + "</ol>",
            lambda: "<table>"
            + self.some(
                [lambda: f"<tr>{make_block('th', 3)}{make_block('td', 6)}</tr>"], 1, 3
            )
            + "</table>",
            lambda: f"<blockquote>{make_block('p', max_paragraph_words)}</blockquote>",
            lambda: f"<figure>{make_block('figcaption', 15)}</figure>",
            lambda: f'<pre>{_CONTENT_MARKER}{self.text(8)} <span class="{code_comment_class}">{_CONTENT_MARKER}{self.text(8)}</span></pre>',
            lambda: self.notice(["names"]),
            lambda: self.random.choice([self.sidebar, self.form])(["tags", "names"]),
        ]
        section_factories = [
            lambda: f"<section>{make_block('h2', 6)}{self.some(factories, 1, 4)}</section>"
        ]
        body = (
            self.some(section_factories, 1, 3)
            if self.random.random() < 0.15
            else self.some(factories, 1, 12)
        )
        body = (
            self.box(body)
            if self.random.random() < 0.3
            else self.misleading(body, 0.05)
        )
        trailer = self.some(
            [
                lambda: self.random.choice([self.comments, self.footer])(
                    ["tags", "names"]
                ),
                str,
            ],
            0,
            1,
        )
        tag = self.random.choice(["article", "article", "main"])
        class_name = self.random.choice(["content", "post", "story"])
        title = self.random.choice(
            [make_block("h1", 10)] * 4
            + [f'<header class="post">{make_block("h1", 10)}</header>', ""]
        )
        if self.random.random() < 0.15:
            return self.misleading(
                title + body + trailer, 1, self.random.choice([tag, "div"])
            )
        return self.region(tag, class_name, title + body + trailer)

    def page(self) -> str:
        top = self.some(
            [self.header, self.menu, self.menu, self.notice, self.sidebar], 0, 3
        )
        middle = self.article() if self.random.random() < 0.97 else ""
        middle += self.some(
            [
                self.comments,
                lambda: self.comments(["plain"], True),
                self.notice,
                self.form,
            ],
            0,
            2,
        )
        middle = self.box(middle) if self.random.random() < 0.4 else middle
        middle = self.misleading(
            middle + self.some([self.sidebar, self.notice], 0, 1), 0.2
        )
        bottom = self.some([self.footer] * 4 + [str], 1, 1)
        return f"<body>{self.misleading(top + middle + bottom, 0.1)}</body>"


def generate_labelled_page(words: Sequence[str], rng: Random) -> LabelledPage:
    """Generate a labelled page with a random layout, filled with consecutive runs of ``words``."""
    blocks = parse_blocks(_RandomLayout(words, rng).page())
    labels = [block.text.startswith(_CONTENT_MARKER) for block in blocks]
    return [
        block._replace(text=block.text.lstrip(_CONTENT_MARKER)) for block in blocks
    ], labels
