"""Synthetic labelled pages in common web layouts, used to train the default extractor.

The text is filler because no feature depends on the words themselves. Sections are marked with semantic tags,
descriptive class names, both or neither, so the model learns to classify nodes with and without hints.
"""

import random
from collections.abc import Callable, Iterator

from starmart.llm.extraction.dom import LABEL_ATTRIBUTE

# Section type -> (semantic tags, common class names).
_PAGE_SECTIONS = {
    "story": (
        ["article", "article", "main"],
        ["post", "content", "entry", "main-content", "story", "article"],
    ),
    "body": ([], ["entry-content", "article-body", "post-text", "prose"]),
    "column": (["main"], ["main", "content", "primary", "container", "col"]),
    "title": (["header"], ["entry-header", "post-title", "article-header"]),
    "wrapper": (
        [],
        [
            "page",
            "wrapper",
            "site",
            "has-sidebar",
            "content-sidebar-wrap",
            "page-content",
            "no-ads",
        ],
    ),
    "menu": (
        ["nav"],
        ["nav", "menu", "navbar", "main-menu", "breadcrumbs", "pagination"],
    ),
    "header": (
        ["header"],
        ["header", "masthead", "site-header", "topbar", "main-header"],
    ),
    "footer": (
        ["footer"],
        ["footer", "site-footer", "copyright", "legal", "entry-footer"],
    ),
    "aside": (
        ["aside"],
        ["sidebar", "widget", "related-posts", "rail", "popular-articles", "related"],
    ),
    "advert": (
        [],
        ["ad", "ads", "advert", "banner", "sponsored-content", "promo", "text-ad"],
    ),
    "comments": (
        [],
        ["comments", "comment-list", "discussion", "responses", "post-comments"],
    ),
    "comment": (["article"], ["comment", "reply", "comment-body", "item", "post"]),
    "notice": (
        [],
        ["cookie-notice", "consent", "alert", "modal", "cookie-banner", "disclaimer"],
    ),
    "form": (["form"], ["newsletter", "subscribe", "search", "login-form"]),
    "social": ([], ["share", "social-links", "post-share"]),
    "meta": ([], ["byline", "post-meta", "tags", "author"]),
}


def generate_labelled_pages(count: int, seed: int = 0) -> Iterator[str]:
    """Yield ``count`` pages with main content marked by the label attribute. Deterministic for a given seed."""
    for index in range(count):
        yield _PageGenerator(f"{seed}/{index}").page()


class _PageGenerator(random.Random):
    def page(self) -> str:
        # Probabilities that a section gets a semantic tag and a descriptive class name, respectively.
        self.tagged, self.named = self.choice(
            [(1, 0.2), (1, 1), (0, 1), (0, 1), (0.5, 0.6), (0, 0.5), (0, 0), (0, 0)]
        )
        self.paragraph = self.choice(
            ["<p>{}</p>"] * 8 + ["<div>{}</div>", "<div><p>{}</p></div>"]
        )
        # Some sites use an opaque, generated class name for each section type.
        self.generated_names = self.random() < 0.6
        column = (
            self.maybe(0.2, self.menu) + self.maybe(0.2, self.advert) + self.story()
        )
        column += self.some(0.25, self.aside, self.advert, self.form) + self.maybe(
            0.5, self.comments
        )
        column = self.part("column", column) if self.random() < 0.5 else column
        middle = self.maybe(0.25, self.aside) + column + self.maybe(0.4, self.aside)
        if self.random() < 0.08:
            sidebar = self.choice([self.aside(), self.blurb(3, 30)])
            middle = f"<table><tr><td>{self.menu()}</td><td>{column}</td><td>{sidebar}</td></tr></table>"
        middle = self.part("wrapper", middle) if self.random() < 0.3 else middle
        middle = (
            self.story() + self.maybe(0.3, self.menu)
            if self.random() < 0.15
            else middle
        )
        top = (
            self.maybe(0.25, self.notice)
            + self.maybe(0.6, self.header)
            + self.maybe(0.6, self.menu)
        )
        body = (
            top
            + self.maybe(0.4, self.advert)
            + middle
            + self.maybe(0.9, self.footer)
            + self.maybe(0.2, self.notice)
        )
        body = self.choice(
            [body, body, body, self.part("wrapper", body)] * 5
            + [f"<form>{body}</form>"]
        )
        return f"<html><body>{body}</body></html>"

    def part(
        self,
        section_type: str,
        inner_html: str,
        label: int | None = None,
        evident: bool = False,
    ) -> str:
        """Wrap ``inner_html`` in an element for the given section type.

        ``evident`` guarantees a semantic tag or descriptive class name, for sections that would otherwise be
        indistinguishable from the article.
        """
        tags, class_names = _PAGE_SECTIONS[section_type]
        tag = (
            self.choice(tags)
            if tags and self.random() < self.tagged
            else self.choice(["div"] * 6 + ["section"])
        )
        needs_class = tag not in tags and (
            evident or self.tagged == 1 and self.random() < 0.8
        )
        generated_class = (
            f" class=c{list(_PAGE_SECTIONS).index(section_type)}"
            if self.generated_names
            else ""
        )
        class_attr = (
            f' class="{self.choice(class_names)}"'
            if needs_class or self.random() < self.named
            else generated_class
        )
        label_attr = "" if label is None else f' {LABEL_ATTRIBUTE}="{label}"'
        return f"<{tag}{class_attr}{label_attr}>{inner_html}</{tag}>"

    def maybe(self, probability: float, factory: Callable[[], str]) -> str:
        return factory() if self.random() < probability else ""

    def some(self, probability: float, *factories: Callable[[], str]) -> str:
        return "".join(
            self.maybe(probability, factory)
            for factory in self.sample(factories, len(factories))
        )

    def several(
        self,
        min_count: int,
        max_count: int,
        factory: Callable[[], str],
        separator: str = "",
    ) -> str:
        return separator.join(
            factory() for _ in range(self.spread(min_count, max_count))
        )

    def spread(self, low: int, high: int) -> int:
        """Sample a log-uniform integer between ``low`` and ``high``, inclusive."""
        return int(low * ((high + 1) / low) ** self.random())

    def words(self, min_words: int, max_words: int) -> str:
        return ("lorem " * self.spread(min_words, max_words))[: -self.randint(1, 4)]

    def link(self, max_words: int = 3) -> str:
        return f'<a href="#">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        if self.random() < 0.7:
            return (
                "<ul>"
                + self.several(2, 8, lambda: f"<li>{self.link(max_words)}</li>")
                + "</ul>"
            )
        return self.several(
            2, 8, lambda: self.link(max_words), self.choice([" ", " | "])
        )

    def block(self, inner_html: str) -> str:
        return self.paragraph.format(inner_html)

    def blurb(self, min_words: int, max_words: int) -> str:
        text = self.words(min_words, max_words) + self.maybe(0.3, self.link)
        return self.choice(
            [
                text,
                self.block(text),
                self.several(
                    1, 3, lambda: self.block(self.words(min_words, max_words))
                ),
            ]
        )

    def heading(self) -> str:
        level = self.randint(2, 4)
        return f"<h{level}>{self.words(1, 8)}</h{level}>"

    def story(self) -> str:
        level = self.choice([1] * 6 + [2])
        title = self.maybe(
            0.85, lambda: f"<h{level}>{self.words(1, 16)}</h{level}>"
        ) + self.maybe(0.25, self.byline)
        title = self.part("title", title) if self.random() < 0.2 else title
        max_words = self.choice([4 if "<h" in title else 50, 30, 80, 80, 200, 200, 600])
        if self.random() < 0.1:
            template = self.part("body", "{}", label=1)
            continuation = self.several(
                1,
                3,
                lambda: self.maybe(0.7, self.insert)
                + template.format(self.prose(max_words)),
            )
            return template.format(title + self.prose(max_words)) + continuation
        if self.random() < 0.08:
            body = self.several(1, 8, lambda: self.words(10, 200), "<br><br>")
        elif self.random() < 0.15:
            sections = [
                self.part("body", self.prose(max_words))
                for _ in range(self.randint(2, 4))
            ]
            body = self.maybe(0.5, self.insert).join(sections)
        else:
            body = self.prose(max_words)
        body = self.part("body", body) if self.random() < 0.3 else body
        return self.part(
            "story",
            title + body + self.some(0.12, self.share, self.byline, self.afterword),
            label=1,
        )

    def prose(self, max_words: int) -> str:
        def make_paragraph() -> str:
            text = self.words(
                self.choice([1, max_words // 4, max_words // 4]), max_words
            )
            if self.random() < 0.2:
                text += f" {self.inline()} {self.words(1, max_words)}"
            return self.block(text)

        def make_list() -> str:
            return (
                "<ul>"
                + self.several(2, 6, lambda: f"<li>{self.words(1, 40)}</li>")
                + "</ul>"
            )

        def make_quote() -> str:
            return self.choice(["<blockquote>{}</blockquote>", "<pre>{}</pre>"]).format(
                self.blurb(4, 80)
            )

        def make_table() -> str:
            row = (
                "<tr>"
                + self.several(2, 3, lambda: f"<td>{self.words(1, 12)}</td>")
                + "</tr>"
            )
            return f"<table>{row * self.randint(1, 3)}</table>"

        factories = (
            [make_paragraph] * self.choice([12, 24, 200])
            + [self.heading, self.insert] * 2
            + [make_list, make_quote, make_table]
        )
        return make_paragraph() + self.maybe(
            0.85, lambda: self.several(1, 24, lambda: self.choice(factories)())
        )

    def inline(self) -> str:
        text = self.words(1, 6)
        content_span = f'<span class="{self.choice(["date", "author", "text", "comment", "tag", "related"])}">{text}</span>'
        boilerplate_span = f'<span {self.choice(["hidden", "class=ad"])} {LABEL_ATTRIBUTE}="0">{text}</span>'
        return self.choice(
            [
                self.link(8),
                self.link(8),
                self.link(20),
                f"<b>{text}</b>",
                content_span,
                content_span,
                boilerplate_span,
            ]
        )

    def insert(self) -> str:
        """Generate a boilerplate block to embed in the article."""
        section_type = self.choice(
            ["advert", "advert", "aside", "form", "notice", "social", "menu"]
        )
        hidden = f'<div hidden {LABEL_ATTRIBUTE}="0">{self.blurb(2, 60)}</div>'
        related = self.part(
            "aside", self.maybe(0.5, self.heading) + self.links(8), label=0
        )
        return self.choice(
            [self.part(section_type, self.blurb(1, 80), label=0, evident=True)] * 4
            + [related, hidden]
        )

    def afterword(self) -> str:
        comments_html = self.several(
            1, 8, self.choice([self.comment, lambda: self.block(self.words(10, 250))])
        )
        section_type, inner_html = self.choice(
            [("footer", self.blurb(2, 40)), ("comments", comments_html)]
        )
        return self.part(section_type, inner_html, label=0, evident=True)

    def byline(self) -> str:
        return self.part(
            "meta", self.words(1, 8) + self.maybe(0.5, self.link), label=0, evident=True
        )

    def share(self) -> str:
        return self.part("social", self.links(), label=0)

    def menu(self) -> str:
        return self.part("menu", self.links())

    def header(self) -> str:
        site_name = self.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"]).format(
            self.choice([self.link(), self.words(1, 4)])
        )
        tagline = self.maybe(0.4, lambda: self.block(self.words(3, 20)))
        return self.part(
            "header",
            site_name
            + tagline
            + self.maybe(0.6, self.menu)
            + self.maybe(0.15, self.form),
        )

    def footer(self) -> str:
        return self.part(
            "footer",
            self.maybe(0.4, self.links)
            + self.blurb(2, 60)
            + self.maybe(0.2, self.links),
        )

    def aside(self) -> str:
        def make_teaser() -> str:
            tag = "article" if self.random() < self.tagged / 2 else "div"
            return (
                f"<{tag}><h3>{self.link(8)}</h3>{self.block(self.words(6, 40))}</{tag}>"
            )

        factories = [lambda: self.links(8)] * 2 + [
            lambda: self.several(2, 4, make_teaser),
            lambda: self.blurb(5, 80),
        ]
        return self.part(
            "aside",
            self.several(
                1, 2, lambda: self.maybe(0.7, self.heading) + self.choice(factories)()
            ),
        )

    def advert(self) -> str:
        return self.part(
            "advert", self.choice([self.blurb(1, 40), self.words(2, 30), self.link(12)])
        )

    def notice(self) -> str:
        return self.part("notice", self.blurb(6, 60) + self.maybe(0.5, self.link))

    def form(self) -> str:
        fields = self.several(1, 3, lambda: f"<label>{self.words(1, 4)}</label><input>")
        return self.part(
            "form",
            self.maybe(0.4, self.heading)
            + self.maybe(0.6, lambda: self.blurb(4, 40))
            + fields,
        )

    def comment(self) -> str:
        author = self.choice(
            [
                self.link(2),
                f"<b>{self.words(1, 2)}</b>",
                f"{self.link(2)} {self.words(1, 4)}",
            ]
        )
        text = self.several(1, 2, lambda: self.block(self.words(3, 150)))
        header = self.choice(
            [author, f"<div>{author}</div>", f"<div>{author}</div>", ""]
        )
        return self.part("comment", header + text + self.maybe(0.4, self.link))

    def comments(self) -> str:
        if self.random() < 0.3:
            paragraphs = self.several(1, 8, lambda: self.block(self.words(3, 150)))
            hinted_section = self.part(
                "comments", self.maybe(0.5, self.heading) + paragraphs, evident=True
            )
            return self.choice(
                [hinted_section, f"<section>{self.heading()}{paragraphs}</section>"]
            )
        comments_html = self.several(1, 8, self.comment)
        comments_html = (
            f"<ol><li>{comments_html}</li></ol>"
            if self.random() < 0.2
            else comments_html
        )
        return self.part(
            "comments",
            self.maybe(0.7, self.heading) + comments_html + self.maybe(0.3, self.form),
        )
