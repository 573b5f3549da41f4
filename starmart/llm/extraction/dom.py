"""Parse possibly malformed HTML into flat arrays of DOM nodes in document order."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

# Block-level tags, grouped by structural role.
_TAG_GROUPS = {
    "article": "article",
    "main": "main",
    "box": "div section center",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset label legend",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "quote": "blockquote pre",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr caption",
    "cell": "td th",
    "figure": "figure figcaption details summary hgroup",
}
# Keywords in class, id, role and similar attributes, grouped by the section type they suggest.
_HINT_GROUPS = {
    "content_hint": "article content entry main post story body text prose markdown blog",
    "nav_hint": "nav navbar navigation menu menubar submenu breadcrumb crumb pagination pager toolbar toc skip topnav",
    "header_hint": "header masthead topbar logo brand branding hdr",
    "footer_hint": "footer foot contentinfo copyright colophon legal imprint ftr",
    "aside_hint": "sidebar side aside complementary widget related recommended popular trending rail teaser blogroll",
    "advert_hint": "ad adv advert advertisement advertising adsense adsbygoogle adslot banner sponsor sponsored promo",
    "comment_hint": "comment commentlist reply replies respond response discussion disqus reaction feedback",
    "notice_hint": "cookie consent gdpr notice alert popup modal overlay dialog disclaimer paywall notification",
    "form_hint": "form newsletter subscribe subscription signup login search",
    "social_hint": "share sharing social follow",
    "meta_hint": "byline meta author date dateline timestamp tags tag category categories",
}
NODE_FLAGS = (*_TAG_GROUPS, *_HINT_GROUPS, "hidden", "inline", "text")
FLAG_BITS = {flag: 1 << index for index, flag in enumerate(NODE_FLAGS)}

_BLOCK_BITS = {
    tag: FLAG_BITS[group] for group, tags in _TAG_GROUPS.items() for tag in tags.split()
}
_HINT_BITS = {
    word: FLAG_BITS[group]
    for group, words in _HINT_GROUPS.items()
    for word in words.split()
}
_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NON_NODE_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "title script style template noscript svg iframe object canvas audio video select datalist textarea button".split()
)
# Open elements that each start tag implicitly closes. Any block start tag also closes an open paragraph.
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("tr", "td", "th"), "p": _HEADINGS} | dict.fromkeys(
    _HEADINGS, _HEADINGS
)

# In labelled pages, "1" marks main content and "0" marks boilerplate nested inside it. Descendants inherit the label.
LABEL_ATTRIBUTE = "data-main"


class Forest:
    """DOM nodes for a batch of pages, in preorder. Each subtree spans from its root to ``end`` (exclusive).

    Nodes are block elements, inline elements with a hint, and the text runs between them.
    """

    def __init__(self, pages: Iterable[str]):
        self.roots: list[int] = []
        self.parent: list[int] = []
        self.end: list[int] = []
        self.traits: list[int] = []
        # Nodes with the same tag and class share a style id.
        self.style: list[int] = []
        self._styles: dict[str, int] = {}
        self.leaves: list[int] = []
        # One entry per leaf: (text, block number, link character count, inline tag count, label).
        self.runs: list[tuple[str, int, int, int, bool]] = []
        for html in pages:
            _PageParser(self).read(html)

    def add(self, parent: int, flags: int, style: str = "") -> int:
        self.parent.append(parent)
        self.style.append(self._styles.setdefault(style, len(self._styles)))
        self.traits.append(flags)
        self.end.append(len(self.parent))
        return len(self.parent) - 1


class _PageParser(HTMLParser):
    def __init__(self, forest: Forest):
        super().__init__()
        self._forest = forest
        root = forest.add(-1, 0)
        forest.roots.append(root)
        # Stack of open elements: (tag, innermost node, depth of the innermost block, label).
        self._open = [("", root, 0, False)]
        self._open_tags = Counter()
        self._muted = self._block_number = self._linked = self._inline_tags = 0
        self._pieces: list[str] = []
        self._label = None

    def read(self, html: str) -> None:
        # HTMLParser fails on unknown marked sections. Rewrite them so they parse as comments, as in browsers.
        self.feed(html.replace("<![", "<!?["))
        self.close()
        self._close_down_to(0)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag not in _NON_NODE_TAGS:
            flags = _BLOCK_BITS.get(tag, 0)
            if flags and not self._muted:
                while (
                    block_tag := self._open[self._open[-1][2]][0]
                ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                    self._close_down_to(self._open[-1][2])
            self._push(tag, flags, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            depth = len(self._open) - 1
            while self._open[depth][0] != tag:
                depth -= 1
            # A misnested inline end tag doesn't close blocks opened after its start tag.
            if (
                tag in _BLOCK_BITS
                or tag in _NON_TEXT_TAGS
                or tag == "a"
                or depth > self._open[-1][2]
            ):
                self._close_down_to(depth)
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self._pieces.append(data)
            if not data.isspace():
                self._linked += len(data.strip()) if self._open_tags["a"] else 0
                self._label = self._open[-1][3] if self._label is None else self._label

    def _push(
        self, tag: str, flags: int, attributes: list[tuple[str, str | None]]
    ) -> None:
        _, node, block_depth, label = self._open[-1]
        hints, style = 0, tag
        for name, value in attributes:
            if name in _NAMING_ATTRIBUTES:
                style = f"{tag}.{value}" if name == "class" else style
                for word in map(str.lower, _NAME_WORD.findall(value or "")):
                    hints |= _HINT_BITS.get(word) or _HINT_BITS.get(
                        word.removesuffix("s"), 0
                    )
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                hints |= FLAG_BITS["hidden"]
            elif name == LABEL_ATTRIBUTE:
                label = value == "1"
        self._muted += tag in _NON_TEXT_TAGS
        if (flags or hints) and not self._muted:
            self._end_run(ends_block=bool(flags))
            node = self._forest.add(node, hints | (flags or FLAG_BITS["inline"]), style)
            block_depth = len(self._open) if flags else block_depth
        else:
            self._inline_tags += 1
        self._open.append((tag, node, block_depth, label))
        self._open_tags[tag] += 1

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, node, block_depth, _ = self._open[-1]
            if len(self._open) == 1 or self._open[-2][1] != node:
                self._end_run(ends_block=block_depth == len(self._open) - 1)
                self._forest.end[node] = len(self._forest.parent)
            self._open.pop()
            self._open_tags[tag] -= 1
            self._muted -= tag in _NON_TEXT_TAGS

    def _end_run(self, ends_block: bool) -> None:
        if self._label is not None:
            self._forest.leaves.append(
                self._forest.add(self._open[-1][1], FLAG_BITS["text"])
            )
            run = (
                "".join(self._pieces),
                self._block_number,
                self._linked,
                self._inline_tags,
                self._label,
            )
            self._forest.runs.append(run)
        # A whitespace-only run separates adjacent runs, just like a block boundary.
        self._block_number += ends_block or self._label is None and bool(self._pieces)
        self._pieces, self._linked, self._inline_tags, self._label = [], 0, 0, None
