"""Parse the block structure of web pages, tolerating malformed HTML as a browser does.

Nodes are block elements, with the text runs between them as leaves. Inline elements only contribute to the counts of
their run. Content that is not rendered as text (scripts, styles, comments, controls, hidden elements) is skipped.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Block element tags, grouped by category.
TAG_KINDS = {
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "quote": "blockquote pre figure figcaption",
    "box": "div center details summary",
    "section": "section",
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset legend",
}

# Common words in class, id and role attributes, grouped by category.
WORD_KINDS = {
    "content_word": "article body content entry main post prose story text",
    "menu_word": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination skip tabs toolbar",
    "header_word": "banner brand hdr head header logo masthead topbar",
    "footer_word": "colophon contentinfo copyright foot footer ftr legal",
    "sidebar_word": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice_word": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert_word": "ad ads adsbygoogle adslot adv advert advertisement advertising promo sponsor sponsored",
    "form_word": "form login newsletter search signup subscribe",
    "comment_word": "comment comments discussion disqus replies reply respond responses",
    "meta_word": "author byline meta share sharing social tags",
}

# A node's flags are a bitmask with one bit per category.
NODE_FLAGS = {
    name: 1 << bit for bit, name in enumerate(["run", *TAG_KINDS, *WORD_KINDS])
}
_TAG_FLAGS = {
    tag: NODE_FLAGS[kind] for kind, tags in TAG_KINDS.items() for tag in tags.split()
}
_WORD_FLAGS = {
    word: NODE_FLAGS[kind]
    for kind, words in WORD_KINDS.items()
    for word in words.split()
}
_HIDDEN = -1

_BREAK_TAGS = {"br", "hr", "body"}
_NON_CONTAINER_TAGS = _BREAK_TAGS | set(
    "area base col embed head html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Rules for start tags that implicitly close open elements: (tags to close, scope boundary tags that stop the search).
_PARAGRAPH_END_RULE = ({"p"}, set(_TAG_FLAGS))
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set(_TAG_FLAGS)),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
}

# Matches all markup. Captures a raw-text element's tag name, or a regular tag's closing slash, name and attributes.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
         |(script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
         |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
         |[!?/][^>]*>?)""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    r"""[\s"'](?:class|id|role|itemprop|style|hidden)\b""", re.IGNORECASE
)
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Forest:
    """The nodes of one or more pages, stored in document order so that each subtree is a contiguous range.

    A node is (parent, depth, flags, n_chars, n_link_chars, n_tags, n_stops), where the counts exclude descendants.
    Each page has a root node that is its own parent. `texts` maps the node index of each text run to its text.
    """

    nodes: list[tuple[int, ...]] = field(default_factory=list)
    texts: dict[int, str] = field(default_factory=dict)

    def add_page(self, page: str) -> None:
        """Parse an HTML page and append its nodes."""
        builder = _PageBuilder(self)
        parts = _MARKUP.split(page.removeprefix("\N{BYTE ORDER MARK}"))
        builder.add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if slash:
                builder.close(tag.lower())
            elif tag:
                builder.open(tag.lower(), attributes)
            if text:
                builder.add_text(text)
        builder.end_run()


class _PageBuilder:
    def __init__(self, forest: Forest):
        self.nodes = forest.nodes
        self.texts = forest.texts
        root = len(self.nodes)
        self.nodes.append((root, 0, 0, 0, 0, 1, 0))
        # Stack of open elements: (tag, innermost block index, flags of the inline elements in that block, in_link).
        self.stack = [("", root, 0, False)]
        self.n_open = Counter()
        self.pieces = []
        self.n_link_chars = 0
        self.n_tags = 0
        self.run_marks = ~0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _NON_CONTAINER_TAGS:
            if tag in _BREAK_TAGS:
                self.end_run()
            return
        block_flag = _TAG_FLAGS.get(tag)
        if block_flag and self.n_open["p"]:
            self._imply_end(*_PARAGRAPH_END_RULE)
        if tag in _IMPLIED_END_TAGS and any(
            map(self.n_open.get, _IMPLIED_END_TAGS[tag][0])
        ):
            self._imply_end(*_IMPLIED_END_TAGS[tag])
        _, block_idx, inline_flags, in_link = self.stack[-1]
        flags = (
            _HIDDEN
            if inline_flags == _HIDDEN or tag in _NON_TEXT_TAGS
            else _parse_attribute_flags(attributes)
        )
        if block_flag and flags != _HIDDEN:
            self.end_run()
            self.stack.append((tag, len(self.nodes), 0, in_link))
            self.nodes.append(
                (
                    block_idx,
                    self.nodes[block_idx][1] + 1,
                    block_flag | flags,
                    0,
                    0,
                    1,
                    0,
                )
            )
        elif tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            return
        else:
            self.n_tags += 1
            self.stack.append(
                (tag, block_idx, inline_flags | flags, in_link or tag == "a")
            )
        self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        if not self.n_open[tag]:
            if tag in ("p", "br"):
                self.end_run()
            return
        while True:
            innermost = self.stack[-1][0]
            if innermost in _TAG_FLAGS:
                self.end_run()
            self.stack.pop()
            self.n_open[innermost] -= 1
            if innermost == tag:
                return

    def add_text(self, text: str) -> None:
        _, _, inline_flags, in_link = self.stack[-1]
        if inline_flags == _HIDDEN:
            return
        self.pieces.append(html.unescape(text))
        if not text.isspace():
            # A text run inherits only the inline flags that apply to the entire run.
            self.run_marks &= inline_flags
            self.n_link_chars += in_link * len(text)

    def end_run(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            block_idx = self.stack[-1][1]
            counts = (
                len(text),
                min(self.n_link_chars, len(text)),
                self.n_tags,
                text.count(".") + text.count(","),
            )
            self.texts[len(self.nodes)] = text
            self.nodes.append(
                (
                    block_idx,
                    self.nodes[block_idx][1] + 1,
                    NODE_FLAGS["run"] | self.run_marks,
                    *counts,
                )
            )
        self.pieces, self.n_link_chars, self.n_tags, self.run_marks = [], 0, 0, ~0

    def _imply_end(self, tags_to_close: set[str], boundary_tags: set[str]) -> None:
        for tag, *_ in reversed(self.stack):
            if tag in tags_to_close:
                self.close(tag)
            if tag in tags_to_close or tag in boundary_tags:
                return


def _parse_attribute_flags(attributes: str) -> int:
    if not attributes or not _RELEVANT_ATTRIBUTE.search(attributes):
        return 0
    flags = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            return _HIDDEN
        if name in ("class", "id", "role", "itemprop"):
            for word in _ATTRIBUTE_WORD.findall(value):
                flags |= _WORD_FLAGS.get(word.lower(), 0)
    return flags
