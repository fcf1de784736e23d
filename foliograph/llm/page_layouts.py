"""Synthetic labelled pages for training an HTML content extractor when no labelled data is available.

Each page embeds an article with known text in a random layout of typical web boilerplate. Real sites identify page
sections with HTML5 tags, with class names or not at all, and each generated page follows one such markup style. The
extractor only uses structure, length and punctuation features, so the words are placeholders.
"""

import random

from foliograph.llm.dom import WORD_KINDS

# The semantic HTML5 tag for each kind of boilerplate that has one.
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_WRAPPER_CLASSES = [
    "",
    "",
    "page",
    "container",
    "row",
    "site-content",
    "main",
    "has-sidebar",
    "content-sidebar-wrap",
]


def example_page(number: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page, using `number` as the random seed."""
    generator = _PageGenerator(random.Random(number))
    return generator.html(), "\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, draw: random.Random):
        self.draw = draw
        self.main_blocks = []
        self.tag_habit, self.class_habit = draw.choice(
            [(1, 1), (0.9, 0.9), (0.5, 0.8), (0, 1), (0, 0.9), (0, 0)]
        )

    def html(self) -> str:
        body = self.furnished_body() if self.chance(0.9) else self.bare_body()
        while self.chance(0.3):
            body = self.wrap(body)
        return f"<html><body>{f'<form>{body}</form>' if self.chance(0.02) else body}</body></html>"

    def bare_body(self) -> str:
        if self.chance(0.5):
            return self.main_block(self.draw.choice(["p", "div", "br"]), 4)
        return (
            self.article()
            if self.chance(0.5)
            else self.article_blocks(with_furniture=False)
        )

    def furnished_body(self) -> str:
        top = self.some(
            {
                self.notice: 0.3,
                self.header: 0.6,
                self.menu: 0.7,
                self.advert: 0.4,
                self.sidebar: 0.15,
            }
        )
        middle = self.some(
            {
                self.menu: 0.15,
                self.advert: 0.1,
                self.article: 0.92,
                self.comments: 0.4,
                self.form: 0.1,
            }
        )
        if self.chance(0.5):
            middle = (
                f"<main>{middle}</main>"
                if self.chance(self.tag_habit)
                else self.wrap(middle)
            )
        middle += self.some({self.sidebar: 0.45, self.advert: 0.2})
        bottom = self.some({self.form: 0.15, self.footer: 0.85, self.notice: 0.15})
        return top + (self.wrap(middle) if self.chance(0.3) else middle) + bottom

    def article(self) -> str:
        headline = (
            self.main_block(self.draw.choice(["h1"] * 4 + ["h2"]), 7)
            if self.chance(0.85)
            else ""
        )
        byline = (
            self.part("meta", self.words(4), named=True) if self.chance(0.2) else ""
        )
        header = (
            self.part("header", headline + byline)
            if headline and self.chance(0.2)
            else headline + byline
        )
        blocks = self.article_blocks(with_furniture=True)
        content = header + (
            self.part("content", blocks) if self.chance(0.25) else blocks
        )
        content += self.some({self.inset: 0.2, lambda: self.comments(named=True): 0.12})
        tag = self.draw.choice(["article"] * 7 + ["main"])
        return (
            f"<{tag}>{content}</{tag}>"
            if self.chance(self.tag_habit)
            else self.part("content", content)
        )

    def article_blocks(self, with_furniture: bool) -> str:
        paragraph_tag = self.draw.choice(["p"] * 8 + ["div", "br"])
        block_weights = {
            lambda: self.main_block(paragraph_tag, 35): 20,
            lambda: self.main_block(paragraph_tag, 4): 5,
            lambda: self.main_block("h2", 5): 2,
            lambda: f"<ul>{self.several(lambda: self.main_block('li', 8), 3)}</ul>": 1,
            lambda: f"<blockquote>{self.main_block('p', 20)}</blockquote>": 0.7,
            lambda: self.main_block("pre", 15): 0.4,
            lambda: f"<table><tr>{self.several(lambda: self.main_block('td', 2), 3)}</tr></table>": 0.4,
            lambda: f"<section>{self.several(lambda: self.main_block('p', 30), 2)}</section>": 0.7,
            self.inset: 1.5 * with_furniture,
        }
        return self.several(
            lambda: self.draw.choices(
                list(block_weights), list(block_weights.values())
            )[0](),
            5,
        )

    def main_block(self, tag: str, n_words: int) -> str:
        text = self.words(n_words) + "." * self.chance(0.8)
        self.main_blocks.append(text)
        words = text.split()
        while len(words) > 3 and self.chance(0.25):
            inline_tag = self.draw.choice(["a", "b", "em"])
            i = self.draw.randrange(len(words))
            words[i] = f"<{inline_tag}>{words[i]}</{inline_tag}>"
        markup = f"<b>{text}</b>" if self.chance(0.1) else " ".join(words)
        if self.chance({"h1": 0.15, "h2": 0.05, "p": 0.02}.get(tag, 0)):
            markup = f"<a>{text}</a>"
        return f"{markup}<br>" if tag == "br" else f"<{tag}>{markup}</{tag}>"

    def inset(self) -> str:
        """Generate a boilerplate element to embed within an article."""
        kind = self.draw.choice(
            ["advert", "advert", "sidebar", "meta", "form", "notice", "footer", "menu"]
        )
        if self.chance(0.3):
            return self.part(kind, self.links(4))
        return self.part(kind, self.remark(12), named=True)

    def menu(self) -> str:
        return self.part("menu", self.links(1))

    def header(self) -> str:
        template = self.draw.choice(
            [
                "<h1>{}</h1>",
                "<h1><a>{}</a></h1>",
                "<a>{}</a>",
                "<div>{}</div>",
                "<p>{}</p>",
            ]
        )
        return self.part(
            "header",
            template.format(self.words(2))
            + self.some({self.remark: 0.3, self.menu: 0.5}),
        )

    def footer(self) -> str:
        return self.part("footer", self.some({self.links: 0.4}) + self.remark(12))

    def notice(self) -> str:
        return self.part("notice", self.remark(20) + "<a>Accept</a>" * self.chance(0.5))

    def advert(self) -> str:
        return self.part(
            "advert",
            f"<a>{self.words(6)}</a>" if self.chance(0.25) else self.remark(12),
        )

    def form(self) -> str:
        return self.part(
            "form",
            self.some({self.remark: 0.6}) + f"<label>{self.words(2)}</label><input>",
            named=True,
        )

    def sidebar(self) -> str:
        def make_widget() -> str:
            return f"<h3>{self.words(2)}</h3>" + self.some(
                {lambda: self.links(4): 0.8, lambda: self.remark(25): 0.4}
            )

        return self.part("sidebar", self.several(make_widget, 1))

    def comments(self, named: bool = False) -> str:
        tag = self.draw.choice(
            ["div", "div", "li", "article" if self.tag_habit else "div"]
        )
        start_tag = (
            f'<{tag} class="comment">'
            if self.chance(0.7 * self.class_habit)
            else f"<{tag}>"
        )
        author = self.draw.choice(["", "<b>{}</b>", "<div><a>{}</a></div>"])
        body = self.draw.choice(
            ["<p>{}.</p>", "<p>{}.</p>", " {}.", '<div class="text"><p>{}.</p></div>']
        )
        thread = self.several(
            lambda: f"{start_tag}{author.format(self.words(2))}{body.format(self.words(25))}</{tag}>",
            3,
        )
        thread = f"<h3>{self.words(2)}</h3>" * self.chance(0.6) + thread
        return (
            f"<section>{thread}</section>"
            if tag == "article"
            else self.part("comment", thread, named)
        )

    def links(self, n_words: int = 2) -> str:
        if self.chance(0.6):
            return f"<ul>{self.several(lambda: f'<li><a>{self.words(n_words)}</a></li>', 3)}</ul>"
        return self.several(lambda: f"<a>{self.words(n_words)}</a> | ", 4)

    def remark(self, n_words: int = 8) -> str:
        text = self.words(n_words) + "." * self.chance(0.8)
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def part(self, kind: str, content: str, named: bool = False) -> str:
        """Wrap `content` in an element that may identify its `kind` with a semantic tag or class name.

        The page's markup style determines how likely each is. If `named` is true, one of them is always used.
        """
        if kind in _SEMANTIC_TAGS and self.chance(self.tag_habit):
            return f"<{_SEMANTIC_TAGS[kind]}>{content}</{_SEMANTIC_TAGS[kind]}>"
        class_name = (
            self.draw.choice(WORD_KINDS[f"{kind}_word"].split())
            if named or self.chance(self.class_habit)
            else ""
        )
        tag = "section" if self.chance(0.2 * self.tag_habit) else "div"
        return f'<{tag} class="{"post-" * bool(class_name and self.chance(0.15))}{class_name}">{content}</{tag}>'

    def wrap(self, content: str) -> str:
        if self.chance(0.1):
            return f"<table><tr><td>{content}</td></tr></table>"
        return f'<div class="{self.draw.choice(_WRAPPER_CLASSES)}">{content}</div>'

    def words(self, median_count: int) -> str:
        vocabulary = [
            "a",
            "of",
            "the",
            "with",
            "about",
            "little",
            "another",
            "question",
            "thing,",
            "time.",
        ]
        return " ".join(
            self.draw.choices(vocabulary, [3] * 8 + [2, 2], k=self.about(median_count))
        )

    def some(self, probabilities: dict) -> str:
        return "".join(
            factory()
            for factory, probability in probabilities.items()
            if self.chance(probability)
        )

    def several(self, factory, median_count: int) -> str:
        return "".join(factory() for _ in range(self.about(median_count)))

    def about(self, median_count: int) -> int:
        return max(1, round(median_count * self.draw.lognormvariate(0, 0.8)))

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability
