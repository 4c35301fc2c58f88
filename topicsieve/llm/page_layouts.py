"""Data augmentation: render text from real pages into synthetic versions of common site layouts.

A crawl sample may cover only a few templates. In the generated layouts every leaf has a known
label, and the same texts are used for both main content and boilerplate, so a model must learn
from page structure.
"""

import random
from collections.abc import Sequence
from html import escape

from topicsieve.llm.html_leaves import (
    BOILERPLATE_WORDS,
    MAIN_CONTENT_WORDS,
    Leaf,
    parse_leaves,
)

# Private-use character prefixed to each article leaf and stripped once the page is parsed.
_ARTICLE_MARK = "\ue000"


class LayoutGenerator:
    def __init__(self, texts: Sequence[str], seed: int):
        self.words = " ".join(texts).replace(_ARTICLE_MARK, "").split() or [
            "Text",
            "here.",
        ]
        self.random = random.Random(seed)

    def page(self) -> tuple[list[Leaf], list[bool]]:
        """Generate a page and return its leaves and whether each one is article content."""
        parts = [
            self._site_header(),
            self._furniture(2),
            self._main(),
            self._furniture(3),
        ]
        leaves = parse_leaves(f"<html><body>{self._box(''.join(parts))}</body></html>")
        unmarked_leaves = [
            leaf._replace(text=leaf.text.removeprefix(_ARTICLE_MARK)) for leaf in leaves
        ]
        return unmarked_leaves, [leaf.text.startswith(_ARTICLE_MARK) for leaf in leaves]

    def _text(self, max_words: int) -> str:
        start = self.random.randrange(len(self.words))
        count = self.random.randint(1, max_words)
        words = (self.words[(start + n) % len(self.words)] for n in range(count))
        return escape(" ".join(words)) + "." * (self.random.random() < max_words / 25)

    def _box(self, inner_html: str, *class_names: str) -> str:
        """Wrap ``inner_html`` in a generic container whose only semantic hint is ``class_names``."""
        tag = self.random.choice(("div", "div", "div", "section", "td"))
        random_class = "".join(
            self.random.choices("jkqvwxz", k=self.random.choice((0, 4)))
        )
        return f'<{tag} class="{" ".join((*class_names, random_class))}">{inner_html}</{tag}>'

    def _links(self) -> str:
        links = [
            f"<a href=/>{self._text(6)}</a>" for _ in range(self.random.randint(1, 6))
        ]
        link_list = f"<ul><li>{'<li>'.join(links)}</ul>"
        return self.random.choice((link_list, link_list, self._box(" | ".join(links))))

    def _site_header(self) -> str:
        tag = self.random.choice(("h1", "h2", "div", "p"))
        inner_html = f"<{tag}>{self._text(8)}</{tag}>" + self.random.choice(
            ("", self._links())
        )
        return self.random.choice(
            ("", f"<header>{inner_html}</header>", self._box(inner_html, "header"))
        )

    def _furniture(self, max_blocks: int, bare_links: bool = True) -> str:
        blocks = []
        for _ in range(self.random.randint(0, max_blocks)):
            prose = self._prose("", self.random.choice((1, 2, 4)))
            post = self.random.choice(
                (f"<article>{prose}</article>", self._box(prose, "content"))
            )
            inner_html = self.random.choice(
                (self._text(30), self._links(), prose, post)
            )
            tag = self.random.choice(("aside", "footer", "form", "nav"))
            container = self._box(inner_html, self.random.choice(BOILERPLATE_WORDS))
            variants = [container, container, f"<{tag}>{inner_html}</{tag}>"] + [
                self._links()
            ] * bare_links
            blocks.append(self.random.choice(variants))
        return "".join(blocks)

    def _prose(self, marker: str, max_blocks: int) -> str:
        blocks = []
        for _ in range(self.random.randint(1, max_blocks)):
            tag = self.random.choice(
                ["p"] * 6 + "div div li td blockquote pre h2 h3".split()
            )
            text = self._text(
                8 if tag.startswith("h") else self.random.choice((12, 60, 150))
            )
            if self.random.random() < 0.15:
                text += f" <a href=/>{self._text(3)}</a> {self._text(30)}"
            if self.random.random() < 0.15:
                text = "<{0}>{1}</{0}>".format(
                    self.random.choice(("b", "em", "span")), text
                )
            blocks.append(f"<{tag}>{marker}{text}</{tag}>")
        return "".join(blocks)

    def _main(self) -> str:
        layout = self.random.choice(
            ("article", "article", "main", "named", "named", "unmarked")
        )
        title = self.random.choice((f"<h1>{_ARTICLE_MARK}{self._text(10)}</h1>", ""))
        if layout != "unmarked" and self.random.random() < 0.3:
            title = f"<header>{title}</header>"
        sections = [
            self._prose(_ARTICLE_MARK, 5)
            + self._furniture(1, bare_links=layout != "article")
            for _ in range(self.random.randint(1, 3))
        ]
        content = title + self._box("".join(sections))
        if layout == "article":
            content = f"<article>{content}</article>{self._furniture(1)}"
            layout = self.random.choice(("main", "named", "unmarked", "unmarked"))
            content += self.random.choice(("", "", self._box(self._prose("", 2))))
        if layout == "unmarked":
            return content
        container = self._box(content, self.random.choice(MAIN_CONTENT_WORDS))
        before, after = (
            self.random.choice(("", "", self._box(self._prose("", 2)))) for _ in "ba"
        )
        return (
            before
            + (f"<main>{content}</main>" if layout == "main" else container)
            + after
        )
