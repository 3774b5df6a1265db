"""Synthetic training pages in common layouts, to help the block labeller generalise beyond the sampled sites."""

import random
from collections.abc import Callable, Sequence
from html import escape

import numpy as np

from hiremarts.llm.html_blocks import Block, parse_blocks
from hiremarts.llm.page_outline import (
    ARTICLE_WORDS,
    CONTENT_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
)

# A Unicode noncharacter, reserved for internal use. It marks main text until the page is parsed.
_MAIN_TEXT_MARKER = "\ufdd0"


def randomize_layout(
    blocks: Sequence[Block], rng: random.Random
) -> tuple[list[Block], np.ndarray]:
    """Generate a random layout from a page's words, and return the new blocks with their main-text labels."""
    parsed = parse_blocks(
        _LayoutGenerator(
            " ".join(block.text for block in blocks)
            .replace(_MAIN_TEXT_MARKER, "?")
            .split(),
            rng,
        ).page()
    )
    labels = np.array([_MAIN_TEXT_MARKER in block.text for block in parsed])
    return [
        block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
        for block in parsed
    ], labels


class _LayoutGenerator:
    """Generates layouts with semantic markup on all, some or no sections, so the network cannot rely on it."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self.words, self.draw = words, rng
        self.named_share = rng.choice([0, 0, 0.5, 1, 1])
        self.paragraph_tag = rng.choice(["p", "p", "p", "div"])

    def page(self) -> str:
        choice, article = self.draw.choice, self.article()
        if self.draw.random() < 0.1:
            return article
        columns = [
            self.some(self.furniture, 0, 1),
            article,
            self.some(self.furniture, 0, 2),
        ]
        row = "".join(columns)
        table = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        content = choice(
            [
                row,
                table,
                self.part(row, ["main"], CONTENT_WORDS),
                self.part(row, ["main"], CONTENT_WORDS),
            ]
        )
        masthead = self.part(
            f"<h1>{self.text(1, 3)}</h1>{choice(['', self.links()])}",
            ["header"],
            ["header"],
        )
        before, after = (self.some(self.furniture, 0, 3) for _ in range(2))
        opening_tags = choice(["<html><body>", "<html><body><div>", "<body>", ""])
        return opening_tags + choice(["", masthead]) + before + content + after

    def article(self) -> str:
        heading_tag = self.draw.choice(["h1", "h1", "h1", "h2", "p"])
        title = f"<{heading_tag}>{self.main(1, 10)}</{heading_tag}>"
        lead = self.paragraph(10, 120)
        body = lead + self.some(self.passage, 0, 14)
        sections = f"<section>{lead}</section>" + self.some(
            lambda: f"<section>{self.passage()}</section>", 1, 8
        )
        content = title + self.draw.choice(
            [body] * 6 + [f"<div>{body}</div>", sections, self.paragraph(1, 8), ""]
        )
        return (
            content
            if self.draw.random() < 0.1
            else self.part(content, ["article"], ARTICLE_WORDS | CONTENT_WORDS)
        )

    def passage(self) -> str:
        if self.draw.random() < 0.55:
            return self.paragraph(5, 120)
        variants = [
            self.paragraph(1, 5),
            f"<h2>{self.main(1, 8)}</h2>",
            f"<h3>{self.main(1, 8)}</h3>",
            f"<pre>{self.main(2, 30)}</pre>",
            f"<blockquote><p>{self.main(5, 40)}</p></blockquote>",
            f"<p>{self.main(1, 20)} <a>{self.text(1, 6)}</a></p>",
            f"<table><tr><td>{self.main(1, 3)}<td>{self.main(1, 3)}</table>",
            *(
                f"<{tag}>{self.some(lambda: f'<li>{self.main(1, 14)}', 1, 4)}</{tag}>"
                for tag in ("ul", "ol")
            ),
        ]
        return self.draw.choice(
            [*variants, self.furniture() if self.named_share == 1 else ""]
        )

    def furniture(self) -> str:
        entries = self.some(
            lambda: f"<div><b>{self.text(1, 3)}</b><p>{self.text(5, 50)}</p></div>",
            1,
            5,
        )
        notes = self.some(lambda: f"<p>{self.text(4, 40)}</p>", 1, 2)
        heading = self.draw.choice(
            ["", "", f"<h3>{self.text(1, 3)}</h3>", f"<h2>{self.text(1, 3)}</h2>"]
        )
        variants = [
            self.links(),
            self.links(),
            self.links() + notes,
            notes,
            entries,
            self.text(2, 30),
        ]
        return self.part(
            heading + self.draw.choice(variants), BOILERPLATE_TAGS, BOILERPLATE_WORDS
        )

    def links(self) -> str:
        links = [f"<a>{self.text(1, 5)}</a>" for _ in range(self.draw.randint(1, 8))]
        return self.draw.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )

    def part(
        self, content: str, tags: Sequence[str], class_names: Sequence[str]
    ) -> str:
        choice = self.draw.choice
        tag = choice(["div", "div", "section"])
        class_name = choice(["", "".join(self.draw.sample("bcdf", 3))])
        if self.draw.random() < self.named_share:
            tag, class_name = choice(
                [(choice(sorted(tags)), class_name), (tag, choice(sorted(class_names)))]
            )
        return f"<{tag} class='{class_name}'>{content}</{tag}>"

    def paragraph(self, min_words: int, max_words: int) -> str:
        return f"<{self.paragraph_tag}>{self.main(min_words, max_words)}</{self.paragraph_tag}>"

    def main(self, min_words: int, max_words: int) -> str:
        return _MAIN_TEXT_MARKER + self.text(min_words, max_words)

    def text(self, min_words: int, max_words: int) -> str:
        return escape(
            " ".join(
                self.draw.choices(self.words, k=self.draw.randint(min_words, max_words))
            )
        )

    def some(self, generate: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self.draw.randint(min_count, max_count))
        )
