"""Main text of pages: marked-up sentences, lists of links, and the pages table against a plain reading."""

from __future__ import annotations

import time
from html.parser import HTMLParser

import pytest

from tessera.llm.html import BLOCKS, FURNITURE, FURNITURE_WORDS, MAIN, UNSEEN, main_text

SENTENCE = "The {0} of the house was in the garden, and they said that it is not far from there to the old mill by the river."


def test_markup_with_classes_leaves_sentences_whole():
    marked = """<main><p>Use <code class="language-search">grep -r</code> to find every <em class="term">file</em> in the tree<sup
    class="footnote social">1</sup> <span class="ad">and below</span>.</p><p>Here <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</p></main>"""
    assert main_text(marked) == "Use grep -r to find every file in the tree1 and below.\n\nHere x=1."


def test_a_short_linked_paragraph_follows_the_article_and_not_the_menu():
    menu = "<nav><a href=/>Home</a></nav>"
    text = SENTENCE.format("owner") * 2
    page = f"<article><p>{text}</p><p><a href=/x>The whole report</a></p>{menu}<p>Short end.</p></article>{menu}"
    assert main_text(page) == f"{text}\n\nThe whole report\n\nShort end."


def test_a_long_list_of_links_in_an_article_is_out_with_its_short_neighbour():
    links = " ".join(f"<a href=/{i}>Story number {i}</a>" for i in range(20))
    text = SENTENCE.format("owner") * 2
    page = f"<article><p>{text}</p><h2>Why</h2><p>{text}</p><p>{text}</p><div>{links}</div><p>See also</p></article>"
    assert main_text(page) == "\n\n".join([text, "Why", text, text])


@pytest.mark.parametrize("piece", ["<div></span>", '<div class="menu">', "<div><p class=ad>x", "</div><b>"])
def test_time_grows_with_length_on_unclosed_elements(piece):
    def seconds(size: int) -> float:
        start = time.process_time()
        main_text(piece * (size // len(piece)))
        return time.process_time() - start

    assert seconds(1_000_000) < 30 * max(seconds(100_000), 0.02)  # ten times the text; a hundred times if it were squared


class PlainReader(HTMLParser):
    """Text inside the article and outside of what its element or class calls furniture."""

    def __init__(self) -> None:
        super().__init__()
        self.open: list[tuple[str, bool]] = []
        self.blocks = [""]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
                self.open.pop()
            self.blocks.append("")
        if tag in BLOCKS | UNSEEN:
            words = {w for k, v in attrs if k in ("class", "id", "role") for w in (v or "").lower().replace("-", " ").split()}
            self.open.append((tag, tag in FURNITURE | UNSEEN or bool(words & FURNITURE_WORDS)))
        if tag == "br":
            self.blocks[-1] += " "

    def handle_endtag(self, tag):
        if any(name == tag for name, _ in self.open):
            while self.open.pop()[0] != tag:
                pass
        if tag in BLOCKS:
            self.blocks.append("")

    def handle_data(self, data):
        if any(name in MAIN for name, _ in self.open) and not any(out for _, out in self.open):
            self.blocks[-1] += data


def test_pages_against_a_plain_reading(spark, sf0001):
    for (page,) in spark.read.parquet(f"{sf0001}/pages.parquet").select("html").collect():
        reader = PlainReader()
        reader.feed(page or "")
        reader.close()
        assert main_text(page or "") == "\n\n".join(" ".join(b.split()) for b in reader.blocks if b.strip())
