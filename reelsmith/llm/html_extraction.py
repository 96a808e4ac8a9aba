"""Extract the main text of web pages.

Every block of a page is a node with features: how dense its text is, its tag and attribute
words, its depth, and how it compares with its siblings and the rest of the page. Boosted trees give each node the
odds of belonging to the article. The page is then decoded as a whole: a node can only be
kept inside kept ancestors, and of all such choices the most likely one is taken.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.llm.boosted_trees import BoostedTrees, fit_trees
from reelsmith.llm.columns import map_batches

# Elements whose content is never shown as text.
HIDDEN = {"head", "script", "style", "template", "noscript", "title", "svg", "iframe"}
# Elements that can stand in a page's head; any other one ends it, as text does.
HEAD_TAGS = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
# Elements inside a line of text; all others begin a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr", "br"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Open elements that the start of a new one of the group closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "td", "th", "dt", "dd", "figcaption"}
MAIN_TAGS = {"article", "main"}
SIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea", "fieldset"}
MAIN_WORDS = {"article", "body", "content", "entry", "main", "post", "story", "text"}
SIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "comment", "comments", "consent", "cookie", "cookies",
              "disqus", "footer", "form", "header", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
              "notice", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
              "subscribe", "toolbar", "widget"}

# Features of a block, see ``node_features``.
N_FEATURES = 18
# Pages whose blocks are judged together.
PAGES_AT_ONCE = 64
# Texts taken from each sampled page, and their longest length.
SAMPLE_BLOCKS, SAMPLE_CHARS = 40, 1000

BLANKS = re.compile(r"\s+")
CUT_OFF_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
ATTRIBUTE_WORDS = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """The blocks of a page as parallel lists, parents first, and its runs of text in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.words, self.parents, self.given = ["body"], [set()], [-1], [None]
        self.link_chars = [0]
        self.runs: list[list] = []  # block and pieces of text
        self.open: list[tuple[str, int]] = [("body", 0)]  # tag and the block it belongs to
        self.hidden = 0
        self.links = 0
        self.fresh = True
        self.feed(CUT_OFF_TAG.sub("", html))
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self._close_head()
        if tag in ("html", "body"):
            return
        if self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self._close_head()
        if tag in HIDDEN:
            self.hidden += 1
            self.open.append((tag, -1))
            return
        if tag in INLINE:
            if tag == "br":
                self.handle_data(" ")
            elif tag not in EMPTY:
                self.links += tag == "a"
                self.open.append((tag, self.open[-1][1]))
            return
        self.fresh = True
        if self.hidden or tag in EMPTY:
            return
        self._close_implied(tag)
        attributes = dict(attrs)
        named = " ".join(attributes.get(k) or "" for k in ("id", "class", "role")).lower()
        self.tags.append(tag)
        self.words.append(set(ATTRIBUTE_WORDS.findall(named)))
        self.parents.append(self.open[-1][1])
        self.given.append(attributes.get("data-main"))
        self.link_chars.append(0)
        self.open.append((tag, len(self.tags) - 1))

    def _close_head(self):
        """The end tag of a head can be left out."""
        for at in range(1, len(self.open)):
            if self.open[at][0] == "head":
                self._close_from(at)
                return

    def _close_implied(self, tag):
        """A paragraph ends where another block starts, a list item at the next one."""
        for at in range(len(self.open) - 1, 0, -1):
            held = self.open[at][0]
            if held == "p" or held in CLOSES.get(tag, ()):
                self._close_from(at)
                return
            if held not in INLINE and held not in TEXT_TAGS:
                return

    def _close_from(self, at):
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]
        self.fresh = True

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                fresh = self.fresh
                self._close_from(at)
                self.fresh = fresh or tag not in INLINE
                return

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self._close_head()
        if self.hidden:
            return
        block = self.open[-1][1]
        if self.fresh or not self.runs or self.runs[-1][0] != block:
            if not data.strip():
                return
            self.runs.append([block])
            self.fresh = False
        self.runs[-1].append(data)
        if self.links:
            self.link_chars[block] += len(data)

    def texts(self) -> list[tuple[int, str]]:
        return [(run[0], BLANKS.sub(" ", "".join(run[1:])).strip()) for run in self.runs]


def node_features(page: Page, texts: list[tuple[int, str]]) -> np.ndarray:
    """One row of features per block.

    Some look past the block: a part of the page is as wordy as its wordiest neighbour or less, and
    it may lie apart from what the page marks as its article.
    """
    n, parents = len(page.tags), page.parents
    chars, stops, nodes, links = [0] * n, [0] * n, [1] * n, list(page.link_chars)
    for block, text in texts:
        chars[block] += len(text)
        stops[block] += sum(text.count(c) for c in ".,;:!?")
    side_here = [(tag in SIDE_TAGS) + len(words & SIDE_WORDS) for tag, words in zip(page.tags, page.words, strict=True)]
    main_here = [(tag in MAIN_TAGS) + len(words & MAIN_WORDS) for tag, words in zip(page.tags, page.words, strict=True)]
    holds = [m > 0 and not s for m, s in zip(main_here, side_here, strict=True)]  # the article's mark, here or below
    siblings, wordiest = [0] * n, [1] * n  # among a block's children
    alike = Counter(zip(parents, page.tags, strict=True))
    for i in range(n - 1, 0, -1):
        up = parents[i]
        siblings[up] += 1
        wordiest[up] = max(wordiest[up], chars[i])
        holds[up] |= holds[i]
        for totals in (chars, stops, nodes, links):
            totals[up] += totals[i]
    depth, side, main, met = [0] * n, [0] * n, [0] * n, [0] * n
    wordy, linked = [1.0] * n, [0.0] * n
    rows = [(0.0,) * N_FEATURES] * n
    for i in range(1, n):
        up, tag = parents[i], page.tags[i]
        depth[i] = depth[up] + 1
        side[i], main[i] = side[up] + (side_here[i] > 0), main[up] + (main_here[i] > 0)
        wordy[i], linked[i] = wordy[up], linked[up]
        if tag not in TEXT_TAGS:
            wordy[i] = min(wordy[i], chars[i] / wordiest[up])
            linked[i] = max(linked[i], links[i] / (chars[i] + 1))
        rows[i] = (depth[i], chars[i], links[i] / (chars[i] + 1), chars[i] / nodes[i], stops[i] / (chars[i] + 1),
                   siblings[up], met[up] / siblings[up], alike[up, tag] / siblings[up], tag in TEXT_TAGS, main_here[i], side_here[i],
                   side[i], main[i], nodes[i], wordy[i], linked[i], chars[i] / (chars[0] + 1), holds[0] and not holds[i] and not main[i])
        met[up] += 1
    return np.array(rows, dtype=float)


def consistent_choice(parents: list[int], odds: np.ndarray) -> list[bool]:
    """The likeliest set of kept nodes in which every node's parent is kept too; the root is."""
    n = len(parents)
    keep = (-np.logaddexp(0, -odds)).tolist()  # log of the chance to belong, best choices below included
    drop = (-np.logaddexp(0, odds)).tolist()  # log of the chance that nothing below belongs
    for i in range(n - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    kept = [True] * n
    for i in range(1, n):
        kept[i] = kept[parents[i]] and keep[i] >= drop[i]
    return kept


def main_texts(htmls: Iterable[str], trees: BoostedTrees) -> list[str]:
    """The kept blocks of each page in page order, parted by an empty line."""
    pages = [(page.parents, page.texts(), page) for page in map(Page, htmls)]
    features = [node_features(page, texts) for _, texts, page in pages]
    odds = np.split(trees.log_odds(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
    out = []
    for (parents, texts, _), own in zip(pages, odds, strict=True):
        kept = consistent_choice(parents, own)
        out.append("\n\n".join(text for block, text in texts if kept[block] and text))
    return out


MAIN_WRAPPERS = ["<article>", "<main>", '<div class="post-content">', '<div id="content">', '<section class="article-body">',
                 '<div class="entry">', '<div class="story">', "<main><article>", '<div id="main"><div class="text">']
SIDE_WRAPPERS = ["<nav>", "<header>", "<footer>", "<aside>", "<form>", '<div class="ad">', '<div class="sidebar">', '<div id="menu">',
                 '<div class="cookie-notice">', '<section id="comments">', '<div class="comment">', '<div class="related">',
                 '<div class="share">', '<div class="banner">', '<div class="newsletter">', '<ul class="nav">', '<div role="navigation">',
                 '<div class="footer">', '<div class="header">', '<div class="promo">']


def renamed(rng: random.Random, wrapper: str, other_words: set[str]) -> str:
    """The wrapper as other sites may write it: under a name that says nothing, or with a misleading word added."""
    chance = rng.random()
    if chance < 0.35:
        return f'<div class="{"".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6))}">'
    if chance < 0.5 and '="' in wrapper:
        return wrapper.replace('="', f'="{rng.choice(sorted(other_words))}-', 1)
    return wrapper


def laid_out_page(rng: random.Random, texts: list[str]) -> str:
    """A page in which every part is marked as belonging to the article (data-main) or not."""

    def part(wrapper: str, main: bool, inner: str) -> str:
        opening = wrapper.replace(">", f' data-main="{int(main)}">')
        closing = "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", wrapper)))
        return opening + inner + closing

    text = lambda: escape(rng.choice(texts))
    short = lambda: escape(" ".join(rng.choice(texts).split()[: rng.randint(1, 4)]))
    line = lambda: escape(" ".join(rng.choice(texts).split()[: rng.randint(4, 25)]))

    def side(wrapper: str) -> str:
        links = "".join(f'<li><a href="/">{short()}</a></li>' for _ in range(rng.randint(2, 8)))
        inner = rng.choice([f"<ul>{links}</ul>", line(), f"<p>{line()}</p>", f"<h3>{short()}</h3><p>{line()}</p><p>{text()}</p>",
                            f"<p>{short()}</p><button>{short()}</button>"])
        return part(wrapper, False, inner)

    body = f"<h1>{short()}</h1>" * (rng.random() < 0.8)
    for _ in range(rng.randint(1, 12)):
        body += rng.choice([f"<p>{text()}</p>"] * 6 + [f"<h2>{short()}</h2>", f"<ul><li>{text()}</li><li>{short()}</li></ul>",
                                                       f"<blockquote>{text()}</blockquote>", f"<pre>{text()}</pre>", f"<p>{short()}</p>",
                                                       f"<div><p>{text()}</p></div>", f"<p>{text()} <a href='/'>{short()}</a></p>"])
        if rng.random() < 0.06:
            body += side(rng.choice(SIDE_WRAPPERS))
    parts = [side(renamed(rng, rng.choice(SIDE_WRAPPERS), MAIN_WORDS)) for _ in range(rng.randint(1, 6))]
    wrapper = renamed(rng, rng.choice(MAIN_WRAPPERS), SIDE_WORDS)
    parts.insert(rng.randint(0, len(parts)), part(wrapper, True, body) if rng.random() < 0.95 else body)
    page = "".join(parts)
    return part('<div id="page">', True, page) if rng.random() < 0.3 else page


def sample_texts(pages: DataFrame, sample_pages: int) -> list[str]:
    """The first ``SAMPLE_BLOCKS`` texts of some pages, each up to ``SAMPLE_CHARS`` long.

    The sample follows the hash of the ids, so it is the same on every run; only ids are sorted.
    """
    chosen = pages.filter("html IS NOT NULL").select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages)

    def work(batch):
        texts = [[text[:SAMPLE_CHARS] for _, text in Page(html).texts()[:SAMPLE_BLOCKS]] for html in batch.column("html").to_pylist()]
        yield {"page_id": batch.column("page_id"), "texts": pa.array(texts, pa.list_(pa.string()))}

    held = pages.filter("html IS NOT NULL").join(F.broadcast(chosen), "page_id", "left_semi").select(
        F.col("page_id").cast("long").alias("page_id"), "html")
    found = map_batches(held, "page_id long, texts array<string>", work).groupBy("page_id").agg(F.min("texts").alias("texts"))
    return [text for row in found.orderBy("page_id").collect() for text in row["texts"] if text]


def fit_extraction(pages: DataFrame, sample_pages: int = 200, laid_out: int = 1500) -> BoostedTrees:
    """Fit the trees on ``laid_out`` pages filled with the texts of at most ``sample_pages`` given ones.

    Web pages carry no labels, so known layouts are filled with their texts. Many parts of these
    have names that say nothing or mislead, so that the trees also learn from how the parts compare.
    """
    texts = sample_texts(pages, sample_pages) or ["text"]
    rng = random.Random(0)
    rows, belongs = [], []
    for _ in range(laid_out):
        page = Page(laid_out_page(rng, texts))
        marks = [True] * len(page.tags)
        for i in range(1, len(marks)):
            marks[i] = marks[page.parents[i]] if page.given[i] is None else page.given[i] == "1"
        rows.append(node_features(page, page.texts())[1:])
        belongs.append(marks[1:])
    return fit_trees(np.concatenate(rows), np.concatenate(belongs).astype(float))


def extract_main_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Per page: page_id, url and text.

    The text is that of the article: its blocks in page order, parted by an empty line, each
    with character references decoded and white space turned into single blanks. It is
    empty where a page is null, empty or has no article. Other columns are ignored.
    """

    def work(batch):
        for begin in range(0, len(batch), PAGES_AT_ONCE):
            some = batch.slice(begin, PAGES_AT_ONCE)
            texts = main_texts((html or "" for html in some.column("html").to_pylist()), trees)
            yield {"page_id": some.column("page_id"), "url": some.column("url"), "text": pa.array(texts, pa.string())}

    return map_batches(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"),
                       "page_id long, url string, text string", work)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages in ``folder``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_main_text(pages, fit_extraction(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
