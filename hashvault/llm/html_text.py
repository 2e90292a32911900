"""Extract the main text of web pages with boosted trees over the nodes of each page.

Every element that stands as a block, and every run of text in it, is a node with features of its subtree
(amount and density of text and links), its attributes' words, its depth and its place among its siblings.
Gradient-boosted trees give each node the chance that it belongs to the article.  Decoding then picks the
most likely set of nodes in which whatever is inside a dropped node is dropped too.

Pages don't come with labels, so the trees are trained on made-up layouts: articles between menus, notices,
adverts, forms, sidebars and comments, with and without telling names.

Defined cases: a null or empty page, or one without article text, gives an empty text; broken markup is read
as browsers do for paragraphs, list items and heads without an end; a silent element that isn't closed ends with
the element around it; repeated rows are extracted alike; extra columns are ignored.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hashvault.llm.scratch import table

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr br picture source".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
SILENT = set("head title script style noscript template svg iframe object canvas".split())
#: What can stand in a head; anything else ends it.
IN_HEAD = set("base basefont bgsound link meta title script style noscript noframes template".split())
#: These end a drawing, unless they stand in one of its parts for HTML.
ENDS_SVG = set("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li menu meta "
               "ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
HTML_IN_SVG = {"foreignobject", "desc", "title"}
#: A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
AROUND = set("nav header footer aside form menu button select fieldset dialog".split())
BODY = {"article", "main"}
KINDS = [BODY, AROUND, {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl"},
         {"table", "tr", "td", "th"}, {"#text"}]
#: Words in names that tell what an element is for.
AROUND_WORDS = set("nav navigation navbar menu header masthead footer foot sidebar side ad ads advert advertisement "
                   "sponsor sponsored promo banner cookie cookies consent notice alert gdpr popup modal newsletter "
                   "subscribe signup login search form share social related recommended widget breadcrumb breadcrumbs "
                   "pagination pager toolbar copyright legal tags skip".split())
BODY_WORDS = set("article content main post entry story body text".split())
COMMENT_WORDS = set("comment comments commentlist respond disqus discussion replies reply reviews".split())


class Page(HTMLParser):
    """Nodes of a page in order: parent, tag, words of its attributes, and text and link characters of runs."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.names, self.texts = [-1], ["html"], [frozenset()], [""]
        self.open, self.inline, self.run, self.linked = [0], Counter(), [], 0
        self.hidden = []  # open elements from the outermost silent one on
        self.link_size = [0]
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self._node("#text", frozenset(), text, self.linked)
        self.run, self.linked = [], 0

    def _node(self, tag: str, names: frozenset, text: str = "", links: int = 0) -> None:
        self.parent.append(self.open[-1])
        self.tag.append(tag)
        self.names.append(names)
        self.texts.append(text)
        self.link_size.append(links)

    def _close(self, tags: set, stop: set) -> None:
        """End the innermost open element of these tags, if no element of stop is in between."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[at]]
            if tag in tags:
                self._flush()
                del self.open[at:]
                return
            if tag in stop:
                return

    def _end_hidden(self, tag: str) -> None:
        """End a drawing or a head in which this start tag can't stand."""
        if "svg" in self.hidden and tag in ENDS_SVG:
            at = self.hidden.index("svg")
            if HTML_IN_SVG.isdisjoint(self.hidden[at:]):
                del self.hidden[at:]
        if self.hidden == ["head"] and tag not in IN_HEAD:
            self.hidden = []

    def _is_open(self, tag: str) -> bool:
        return tag in ("html", "body") or self.inline[tag] > 0 or any(self.tag[at] == tag for at in self.open[1:])

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._end_hidden(tag)
        if self.hidden or tag in SILENT:
            if tag not in EMPTY:
                self.hidden.append(tag)
            return
        if tag in INLINE:
            if tag not in EMPTY:
                self.inline[tag] += 1
            if tag == "br":
                self.run.append(" ")
            return
        self._close({"p"}, {"td", "th", "button", "object"})
        if tag in ENDS:
            self._close(ENDS[tag], {"ul", "ol", "dl", "table"} - {tag})
        self._flush()
        if tag not in EMPTY and tag not in ("html", "body"):
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role", "itemprop", "aria-label", "data-of"))
            self._node(tag, frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())))
            self.open.append(len(self.parent) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self._end_hidden(tag)
        if not self.hidden and tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag):]
            return
        if self.hidden and not self._is_open(tag):
            return
        self.hidden = []  # an element around it ends, and the silent one with it
        if tag in INLINE:
            self.inline[tag] = max(0, self.inline[tag] - 1)
        elif tag not in EMPTY:
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden = []
        if not self.hidden:
            self.run.append(data)
            if self.inline["a"]:
                self.linked += len(data.strip())

    def features(self) -> np.ndarray:
        n = len(self.parent)
        parent = np.array(self.parent)
        size = np.array([len(t) for t in self.texts], float)
        sums = np.stack([size, np.array(self.link_size, float), (size > 0).astype(float),
                         np.array([sum(map(t.count, ".,;!?")) if t else 0 for t in self.texts], float)], axis=1)
        depth, order, children = np.zeros(n), np.zeros(n), np.zeros(n)
        flags = np.zeros((n, len(KINDS) + 3))
        inside = np.zeros((n, 3))
        for i, (tag, names) in enumerate(zip(self.tag, self.names)):
            flags[i] = [*(tag in k for k in KINDS), *(not names.isdisjoint(w) for w in (AROUND_WORDS, BODY_WORDS, COMMENT_WORDS))]
            up = parent[i]
            if up >= 0:
                depth[i], order[i] = depth[up] + 1, children[up]
                children[up] += 1
                inside[i] = np.maximum(inside[up], [flags[up][1] or flags[up][-3], flags[up][0] or flags[up][-2], flags[up][-1]])
        for i in range(n - 1, 0, -1):
            sums[parent[i]] += sums[i]
        text, links, runs, marks = sums.T
        up = np.maximum(parent, 0)
        return np.column_stack([
            np.log1p(text), text / max(text[0], 1), links / np.maximum(text, 1), np.log1p(runs),
            np.log1p(text / np.maximum(runs, 1)), marks / np.maximum(text, 1), text / np.maximum(text[up], 1), depth,
            order / np.maximum(children[up], 1), np.log1p(children[up]), np.log1p(children), flags, inside])


def decode(parent: list[int], chance: np.ndarray) -> np.ndarray:
    """The most likely kept nodes such that a kept node's parent is kept; the root always is."""
    p = np.clip(chance, 1e-6, 1 - 1e-6)
    keep, drop = np.log(p), np.log1p(-p)
    for i in range(len(parent) - 1, 0, -1):
        keep[parent[i]] += max(keep[i], drop[i])
        drop[parent[i]] += drop[i]
    kept = np.ones(len(parent), bool)
    for i in range(1, len(parent)):
        kept[i] = kept[parent[i]] and keep[i] > drop[i]
    return kept


class BoostedTrees:
    """Logistic gradient boosting with trees of fixed depth over features cut into bins."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32):
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        binned, self.depth, self.trees = self._binned(x), depth, []
        margin, bins = np.zeros(len(y)), bins + 1
        for _ in range(trees):
            p = 1 / (1 + np.exp(-margin))
            slope, curve = y - p, p * (1 - p)
            at, splits = np.zeros(len(y), np.int64), []
            for level in range(depth):
                best = np.full(1 << level, 1e-9), np.zeros(1 << level, np.int64), np.full(1 << level, bins)
                for f in range(x.shape[1]):
                    cell = at * bins + binned[:, f]
                    g, h = (np.bincount(cell, v, bins << level).reshape(-1, bins).cumsum(axis=1) for v in (slope, curve))
                    gain = sum(a ** 2 / (b + 1) for a, b in ((g, h), (g[:, -1:] - g, h[:, -1:] - h))) \
                        - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                    cut = gain.argmax(axis=1)
                    top = gain[np.arange(len(gain)), cut]
                    better = top > best[0]
                    for kept, new in zip(best, (top, np.full(len(cut), f), cut)):
                        kept[better] = new[better]
                splits.append(best[1:])
                at = 2 * at + (binned[np.arange(len(y)), best[1][at]] > best[2][at])
            g, h = (np.bincount(at, v, 1 << depth) for v in (slope, curve))
            leaf = rate * g / (h + 1)
            self.trees.append((splits, leaf))
            margin += leaf[at]

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, v) for c, v in zip(self.cuts, x.T)])

    def chance(self, x: np.ndarray) -> np.ndarray:
        binned, margin, rows = self._binned(x), np.zeros(len(x)), np.arange(len(x))
        for splits, leaf in self.trees:
            at = np.zeros(len(x), np.int64)
            for feature, cut in splits:
                at = 2 * at + (binned[rows, feature[at]] > cut[at])
            margin += leaf[at]
        return 1 / (1 + np.exp(-margin))


def made_up_page(rng: random.Random) -> str:
    """A layout of random words; runs of the article carry the mark § that labels them."""
    def say(low: int, high: int, mark: str = "") -> str:
        w = ["".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
        return mark + " ".join(x + rng.choice(["", "", "", "", ",", "."]) for x in w) + rng.choice([".", ""])

    def named(words: str, chance: float = 0.85) -> str:
        return f' {rng.choice(["class", "id"])}="{rng.choice(words.split())}"' if rng.random() < chance else ""

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{say(1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    def around(kind: str) -> str:
        few = rng.randint(2, 8)
        return {
            "menu": lambda: f"<nav{named('menu navbar nav', .4)}>{links(few)}</nav>" if rng.random() < .6 else f"<div{named('menu nav navigation')}>{links(few)}</div>",
            "header": lambda: f"<header{named('masthead header', .4)}><div>{say(1, 6)}</div>{links(2)}</header>",
            "footer": lambda: f"<footer>{say(2, 25)}</footer>" if rng.random() < .6 else f"<div{named('footer copyright legal')}><p>{say(2, 25)}</p></div>",
            "side": lambda: f"<aside{named('sidebar widget', .4)}><h3>{say(1, 4)}</h3><p>{say(3, 60)}</p>{links(few)}</aside>" if rng.random() < .6 else f"<div{named('sidebar widget related')}><h3>{say(1, 4)}</h3>{links(few)}<p>{say(3, 40)}</p></div>",
            "advert": lambda: f"<div{named('ad ads advert sponsored promo banner', 1)}>{say(2, 30)}</div>",
            "notice": lambda: f"<div{named('cookie-notice consent alert notice popup', 1)}><p>{say(4, 40)}</p><button>{say(1, 2)}</button></div>",
            "form": lambda: f"<form{named('search newsletter signup', .5)}><label>{say(1, 5)}</label><input><p>{say(2, 15)}</p><button>{say(1, 2)}</button></form>",
            "share": lambda: f"<div{named('share social tags related', 1)}>{links(3)}</div>",
            "comments": lambda: f"<{(t := rng.choice(['section', 'div']))}{named('comments comment-list discussion respond', 1)}><h3>{say(1, 3)}</h3>" + "".join(
                f"<div{named('comment reply', .7)}><p>{say(3, 80)}</p></div>" for _ in range(few)) + f"</{t}>",
        }[kind]()

    def part() -> str:
        tag = rng.choices(["p", "h2", "ul", "blockquote", "div", "table"], [16, 2, 1, 1, 1, 0.5])[0]
        if tag == "ul":
            return "<ul>" + "".join(f"<li>{say(1, 20, '§')}</li>" for _ in range(rng.randint(1, 5))) + "</ul>"
        if tag == "table":
            return "<table>" + "".join(f"<tr><td>{say(1, 4, '§')}</td><td>{say(1, 4, '§')}</td></tr>" for _ in range(3)) + "</table>"
        linked = f' <a href="#">{say(1, 4)}</a> {say(1, 9)}' if rng.random() < .2 else ""
        return f"<{tag}>{say(1, rng.choice([3, 12, 60, 200]), '§')}{linked}</{tag}>"

    parts = [part() for _ in range(rng.choice([1, 1, 2, 3, 5, 9, 20]))]
    for kind in rng.sample(["advert", "share", "comments", "form", "side"], rng.choice([0, 0, 1, 2])):
        parts.insert(rng.randint(1, len(parts)) if kind != "comments" else len(parts), around(kind))
    tag = rng.choices(["article", "main", "div"], [5, 2, 3])[0]
    body = f"<{tag}{named('article content post entry-content story main', .9 if tag == 'div' else .3)}>" \
           + (f"<h1>{say(1, 12, '§')}</h1>" if rng.random() < .8 else "") + "".join(parts) + f"</{tag}>"
    before = "".join(map(around, rng.sample(["menu", "header", "advert", "notice", "form", "side"], rng.randint(0, 4))))
    after = "".join(map(around, rng.sample(["footer", "comments", "side", "advert", "share", "notice"], rng.randint(0, 4))))
    page = before + body + after
    return f"<div{named('page wrapper container', .8)}>{page}</div>" if rng.random() < .4 else page


@lru_cache(maxsize=1)
def trained(pages: int = 700, seed: int = 5) -> BoostedTrees:
    """Trees trained on made-up layouts; a node counts as kept if article text is in it."""
    rng, x, y = random.Random(seed), [], []
    for _ in range(pages):
        page = Page(made_up_page(rng))
        kept = np.array(["§" in t for t in page.texts])
        for i in range(len(kept) - 1, 0, -1):
            kept[page.parent[i]] |= kept[i]
        page.texts = [t.replace("§", "") for t in page.texts]
        x.append(page.features())
        y.append(kept)
    return BoostedTrees(np.concatenate(x), np.concatenate(y).astype(float))


def main_texts(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    parsed = [Page(html or "") for html in pages]
    x = [p.features() for p in parsed]
    chance = np.split(trees.chance(np.concatenate(x)), np.cumsum([len(f) for f in x])[:-1])
    return ["\n".join(t for t, k in zip(p.texts, decode(p.parent, c)) if t and k) for p, c in zip(parsed, chance)]


def extract(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """The named columns of pages with the main text and its number of characters."""
    trees = trained()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
            texts = main_texts(batch.column(html).to_pylist(), trees)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                [*keep, "text", "n_chars"])

    schema = pages.select(*keep).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*keep, html).mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(table(spark, folder, "pages"), ["page_id", "url"])
