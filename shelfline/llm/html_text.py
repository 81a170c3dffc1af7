"""Main text of web pages, by comparing pages of the same host.

A page becomes a tree of blocks. Parts that are no article by their tag or name (menus,
footers, sidebars, forms, adverts, reader comments and so on) go first, as their texts
differ from page to page like an article's.

The rest is compared with a few reference pages of the same host by simple tree matching:
the largest number of nodes with equal tags that two ordered trees can share. A place of a
reference page that has the same text in most articles of the host is template; places whose
text varies are content. Copies of an article count once, a few versions of one story are no
majority, and a heading stays if the text below it does. Texts that no reference page has are
counted too, by their tags and those above them, so none is missed for the choice of pages.

No task holds more of a host than its reference pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache
from html import unescape
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.url_filter import host_of
from shelfline.operators.shared_tables import stored
from shelfline.sources.tables import read_table

#: Reference pages of a host, chosen by hash, and the most characters and blocks they may have.
REFERENCES = 3
REFERENCE_CHARS = 100_000
REFERENCE_BLOCKS = 200
#: Different articles of a host, and their share of all it has, that must have a text in the
#: same place for it to be template.
MIN_ARTICLES = 4
MIN_SHARE = 0.5
#: Pages of one host from which they are dealt out over several tasks.
PAGES_PER_TASK = 20_000

# Possessive repeats, and no "<" outside quotes, keep the search linear on broken markup.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)(?=[\s/>])[^<>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*+)([^<>\"']*+(?:\"[^\"]*+\"[^<>\"']*+|'[^']*+'[^<>\"']*+)*+)>"
    r"|<[a-z/!?][^<>]*+>",
    re.S | re.I,
)
#: A tag that the end of the page cuts off.
_OPEN_TAG = re.compile(r"<[a-z/!?][^<>]*\Z", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that hold no article text, and header unless it is the article's own.
OTHER_TAGS = {"nav", "aside", "footer", "form", "button", "menu", "dialog", "fieldset", "label", "option"}
#: Whole names in class, id or role that mark parts beside the article.
OTHER_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "discussion", "footer", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion",
    "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "widget",
}
_VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var",
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ARTICLE = {"article", "main"}
#: Elements that can stand within a sentence and hold no text of it.
_EMBEDDED = {"noscript", "template", "select", "iframe", "object", "svg", "canvas", "video", "audio"}


class Node:
    """An element with its parts in page order: texts and further nodes."""

    __slots__ = ("tag", "parts", "other", "inside")

    def __init__(self, tag: str, other: bool, inside: bool = False):
        self.tag, self.other = tag, other
        self.inside = inside or tag in _ARTICLE  # whether an article or main element is open here
        self.parts: list[str | Node] = []


def parse(html: str) -> Node:
    """Tree of a page's blocks; inline markup, scripts, styles and comments are gone."""
    root = Node("html", False)
    stack, at = [root], 0
    opened: Counter[str] = Counter()
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            stack[-1].parts.append(html[at : m.start()])
        at = m.end()
        tag = m[3]
        if tag is None:
            continue
        tag = tag.lower()
        if m[2]:
            while opened[tag]:
                closed = stack.pop().tag
                opened[closed] -= 1
                if closed == tag:
                    break
            continue
        if tag == "br":
            stack[-1].parts.append("\n")
            continue
        if tag in _VOID:
            continue
        if tag in _EMBEDDED:
            if not m[4].endswith("/"):
                stack.append(Node(tag, True))  # hangs on no other node, so its content is gone
                opened[tag] += 1
            continue
        names = " ".join(filter(None, (x for t in _NAMES.findall(m[4]) for x in t))).lower() if "=" in m[4] else ""
        other = (
            tag in OTHER_TAGS
            or (tag == "header" and not stack[-1].inside)
            or (bool(names) and not OTHER_NAMES.isdisjoint(names.split()) and tag not in ("html", "body", *_ARTICLE))
        )
        if tag in _INLINE and not other:
            continue
        if tag not in _INLINE:
            # A new block ends an open paragraph, and a new item the one before.
            if stack[-1].tag == "p" or (tag == stack[-1].tag and tag in ("li", "td", "th", "dt", "dd", "option")):
                opened[stack.pop().tag] -= 1
        if tag == "main":
            for n in stack:
                n.other = False
        node = Node(tag, other, stack[-1].inside)
        stack[-1].parts.append(node)
        if m[4].endswith("/") and tag not in _INLINE and tag not in ("p", "div", "li"):
            continue
        stack.append(node)
        opened[tag] += 1
    if at < len(html):
        stack[-1].parts.append(_OPEN_TAG.sub("", html[at:]))
    return root


def article_nodes(root: Node) -> list[Node]:
    """The outermost article elements, else the main element, else the whole page.

    Articles in parts beside the main text, such as comments or related stories, do not
    count, unless the page has no other article and either just one there or no main element.
    """
    articles: list[Node] = []
    beside: list[Node] = []
    main: list[Node] = []
    waiting = [(root, False)]
    while waiting:
        node, other = waiting.pop()
        if node.tag == "article":
            (beside if other else articles).append(node)
            continue
        if node.tag == "main" and not other:
            main.append(node)
        waiting.extend((p, other or p.other) for p in reversed(node.parts) if isinstance(p, Node))
    return articles or (beside if len(beside) == 1 or not main else []) or main[:1] or [root]


def _plain_parts(node: Node) -> list[str | Node]:
    """A node's texts, with white space made plain, and the nodes between them that belong to the article."""
    parts: list[str | Node] = []
    for is_text, own in groupby(node.parts, lambda part: isinstance(part, str)):
        if not is_text:
            parts += [n for n in own if not n.other]
            continue
        joined = "".join(own)
        if plain := " ".join((unescape(joined) if "&" in joined else joined).split()):
            parts.append(plain)
    return parts


class Article:
    """A page's article as a tree of numbered blocks in page order.

    Blocks with text are leaves. Their ``keys`` are equal where the text and all tags above it are.
    """

    def __init__(self, html: str | None):
        self.tags, self.below, self.texts, self.keys = [""], [[]], [""], [0]
        places = [0]
        waiting: list[tuple[str | Node, int]] = [(n, 0) for n in reversed(article_nodes(parse(html or "")))]
        while waiting:
            part, above = waiting.pop()
            tag, parts = ("", [part]) if isinstance(part, str) else (part.tag, _plain_parts(part))
            if not parts:
                continue
            number = len(self.tags)
            place = xxhash.xxh3_64_intdigest(f"{places[above]}/{tag}")
            text = parts[0] if len(parts) == 1 and isinstance(parts[0], str) else ""
            self.below[above].append(number)
            self.tags.append(tag)
            self.below.append([])
            self.texts.append(text)
            self.keys.append(xxhash.xxh3_64_intdigest(f"{place} {text}") >> 1 if text else 0)
            places.append(place)
            if not text:
                waiting.extend((p, number) for p in reversed(parts))


def _best_pairs(xs: list[int], ys: list[int], weight: Callable[[int, int], int]) -> list[list[int]]:
    """``table[i][j]``: the most that the first i and j of two ordered lists can share."""
    table = [[0] * (len(ys) + 1)]
    for x in xs:
        last, row = table[-1], [0]
        for j, y in enumerate(ys):
            row.append(max(row[j], last[j + 1], last[j] + weight(x, y)))
        table.append(row)
    return table


def same_places(a: Article, b: Article, shared: dict[tuple[int, int], int] | None = None) -> list[int]:
    """The blocks of ``a`` whose text ``b`` has in the same place, by simple tree matching.

    Two nodes match if their tags are equal and so are those above them; a text that is
    equal too counts as one more node. ``shared`` takes up how many nodes below each pair match.
    """
    pairs = [(0, 0)]
    for x, y in pairs:  # grows on the way down, so going back meets children first
        pairs += [(p, q) for p in a.below[x] if a.below[p] for q in b.below[y] if b.below[q] and a.tags[p] == b.tags[q]]
    shared = {} if shared is None else shared

    def weight(x: int, y: int) -> int:
        if a.tags[x] != b.tags[y]:
            return 0
        return 1 + (a.keys[x] == b.keys[y] if a.keys[x] else shared.get((x, y), 0))

    for x, y in reversed(pairs):
        shared[x, y] = _best_pairs(a.below[x], b.below[y], weight)[-1][-1]
    found, waiting = [], [(0, 0)]
    while waiting:
        x, y = waiting.pop()
        if a.keys[x]:
            if a.keys[x] == b.keys[y]:
                found.append(x)
            continue
        xs, ys = a.below[x], b.below[y]
        table = _best_pairs(xs, ys, weight)
        i, j = len(xs), len(ys)
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                waiting.append((xs[i], ys[j]))
    return found


def main_text(html: str | None, template: Collection[int] = ()) -> str:
    """The article of a page; empty for null and for a page without one.

    Template text stays if a page has nothing else, and a heading if the text below it stays.
    """
    page = Article(html)
    kept: list[str] = []
    below_kept = False
    for tag, key, text in zip(reversed(page.tags), reversed(page.keys), reversed(page.texts)):
        if text:
            if key not in template or (below_kept and tag in _HEADINGS):
                kept.append(text)
                below_kept = True
            else:
                below_kept = False
    return " ".join(reversed(kept) if kept else filter(None, page.texts))


def _reference_pages(pages: DataFrame) -> DataFrame:
    """(host, pages, references) with up to ``REFERENCES`` pages of each host."""
    short = F.when(F.length("html") <= REFERENCE_CHARS, F.col("html"))
    chosen = [F.min_by(short, F.when(short.isNotNull(), F.xxhash64(short, F.lit(i)))) for i in range(REFERENCES)]
    hosts = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.array(*chosen).alias("references"))
    return hosts.withColumn("references", F.array_distinct(F.array_compact("references")))


def _with_host(pages: DataFrame, of_hosts: DataFrame) -> DataFrame:
    """Pages joined with a table of (host, pages, ...); hosts with many pages take several tasks."""
    parts = F.ceil(F.col("pages") / PAGES_PER_TASK).cast("int")
    large = of_hosts.where(F.col("pages") > PAGES_PER_TASK).select("host", parts.alias("parts"))
    spread = pages.join(large, "host", "left").withColumn(
        "part", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1))).cast("int")
    )
    copies = of_hosts.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return spread.drop("parts").join(copies.drop("pages"), ["host", "part"], "left")


def host_templates(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """(host, pages, template) of every host that repeats text in the same place.

    ``template`` has the keys that :class:`Article` gives these texts.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1000)
        def reference(html: str) -> Article:
            return Article(html)

        for batch in batches:
            rows = []
            for host, html, references in zip(*(column.to_pylist() for column in batch.columns)):
                page = Article(html)
                own = [key for key in page.keys if key]
                if not own:
                    continue
                others = [r for r in map(reference, references or ()) if len(r.tags) <= REFERENCE_BLOCKS]
                same = {r.keys[i] for r in others for i in same_places(r, page)}
                # Texts that no reference page has are counted by their place alone.
                same |= set(own).difference(*(r.keys for r in others))
                # Key 0 stands on every article, so that its count is theirs.
                rows.append((host, sum(own) % (1 << 62), [0, *sorted(same)]))
            hosts, articles, keys = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(articles, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["host", "article", "keys"],
            )

    joined = _with_host(pages, hosts).select("host", "html", "references")
    articles = joined.mapInArrow(compare, "host string, article long, keys array<long>")
    each = articles.dropDuplicates(["host", "article"]).select("host", F.explode("keys").alias("key"))
    counts = each.groupBy("host", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_ARTICLES)
    counts = stored(counts, "repeated-texts")
    total = counts.where("key = 0").select("host", F.col("n").alias("total"))
    often = counts.where("key != 0").join(total, "host").where(F.col("n") >= MIN_SHARE * F.col("total"))
    templates = often.groupBy("host").agg(F.collect_list("key").alias("template"))
    return templates.join(hosts.select("host", "pages"), "host")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text. Pages without a host form a host of their own.
    """
    own = pages.select(F.col("page_id").cast("long"), "url", "html", F.coalesce(host_of("url"), F.lit("")).alias("host"))
    hosts = stored(_reference_pages(own), "reference-pages")
    templates = stored(host_templates(own, hosts), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())
            texts = [main_text(html, set(template or ())) for html, template in pages]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"],
            )

    joined = _with_host(own, templates).select("page_id", "url", "html", "template")
    return joined.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every crawled page and its length in code points."""
    found = extract_main_text(read_table(spark, source_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
