"""Main text of web pages by wrappers inferred from pages of the same host.

A page is read as a stream of tokens: opening and closing tags, and text. Its layout is a
union-free expression over such tokens: a sequence of tags, text slots, optional parts
``( )?`` and repeated parts ``( )+``. A repeated run of equal parts within a page becomes
a repeated part. The layouts of a host's pages are then aligned one after another: where
they agree the expression stays, a tag run that only one of them has becomes optional, and
differing text becomes a slot. The result is the host's wrapper.

The wrapper says which text belongs to the host and which to the article. Of the elements marked as
articles, those count whose text changes from page to page. Text that stands unchanged in the same
place of several pages is left out, however long it is and however many blocks it has. Inside an article
it must stand in parts that never change, in an article that otherwise changes, because copies of
a text and common phrases are no host's text. So is text inside parts whose tags mark them as menus, headers, footers,
sidebars, notices, adverts, forms, scripts or comments. What remains in the text slots is the main text.

Layouts are small next to pages, and equal ones count once before they are shuffled. They are merged in
two steps, first in shares of a host and then for the whole host, so a host that
holds a third of all pages is no single task's work.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.functions.shipping import ship_package
from prospecta.sources.sinks import materialize

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|$)", re.S)
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp", "noembed", "noframes"}
#: Elements that never hold an article's text.
ASIDE = {
    "nav", "header", "footer", "aside", "form", "head", "button", "select", "menu", "dialog", "svg", "math", "canvas",
    "object", "audio", "video", "figcaption", "input", "label", "fieldset",
} | RAW
#: Words in a class, id or role that mark such parts.
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "sponsor", "sponsored", "promo", "promoted", "nav", "navbar",
    "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "sidebar", "aside", "widget",
    "related", "recommended", "comment", "comments", "reply", "replies", "disqus", "cookie", "cookies", "consent",
    "notice", "notices", "alert", "popup", "modal", "newsletter", "subscribe", "signup", "login", "search", "share",
    "sharing", "social", "toolbar", "pagination", "pager", "contentinfo", "complementary", "form",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: An open element that the next one of its kind ends.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
BLOCKS_END_P = {"article", "div", "footer", "h1", "h2", "h3", "h4", "h5", "h6", "header", "main", "nav", "ol", "section", "table", "ul", "form", "aside", "blockquote", "pre"}
SHARES = 32
#: Longer texts are known by their digest.
SHORT_TEXT = 32
ARTICLE = re.compile(r"(?:^|/)article(?:\.[^/]*)?(?=/|$)")
MAIN = re.compile(r"(?:^|/)main(?:\.[^/]*)?(?=/|$)")
TITLE = re.compile(r"/h1(?:\.[^/]*)?$")
TEXT = "#text"


def text_blocks(html: str) -> Iterator[tuple[str, bool, str]]:
    """``(place, aside, text)`` of each text block in order.

    The place is the path of open block elements with their labels. A block ends where a
    block element begins or ends; inline elements and line breaks don't end it.
    """
    stack: list[tuple[str, str, bool]] = []
    parts: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, bool, str]]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield "/".join(s[1] for s in stack if s[0] not in INLINE), bool(stack) and stack[-1][2], text

    while match := TOKEN.search(html, at):
        parts.append(html[at : match.start()])
        at = match.end()
        closing, name, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not name:
            continue
        if name == "br" or (name in VOID and name in INLINE):
            parts.append(" ")
            continue
        labels = {w for m in LABEL.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()) if w}
        marked = name in ASIDE or (name not in ("html", "body", "article", "main") and not labels.isdisjoint(ASIDE_WORDS))
        if name in INLINE and not marked and not (closing and any(s[0] == name and s[2] for s in stack)):
            continue
        yield from block()
        if closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name not in VOID:
            ends = SELF_CLOSING.get(name, set()) | ({"p"} if name in BLOCKS_END_P else set())
            if stack and stack[-1][0] in ends:
                stack.pop()
            label = name + "".join(f".{w}" for w in sorted(labels))
            stack.append((name, label, marked or (bool(stack) and stack[-1][2])))
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
                stack.pop()
    parts.append(html[at:])
    yield from block()


def fold(items: list) -> list:
    """Turn runs of adjacent parts of one shape, longest parts last, into repeated parts ``["+", part]``."""
    shapes = list(map(_shape, items))
    for width in range(1, 9):
        out: list = []
        out_shapes: list[str] = []
        at = 0
        while at < len(items):
            shape = shapes[at : at + width]
            end = at + width
            while len(shape) == width and shapes[end : end + width] == shape:
                end += width
            if end > at + width:
                part = [_join(items[i:end:width]) for i in range(at, at + width)]
                out.append(part[0] if width == 1 and part[0][0] == "+" else ["+", part])
                out_shapes.append(_shape(out[-1]))
                at = end
            else:
                out.append(items[at])
                out_shapes.append(shapes[at])
                at += 1
        items, shapes = out, out_shapes
    return items


def _join(run: list) -> list:
    """One part for a run of parts of one shape, with the texts of all."""
    first = run[0]
    if first[0] == TEXT:
        return [*first[:3], [text for x in run for text in x[3]], min(x[4] for x in run), sum(x[5] for x in run)]
    return [first[0], [_join(list(parts)) for parts in zip(*(x[1] for x in run))]]


def text_key(text: str) -> str:
    """What stands for a text in a wrapper."""
    return text if len(text) <= SHORT_TEXT else hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=12).hexdigest()


def layout(html: str) -> list:
    """A page's own expression: its blocks by place, with their text, and repeated parts.

    A block is ``[TEXT, place, aside, texts, pages, changing]``: the keys of the texts that all its pages
    have there, on how many pages it stands, and how many more texts a page has there.
    """
    return fold([[TEXT, place, aside, [] if aside else [text_key(text)], 1, 0] for place, aside, text in text_blocks(html)])


def _shape(item: list) -> str:
    """What must agree for two parts to be aligned: everything but the text."""
    if item[0] == TEXT:
        return f"{item[1]} {item[2]}"
    return item[0] + "(" + ",".join(map(_shape, item[1])) + ")"


def _bare(item: list) -> str:
    """The shape without the signs for optional and repeated parts."""
    return _shape(item) if item[0] == TEXT else ",".join(map(_bare, item[1]))


def align(left: list, right: list) -> list:
    """One expression for the pages of both: agreeing parts, slots, optional and repeated parts."""
    out: list = []
    matcher = SequenceMatcher(None, list(map(_bare, left)), list(map(_bare, right)), autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            out += [_merge(x, y) for x, y in zip(left[a:b], right[c:d])]
        else:
            out += [x if x[0] == "?" else ["?", [x]] for x in [*left[a:b], *right[c:d]]]
    return fold(out)


def _merge(x: list, y: list) -> list:
    if x[0] == TEXT and y[0] == TEXT:
        common = x[3] if x[3] == y[3] else [text for text in x[3] if text in set(y[3])]
        return [*x[:3], common, x[4] + y[4], max(len(x[3]) + x[5], len(y[3]) + y[5]) - len(common)]
    if x[0] == TEXT or y[0] == TEXT:  # a part that one of them repeats or leaves out
        whole, single = (y, x) if x[0] == TEXT else (x, y)
        return [whole[0], align(whole[1], [single])]
    return ["+" if "+" in (x[0], y[0]) else "?", align(x[1], y[1])]


def _texts(wrapper: list) -> Iterator[list]:
    """All blocks of a wrapper that are no marked parts."""
    for item in wrapper:
        if item[0] != TEXT:
            yield from _texts(item[1])
        elif not item[2]:
            yield item


def article_of(place: str) -> str | None:
    """The path of the outermost article element around a place, or else of the page's main part."""
    found = ARTICLE.search(place) or MAIN.search(place)
    return place[: found.end()] if found else None


def article_places(wrapper: list) -> list[str]:
    """The article elements whose text changes from page to page; main parts where there are none."""
    found = sorted({article for item in _texts(wrapper) if item[5] and (article := article_of(item[1]))})
    return [place for place in found if ARTICLE.search(place)] or found


def template_texts(wrapper: list) -> list[list[str]]:
    """Place and text key of the blocks that two or more pages of the host share."""
    found = []
    inside: dict[str, list[list]] = {}
    for item in _texts(wrapper):
        article = article_of(item[1])
        if article:
            inside.setdefault(article, []).append(item)
        elif item[4] > 1:
            found += [[item[1], text] for text in item[3]]
    for items in inside.values():
        shared = [item for item in items if item[4] > 1]
        # Pages that have more in common than not hold copies of one article.
        if sum(len(item[3]) for item in shared) < sum(item[5] for item in shared):
            fixed = (item for item in shared if not item[5] and not TITLE.search(item[1]))
            found += [[item[1], text] for item in fixed for text in item[3]]
    return found


def host_of(url: Column | str) -> Column:
    """The lower-case host of a URL; an empty one where there is none."""
    return F.lower(F.coalesce(F.try_parse_url(url, F.lit("HOST")), F.lit("")))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``n_pages`` and ``wrapper`` (as JSON) from ``host`` and ``html``."""
    ship_package()

    def layouts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((json.dumps(layout(v.as_py() or "")) for v in batch), type=pa.string())

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows arrive sorted by group; only one wrapper is held at a time.
        group, pages_seen, wrapper = None, 0, None
        for batch in batches:
            for host, share, n, text in zip(batch["host"], batch["share"], batch["n_pages"], batch["wrapper"]):
                if (host, share) != group:
                    if group is not None:
                        yield pd.DataFrame([(*group, pages_seen, json.dumps(wrapper))], columns=list(batch.columns))
                    group, pages_seen, wrapper = (host, share), 0, None
                one = json.loads(text)
                wrapper = one if wrapper is None else align(wrapper, one)
                pages_seen += n
        if group is not None:
            yield pd.DataFrame([(*group, pages_seen, json.dumps(wrapper))], columns=["host", "share", "n_pages", "wrapper"])

    schema = "host string, share int, n_pages long, wrapper string"
    own = pages.select("host", F.arrow_udf(layouts, "string")("html").alias("wrapper"))
    # Equal layouts count once: copies of one page don't show what a host's pages share.
    own = own.distinct().withColumn("n_pages", F.lit(1).cast("long"))
    own = own.select("host", F.pmod(F.xxhash64("wrapper"), F.lit(SHARES)).cast("int").alias("share"), "n_pages", "wrapper")
    shares = own.repartition("host", "share").sortWithinPartitions("host", "share", "wrapper").mapInPandas(merge, schema)
    whole = shares.withColumn("share", F.lit(0)).repartition("host").sortWithinPartitions("host", "wrapper")
    return materialize(whole.mapInPandas(merge, schema).drop("share"), "wrappers")


def main_text(html: str, shared: set[tuple[str, str]], articles: Collection[str] = ()) -> str:
    """The text slots of a page that belong to the article, as blocks joined by an empty line.

    ``shared`` has place and key of the host's own texts, ``articles`` the elements that hold its articles.
    A page without text in those has another layout, so that its own marks count.
    """
    blocks = [(p, t) for p, aside, t in text_blocks(html) if not aside]
    chosen = [b for b in blocks if article_of(b[0]) in articles]
    chosen = chosen or [b for b in blocks if ARTICLE.search(b[0])] or blocks
    return "\n\n".join(text for place, text in chosen if (place, text_key(text)) not in shared)


def extract_articles(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """One row for each row of ``pages`` with the ``text`` of its article.

    White space within a block becomes one space; blocks are joined by two line breaks.
    ``n_chars`` counts characters. Null and empty pages have an empty text. Pages without a
    host are taken as one host's. A host with a single page has no shared text to learn from,
    so only the marks of its parts count.
    """
    ship_package()
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), host_of(url_column).alias("host"),
        F.coalesce(F.col(html_column), F.lit("")).alias("html"),
    )

    def learn(wrapper: str) -> str:
        parts = json.loads(wrapper)
        return json.dumps([template_texts(parts), article_places(parts)])

    known = infer_wrappers(rows).where("n_pages > 1").select("host", F.udf(learn, "string")("wrapper").alias("learned"))

    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        last, shared, articles = None, set(), []
        for htmls, learned in batches:
            out = []
            for html, found in zip(htmls, learned):
                found = found.as_py()
                if found != last:
                    texts, articles = json.loads(found or "[[], []]")
                    last, shared = found, {tuple(t) for t in texts}
                out.append(main_text(html.as_py(), shared, articles))
            yield pa.array(out, type=pa.string())

    text = F.arrow_udf(extract, "string")("html", "learned")
    found = rows.join(known, "host", "left").select(F.col("id").alias(id_column), F.col("url").alias(url_column), text.alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
