"""Main text of web pages, without what a site repeats on its pages.

Navigation, footers, forms, adverts, comments and the like go by their tag or
name, unless they hold the page's article.  What remains of a site's template shows by repetition: every container
of a page is hashed, and one that recurs under many titles of the same host is
deleted from all its pages.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import new_work_dir, with_row_keys
from barlake.sources.tables import table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Different titles of one host that a container must recur under.  Copies of an
#: article share its title, so they never make their own text a template.
TEMPLATE_TITLES = 5

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<!--.*?(?:-->|(\Z))|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
#: What an open element is: kept, in a form, or left out for another reason.
_KEPT, _FORM, _OUT = range(3)
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "xmp"}
_GONE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
           "sub", "sup", "time", "tt", "u", "var", "img", "wbr"}
_SPACED = {"br", "td", "th"}
_CONTAINERS = {"div", "section", "ul", "ol", "dl", "table", "header", "figure", "details", "center"}
_NAMED_GONE = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb",
               "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer",
               "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
               "popup", "promo", "promotion", "related", "share", "sharing", "sidebar", "signup",
               "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Names of comment sections in any spelling, as reader-comments or commentlist, but not of a commentary.
_COMMENTS = re.compile(r"comment(?!ar|at)")
#: Words that tell whether a page has comments, as in comments-open; they stand on all of it.
_STATES = {"closed", "disabled", "enabled", "has", "hide", "no", "open", "show", "with", "without"}
#: Words that such names are joined with, as in site-footer; has-sidebar and no-comments name a whole page.
_NAMED_WITH = {"area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "global",
               "inner", "item", "items", "links", "list", "main", "post", "posts", "primary", "secondary",
               "section", "site", "slot", "text", "thread", "top", "unit", "x"}


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
              html_col: str = "html") -> DataFrame:
    """The main text of every page.

    Returns one row per row of `pages`: the id, the url, and `text`, the blocks
    of the article in page order, one per line.  White space inside a block is
    one space.  Null, empty and text-free pages give an empty text.  If a page
    marks articles or a main part, only they count, else its body does.  Pages
    without a url form one host.  Every row is a page of its own, whatever its id.

    Pages are parsed once; their blocks are written for the steps that follow.
    """
    kinds = {c: pages.schema[c].dataType.simpleString() for c in (id_col, url_col)}
    parsed = with_row_keys(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                                         F.col(html_col).alias("html"))
              .mapInArrow(_parse_batches, f"id {kinds[id_col]}, url {kinds[url_col]}, title long, "
                          "blocks array<string>, parts array<struct<hash:bigint,first:int,after:int>>"), "row")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:\w+:)?//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    found = parsed.select("row", "title", host.alias("host"), F.explode("parts.hash").alias("hash")).distinct()
    templates = (found.select("host", "hash", "title").distinct().groupBy("host", "hash")
                 .agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_TITLES))
    # Written first, so that Spark knows its size: where few pages hold template, the texts stay unshuffled.
    path = new_work_dir(pages.sparkSession, "templates")
    (found.join(templates, ["host", "hash"]).groupBy("row")
     .agg(F.collect_set("hash").alias("gone")).write.parquet(path))
    gone = pages.sparkSession.read.parquet(path)
    covered = lambda k: F.exists("parts", lambda p: F.array_contains("gone", p["hash"])
                                 & (p["first"] <= k) & (k < p["after"]))
    blocks = F.when(F.col("gone").isNull(), F.col("blocks")).otherwise(
        F.filter("blocks", lambda _, k: ~covered(k)))
    return parsed.join(gone, "row", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.array_join(blocks, "\n").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all `pages` of a table folder, with its length in code points."""
    return main_text(spark.read.parquet(table_path(folder, "pages"))).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _parse_batches(batches):
    for batch in batches:
        rows = [parse_page(html or "") for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["url"], pa.array([r[0] for r in rows], pa.int64()),
             pa.array([r[1] for r in rows], pa.list_(pa.string())),
             pa.array([[dict(zip(("hash", "first", "after"), p)) for p in r[2]] for r in rows],
                      pa.list_(pa.struct([("hash", pa.int64()), ("first", pa.int32()),
                                          ("after", pa.int32())])))],
            names=["id", "url", "title", "blocks", "parts"])


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "replace")


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(_bytes(text), digest_size=8).digest(), "little", signed=True)


def parse_page(html: str) -> tuple[int, list[str], list[tuple[int, int, int]]]:
    """The hash of a page's title, its text blocks, and its containers.

    A container is the hash of its markup and the blocks it holds (the first,
    and the one after its last).

    Articles in an element that is left out are mostly comments or teasers.  If
    the page has no other article and less text besides, they are its own.  A
    form around all text of a page is no form to leave out either.
    """
    page, marked, passed_over = _read_page(html, False)
    if passed_over and not marked:
        other, marked, _ = _read_page(html, True)
        length = lambda found: sum(map(len, found[1]))
        if not page[1] or marked and length(other) > length(page):
            return other
    return page


def _named_gone(names: str) -> bool:
    """Whether one of these class names, ids and roles is that of something to leave out."""
    return any(not _NAMED_GONE.isdisjoint(words) and words <= _NAMED_GONE | _NAMED_WITH
               or _COMMENTS.search(name) and _STATES.isdisjoint(words)
               for name, words in ((name, set(_WORD.findall(name))) for name in names.lower().split()))


def _read_page(html: str, anywhere: bool) -> tuple[tuple, bool, bool]:
    """What `parse_page` returns, whether the page marks main text, and whether any was passed over.

    `anywhere` takes articles in elements that are left out, and forms.
    """
    blocks: list[str] = []
    inside: list[bool] = []
    parts: list[tuple[int, int, int]] = []
    pending: list[str] = []
    # Each open element: tag, whether and why it is left out, whether it is main text, the first block it may hold.
    stack: list[tuple[str, int, bool, int]] = [("", _KEPT, False, 0)]
    # The places in the stack of the open elements of each tag, and of those that end the search for a paragraph.
    opened: defaultdict[str, list[int]] = defaultdict(list)
    bounds = [0]
    # The digest of each open container, which takes in those of the containers inside, and how far it has read.
    digests: list[list] = []
    title, at, passed_over = "", 0, False
    # No tag ends after the last bracket, so none is looked for there; a comment left open takes all that follows.
    stop = html.rfind(">") + 1
    if (start := html.find("<!--", stop)) >= 0:
        html = html[:start]

    def end_block() -> None:
        if pending:
            text = " ".join(unescape("".join(pending)).split())
            pending.clear()
            if text:
                blocks.append(text)
                inside.append(stack[-1][2])

    def close(upto: int, end: int) -> None:
        while len(stack) > upto:
            tag, left_out, _, first = stack[-1]
            if tag not in _INLINE and tag not in _SPACED:
                end_block()
            stack.pop()
            opened[tag].pop()
            if bounds[-1] == len(stack):
                bounds.pop()
            if tag in _CONTAINERS and not left_out:
                digest, read = digests.pop()
                digest.update(_bytes(html[read:end]))
                found = digest.digest()
                if digests:
                    digests[-1][0].update(found)
                    digests[-1][1] = end
                if first < len(blocks):
                    parts.append((int.from_bytes(found, "little", signed=True), first, len(blocks)))

    while True:
        match = _TAG.search(html, at, stop)
        if not stack[-1][1]:
            pending.append(html[at:match.start() if match else len(html)])
        if not match:
            break
        at = match.end() if match[4] is None else len(html)
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if opened[tag]:
                close(opened[tag][-1], at)
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at, stop)
            if tag == "title" and not title:
                title = html[at:end.start() if end else len(html)]
            at = end.end() if end else len(html)
            continue
        if tag in _SPACED and not stack[-1][1]:
            pending.append(" ")
        if tag not in _INLINE and tag not in _SPACED:
            # A new block ends an open paragraph, and a new item the one before it.
            last = max(opened["p"][-1:] + (opened["li"][-1:] if tag == "li" else []), default=0)
            if last and last >= bounds[-1]:
                close(last, match.start())
            end_block()
        if tag in _VOID or match[3].endswith("/") and tag in ("svg", "path"):
            continue
        _, left_out, main, _ = stack[-1]
        in_article = tag in ("form", "article") and bool(opened["article"])
        if tag == "main" or tag == "article" and not in_article and (anywhere or left_out == _FORM):
            left_out = _KEPT
        elif tag == "form" and left_out == _KEPT:
            left_out = _KEPT if anywhere and not in_article else _FORM
        elif tag in _GONE and tag != "form" or tag == "header" and not main:
            left_out = _OUT
        passed_over |= left_out != _KEPT and tag in ("form", "article")
        if left_out != _OUT and (tag not in ("html", "body", "main", "article") or tag == "article" and main):
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(match[3])) if match[3] else ""
            left_out = _OUT if _named_gone(names) else left_out
        opened[tag].append(len(stack))
        if tag in _CONTAINERS or tag in ("article", "main", "li"):
            bounds.append(len(stack))
        if tag in _CONTAINERS and not left_out:
            if digests:
                digests[-1][0].update(_bytes(html[digests[-1][1]:match.start()]))
            digests.append([blake2b(digest_size=8), match.start()])
        stack.append((tag, left_out, main or tag in ("article", "main"), len(blocks)))
    close(1, len(html))
    end_block()
    if any(inside):
        place = [0]
        for keep in inside:
            place.append(place[-1] + keep)
        blocks = [b for b, keep in zip(blocks, inside) if keep]
        parts = [(h, place[f], place[a]) for h, f, a in parts if place[f] < place[a]]
    return (_hash(title or (blocks[0] if blocks else "")), blocks, parts), any(inside), passed_over
