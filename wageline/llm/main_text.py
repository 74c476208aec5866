"""The main text of web pages, by the template that pages of one host share.

Equivalence classes: the tokens of a page are its containers, told apart by
their place, and its lines of text with the containers they stand in. Tokens
that occur equally often on each page of a host form a class. The largest class
that is on nearly all pages, once each and in one order, is the frame of the
template; its tokens cut every page into slots. Other tokens are then told apart
by their slot, and those that nearly all pages have in the same slot are the
template's parts nested there. A line that pages have in different slots is text.
What the template says itself is no article, nor is a container of the template
that is named like a menu or an advert. The rest of the slots is the text: that
inside elements marked as the article if a page has any, else all.

Occurrence vectors are as long as a host has pages, so tokens are compared by a
sum over pages of the count times a random number per page: equal vectors have
equal sums, and sums can be taken in parts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wageline.llm.batches import by_bytes, texts
from wageline.session import run_dir
from wageline.sources.tables import read_table

#: Share of a host's different pages that a template token must be on, and their least number.
FREQUENT, LEAST_PAGES = 0.9, 3
#: Share of a page's text up to which the template may account for it; pages beyond are copies of one article.
MOST_TEMPLATE = 0.5
#: The slot before the first token of the frame.
NO_SLOT = 0
#: How often tokens out of order are taken from a frame before all that are left out of order go.
ORDER_ROUNDS = 8

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|math|iframe|title|textarea)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<end2>/?)(?P<name2>[a-z][a-z0-9-]*)(?P<attributes2>[^>]*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)

#: Elements that end a line of text and may hold others.
CONTAINERS = frozenset("html body main article section div header footer nav aside form table tbody thead tfoot "
                       "tr td th ul ol dl li dd dt figure figcaption blockquote details summary fieldset dialog "
                       "center address head menu".split())
#: Elements that are a line of text of their own.
LINES = frozenset("p h1 h2 h3 h4 h5 h6 pre hr option legend caption".split())
#: Elements that hold no part of an article.
OTHER_PARTS = frozenset("head nav aside footer form fieldset dialog menu".split())
#: Class names, ids and roles that say the same. As a part of a longer name, such a word may also belong to
#: an article (share-price), so it only counts if the host's template has the container.
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer form menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo promoted related search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget widgets".split())


def _token(*parts: str) -> int:
    """A 64-bit name of a container or of a line in one."""
    return int.from_bytes(hashlib.blake2b("\n".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


class Page:
    """Lines of text of a page with the containers they stand in."""

    def __init__(self, html: str):
        #: Containers and lines in page order.
        self.tokens: list[int] = []
        #: Text, its place among the tokens, whether it is in an article, and the places of containers that may be other parts.
        self.lines: list[tuple[str, int, bool, tuple[int, ...]]] = []
        #: Element, path, whether it is no part of an article, in an article, containers that may be other parts.
        self._open: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]
        self._text: list[str] = []
        at = 0
        for match in _MARKUP.finditer(html):
            self._text.append(html[at:match.start()])
            at = match.end()
            name = (match["name"] or match["name2"] or "").lower()
            if name == "br":
                self._text.append(" ")
            elif name in CONTAINERS or name in LINES:
                self._end_line()
                if match["end"] or match["end2"]:
                    self._close(name)
                elif name in CONTAINERS:
                    self._begin(name, match["attributes"] or match["attributes2"] or "")
        self._text.append(html[at:])
        self._end_line()

    def _end_line(self) -> None:
        text = " ".join(unescape("".join(self._text)).split())
        self._text.clear()
        _, path, other, inside, doubtful = self._open[-1]
        if text and not other:
            self.lines.append((text, len(self.tokens), inside, doubtful))
            self.tokens.append(_token(path, text))

    def _begin(self, name: str, attributes: str) -> None:
        values = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)}
        names = {n for k in ("class", "id", "role") for n in values.get(k, "").split()}
        _, path, other, inside, doubtful = self._open[-1]
        path = "/".join(filter(None, (path, ".".join((name, *sorted(names))))))
        other = other or name in OTHER_PARTS or "hidden" in values or (name == "header" and not inside)
        if name not in ("html", "body", "main"):  # those say what else is on the page
            other = other or not OTHER_WORDS.isdisjoint(names)
            if name != "article" and not OTHER_WORDS.isdisjoint(re.findall(r"[a-z0-9]+", " ".join(names))):
                doubtful = (*doubtful, len(self.tokens))
        if not other:
            self.tokens.append(_token(path))
        self._open.append((name, path, other, inside or name in ("article", "main"), doubtful))

    def _close(self, name: str) -> None:
        if any(n == name for n, *_ in self._open):
            while self._open.pop()[0] != name:
                pass

    def places(self) -> dict[int, list[int]]:
        """Where each token is on the page."""
        found: dict[int, list[int]] = {}
        for place, token in enumerate(self.tokens):
            found.setdefault(token, []).append(place)
        return found

    def _template_places(self, template: frozenset[tuple[int, int]]) -> set[int]:
        """The places of tokens that the template has in the slot they are in."""
        found, slot = set(), NO_SLOT
        for place, token in enumerate(self.tokens):
            if (token, token) in template:
                slot = token
            if (token, slot) in template:
                found.add(place)
        return found

    def text(self, template: frozenset[tuple[int, int]] | None) -> str:
        """The text that is not part of the template; without one, names alone tell what is outside the article."""
        if template is None:
            named = {self.tokens[place] for *_, inside, doubtful in self.lines if not inside for place in doubtful}
            fixed = {place for place, token in enumerate(self.tokens) if token in named}
        else:
            fixed = self._template_places(template)
        lines = [line for line in self.lines if fixed.isdisjoint(line[3])]
        if any(inside for _, _, inside, _ in lines):
            lines = [line for line in lines if line[2]]
        own = [text for text, place, _, _ in lines if place not in fixed]
        if sum(map(len, own)) < (1 - MOST_TEMPLATE) * sum(len(line[0]) for line in lines):
            own = [line[0] for line in lines]
        return "\n\n".join(own)


def _tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "html"):
        found = [Page(html).places() for html in texts(batch, "html")]
        page = pa.array(np.repeat(np.arange(len(found)), list(map(len, found))))
        yield pa.RecordBatch.from_arrays(
            [batch.column("host").take(page), batch.column("page").take(page), pa.array([t for places in found for t in places], pa.int64()),
             pa.array([at for places in found for at in places.values()], pa.list_(pa.int32()))],
            names=["host", "page", "token", "places"])


def host_of(url: str) -> F.Column:
    """The host of an address, empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def _in_order(tokens: DataFrame, frame: DataFrame, folder: str) -> DataFrame:
    """Those (host, token) of a class that come in one order on all pages.

    A token that wanders changes the ranks of the others by less than its own, so the widest go first.
    """
    for n in range(ORDER_ROUNDS):
        rank = F.row_number().over(Window.partitionBy("host", "page").orderBy(F.col("places")[0]))
        (tokens.join(frame, ["host", "token"]).withColumn("rank", rank)
         .groupBy("host", "token").agg((F.max("rank") - F.min("rank")).alias("spread")).write.parquet(f"{folder}/{n}"))
        ranked = tokens.sparkSession.read.parquet(f"{folder}/{n}")
        if ranked.where("spread > 0").isEmpty():
            break
        widest = ranked.groupBy("host").agg(F.max("spread").alias("widest"))
        frame = ranked.join(widest, "host").where("spread = 0 or 2 * spread <= widest").select("host", "token")
    return ranked.where("spread = 0").select("host", "token")


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the tokens of each host's template, each with its slot; hosts with too few pages to have one are absent.

    A slot is named by the token of the frame that begins it, which is in its own slot.
    """
    spark = pages.sparkSession
    folder = run_dir(spark, "templates")
    # Copies of a page say nothing new about a template, so pages are known by their content.
    rows = pages.select(host_of("url").alias("host"), F.xxhash64("html").alias("page"), "html")
    rows.mapInArrow(_tokens, "host string, page long, token long, places array<int>").distinct().write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    host_pages = rows.groupBy("host").agg(F.count_distinct("page").alias("host_pages")).where(F.col("host_pages") >= LEAST_PAGES)
    on_most_pages = F.col("n_pages") >= F.col("host_pages") * FREQUENT
    number = F.pmod("page", F.lit(1 << 40)).cast("decimal(38,0)")
    # Tokens of one class have one vector, so a class is on as many pages as any of them.
    classes = (tokens.groupBy("host", "token")
               .agg(F.sum(number * F.size("places")).alias("vector"), F.count(F.lit(1)).alias("n_pages"), F.max(F.size("places")).alias("most"))
               .where(F.col("n_pages") >= LEAST_PAGES).join(host_pages, "host").where(on_most_pages))
    largest = (classes.where("most = 1").groupBy("host", "vector").agg(F.count(F.lit(1)).alias("n"), F.max("n_pages").alias("n_pages"))
               .groupBy("host").agg(F.max_by("vector", F.struct("n", "n_pages", "vector")).alias("frame")))
    # Tokens of the class that change places with others do not frame anything, but may be parts of a slot.
    frame = _in_order(tokens, classes.join(largest, "host").where("vector = frame").select("host", "token"), f"{folder}/frame")
    placed = (tokens.join(classes.select("host", "token", "host_pages"), ["host", "token"])
              .join(frame.withColumn("begins", F.col("token")), ["host", "token"], "left")
              .select("host", "page", "token", "host_pages", "begins", F.explode("places").alias("place")))
    in_page = Window.partitionBy("host", "page").orderBy("place")
    slot = F.coalesce(F.last("begins", ignorenulls=True).over(in_page), F.lit(NO_SLOT))
    template = (placed.withColumn("slot", slot)
                .select("host", "page", "token", "slot", "host_pages").distinct()
                .groupBy("host", "token", "slot", "host_pages").agg(F.count(F.lit(1)).alias("n_pages")).where(on_most_pages)
                .groupBy("host").agg(F.collect_list(F.struct("token", "slot")).alias("template")))
    return host_pages.join(template, "host", "left").select(
        "host", F.coalesce("template", F.array().cast("array<struct<token:bigint,slot:bigint>>")).alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    Blocks of the article stand in page order with an empty line between; white
    space inside a block is one space. A host with fewer than ``LEAST_PAGES``
    different pages has no template; only elements and names tell there what is
    a menu, an advert and the like. Null and empty html gives an empty text;
    pages without a host share one template. Repeated rows stay repeated, and
    only page_id, url and html are read.
    """
    spark = pages.sparkSession
    folder = run_dir(spark, "templates")
    host_templates(pages).write.parquet(folder)
    rows = pages.select("page_id", "url", "html", host_of("url").alias("host")) \
        .join(spark.read.parquet(folder), "host", "left").select("page_id", "url", "html", "template")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "html"):
            found = [Page(html).text(None if template is None else frozenset((t["token"], t["slot"]) for t in template)) for html, template in
                     zip(texts(batch, "html"), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
                 pa.array([len(t) for t in found], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def main_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))
