"""Extract the main text of web pages by wrapper induction.

Pages of one host share a template. The document trees of a few different pages
of each host are aligned by simple tree matching, where siblings of one name are one
slot. Slots whose text does not change there are proposed as template, and stay so if
their text is the same on all pages of the host; slots whose text varies hold content.
The wrapper found for a host is then applied to all its pages. Within an article a
constant heading is content too, unless what it heads is template. Menus, adverts and
the like may vary as well, so elements that are named for such parts and, outside
articles, lists of nothing but links are not content, unless they enclose an article.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitrating.llm.shared import join_measured, materialised

# The number of different pages of each host that a wrapper is proposed from.
SAMPLE_PAGES = 6

# Elements that never hold main text.
SKIPPED = set(
    "head script style noscript template iframe object svg canvas nav aside footer form button select textarea "
    "input dialog menu audio video".split()
)
# Classes, ids and roles of parts around the main text.
NAMED_PARTS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disqus footer menu nav navbar navigation newsletter notice popup promo related search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside these in a name, as in "comment-list", "site-footer" or "related-posts". A name with any
# other word says something else: "no-sidebar" is not a sidebar.
BESIDE_PARTS = set(
    "area articles bar block box buttons container entry feed form group items links list main page panel post posts reader "
    "section signup site stories thread top user widgets wrap wrapper".split()
)
# Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose id is often made from their heading, as in <section id="search">, and so says nothing of their kind.
HEADED = set("section h1 h2 h3 h4 h5 h6".split())
# Elements that name what stands beside or below them.
LABELS = set("h1 h2 h3 h4 h5 h6 caption dt figcaption legend summary th thead".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe".split())
# An open element that the start of another one ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
ENDED_BY |= {"option": {"option"}, "p": BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption"}}
HOLDERS = {"ul", "ol", "dl", "table", "div", "section", "article", "blockquote", "body"}

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>",
    re.S,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Node:
    """An element: its name with classes, and its child nodes and texts in order.

    One that ``encloses`` an article or main element is never left out.
    """

    tag: str
    name: str = ""
    skipped: bool = False
    encloses: bool = False
    parts: list[Node | str] = field(default_factory=list)


@lru_cache(maxsize=100_000)
def names_part(name: str) -> bool:
    words = set(re.split("[-_]+", name))
    return not words.isdisjoint(NAMED_PARTS) and words <= NAMED_PARTS | BESIDE_PARTS


def _opened(tag: str, attributes: str) -> Node:
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if "=" in attributes else {}
    names = {name for kind, value in found.items() if kind != "id" or tag not in HEADED for name in value.lower().split()}
    skipped = tag in SKIPPED or tag not in ("html", "body", "article", "main") and any(map(names_part, names))
    return Node(tag, ".".join([tag, *found.get("class", "").split()]), skipped)


def parse(source: str) -> Node:
    """The tree of a page. Missing end tags are supplied, and stray ones are ignored."""
    root = Node("html", "html")
    stack, at = [root], 0
    for found in iter(lambda: TAG.search(source, at), None):
        if found.start() > at:
            stack[-1].parts.append(source[at : found.start()])
        at = found.end()
        tag, closing = (found[2] or found[5] or "").lower(), found[1] or found[4]
        if not tag or tag == "html":
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        for i in range(len(stack) - 1, 0, -1):
            if tag in ENDED_BY.get(stack[i].tag, ()):
                del stack[i:]
                break
            if stack[i].tag in HOLDERS:
                break
        node = _opened(tag, found[3] or found[6] or "")
        stack[-1].parts.append(node)
        if tag in ("article", "main") and all(outer.tag != "template" for outer in stack):
            for outer in stack:
                outer.skipped, outer.encloses = False, True
        if tag in RAW:
            end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(source, at)
            node.parts.append(source[at : end.start() if end else len(source)])
            at = end.end() if end else len(source)
        elif tag not in VOID:
            stack.append(node)
    stack[-1].parts.append(source[at:])
    return root


def slot(above: int, name: str) -> int:
    """The number of the slot that nodes called ``name`` have within slot ``above``; 0 is above the page."""
    return xxhash.xxh64_intdigest(name, above) >> 1


def only_links(items: Node) -> bool:
    """Whether a list has three items or more and no word outside links."""
    if sum(isinstance(part, Node) for part in items.parts) < 3:
        return False
    waiting: list[Node | str] = list(items.parts)
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            if any(map(str.isalnum, html.unescape(part))):
                return False
        elif part.tag != "a":
            waiting += part.parts
    return True


def content(node: Node, place: int, template: frozenset[int], inside: bool) -> Iterator[tuple[Node | str, int | None]]:
    """The parts of ``node`` that are not template, last first, with their slots.

    Inside an article only whole blocks go: a link or a bold word that is always the
    same is part of a sentence. A label goes only with what follows it. One that stays
    does so with all it holds, and has no slot.
    """
    follower_gone = False
    for part in reversed(node.parts):
        if isinstance(part, str):
            follower_gone = follower_gone and not part.strip()
            yield part, 0
        elif not part.skipped:
            own = slot(place, part.name)
            gone = own in template and (not inside or (follower_gone if part.tag in LABELS else part.tag in BLOCKS))
            follower_gone = gone and part.tag not in LABELS
            if not gone:
                yield part, None if inside and part.tag in LABELS else own


def blocks(node: Node, template: frozenset[int] = frozenset(), inside: bool = False) -> list[str]:
    """Texts of the blocks under ``node`` in page order, without skipped elements and template slots.

    Headers count only ``inside`` an article or main element, and so do lists of links.
    """
    done, line = [], []

    def end() -> None:
        if text := " ".join(html.unescape("".join(line)).split()):
            done.append(text)
        line.clear()

    # A stack of its own, so that no depth of nesting is too deep.
    waiting: list[tuple[Node | str | None, int | None, bool]] = [(node, slot(0, node.name), inside)]
    while waiting:
        part, place, inside = waiting.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.skipped and (inside or part.encloses or part.tag != "header" and not (part.tag in ("ul", "ol") and only_links(part))):
            inside = inside or part.tag in ("article", "main")
            if part.tag in BLOCKS:
                end()
                waiting.append((None, 0, False))
            if template and place is not None:
                waiting.extend((child, own, inside) for child, own in content(part, place, template, inside))
            else:
                waiting.extend((child, None, inside) for child in reversed(part.parts))
    end()
    return done


@dataclass
class Outline:
    """The words of a page, where in them the nodes of each slot lie, and the slots within each slot, in page order."""

    words: list[str] = field(default_factory=list)
    spans: dict[int, list[tuple[int, int]]] = field(default_factory=dict)
    within: dict[int, list[int]] = field(default_factory=lambda: {0: []})

    def texts(self, place: int) -> list[list[str]]:
        return [self.words[start:end] for start, end in self.spans[place]]


def outline(page: Node) -> Outline:
    found = Outline()
    waiting: list[tuple[Node | str, int, int | None]] = [(page, 0, None)]
    while waiting:
        part, place, start = waiting.pop()
        if isinstance(part, str):
            found.words += html.unescape(part).split()
        elif start is not None:
            found.spans[place].append((start, len(found.words)))
        elif not part.skipped:
            own = slot(place, part.name)
            if own not in found.spans:
                found.spans[own], found.within[own] = [], []
                found.within[place].append(own)
            waiting.append((part, own, len(found.words)))
            waiting.extend((child, own, None) for child in reversed(part.parts))
    return found


def heaviest_in_order(items: list[tuple[int, int, int]]) -> tuple[int, list[int]]:
    """Of (place, weight, name) the names with rising places and the largest total weight, and that weight."""
    places, totals, chains = [-1], [0], [None]
    for place, weight, name in items:
        at = bisect_left(places, place)
        total, chain = totals[at - 1] + weight, (name, chains[at - 1])
        end = at
        while end < len(places) and totals[end] <= total:
            end += 1
        places[at:end], totals[at:end], chains[at:end] = [place], [total], [chain]
    names, chain = [], chains[-1]
    while chain:
        names.append(chain[0])
        chain = chain[1]
    return totals[-1], names


def aligned(first: Outline, second: Outline) -> set[int]:
    """Simple tree matching: the largest set of slots that two pages share, in the same order within each slot."""
    sizes: dict[int, int] = {}
    pairs: dict[int, list[int]] = {}
    for place in reversed(first.within):
        if place in second.within:
            order = {own: n for n, own in enumerate(second.within[place])}
            shared = [(order[own], sizes[own], own) for own in first.within[place] if own in order]
            size, pairs[place] = heaviest_in_order(shared)
            sizes[place] = size + 1
    matched, waiting = set(), [0]
    while waiting:
        inner = pairs[waiting.pop()]
        matched.update(inner)
        waiting += inner
    return matched


def induce(pages: list[str]) -> list[int]:
    """Slots of the template: those on every sampled page whose text is the same on all of them.

    Pages with equal texts show no difference, so they count once. Fewer than
    three different pages prove nothing, and the template is then empty.
    """
    pages = list({" ".join(page.words): page for page in map(outline, map(parse, pages))}.values())
    if len(pages) < 3:
        return []
    same = {place for place in pages[0].spans if any(pages[0].texts(place))}
    for other in pages[1:]:
        same &= aligned(pages[0], other)
        same = {place for place in same if pages[0].texts(place) == other.texts(place)}
    return sorted(same)


def text_hash(texts: list) -> int:
    return xxhash.xxh64_intdigest(repr(texts).encode("utf-8", "surrogatepass")) - (1 << 63)


def slot_hashes(page: Node, places: list[int]) -> list[int | None]:
    """For each of ``places`` a hash of the texts that ``page`` has there, or None if it has no such slot."""
    found = outline(page)
    return [text_hash(found.texts(place)) if place in found.spans else None for place in places]


def host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main ``text`` of every row of ``pages``, with its length ``n_chars``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks in page order. A null or empty
    html gives an empty text. Pages without a host share one template, as do
    those of a host. Within an article or main element only whole blocks are taken for template,
    and headings and other labels only together with what follows them.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host().alias("__host"))

    # A few pages per host that differ in text, so copies don't crowd out others. Only hashes are ranked.
    page, words = F.xxhash64("html").alias("page"), F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1|<[^>]*+>", "")
    texts = rows.select("__host", page, F.xxhash64(words).alias("digest")).groupBy("__host", "digest").agg(F.min("page").alias("page"))
    place = F.expr("row_number() over (partition by __host order by digest)")
    chosen = texts.withColumn("n", place).filter(F.col("n") <= SAMPLE_PAGES).select("__host", "page")
    sample = join_measured(rows.select("__host", "html", page), chosen, ["__host", "page"], "left_semi")
    sample = sample.groupBy("__host", "page").agg(F.min("html").alias("html"))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"__host": group["__host"].iloc[:1], "template": [induce(list(group.sort_values("page")["html"]))]})

    proposed = sample.groupBy("__host").applyInPandas(learn, "__host string, template array<bigint>")
    proposed = materialised(proposed.filter("size(template) > 0"))

    @F.pandas_udf("array<bigint>")
    def slots(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for sources, templates in batches:
            yield pd.Series([slot_hashes(parse(s), list(t)) for s, t in zip(sources, templates, strict=True)], dtype=object)

    # A proposed slot is template only if no page of the host has another text there.
    seen = join_measured(rows.select("__host", "html"), proposed, ["__host"], "inner")
    seen = seen.select("__host", F.posexplode(slots("html", "template")).alias("n", "hash"))
    same = seen.groupBy("__host", "n").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).filter("low = high")
    wrappers = proposed.select("__host", F.posexplode("template").alias("n", "slot")).join(same, ["__host", "n"])
    wrappers = wrappers.groupBy("__host").agg(F.collect_list("slot").alias("template"))
    rows = join_measured(rows, wrappers, ["__host"], "left")

    @F.pandas_udf("string")
    def main_text(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for sources, templates in columns:
            known = (frozenset(()) if t is None else frozenset(t) for t in templates)
            yield pd.Series(["\n".join(blocks(parse(s), t)) for s, t in zip(sources, known, strict=True)], dtype=object)

    texts = rows.select("page_id", "url", main_text("html", "template").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
