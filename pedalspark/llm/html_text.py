"""Main text of web pages by wrappers inferred for each host.

Pages of one host come from a few templates. Their tag streams are aligned one after the other into a
union-free regular expression: what repeats becomes a group ``(...)+``, what some pages lack becomes
``...?``, and text becomes a slot ``#``. The wrapper also tells which element holds the host's running
text. Every page is then matched with its host's wrapper: a slot that holds the same text on most pages
belongs to the frame, as do elements for navigation, advertisements and the like.

Each task folds its own pages into one wrapper per host, so a host with most of the pages costs no
more than one small row from each task when wrappers are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalspark.llm.url_rules import host_of
from pedalspark.session import run_dir

#: A comment, an element whose content is no markup, a tag, or text.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*>"
    r"|[^<]+|<",
    re.IGNORECASE | re.DOTALL,
)

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that frame an article.
FRAME = frozenset("head nav footer aside form button select menu dialog".split())

#: Words in a class, id or role that mark such parts where the element doesn't tell.
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies consent disqus footer masthead menu nav navbar "
    "navigation newsletter notice notices popup promo promoted promotion related respond replies "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in a compound name, such as ``site-footer`` or ``share-buttons``. Any other
#: word gives the name a meaning of its own: ``share-price`` and ``related-work`` belong to a text.
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box buttons column container content form global group header holder icons inner "
    "item items left links list main outer page panel post posts right section site slot thread title top unit "
    "wrap wrapper".split()
)
ATTRIBUTE = re.compile(r"([^\s\"'<>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

#: Elements that a following sibling closes when their own end tag is missing.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
#: Different pages that must have a text in the same slot before it can belong to the frame.
REPEATS = 3
#: Parts of a wrapper. Pages that share little would let it grow without end; where it has no slot for a text, the
#: elements around the text take the slot's place.
WIDEST = 1000
REPEATED = re.compile(r"((?:<[^>]*>){1,12}?)\1+")


@dataclass
class Block:
    """Text between two block tags, the labels of the elements around it, outermost first, and its place
    in the tag stream."""

    text: str
    within: tuple[str, ...]
    place: int


@dataclass
class Page:
    """A page's blocks outside its frame, and its tag stream."""

    blocks: list[Block] = field(default_factory=list)
    stream: list[str] = field(default_factory=list)


@lru_cache(maxsize=10_000)
def names_frame(name: str) -> bool:
    """Whether a class, id or role names a part of the frame: by itself or with words for layout only."""
    words = {word for word in re.split(r"[_-]+", name) if word and not word.isdigit()}
    return bool(words & FRAME_WORDS) and words <= FRAME_WORDS | LAYOUT_WORDS


def _attributes(source: str, in_article: bool) -> tuple[str, bool]:
    """The first class name, and whether the attributes mark a part of the frame or a part that isn't shown.

    Inside an article, an id is the name of a section that links lead to and marks nothing.
    """
    first, marked = "", False
    for name, *values in ATTRIBUTE.findall(source or ""):
        name, value = name.lower(), "".join(values)
        if name == "hidden":
            marked = True
        elif name == "style":
            marked = marked or bool(NOT_SHOWN.search(value))
        elif name in ("class", "id", "role"):
            names = value.lower().split()
            if name == "class" and names:
                first = names[0]
            marked = marked or not (in_article and name == "id") and any(map(names_frame, names))
    return first, marked


def _outside_marked(
    blocks: list[tuple[Block, tuple[int, ...]]], articles: dict[int, tuple[int, ...]]
) -> list[Block]:
    """Blocks that lie in no element that its attributes mark as frame.

    Blocks and articles come with the numbers of the marked elements and articles around them; those of
    articles are negative. Names such as ``content-sidebar-wrap`` also stand on elements around the text, so
    a mark doesn't count on an element that holds most of the page's text or its longest article.
    """
    held: dict[int, int] = {}
    for block, around in blocks:
        for part in around:
            held[part] = held.get(part, 0) + len(block.text)
    total = sum(len(block.text) for block, _ in blocks)
    spared = {part for part, size in held.items() if 2 * size > total} | articles.keys()
    spared.update(articles[max(articles, key=lambda part: held.get(part, 0))] if articles else ())
    return [block for block, around in blocks if spared.issuperset(around)]


def read_page(html: str | None) -> Page:
    """Blocks and tag stream of a page, however its markup is nested or left open."""
    page, text = Page(), []
    # Name, label, whether inside the frame, and the numbers of marked elements and articles around.
    open_tags: list[tuple[str, str, bool, tuple[int, ...]]] = []
    blocks: list[tuple[Block, tuple[int, ...]]] = []
    articles: dict[int, tuple[int, ...]] = {}
    aside: list[tuple[str, int]] = []  # open inline parts of the frame, and where their text begins

    def end_block() -> None:
        if aside:
            del text[aside[0][1] :]
            aside.clear()
        if text:
            words = unescape("".join(text)).split()
            text.clear()
            if words:
                page.stream.append("<#>")
                if not (open_tags and open_tags[-1][2]):
                    around = open_tags[-1][3] if open_tags else ()
                    within = tuple(t[1] for t in open_tags)
                    blocks.append((Block(" ".join(words), within, len(page.stream) - 1), around))

    def close(names: set[str], stop: frozenset[str] = frozenset()) -> None:
        for at in range(len(open_tags) - 1, -1, -1):
            if open_tags[at][0] in names:
                del open_tags[at:]
                return
            if open_tags[at][0] in stop:
                return

    for match in MARKUP.finditer(html or ""):
        raw, closing, name = match[0], match[2], (match[3] or "").lower()
        if not name:
            if raw[0] != "<" or raw == "<":
                text.append(raw)
            elif match[1]:
                end_block()
            continue
        in_article = any(t[0] in ("article", "main") for t in open_tags)
        label, marked = _attributes(match[4], in_article) if not closing else ("", False)
        # Highlighted code has class names of its own, such as "comment".
        in_sample = any(t[0] == "pre" for t in open_tags)
        if name in INLINE:
            if name == "br":
                text.append(" ")
            elif closing and aside and aside[-1][0] == name:
                del text[aside.pop()[1] :]
            elif not closing and name not in VOID and (marked and not in_sample or aside):
                aside.append((name, len(text)))
            continue
        end_block()
        if closing:
            close({name})
            continue
        if open_tags and open_tags[-1][0] == "p":
            open_tags.pop()
        close(CLOSED_BY.get(name, set()), frozenset(("ul", "ol", "dl", "table", "select")))
        label = f"{name}.{label}" if label else name
        page.stream.append(f"<{label}>")
        if name not in VOID:
            in_article = any(t[0] in ("article", "main") for t in open_tags)
            framed = name in FRAME or name == "header" and not in_article
            marked = marked or label.endswith("header") and not in_article
            inside, around = open_tags[-1][2:] if open_tags else (False, ())
            if marked and name not in ("html", "body"):
                around = (*around, len(page.stream))
            if name in ("article", "main"):
                articles[-len(page.stream)] = around
                around = (*around, -len(page.stream))
            open_tags.append((name, label, framed or inside, around))
    end_block()
    page.blocks = _outside_marked(blocks, articles)
    return page


def pattern_of(stream: list[str]) -> str:
    """A tag stream with its repeated stretches as groups."""
    return REPEATED.sub(r"(\1)+", "".join(stream))


def _nodes(wrapper: str) -> list[str]:
    """Tags, slots and groups of a wrapper, with their marks for optional parts."""
    return re.findall(r"(?:\([^()]*\)\+|<[^>]*>)\??", wrapper)


def _grouped(pattern: str, wrapper: str) -> str:
    """``pattern`` with a group for every stretch that is one in ``wrapper``."""
    for body in set(re.findall(r"\(([^()]*)\)\+", wrapper)):
        parts = re.split(r"(\([^()]*\)\+)", pattern)
        single = re.compile(f"(?:{re.escape(body)})+")
        parts[::2] = [single.sub(lambda _, b=body: f"({b})+", part) for part in parts[::2]]
        pattern = "".join(parts)
    return pattern


def align(one: str, other: str) -> str:
    """The wrapper that covers all pages of two wrappers.

    A stretch that one side repeats becomes a group on both sides; what remains on one side only
    becomes optional. Beyond ``WIDEST`` parts nothing more of the other side is added; texts there are
    placed by their elements (see :func:`element_slot`).
    """
    if one == other:
        return one
    other = _grouped(other, one)
    one = _grouped(one, other)
    sides = [[node.rstrip("?") for node in _nodes(side)] for side in (one, other)]
    marks = [[node.endswith("?") for node in _nodes(side)] for side in (one, other)]
    merged, room = [], max(0, WIDEST - len(sides[0]))
    for what, a, b, c, d in SequenceMatcher(None, *sides, autojunk=False).get_opcodes():
        if what == "equal":
            either = [x or y for x, y in zip(marks[0][a:b], marks[1][c:d], strict=True)]
            merged += [node + "?" * mark for node, mark in zip(sides[0][a:b], either, strict=True)]
        else:
            added = sides[1][c:d][:room]
            room -= len(added)
            merged += [node + "?" for node in sides[0][a:b] + added]
    return "".join(merged)


@lru_cache(maxsize=1000)
def _matched_nodes(pattern: str, wrapper: str) -> list[tuple[list[str], bool, int | None]]:
    """Nodes of a page's pattern: their tags, whether they repeat, and their place in the wrapper."""
    nodes = _nodes(_grouped(pattern, wrapper))
    places: list[int | None] = [None] * len(nodes)
    whole = [node.rstrip("?") for node in _nodes(wrapper)]
    for match in SequenceMatcher(None, nodes, whole, autojunk=False).get_matching_blocks():
        places[match.a : match.a + match.size] = range(match.b, match.b + match.size)
    return [(re.findall("<[^>]*>", n), n[0] == "(", at) for n, at in zip(nodes, places, strict=True)]


def match_slots(stream: list[str], wrapper: str) -> dict[int, str]:
    """The wrapper's slot for each text of a page's tag stream, by the text's place in the stream.

    Texts that the wrapper has no slot for are left out; :func:`element_slot` places them.
    """
    slots, at = {}, 0
    for tags, repeats, place in _matched_nodes(pattern_of(stream), wrapper):
        while stream[at : at + len(tags)] == tags:
            if place is not None:
                slots.update({at + i: f"{place}.{i}" for i, tag in enumerate(tags) if tag == "<#>"})
            at += len(tags)
            if not repeats:
                break
    return slots


@dataclass
class Wrapper:
    """What the pages of a host have in common: their markup, and in which elements their text lies."""

    pattern: str = ""
    pages: int = 0
    chars: int = 0
    held: dict[str, int] = field(default_factory=dict)
    seen: set[str] = field(default_factory=set)

    def add(self, pattern: str, pages: int) -> None:
        """Fold in a page or another wrapper."""
        if pattern not in self.seen:
            self.pattern = align(self.pattern, pattern) if self.pages else pattern
            self.seen = (self.seen if len(self.seen) < 1000 else set()) | {pattern}
        self.pages += pages

    def weigh(self, blocks: list[Block]) -> None:
        """Count the text of a page in all elements around it."""
        for block in blocks:
            self.chars += len(block.text)
            for label in set(block.within):
                self.held[label] = self.held.get(label, 0) + len(block.text)


#: Rows of a wrapper have a pattern, those of an element have a label; ``chars`` is the text in the host or element.
WRAPPER = "host string, pattern string, pages bigint, label string, chars bigint"


def _fold_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, Wrapper] = {}
    for batch in batches:
        for host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            page, wrapper = read_page(html), found.setdefault(host, Wrapper())
            wrapper.add(pattern_of(page.stream), 1)
            wrapper.weigh(page.blocks)
    rows = [(host, w.pattern, w.pages, None, w.chars) for host, w in found.items()]
    rows += [(host, None, None, label, size) for host, w in found.items() for label, size in w.held.items()]
    names = [part.split()[0] for part in WRAPPER.split(", ")]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names
    )


def _merge_wrappers(parts: pd.DataFrame) -> pd.DataFrame:
    whole = Wrapper()
    for part in parts.sort_values(["pattern", "pages"]).itertuples():
        whole.add(part.pattern, part.pages)
    return pd.DataFrame([(parts["host"].iloc[0], whole.pattern, whole.pages)], columns=["host", "wrapper", "pages"])


def text_regions(parts: DataFrame) -> DataFrame:
    """The element with each host's running text: ``host, region``.

    It is an article, else the main part, if that holds most of the text; else the element with the least text among
    those that hold two thirds of it.
    """
    total = parts.filter("label IS NULL").groupBy("host").agg(F.sum("chars").alias("total"))
    held = parts.filter("label IS NOT NULL").groupBy("host", "label").agg(F.sum("chars").alias("size"))
    name, size = F.substring_index("label", ".", 1), F.col("size")
    named = F.min(F.when(name.isin("article", "main"), name))
    innermost = F.min(F.when((3 * size > 2 * F.col("total")) & ~F.col("label").isin("p", "li"), F.struct("size", "label")))
    return (
        held.join(total, "host")
        .filter(2 * size > F.col("total"))
        .groupBy("host")
        .agg(F.coalesce(named, innermost["label"]).alias("region"))
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host of ``url``: ``host, wrapper, pages, region``.

    All pages count. Pages without a host share one wrapper.
    """
    spark, path = pages.sparkSession, run_dir(pages.sparkSession, "page_markup")
    pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(_fold_pages, WRAPPER).write.parquet(path)
    parts = spark.read.parquet(path)
    merged = (
        parts.filter("pattern IS NOT NULL").select("host", "pattern", "pages").groupBy("host")
        .applyInPandas(_merge_wrappers, "host string, wrapper string, pages bigint")
    )
    return merged.join(text_regions(parts), "host", "left").select(
        "host", "wrapper", "pages", F.coalesce("region", F.lit("")).alias("region")
    )


def _in_region(block: Block, region: str | None) -> bool:
    return any(label == region or label.split(".")[0] == region for label in block.within)


def _code(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def element_slot(block: Block) -> str:
    """The place of a text by the two elements next around it, which needs no wrapper."""
    return "/" + "/".join(block.within[-2:])


FILLED = "host string, slot string, text bigint, page bigint"


def _fill_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts outside the region with their slots; ``page`` is the same for pages with the same text.

    Every text also counts for its elements, so that those count alike on pages that the wrapper covers or not.
    """
    for batch in batches:
        rows = set()
        for host, html, wrapper, region in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            page = read_page(html)
            inside = [b for b in page.blocks if _in_region(b, region)]
            if len(inside) == len(page.blocks):
                continue
            slots = match_slots(page.stream, wrapper)
            code = _code("\n".join(b.text for b in inside or page.blocks))
            rows.update(
                (host, slot, _code(b.text), code)
                for b in page.blocks
                if not _in_region(b, region)
                for slot in (slots.get(b.place), element_slot(b))
                if slot is not None
            )
        columns = list(zip(*rows, strict=True)) or [()] * 4
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64()]
        names = [part.split()[0] for part in FILLED.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def repeated_slots(pages: DataFrame) -> DataFrame:
    """Slots that hold one text on most pages: ``host, frame``, an array of ``slot text``.

    ``pages`` has ``host, html, wrapper, region``. A text counts once for all copies of a page, and it takes
    ``REPEATS`` different pages to tell a frame from a text that happens to come twice.
    """
    filled = pages.select("host", "html", "wrapper", "region").mapInArrow(_fill_slots, FILLED).distinct()
    texts = filled.groupBy("host", "slot", "text").agg(F.count("*").alias("same")).filter(F.col("same") >= REPEATS)
    slots = filled.select("host", "slot", "page").distinct().groupBy("host", "slot").agg(F.count("*").alias("pages"))
    return (
        texts.join(slots, ["host", "slot"])
        .filter("2 * same > pages")
        .groupBy("host")
        .agg(F.collect_list(F.concat_ws(" ", "slot", "text")).alias("frame"))
    )


def main_text(
    html: str | None, region: str | None, wrapper: str | None = None, frame: Iterable[str] | None = None
) -> str:
    """The page's blocks, one a line, without texts that repeat in the ``frame`` slots of the host's ``wrapper``.

    Blocks of the ``region`` always stay. Headings and other text beside it stay as they differ from page to page.
    A text for which the wrapper has no slot is judged by its place among the page's elements.
    """
    page, frame = read_page(html), set(frame or ())
    slots = match_slots(page.stream, wrapper) if wrapper and frame else {}
    return "\n".join(
        b.text
        for b in page.blocks
        if not frame or _in_region(b, region) or f"{slots.get(b.place) or element_slot(b)} {_code(b.text)}" not in frame
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``, one row per input row.

    Character references are decoded, white space within a block becomes one space, and blocks follow
    each other by a line break. A null or empty page has an empty text; a null address counts as an
    address without a host.
    """
    spark = pages.sparkSession
    path = run_dir(spark, "wrappers")
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    # Tables of hosts are read back, so that the planner knows how small they are before joining.
    infer_wrappers(pages).write.parquet(f"{path}/hosts")
    hosts = spark.read.parquet(f"{path}/hosts").select("host", "wrapper", "region")
    repeated_slots(hosted.join(hosts, "host")).write.parquet(f"{path}/frames")
    hosts.join(spark.read.parquet(f"{path}/frames"), "host", "left").write.parquet(f"{path}/rules")

    @F.arrow_udf("string")
    def text_of(html: pa.Array, region: pa.Array, wrapper: pa.Array, frame: pa.Array) -> pa.Array:
        columns = (c.to_pylist() for c in (html, region, wrapper, frame))
        return pa.array([main_text(*row) for row in zip(*columns, strict=True)], pa.string())

    return (
        hosted.join(spark.read.parquet(f"{path}/rules"), "host", "left")
        .select("page_id", "url", text_of("html", "region", "wrapper", "frame").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
