"""Main text of web pages by wrapper induction over the pages of a host.

A page becomes a small tree of block elements; a run of alike neighbours counts as
one. The commonest tree of a host is its wrapper. Simple tree matching aligns
every other tree with it, so that the same slot can be compared across all pages:
slots and passages that stay the same belong to the template, slots whose text varies can
hold content. Elements that name themselves as navigation, adverts, forms, comments or
the like are no content, unless they hold the page's main text. Article and main elements
only count where the host's pages don't show whether a slot varies.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contextlens.llm.blocks import saved

#: Elements whose content is no text of the page.
UNSEEN = frozenset("head title script style noscript template svg iframe object select textarea button canvas audio video".split())
#: Elements whose content is plain characters up to their end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
#: Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never belong to the main text.
ASIDE = frozenset("nav footer aside menu dialog".split())
#: An element set aside for its name holds the main text if its text is this many times as long as what is left beside it.
MAIN_SHARE = 10
#: Words in class, id or role that mark such parts.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer header menu modal nav navbar navigation newsletter notice popup promo promotion related reply replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(>|$)", re.S)
_NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
#: A start tag of one of these ends an open paragraph.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)

#: Levels that a path has at most. What is nested deeper counts as part of the element at the last one; its text stays.
DEEPEST = 100

#: A text block: the path of its element, as ``tag.name`` steps, and its text.
Block = tuple[tuple[str, ...], str]


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order. White space in a block is one blank; empty blocks are left out."""
    found: list[Block] = []
    path: list[tuple[str, str]] = []  # tag and step
    opened: Counter[str] = Counter()  # elements in the path by tag, and under "" those that hide their content
    text: list[str] = []
    page = page or ""

    def close() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined and not opened[""]:
            found.append((tuple(step for _, step in path[:DEEPEST]), joined))
        text.clear()

    def hides(tag: str, step: str) -> bool:
        return tag in UNSEEN or step.startswith("hidden")

    def leave(index: int) -> None:
        close()
        for tag, step in path[index:]:
            opened[tag] -= 1
            opened[""] -= hides(tag, step)
        del path[index:]

    at = 0
    while at < len(page):
        mark = _MARKUP.search(page, at)
        if not mark:
            text.append(page[at:])
            break
        text.append(page[at : mark.start()])
        at = mark.end()
        tag = (mark[2] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            text.append(" " if tag == "br" else "")
            continue
        if mark[1]:
            if opened[tag]:
                leave(next(i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag))
            continue
        if tag in _ENDS_PARAGRAPH and path and path[-1][0] == "p" or tag == "li" and path and path[-1][0] == "li":
            leave(len(path) - 1)
        close()
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
        names = " ".join(x[1] or x[2] or x[3] for x in _NAMES.findall(mark[3])).lower()
        names = re.sub(r"\d+", "", names)
        hidden = "hidden " if _HIDDEN.search(mark[3]) else ""
        path.append((tag, f"{hidden}{tag}.{names}" if names.strip() else f"{hidden}{tag}"))
        opened[tag] += 1
        opened[""] += hides(*path[-1])
    close()
    return found


def shape(found: list[Block]) -> tuple[str, dict[int, list[str]]]:
    """The tree of the blocks as text, one path on each line, and the texts at each line. Repeated paths are one line."""
    lines: dict[tuple[str, ...], int] = {}
    texts: dict[int, list[str]] = {}
    for path, text in found:
        texts.setdefault(lines.setdefault(path, len(lines)), []).append(text)
    return "\n".join("\t".join(path) for path in lines), texts


#: A node: its step, the line it stands for (or -1), its children.
Node = tuple[str, int, tuple]


def _tree(lines: str) -> Node:
    root: list = ["", -1, []]
    for number, line in enumerate(lines.split("\n") if lines else []):
        node = root
        for step in line.split("\t"):
            if not node[2] or node[2][-1][0] != step:
                node[2].append([step, -1, []])
            node = node[2][-1]
        node[1] = number
    return root


def _match(a: Node, b: Node) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the most nodes that can be paired in order, and the paired lines."""
    if a[0] != b[0]:
        return 0, []
    table: list[list[tuple[int, list]]] = [[(0, [])] * (len(b[2]) + 1) for _ in range(len(a[2]) + 1)]
    for i, left in enumerate(a[2], 1):
        for j, right in enumerate(b[2], 1):
            score, pairs = _match(left, right)
            before = table[i - 1][j - 1]
            table[i][j] = max(table[i - 1][j], table[i][j - 1], (before[0] + score, before[1] + pairs), key=lambda x: x[0])
    score, pairs = table[-1][-1]
    return score + 1, pairs + ([(a[1], b[1])] if a[1] >= 0 and b[1] >= 0 else [])


@lru_cache(maxsize=20_000)
def aligned(page: str, wrapper: str) -> dict[int, int]:
    """For the lines of a page's tree, the lines of the wrapper's tree that they match."""
    return dict(_match(_tree(page), _tree(wrapper))[1])


@lru_cache(maxsize=20_000)
def _kind(step: str) -> str:
    """Why an element may be no content: its ``tag``, its ``name``, being a ``header``; else empty."""
    tag, _, names = step.partition(".")
    words = ASIDE_NAMES.intersection(re.findall(r"[a-z]+", names))
    if tag in ("html", "body"):
        return ""
    if tag in ASIDE:
        return "tag"
    if tag == "form" or words - {"header"}:
        return "name"
    return "header" if tag == "header" or words else ""


def _in_article(path: tuple[str, ...]) -> bool:
    return any(step.partition(".")[0] in ("article", "main") for step in path)


def _set_aside(sizes: dict[tuple[str, ...], int], titles: set[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """The elements that are no content, given the length of the text that isn't template by path.

    A header stays if it is part of an article or holds one of ``titles``. An element set aside for its
    name stays if it holds nearly all text, as a form or a named wrapper around the whole page does.
    """
    marks = {path: [path[:k] for k in range(1, len(path) + 1) if _kind(path[k - 1])] for path in sizes}
    aside = {element for elements in marks.values() for element in elements}
    for element in sorted(aside, key=len, reverse=True):
        k, kind = len(element), _kind(element[-1])
        if kind == "header" and (_in_article(element) or any(t[:k] == element for t in titles)):
            aside.discard(element)
        elif kind == "name":
            within = beside = 0
            for path, size in sizes.items():
                against = [m for m in marks[path] if m in aside]
                if path[:k] == element:
                    within += size if len(path) > k and against[-1] == element else 0
                elif all(element[: len(m)] == m for m in against):
                    beside += size
            if within > MAIN_SHARE * beside:
                aside.discard(element)
    return aside


def _text_id(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def main_text(page: str | None, wrapper: str, slots: dict[int, bool], repeated: frozenset[tuple[int, int]]) -> str:
    """The blocks of a page that are neither set aside nor template, joined by line feeds.

    ``slots`` tells of the wrapper's known slots whether they vary; ``repeated`` has the slots and hashes of
    texts that most pages have there. Blocks in unknown slots are left out if they stand beside an
    article or main element that has most of the text.
    """
    found = blocks(page)
    lines, _ = shape(found)
    match = aligned(lines, wrapper)
    number = {line: i for i, line in enumerate(lines.split("\n"))}
    own = []
    for path, text in found:
        slot = match.get(number["\t".join(path)], -1)
        if slots.get(slot, True) and (slot, _text_id(text)) not in repeated:
            own.append((path, text, slot in slots))
    sizes: dict[tuple[str, ...], int] = {}
    for path, text, _ in own:
        sizes[path] = sizes.get(path, 0) + len(text)
    aside = _set_aside(sizes, {path for path, _, known in own if known and re.match(r"h[1-6]\b", path[-1])} if own else set())
    own = [(path, text, known) for path, text, known in own if not any(path[:k] in aside for k in range(1, len(path) + 1))]
    inside = sum(len(text) for path, text, _ in own if _in_article(path))
    hint = 2 * inside > sum(len(text) for _, text, _ in own)
    return "\n".join(text for path, text, known in own if known or not hint or _in_article(path))


def extract(pages: DataFrame, constant: float = 0.5, least_pages: int = 4) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    A slot is template if one and the same text fills it on more than ``constant`` of the host's
    different pages, given at least ``least_pages`` of them; so is a single block that as many pages have there. A null or empty page has an empty text; pages
    without a host share one wrapper. Repeated rows stay. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees, slots = [], []
            for page in batch.column("html").to_pylist():
                lines, texts = shape(blocks(page))
                trees.append(lines)
                slots.append([[_text_id("\n".join(texts[i])), *{_text_id(t) for t in texts[i]}] for i in range(len(texts))])
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(trees, pa.string()), pa.array(slots, pa.list_(pa.list_(pa.int64())))], names=["host", "tree", "slots"])

    # For each slot the hash of its whole text, then those of its blocks.
    seen = saved(rows.select("host", "html").mapInArrow(shapes, "host string, tree string, slots array<array<long>>"), "page-shapes")
    seen = seen.dropDuplicates()  # copies of a page say nothing about which of its slots vary
    counts = seen.groupBy("host", "tree").agg(F.count("*").alias("n"))
    first = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("n"), "tree"))
    wrappers = counts.withColumn("_first", first).where("_first = 1").select("host", F.col("tree").alias("wrapper"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("tree", "wrapper", "slots")]
            slots = [[{"slot": w, "whole": not i, "text": x} for p, w in aligned(t, y).items() for i, x in enumerate(s[p])] for t, y, s in zip(*columns, strict=True)]
            kind = pa.list_(pa.struct([("slot", pa.int32()), ("whole", pa.bool_()), ("text", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(slots, kind)], names=["host", "slots"])

    filled = seen.join(wrappers, "host").mapInArrow(align, "host string, slots array<struct<slot:int,whole:boolean,text:long>>")
    filled = filled.select("host", F.inline("slots")).groupBy("host", "slot", "whole", "text").agg(F.count("*").alias("n"))
    slots = filled.where("whole").groupBy("host", "slot").agg(F.sum("n").alias("pages"), F.max("n").alias("most")).where(F.col("pages") >= least_pages)
    varies = F.col("most") <= constant * F.col("pages")
    common = filled.where(~F.col("whole") & (F.col("n") > constant * least_pages)).join(slots, ["host", "slot"]).where(F.col("n") > constant * F.col("pages"))
    known = slots.groupBy("host").agg(F.collect_list(F.struct("slot", varies.alias("varies"))).alias("slots"))
    repeated = common.groupBy("host").agg(F.collect_list(F.struct("slot", "text")).alias("repeated"))
    wrappers = wrappers.join(known, "host", "left").join(repeated, "host", "left")

    schema = "page_id long, url string, text string, n_chars long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("html", "wrapper", "slots", "repeated")]
            texts = [
                main_text(h, w, {x["slot"]: x["varies"] for x in s or ()}, frozenset((x["slot"], x["text"]) for x in r or ()))
                for h, w, s, r in zip(*columns, strict=True)
            ]
            arrays = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["page_id", "url", "text", "n_chars"])

    return rows.withColumn("page_id", F.col("page_id").cast("long")).join(wrappers, "host").mapInArrow(read, schema)
