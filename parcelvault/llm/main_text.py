"""The main text of web pages: the best-scoring stretch of words among markup.

Words count for a stretch and tags against it, so text wins over menus and
other dense markup.  One scan over running sums finds the stretch of blocks
with the highest sum.  How much words and tags weigh, and which elements hold
anything but main text, is learned from labelled pages: those that mark their
main text with an article or main element.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.llm.tables import short_batches

#: About how many labelled pages the weights are learned from.
SAMPLE = 4096
#: How many words a prior opinion about an element weighs.
PRIOR = 200

#: Elements that mark the main text.
MARKS = {"article", "main"}
#: Elements whose content is never shown as text, or is read as raw text up to their end tag.
RAW = "script style template noscript textarea title iframe noembed noframes xmp"
#: Elements, and names in class, id and role, that are known to hold something else than main text.
ASIDE = set((RAW + " nav footer aside form button select dialog menu svg canvas object video audio head").split())
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist complementary contentinfo "
    "cookie cookies consent discussion footer menu nav navbar navigation newsletter notice popup promo promoted promotion related "
    "replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split())
#: Elements that stand inside a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "td th time tt u var wbr".split())
#: Inline elements that part words all the same.
SPACES = {"br", "td", "th", "img"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open one of the same row when they start.
CLOSES = {name: group for group in ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for name in group}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that only group others; their tags tell nothing.
GROUPS = {"html", "body", "div", "section", "header", "center"} | MARKS
#: The least and the most that a tag takes from a stretch.
TAKES = (0.1, 1.5)
#: Elements inside which a new row belongs to an inner list or table.
NESTS = {"ul", "ol", "dl", "table", "select"}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    rf"|<(?P<raw>{'|'.join(RAW.split())})(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[/a-z][^>]*\Z", re.I | re.S)
NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
NEGATED = ("has", "with", "no", "without")


class Weights(NamedTuple):
    """What is learned.  kinds: above 0 for elements that hold main text; word and tags: what one adds to a stretch."""

    kinds: dict[str, float]
    word: float
    tags: dict[str, float]


class Block(NamedTuple):
    text: str
    words: int
    tags: tuple[str, ...]  # that start in it or just before it
    marked: bool  # inside an element that marks the main text
    kinds: tuple[tuple[str, ...], ...]  # of the open elements, the outermost first; inside a mark, of those in it


def kinds_of(name: str, rest: str) -> tuple[str, ...]:
    """What an element may be known by: .names from class, id and role that say it's no main text, or else its tag or other names."""
    names = []
    if rest and name not in ("html", "body"):
        if HIDDEN.search(rest):
            return (".hidden",)
        for m in NAMED.finditer(rest):
            names += (m[2] or m[3] or m[4] or "").lower().split()
    parts = [re.split(r"[-_]+", n) for n in names]
    known = {"." + p for ps in parts if ps[0] not in NEGATED for p in (ps[0], ps[-1]) if p in ASIDE_NAMES}
    if known and name not in MARKS | {"html", "body"}:
        return tuple(sorted(known))
    if known and {".comment", ".comments"} & known:  # comments are often articles of their own
        return (".comment",)
    return ("." + names[0],) if names and name in ("div", "section", "span") else (name,)


def blocks(page: str) -> Iterator[Block]:
    """The blocks of text of a page, in order; white space counts as one space."""
    open_names: list[str] = []
    open_kinds: list[tuple[str, ...]] = []
    text: list[str] = []
    tags: list[str] = []
    at = 0

    def block() -> Block | None:
        nonlocal text, tags
        joined = " ".join("".join(text).split())
        text = []
        if not joined:
            return None
        marks = [k for k, n in enumerate(open_names) if n in MARKS and open_kinds[k] != (".comment",)]
        done = Block(joined, joined.count(" ") + 1, tuple(tags), bool(marks), tuple(open_kinds[marks[0] + 1 if marks else 0 :]))
        tags = []
        return done

    for m in TOKEN.finditer(page):
        if m.start() > at:
            text.append(html.unescape(page[at : m.start()]))
        at = m.end()
        if not m["name"]:
            continue
        name = m["name"].lower()
        inline = name in INLINE and not (HIDDEN.search(m["rest"]) or "class" in m["rest"] and kinds_of(name, m["rest"])[0][1:] in ASIDE_NAMES)
        if m["end"] and name in open_names:
            k = len(open_names) - 1 - open_names[::-1].index(name)
            inline = inline and open_kinds[k] == (name,)
        if not inline and (done := block()):
            yield done
        if not m["end"] and name not in GROUPS:
            tags.append(name)
        if name in SPACES:
            text.append(" ")
        if m["end"]:
            if name in open_names:
                del open_names[k:], open_kinds[k:]
            continue
        if name in VOID or m["rest"].endswith("/") and name not in ("p", "div", "a"):
            continue
        if name in CLOSES or not inline and "p" in open_names:
            for k in range(len(open_names) - 1, -1, -1):
                if open_names[k] in (CLOSES.get(name) or {"p"}):
                    del open_names[k:], open_kinds[k:]
                    break
                if open_names[k] in NESTS:
                    break
        open_names.append(name)
        open_kinds.append(kinds_of(name, m["rest"]))
    text.append(html.unescape(page[at:]))
    if done := block():
        yield done


def known_aside(kind: str) -> bool:
    return kind in ASIDE or kind == ".hidden" or kind[0] == "." and kind[1:] in ASIDE_NAMES


def counted(page: str) -> Counter:
    """Words by the kind of element that explains them, and words and tags, inside and outside the marked text.

    Outside, the outermost element below the body explains a word; inside, each
    element within the mark.  An advert in a marked text stays an advert and isn't
    counted.  Pages without a mark aren't labelled and count nothing.
    """
    counts: Counter = Counter()
    found = list(blocks(page))
    if any(b.marked for b in found):
        for b in found:
            of = [k for kinds in b.kinds for k in kinds if k not in ("html", "body")]
            if b.marked and any(map(known_aside, of)):
                continue
            for kind in set(of) if b.marked else of[:1]:
                counts[kind, b.marked] += b.words
            counts["<word>", b.marked] += b.words
            counts.update((f"<{t}>", b.marked) for t in b.tags)
    return counts


def learned(counts: dict[tuple[str, bool], int]) -> Weights:
    """Weights as log ratios.  Names known to be aside start from a prior opinion against them, all others from one for them."""
    kinds = {}
    for kind in {k for k, _ in counts} | ASIDE | {"." + n for n in ASIDE_NAMES} | {".hidden"}:
        against = known_aside(kind)
        inside, outside = counts.get((kind, True), 0), counts.get((kind, False), 0)
        kinds[kind] = log((inside + (1 if against else PRIOR)) / (outside + (PRIOR if against else 1)))
    sizes = [sum(n for (k, inside), n in counts.items() if k[0] == "<" and inside == side) + PRIOR for side in (True, False)]

    def ratio(token: str, *prior: float) -> float:
        inside, outside = ((counts.get((token, side), 0) + PRIOR * p) / size for side, p, size in zip((True, False), prior, sizes, strict=True))
        return log(inside / outside)

    tags = {k: -min(max(-ratio(k, 0.01, 0.01), TAKES[0]), TAKES[1]) for k, _ in counts if k[0] == "<" and k != "<word>"}
    return Weights(kinds, max(ratio("<word>", 0.9, 0.4), TAKES[0]), tags)


def main_text(page: str, weights: Weights) -> str:
    """The blocks of the best stretch, joined by empty lines.

    Blocks in elements that don't hold main text are left out and weigh
    nothing.  Where a page marks its main text, the mark outweighs all tags in
    it, and words outside count against a stretch.
    """
    found, in_header = [], False
    for b in blocks(page):
        kinds = [k for ks in b.kinds for k in ks]
        in_header = "header" in kinds and not (b.marked and HEADINGS & set(kinds))
        if not in_header and all(weights.kinds.get(k, 1) > 0 for k in kinds):
            found.append(b)
    if not found:
        return ""
    marked = any(b.marked for b in found)
    scores = np.array([
        b.words * (weights.word if b.marked or not marked else -weights.word)
        + (0 if b.marked else sum(weights.tags.get(f"<{t}>", -TAKES[0]) for t in b.tags)) for b in found])
    sums = np.r_[0, np.cumsum(scores)]
    least = np.minimum.accumulate(sums[:-1])
    end = int(np.argmax(sums[1:] - least)) + 1
    start = int(np.argmin(sums[:end]))
    return "\n\n".join(b.text for b in found[start:end])


def learned_from(pages: DataFrame) -> Weights:
    """Weights from about SAMPLE labelled pages, chosen by a hash of id and url."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch["html"].to_pylist():
                counts.update(counted(page))
        rows = [(k, inside, n) for (k, inside), n in counts.items()]
        kind, inside, n = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.record_batch([pa.array(kind, pa.string()), pa.array(inside, pa.bool_()), pa.array(n, pa.int64())], ["kind", "inside", "n"])

    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    every = max(1, pages.count() // SAMPLE)
    sample = labelled.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(every)) == 0).select("html")
    counts = sample.mapInArrow(count, "kind string, inside boolean, n long").groupBy("kind", "inside").agg(F.sum("n").alias("n"))
    # The best-known kinds of elements; class names that few pages use tell little.
    top = counts.orderBy(F.col("n").desc(), "kind", "inside").limit(SAMPLE).collect()
    return learned({(r["kind"], r["inside"]): r["n"] for r in top})


def page_texts(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of pages: the main text, and its length in code points.

    weights: None to learn them from these pages.  Blocks are joined by empty
    lines; inside a block, character references are decoded and white space is
    one space.  Pages that are null, empty or without main text have an empty
    text.  Each row is judged by itself, repeated rows and those without an id
    too.  No rows give no rows.  Other columns are ignored.
    """
    short_batches(pages.sparkSession)
    weights = weights or learned_from(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch["html"].to_pylist()]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                  ["page_id", "url", "text", "n_chars"])

    schema = pages.select("page_id", "url", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
