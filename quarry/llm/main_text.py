"""Main text of web pages: blocks judged by stop words, length and links, then by their neighbours."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.text_arrays import text_slices
from quarry.sources.tables import table_path

#: Very frequent words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """
    the of and to in a is that it for on was with as be by at this are from or an have not which but had
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie
    de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec
    el los y del las por con no para su al lo como o pero sus
    di che è della il i per non una sono
    do da em um os uma com não dos
    het van een dat op te zijn met voor
    """.split()
)

#: Largest share of characters in links, and smallest share of stop words, of running text.
MAX_LINK_SHARE, MIN_STOP_SHARE = 0.33, 0.15
#: Characters from which a block is long enough to be judged by itself.
LONG_BLOCK = 140

MAIN = frozenset(["article", "main"])
#: Elements around a main text, words of a class or id that mark others as such, and roles.
FRAME = frozenset("nav footer aside dialog menu".split())
FRAME_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe widget".split()
)
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
#: Elements that are no main text either, unless they hold a whole article.
WRAPPERS = frozenset(["header", "form"])
#: Elements whose text is not shown as text of the page; that of the second kind has no markup in it.
HIDDEN = frozenset("head noscript template svg math object button select audio video canvas".split())
RAW_TEXT = frozenset("script style textarea title iframe noembed noframes xmp".split())

HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Elements that begin and end a block of text.
BLOCKS = (
    MAIN | FRAME | WRAPPERS | HEADINGS | frozenset(
        "html body address blockquote center dd details div dl dt fieldset figcaption figure hgroup hr legend li ol "
        "p pre search section summary table caption tbody td tfoot th thead tr ul".split()
    )
)
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that end an open one of their kind before them.
SIBLINGS = frozenset("dd dt li td th tr".split())

#: A comment, a declaration or a tag. One that never ends takes the rest of the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"?+|'([^']*+)'?+|(\S*+)))?+""")


class Block(NamedTuple):
    text: str
    link_share: float
    is_heading: bool
    in_main: bool


class Element(NamedTuple):
    """An open element, and what it or those around it say of its text: 1 is a wrapper, 2 a frame."""

    name: str
    in_main: bool
    frame: int
    hidden: bool


def marks_frame(attributes: str) -> bool:
    """Whether the attributes of an element say that its text is not the main text."""
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "role" and value in FRAME_ROLES or name == "aria-hidden" and value == "true":
            return True
        if name in ("class", "id"):
            for token in value.split():
                words = re.split("[-_]+", token)
                if words[0] not in ("no", "has", "with") and not FRAME_WORDS.isdisjoint((words[0], words[-1])):
                    return True
    return False


class PageReader:
    """Splits a page into the blocks of text that may belong to its main text."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.links: list[str] = []
        self.in_link = False
        self.open = [Element("", False, 0, False)]
        self.names: dict[str, int] = {}

    def read(self, html: str) -> list[Block]:
        place = 0
        while markup := MARKUP.search(html, place):
            self.add(html[place : markup.start()])
            place = markup.end()
            closing, name, attributes = markup.groups()
            if not name:
                continue
            name = name.lower()
            if closing:
                self.close(name)
            elif name in RAW_TEXT:
                end = re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE).search(html, place)
                place = end.start()
            else:
                self.start(name, attributes)
        self.add(html[place:])
        self.end_block()
        return self.blocks

    def add(self, source: str) -> None:
        if source and not self.open[-1].hidden:
            self.parts.append(unescape(source))
            if self.in_link:
                self.links.append(self.parts[-1])

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        around = self.open[-1]
        if text and not around.frame:
            share = len("".join("".join(self.links).split())) / len(text.replace(" ", ""))
            self.blocks.append(Block(text, share, around.name in HEADINGS, around.in_main))
        self.parts, self.links = [], []

    def pop(self) -> None:
        self.names[self.open.pop().name] -= 1

    def start(self, name: str, attributes: str) -> None:
        around = self.open[-1].name
        if name == "br":
            self.parts.append(" ")
        elif name == "a":
            self.in_link = True
        if around == "head" and name not in IN_HEAD:
            self.pop()
        if name in BLOCKS:
            self.end_block()
            if around == "p" or around in HEADINGS or around == name and name in SIBLINGS:
                self.pop()
        if name == "hr" or name not in BLOCKS and name not in HIDDEN:
            return
        _, in_main, frame, hidden = self.open[-1]
        if name in MAIN:
            in_main, frame = frame < 2, frame if frame == 2 else 0
        elif name in FRAME or name not in ("html", "body") and marks_frame(attributes):
            frame = 2
        elif name == "form" or name == "header" and not in_main:
            frame = max(frame, 1)
        self.names[name] = self.names.get(name, 0) + 1
        self.open.append(Element(name, in_main, frame, hidden or name in HIDDEN))

    def close(self, name: str) -> None:
        if name == "a":
            self.in_link = False
        if name in BLOCKS:
            self.end_block()
        if self.names.get(name):
            while self.open[-1].name != name:
                self.pop()
            self.pop()


def stop_share(text: str) -> float:
    words = re.findall(r"[^\W\d_]+", text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def judged(blocks: list[Block]) -> list[bool | None]:
    """First pass: whether each block is main text by itself, or None if it is too short to tell.

    Long blocks need stop words, if any long block of the page has them: else the page
    is in a language without a list. Blocks of an ``article`` or ``main`` element need none.
    """
    shares = [stop_share(b.text) for b in blocks]
    known = any(s >= MIN_STOP_SHARE and len(b.text) >= LONG_BLOCK for s, b in zip(shares, blocks))
    labels: list[bool | None] = []
    for block, share in zip(blocks, shares):
        if block.link_share > MAX_LINK_SHARE:
            labels.append(None if block.is_heading else False)
        elif len(block.text) >= LONG_BLOCK:
            labels.append(block.in_main or not known or share >= MIN_STOP_SHARE)
        else:
            labels.append(None)
    return labels


def settled(labels: list[bool | None]) -> list[bool]:
    """Second pass: short blocks are what their nearest decided neighbour is.

    Between two at the same distance, and without any, they are main text.
    """

    def nearest(found: list[bool | None]) -> list[tuple[int, bool]]:
        distance, label, out = len(found) + 1, True, []
        for own in found:
            distance, label = (distance + 1, label) if own is None else (0, own)
            out.append((distance, not label))
        return out

    pairs = zip(nearest(labels), reversed(nearest(labels[::-1])))
    return [not min(before, after)[1] for before, after in pairs]


def main_text(html: str) -> str:
    """The blocks of a page's main text, one per line, with single spaces inside."""
    blocks = PageReader().read(html)
    if any(b.in_main for b in blocks):
        blocks = [b for b in blocks if b.in_main]
    return "\n".join(b.text for b, keep in zip(blocks, settled(judged(blocks))) if keep)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without the column ``html``, with its main ``text`` and its length ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out, as their elements, classes and roles tell. If the page has an
    ``article`` or ``main`` element, only its text counts. Other blocks are judged in two
    passes, by their links, length and stop words and then by their neighbours.

    A null page is empty, and a page without main text gives an empty text. Repeated rows
    give equal results. Columns named like the new ones are replaced. Unclosed tags and
    other broken markup are read as browsers do, as far as that matters for text.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(len(kept))):
                data, bounds = part.data.tobytes(), part.offsets.tolist()
                texts = [main_text(data[a:b].decode()) for a, b in zip(bounds, bounds[1:])]
                rows = batch.slice(part.first, part.last - part.first).columns[:-1]
                yield pa.RecordBatch.from_arrays(
                    [*rows, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=[*kept, "text", "n_chars"],
                )

    given = pages.select(*kept, html)
    return given.mapInArrow(extract, given.drop(html).schema.add("text", "string").add("n_chars", "long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return extract_main_text(pages.select("page_id", "url", "html"))
