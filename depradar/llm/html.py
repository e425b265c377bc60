"""Main text of web pages by wrapper inference.

All pages of a host that share a layout are aligned one after the other into a
union-free regular expression over the places of their blocks: blocks that follow
each other alike become repeated groups, blocks that some pages lack become
optional, and text becomes a slot. Over the pages that match an expression it shows which
slots hold an article: template text is the same on page after page, and menus are links.
Pages that match none are judged in the same way, together with those of the same places.

Spark aligns the distinct sequences of places of a host in groups, and then the expressions
of the groups, and adds up the text at each place, so a host may have any number of pages.

Class names are a hint only. Only whole names count, never those of the page or of the
article itself, and they are dropped where nearly all prose lies in marked elements.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depradar.llm.text import staged

GROUPS = 64
"""Groups in which the sequences of a host are aligned."""
MAX_PARTS = 2000
"""A wrapper has no more parts; pages that would add more get another one, and pages of more are judged without one."""
# Elements whose text is never shown, or never part of an article.
_RAW = frozenset(("script", "style"))
_HIDDEN = frozenset("head title noscript template iframe object svg canvas audio video map".split())
_FURNITURE = frozenset("nav aside footer form button select textarea dialog menu fieldset".split())
# Elements that end a line of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html"
    " li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Opening one of these ends an open one of the named elements, unless a container lies between.
_ENDS = {**dict.fromkeys(_BLOCKS - {"html", "body", "head"}, ("p",)), "li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "tr": ("p", "td", "th", "tr"), "td": ("p", "td", "th"), "th": ("p", "td", "th")}
_CONTAINERS = frozenset("table ul ol dl article section div".split())
_NEAREST = 64
"""How many open elements are searched for one that a new element ends."""
# Names of classes, ids and roles that mark page furniture, alone or together with the plain words below.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation breadcrumb breadcrumbs cookie cookies"
    " consent notice notices popup modal newsletter subscribe subscription related recommended share sharing social widget login search header footer masthead copyright"
    " topbar toolbar legal disclaimer complementary contentinfo".split()
)
_COMMENTS = frozenset("comment comments reply replies respond disqus".split())
_PLAIN = frozenset("site page main global top bottom left right box block area section wrapper container inner list bar slot unit item items link links post posts form thread".split())
_PAGE = frozenset(("html", "body", "article", "main"))
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[a-zA-Z][^\s/>]*")
_STOP = re.compile(r"""[>"']""")

MUTED, MARKED, ARTICLE, HEADER = 1, 2, 4, 8


class Block(NamedTuple):
    """A line of visible text and where it stands."""

    place: int
    """Hash of the elements around it."""
    kind: int
    linked: int
    """Characters of it that are links."""
    text: str


class Use(NamedTuple):
    """Text at a place, added up over the blocks of several pages."""

    place: int
    kind: int
    pages: int
    """Pages that each of the texts is on."""
    length: int
    linked: int
    prose: int
    """Characters that are no links."""


class Part(NamedTuple):
    """A group of blocks in a wrapper."""

    places: tuple[int, ...]
    repeated: bool = False
    optional: bool = False


class Wrapper(NamedTuple):
    """The expression of a layout; each place is one character of it."""

    expression: str
    places: list[int]
    slots: list[int] = []
    """Places that hold main text."""

    def matches(self, sequence: Iterable[int]) -> bool:
        number, expression = _compiled(self.expression, tuple(self.places))
        symbols = [number.get(place) for place in sequence]
        return None not in symbols and expression.fullmatch("".join(symbols)) is not None


def _marks(attributes: str) -> tuple[int, str]:
    """What the class, id and role of an element say, and the class names that tell places apart."""
    names = " ".join(next(filter(None, m), "") for m in _ATTRIBUTE.findall(attributes)).lower().split()
    kind = 0
    for name in names:
        parts = set(re.split("[-_]+", name)) - {""}
        if parts & _COMMENTS and parts <= _COMMENTS | _PLAIN | _MARKS:
            kind |= MUTED
        elif parts & _MARKS and parts <= _MARKS | _PLAIN:
            kind |= MARKED
        elif name == "main":
            kind |= ARTICLE
    return kind, ".".join(n for n in names if not re.search(r"\d", n))


def text_blocks(html: str | None) -> list[Block]:
    """Blocks of visible text, in time and memory in proportion to the page.

    Nothing is returned for furniture elements and reader comments. A tag or comment that never ends hides the rest.
    """
    html = html or ""
    out: list[Block] = []
    words: list[str] = []
    stack: list[tuple[str, int, int]] = [("", 0, 0)]
    open_names: Counter[str] = Counter()
    unclosed: set[str] = set()
    at = linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(words)).split())
        if text:
            # The place is that of the innermost block element around the text.
            _, place, kind = next((s for s in reversed(stack) if s[0] in _BLOCKS), stack[0])
            out.append(Block(place, kind, linked, text))
        words.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][2] & MUTED:
            words.append(text)
            if open_names["a"]:
                linked += len(text.strip())

    def close(name: str) -> None:
        while True:
            top = stack.pop()[0]
            open_names[top] -= 1
            if top == name:
                return

    def tag_end(start: int) -> int:
        """Position after the tag's last character; quotes that never close count as letters."""
        while found := _STOP.search(html, start):
            start = found.end()
            if found[0] == ">":
                return start
            if found[0] not in unclosed:
                end = html.find(found[0], start)
                if end < 0:
                    unclosed.add(found[0])
                else:
                    start = end + 1
        return -1

    while (begin := html.find("<", at)) >= 0:
        add(html[at:begin])
        if html.startswith("<!--", begin):
            at = html.find("-->", begin + 4) + 3
            if at < 3:
                break
            continue
        closing = html.startswith("/", begin + 1)
        named = _NAME.match(html, begin + 1 + closing)
        if not named and html[begin + 1 : begin + 2] not in ("!", "?", "/"):
            add("<")
            at = begin + 1
            continue
        at = tag_end(named.end() if named else begin + 1)
        if at < 0:
            break
        if not named:
            continue
        name, attributes = named[0].lower(), html[named.end() : at - 1]
        if name == "br":
            add(" ")
        if name in _VOID and name != "hr":
            continue
        if name in _BLOCKS:
            end_block()
        if closing:
            if open_names[name] > 0:
                close(name)
            continue
        if name == "hr":
            continue
        if name in _RAW:
            end = re.compile(rf"</{name}\b", re.I).search(html, at)
            if not end:
                at = len(html)
                break
            at = end.start()
            continue
        if attributes.endswith("/") and name not in _BLOCKS:
            continue
        for other in _ENDS.get(name, ()):
            if open_names[other] > 0:
                for element, _, _ in stack[: -_NEAREST - 1 : -1]:
                    if element == other:
                        close(other)
                        break
                    if element in _CONTAINERS:
                        break
        kind, classes = _marks(attributes)
        _, place, around = stack[-1]
        if name in _PAGE:
            kind = 0
        if name in ("article", "main"):
            kind |= ARTICLE
        if name in _FURNITURE or name in _HIDDEN or (kind & MARKED and name not in _BLOCKS):
            kind |= MUTED
        if name == "header":
            kind |= HEADER
        if name in _BLOCKS:
            place = (place * 0x9E3779B97F4A7C15 + crc32(f"{name}.{classes}".encode()) + 1) & 0x7FFFFFFFFFFFFFFF
        stack.append((name, place, kind | around))
        open_names[name] += 1
    else:
        add(html[at:])
    end_block()
    return out


def slots_of(uses: list[Use], n_pages: int) -> set[int]:
    """Places that hold main text on ``n_pages`` pages of one layout.

    Marked elements count only if the others hold less than a fifth of the prose. Where articles
    hold half of it or more, all text is taken from them. Elsewhere, page headers are left out, so are
    articles (as teasers), places that are mostly links, and places whose text most of three
    pages or more share.
    """

    def prose(chosen: list[Use]) -> int:
        return sum(u.prose for u in chosen)

    plain = [u for u in uses if not u.kind & MARKED]
    uses = plain if 5 * prose(plain) >= prose(uses) else uses
    articles = [u for u in uses if u.kind & ARTICLE]
    if articles and 2 * prose(articles) >= prose(uses):
        return {u.place for u in articles}
    length, linked, common = Counter(), Counter(), Counter()
    for u in uses:
        length[u.place] += u.length
        linked[u.place] += u.linked
        if n_pages >= 3 and 2 * u.pages > n_pages:
            common[u.place] += u.length
    return {
        u.place for u in uses
        if not u.kind & (ARTICLE | HEADER) and 2 * linked[u.place] <= length[u.place] and 2 * common[u.place] <= length[u.place]
    }


def main_places(pages: list[list[Block]]) -> set[int]:
    """Places that hold main text on pages of one layout; copies of a page count once."""
    pages = list({tuple(b.text for b in page): page for page in pages}.values())
    seen = Counter(key for page in pages for key in {(b.place, b.text) for b in page})
    blocks = (b for page in pages for b in page)
    return slots_of([Use(b.place, b.kind, seen[b.place, b.text], len(b.text), b.linked, max(0, len(b.text) - b.linked)) for b in blocks], len(pages))


def fold(places: list[int], longest: int = 4) -> list[Part]:
    """Places, or groups of up to ``longest``, that follow each other alike as repeated parts."""
    parts, at = [], 0
    while at < len(places):
        for size in range(1, longest + 1):
            group, end = places[at : at + size], at + size
            while len(group) == size and places[end : end + size] == group:
                end += size
            if end > at + size:
                parts.append(Part(tuple(group), repeated=True))
                at = end
                break
        else:
            parts.append(Part((places[at],)))
            at += 1
    return parts


def align(wrapper: list[Part], page: list[Part]) -> list[Part]:
    """Generalise a wrapper so that it matches a further page."""
    out: list[Part] = []

    def add(part: Part) -> None:
        # Equal neighbours become one repeated part, so that matching never has to go back.
        if out and out[-1].places == part.places:
            part = Part(part.places, True, out.pop().optional and part.optional)
        out.append(part)

    for kind, a, b, c, d in SequenceMatcher(None, [p.places for p in wrapper], [p.places for p in page], autojunk=False).get_opcodes():
        if kind == "equal":
            for p, q in zip(wrapper[a:b], page[c:d]):
                add(Part(p.places, p.repeated or q.repeated, p.optional or q.optional))
        else:
            for p in [*wrapper[a:b], *page[c:d]]:
                add(p._replace(optional=True))
    return out


def _symbol(number: int) -> str:
    """A character for each place, none of which means anything in an expression."""
    return chr(0x10000 + number)


def expression(parts: list[Part], places: list[int]) -> str:
    """The wrapper as a regular expression in which each place is a character; repetition takes all it can."""
    number = {place: i for i, place in enumerate(places)}
    return "".join(
        f"(?:{''.join(_symbol(number[x]) for x in p.places)}){'*+' if p.repeated and p.optional else '++' if p.repeated else '?+' if p.optional else ''}"
        for p in parts
    )


@lru_cache(maxsize=1024)
def _compiled(expression: str, places: tuple[int, ...]) -> tuple[dict[int, str], re.Pattern[str]]:
    return {place: _symbol(i) for i, place in enumerate(places)}, re.compile(expression)


class Layout:
    """Pages that are built alike, and the parts that they have."""

    def __init__(self, parts: list[Part], pages: int):
        self.parts, self.pages = parts, pages
        self.places = {place for p in parts for place in p.places}
        self._wrapper: Wrapper | None = None

    @property
    def wrapper(self) -> Wrapper:
        if self._wrapper is None:
            places = sorted(self.places)
            self._wrapper = Wrapper(expression(self.parts, places), places)
        return self._wrapper

    def like(self, other: Layout) -> bool:
        return 2 * len(self.places & other.places) >= len(other.places) and len(self.parts) + len(other.parts) <= MAX_PARTS

    def cover(self, other: Layout, sequence: list[int] | None = None) -> None:
        """Generalise the parts so that they match those of ``other`` too, unless they match its ``sequence`` already."""
        self.pages += other.pages
        if sequence is None or not self.wrapper.matches(sequence):
            self.parts, self._wrapper = align(self.parts, other.parts), None
            self.places |= other.places


def add_layout(layouts: list[Layout], new: Layout, sequence: list[int] | None = None) -> None:
    """Let the first layout that is like ``new`` cover it, or else add it."""
    found = next((x for x in layouts if x.like(new)), None)
    if found:
        found.cover(new, sequence)
    elif len(new.parts) <= MAX_PARTS:
        layouts.append(new)


def by_pages(layouts: list[Layout]) -> list[Wrapper]:
    """The wrappers of layouts, that of most pages first."""
    return [x.wrapper for x in sorted(layouts, key=lambda x: (-x.pages, x.wrapper))]


def infer_wrappers_of(pages: list[list[Block]]) -> list[Wrapper]:
    """A wrapper for each layout among a few pages of one host, that of most pages first."""
    layouts: list[Layout] = []
    for sequence in sorted(([b.place for b in page] for page in pages if page), key=lambda s: (-len(s), s)):
        add_layout(layouts, Layout(fold(sequence), 1), sequence)
    wrappers = by_pages(layouts)
    members: dict[int | None, list[list[Block]]] = defaultdict(list)
    for page in pages:
        members[first_match([b.place for b in page], wrappers)].append(page)
    return [w._replace(slots=sorted(main_places(members[i]))) for i, w in enumerate(wrappers)]


def first_match(sequence: list[int], wrappers: list[Wrapper]) -> int | None:
    """Number of the first wrapper that matches a page with this sequence of places."""
    return next((i for i, wrapper in enumerate(wrappers) if wrapper.matches(sequence)), None)


def slots_for(page: list[Block], wrappers: list[Wrapper]) -> set[int]:
    """Places of main text on a page: those of the first wrapper that matches it, else those that it shows by itself."""
    found = first_match([b.place for b in page], wrappers)
    return main_places([page]) if found is None else set(wrappers[found].slots)


def extract(html: str | None, wrappers: list[Wrapper] = []) -> str:
    """Main text of a page, one line a block."""
    page = text_blocks(html)
    slots = slots_for(page, wrappers)
    return "\n".join(b.text for b in page if b.place in slots)


def host_of(url: Column) -> Column:
    """Host name of a URL in lower case; empty for NULL."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))


_BLOCK_ARRAY = "array<struct<place:long,kind:int,linked:int,text:string,again:boolean>>"
_BLOCK_TYPE = pa.list_(pa.struct([("place", pa.int64()), ("kind", pa.int32()), ("linked", pa.int32()), ("text", pa.string()), ("again", pa.bool_())]))
_WRAPPERS = pa.schema([("host", pa.string()), ("wrappers", pa.list_(pa.struct([("expression", pa.string()), ("places", pa.list_(pa.int64()))])))])
_LAYOUTS = pa.schema([("host", pa.string()), ("pages", pa.int64()), ("parts", pa.list_(pa.list_(pa.int64())))])
"""A part is a list of 2 if repeated, plus 1 if optional, and its places."""


def _block_rows(html: str | None) -> list[dict]:
    """The blocks of a page; ``again`` tells whether the same text stands earlier at the same place."""
    seen: set[tuple[int, str]] = set()
    rows = []
    for b in text_blocks(html):
        key = (b.place, b.text)
        rows.append({**b._asdict(), "again": key in seen})
        seen.add(key)
    return rows


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``blocks`` and ``shape``, a hash of the places of the blocks, of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                blocks = [_block_rows(h.as_py()) for h in part.column(3)]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(blocks, _BLOCK_TYPE)], names=["page_id", "url", "host", "blocks"])

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, host string, blocks {_BLOCK_ARRAY}"
    parsed = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), "html").mapInArrow(run, schema)
    return parsed.withColumn("shape", F.xxhash64("blocks.place"))


def _layouts(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[str, list[Layout]]]:
    """Layouts of each run of rows that are equal in the first ``keys`` columns: host, and group if the rows are single sequences."""
    last, found = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[:keys] != last:
                if last:
                    yield last[0], found
                last, found = row[:keys], []
            if keys == 2:
                add_layout(found, Layout(fold(row[-1]), row[-2]), row[-1])
            else:
                add_layout(found, Layout([Part(tuple(p[1:]), p[0] >= 2, p[0] % 2 == 1) for p in row[-1]], row[-2]))
    if last:
        yield last[0], found


def infer_wrappers(shapes: DataFrame) -> DataFrame:
    """One row per host with its ``wrappers``, from ``host``, ``shape``, ``places`` and number of ``pages`` of all sequences of places."""

    def align_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for host, found in _layouts(batches, 2):
            rows = [{"host": host, "pages": x.pages, "parts": [[2 * p.repeated + p.optional, *p.places] for p in x.parts]} for x in found]
            yield pa.RecordBatch.from_pylist(rows, _LAYOUTS)

    def align_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for host, found in _layouts(batches, 1):
            wrappers = [{"expression": w.expression, "places": w.places} for w in by_pages(found)]
            yield pa.RecordBatch.from_pylist([{"host": host, "wrappers": wrappers}], _WRAPPERS)

    grouped = shapes.select("host", F.pmod("shape", F.lit(GROUPS)).alias("group"), "pages", "places").repartition("host", "group")
    layouts = grouped.sortWithinPartitions("host", "group", F.desc(F.size("places")), "places").mapInArrow(align_sequences, "host string, pages long, parts array<array<long>>")
    ordered = layouts.repartition("host").sortWithinPartitions("host", F.desc(F.size("parts")), "parts", "pages")
    return ordered.mapInArrow(align_layouts, "host string, wrappers array<struct<expression:string,places:array<long>>>")


def match_wrappers(shapes: DataFrame, wrappers: DataFrame) -> DataFrame:
    """``host``, ``shape`` and ``layout``: the number of the host's first wrapper that matches, or the shape itself if none does."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, known = None, []
        for batch in batches:
            layouts = []
            for name, shape, places, found in zip(*batch.columns[:3], batch.column(3)):
                if name.as_py() != host:
                    host, known = name.as_py(), [Wrapper(**w) for w in found.as_py() or ()]
                match = first_match(places.as_py(), known)
                layouts.append(shape.as_py() if match is None else match)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(layouts, pa.int64())], names=["host", "shape", "layout"])

    rows = shapes.select("host", "shape", "places").sortWithinPartitions("host")
    return rows.join(wrappers, "host", "left").select("host", "shape", "places", "wrappers").mapInArrow(run, "host string, shape long, layout long")


def find_slots(parsed: DataFrame, layouts: DataFrame) -> DataFrame:
    """``slots``, the places of main text, of each ``host`` and ``layout``, from all text of its pages; copies of a page count once."""

    def outline(b: Column) -> Column:
        return F.struct(b.place, b.kind, b.linked, F.length(b.text).alias("length"), F.xxhash64(b.text).alias("text"), b.again)

    pages = parsed.select("host", "shape", F.transform("blocks", outline).alias("blocks")).distinct().join(layouts, ["host", "shape"])
    blocks = pages.select("host", "layout", F.posexplode("blocks").alias("at", "b")).select("host", "layout", "at", "b.*")
    sums = [F.sum(c).alias(c) for c in ("length", "linked", "prose", "begun")]
    counted = blocks.withColumns({"prose": F.greatest(F.lit(0), F.col("length") - F.col("linked")), "begun": (F.col("at") == 0).cast("int")})
    texts = counted.groupBy("host", "layout", "place", "kind", "text").agg(F.sum((~F.col("again")).cast("int")).alias("pages"), *sums)
    # Texts on equally many pages are added up, so that few rows are left of a layout, however many pages it has.
    uses = texts.groupBy("host", "layout", "place", "kind", "pages").agg(*sums)

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        found = slots_of([Use(*u) for u in group[[*Use._fields]].itertuples(index=False)], int(group["begun"].sum()))
        return pd.DataFrame({"host": group["host"].iloc[:1], "layout": group["layout"].iloc[:1], "slots": [sorted(found)]})

    return uses.groupBy("host", "layout").applyInPandas(choose, "host string, layout long, slots array<long>")


def main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page; empty for NULL or empty pages and for those without an article."""
    parsed = staged(spark, parsed_pages(pages), "parsed_pages")
    shapes = parsed.filter(F.size("blocks") > 0).groupBy("host", "shape", F.col("blocks.place").alias("places")).agg(F.count("*").alias("pages"))
    shapes = staged(spark, shapes, "page_shapes")
    layouts = staged(spark, match_wrappers(shapes, staged(spark, infer_wrappers(shapes), "wrappers")), "page_layouts")
    slots = staged(spark, layouts.join(find_slots(parsed, layouts), ["host", "layout"]).select("host", "shape", "slots"), "page_slots")
    chosen = F.filter("blocks", lambda b: F.array_contains(F.col("slots"), b.place))
    text = F.coalesce(F.array_join(F.transform(chosen, lambda b: b.text), "\n"), F.lit(""))
    return parsed.join(slots, ["host", "shape"], "left").select("page_id", "url", text.alias("text"))
