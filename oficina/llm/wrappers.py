"""Main text of web pages by union-free wrappers, one inferred for each host.

Pages of a host share templates.  A page is read as a stream of block tags and text slots
in which repeated groups are folded, so that a list or an article of any length looks the
same.  The different streams of a host are then aligned one after another: what only some
have becomes optional, what some have several times becomes a repeated group.  The result
is a regular expression without alternatives, the wrapper.  It says which slots of the
host hold the article; menus, headers, footers, sidebars, notices, adverts, forms and
reader comments are known by the tags and names around them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.common import cut, small_batches, table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<(?:/?[a-z][^<>]*)\Z", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: White space of HTML, and the no-break space that pages use for it.
_SPACE = re.compile(r"[\s ]+")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr input link meta source track".split())
#: Elements whose end tag is often left out; the next tag of the row ends them.
LOOSE = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BESIDE = frozenset("nav header footer aside form button select textarea menu dialog head".split())
#: Words in a class, id or role that mark a block beside the article.
BESIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?s?|banner|navigation|nav|navbar|menu|"
    r"breadcrumbs?|sidebar|side|footer|masthead|header|site-header|cookies?|consent|notices?|gdpr|popup|modal|newsletter|subscribe|"
    r"share|sharing|social|related|recommended|comments?|disqus|replies|reply|respond|login|search|toolbar|complementary|"
    r"contentinfo|pagination|pager|tags|widget)(?=$|[\s_-]|\d)", re.IGNORECASE)
MAIN = re.compile(r"^(?:article|main)\b|[.\s](?:article|main|content|post|entry|story)(?:[-_](?:body|content|text))?(?=$|\s)", re.IGNORECASE)
LONGEST_GROUP = 12


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Each block of text with the tags around it, outermost first, in page order."""
    stack: list[str] = []
    text: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[tuple[str, ...], str]]:
        line = _SPACE.sub(" ", unescape("".join(text))).strip()
        text.clear()
        if line:
            yield tuple(stack), line

    for m in _TOKEN.finditer(html):
        text.append(html[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name or name in INLINE:
            continue
        if name in VOID:
            text.append(" ")
            continue
        yield from flush()
        if m[2]:
            open_ = [k for k, s in enumerate(stack) if s.split(".", 1)[0] == name]
            if open_:
                del stack[open_[-1]:]
            continue
        while stack and stack[-1].split(".", 1)[0] in LOOSE.get(name, ()):
            stack.pop()
        if stack and stack[-1].split(".", 1)[0] == "p":  # a paragraph holds no other block
            stack.pop()
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])) if "=" in m[4] else ""
        stack.append(f"{name}.{re.sub(r'[0-9]+', '', names)}" if names else name)
    text.append(html[at:])
    yield from flush()


def fold(stream: list[str]) -> list[tuple[tuple[str, ...], bool]]:
    """Items (group, repeated): a group that follows itself is kept once and marked."""
    items: list[tuple[tuple[str, ...], bool]] = [((x,), False) for x in stream]
    for size in range(1, LONGEST_GROUP + 1):
        out: list[tuple[tuple[str, ...], bool]] = []
        k = 0
        while k < len(items):
            group, end = items[k:k + size], k + size
            while len(group) == size and items[end:end + size] == group:
                end += size
            if end > k + size:
                out.append((tuple(x for part, _ in group for x in part), True))
                k = end
            else:
                out.append(items[k])
                k += 1
        items = out
    return items


def stream(html: str) -> list[tuple[tuple[str, ...], bool]]:
    """The folded slots of a page; a slot is named by the tags around it."""
    return fold(["/".join(path) for path, _ in blocks(html)])


def align(wrapper: list, page: list) -> list:
    """Extend a wrapper, items (group, repeated, optional), so that it also matches ``page``."""
    out = []
    match = SequenceMatcher(None, [x[0] for x in wrapper], [x[0] for x in page], autojunk=False)
    for kind, a0, a1, b0, b1 in match.get_opcodes():
        left, right = wrapper[a0:a1], page[b0:b1]
        if kind == "equal":
            out += [(a[0], a[1] or b[1], a[2] or b[2]) for a, b in zip(left, right)]
            continue
        flat = [tuple(x for part in side for x in part[0]) for side in (left, right)]
        if flat[0] == flat[1]:  # one side has a group once that the other repeats
            out.append((flat[0], True, any(x[2] for x in left) or any(x[2] for x in right)))
        else:
            out += [(g, r, True) for g, r, _ in (*left, *right)]
    return out


def infer(streams: list[list]) -> list:
    """The wrapper of all streams: the longest first, the others aligned to it in turn."""
    wrapper: list = []
    for k, page in enumerate(sorted(streams, key=lambda s: (-len(s), s))):
        page = [(tuple(x[0]), bool(x[1]), bool(x[2]) if len(x) > 2 else False) for x in page]
        wrapper = page if k == 0 else align(wrapper, page)
    return wrapper


def article_slots(wrapper: list) -> set[str]:
    """The slots of the wrapper that hold the article."""
    slots = {slot for group, _, _ in wrapper for slot in group}
    own = {s for s in slots if not beside(s)}
    return {s for s in own if any(MAIN.search(tag) for tag in s.split("/"))} or own


def beside(slot: str) -> bool:
    """Whether a tag around the slot marks a part beside the article."""
    tags = slot.split("/")
    inner = next((k for k, tag in enumerate(tags) if re.match(r"(?:article|main)\b", tag)), -1)
    for k, tag in enumerate(tags):
        name, _, names = tag.partition(".")
        if name in BESIDE and not (name == "header" and k > inner >= 0):  # an article's own header has its title
            return True
        if name not in ("html", "body", "article", "main") and BESIDE_NAMES.search(names):
            return True
    return False


def main_text(html: str, slots: set[str]) -> str:
    """The blocks in the article's slots, one line each.

    A page without any of them is of another template than those that marked the article:
    there all blocks count that aren't beside it.
    """
    found = [("/".join(path), line) for path, line in blocks(html)]
    lines = [line for slot, line in found if slot in slots] or [line for slot, line in found if not beside(slot)]
    return "\n".join(lines)


def wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``slots``, the article's slots in the wrapper inferred from all its pages.

    Equal streams are counted once before they meet, and those of one host are aligned in
    portions first, so a host with a large share of all pages is not gathered.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = sorted({(host or "", json.dumps(stream(html or ""))) for host, html in
                           zip(batch["host"].to_pylist(), batch["html"].to_pylist())})
            yield pa.record_batch([pa.array([x[k] for x in seen], pa.string()) for k in (0, 1)], names=["host", "stream"])

    def meet(part: pa.Table) -> pa.Table:
        return pa.table({"host": part["host"][:1], "stream": [json.dumps(infer([json.loads(x) for x in part["stream"].to_pylist()]))]})

    def decide(part: pa.Table) -> pa.Table:
        slots = article_slots(infer([json.loads(x) for x in part["stream"].to_pylist()]))
        return pa.table({"host": part["host"][:1], "slots": pa.array([sorted(slots)], pa.list_(pa.string()))})

    streams = pages.mapInArrow(read, "host string, stream string").distinct()
    portions = streams.withColumn("portion", F.pmod(F.xxhash64("stream"), F.lit(64)))
    return (portions.groupBy("host", "portion").applyInArrow(meet, "host string, stream string")
            .groupBy("host").applyInArrow(decide, "host string, slots array<string>"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` of every page.

    Null or empty html gives an empty text.  Pages without a url share one wrapper.
    """
    small_batches(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), "html")

    @F.arrow_udf("string")
    def text(html: pa.Array, slots: pa.Array) -> pa.Array:
        return pa.array([main_text(h or "", set(s or ())) for h, s in zip(html.to_pylist(), slots.to_pylist())], pa.string())

    slots = cut(wrappers(rows.select("host", "html")))  # a table of its own, so that the join can split a large host
    found = rows.join(slots, "host", "left").select("page_id", "url", text("html", "slots").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract(table(spark, root, "pages"))
