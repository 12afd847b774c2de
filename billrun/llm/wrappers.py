"""Main text of web pages, by wrappers learned from the pages of each host.

Pages of one host are filled-in copies of few templates.  Every page is a stream of
block tags and texts; runs of equal elements fold into one repeated element.  Aligning
the streams of a host, one after another, resolves each mismatch: an element that some
pages lack becomes optional, and a text that differs becomes a slot.  What remains is a
regular expression without alternatives, the wrapper.  It shows where the host's pages
hold their text, and which texts within it are notices that every page repeats.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun.llm.common import read, settle

TOKEN = re.compile(
    r"<!--.*?(?:-->|(?P<cut>\Z))"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object|math)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</(?P=raw)\s*>|(?P<torn>\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?:(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|(?P<odd>[^>]*)>)"
    r"|<[!?][^>]*>",
    re.I | re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where one of their kind or a block begins.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: Elements and names of parts that are not the article.
ASIDE = frozenset("head nav footer aside form button select dialog menu menuitem fieldset".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar aside footer "
    "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup login share sharing social related recommended "
    "pagination pager comment comments commentlist disqus reply replies respond complementary contentinfo search".split()
)
#: Parts that may hold more text than the article, and articles of their own.
BESIDE = frozenset("related recommended comment comments commentlist disqus reply replies respond".split())
#: Words of a name that tell an element's place or shape, not what it holds.
SHAPE = frozenset(
    "area article articles author bar blog block body bottom box button buttons container content count entry footer form global group header icon inner "
    "item items label left link links list logo main meta message news outer page panel post posts primary results right row secondary section site "
    "slot stories story text thread title top unit widget wrap wrapper".split()
)
#: Words before a part's name that tell how the page is laid out, not what the element is.
LAYOUT = frozenset("no has with without".split())
#: Parts of a page's top; an article's own header belongs to it.
TOP = frozenset(["header", "masthead", "topbar"])
MAIN = frozenset(["article", "main"])
MAIN_NAMES = frozenset(["article", "articlebody", "main", "content", "post", "entry", "story"])
#: Elements whose text is taken as the page's own where no second page shows what varies.
OWN_TEXT = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Differences that one host's wrapper keeps apart; further elements only add to their parent's text.
MOST_PARTS = 2000
#: Elements within elements that a wrapper tells apart.
MOST_DEPTH = 60
#: Pages of a host that must all hold a text before it can be a notice.
NOTICE_PAGES = 4
#: Share of a page's main text that notices stay below; pages that repeat more are copies.
NOTICE_SHARE = 1 / 3


def _names(rest: str) -> list[str]:
    """The element's names in lower case, each with its words joined by hyphens."""
    found = " ".join("".join(m) for m in NAMES.findall(rest)) if "=" in rest else ""
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", found).lower().split()
    return [name for name in ("-".join(re.findall(r"[a-z]+", name)) for name in names) if name]


class Element:
    """An open element: its label (tag and names), the one around it, and the labels down to it."""

    __slots__ = ("tag", "label", "parent", "path", "place")

    def __init__(self, tag: str, label: str, parent: Element | None):
        self.tag, self.label, self.parent = tag, label, parent
        above = parent.path if parent else ()
        self.path = (*above, label) if parent and len(above) < MOST_DEPTH else above
        #: What a reader of the page found out about the element.
        self.place = None


def blocks(page: str) -> Iterator[tuple[Element, str, int]]:
    """The page's blocks of text in order: the element around it, its text, and the characters in links.

    White space is one space; character references are decoded.
    """
    path = [Element("", "", None)]
    tags: Counter = Counter()
    text: list[str] = []
    linked = in_link = 0
    at = 0

    def flush():
        nonlocal linked
        said = " ".join(html.unescape("".join(text)).split())
        text.clear()
        out = [(path[-1], said, linked)] if said else []
        linked = 0
        return out

    def close():
        tags[path.pop().tag] -= 1

    # No tag ends after the last bracket, so none is looked for there.
    last = page.rfind(">") + 1
    for m in TOKEN.finditer(page, 0, last):
        if m.start() > at:
            text.append(page[at : m.start()])
            linked += in_link and m.start() - at
        at = m.end() if m["cut"] is None and m["torn"] is None else len(page)
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        rest = m["rest"] or m["odd"] or ""
        if tag in INLINE or tag in ("br", "img", "input"):
            if tag == "a":
                in_link = not m["end"]
            elif tag == "br":
                text.append(" ")
            names = [] if m["end"] or tag in VOID else _names(rest)
            if not any(map(_names_aside, names)) and not (m["end"] and tags[tag]):
                continue
        yield from flush()
        if m["end"]:
            if tags[tag]:
                while path[-1].tag != tag:
                    close()
                close()
            continue
        while path[-1].tag in CLOSED_BY and (CLOSED_BY[path[-1].tag] is None or tag in CLOSED_BY[path[-1].tag]) and tag not in INLINE:
            close()
        if tag not in VOID:
            path.append(Element(tag, " ".join([tag, *_names(rest)]), path[-1]))
            tags[tag] += 1
    if at < len(page):
        text.append(page[at:].partition("<!--")[0])
    yield from flush()


@lru_cache(100_000)
def _names_aside(name: str, asides: frozenset = ASIDE_NAMES) -> bool:
    """Whether a name says aside: by its last word, or by a word beside which the others only tell place or shape.

    "cookie-notice" and "ad-box" do; "ad-hoc-report" and "has-sidebar" do not.
    """
    words = name.split("-")
    said = [word in asides and before not in LAYOUT for before, word in zip(["", *words], words)]
    return said[-1] or any(said) and all(is_aside or word in SHAPE or len(word) == 1 for is_aside, word in zip(said, words))


def _words(label: str) -> list[str]:
    return label.replace("-", " ").split()[1:]


@lru_cache(100_000)
def _is_aside(label: str, top: bool) -> bool:
    tag, *names = label.split(" ")
    if tag in ("html", "body"):
        return False
    return tag in ASIDE or any(map(_names_aside, names)) or top and (tag in TOP or any(_names_aside(name, TOP) for name in names))


def _is_main(label: str) -> bool:
    tag = label.split(" ")[0]
    return tag in MAIN or tag in ("div", "section", "td") and not MAIN_NAMES.isdisjoint(_words(label))


def _short(said: str) -> str:
    """The text itself, or a hash of all of a long one."""
    return said if len(said) <= 200 else xxhash.xxh3_128_hexdigest(said.encode("utf-8", "surrogatepass"))


def page_wrapper(page: str | list) -> list:
    """A page, or its blocks, as an expression: [label, optional, repeated, text or None for a slot, characters outside links, parts, pages]."""
    root = ["", False, False, "", 0, [], 1]
    last: tuple[str, ...] = ()
    open_ = [root]
    for element, said, linked in blocks(page) if isinstance(page, str) else page:
        path = element.path
        same = 0
        while same < min(len(path), len(last)) and path[same] == last[same] and same + 1 < len(open_):
            same += 1
        del open_[same + 1 :]
        for label in path[same:]:
            parts = open_[-1][5]
            if parts and parts[-1][0] == label:
                parts[-1][2] = True
            else:
                parts.append([label, False, False, "", 0, [], 1])
            open_.append(parts[-1])
        own = open_[-1]
        own[2] = own[2] or path == last != ()
        text = _short(said)
        own[3] = text if own[3] in ("", text) else None
        own[4] += max(0, len(said) - linked)
        last = path
    return root


def align(a: list, b: list) -> list:
    """The expression that covers both: parts only one has are optional, texts that differ are slots."""
    a[1], a[2] = a[1] or b[1], a[2] or b[2]
    a[3] = a[3] if a[3] == b[3] else None
    a[4] += b[4]
    a[6] += b[6]
    mine, other = [p[0] for p in a[5]], [p[0] for p in b[5]]
    if mine == other:
        for x, y in zip(a[5], b[5]):
            align(x, y)
        return a
    parts = []
    for kind, i, j, k, m in SequenceMatcher(None, mine, other, autojunk=False).get_opcodes():
        if kind == "equal":
            parts += [align(x, y) for x, y in zip(a[5][i:j], b[5][k:m])]
        else:
            for part in a[5][i:j] + b[5][k:m]:
                part[1] = True
                parts.append(part)
    # Equal neighbours fold into one repeated part.
    a[5] = []
    for part in parts:
        if a[5] and a[5][-1][0] == part[0]:
            align(a[5][-1], part)
            a[5][-1][2] = True
        elif len(a[5]) < MOST_PARTS:
            a[5].append(part)
        else:
            a[4] += part[4]
    return a


def _wrapper_and_texts(page: str) -> list:
    """The page's wrapper and its texts, long ones as hashes."""
    found = list(blocks(page))
    return [page_wrapper(found), sorted({_short(said) for _, said, _ in found})]


def cover(a: list, b: list) -> list:
    """The wrapper that covers both, and the texts that all of their pages hold."""
    return [align(a[0], b[0]), sorted(set(a[1]).intersection(b[1]))]


def _holders(wrapper: list) -> list[str]:
    """Labels that look like an aside's, of elements that hold more of the main text than all that stands outside asides."""

    def size(part: list, main: bool) -> int:
        own = part[4] if main else 0
        return own + sum(size(p, main or _is_main(p[0])) for p in part[5] if not _is_aside(p[0], True))

    held, outside = [], size(wrapper, True)

    def look(part: list) -> None:
        for p in part[5]:
            tag = p[0].split(" ")[0]
            if _is_aside(p[0], True):
                if tag in ASIDE - {"form"} or not BESIDE.isdisjoint(_words(p[0])) or size(p, tag == "form" or _is_main(p[0])) <= outside:
                    continue
                held.append(p[0])
            look(p)

    look(wrapper)
    return sorted(set(held))


def main_part(wrapper: list) -> dict:
    """Where a host's pages hold their text: labels down to it, and texts around it that every page repeats."""
    weight: dict[str, int] = {}
    holders = _holders(wrapper)

    def aside(part: list) -> bool:
        return part[0] not in holders and _is_aside(part[0], True)

    def size(part: list) -> int:
        return part[4] + sum(size(p) for p in part[5] if not aside(p))

    def named(part: list) -> None:
        for p in part[5]:
            if aside(p):
                continue
            if _is_main(p[0]):
                weight[p[0]] = weight.get(p[0], 0) + size(p)
            named(p)

    named(wrapper)
    tags = {k: v for k, v in weight.items() if k.split()[0] in MAIN} or weight
    if tags and max(tags.values()) * 4 >= size(wrapper):
        # Of an article within a main part, the inner one holds it as closely.
        most = max(tags.values())
        inner = [k for k, v in tags.items() if v * 10 >= most * 9]
        return {"main": sorted(inner, key=lambda k: (k.split()[0] != "article", k))[0], "fixed": [], "holders": holders}
    single = wrapper[6] == 1

    def differs(p: list, optional: bool) -> bool:
        """Whether the element's own text, links aside, is not the same on all pages."""
        return p[4] > 0 and (p[3] is None or p[3] != "" and (optional or single and p[0].split(" ")[0] in OWN_TEXT))

    def varies(p: list, optional: bool = False) -> bool:
        optional = optional or p[1]
        return differs(p, optional) or any(varies(q, optional) for q in p[5] if not aside(q))

    def fixed(p: list) -> set[str]:
        own = {p[3]} if p[3] and p[6] > 1 else set()
        return own.union(*(fixed(q) for q in p[5] if not q[1] and not q[2]))

    # Down to the innermost element that holds all text that varies.
    path, part = [], wrapper
    while not differs(part, False):
        inner = [p for p in part[5] if not aside(p) and varies(p)]
        if len(inner) != 1 or inner[0][1] or inner[0][2]:
            break
        part = inner[0]
        path.append(part[0])
    return {"path": path, "fixed": sorted(fixed(part)) if varies(part) else [], "holders": holders}


def main_text(page: str, where: dict) -> str:
    """The blocks of a page's main part, one on each line."""
    main, down, holders = where.get("main"), where.get("path", []), where["holders"]

    def place(element: Element) -> tuple[bool, bool, int]:
        """Whether the element is within the main part, whether it is an aside, and how many labels down to the main part it follows."""
        above = []
        while element.place is None and element.parent:
            above.append(element)
            element = element.parent
        inside, aside, depth = element.place or (False, False, 0)
        for level, element in enumerate(reversed(above), len(element.path)):
            inside = inside or element.label == main
            aside = aside or element.label not in holders and _is_aside(element.label, not inside)
            depth += depth == level < len(down) and element.label == down[level]
            element.place = inside, aside, depth
        return inside, aside, depth

    found, rest = [], []
    for element, said, _ in blocks(page):
        inside, aside, depth = place(element)
        if aside:
            continue
        rest.append(said)
        if inside if main is not None else depth == len(down) and _short(said) not in where["fixed"]:
            found.append(said)
    found = found or rest
    notices = set(where["notices"])
    own = [said for said in found if _short(said) not in notices]
    if sum(map(len, found)) * (1 - NOTICE_SHARE) < sum(map(len, own)):
        found = own
    return "\n".join(found)


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/]*:?//([^/?#:]*)", 1))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``main``, where its pages hold their text, from all pages of each host."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                new = _wrapper_and_texts(page.as_py())
                wrappers[host] = cover(wrappers[host], new) if host in wrappers else new
        part = TaskContext.get().partitionId()
        for host, wrapper in wrappers.items():
            yield pa.RecordBatch.from_pydict({"host": [host], "lot": pa.array([part % 64], pa.int32()), "wrapper": [json.dumps(wrapper)]})

    def joined(texts: pd.Series) -> list:
        wrapper = json.loads(texts.iloc[0])
        for text in texts.iloc[1:]:
            wrapper = cover(wrapper, json.loads(text))
        return wrapper

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"host": rows["host"].iloc[0], "lot": 0, "wrapper": json.dumps(joined(rows["wrapper"].sort_values()))}])

    def final(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper, texts = joined(rows["wrapper"].sort_values())
        where = main_part(wrapper) | {"notices": texts if wrapper[6] >= NOTICE_PAGES else []}
        return pd.DataFrame([{"host": rows["host"].iloc[0], "main": json.dumps(where)}])

    kind = "host string, lot int, wrapper string"
    found = pages.select(_host(F.col("url")).alias("host"), F.coalesce("html", F.lit(""))).mapInArrow(local, kind)
    # In two steps, since a host may have pages in every task.
    return found.groupBy("host", "lot").applyInPandas(merge, kind).groupBy("host").applyInPandas(final, "host string, main string")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Blocks
    of text stand on lines of their own.  Left out are menus, page headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and readers' comments.  A null or
    empty page has empty text.  Pages without a host share one wrapper.
    """
    where = settle(learn_wrappers(pages), "wrappers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict] = {}
        for batch in batches:
            texts = []
            for page, main in zip(batch.column(2), batch.column(3).to_pylist()):
                if main not in known:
                    known[main] = json.loads(main)
                texts.append(main_text(page.as_py(), known[main]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    own = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"), _host(F.col("url")).alias("host"))
    return own.join(where, "host").select("page_id", "url", "html", "main").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
