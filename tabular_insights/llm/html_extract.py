"""Main text of web pages with wrappers inferred per host.

Pages of one host come from the same templates. Their token streams are aligned one
after the other into a wrapper, a union-free regular expression: a text that differs
becomes a slot, a block that follows itself becomes a repeated group, and what only some
pages have becomes an optional group (after the RoadRunner algorithm, Crescenzi et al.,
2001). The wrapper shows where the content of the host's pages lies: in its ``article``
or ``main`` element, or else in the innermost element that holds most of the slots. Inside
it, slots are content, while a text that every page of the host repeats is part of the
template and is left out.

Wrappers are built within every batch of pages and merged per host afterwards, so all
pages count while only wrappers are shuffled.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.llm.tables import lower_ascii, saved, small_side
from tabular_insights.session import read_table

# Comments and elements without readable text, whole; tags; texts. A part that never
# ends reaches to the end of the page.
TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea)\b(?:.*?</(?P=raw)\s*>|.*)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*>?"
    r"|(?P<text>[^<]+|<)",
    re.I | re.S,
)
MARKS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that the next one of their kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
# Elements that are never part of an article's text.
DROPPED = frozenset("head nav footer aside form button select menu dialog".split())
# Words in the class, id or role of other elements that are not part of it either. Further
# words may stand beside them if they say no more than where or how it is shown.
DROPPED_MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer header "
    "menu modal nav navbar navigation newsletter notice notices popup promo related search share sharing sidebar social sponsor sponsored "
    "subscribe widget".split()
)
COMMENT_MARKS = frozenset("comment comments reply replies".split())
NEUTRAL_MARKS = frozenset(
    "area articles bar block body bottom box button buttons center column container content footer form group icons inline inner item items "
    "left links list main mobile outer panel posts right section signup site slot small sticky stories top unit wrap wrapper".split()
)
# Elements whose id names a place in the article rather than a part of the page.
ANCHORED = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd".split())
MAIN_TAGS = ("article", "main")

# Longest run of tokens that is looked for as a repeated block.
LONGEST_BLOCK = 12
# Groups in which a host's wrappers are merged before the last merge.
MERGE_GROUPS = 16
# Pages of a host from which a text that all of them repeat counts as template.
TEMPLATE_PAGES = 10


@dataclass(frozen=True)
class Token:
    """A tag (``name`` with its marks) or, if ``name`` is empty, a text."""

    name: str
    closing: bool = False
    marks: tuple[str, ...] = ()
    text: str = ""

    def symbol(self) -> str:
        return f"{'/' * self.closing}{'.'.join((self.name, *self.marks))}"


def tokens_of(page: str) -> Iterator[Token]:
    """Tags and texts of a page; comments, scripts and styles are left out."""
    for match in TOKEN.finditer(page):
        if match["text"]:
            yield Token("", text=match["text"])
        elif match["tag"]:
            name = match["tag"].lower()
            found = MARKS.findall(match["rest"]) if "=" in match["rest"] else ()
            marks = {m for kind, *value in found if kind.lower() != "id" or name not in ANCHORED for m in "".join(value).lower().split()}
            yield Token(name, bool(match["close"]), tuple(sorted(marks)))


# A wrapper is a list of nodes: a tag's symbol, ["text", checksum or None for a slot],
# ["+", nodes] for a repeated group or ["?", nodes] for an optional one.


def _shape(node: str | list) -> str:
    """What a node looks like when the texts in it are disregarded."""
    if isinstance(node, str):
        return node
    return "#" if node[0] == "text" else f"{node[0]}({' '.join(map(_shape, node[1]))})"


def _merged(a: list, b: list) -> list:
    """Two runs of nodes of the same shape as one; differing texts become slots."""
    out = []
    for x, y in zip(a, b):
        if isinstance(x, str):
            out.append(x)
        elif x[0] == "text":
            out.append(x if x[1] == y[1] else ["text", None])
        else:
            out.append([x[0], _merged(x[1], y[1])])
    return out


def fold(nodes: list) -> list:
    """Replace blocks that follow themselves by repeated groups, short blocks first."""
    shapes = list(map(_shape, nodes))
    for length in range(1, LONGEST_BLOCK + 1):
        out, out_shapes, i = [], [], 0
        while i < len(nodes):
            block = shapes[i : i + length]
            end = i + length
            if shapes[end : end + length] != block:
                out.append(nodes[i])
                out_shapes.append(shapes[i])
                i += 1
                continue
            group = nodes[i:end]
            while shapes[end : end + length] == block:
                group = _merged(group, nodes[end : end + length])
                end += length
            out.append(["+", group])
            out_shapes.append(_shape(out[-1]))
            i = end
        nodes, shapes = out, out_shapes
    return nodes


def _regroup(nodes: list, other: list) -> list:
    """Group runs of ``nodes`` that appear in ``other`` as a repeated or optional group."""
    groups = {_shape(n): n[0] for n in other if isinstance(n, list) and n[0] != "text"}
    for shape, kind in groups.items():
        inner = next(n for n in other if _shape(n) == shape)[1]
        block = list(map(_shape, inner))
        shapes, out, i = list(map(_shape, nodes)), [], 0
        while i < len(nodes):
            if shapes[i : i + len(block)] == block:
                out.append([kind, nodes[i : i + len(block)]])
                i += len(block)
            else:
                out.append(nodes[i])
                i += 1
        nodes = out
    return nodes


def _core(optional: list) -> list:
    """What an optional group holds, without further groups around all of it."""
    inner = optional[1]
    while len(inner) == 1 and isinstance(inner[0], list) and inner[0][0] != "text":
        inner = inner[0][1]
    return inner


def _tidy(nodes: list) -> list:
    """Keep each of several neighbouring optional groups once; a second one of the same
    shape makes it repeated. A wrapper thus grows with the kinds of blocks on a host's
    pages and not with the number of pages."""
    out: list = []
    seen: dict[str, int] = {}
    for node in nodes:
        if not isinstance(node, list) or node[0] != "?":
            seen.clear()
            out.append(node)
            continue
        core = _core(node)
        shape = " ".join(map(_shape, core))
        if shape in seen:
            at = seen[shape]
            out[at] = ["?", [["+", _merged(_core(out[at]), core)]]]
        else:
            seen[shape] = len(out)
            out.append(node)
    return out


def _optional(part: list) -> list:
    """Nodes that only some pages have; groups that are optional already stay as they are."""
    out: list = []
    run: list = []
    for node in [*part, None]:
        if node is None or (isinstance(node, list) and node[0] == "?"):
            out += [["?", run]] if run else []
            out += [node] if node else []
            run = []
        else:
            run.append(node)
    return out


def align(a: list, b: list) -> list:
    """The wrapper that covers ``a`` and ``b``, up to the order of neighbouring optional
    groups."""
    if list(map(_shape, a)) == list(map(_shape, b)):
        return _merged(a, b)
    a, b = _regroup(a, b), _regroup(b, a)
    left, right = list(map(_shape, a)), list(map(_shape, b))
    out: list = []
    for step, i, i2, j, j2 in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if step == "equal":
            out += _merged(a[i:i2], b[j:j2])
        else:
            out += _optional(a[i:i2]) + _optional(b[j:j2])
    return _tidy(out)


def wrapper_of(page: str) -> list:
    """The wrapper of a single page."""
    nodes = [t.symbol() if t.name else ["text", crc32(t.text.encode())] for t in tokens_of(page) if t.name or not t.text.isspace()]
    return fold(nodes)


def _slots(nodes: list, path: tuple[str, ...], found: dict[tuple[str, ...], int], weight: int = 1) -> tuple[str, ...]:
    """Count the text slots under every element path; repeated ones weigh more."""
    for node in nodes:
        if isinstance(node, list):
            if node[0] != "text":
                path = _slots(node[1], path, found, weight * 3 if node[0] == "+" else weight)
            elif node[1] is None:
                for depth in range(1, len(path) + 1):
                    found[path[:depth]] = found.get(path[:depth], 0) + weight
        elif not node.startswith("/"):
            if node.split(".")[0] not in VOID:
                path = (*path, node)
        else:
            name = node[1:].split(".")[0]
            at = max((k for k, p in enumerate(path) if p.split(".")[0] == name), default=None)
            path = path if at is None else path[:at]
    return path


@lru_cache(maxsize=10_000)
def part_named(mark: str) -> str:
    """What a class, id or role says of an element: ``comment``, ``other`` for another part
    that is no article text, or nothing."""
    words = set(re.split(r"[_-]+", mark)) - {""}
    if COMMENT_MARKS & words and words <= COMMENT_MARKS | NEUTRAL_MARKS:
        return "comment"
    return "other" if DROPPED_MARKS & words and words <= DROPPED_MARKS | NEUTRAL_MARKS else ""


def _dropped_by(name: str, marks: tuple[str, ...], in_main: bool) -> int:
    """0 for article text, 1 for an element that its marks name as another part of the page,
    2 for one that is no article text wherever it stands."""
    if name in DROPPED or (name == "header" and not in_main):
        return 2
    parts = {part_named(mark) for mark in marks} if name not in ("html", "body") else set()
    return 2 if "comment" in parts else int("other" in parts)


def main_element(wrapper: list) -> str:
    """The symbol of the element that holds the content of the wrapper's pages."""
    found: dict[tuple[str, ...], int] = {}
    symbols = json.dumps(wrapper)
    for tag in MAIN_TAGS:
        if match := re.search(rf'"({tag}(?:\.[^"]*)?)"', symbols):
            return match[1].split(".")[0]
    _slots(wrapper, (), found)
    kept = {p: n for p, n in found.items() if not any(_dropped_by(s.split(".")[0], tuple(s.split(".")[1:]), False) for s in p)}
    total = max(kept.values(), default=0)
    return max((p for p, n in kept.items() if 5 * n >= 4 * total), key=len, default=("body",))[-1]


def template_texts(wrapper: list, pages: int) -> list[int]:
    """Checksums of the texts that all of a host's pages repeat at the same place.

    There are none where the pages are too few to tell, or where nothing on them differs.
    """
    constant = {node[1] for node in wrapper if isinstance(node, list) and node[0] == "text" and node[1] is not None}
    return sorted(constant) if pages >= TEMPLATE_PAGES and '["text", null]' in json.dumps(wrapper) else []


def main_text(page: str, main: str, template: frozenset[int] = frozenset()) -> str:
    """The text inside the page's ``main`` elements, or in its body if it has none.

    Blocks that consist of ``template`` texts (checksums) are left out. Character
    references are decoded, white space in a block becomes one space, and blocks are joined
    by one space.
    """
    within, everywhere = [], []
    stack: list[tuple[str, bool, int]] = []  # name, inside main, dropped
    line: list[str] = []
    inside, dropped = False, 0

    def end_block() -> None:
        own = template and any(part.strip() and crc32(part.encode()) not in template for part in line)
        if (own or not template) and (text := " ".join(html.unescape("".join(line)).split())):
            everywhere.append(text)
            if inside:
                within.append(text)
        line.clear()

    for token in tokens_of(page):
        if not token.name:
            if not dropped:
                line.append(token.text)
            continue
        if token.name == "br":
            line.append(" ")
        elif token.name not in INLINE:
            end_block()
        if token.closing or (token.name in SELF_CLOSING and stack and stack[-1][0] == token.name):
            at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == token.name), None)
            if at is not None:
                if inside and not (at and stack[at - 1][1]):
                    end_block()
                del stack[at:]
                _, inside, dropped = stack[-1] if stack else ("", False, 0)
        if not token.closing and token.name not in VOID:
            if not inside and main in (token.name, token.symbol()):
                end_block()
                # Marks around the main element describe the page and not this element.
                inside, dropped = True, dropped if dropped == 2 else 0
            dropped = max(dropped, _dropped_by(token.name, token.marks, inside))
            stack.append((token.name, inside, dropped))
    end_block()
    return " ".join(within or everywhere)


def _batch_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host and batch, with the number of its pages."""
    for batch in batches:
        wrappers: dict[str, list] = {}
        pages: dict[str, int] = {}
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = wrapper_of(page)
            wrappers[host] = align(wrappers[host], own) if host in wrappers else own
            pages[host] = pages.get(host, 0) + 1
        columns = [pa.array(wrappers, pa.string()), pa.array(map(json.dumps, wrappers.values()), pa.string()), pa.array(pages.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["host", "wrapper", "pages"])


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    ordered = sorted(set(rows["wrapper"]))
    merged = json.loads(ordered[0])
    for other in ordered[1:]:
        merged = align(merged, json.loads(other))
    return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": json.dumps(merged), "pages": rows["pages"].sum()})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper (as JSON) of every host, from all of its pages, and their number.

    ``pages`` has host and html.
    """
    schema = "host string, wrapper string, pages long"
    parts = pages.select("host", "html").mapInArrow(_batch_wrappers, schema).groupBy("host", "wrapper").agg(F.sum("pages").alias("pages"))
    some = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_GROUPS)).alias("part")).applyInPandas(_merge, schema)
    return some.groupBy("host").applyInPandas(_merge, schema)


def extract_main_text(pages: DataFrame, id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Main text of every page: id, url and ``text``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out, and so are blocks that all pages of a host repeat, if it
    has ``TEMPLATE_PAGES`` or more. Null and empty pages have an empty text, and so have
    pages without readable text. Pages without a host share one wrapper. Repeated rows
    each get their text; an empty table gives no rows. Texts of any length are kept whole,
    and further columns are ignored.
    """
    host = lower_ascii(F.coalesce(F.regexp_extract(F.col(url), r"://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id), F.col(url), host.alias("host"), F.coalesce(F.col(page), F.lit("")).alias("html"))
    wrappers = saved(infer_wrappers(rows), "wrappers")

    def read(wrappers: pa.Array, pages: pa.Array) -> pa.Array:
        facts = [(json.loads(wrapper), n) for wrapper, n in zip(wrappers.to_pylist(), pages.to_pylist())]
        columns = [pa.array([main_element(w) for w, _ in facts], pa.string()), pa.array([template_texts(w, n) for w, n in facts], pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["main", "template"])

    facts = wrappers.select("host", F.arrow_udf(read, "main string, template array<long>")("wrapper", "pages").alias("facts"))
    elements = small_side(saved(facts.select("host", "facts.*"), "main-elements"))

    def texts(pages: pa.Array, mains: pa.Array, templates: pa.Array) -> pa.Array:
        rows = zip(pages.to_pylist(), mains.to_pylist(), templates.to_pylist())
        return pa.array([main_text(page, main or "body", frozenset(template or ())) for page, main, template in rows], pa.string())

    return rows.join(elements, "host", "left").select(id, url, F.arrow_udf(texts, "string")("html", "main", "template").alias("text"))


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages`` with its length."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
