"""Main text of web pages by comparison with the page whose URL comes next on the same host.

Pages of one host share a template. Neighbours in URL order are aligned line by line by their longest common
subsequence, and lines that both have are deleted as template. Where a page marks its article, text outside the mark is
none of it, and text that stands directly in the article is protected: a sentence quoted by two articles is no template.
Boxes inside the article are not protected; a box all of whose lines the neighbour has too is deleted.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_table

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"""
                  r"""|<(/?)([a-z][\w:-]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S | re.I)
_BLOCKS = set("address article blockquote body center dd div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section table tr ul".split())
_APART = set("br td th img".split())
_BESIDE = set("head nav header footer aside form button dialog menu".split())
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|cookies?|consent|sidebar|comments?|replies|respond|disqus\w*|menu|nav|navbar|navigation"""
                    r"""|breadcrumbs?|footer|(?:site|page|top)-header|masthead|newsletter|subscribe|share|sharing|social|related|promo\w*|popup|modal|notices?|alert|sponsor\w*|login|search)(?![a-z])""", re.I)


#: Elements that hold blocks of their own; only these are left out by name, never a heading, a rule or a paragraph.
_BOXES = set("center div dl fieldset figure ol section span table ul".split())


@dataclass
class Page:
    """Lines of a page outside menus, forms and the like.

    ``box`` tells for each line which box inside the article holds it: 0 for text directly in the article, -1 outside.
    """

    lines: list[str] = field(default_factory=list)
    box: list[int] = field(default_factory=list)


def read_page(html: str) -> Page:
    page, text, at = Page(), [], 0
    hidden, depth, inside, heading, header = "", 0, 0, False, False
    boxes: list[tuple[str, int]] = []
    opened = 0

    def close_line() -> None:
        line = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        if line and (heading or not header):
            page.lines.append(line)
            page.box.append((boxes[-1][1] if boxes else 0) if inside else -1)

    for tag in _TAG.finditer(html):
        if not hidden:
            text.append(html[at:tag.start()])
        at = tag.end()
        if not tag[3]:
            continue
        name, closing = tag[3].lower(), bool(tag[2])
        if hidden:
            # An unclosed menu ends where the article begins.
            if not closing and (name in ("article", "main") or name == "body" and hidden == "head"):
                hidden = ""
            else:
                depth += (name == hidden) * (-1 if closing else 1)
                hidden = hidden if depth else ""
                continue
        if name in _APART:
            text.append(" ")
        elif name in _BLOCKS or name in _BESIDE:
            close_line()
            heading = name[0] == "h" and name[1:].isdigit() and not closing
        if name in ("article", "main"):
            inside = max(0, inside + (-1 if closing else 1))
            boxes.clear()
        elif name == "header" and inside:
            header = not closing
        elif not closing and (name in _BESIDE or name in _BOXES and not tag[4].endswith("/") and _NAMED.search(tag[4])):
            close_line()
            hidden, depth = name, 1
        elif name in _BOXES and name in _BLOCKS and inside:
            if not closing:
                opened += 1
                boxes.append((name, opened))
            elif boxes and boxes[-1][0] == name:
                boxes.pop()
    if not hidden:
        text.append(html[at:])
    close_line()
    return page


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``, found with one bit per line of ``b``."""
    where: dict[str, int] = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    mine = [i for i, line in enumerate(a) if line in where]
    full = (1 << len(b)) - 1
    v, rows = full, []
    for i in mine:
        u = v & where[a[i]]
        v = ((v + u) | (v - u)) & full
        rows.append(v)
    found, row, col = set(), len(rows), len(b)
    while row and col:
        if rows[row - 1] >> (col - 1) & 1:
            col -= 1
            continue
        row -= 1
        if not row or rows[row - 1] >> (col - 1) & 1:
            found.add(mine[row])
            col -= 1
    return found


def main_text(page: Page, neighbour: Page | None) -> str:
    """The lines of ``page`` that are neither outside a marked article nor template shared with the neighbour."""
    shared = shared_lines(page.lines, neighbour.lines) if neighbour else set()
    marked = max(page.box, default=-1) >= 0
    own = {box for i, box in enumerate(page.box) if i not in shared}
    return "\n\n".join(line for i, (line, box) in enumerate(zip(page.lines, page.box)) if (box == 0 or box > 0 and box in own if marked else i not in shared))


def extract(pages: DataFrame, splits: int = 2000) -> DataFrame:
    """(page_id, url, text) of every row of ``pages``; null or empty html gives an empty text.

    Pages are sorted by host, path and id. Every page is compared with the next one of its host that has
    other lines, or else with the last such page before it: a copy says nothing about the template. The order is
    cut at about ``splits`` pages picked by hash, so that a host of any size spreads over many tasks; the pages on
    either side of a cut are sent to both parts.
    """
    parts = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 2)
    rows = pages.select("page_id", "url", "html", parts.alias("host"), F.concat_ws("\t", parts, path, F.lpad(F.col("page_id").cast("string"), 20, "0")).alias("place"))
    every = max(1, rows.count() // splits)
    cuts = np.array(sorted({r["place"] for r in rows.where(F.pmod(F.xxhash64("place"), F.lit(every)) == 0).select("place").collect()} if every > 1 else []), dtype=object)

    def part(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, places.to_numpy(), "right"))

    last = rows.select("place", F.pandas_udf(part, "int")("place").alias("part")).groupBy("part").agg(F.max("place").alias("place")) if len(cuts) else None
    ends = {r["place"] for r in last.collect() if r["part"] < len(cuts)} if last else set()

    def side(places: pd.Series) -> pd.Series:
        """The parts of the order that need a page: its own, and the part across the cut if the page lies at one."""
        own = part(places)
        cut = np.searchsorted(cuts, places.to_numpy(), "left") < own
        return pd.Series([[k, *([k - 1] if c else []), *([k + 1] if p in ends else [])] for k, c, p in zip(own.tolist(), cut.tolist(), places)])

    sent = (rows.select("*", F.posexplode(F.pandas_udf(side, "array<int>")("place")).alias("guest", "part"))
            .repartition("part").sortWithinPartitions("part", "place", "guest"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Pages in a row with the same lines wait together for the next page of their host with other lines.
        waiting: list[tuple] = []
        page = before = where = None

        def texts(after: Page | None) -> list[tuple]:
            text = main_text(page, after or before) if waiting else ""
            return [(*row, text) for row in waiting]

        for frame in frames:
            out = []
            for row in frame[["page_id", "url", "html", "host", "part", "guest"]].itertuples(index=False):
                new = read_page(row.html or "")
                if not new.lines:
                    if not row.guest:
                        out.append((row.page_id, row.url, ""))
                    continue
                near = where == (row.part, row.host)
                if not near or new.lines != page.lines:
                    out += texts(new if near else None)
                    waiting, before, page, where = [], page if near else None, new, (row.part, row.host)
                if not row.guest:
                    waiting.append((row.page_id, row.url))
            yield pd.DataFrame(out, columns=["page_id", "url", "text"])
        yield pd.DataFrame(texts(None), columns=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return sent.mapInPandas(compare, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
