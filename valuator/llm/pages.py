"""Main text of web pages by a minimum cut between content and boilerplate.

Each block of text has evidence for content and against it, which are its capacities
to two terminals.  Neighbouring blocks, and successive blocks of one parent element,
are tied by smoothness edges.  The minimum cut labels all blocks of a page at once.
"""

from __future__ import annotations

import html
import re
from collections import deque
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.common import text_of
from valuator.sources.tables import read_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|template|noscript|svg|textarea|select|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>
    |<[/!?a-z][^>]*(?:>|\Z)""", re.I | re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br img".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and words in class, id or role, that say what their content is.
BOILERPLATE = frozenset("nav footer aside form menu dialog button ad ads advert advertisement banner breadcrumb "
                        "breadcrumbs comment comments cookie cookies consent disclaimer masthead navbar navigation "
                        "newsletter notice popup promo related respond share sharing sidebar social sponsor sponsored "
                        "subscribe toolbar widget".split())
CONTENT = frozenset("article main content entry post story".split())
#: Evidence in arbitrary whole units.
MARKED, IN_CONTENT, PARAGRAPH, MAX_WORDS, PLAIN, LINKED = 60, 40, 25, 30, 10, 60
NEXT_TO, SAME_PARENT = 6, 6


class Block(NamedTuple):
    text: str
    parent: int
    content: int
    boilerplate: int


def page_blocks(page: str) -> list[Block]:
    """Blocks of text in page order, with their evidence; markup errors are tolerated."""
    blocks: list[Block] = []
    marks: list[tuple[int, bool]] = []
    around = {0: 0}
    hearts: dict[str, list[int]] = {"article": [], "heading": []}
    stack: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]
    pieces: list[str] = []
    linked = made = at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            tag, parent, mark, inside = next(e for e in reversed(stack) if e[0] not in INLINE)
            words = min(len(text.split(None, MAX_WORDS)), MAX_WORDS)
            blocks.append(Block(text, parent,
                                words + PARAGRAPH * bool(re.fullmatch("p|h[1-6]|pre|blockquote", tag)),
                                PLAIN + LINKED * min(linked, len(text)) // len(text)))
            marks.append((mark, inside))
        pieces.clear()
        linked = 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            pieces.append(page[at:m.start()])
            linked += (m.start() - at) * any(e[0] == "a" for e in stack)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            pieces.append(" ")
        if m[2]:
            if any(e[0] == tag for e in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if tag not in INLINE:
                _end_open_paragraph(stack, tag)
            names = {tag} | {w for groups in NAMES.findall(m[4]) for w in re.split(r"[^a-z]+", "".join(groups).lower())}
            _, _, mark, inside = stack[-1]
            made += 1
            if tag not in ("html", "body"):
                if names & BOILERPLATE or tag == "header" and not inside:
                    around[made], mark, inside = mark, made, False
                inside = inside or bool(names & CONTENT)
                if re.fullmatch("article|main|h[1-6]", tag):
                    hearts["heading" if tag[0] == "h" else "article"].append(mark)
            stack.append((tag, made, mark, inside))
    pieces.append(page[at:])
    close_block()
    frame = _frame(hearts["article"] or hearts["heading"] or [mark for mark, _ in marks], around)
    return [b._replace(boilerplate=b.boilerplate + MARKED) if mark not in frame else b._replace(content=b.content + IN_CONTENT * inside)
            for b, (mark, inside) in zip(blocks, marks)]


def _frame(hearts: list[int], around: dict[int, int]) -> set[int]:
    """The marked elements that only frame the page, as all that is at its heart lies inside them.

    The heart is the article or main element; without one the headings, and without these
    the text.  `hearts` has the innermost marked element of each, and `around` the next one
    outside of each; 0 stands for none.
    """
    chains = []
    for mark in set(hearts):
        chains.append([mark])
        while chains[-1][-1]:
            chains[-1].append(around[chains[-1][-1]])
    return {0, *min(chains, key=lambda chain: (len(chain), chain), default=[])}


def _end_open_paragraph(stack: list, tag: str) -> None:
    """A paragraph or list item ends where the next block, or item, begins."""
    ends = "li" if tag == "li" else "p"
    for i in range(len(stack) - 1, 0, -1):
        if stack[i][0] == ends:
            del stack[i:]
            return
        if stack[i][0] not in INLINE:
            return


def content_side(blocks: list[Block]) -> list[bool]:
    """Which blocks the minimum cut leaves with the content terminal.

    Flow goes from blocks with more evidence for content to those with more against it.
    Blocks that can send no more are cut off for good, so none is searched twice in vain.
    """
    spare = [b.content - b.boilerplate for b in blocks]
    room: list[dict[int, int]] = [{} for _ in blocks]
    last: dict[int, int] = {}
    for i, b in enumerate(blocks):
        for j, weight in ((i - 1, NEXT_TO), (last.get(b.parent, -1), SAME_PARENT)):
            if j >= 0:
                room[i][j] = room[j][i] = room[i].get(j, 0) + weight
        last[b.parent] = i
    content = [False] * len(blocks)
    for start in range(len(blocks)):
        while spare[start] > 0 and not content[start]:
            came, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                i = queue.popleft()
                for j, free in room[i].items():
                    if free > 0 and j not in came and not content[j]:
                        came[j] = i
                        queue.append(j)
                        if spare[j] < 0:
                            end = j
                            break
            if end < 0:
                for i in came:
                    content[i] = True
                break
            path, i = [], end
            while i != start:
                path.append((came[i], i))
                i = came[i]
            flow = min(spare[start], -spare[end], *(room[i][j] for i, j in path))
            spare[start] -= flow
            spare[end] += flow
            for i, j in path:
                room[i][j] -= flow
                room[j][i] += flow
    return content


def main_text(page: str) -> str:
    """The content blocks of a page, in order, joined by single spaces."""
    blocks = page_blocks(page)
    return " ".join(b.text for b, keep in zip(blocks, content_side(blocks)) if keep)


def extracted(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of each whole page; a null or empty page has an empty text.

    All columns stay; one named `out` is replaced.
    """
    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn(out, extract(text_of(html_col)))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every page, without menus, notices, adverts and comments."""
    return extracted(read_table(spark, source_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
