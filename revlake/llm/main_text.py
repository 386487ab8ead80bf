"""The main text of web pages, found as a minimum cut through a page's blocks.

Every block of text gets a score from its surroundings and its own text: for
content if positive, for boilerplate if negative.  The score is the capacity of
the block's edge to one of two terminals.  Blocks that follow each other, and
blocks of one parent, are tied by smoothness edges that are stronger the closer
the blocks lie in the document tree.  The minimum cut then labels all blocks at
the least total cost, so a doubtful block goes with its neighbours.

Scripts, styles, form controls and the head never make blocks.  A null or empty
page, and one without content blocks, has an empty text.
"""

from __future__ import annotations

import re
from collections import deque
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, functions as F

#: Elements without text that is read.
SILENT = set("script style noscript template svg math head title textarea select button iframe object canvas".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text runs on in the line around them.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
CONTENT_TAGS, BOILERPLATE_TAGS = set("article main".split()), set("nav footer aside form dialog menu".split())
#: Words in class, id and role that tell what an element holds.
CONTENT_WORDS = set("article content entry main post story".split())
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer form header login menu modal nav navbar navigation newsletter notice popup promo related respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
IN_CONTENT, IN_BOILERPLATE = 6.0, -14.0
LINKS, PROSE, PARAGRAPH, PLAIN = -4.0, 2.0, 1.0, -1.0
NEXT, SIBLING = 1.0, 0.5


class Blocks(HTMLParser):
    """Blocks of a page in order: text, score, parent and tree distance from the block before."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, float, int, int]] = []
        self.open = [("", False, False, False, 0)]  # tag, silent, in content, in boilerplate, number
        self.count, self.text, self.linked, self.lowest = 0, [], 0, 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            tag, _, content, boilerplate, number = self.open[-1]
            score = PLAIN + IN_CONTENT * content + IN_BOILERPLATE * boilerplate + PARAGRAPH * (tag == "p")
            score += LINKS * min(1.0, self.linked / len(text)) + PROSE * min(1.0, len(text) / 100)
            self.found.append((text, score, number, len(self.open) - self.lowest))
            self.lowest = len(self.open)
        self.text, self.linked = [], 0

    def drop(self, depth: int) -> None:
        del self.open[depth:]
        self.lowest = min(self.lowest, depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.text.append(" " if tag in ("br", "hr") else "")
            return
        if tag not in INLINE:
            self.end_block()
            if tag not in SILENT and (at := self.depth_of("head")):
                self.drop(at)
            if at := self.depth_of("p"):  # any block ends an open paragraph
                self.drop(at)
        _, silent, content, boilerplate, _ = self.open[-1]
        words = set(re.split(r"[^a-z]+", " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))))
        if tag not in ("html", "body"):
            content |= tag in CONTENT_TAGS or bool(words & CONTENT_WORDS)
            boilerplate |= tag in BOILERPLATE_TAGS or bool(words & BOILERPLATE_WORDS) or tag == "header" and not content
        self.count += 1
        self.open.append((tag, silent or tag in SILENT, content, boilerplate, self.count))

    def depth_of(self, tag: str) -> int:
        """Where an open element stands, looking no further than the last container; 0 if it isn't open."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                return at
            if self.open[at][0] not in INLINE and self.open[at][0] not in SILENT:
                break
        return 0

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.drop(at)
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)
            if any(tag == "a" for tag, *_ in self.open[-3:]):
                self.linked += len(data.strip())


def source_side(n: int, edges: list[tuple[int, int, float, float]], source: int, sink: int) -> set[int]:
    """The nodes left with the source by a minimum cut; an edge is (from, to, capacity, capacity back).

    Flow is sent along shortest paths, all of one length at a time.
    """
    out: list[list[int]] = [[] for _ in range(n)]
    ends, room = [], []
    for a, b, there, back in edges:
        out[a].append(len(ends))
        out[b].append(len(ends) + 1)
        ends += [b, a]
        room += [there, back]
    while True:
        level, waiting = {source: 0}, deque([source])
        while waiting:
            a = waiting.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and ends[e] not in level:
                    level[ends[e]] = level[a] + 1
                    waiting.append(ends[e])
        if sink not in level:
            return set(level)
        left, path, a = [iter(o) for o in out], [], source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                first = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                a = ends[path[first] ^ 1]
                left[a] = iter([path[first], *left[a]])
                del path[first:]
            step = next((e for e in left[a] if room[e] > 1e-9 and level.get(ends[e]) == level[a] + 1), None)
            if step is not None:
                path.append(step)
                a = ends[step]
            elif path:
                a = ends[path.pop() ^ 1]
            else:
                break


def main_text(html: str | None) -> str:
    """The content blocks of a page in order, joined by single spaces."""
    blocks = Blocks(html).found if html else []
    source, sink = len(blocks), len(blocks) + 1
    edges, of_parent = [], {}
    for i, (_, score, parent, distance) in enumerate(blocks):
        edges.append((source, i, score, 0.0) if score > 0 else (i, sink, -score, 0.0))
        if i:
            near = NEXT / (1 + max(0, distance))
            edges.append((i - 1, i, near, near))
        if parent in of_parent:
            edges.append((of_parent[parent], i, SIBLING, SIBLING))
        of_parent[parent] = i
    kept = source_side(len(blocks) + 2, edges, source, sink)
    return " ".join(text for i, (text, *_) in enumerate(blocks) if i in kept)


def extract_main_text(html: Column) -> Column:
    """The main text of a column of pages."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py()) for p in pages), pa.string())

    return texts(html.cast("string"))
