"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is cut into text blocks.  A classifier says what it costs to call each block
content or boilerplate; these costs are the capacities to the two terminals of a graph.
Blocks that follow each other are tied by an edge, stronger the more of their place in
the document they share, and so are the blocks of one element that others stand between.
The minimum cut is the labelling with the least total cost, so that a doubtful block goes
with its neighbours: a line of links between paragraphs is text, a list of such lines is a menu.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<svg(?![\w-])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>
    |<(script|style|template|noscript|svg|iframe|select|textarea|button|title)(?![\w-])[^>]*+>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>""", re.I | re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|display\s*:\s*none""", re.I)
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that an opening tag of the same group ends.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
#: How much an element around a block speaks for content, or against it.
ELEMENTS = {"article": 3.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "header": -6.0, "aside": -9.0, "form": -9.0, "menu": -9.0, "dialog": -9.0,
            "head": -9.0, "search": -9.0, "fieldset": -9.0}
#: The same for words in its class, identifier or role.
WORDS = dict.fromkeys("article content main post entry story text body".split(), 1.5) | dict.fromkeys("""
    ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar aside menu nav navigation navbar breadcrumb
    breadcrumbs footer header masthead notice notices alert cookie cookies consent gdpr popup modal overlay comment comments respond disqus replies
    reply share sharing social related recommended newsletter subscribe subscription signup login search pagination pager widget toolbar
    contentinfo complementary dialog form copyright disclaimer""".split(), -9.0)
#: Last parts of a name that say where or how an element stands, not what it is.
PLACES = frozenset("""area areas bar block blocks bottom box center column container grid group holder inner item items left link links list outer panel
    posts articles stories primary right row secondary section slot title top unit wrap wrapper""".split())
#: Parts that make a name say what an element goes with: ``has-sidebar`` is no sidebar.
STATES = frozenset("has with without no not is hide show".split())
SMOOTHNESS = 1.5
#: What it speaks against a block that most of it is links.
LINKED = 1.6


@lru_cache(maxsize=10_000)
def name_weight(name: str) -> float:
    """How much one class name, identifier or role speaks for content, or against it.

    The last part that names a thing decides whether the name counts: ``site-footer`` and
    ``comments-area`` do, ``comments-open`` does not.
    """
    parts = [p for p in re.split(r"[^a-z]+", name) if p]
    while len(parts) > 1 and parts[-1] in PLACES:
        parts.pop()
    if not parts or parts[-1] not in WORDS or not STATES.isdisjoint(parts):
        return 0.0
    return min(WORDS[p] for p in parts if p in WORDS)


def blocks(page: str) -> list[tuple[str, float, tuple[int, ...], int]]:
    """Text, evidence of the elements around, place in the document, and characters within links, of each block in page order.

    Names on an element that holds most of the page's text say nothing against an ``article`` or ``main`` inside it.
    """
    found: list[tuple[str, float, tuple[int, ...], int]] = []
    stack: list[tuple[str, float, int]] = []
    against: dict[int, float] = {}
    bodies: set[int] = set()
    parts: list[str] = []
    linked = end = number = 0
    in_link = False

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((text, sum(s[1] for s in stack), tuple(s[2] for s in stack), linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if in_link else 0

    for tag in TAG.finditer(page):
        add(page[end:tag.start()])
        end = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            finish()
            if tag[2]:
                for at in range(len(stack) - 1, -1, -1):
                    if stack[at][0] == name:
                        del stack[at:]
                        break
            elif name != "hr":
                if name in CLOSED_BY_NEXT and stack and stack[-1][0] in CLOSED_BY_NEXT[name]:
                    stack.pop()
                elif name != "p" and stack and stack[-1][0] == "p":
                    stack.pop()
                number += 1
                inside = any(s[0] in ("article", "main") for s in stack)
                weight = 0.0 if name == "header" and inside else ELEMENTS.get(name, 0.0)
                if tag[4]:
                    names = {n for m in NAMES.finditer(tag[4]) for n in (m[1] or m[2] or m[3] or "").lower().split()}
                    hints = [name_weight(n) for n in names] if name not in ("html", "body") else []
                    if hints and min(hints) < 0:
                        against[number] = min(hints)
                    weight += against.get(number, max(hints, default=0.0))
                    weight -= 9.0 if HIDDEN.search(NAMES.sub("", tag[4])) else 0.0
                if name in ("article", "main"):
                    bodies.add(number)
                stack.append((name, weight, number))
    add(page[end:])
    finish()
    if not against or not bodies:
        return found
    held = Counter[int]()
    for text, _, place, _ in found:
        held.update({n: len(text) for n in place if n in against})
    half = sum(len(b[0]) for b in found) / 2
    most = {n for n, size in held.items() if size > half}

    def outweighed(place: tuple[int, ...]) -> float:
        body = max((n for n in place if n in bodies), default=0)
        return sum(against[n] for n in place if n in most and n < body)

    return [(text, evidence - outweighed(place), place, linked) for text, evidence, place, linked in found]


def minimum_cut(preference: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """The nodes on the source's side of a minimum cut.

    A positive ``preference`` is the capacity from the source to the node, a negative one that
    to the sink; ``ties`` are (node, node, capacity) and hold both ways.
    """
    left = list(preference)
    room: list[dict[int, float]] = [{} for _ in left]
    for a, b, capacity in ties:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    content = [False] * len(left)
    for start in range(len(left)):
        while left[start] > 1e-9 and not content[start]:
            came, queue, goal = {start: -1}, deque([start]), -1
            while queue and goal < 0:
                a = queue.popleft()
                for b, capacity in room[a].items():
                    if capacity > 1e-9 and b not in came and not content[b]:
                        came[b] = a
                        if left[b] < -1e-9:
                            goal = b
                            break
                        queue.append(b)
            if goal < 0:  # nothing that was reached can pass on any more, now or later
                for i in came:
                    content[i] = True
                break
            path = [goal]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            flow = min(-left[goal], left[start], *(room[a][b] for b, a in zip(path, path[1:])))
            left[goal] += flow
            left[start] -= flow
            for b, a in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    return content


def costs(found: list[tuple[str, float, tuple[int, ...], int]]) -> tuple[list[float], list[tuple[int, int, float]]]:
    """How much each of ``blocks`` speaks for content, and the ties between them."""
    preference = []
    for text, evidence, _, linked in found:
        words = text.count(" ") + 1
        preference.append(max(-12.0, min(4.0, evidence)) + min(words, 20) / 20 - LINKED * (linked / len(text) > 0.5) + 0.3)
    ties, latest = [], {}
    for i, (_, _, place, _) in enumerate(found):
        before = latest.get(place[:-1], i - 1)
        latest[place[:-1]] = i
        for other in {before, i - 1} if i else ():
            theirs = found[other][2]
            shared = next((k for k, (x, y) in enumerate(zip(theirs, place)) if x != y), min(len(theirs), len(place)))
            ties.append((other, i, SMOOTHNESS * (shared + 1) / (max(len(theirs), len(place)) + 1)))
    return preference, ties


def main_text(page: str | None) -> str:
    """The content blocks of a page, one a line; white space within a block is one space. Null and empty pages have none."""
    found = blocks(page or "")
    return "\n".join(b[0] for b, content in zip(found, minimum_cut(*costs(found))) if content)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``)."""

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as bigint) as page_id", "url", "html").mapInArrow(
        of_batch, "page_id long, url string, text string, n_chars long")
