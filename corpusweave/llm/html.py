"""The main text of web pages, by tag-path ratios.

Blocks of text that a page's template repeats, like paragraphs, share one path
of tags from the root. For each path the text length and the punctuation per
block are added up; text inside links doesn't count. Both are smoothed over
paths by how much of their way they share, so a short heading gains from the
paragraphs beside it, then fused into one value. Paths that reach a fraction of
the page's best are content. So is everything in the elements that hold the best
path's blocks, like short table cells deep below an article.

Elements that can't hold the article (menus, forms, scripts) never count. Paths
through an element whose class or role says nothing but advert, comment, notice
and the like keep a small part of their value. The more of a page's text lies in
elements marked as article, the less other paths are worth; where it is little,
these may be teasers.

The work grows with a page's length, whatever its tags: elements more than 512
deep count as part of the one around them, as in browsers. Null and empty pages
and those that hold nothing but adverts and the like have no text; tags that
never end are text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Share of the best path's value from which a path is content.
CONTENT = 0.12
#: What a path through an advert, comment or notice keeps of its value.
MARKED = 0.02
#: The most elements within one another.
DEEPEST = 512

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z!?][^<>]*+>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？]")

#: Elements without an end tag; whose content isn't markup; that stay in a line.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg math".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that the next of the same group ends.
_SIBLINGS = {t: g for g in (frozenset({"li"}), frozenset({"dt", "dd"}), frozenset({"tr"}), frozenset({"td", "th"}), frozenset({"option"})) for t in g}
_NO_CONTENT = frozenset("head nav footer aside form button select dialog menu object canvas audio video".split())
_ARTICLE = frozenset({"article", "main"})
#: Elements that group others without being text themselves.
_GROUPS = _ARTICLE | frozenset("html body div section center header hgroup".split())
#: Words in a class, id or role that mark what isn't the article.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo "
    "promotion recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that stand beside these and say nothing else.
_BOXES = frozenset(
    "area article bar block body bottom box btn button buttons card center col container content div entry footer form global header icon icons inner item items "
    "left link links list main mobile outer page panel post posts primary right row secondary section site slot text top unit wrap wrapper".split()
)
#: Words that mark it outside of an article, where they may mark its title.
_OUTER_MARKS = _MARKS | {"header", "masthead"}


@dataclass(slots=True)
class _Path:
    """The way of tags from the root to an element, shared by all alike."""

    above: int
    depth: int
    blocks: int = 0
    sums: tuple[float, float] = (0.0, 0.0)  # text length and punctuation


@dataclass(slots=True)
class _Element:
    tag: str
    above: int
    path: int
    out: bool  # it or one around it holds no content
    marked: bool = False
    inside: int = 0  # the article or main element around it
    group: int = 0  # the last of the grouping elements that lead to it
    linked: bool = False


@dataclass(slots=True)
class _Block:
    element: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def _marked(attributes: str, marks: frozenset[str]) -> bool:
    """Whether a class, id or role says nothing but that it isn't the article."""
    for m in _NAMED.finditer(attributes):
        for name in m[1].strip("\"'").split():
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
            if not marks.isdisjoint(words) and all(w in marks or w in _BOXES for w in words):
                return True
    return False


def _blocks(html: str) -> tuple[list[_Block], list[_Element], list[_Path]]:
    """The page's blocks of text outside of elements that hold no content, with
    all elements and paths; the first of both is the page itself."""
    elements, paths = [_Element("", 0, 0, False)], [_Path(0, 0)]
    ways: dict[tuple[int, str, bool], int] = {}
    open_, names, beyond = [0], Counter(), 0
    blocks: list[_Block] = []
    current: _Block | None = None
    endless: set[str] = set()
    at = 0

    def add(text: str) -> None:
        nonlocal current
        element = elements[open_[-1]]
        if not text or element.out:
            return
        if current is None:
            if text.isspace():
                return
            current = _Block(next(n for n in reversed(open_) if elements[n].tag not in _INLINE))
            blocks.append(current)
        text = unescape(text)
        current.parts.append(text)
        if element.linked:
            current.linked += len(text)

    def close(tags: frozenset[str], within: frozenset[str]) -> None:
        """Ends the nearest open element of these names and all inside it,
        unless one of ``within`` lies between."""
        if not any(names[t] for t in tags):
            return
        for n in reversed(range(1, len(open_))):
            tag = elements[open_[n]].tag
            if tag in tags:
                names.subtract(elements[e].tag for e in open_[n:])
                del open_[n:]
                return
            if tag in within:
                return

    def start(tag: str, attributes: str) -> None:
        above = elements[open_[-1]]
        out = above.out or tag in _NO_CONTENT or (tag == "header" and not above.inside)
        whole = tag in _ARTICLE or tag in ("html", "body") or not attributes
        marked = above.marked or (not out and not whole and _marked(attributes, _MARKS if above.inside else _OUTER_MARKS))
        number, way = len(elements), above.path
        if tag not in _INLINE or marked != above.marked:
            way = ways.setdefault((above.path, tag, marked), len(paths))
            if way == len(paths):
                paths.append(_Path(above.path, paths[above.path].depth + 1))
        inside = above.inside or (number if tag in _ARTICLE else 0)
        leads = tag in _GROUPS and (open_[-1] == above.group or above.tag in ("", "html", "body"))
        group = number if leads and tag not in ("html", "body") else above.group
        elements.append(_Element(tag, open_[-1], way, out, marked, inside, group, above.linked or tag == "a"))
        open_.append(number)
        names[tag] += 1

    while m := _TAG.search(html, at):
        add(html[at : m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE and tag != "br":
            current = None
        if tag == "br":
            add(" ")
        elif m[1]:
            if beyond:
                beyond -= 1
            else:
                close(frozenset({tag}), frozenset({"table", "article", "body"} - {tag}) if tag in _INLINE or tag == "p" else frozenset())
        elif tag in _RAW:
            end = None if tag in endless else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            if end is None:
                endless.add(tag)
            at = end.end() if end else len(html) if tag in ("script", "style") else at
        elif tag not in _VOID and not m[3].rstrip().endswith("/"):
            if tag not in _INLINE:
                close(frozenset({"p"}), frozenset({"table", "article", "body", "div", "section", "blockquote"}))
            if tag in _SIBLINGS:
                close(_SIBLINGS[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
            if len(open_) > DEEPEST:
                beyond += 1
            else:
                start(tag, m[3])
    add(html[at:])
    return blocks, elements, paths


def _smoothed(paths: list[_Path]) -> list[float]:
    """Each path's text length and punctuation per block, averaged with those of
    all other paths by how much of its way they share, and fused."""
    count = [float(p.blocks > 0) for p in paths]
    length, marks = ([p.sums[k] / p.blocks if p.blocks else 0.0 for p in paths] for k in (0, 1))
    own = [count, length, marks]
    for n in reversed(range(1, len(paths))):  # what lies at or below each path
        for sums in own:
            sums[paths[n].above] += sums[n]
    values, around = [0.0], [(0.0, 0.0, 0.0)]  # what parts from the way before it, by how far it came
    for n, path in enumerate(paths[1:], 1):
        weight = float(paths[path.above].depth) ** 4
        around.append(tuple(a + weight * (sums[path.above] - sums[n]) for a, sums in zip(around[path.above], own)))
        total, long, dotted = (a + path.depth**4 * sums[n] for a, sums in zip(around[n], own))
        values.append((long * (total + dotted)) ** 0.5 / total if total else 0.0)
    return values


def main_text(html: str | None) -> str:
    """The article's blocks in page order, white space made single spaces."""
    blocks, elements, paths = _blocks(html or "")
    texts = [(b, elements[b.element], " ".join("".join(b.parts).split())) for b in blocks]
    texts = [t for t in texts if t[2]]
    inside = total = 0
    for block, element, text in texts:
        path, own = paths[element.path], max(0, len(text) - block.linked)
        path.blocks += 1
        path.sums = path.sums[0] + own, path.sums[1] + (0 if block.linked else len(_PUNCTUATION.findall(text)))
        total += own
        inside += own if element.inside else 0
    values, outside = _smoothed(paths), (1 - inside / max(total, 1)) ** 2

    def value(element: _Element) -> float:
        return (values[element.path] if element.path else 1.0) * (1 if element.inside else outside) * (MARKED if element.marked else 1)

    plain = [e for _, e, _ in texts if not e.marked]
    if not plain:
        return ""
    most = max(map(value, plain))
    holders = {e.inside or e.group for e in plain if value(e) == most}
    held = [False]
    for number, element in enumerate(elements[1:], 1):
        held.append(number in holders or held[element.above])

    def kept(block: _Block, element: _Element, text: str) -> bool:
        if value(element) >= CONTENT * most:
            return True
        # Right below the page itself lists of links are rather menus.
        loose = 0 in holders and not (element.inside or element.group) and 2 * block.linked <= len(text)
        return not element.marked and (held[block.element] or loose)

    return " ".join(t for b, e, t in texts if kept(b, e, t))


def main_text_column(html: str) -> Column:
    """The main text of a column of pages; empty for null and for pages without."""
    return F.pandas_udf(lambda pages: pd.Series([main_text(p) for p in pages], dtype=object), "string")(F.col(html))
