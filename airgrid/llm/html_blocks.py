"""Cutting web pages into text blocks, and composing labelled pages to learn from."""

from __future__ import annotations

import functools
import html
import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np

# Elements whose content is never shown as text; browsers read nothing but their end tag in them.
UNSEEN = frozenset("script style noscript template title textarea iframe".split())
# Elements that run inside a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark object q s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
# Elements that hold no blocks. A head may lack its end tag; all that can stand in it is unseen anyway.
EMPTY = frozenset("area base br col embed head hr img input link meta source track wbr".split())
# Elements that end a drawing which lacks its end tag.
AFTER_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small"
    " span strong strike sub sup table tt u ul var".split()
)
# Elements of a drawing that hold text or pages of their own.
IN_DRAWING = frozenset("foreignobject desc title".split())
# Elements that a new element of the same kind closes.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())

# Comments, declarations and tags.  A quote only counts right behind an equals sign, so a stray one ends with its tag.
# Nothing is tried twice, which keeps the time in proportion to the page; markup that never ends takes the rest of it.
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)"
    r"|(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z))",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

PATH_SIZE, WORD_SIZE = 512, 48
INPUTS = PATH_SIZE + WORD_SIZE + 3


@dataclass
class Block:
    """Text between two block borders, the elements and names it lies in, and how much of it is link text."""

    text: str
    path: tuple[str, ...]
    linked: float = 0.0


@functools.lru_cache(maxsize=64)
def _end_tag(name: str) -> re.Pattern:
    return re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*+(?:>|\Z)", re.IGNORECASE)


@functools.lru_cache(maxsize=50_000)
def _name_parts(rest: str) -> tuple[str, ...]:
    return tuple(f".{p.lower()}" for found in _NAMES.findall(rest) for p in _PART.findall(" ".join(found)))


def cut_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, character references decoded and white space runs as one space.

    Unclosed and stray tags are taken as browsers do: an end tag closes up to its
    element or is ignored, and a new paragraph or list item closes the last one.
    A ``<`` without a name behind it is text.
    """
    blocks: list[Block] = []
    open_names: list[str] = []
    open_parts: list[tuple[str, ...]] = []
    pieces: list[str] = []
    link_from, linked, at = None, 0, 0
    drawing, endless = False, set()

    def flush() -> None:
        nonlocal pieces, linked
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        if text:
            blocks.append(Block(text, tuple(x for parts in open_parts for x in parts), min(1.0, linked / len(text))))
        pieces, linked = [], 0

    def skip(name: str) -> None:
        """Go behind the end tag of an element, or stay where it has none."""
        nonlocal at
        if name not in endless:
            found = _end_tag(name).search(page, at)
            if found:
                at = found.end()
            else:
                endless.add(name)

    while match := _MARKUP.search(page, at):
        if match.start() > at and not drawing:
            pieces.append(page[at : match.start()])
            if link_from is not None:
                linked += match.start() - at
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        starts, closed = not match["end"], match["rest"].endswith("/")
        if drawing:
            if starts and name in IN_DRAWING and not closed:
                skip(name)
            drawing = name != "svg" if not starts else name not in AFTER_DRAWING
            if drawing or name == "svg":
                continue
        elif name == "svg":
            drawing = starts and not closed
            continue
        if starts and name in UNSEEN:
            skip(name)
            if name in endless:
                at = len(page)
            continue
        if starts and name == "object":  # what it holds stands in for it only where it can't be shown
            skip(name)
        if name in INLINE:
            if name == "a":
                link_from = None if match["end"] else at
            elif name == "br":
                pieces.append(" ")
            continue
        flush()
        link_from = None
        if match["end"]:
            if name in open_names:
                last = len(open_names) - 1 - open_names[::-1].index(name)
                del open_names[last:], open_parts[last:]
        elif name not in EMPTY:
            if open_names and (open_names[-1] == "p" or open_names[-1] == name and name in CLOSED_BY_NEXT):
                open_names.pop(), open_parts.pop()
            open_names.append(name)
            open_parts.append((name, *_name_parts(match["rest"])))
    if at < len(page) and not drawing:
        pieces.append(page[at:])
    flush()
    return blocks


def vectors(blocks: list[Block]) -> np.ndarray:
    """One input row per block: hashed tag path, shares of its hashed words, length and link share."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, block in zip(out, blocks):
        for part in block.path:
            row[crc32(part.encode()) % PATH_SIZE] = 1
        words = block.text.lower().encode("utf-8", "replace").split(b" ")
        counts = np.bincount([crc32(word) % WORD_SIZE for word in words], minlength=WORD_SIZE)
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = 1.6 / len(words) * counts
        row[-3:] = np.log1p(len(words)) / 4, block.linked, block.text[-1] in ".!?:\"'”»)"
    return out


# Names that page parts other than the article go by, with an element that often stands for the part.
PARTS = {
    "menu": ("nav", "nav navbar navigation menu topnav breadcrumb breadcrumbs tabs toc"),
    "header": ("header", "header masthead top site-header banner branding logo topbar"),
    "footer": ("footer", "footer site-footer colophon legal bottom copyright"),
    "sidebar": ("aside", "sidebar side widget related recommended trending popular more-stories rail"),
    "notice": ("div", "cookie cookies consent notice gdpr alert message newsletter subscribe popup modal paywall"),
    "advert": ("div", "ad ads advert advertisement sponsored promo sponsor adsense banner-ad"),
    "form": ("form", "form search login signup contact-form search-form"),
    "comments": ("section", "comments comment comment-list reply replies discussion responses disqus respond"),
    "share": ("div", "share social sharing tags follow"),
}
ARTICLE_NAMES = "content article post entry main story body text article-body post-content entry-content".split()
BOILERPLATE = (
    "© 2021", "Home", "Log in", "Search", "Subscribe now", "We use cookies", "Accept", "Reply", "Read more", "Share this", "Advertisement",
    "Name", "E-mail", "Send", "All rights reserved", "Contact", "Privacy", "Related articles", "Comments", "Posted by",
)


def compose_page(texts: list[str], draw: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A page made up of the given texts in a random layout; labels are 1 for the article's blocks.

    Layouts differ in elements, names and depth, and every part may also lack a
    telling name, so that length, links and neighbours have to decide.
    """
    pick = lambda xs: xs[int(draw.integers(len(xs)))]
    text = lambda: html.escape(pick(texts))

    def put(label: int, content: str, element: str = "p") -> str:
        return f"<{element}>\x02{label}{content}</{element}>"

    def part(kind: str) -> str:
        element, names = PARTS[kind]
        named = draw.random() < 0.6
        opened = element if draw.random() < (0.5 if named else 1.0) else pick(["div", "section"])
        label = f' {pick(["class", "class", "id"])}="{pick(names.split())}"' if named or opened in ("div", "section") else ""
        short = lambda: pick(BOILERPLATE) if draw.random() < 0.4 else " ".join(text().split(" ")[: int(draw.integers(1, 7))])
        n = int(draw.integers(1, 7))
        if kind in ("menu", "sidebar", "share") and draw.random() < 0.8:
            inner = "<ul>" + "".join(put(0, f'<a href="/x">{short()}</a>', "li") for _ in range(n)) + "</ul>"
        elif kind in ("comments", "notice", "advert", "footer", "sidebar"):
            inner = "".join(put(0, text() if draw.random() < 0.7 else short(), pick(["p", "div", "p", "span"])) for _ in range(min(n, 4)))
        else:
            inner = "".join(put(0, short(), pick(["p", "div", "h1", "label", "button"] if kind == "header" else ["div", "p", "button", "option"])) for _ in range(min(n, 4)))
        return f"<{opened}{label}>{inner}</{opened}>"

    def article() -> str:
        inner = put(1, " ".join(text().split(" ")[:9]), pick(["h1", "h1", "h2"])) if draw.random() < 0.9 else ""
        if inner and draw.random() < 0.15:
            inner = f"<header>{inner}</header>"
        for _ in range(int(draw.integers(1, 14))):
            kind = draw.random()
            if kind < 0.8:
                inner += put(1, text() if draw.random() < 0.85 else " ".join(text().split(" ")[: int(draw.integers(1, 4))]))
            elif kind < 0.87:
                inner += put(1, " ".join(text().split(" ")[:5]), pick(["h2", "h3"]))
            elif kind < 0.93:
                inner += f"<{(x := pick(['ul', 'ol', 'blockquote']))}>" + "".join(put(1, text(), "li") for _ in range(3)) + f"</{x}>"
            elif kind < 0.95:
                inner += "<table><tr>" + "".join(put(1, " ".join(text().split(" ")[:3]), "td") for _ in range(3)) + "</tr></table>"
            else:
                inner += part(pick(["advert", "share", "sidebar", "notice"]))
        opened = pick(["article", "main", "div", "div", "section"])
        label = f' class="{pick(ARTICLE_NAMES)}"' if draw.random() < 0.7 else ""
        return f"<{opened}{label}>{inner}</{opened}>"

    before = [part(k) for k in ("notice", "header", "menu", "advert", "form", "sidebar") if draw.random() < 0.45]
    after = [part(k) for k in ("share", "advert", "comments", "sidebar", "form", "notice", "footer") if draw.random() < 0.45]
    page = "".join([*before, article(), *after]) if draw.random() < 0.97 else "\x021" + text()
    if draw.random() < 0.4:
        page = f'<div id="{pick(["page", "wrapper", "container", "app", "root"])}">{page}</div>'
    if draw.random() < 0.9:
        page = f"<html><body>{page}</body></html>"
    blocks = [b for b in cut_blocks(page) if "\x02" in b.text]
    labels = np.array([int(b.text[b.text.index("\x02") + 1]) for b in blocks], np.int64)
    for b in blocks:
        b.text = re.sub("\x02.", "", b.text).strip() or "-"
    return blocks, labels
