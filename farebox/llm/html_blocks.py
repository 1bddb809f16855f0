"""The text blocks of an HTML page, with the elements around each."""

from __future__ import annotations

import html
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

T = TypeVar("T")

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>\"']*(?:\"[^\"]*\"[^>\"']*|'[^']*'[^>\"']*)*)>?|<[!?][^>]*>?",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")

#: Formulas, which stand within sentences, and their parts.
MATH = frozenset(
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: Other notations of a formula that is there already.
ANNOTATIONS = frozenset(("annotation", "annotation-xml"))
#: Elements whose content is no text to read.
UNREAD = ANNOTATIONS | frozenset("script style template noscript iframe svg object select textarea title".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta mprescripts mspace none source track wbr".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = MATH | ANNOTATIONS | frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rt rp s samp small span strong sub sup "
    "time tt u var wbr img".split()
)
#: Elements that end an open one of the same kind, if nothing of the second list lies between.
SELF_CLOSING = {
    "p": frozenset("div article section aside main td th li blockquote body form".split()),
    "li": frozenset(("ul", "ol")),
    "dt": frozenset(("dl",)),
    "dd": frozenset(("dl",)),
    "tr": frozenset(("table",)),
    "td": frozenset(("table", "tr")),
    "option": frozenset(("select",)),
}


@dataclass(eq=False)
class Element:
    """An open element; those around it are reached through ``parent``."""

    name: str
    words: tuple[str, ...]
    """Words of its class, id and role."""
    parent: Element | None


@dataclass
class Block:
    """One run of text without block elements inside."""

    text: str
    linked: int
    """Characters within links."""
    inside: Element | None

    @property
    def around(self) -> list[tuple[str, tuple[str, ...]]]:
        """Name and words of each open element, outermost first."""
        found, element = [], self.inside
        while element:
            found.append((element.name, element.words))
            element = element.parent
        return found[::-1]


def carried(blocks: list[Block], first: T, step: Callable[[T, Element], T]) -> list[T]:
    """For each block what ``step`` makes of ``first`` and the elements around it, outermost first.

    Each element is passed once, however many blocks it holds.
    """
    known: dict[Element | None, T] = {None: first}
    for block in blocks:
        path, element = [], block.inside
        while element not in known:
            path.append(element)
            element = element.parent
        for element in reversed(path):
            known[element] = step(known[element.parent], element)
    return [known[block.inside] for block in blocks]


class _OpenElements:
    """The open elements of a page, with the places of each name among them."""

    def __init__(self) -> None:
        self.stack: list[Element] = []
        self.places: dict[str, list[int]] = {}

    def innermost(self) -> Element | None:
        return self.stack[-1] if self.stack else None

    def last(self, name: str) -> int:
        """Place of the innermost element of that name, or -1."""
        places = self.places.get(name)
        return places[-1] if places else -1

    def open(self, name: str, words: tuple[str, ...]) -> None:
        self.places.setdefault(name, []).append(len(self.stack))
        self.stack.append(Element(name, words, self.innermost()))

    def close(self, name: str, barrier: frozenset[str] = frozenset()) -> None:
        """Close the innermost element of that name, and all within it, unless a ``barrier`` lies between."""
        place = self.last(name)
        if place < 0 or any(self.last(other) > place for other in barrier):
            return
        while len(self.stack) > place:
            self.places[self.stack.pop().name].pop()


def text_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order.

    Character references are decoded and white space is folded into single
    blanks. Unclosed and wrongly nested elements are closed as browsers
    would, by and large; a null page has no blocks.
    """
    blocks: list[Block] = []
    elements = _OpenElements()
    parts: list[str] = []
    linked = at = 0
    page = page or ""

    def finish() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            blocks.append(Block(text, min(linked, len(text)), elements.innermost()))
        parts.clear()
        linked = 0

    while at < len(page):
        found = _MARKUP.search(page, at)
        end = found.start() if found else len(page)
        if end > at:
            piece = html.unescape(page[at:end])
            parts.append(piece)
            if elements.last("a") >= 0:
                linked += len(piece.strip())
        if not found:
            break
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name not in INLINE and name != "br":
            finish()
        if found[1]:
            elements.close(name)
        elif name == "br":
            parts.append(" ")
        elif name in UNREAD and not found[0].endswith("/>"):
            closing = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
        elif name not in VOID:
            if name in SELF_CLOSING:
                elements.close(name, SELF_CLOSING[name])
            words = [w for m in _NAMES.finditer(found[3]) for w in _WORDS.findall((m[1] or m[2] or m[3] or "").lower())]
            elements.open(name, tuple(words))
    finish()
    return blocks
