"""Leaf blocks of an HTML page: runs of text that no block element interrupts, with their ancestors."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

#: Elements whose content is no text of the page.
_SKIPPED = "script|style|template|noscript|svg|iframe|object|title|textarea"
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>"""  # closes itself
    rf"""|<({_SKIPPED})\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>|<[!?/][^>]*>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"display\s*:\s*none|(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*.?true", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd mark q s samp small span strike"
    " strong sub sup time tt u var wbr br label link meta"
    # Formulas stand within a sentence.
    " math annotation annotation-xml maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts"
    " mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: An element of the first kind ends an open element of the second, unless one of the third stands between.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section"
    " table ul".split()
)
_CLOSES = {
    "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)), "body": (("head",), ()),
}
_WALLS = ("table", "td", "th", "button", "article", "section", "main", "body")


@dataclass(slots=True)
class Block:
    """``ancestors`` are words for the elements above the text: tag names and their class, id and role words.

    ``inside`` numbers the block elements above it, outermost first. Two of them have the same ``kinds`` if they stand side by
    side and look alike.
    """

    text: str
    ancestors: tuple[str, ...]
    linked: int
    inside: tuple[int, ...] = ()
    kinds: tuple[int, ...] = ()


def _ancestor_words(tag: str, attributes: str, above: tuple[str, ...]) -> tuple[str, ...]:
    inside = "main " if "<article" in above or "<main" in above else ""
    words = [f"<{tag}"] + ([f"{inside}<{tag}"] if inside else [])
    if attributes:
        for names in _NAMES.findall(attributes):
            words += [w.lower() for w in _WORDS.findall("".join(names))]
        if _HIDDEN.search(attributes):
            words.append("hidden")
    return tuple(dict.fromkeys([*above, *words]))


def leaf_blocks(html: str | None) -> list[Block]:
    """The page's blocks in order, character references decoded and white space made single spaces.

    Unclosed, stray and wrongly nested tags are taken as browsers take them in the common cases. A
    NULL or empty page has no blocks; text without any markup is one block.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], tuple[int, ...], tuple[int, ...]]] = [("", (), (), ())]
    elements = 0
    parts: list[str] = []
    linked = in_link = 0
    html = html or ""

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            _, *above = next(element for element in reversed(stack) if element[0] not in _INLINE)
            blocks.append(Block(text, above[0], min(linked, len(text)), *above[1:]))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw) if "&" in raw else raw
            parts.append(text)
            if in_link:
                linked += len(text)

    def close(tags: tuple[str, ...], walls: tuple[str, ...]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in tags:
                del stack[k:]
                return
            if stack[k][0] in walls:
                return

    done = 0
    for m in _TOKEN.finditer(html):
        add(html[done : m.start()])
        done = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        ending, attributes = m[2] or m[5], m[4] if m[3] else m[7]
        if tag not in _INLINE:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if tag == "a":
            in_link = not ending
        if ending:
            close((tag,), () if tag not in _INLINE and tag != "p" else _WALLS)
        elif tag not in _VOID:
            if tag in _ENDS_PARAGRAPH:
                close(("p",), _WALLS)
            if tag in _CLOSES:
                close(*_CLOSES[tag])
            if tag in _INLINE:
                stack.append((tag, *stack[-1][1:]))
            else:
                in_link = 0
                _, words, inside, kinds = stack[-1]
                elements += 1
                kind = hash((inside[-1:], tag, attributes if "class" in attributes else ""))
                stack.append((tag, _ancestor_words(tag, attributes, words), (*inside, elements), (*kinds, kind)))
    add(html[done:])
    close_block()
    return blocks
