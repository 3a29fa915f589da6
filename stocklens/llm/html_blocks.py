"""Text blocks of html pages, with the tags that they stand in."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# What browsers never show as text, up to its end tag. The head needs no entry: all text
# that can stand in it is in these, and anything else ends it.
HIDDEN = "script|style|title|template|noscript|noframes|iframe|object|canvas"
# Tags that end an svg which has no end tag, unless they are in a foreignObject.
NOT_IN_SVG = """/?(?:b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|h[1-6]|head|hr|i|img|li
|menu|meta|nobr|ol|p|pre|ruby|s|small|span|strong|strike|sub|sup|table|tt|u|ul|var)
|/(?:article|aside|button|footer|form|header|html|label|main|nav|section|td|th|tr)""".replace("\n", "")
ATTRIBUTES = r"""(?:[^>"']|"[^"]*+"|'[^']*+')*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})(?=[\s/>])[^>]*+>.*?(?:</(?P=hidden)\b[^>]*+>|\Z)"
    rf"|<svg(?=[\s/>]){ATTRIBUTES}(?:(?<=/)>|>(?:[^<]++|<!--.*?-->"
    r"|<foreignobject(?=[\s/>]).*?</foreignobject\s*+>"
    rf"|<(?!/svg[\s>]|(?:{NOT_IN_SVG})[\s/>]))*+(?:</svg\b[^>]*+>)?)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>{ATTRIBUTES})>"
    r"|<[!?/][^>]*+>", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
q s samp small span strike strong sub sup time tt u var wbr""".split())
# A start tag of the first kind closes an open one of the second.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # tags and names of the elements around it, outermost first
    linked: int  # characters inside links


def blocks(page: str) -> list[Block]:
    """Blocks of a page in order: character references decoded, each run of
    white space one space, empty ones left out. Unclosed and stray tags, comments
    and hidden elements are passed over as browsers do."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    path: tuple[str, ...] = ()
    linked = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            out.append(Block(text, path, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal path, linked
        if not raw:
            return
        text = unescape(raw)
        if not pieces or not "".join(pieces).strip():
            path = tuple(name for _, names in stack for name in names)
        if any(tag == "a" for tag, _ in stack):
            linked += len(text.strip())
        pieces.append(text)

    def pop(tags) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in tags:
                del stack[i:]
                return
            if stack[i][0] in ("table", "ul", "ol", "dl", "article", "section", "div", "body"):
                return

    for match in TOKEN.finditer(page):
        add(page[at:match.start()])
        at = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if tag == "head":
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
        else:
            close()
        if match["end"]:
            if any(open_ == tag for open_, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if tag not in INLINE:
                pop(CLOSES.get(tag, ("p",)))
            names = [tag] + [n.lower() for a in ATTRIBUTE.findall(match["rest"])
                             for n in NAME.findall("".join(a))]
            if not match["rest"].endswith("/"):
                stack.append((tag, tuple(names)))
    add(page[at:])
    close()
    return out
