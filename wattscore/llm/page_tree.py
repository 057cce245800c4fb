"""Web pages as trees of blocks with their texts.

A block is an element that starts a line of its own, such as a paragraph, a
cell or a section.  Elements within lines belong to the block around them.
Scripts, styles, form fields and the like have no text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

BLOCKS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is no text of the page.
SILENT = frozenset("script style title textarea template noscript iframe object svg math select button label canvas audio video datalist".split())
#: What an element ends when it starts, unless one of the second set lies between.
ENDS = {
    **dict.fromkeys(BLOCKS, ({"p"}, BLOCKS - {"p"})),
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/](?![a-zA-Z])[^>]*+>?|<![^>]*+>?|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"""
    r"""(?P<attributes>(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+|["'])*+)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_SILENT_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>|\Z", re.I) for tag in SILENT}


@dataclass
class Page:
    """Blocks in page order, the page itself first, and the texts in them.

    ``names`` are the values of class, id and role.  ``links`` counts the
    characters of ``texts`` that are link text.
    """

    tags: list[str] = field(default_factory=lambda: [""])
    names: list[str] = field(default_factory=lambda: [""])
    attributes: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    texts: list[tuple[int, str]] = field(default_factory=list)
    links: list[int] = field(default_factory=list)


def read_page(html: str) -> Page:
    """The blocks of a page.

    Elements that are never closed, closed twice or wrongly nested end where
    browsers end them.  Character references are decoded, white space becomes
    one space, and texts without any other character are left out.
    """
    page, path, line, linked, in_link, at = Page(), [0], [], 0, False, 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(line).split())
        if text:
            page.texts.append((path[-1], text))
            page.links.append(min(linked, len(text)))
        line.clear()
        linked = 0

    def leave(tags: set[str], unless: set[str] = frozenset()) -> None:
        for k in range(len(path) - 1, 0, -1):
            tag = page.tags[path[k]]
            if tag in tags:
                del path[k:]
                return
            if tag in unless:
                return

    opened = dict.fromkeys(BLOCKS, 0)
    while at < len(html):
        found = _MARKUP.search(html, at)
        piece = unescape(html[at:found.start() if found else len(html)])
        line.append(piece)
        linked += len(piece.strip()) * in_link
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag in SILENT and not found["end"]:
            at = _SILENT_ENDS[tag].search(html, at).end()
        elif tag == "a":
            in_link = not found["end"]
        elif tag == "body" and not found["end"]:
            page.attributes[0] = found["attributes"]
        elif tag == "br":
            line.append(" ")
        elif tag in BLOCKS:
            end_line()
            in_link = in_link and not found["end"]
            if found["end"]:
                if opened[tag]:
                    leave({tag})
            else:
                leave(*ENDS[tag])
                if tag in ("li", "dt", "dd", "tr", "td", "th"):
                    leave(*ENDS["p"])
                page.tags.append(tag)
                page.attributes.append(found["attributes"])
                page.names.append(" ".join("".join(n) for n in _NAMES.findall(found["attributes"])))
                page.parents.append(path[-1])
                if tag != "hr":
                    path.append(len(page.tags) - 1)
                opened[tag] += 1
    end_line()
    return page
