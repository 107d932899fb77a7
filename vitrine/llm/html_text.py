"""Text, title and links of an HTML page, read in one forward pass.

Time follows the length of the page, whatever is left open in it. As in
browsers, an open comment, script or tag runs to the end of the page.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements that begin a new line, and those whose content is not shown.
BLOCKS = frozenset("""address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
                   header hr li main nav ol option p pre section table td th title tr ul""".split())
HIDDEN = frozenset(["script", "style", "template", "noscript"])

_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
#: The end of a tag; a > inside a quoted value does not end it.
_TAG_END = re.compile(r"""=\s*(?:"[^"]*"|'[^']*')|>""")
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_CLOSING = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in [*HIDDEN, "title"]}
#: Numbered characters beyond all code points.
_NO_CHARACTER = re.compile("&#(?:[0-9]{9,}|[xX][0-9a-fA-F]{9,});?")


class Page(NamedTuple):
    text: str
    title: str
    links: list[str]


def unescape(text: str) -> str:
    return html.unescape(_NO_CHARACTER.sub("�", text))


def _tag_end(page: str, at: int) -> int:
    """Position after the tag that is open at ``at``, or -1."""
    for match in _TAG_END.finditer(page, at):
        if match[0] == ">":
            return match.end()
    return -1


def _href(tag: str) -> str | None:
    for name, *values in _ATTRIBUTE.findall(tag):
        if name.lower() == "href":
            return unescape("".join(values)).strip()
    return None


def read_page(page: str) -> Page:
    """The visible text with a line for each block and collapsed white space, the first title, and the targets of all links."""
    out, links, title, at = [], [], None, 0
    while (start := page.find("<", at)) >= 0:
        out.append(page[at:start])
        name = _NAME.match(page, start)
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at, shown = end + 3 if end >= 0 else -1, " "
        elif name or page.startswith(("<!", "<?", "</"), start):
            at, shown = _tag_end(page, name.end() if name else start + 2), ""
        else:
            at, shown = start + 1, "<"
        if at < 0:
            break
        if name:
            kind, opens = name[1].lower(), page[start + 1] != "/"
            shown = "\n" if kind in BLOCKS else ""
            if opens and kind == "a" and (href := _href(page[name.end():at - 1])) is not None:
                links.append(href)
            if opens and kind in _CLOSING:
                close = _CLOSING[kind].search(page, at)
                end = close.start() if close else len(page)
                if kind == "title":
                    title = " ".join(unescape(page[at:end]).split()) if title is None else title
                    shown += page[at:end]
                else:
                    shown = " "
                at = end
        out.append(shown)
    else:
        out.append(page[at:])
    lines = (" ".join(line.split()) for line in unescape("".join(out)).split("\n"))
    return Page("\n".join(line for line in lines if line), title or "", links)
