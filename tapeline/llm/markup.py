"""Strip HTML markup from a page, producing text lines separated by blank-line gaps.

Pages are often minified to one line, so line breaks are derived from the markup: each text block is
one line, and wrappers and boilerplate produce blank lines, as they would in indented source.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# HTML tag names, grouped by their role in text extraction.
_NON_RENDERED_TAGS = "script style title noscript template textarea iframe".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_MAIN_CONTENT_TAGS = {"article", "main"}
_WRAPPER_TAGS = set("body center div section td".split())
_BOILERPLATE_BLOCK_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | set(
    "audio button canvas object select svg video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr li ol p pre "
    "summary table th tr ul".split()
)
_BLOCK_TAGS = (
    _MAIN_CONTENT_TAGS
    | _WRAPPER_TAGS
    | _BOILERPLATE_BLOCK_TAGS
    | _HEADING_TAGS
    | _TEXT_BLOCK_TAGS
)
_IMPLICITLY_CLOSED_TAGS = {"dd", "dt", "li", "td", "th", "tr"}

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright footer masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar social sponsor sponsored subscribe widget""".split()
)

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
           | ({"|".join(_NON_RENDERED_TAGS)})(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | [!?][^>]*+>?
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_PREFIX_PATTERN = re.compile(r"(has|no|with|tag|category)[-_]")
# Eight digits already exceed the Unicode range, and Python won't parse ints with thousands of them.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_BLANK_LINES_PER_WRAPPER_EDGE = 2
_MAX_LINK_DENSITY = 2 / 3


class Line(NamedTuple):
    """A block's text and its effective ``length``, which is 0 if the block is mostly links."""

    text: str
    length: int


class _Element(NamedTuple):
    name: str
    in_main: bool = False
    in_furniture: bool = False


_BLANK_LINE = Line("", 0)


def strip_markup(page: str, window: int) -> list[Line]:
    """Return the page's lines, with ``window`` blank lines at both ends and around main content.

    If the page tags any text as main content, all other lines are blanked. An article nested in
    boilerplate is treated as a teaser or comment, unless the page has no other text. In that case
    the boilerplate element is assumed to be a wrapper, such as a form around the whole page.
    """
    lines = _parse_lines(page, _LayoutBuilder(window, escapes={"main"}))
    if any(line.length for line in lines):
        return lines
    return _parse_lines(page, _LayoutBuilder(window, escapes=_MAIN_CONTENT_TAGS))


def _parse_lines(page: str, builder: _LayoutBuilder) -> list[Line]:
    parts = iter(_MARKUP_PATTERN.split(page))
    builder.add_text(next(parts))
    for _, closing_slash, name, attributes, text in zip(*[parts] * 5):
        if name and closing_slash:
            builder.close(name.lower())
        elif name:
            builder.open(name.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _LayoutBuilder:
    """Builds text lines while tracking the stack of open elements, tolerating unclosed tags.

    Tags in ``escapes`` are never treated as boilerplate, regardless of their ancestors.
    """

    def __init__(self, window: int, escapes: set[str]):
        self._window = window
        self._gap = window
        self._escapes = escapes
        self._open = [_Element("")]
        self._open_names = Counter()
        self._pieces: list[str] = []
        self._linked, self._last_edge = 0, ""
        self._lines: list[tuple[Line, bool]] = []

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.close("p")
            if name in _IMPLICITLY_CLOSED_TAGS and self._open[-1].name == name:
                self.close(name)
            self._edge(name, opens=True)
        elif name == "br" and not self._open[-1].in_furniture:
            self._end_line()
        if name in _VOID_TAGS or (
            attributes.endswith(('"/', " /")) and name not in _BLOCK_TAGS
        ):
            return
        parent = self._open[-1]
        is_boilerplate = parent.in_furniture or _is_boilerplate(
            name, attributes, parent.in_main
        )
        in_main = parent.in_main or name in _MAIN_CONTENT_TAGS
        self._open.append(
            _Element(name, in_main, is_boilerplate and name not in self._escapes)
        )
        self._open_names[name] += 1

    def close(self, name: str) -> None:
        if not self._open_names[name]:
            return
        if name in _BLOCK_TAGS:
            self._edge(name, opens=False)
        while True:
            closed_name = self._open.pop().name
            self._open_names[closed_name] -= 1
            if closed_name == name:
                return

    def add_text(self, text: str) -> None:
        if self._open[-1].in_furniture or (text.isspace() and not self._pieces):
            return
        self._pieces.append(html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)))
        if self._open_names["a"] and not any(
            self._open_names[name] for name in _HEADING_TAGS
        ):
            self._linked += len(self._pieces[-1].strip())

    def finish(self) -> list[Line]:
        self._end_line()
        has_main_content = any(in_main and line.length for line, in_main in self._lines)
        lines = [
            line if in_main or not has_main_content else _BLANK_LINE
            for line, in_main in self._lines
        ]
        return lines + [_BLANK_LINE] * self._window

    def _edge(self, name: str, opens: bool) -> None:
        """End the line at a block boundary. A wrapper adds a gap only if it contains a block."""
        self._end_line()
        current = self._open[-1]
        if current.in_furniture:
            return
        contains_block = self._last_edge == ("open" if opens else "close")
        if name in _MAIN_CONTENT_TAGS:
            self._gap += self._window
        elif (
            contains_block
            and not current.in_main
            and (current.name if opens else name) in _WRAPPER_TAGS
        ):
            self._gap += _BLANK_LINES_PER_WRAPPER_EDGE
        self._last_edge = "open" if opens else "close"

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            is_link_dense = self._linked > _MAX_LINK_DENSITY * len(text)
            self._lines += [(_BLANK_LINE, False)] * min(self._gap, self._window)
            self._lines.append(
                (Line(text, 0 if is_link_dense else len(text)), self._open[-1].in_main)
            )
            self._gap, self._last_edge = 0, ""
        self._pieces, self._linked = [], 0


@lru_cache(maxsize=256)
def _is_boilerplate(name: str, attributes: str, in_main: bool) -> bool:
    """Return whether an element is hidden or its tag or attributes indicate boilerplate."""
    if name in ("html", "body"):
        return False
    if name in _BOILERPLATE_TAGS and not (name == "header" and in_main):
        return True
    attr_values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in attr_values or _HIDDEN_STYLE_PATTERN.search(
        attr_values.get("style", "")
    ):
        return True
    labels = " ".join(
        attr_values.get(key, "") for key in ("class", "id", "role")
    ).split()
    words = {
        part.lower()
        for label in labels
        if not _MODIFIER_PREFIX_PATTERN.match(label)
        for part in _NAME_PART_PATTERN.findall(label)
    }
    is_page_header = (
        "header" in words and words <= {"header", "page", "site", "top"} and not in_main
    )
    return is_page_header or bool(words & _BOILERPLATE_KEYWORDS)
