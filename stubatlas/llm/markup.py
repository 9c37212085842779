"""Parse HTML into block-level elements and their text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Tag names grouped by layout role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("main article section div center form table tr td".split())
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog search fieldset".split()
)
_OTHER_BLOCK_TAGS = "p pre blockquote address ul ol li dl dt dd th caption figure figcaption details summary hgroup hr"
_BLOCK_TAGS = (
    HEADINGS | CONTAINERS | _BOILERPLATE_TAGS | frozenset(_OTHER_BLOCK_TAGS.split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_NON_TEXT_TAGS = frozenset(
    "template svg canvas object audio video select button label".split()
)
# Open elements that each start tag implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Words in a class, id or role attribute that indicate site boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination toolbar masthead header footer contentinfo sidebar complementary widget related
    share sharing social newsletter subscribe notice cookie cookies consent popup modal dialog comment comments replies
    disqus""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)
    | (?P<blank_line>(?:<br\s*+/?>\s*+){2,}+)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MODIFIER = re.compile(r"(?<![A-Za-z])(?:has|with|without|no|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_NUMERIC_SUFFIX = re.compile(r"(?<=[-_])[0-9]+")
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

ROOT_TOKEN = 0


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    # Hash of the path of tags and names from the root, which distinguishes the same tag in different roles.
    token: int
    parent: "Element | None"
    # Start and end positions in the page's combined sequence of elements and blocks.
    start: int
    end: int = 0
    looks_like_furniture: bool = False
    children: list["Element"] = field(default_factory=list)


class Block(NamedTuple):
    element: Element
    # Hash of the text, seeded with the enclosing element's token.
    token: int
    start: int
    text: str
    # Number of characters outside links.
    prose: int


class _OpenElement(NamedTuple):
    tag: str
    # The element itself, or the enclosing block-level element for an inline tag.
    element: Element
    is_unseen: bool


def _hash_token(parent_token: int, label: str) -> int:
    return xxh3_64_intdigest(label.encode(errors="replace"), parent_token) >> 1


def _classify_tag(tag: str, raw_attributes: str) -> tuple[str, bool, bool]:
    """Return (name, is_boilerplate, is_hidden) from a tag's attributes, normalizing the name to match across pages."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    # Ignore heading ids, since they repeat the heading text.
    names = " ".join(
        attributes.get(key, "")
        for key in ("class", "role", "id")
        if key != "id" or tag not in HEADINGS
    )
    is_boilerplate = not _BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, _WORD.findall(_MODIFIER.sub("", names)))
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    return (
        _NUMERIC_SUFFIX.sub("", "".join(names.split()[:1])),
        is_boilerplate,
        is_hidden,
    )


class Page:
    """A parsed HTML page, with ``elements`` in start-tag order (root first) and ``blocks`` in reading order."""

    def __init__(self, html: str):
        self.elements = [Element("", ROOT_TOKEN, None, 0)]
        self.blocks = []
        self._open = [_OpenElement("", self.elements[0], False)]
        self._depths = Counter()
        self._texts, self._n_linked, position = [], 0, 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["slash"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
            elif markup["blank_line"]:
                self._end_block()
        self._add_text(html[position:])
        self._end_block()
        for entry in self._open:
            entry.element.end = self._place

    @property
    def _place(self) -> int:
        return len(self.elements) + len(self.blocks)

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_unseen:
            self._texts.append(
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._n_linked += (
                len(" ".join(self._texts[-1].split())) if self._depths["a"] else 0
            )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element = self._open[-1].element
            prose_length = max(len(text) - self._n_linked, 0)
            self.blocks.append(
                Block(
                    element,
                    _hash_token(element.token, text),
                    self._place,
                    text,
                    prose_length,
                )
            )
        self._texts, self._n_linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (open_tag := self._open[-1].element.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, "").split(),
            ):
                self._close(open_tag)
        elif tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            return
        name, is_boilerplate, is_hidden = (
            _classify_tag(tag, attributes) if attributes else ("", False, False)
        )
        _, element, is_parent_hidden = self._open[-1]
        if tag in _BLOCK_TAGS:
            element = Element(
                tag, _hash_token(element.token, f"<{tag}\n{name}"), element, self._place
            )
            element.looks_like_furniture = is_boilerplate or tag in _BOILERPLATE_TAGS
            element.parent.children.append(element)
            self.elements.append(element)
        elif is_boilerplate and not (self._depths["pre"] or self._depths["code"]):
            is_hidden = True
        self._open.append(
            _OpenElement(
                tag, element, is_parent_hidden or is_hidden or tag in _NON_TEXT_TAGS
            )
        )
        self._depths[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
                self._open[-1].element.end = self._place
            self._depths[self._open.pop().tag] -= 1
