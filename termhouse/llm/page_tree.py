"""Parse a web page into a tree of layout boxes and the text blocks they contain."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_CONTAINER_TAGS = set(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section table td ul".split()
)
_PARAGRAPH_TAGS = set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary th tr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_DIGITS_PATTERN = re.compile(r"\d+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Shape(NamedTuple):
    """A tree of labels. Shapes compare by identity, so equality is O(1) at any depth."""

    label: str
    children: tuple["Shape", ...]

    __eq__, __ne__, __hash__ = object.__eq__, object.__ne__, object.__hash__


# Pages from the same site repeat shapes. Interning them avoids matching them again.
_intern_shape = lru_cache(maxsize=16384)(Shape)


@dataclass(eq=False)
class Box:
    """A layout element. Its ``label`` (tag and first class) is compared during tree alignment."""

    tag: str
    label: str
    parent: "Box | None" = None
    is_furniture: bool = False
    holds_main: bool = False
    children: list["Box"] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.article = (
            self if self.tag == "article" else self.parent and self.parent.article
        )

    def lineage(self) -> Iterator["Box"]:
        """Yield this box and its ancestors, innermost first."""
        box = self
        while box:
            yield box
            box = box.parent

    def descent(self) -> list["Box"]:
        """Return this box and its descendants in breadth-first order."""
        boxes = [self]
        for box in boxes:
            boxes += box.children
        return boxes

    def shape(self) -> Shape:
        """Return the tree of labels rooted at this box."""
        shapes: dict[Box, Shape] = {}
        for box in reversed(self.descent()):
            shapes[box] = _intern_shape(box.label, tuple(map(shapes.pop, box.children)))
        return shapes[self]


class Block(NamedTuple):
    """A text block with its containing box, paragraph label and number of link characters."""

    box: Box
    kind: str
    text: str
    link_chars: int

    @property
    def is_headline(self) -> bool:
        """Whether this block is the text of an ``h1``."""
        return self.kind.partition(".")[0] == "h1"


class Page(NamedTuple):
    """The root box and the visible text blocks that the markup does not mark as boilerplate."""

    root: Box
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML, closing and ignoring tags roughly as a browser would."""
    parser = _PageParser()
    # HTMLParser raises on unknown marked sections and character references with thousands of digits.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    return Page(parser.root, _drop_boilerplate_blocks(parser.root, parser.blocks))


def _drop_boilerplate_blocks(root: Box, blocks: list[Block]) -> list[Block]:
    """Drop blocks nested in boilerplate boxes, except for headlines in an article's header."""
    boilerplate = set()
    non_header_boilerplate = set()
    in_page_header = set()
    for box in root.descent():
        if box.is_furniture or box.parent in boilerplate:
            boilerplate.add(box)
        if (
            box.is_furniture and box.tag != "header"
        ) or box.parent in non_header_boilerplate:
            non_header_boilerplate.add(box)
        if (box.tag == "header" and not box.article) or box.parent in in_page_header:
            in_page_header.add(box)
    headline_exclusions = non_header_boilerplate | in_page_header
    return [
        block
        for block in blocks
        if block.box not in (headline_exclusions if block.is_headline else boilerplate)
    ]


class _OpenElement(NamedTuple):
    tag: str
    box: Box
    kind: str
    is_unseen: bool
    # Index in the open-element stack of the innermost container, which may be this element.
    box_place: int


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Box("body", "body")
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", self.root, "", False, 0)]
        self._open_tags: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        is_block = tag in _CONTAINER_TAGS or tag in _PARAGRAPH_TAGS
        if is_block and (self._open[-1].tag == "p" or not self._open[-1].is_unseen):
            self._end_implied({"p"})
        self._end_implied(_IMPLIED_END_TAGS.get(tag, set()))

        _, box, label, is_hidden, container_index = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = is_hidden or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if is_block and not is_hidden:
            self.end_block()
            label = _build_label(tag, attributes)
            is_boilerplate = tag in _BOILERPLATE_TAGS or _has_boilerplate_name(
                tag, attributes
            )
            if tag in _CONTAINER_TAGS or is_boilerplate:
                box.children.append(Box(tag, label, box, is_boilerplate))
                box = box.children[-1]
            if tag in ("main", "h1"):
                # An enclosing form or "page with-sidebar" is a page wrapper, not boilerplate.
                for ancestor in box.lineage():
                    if ancestor.holds_main:
                        break
                    ancestor.is_furniture, ancestor.holds_main = (
                        ancestor.tag in _BOILERPLATE_TAGS,
                        True,
                    )
            elif tag == "form" == box.tag:
                box.is_furniture = True
        index = len(self._open)
        self._open.append(
            _OpenElement(
                tag,
                box,
                label,
                is_hidden,
                index if tag in _CONTAINER_TAGS else container_index,
            )
        )
        self._open_tags[tag].append(index)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            _, box, label, _, _ = self._open[-1]
            self.blocks.append(
                Block(box, label, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        tag, _, _, is_hidden, _ = self._open[-1]
        if (tag in _CONTAINER_TAGS or tag in _PARAGRAPH_TAGS) and not is_hidden:
            self.end_block()
        self._open.pop()
        self._open_tags[tag].pop()
        return tag

    def _end_implied(self, tags: set[str]) -> None:
        """Close open elements with these tags, unless a container is still open inside them."""
        while indices := [
            self._open_tags[tag][-1] for tag in tags if self._open_tags[tag]
        ]:
            if max(indices) < self._open[-1].box_place:
                return
            self.handle_endtag(self._open[max(indices)].tag)


def _build_label(tag: str, attributes: dict[str, str]) -> str:
    classes = attributes.get("class", "").split()
    return f"{tag}.{_DIGITS_PATTERN.sub('0', classes[0])}" if classes else tag


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether the element's class, id or role contains a boilerplate keyword.

    Heading and paragraph ids are ignored because they are anchors generated from the text.
    """
    checked_attributes = (
        ("class", "id", "role") if tag in _CONTAINER_TAGS else ("class", "role")
    )
    values = [attributes[name] for name in checked_attributes if name in attributes]
    tokens = (
        token.lower()
        for value in values
        for token in _NAME_TOKEN_PATTERN.findall(value)
    )
    return not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)
