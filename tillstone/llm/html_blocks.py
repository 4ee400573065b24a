"""Split an HTML page into text blocks in a single pass that runs in linear time, even on malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from html import unescape
from itertools import takewhile

# Matches comments, raw-text elements, tags and declarations. Unclosed constructs extend to the end of the input.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</(?P=raw)(?![^\s/>])[^>]*+>?|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Truncating a character reference to eight significant digits preserves its meaning and avoids Python's int digit limit.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Tags implicitly closed by the next tag of the same name, mapped to the containers that allow them to nest instead.
_NESTING_CONTAINERS = {
    "li": ("ul", "ol", "menu"),
    "dd": ("dl",),
    "dt": ("dl",),
    "td": ("table",),
    "tr": ("table",),
    "a": (),
}

# Boilerplate indicators: tag names, and keywords found in class, id and role attributes.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr header login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Words after one of these modifiers, as in "has-sidebar", do not describe the element's own role.
_MODIFIER_WORDS = frozenset("has no with without".split())


class ElementRole(Enum):
    """The role of an element, inferred from its markup. ``FURNITURE`` means boilerplate."""

    ARTICLE = auto()
    SECTION = auto()
    HEADER = auto()
    SIDEBAR = auto()
    FURNITURE = auto()


@dataclass(frozen=True)
class Block:
    """A text block. ``shared_depth`` is the number of ancestor elements it shares with the previous block."""

    text: str
    tag: str
    link_density: float
    shared_depth: int


@dataclass(frozen=True)
class Region:
    """An element with a known role, spanning the blocks from ``start`` (inclusive) to ``end`` (exclusive)."""

    marking: ElementRole
    start: int
    end: int


@dataclass(frozen=True)
class _Element:
    tag: str
    block_tag: str
    is_unread: bool
    marking: ElementRole | None
    first_block: int


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").lower().replace(" ", "")
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _extract_name_words(name: str) -> list[str]:
    return list(
        takewhile(
            lambda word: word not in _MODIFIER_WORDS,
            map(str.lower, _NAME_WORD.findall(name)),
        )
    )


def _classify_element(tag: str, attributes: dict[str, str]) -> ElementRole | None:
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    keywords = _BOILERPLATE_WORDS.intersection(
        word for name in names.split() for word in _extract_name_words(name)
    )
    if tag in ("article", "main") or attributes.get("role") in ("article", "main"):
        return (
            ElementRole.FURNITURE
            if keywords & {"comment", "reply", "sponsored"}
            else ElementRole.ARTICLE
        )
    keywords |= _BOILERPLATE_TAGS & {tag}
    if not keywords or tag == "body":
        return ElementRole.SECTION if tag == "section" else None
    if keywords == {"sidebar"}:
        return ElementRole.SIDEBAR
    return ElementRole.HEADER if keywords == {"header"} else ElementRole.FURNITURE


class _Segmenter:
    """Tracks the stack of open elements and splits text at block-level element boundaries."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.regions: list[Region] = []
        self._open = [_Element("", "body", False, None, 0)]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._least_depth = self._shared_depth = 0

    def text(self, raw_text: str) -> None:
        if self._open[-1].is_unread or not (self._texts or raw_text.strip()):
            return
        text = (
            unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        if not self._texts:
            self._shared_depth = self._least_depth
        self._texts.append(text)
        if self._open_tags["a"]:
            self._link_chars += len(" ".join(text.split()))

    def start(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end("p")
        if tag in _NESTING_CONTAINERS and self._open_tags[tag] >= sum(
            self._open_tags[container] for container in _NESTING_CONTAINERS[tag]
        ):
            self.end(tag)
        if tag == "br":
            self._line_break()
        if tag in _VOID_TAGS or (raw_attributes.endswith("/") and tag != "a"):
            return
        attributes = _parse_attributes(raw_attributes)
        parent = self._open[-1]
        if tag == "a" and "name" in attributes and "href" not in attributes:
            return
        is_ignored = parent.is_unread or tag in _IGNORED_TAGS or _is_hidden(attributes)
        role = _classify_element(tag, attributes) if is_block else None
        self._open.append(
            _Element(
                tag,
                tag if is_block else parent.block_tag,
                is_ignored,
                role,
                len(self.blocks),
            )
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag] and self._close_innermost() != tag:
            pass

    def finish(self) -> None:
        self._end_block()
        while len(self._open) > 1:
            self._close_innermost()

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a block boundary."""
        while self._texts and self._texts[-1] != "\v" and not self._texts[-1].strip():
            self._texts.pop()
        if self._texts[-1:] == ["\v"]:
            self._end_block()
        else:
            self.text("\v")

    def _close_innermost(self) -> str:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._least_depth = min(self._least_depth, len(self._open))
        if element.marking:
            self.regions.append(
                Region(element.marking, element.first_block, len(self.blocks))
            )
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(
                    text,
                    self._open[-1].block_tag,
                    self._link_chars / len(text),
                    self._shared_depth,
                )
            )
            self._least_depth = len(self._open)
        self._texts, self._link_chars = [], 0


def split_blocks(html: str) -> tuple[list[Block], list[Region]]:
    """Return the page's blocks in order, with entities decoded and whitespace collapsed, and their enclosing regions."""
    segmenter = _Segmenter()
    position = int(html.startswith("\ufeff"))
    for markup in _MARKUP.finditer(html):
        if position < markup.start():
            segmenter.text(html[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            segmenter.end(markup["tag"].lower())
        elif markup["tag"]:
            segmenter.start(markup["tag"].lower(), markup["attributes"])
    segmenter.text(html[position:])
    segmenter.finish()
    return segmenter.blocks, segmenter.regions
