"""A lenient HTML parser that preserves block structure and visible text."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new block of text. All others are inline.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
# Void elements, which cannot have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text. The parser skips to their end tag.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style template textarea title".split()
}
# Form controls and embedded media: parsed normally, but their text is excluded.
_NON_TEXT_TAGS = frozenset("audio button canvas object select svg video".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TAG = r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
_MARKUP = re.compile(rf"{_TAG}|<!--.*?(?:-->|\Z)|<[!?/][^>]*(?:>|\Z)", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A run of text between block boundaries, with its link density (the fraction of the text inside links)."""

    text: str
    link_share: float


@dataclass
class Element:
    """A block-level element. Its children are nested elements and its own text blocks, in document order."""

    tag: str
    attributes: dict[str, str]
    children: list = field(default_factory=list)


def parse_html(source: str) -> Element:
    """Parse HTML into a tree. Accepts any input: missing end tags are implied and unmatched ones are ignored."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(source, position):
        if match.start() > position:
            builder.add_text(source[position : match.start()])
        is_end_tag, tag, attributes = match.groups()
        position = match.end()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.close(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).start()
    builder.add_text(source[position:])
    builder.end_block()
    return builder.open_blocks[0]


class _TreeBuilder:
    def __init__(self):
        self.open_blocks = [Element("", {})]
        self.n_open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.link_chars = 0
        # Inline state (link or suppressed text) resets at the matching end tag or when the enclosing block closes.
        self.link_depth = 0
        self.silent_depth = 0
        self.silent_tag = ""
        self.n_silent = 0

    def add_text(self, raw_text: str) -> None:
        if not self.silent_depth:
            # Truncate to stay under Python's int parsing limit; beyond eight digits, every code point is invalid anyway.
            text = (
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.parts.append(text)
            self.link_chars += len(text.strip()) if self.link_depth else 0

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.open_blocks[-1].children.append(
                    Block(text, min(1.0, self.link_chars / len(text)))
                )
            self.parts, self.link_chars = [], 0

    def open(self, tag: str, attribute_text: str) -> None:
        if tag not in _BLOCK_TAGS:
            self._open_inline(tag, attribute_text)
            return
        self.end_block()
        while (
            (current := self.open_blocks[-1].tag) == "p"
            or current in HEADINGS
            or current in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        if tag not in _VOID_TAGS:
            element = Element(tag, _attributes(attribute_text))
            self.open_blocks[-1].children.append(element)
            self.open_blocks.append(element)
            self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.n_open[tag] and self._pop() != tag:
                pass
        elif self.silent_depth and tag == self.silent_tag:
            self.n_silent -= 1
            self.silent_depth *= self.n_silent > 0
        elif tag == "a":
            self.link_depth = 0

    def _open_inline(self, tag: str, attribute_text: str) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif tag in _VOID_TAGS or (attribute_text.endswith("/") and tag != "a"):
            return
        elif self.silent_depth:
            self.n_silent += tag == self.silent_tag
        elif tag in _NON_TEXT_TAGS or (
            _may_hide(attribute_text) and is_hidden(_attributes(attribute_text))
        ):
            self.silent_depth, self.silent_tag, self.n_silent = (
                len(self.open_blocks),
                tag,
                1,
            )
        elif tag == "a" and "href" in attribute_text.lower():
            self.link_depth = len(self.open_blocks)

    def _pop(self) -> str:
        tag = self.open_blocks.pop().tag
        self.n_open[tag] -= 1
        if self.link_depth > len(self.open_blocks):
            self.link_depth = 0
        if self.silent_depth > len(self.open_blocks):
            self.silent_depth = 0
        return tag


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden by its ``hidden`` attribute or inline style."""
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _may_hide(attribute_text: str) -> bool:
    return "hidden" in attribute_text or "none" in attribute_text


def _attributes(text: str) -> dict[str, str]:
    return (
        {name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(text)}
        if text
        else {}
    )
