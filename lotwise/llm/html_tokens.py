"""Tokenize HTML, including malformed HTML, into a balanced stream of block tags and text blocks.

Inline tags are stripped and their text is kept. Scripts, styles, comments and other invisible content are skipped.
"""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text content elements and page layout elements.
FLOW_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
LAYOUT_TAGS = frozenset(
    "article aside button center details dialog div fieldset footer form header hgroup main menu nav section select "
    "table tbody td tfoot th thead tr".split()
)
_BREAK_TAGS = frozenset({"body", "br", "hr", "html", "legend"})
_INVISIBLE_TAGS_PATTERN = "iframe|noscript|script|style|svg|template|textarea|title"
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
# Elements nested deeper than this still split text blocks, but their tags are not emitted.
MAX_DEPTH = 60

_MARKUP_RE = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <(?P<hidden>{_INVISIBLE_TAGS_PATTERN})(?:\s[^<>]*)?(?<!/)>.*?(?:</(?P=hidden)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LONG_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_RE = re.compile(r"[a-z]+(?:[-_]+[a-z]+)*")
_CAMEL_CASE_BOUNDARY_RE = re.compile(r"(?<=[a-z])(?=[A-Z])")


class StartTag(NamedTuple):
    """The start tag of a block element. `names` holds its classes, id and role, space-separated and without digits."""

    tag: str
    names: str


class TextBlock(NamedTuple):
    """A block of text with HTML entities decoded and whitespace collapsed, and its count of characters inside links."""

    text: str
    link_characters: int


END_TAG = None


def tokenize(page: str) -> Iterator[StartTag | TextBlock | None]:
    """Yield the page's tokens in order; each `StartTag` is matched by one `END_TAG`."""
    open_tags: list[str] = []
    parts = []
    link_characters = 0
    in_link = False
    position = 0
    overflow_depth = 0
    for markup in _MARKUP_RE.finditer(page):
        if markup.start() > position:
            parts.append(_unescape(page[position : markup.start()]))
            link_characters += len(parts[-1].strip()) if in_link else 0
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag == "a":
            in_link = not markup["end"] and "href" in markup["attributes"].lower()
        elif tag in _BREAK_TAGS:
            parts.append(" ")
        elif tag in FLOW_TAGS or tag in LAYOUT_TAGS:
            if parts:
                yield from _emit_text_block(parts, link_characters)
                parts, link_characters = [], 0
            if markup["end"] and overflow_depth:
                overflow_depth -= 1
            elif markup["end"]:
                in_link = False
                yield from _close_element(open_tags, tag)
            else:
                yield from _close_implied(open_tags, tag)
                if len(open_tags) < MAX_DEPTH:
                    open_tags.append(tag)
                    yield StartTag(tag, _extract_element_names(markup["attributes"]))
                else:
                    overflow_depth += 1
    yield from _emit_text_block([*parts, _unescape(page[position:])], link_characters)
    yield from (END_TAG for _ in open_tags)


def _unescape(text: str) -> str:
    # Replace oversized numeric character references first: Python rejects integer strings with thousands of digits.
    return html.unescape(_LONG_CHAR_REF_RE.sub("\ufffd", text)) if "&" in text else text


def _emit_text_block(parts: list[str], link_characters: int) -> Iterator[TextBlock]:
    if text := " ".join("".join(parts).split()):
        yield TextBlock(text, min(link_characters, len(text)))


def _close_element(open_tags: list[str], tag: str) -> Iterator[None]:
    if tag in open_tags:
        while open_tags.pop() != tag:
            yield END_TAG
        yield END_TAG


def _close_implied(open_tags: list[str], start_tag: str) -> Iterator[None]:
    while open_tags and (
        open_tags[-1] == "p" or open_tags[-1] in _IMPLIED_END_TAGS.get(start_tag, ())
    ):
        open_tags.pop()
        yield END_TAG


def _extract_element_names(attributes: str) -> str:
    names = set()
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            names.update(
                _NAME_RE.findall(_CAMEL_CASE_BOUNDARY_RE.sub("-", value).lower())
            )
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_RE.search(value.lower())
        ):
            names.add("hidden")
    return " ".join(sorted(names))
