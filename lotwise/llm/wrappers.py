"""Infer a site's template as a union-free regular expression (based on Crescenzi et al., 2001).

A wrapper is a nested sequence of tags and text nodes, with optional and repeated groups but no alternation. It is
initialised from one page's token stream and generalised by aligning further streams with it from left to right:

- a match ahead of the cursor marks the skipped terms as optional;
- a match behind the cursor forms a repeated group;
- an unmatched token is inserted as an optional term;
- a text mismatch turns a constant into a slot.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

from lotwise.llm.html_tokens import FLOW_TAGS, TextBlock, StartTag

TEXT = "#text"
_GENERIC_CONTAINER_TAGS = frozenset({"center", "div", "table", "tbody", "td", "tr"})
_MAX_NUMBERED_CONTAINERS = 4


@dataclass
class Term:
    """An element or text node in a wrapper, with statistics aggregated over all aligned pages.

    `key` is the alignment key and is unique among siblings. Adjacent terms with the same non-zero `group` repeat
    together. `digest` is a checksum of all text in the subtree, or None if that text differs between pages.
    `blocks` holds the text block indices for a single page and is not serialised.
    """

    tag: str
    names: str = ""
    key: str = ""
    optional: bool = False
    group: int = 0
    pages: int = 1
    occurrences: int = 1
    characters: int = 0
    link_characters: int = 0
    digest: int | None = 0
    children: list["Term"] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def generalise(self, other: "Term", same_page: bool = False) -> None:
        """Merge `other` into this term so that it matches both. `other` is mutated and must not be reused."""
        self.pages += 0 if same_page else other.pages
        self.occurrences += other.occurrences
        self.characters += other.characters
        self.link_characters += other.link_characters
        if same_page:
            self.digest += other.digest
            self.blocks += other.blocks
        elif self.digest != other.digest:
            self.digest = None
        if self.children or other.children:
            _align(self.children, other.children, same_page)

    def prune(self, max_terms: int) -> None:
        """Drop the terms with the lowest page counts so that at most `max_terms` remain."""
        page_counts = sorted((term.pages for term in self.walk()), reverse=True)
        if len(page_counts) > max_terms:
            for term in self.walk():
                term.children = [
                    child
                    for child in term.children
                    if child.pages > page_counts[max_terms]
                ]

    def expression(self) -> str:
        """Render the wrapper as a pattern, with `SLOT` for text that varies by page and `CONSTANT` for fixed text."""
        if self.tag == TEXT:
            return "SLOT" if self.digest is None else "CONSTANT"
        parts = []
        for group, terms in groupby(self.children, lambda term: term.group):
            pattern = "".join(
                f"({term.expression()})?" if term.optional else term.expression()
                for term in terms
            )
            parts.append(f"({pattern})+" if group else pattern)
        return f"<{self.tag} {self.names}".rstrip() + f">{''.join(parts)}</{self.tag}>"

    def structure(self) -> str:
        """Return a structural signature for comparing wrappers regardless of their statistics."""
        return f"{self.key},{self.optional:d},{self.group}({''.join(map(Term.structure, self.children))})"

    def to_list(self) -> list:
        """Serialise the wrapper to JSON-compatible nested lists."""
        stats = [
            self.pages,
            self.occurrences,
            self.characters,
            self.link_characters,
            self.digest,
        ]
        return [
            self.tag,
            self.names,
            self.key,
            self.optional,
            self.group,
            *stats,
            [*map(Term.to_list, self.children)],
        ]

    @classmethod
    def from_list(cls, data: list) -> "Term":
        """Deserialise a wrapper from the output of `to_list`."""
        return cls(*data[:-1], [*map(cls.from_list, data[-1])])


def build_page_wrapper(
    tokens: Iterable[StartTag | TextBlock | None],
) -> tuple[Term, list[str]]:
    """Return a page's wrapper, with repeated terms collapsed into groups, and its text blocks."""
    stack, texts = [Term("body")], []
    for token in tokens:
        if isinstance(token, StartTag):
            stack.append(Term(token.tag, token.names))
            continue
        if isinstance(token, TextBlock):
            term = Term(
                TEXT,
                key=TEXT,
                characters=len(token.text),
                link_characters=token.link_characters,
            )
            term.digest, term.blocks = zlib.crc32(token.text.encode()), [len(texts)]
            texts.append(token.text)
        else:
            term = _finalize_element(stack.pop())
        parent = stack[-1]
        parent.children.append(term)
        parent.characters += term.characters
        parent.link_characters += term.link_characters
        parent.digest += term.digest
    return _finalize_element(stack[0]), texts


def _finalize_element(element: Term) -> Term:
    """Set an element's alignment key and collapse its repeated children into groups.

    An anonymous container is keyed by its first child and its position among siblings with the same key,
    capped at `_MAX_NUMBERED_CONTAINERS`.
    """
    element.key = f"{element.tag} {element.names}"
    if element.children and _is_anonymous_container(element):
        first_child = element.children[0]
        is_menu = 2 * first_child.link_characters > first_child.characters
        element.key += (
            "links"
            if is_menu
            else "flow" if first_child.tag in FLOW_TAGS else first_child.key
        )
    if len(element.children) > 1:
        original_children, element.children, key_counts = (
            element.children,
            [],
            Counter(),
        )
        for container in filter(_is_anonymous_container, original_children):
            key_counts[container.key] += 1
            container.key += "'" * (
                min(key_counts[container.key], _MAX_NUMBERED_CONTAINERS) - 1
            )
        _align(element.children, original_children, same_page=True, first_reading=True)
    return element


def _is_anonymous_container(term: Term) -> bool:
    return not term.names and term.tag in _GENERIC_CONTAINER_TAGS


def _align(
    terms: list[Term],
    incoming: list[Term],
    same_page: bool,
    first_reading: bool = False,
) -> None:
    """Generalise `terms` in place so that the sequence also matches `incoming`."""
    index_by_key = {term.key: index for index, term in enumerate(terms)}
    groups = [
        [term.key for term in members]
        for group, members in groupby(incoming, lambda term: term.group)
        if group
    ]
    cursor = 0
    for new_term in incoming:
        index = index_by_key.get(new_term.key, cursor)
        if new_term.key not in index_by_key:
            inside_group = (
                0 < index < len(terms) and terms[index - 1].group == terms[index].group
            )
            new_term.group = terms[index].group if inside_group else 0
            new_term.optional |= not first_reading or index < len(terms)
            terms.insert(index, new_term)
            index_by_key.update(
                (term.key, new_index)
                for new_index, term in enumerate(terms[index:], index)
            )
        else:
            for skipped in terms[cursor:index]:
                skipped.optional = True
            if index < cursor:
                _merge_repeat_group(terms, index, cursor - 1)
            terms[index].optional |= new_term.optional
            terms[index].generalise(new_term, same_page)
        cursor = index + 1
    for skipped in terms[cursor:]:
        skipped.optional = True
    for keys in groups:
        _merge_repeat_group(
            terms, min(map(index_by_key.get, keys)), max(map(index_by_key.get, keys))
        )


def _merge_repeat_group(terms: list[Term], first: int, last: int) -> None:
    """Merge the terms from `first` to `last` inclusive, and any overlapping groups, into one repeated group.

    Members of a multi-term group are marked optional so that they match in any order without alternation.
    """
    if terms[first].group and terms[first].group == terms[last].group:
        return
    boundary_groups = {terms[first].group, terms[last].group} - {0}
    members = [
        term
        for index, term in enumerate(terms)
        if first <= index <= last or term.group in boundary_groups
    ]
    group_id = 1 + max(term.group for term in terms)
    for term in members:
        term.group = group_id
        term.optional |= len(members) > 1
