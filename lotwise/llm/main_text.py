"""Select the wrapper slots that contain a page's main content.

The wrapper's site-wide statistics show what a single page cannot: which text is constant across the site, which slots
contain links, and which contain the most variable text. Semantic tags and class names are also used as signals.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from lotwise.llm.html_tokens import HEADINGS, LAYOUT_TAGS
from lotwise.llm.wrappers import TEXT, Term

_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright footer header hidden masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe".split()
)
_ARTICLE_KEYWORDS = frozenset({"article", "entry", "post", "story"})
# A name such as has-sidebar describes the surrounding layout, not the element itself.
_LAYOUT_MODIFIER_RE = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
_WORD_RE = re.compile("[a-z]+")

# Text is treated as part of the template once it is identical on at least this many pages.
_MIN_TEMPLATE_PAGES = 3
# A container is the article itself, not an outer layout element, if its direct text exceeds this share of its weight.
_UNIQUE_TEXT_RATIO = 0.15
# Without a headline, a container needs this many times the prominence of each sibling to be selected on its own.
_LEAD = 2


def find_main_blocks(page: Term, wrapper: Term | None) -> list[int]:
    """Return the sorted indices of the article's blocks. Terms missing from the wrapper fall back to the page's."""
    return sorted(_Region.of(page, wrapper, page.characters).article_blocks())


@dataclass(frozen=True)
class _Region:
    """A page term paired with its wrapper term. `weight` is its average length of variable, non-link text per page."""

    own: Term
    site: Term
    children: list["_Region"]
    weight: float
    declares_article: bool

    @classmethod
    def of(
        cls,
        term: Term,
        site_term: Term | None,
        page_characters: int,
        in_article: bool = False,
    ) -> "_Region":
        site_term, in_article = site_term or term, in_article or term.tag == "article"
        if term.tag == TEXT:
            weight = (
                site_term.characters - site_term.link_characters
            ) / site_term.pages
            return cls(
                term,
                site_term,
                [],
                weight if site_term.digest is None else weight / site_term.pages,
                False,
            )
        site_children = {child.key: child for child in site_term.children}
        non_empty = (child for child in term.children if child.characters)
        content_terms = [
            child
            for child in non_empty
            if not _is_boilerplate(child, page_characters, in_article)
        ]
        children = [
            cls.of(child, site_children.get(child.key), page_characters, in_article)
            for child in content_terms
        ]
        declares_article = term.tag in ("article", "main") or any(
            child.declares_article for child in children
        )
        return cls(
            term,
            site_term,
            children,
            sum(child.weight for child in children),
            declares_article,
        )

    @property
    def is_box(self) -> bool:
        return self.own.tag in LAYOUT_TAGS

    @cached_property
    def prominence(self) -> float:
        """Return the weight, counting each list of repeated records (such as comments or teasers) as one record."""
        nested_prominence = sum(
            child.prominence for child in self.children if child.is_box
        )
        text_weight = sum(child.weight for child in self.children if not child.is_box)
        return nested_prominence + text_weight * self.site.pages / self.site.occurrences

    def article_blocks(self) -> Iterator[int]:
        """Descend through outer layout containers and yield the article's blocks, including any preceding headline."""
        containers = [child for child in self.children if child.is_box]
        semantic = [container for container in containers if container.declares_article]
        candidate = max(
            semantic or containers,
            key=lambda container: container.prominence,
            default=None,
        )
        if (
            self.own.tag == "article"
            or candidate is None
            or not (semantic or self._only_frames(candidate, containers))
        ):
            yield from self._all_blocks(self.site.digest is None)
            return
        for child in self.children:
            if child is candidate:
                break
            yield from child._headline()
        yield from candidate.article_blocks()

    def _only_frames(self, candidate: "_Region", containers: list["_Region"]) -> bool:
        """Return whether `candidate` dominates this region, rather than being one of its paragraphs or sections."""
        text_weight = sum(
            child.weight
            for child in self.children
            if not child.is_box and child.own.tag not in HEADINGS
        )
        siblings = [container for container in containers if container is not candidate]
        if candidate._is_paragraph() and any(s._is_paragraph() for s in siblings):
            return False
        is_dominant = all(
            candidate.prominence >= _LEAD * s.prominence for s in siblings
        ) or any(candidate._headline())
        return is_dominant and text_weight <= _UNIQUE_TEXT_RATIO * self.weight

    def _is_paragraph(self) -> bool:
        return (
            not self.own.names
            and not self._is_template()
            and [child.own.tag for child in self.children] == [TEXT]
        )

    def _headline(self) -> Iterator[int]:
        if self.own.tag == "h1" and not self._is_template():
            yield from self._all_blocks(False)
        elif self.is_box:
            for child in self.children:
                yield from child._headline()

    def _is_template(self) -> bool:
        return self.site.digest is not None and self.site.pages >= _MIN_TEMPLATE_PAGES

    def _all_blocks(self, article_varies: bool) -> Iterator[int]:
        """Yield all blocks, skipping minor containers that are mostly links or, if `article_varies`, template text."""
        yield from self.own.blocks
        for child in self.children:
            is_minor_container = (
                child.own.tag in ("div", "section") and 2 * child.weight < self.weight
            )
            is_link_heavy = 2 * child.site.link_characters > child.site.characters
            if not (
                is_minor_container
                and (is_link_heavy or article_varies and child._is_template())
            ):
                yield from child._all_blocks(article_varies)


def _is_boilerplate(term: Term, page_characters: int, in_article: bool) -> bool:
    words = (
        set(_WORD_RE.findall(_LAYOUT_MODIFIER_RE.sub("", term.names)))
        if term.names
        else set()
    )
    markers = (words & _BOILERPLATE_KEYWORDS) | ({term.tag} & _BOILERPLATE_TAGS)
    if not markers:
        return False
    subtree_tags = {node.tag for node in term.walk()}
    if markers == {"header"} and (in_article or words & _ARTICLE_KEYWORDS):
        return not subtree_tags & HEADINGS
    # Some sites wrap the whole page in a form, or in a container named after its sidebar.
    wraps_page = (
        term.tag in ("div", "form")
        and {"h1", "p"} <= subtree_tags
        and 2 * term.characters > page_characters
    )
    return not (
        wraps_page
        and "header" not in markers
        or "main" in subtree_tags
        or {"article", "h1"} <= subtree_tags
    )
