"""Identify which slots of a wrapper contain the article.

The article is in the region of the page whose text varies across pages and is not mostly links.
Within that region, slots that are marked as boilerplate (``FURNITURE``), link-heavy, or identical
on every page are excluded, as are lists of reader comments and teasers.
"""

from collections.abc import Iterator

from gaugelake.llm.markup import FURNITURE, HEADING_TAGS, MAIN
from gaugelake.llm.wrappers import (
    ANY_ORDER,
    CONTAINER_TAGS,
    GROUP,
    SLOT,
    TITLE_TAGS,
    VARIES,
    Term,
    is_template,
)

_DOMINANT_SHARE = 0.6
_MAX_LABEL_CHARS = 48

# Tags that may enclose a comment or teaser, and tags that may enclose its byline.
_POST_TAGS = frozenset("article div li".split())
_BYLINE_TAGS = frozenset("address div footer header p".split())


def mark_article(wrapper: Term) -> Term:
    """Set ``is_main`` on the slots that contain the article."""
    classifier = _PageClassifier(wrapper)
    region = wrapper
    while region.symbol.tag != "article" and (subregion := classifier.narrower(region)):
        region = subregion
    for term in classifier.content(region, is_in_article=region is not wrapper):
        term.is_main = term.symbol == SLOT
    return wrapper


def has_article_body(wrapper: Term) -> bool:
    """Return whether the article slots include a passage, plus a title or main-element text."""
    landmarks = _find_elements(wrapper, "article", "h1", "h2", "main")
    has_landmark = any(
        slot.is_main for landmark in landmarks for slot in landmark.slots()
    )
    return has_landmark and any(
        slot.is_main and _is_passage(slot) for slot in wrapper.slots()
    )


class _PageClassifier:
    """Classifies the terms of one wrapper as content or boilerplate."""

    def __init__(self, wrapper: Term):
        self._all_chars = _prose_chars(wrapper)

    def content(self, term: Term, is_in_article: bool = False) -> Iterator[Term]:
        """Yield the prose slots in a subtree and their ancestors, excluding boilerplate."""
        is_in_article |= term.symbol.role == MAIN
        if term.symbol.role == FURNITURE and not self._wraps_article(term):
            if is_in_article:
                for headline in _find_headlines(term):
                    yield headline
                    yield from headline.slots()
            return
        if _is_list_of_posts(term):
            return
        content_terms = []
        for child in term.children:
            if child.symbol != SLOT:
                content_terms += self.content(child, is_in_article)
            elif _is_prose(child) or (is_in_article and _is_heading(term, child)):
                content_terms.append(child)
        if content_terms:
            yield term
            yield from content_terms

    def narrower(self, region: Term) -> Term | None:
        """Return the child that contains the whole article, or None if there is none."""
        is_in_article = region.symbol.role == MAIN
        candidates = [
            (child, list(self.content(child, is_in_article)))
            for child in _flatten_children(region)
        ]
        with_h1 = [
            pair
            for pair in candidates
            if any(term.symbol.tag == "h1" for term in pair[1])
        ]
        with_main = [
            pair
            for pair in with_h1 or candidates
            if any(term.symbol.role == MAIN for term in pair[1])
        ]
        if not candidates:
            return None
        child, content = max(
            with_main or with_h1 or candidates,
            key=lambda pair: _non_link_chars(pair[1]),
        )
        if with_main:
            return child
        with_same_symbol = [
            other
            for other, terms in candidates
            if terms and other.symbol == child.symbol
        ]
        if child.symbol.name and sum(map(_has_paragraphs, with_same_symbol)) > 1:
            return None
        total_chars = _non_link_chars(list(self.content(region, is_in_article)))
        is_container = child.symbol.tag in CONTAINER_TAGS and not child.is_repeated
        is_dominant = (
            total_chars and _non_link_chars(content) >= _DOMINANT_SHARE * total_chars
        )
        return child if is_container and is_dominant and not is_in_article else None

    def _wraps_article(self, term: Term) -> bool:
        """Return whether a boilerplate element wraps the article, e.g. a page-wide form."""
        if any(_find_elements(term, "main")):
            return True
        title_tags = ("h1", "h2") if term.symbol.tag == "form" else ("h1",)
        is_titled_prose = any(_find_elements(term, *title_tags)) and any(
            _find_elements(term, "p")
        )
        return (
            is_titled_prose and _prose_chars(term) >= _DOMINANT_SHARE * self._all_chars
        )


def _flatten_children(term: Term) -> Iterator[Term]:
    for child in term.children:
        yield from (
            _flatten_children(child) if child.symbol in (GROUP, ANY_ORDER) else [child]
        )


def _find_elements(term: Term, *tags: str) -> Iterator[Term]:
    if term.symbol.tag in tags:
        yield term
    else:
        for child in term.children:
            yield from _find_elements(child, *tags)


def _find_headlines(boilerplate: Term) -> list[Term]:
    """Find article titles in a boilerplate element: ``h1``, falling back to ``h2`` in a header."""
    fallback = (
        _find_elements(boilerplate, "h2") if boilerplate.symbol.tag == "header" else ()
    )
    return list(_find_elements(boilerplate, "h1")) or list(fallback)


def _has_paragraphs(term: Term) -> bool:
    return any(
        child.symbol.tag == "p" and child.is_repeated
        for child in _flatten_children(term)
    )


def _is_list_of_posts(term: Term) -> bool:
    """Return whether an element contains only comments or teasers, plus at most a caption."""
    non_posts = [child for child in term.children if not _is_post(child, term)]
    if len(non_posts) == len(term.children) or any(_find_elements(term, "h1")):
        return False
    non_boilerplate = (child for child in non_posts if child.symbol.role != FURNITURE)
    return not any(
        _is_passage(slot) for child in non_boilerplate for slot in child.slots()
    )


def _is_post(term: Term, parent: Term) -> bool:
    """Return whether a term is a repeated element with a passage and a linked title or byline.

    An article section can also start with a short line, so a byline only counts if there is also
    a link (such as a reply or author link), or if the posts are absent from some pages.
    """
    if not term.is_repeated or term.symbol.tag not in _POST_TAGS:
        return False
    lines = list(_find_single_line_slots(term))
    links = [element for element, slot in lines if _is_link_heavy(slot)]
    labels = [
        element for element, slot in lines if slot.text == VARIES and _is_short(slot)
    ]
    has_byline = any(
        element is term or element.symbol.tag in _BYLINE_TAGS for element in labels
    )
    is_teaser = any(
        element.symbol.tag in HEADING_TAGS for element in links
    ) and not _has_paragraphs(term)
    is_comment = has_byline and (bool(links) or term.is_optional or parent.is_optional)
    is_plain_item = term.symbol.tag == "li" and not any(
        _find_elements(term, "article", "div")
    )
    return (
        (is_teaser or is_comment)
        and not is_plain_item
        and any(map(_is_passage, term.slots()))
    )


def _find_single_line_slots(term: Term) -> Iterator[tuple[Term, Term]]:
    """Yield ``(parent, slot)`` for each slot filled exactly once per occurrence of ``term``."""
    for child in term.children:
        if not (child.is_optional or child.is_repeated):
            yield from (
                [(term, child)]
                if child.symbol == SLOT
                else _find_single_line_slots(child)
            )


def _is_short(slot: Term) -> bool:
    return slot.chars <= _MAX_LABEL_CHARS * slot.uses


def _is_passage(slot: Term) -> bool:
    return _is_prose(slot) and not _is_short(slot)


def _is_link_heavy(slot: Term) -> bool:
    return 2 * slot.link_chars > slot.chars


def _is_heading(parent: Term, slot: Term) -> bool:
    return parent.symbol.tag == "h1" or (
        parent.symbol.tag in TITLE_TAGS and not _is_link_heavy(slot)
    )


def _is_prose(slot: Term) -> bool:
    return not (_is_link_heavy(slot) or is_template(slot))


def _prose_chars(term: Term) -> int:
    return _non_link_chars([slot for slot in term.slots() if _is_prose(slot)])


def _non_link_chars(terms: list[Term]) -> int:
    return sum(term.chars - term.link_chars for term in terms)
