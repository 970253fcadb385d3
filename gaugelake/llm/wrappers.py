"""Wrappers: union-free regular expressions over tags and text (Crescenzi et al., 2001).

Each page is parsed into a wrapper that matches it. Two wrappers are generalised by alignment:
differing texts become a slot, consecutive repeats become a repeated group, and terms present on
only one side become optional. Every slot tracks statistics about the texts it has matched.

Free-form content would cause unbounded growth, so an element with many children ends in a pool: an
unordered group with one term per kind of child. Links, fixed text and variable prose are separate
kinds. Children outside the pool keep their order and their statistics.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce

from gaugelake.llm.markup import FURNITURE, HEADING_TAGS, OpenTag, TextToken, Token

SLOT, GROUP, ANY_ORDER, PAGE = (
    OpenTag(tag, "", "") for tag in ("#text", "#group", "#any", "#page")
)
VARIES = -1

_MAX_PERIOD = 4
_MAX_SIBLINGS = 48
_MIN_PAGES_FOR_TEMPLATE = 3

# Headings can legitimately be identical across all articles of a site.
TITLE_TAGS = HEADING_TAGS | {"dt", "th"}

# Generic tags that do not describe their content, so two are similar only if their leads also match.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
# A list of links is never the same term as a list of prose.
_LIST_TAGS = frozenset("dl ol ul".split())


@dataclass
class Term:
    """A wrapper node: an element, a group or a slot. ``lead`` is a hash of its leading structure."""

    symbol: OpenTag
    lead: int
    children: list[Term] = field(default_factory=list)
    is_optional: bool = False
    is_repeated: bool = False
    uses: int = 0
    # Slots only: total length of the matched texts, and whether the slot is main article content.
    chars: int = 0
    link_chars: int = 0
    is_main: bool = False
    # Hashes of the slot's text and of the full page text, or VARIES.
    text: int = VARIES
    page_text: int = VARIES
    # Pools only: hashes of the (tag, text) pairs common to every page the pool matched.
    common: list[int] = field(default_factory=list)
    # Indices of the slot's texts within a single page. Not serialised.
    held: list[int] = field(default_factory=list)

    @property
    def is_fixed(self) -> bool:
        """Whether this slot's text is constant across different pages."""
        return self.text != VARIES and self.page_text == VARIES

    def slots(self) -> Iterator[Term]:
        """Yield the slots at or below this term."""
        if self.symbol == SLOT:
            yield self
        for child in self.children:
            yield from child.slots()

    def pattern(self) -> str:
        """Render the term as an expression, such as ``<ul>(<li>#text</li>)+</ul>``."""
        tag, name, role = self.symbol
        inner = "".join(child.pattern() for child in self.children) or tag
        if self.symbol == ANY_ORDER:
            inner = "".join(
                dict.fromkeys(f"({child.pattern()})?" for child in self.children)
            )
        elif not tag.startswith("#"):
            inner = f"<{tag}{name and '.'}{name}{role and ' '}{role}>{inner}</{tag}>"
        quantifier = ("", "+", "?", "*")[2 * self.is_optional + self.is_repeated]
        return f"({inner}){quantifier}" if quantifier else inner

    def to_json(self) -> str:
        """Serialise the wrapper to JSON for storage in a table."""
        return json.dumps(
            self, default=lambda term: [*vars(term).values()][:-1], separators=",:"
        )

    @classmethod
    def from_json(cls, text: str) -> Term:
        """Deserialise a wrapper written by ``to_json``."""

        def build_term(symbol: list[str], lead: int, children: list, *rest) -> Term:
            return cls(
                OpenTag(*symbol),
                lead,
                [build_term(*child) for child in children],
                *rest,
            )

        return build_term(*json.loads(text))


def build_page_wrapper(tokens: Iterable[Token]) -> tuple[Term, list[str]]:
    """Return a page's wrapper, with repeats collapsed, and its texts. Empty blocks are dropped."""
    texts: list[str] = []
    stack = [Term(PAGE, 0)]
    page_hash = boilerplate_depth = 0
    for token in tokens:
        if isinstance(token, TextToken):
            text_hash = _hash(token.text)
            length = len(token.text)
            slot = Term(
                SLOT,
                int(2 * token.link_chars > length),
                uses=1,
                chars=length,
                page_text=0,
            )
            slot.link_chars, slot.text, slot.held = (
                token.link_chars,
                text_hash,
                [len(texts)],
            )
            stack[-1].children.append(slot)
            texts.append(token.text)
            page_hash += 0 if boilerplate_depth else text_hash
        elif token:
            stack.append(Term(token, 0, uses=1))
            boilerplate_depth += token.role == FURNITURE
        else:
            term = stack.pop()
            boilerplate_depth -= term.symbol.role == FURNITURE
            if term.children:
                seed = term.children[0].lead if term.symbol.tag in CONTAINER_TAGS else 0
                if term.symbol.tag in _LIST_TAGS:
                    seed = int(
                        sum(2 * slot.link_chars - slot.chars for slot in term.slots())
                        > 0
                    )
                term.lead = _hash(" ".join(term.symbol), seed)
                term.children = _collapse_repeats(term.children)
                stack[-1].children.append(term)
    page = Term(PAGE, 0, _collapse_repeats(stack[0].children), uses=1)
    for slot in page.slots():
        slot.page_text = page_hash
    for pool in _iter_pools(page):
        slots = (
            (term.symbol.tag, slot)
            for term in pool.children
            for slot in _iter_body_slots(term)
        )
        tagged_hashes = {
            _hash(tag, _hash(texts[index]))
            for tag, slot in slots
            for index in slot.held
        }
        pool.page_text, pool.common = page_hash, sorted(tagged_hashes)
    return page, texts


def generalise(wrapper: Term, sample: Term) -> Term:
    """Generalise ``wrapper`` to also match everything ``sample`` matches. Mutates both inputs."""
    if _get_term_signatures(wrapper.children) == _get_term_signatures(sample.children):
        wrapper.children = [*map(generalise, wrapper.children, sample.children)]
    else:
        wrapper.children = _merge_children(wrapper.children, sample.children)
    wrapper.is_optional |= sample.is_optional
    wrapper.is_repeated |= sample.is_repeated
    wrapper.uses += sample.uses
    wrapper.chars += sample.chars
    wrapper.link_chars += sample.link_chars
    wrapper.held += sample.held
    if wrapper.common:
        wrapper.common = sorted(set(wrapper.common).intersection(sample.common))
    if wrapper.text != sample.text:
        wrapper.text = VARIES
    if wrapper.page_text != sample.page_text:
        wrapper.page_text = VARIES
    return wrapper


def is_template(slot: Term) -> bool:
    """Return whether a slot's text is fixed and frequent enough to count as site template text."""
    return slot.is_fixed and slot.uses >= _MIN_PAGES_FOR_TEMPLATE


def match_page(wrapper: Term, page: Term, texts: list[str]) -> Term:
    """Return a copy of the ``wrapper`` terms that ``page`` fills with ``texts``. Mutates ``page``."""
    (ordered, pool), (page_terms, page_pool) = _split_ordered_and_pool(
        wrapper.children
    ), _split_ordered_and_pool(page.children)
    children, unordered = [], list(page_pool)
    for wrapper_term, page_term in _align_terms(
        ordered, _group_to_match(page_terms, ordered)
    ):
        if (
            wrapper_term
            and page_term
            and not (pool and _belongs_in_pool(pool[0], page_term, wrapper_term))
        ):
            children.append(match_page(wrapper_term, page_term, texts))
        elif page_term:
            unordered.append(page_term)
    if pool or page_pool:
        children += _match_unordered_terms(wrapper, unordered, texts)
    return Term(**vars(wrapper) | {"children": children, "held": page.held})


def _belongs_in_pool(pool: Term, term: Term, aligned_term: Term) -> bool:
    """Return whether ``term`` matches the pool and differs in content from ``aligned_term``."""
    has_text_mismatch = bool(
        _get_fixed_text_hashes(aligned_term) - {slot.text for slot in term.slots()}
    )
    is_mismatch = has_text_mismatch or _get_link_density_flags(
        aligned_term
    ) != _get_link_density_flags(term)
    return is_mismatch and all(
        _find_matching_member(pool.children, member)
        for member in _flatten_groups([term])
    )


def _find_matching_member(members: list[Term], term: Term) -> Term | None:
    """Find a member without fixed text matching ``term`` by name, falling back to an unnamed one."""
    signature = _content_signature(term)
    for symbol in term.symbol, term.symbol._replace(name=""):
        for member in members:
            if member.symbol == symbol and (
                member.lead == signature or _content_signature(member) == signature
            ):
                return member
    return None


def _match_unordered_terms(
    wrapper: Term, unordered: list[Term], texts: list[str]
) -> Iterator[Term]:
    """Match unaligned terms: template slots by text, and the rest by content signature."""
    ordered, pool = _split_ordered_and_pool(wrapper.children)
    members = list(_flatten_groups(pool + ordered))
    pool_hashes = set(_get_pool_template_hashes(pool[0], wrapper) if pool else ())
    for term in _flatten_groups(unordered):
        slots = (
            slot
            for member in members
            if member.symbol == term.symbol
            for slot in _iter_body_slots(member)
        )
        fixed_hashes = {
            _hash(term.symbol.tag, slot.text) for slot in slots if is_template(slot)
        }
        if template_hashes := pool_hashes | fixed_hashes:
            yield from _extract_template_slots(term, template_hashes, texts)
        if member := _find_matching_member(members, term):
            yield match_page(member, term, texts)


def _extract_template_slots(
    term: Term, template_hashes: set[int], texts: list[str]
) -> list[Term]:
    """Move each of a page term's texts found in ``template_hashes`` into its own fixed slot."""
    template_slots = []
    for slot in _iter_body_slots(term):
        indices, slot.held = slot.held, []
        for index in indices:
            if (
                _hash(term.symbol.tag, text_hash := _hash(texts[index]))
                in template_hashes
            ):
                template_slots.append(
                    Term(
                        SLOT,
                        0,
                        uses=_MIN_PAGES_FOR_TEMPLATE,
                        text=text_hash,
                        held=[index],
                    )
                )
            else:
                slot.held.append(index)
    return template_slots


def _get_pool_template_hashes(pool: Term, parent: Term) -> list[int]:
    """Return the common hashes of a pool most pages use. In rarer pools they are shared passages."""
    is_frequent = pool.uses >= _MIN_PAGES_FOR_TEMPLATE and 2 * pool.uses > parent.uses
    return pool.common if is_frequent and pool.page_text == VARIES else []


def _hash(text: str, seed: int = 0) -> int:
    return zlib.crc32(text.encode(errors="replace"), seed)


def _get_lead_hashes(terms: list[Term]) -> list[int]:
    return [term.lead for term in terms]


def _get_term_signatures(terms: list[Term]) -> list[tuple[OpenTag, int]]:
    return [(term.symbol, term.lead) for term in terms]


def _make_group(terms: list[Term]) -> Term:
    return Term(GROUP, _hash(str(_get_lead_hashes(terms))), terms, uses=terms[0].uses)


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse runs of matching terms, then runs of matching short sequences, into repeated terms."""
    for period in range(1, _MAX_PERIOD + 1):
        if len(terms) < 2 * period:
            break
        leads, collapsed, start = _get_lead_hashes(terms), [], 0
        while start < len(terms):
            end = start + period
            while leads[start : start + period] == leads[end : end + period]:
                end += period
            if end == start + period:
                collapsed.append(terms[start])
                start += 1
                continue
            repeats = (terms[i : i + period] for i in range(start, end, period))
            collapsed.append(
                reduce(
                    generalise,
                    (_make_group(seq) if period > 1 else seq[0] for seq in repeats),
                )
            )
            collapsed[-1].is_repeated = True
            start = end
        terms = collapsed
    if len(terms) <= _MAX_SIBLINGS:
        return terms
    keyed_terms = [
        ((term.symbol, _content_signature(term)), term)
        for term in _flatten_groups(terms)
    ]
    counts = Counter(key for key, _ in keyed_terms)
    unique_terms = [term for key, term in keyed_terms if counts[key] == 1]
    return _append_pool(
        unique_terms, [term for key, term in keyed_terms if counts[key] > 1], []
    )


def _merge_children(left: list[Term], right: list[Term]) -> list[Term]:
    """Merge two child lists into one matching either, aligning ordered terms and merging pools."""
    (left, left_pool), (right, right_pool) = _split_ordered_and_pool(
        left
    ), _split_ordered_and_pool(right)
    left_pool_symbols, right_pool_symbols = (
        {term.symbol for term in _flatten_groups(p)} for p in (left_pool, right_pool)
    )
    right, children = _group_to_match(right, left), []
    for left_term, right_term in _align_terms(_group_to_match(left, right), right):
        if left_term and right_term:
            children.append(generalise(left_term, right_term))
        else:
            children.append(term := left_term or right_term)
            term.is_optional |= term.symbol not in (
                right_pool_symbols if left_term else left_pool_symbols
            )
    return _append_pool(children, [], left_pool + right_pool)


def _append_pool(
    ordered: list[Term], unordered: list[Term], pools: list[Term]
) -> list[Term]:
    """Append one ``(a? b? c?)+`` pool of ``pools``, ``unordered`` and the rarest overflow terms."""
    if len(ordered) > _MAX_SIBLINGS:
        ranked_indices = sorted(
            range(len(ordered)), key=lambda i: _ordering_priority(ordered[i])
        )
        unordered = unordered + [
            ordered[i] for i in sorted(ranked_indices[:-_MAX_SIBLINGS])
        ]
        ordered = [ordered[i] for i in sorted(ranked_indices[-_MAX_SIBLINGS:])]
    if not (unordered or pools):
        return ordered
    for term in _flatten_groups(unordered):
        term.lead = _content_signature(term)
    members = list(_flatten_groups(pools + unordered))
    has_few_names = len({term.symbol for term in members}) <= _MAX_SIBLINGS
    terms_by_key: dict[tuple[OpenTag, int], Term] = {}
    for term in members:
        if not (has_few_names or _get_fixed_text_hashes(term)):
            term.symbol = term.symbol._replace(name="")
        key = term.symbol, term.lead
        terms_by_key[key] = (
            generalise(terms_by_key[key], term) if key in terms_by_key else term
        )
    empty_pools = [replace(pool, children=[]) for pool in pools]
    pool = (
        reduce(generalise, empty_pools)
        if pools
        else Term(ANY_ORDER, 0, is_repeated=True, uses=1)
    )
    pool.children = [terms_by_key[key] for key in sorted(terms_by_key)]
    return [*ordered, pool]


def _ordering_priority(term: Term) -> tuple[int, bool, bool]:
    return term.uses, term.symbol.tag not in TITLE_TAGS, not term.symbol.name


def _content_signature(term: Term) -> int:
    """Hash the features used to classify a term: its link density flags and its fixed texts."""
    return _hash(
        str(
            (
                sorted(_get_link_density_flags(term)),
                sorted(_get_fixed_text_hashes(term)),
            )
        )
    )


def _get_link_density_flags(term: Term) -> set[bool]:
    return {2 * slot.link_chars > slot.chars for slot in term.slots()}


def _get_fixed_text_hashes(term: Term) -> set[int]:
    return {slot.text for slot in _iter_body_slots(term) if slot.is_fixed}


def _iter_body_slots(term: Term) -> Iterator[Term]:
    """Yield the slots outside headings. Headings are classified the same whether or not they vary."""
    if term.symbol == SLOT:
        yield term
    elif term.symbol.tag not in TITLE_TAGS:
        for child in term.children:
            yield from _iter_body_slots(child)


def _split_ordered_and_pool(terms: list[Term]) -> tuple[list[Term], list[Term]]:
    """Split ``terms`` into the ordered terms and the trailing pool, if any."""
    return (
        (terms[:-1], terms[-1:])
        if terms and terms[-1].symbol == ANY_ORDER
        else (terms, [])
    )


def _iter_pools(term: Term) -> Iterator[Term]:
    if term.symbol == ANY_ORDER:
        yield term
    for child in term.children:
        yield from _iter_pools(child)


def _flatten_groups(terms: list[Term]) -> Iterator[Term]:
    for term in terms:
        yield from (
            _flatten_groups(term.children)
            if term.symbol in (GROUP, ANY_ORDER)
            else [term]
        )


def _group_to_match(terms: list[Term], reference_terms: list[Term]) -> list[Term]:
    """Wrap in a group each single occurrence of a sequence that is grouped in ``reference_terms``."""
    for reference in reference_terms:
        if reference.symbol == GROUP:
            group_leads = _get_lead_hashes(reference.children)
            remaining = terms
            terms = []
            while remaining:
                size = (
                    len(group_leads)
                    if _get_lead_hashes(remaining[: len(group_leads)]) == group_leads
                    else 0
                )
                terms.append(_make_group(remaining[:size]) if size else remaining[0])
                remaining = remaining[size or 1 :]
    return terms


def _align_terms(
    left: list[Term], right: list[Term]
) -> Iterable[tuple[Term | None, Term | None]]:
    """Return the sequence alignment of equal symbols that maximises the total ``_match_score``."""
    if _get_term_signatures(left) == _get_term_signatures(right):
        return zip(left, right)
    scores = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1])
            if left[i].symbol == right[j].symbol:
                scores[i][j] = max(
                    scores[i][j], scores[i + 1][j + 1] + _match_score(left[i], right[j])
                )
    pairs, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        left_term, right_term = left[i], right[j]
        if left_term.symbol != right_term.symbol or scores[i][j] > scores[i + 1][
            j + 1
        ] + _match_score(left_term, right_term):
            left_term, right_term = (
                (left_term, None)
                if scores[i][j] == scores[i + 1][j]
                else (None, right_term)
            )
        pairs.append((left_term, right_term))
        i, j = i + bool(left_term), j + bool(right_term)
    return (
        pairs
        + [(left_term, None) for left_term in left[i:]]
        + [(None, right_term) for right_term in right[j:]]
    )


def _match_score(left: Term, right: Term) -> int:
    """Score a pair: triple for equal leads, more with equal fixed text. Dissimilar lists never align."""
    if left.lead != right.lead:
        return -1 if left.symbol.tag in _LIST_TAGS else 1
    while left.children and right.children:
        left, right = left.children[0], right.children[0]
    return 9 if left.text == right.text and (left.is_fixed or right.is_fixed) else 3
