"""Tokenize HTML, even if malformed, into a balanced stream of block tags and text runs."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

FURNITURE, MAIN, PLAIN = "furniture", "main", ""

_MAX_DEPTH = 48

# Standard HTML elements grouped by layout. All other elements are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BREAK_TAGS = frozenset("body br hr".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object search select svg "
    "template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Names with one of these prefixes, such as ``has-sidebar``, do not identify the element's own role.
_QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
_STABLE_CLASS_PATTERN = re.compile(r"(?<!\S)[^\s\d]{1,40}(?!\S)")


class OpenTag(NamedTuple):
    """The start of a block element, with its tag, first digit-free class name and role."""

    tag: str
    name: str
    role: str


class TextToken(NamedTuple):
    """A whitespace-normalised text run and its approximate number of link characters."""

    text: str
    link_chars: int


CLOSE_TAG = None
Token = OpenTag | TextToken | None


def tokenize_html(page: str) -> list[Token]:
    """Tokenize a page. Each ``OpenTag`` has a matching ``CLOSE_TAG``; no ``TextToken`` is empty."""
    tokenizer = _HtmlTokenizer()
    for text, is_end_tag, tag, attributes in _scan_markup(page):
        if text:
            tokenizer.text(text)
        if tag:
            tokenizer.end(tag) if is_end_tag else tokenizer.start(tag, attributes)
    return tokenizer.finish()


def _scan_markup(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each text segment with the next tag, which is empty for comments, scripts, etc."""
    position = 0
    for match in _MARKUP_PATTERN.finditer(page):
        yield page[position : match.start()], bool(match[2]), (
            match[3] or ""
        ).lower(), match[4]
        position = match.end()
    yield page[position:], False, "", ""


def _parse_open_tag(tag: str, attributes: str) -> OpenTag:
    role = (
        FURNITURE
        if tag in _BOILERPLATE_TAGS
        else MAIN if tag in ("article", "main") else PLAIN
    )
    if not attributes:
        return OpenTag(tag, "", role)
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if (
        _has_boilerplate_name(tag, attr_values)
        or "hidden" in attr_values
        or _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
    ):
        role = FURNITURE
    elif attr_values.get("role") in ("article", "main"):
        role = MAIN
    name_match = _STABLE_CLASS_PATTERN.search(
        attr_values.get("class") or attr_values.get("id", "")
    )
    return OpenTag(tag, name_match[0] if name_match else "", role)


def _has_boilerplate_name(tag: str, attr_values: dict[str, str]) -> bool:
    """Check whether the element's class, id or role contains a boilerplate keyword.

    For headings, ignore the id, which repeats the heading text, and the keyword ``header``, which
    can appear on any heading.
    """
    is_heading = tag in HEADING_TAGS
    attr_names = ("class", "role") if is_heading else ("class", "id", "role")
    matched_words = set()
    for name in " ".join(
        attr_values.get(attr_name, "") for attr_name in attr_names
    ).split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if _QUALIFIERS.isdisjoint(words[:1]):
            matched_words |= _BOILERPLATE_WORDS.intersection(words)
    return bool(matched_words - {"header"} if is_heading else matched_words)


class _HtmlTokenizer:
    """Inserts missing end tags, drops unmatched ones and flattens blocks beyond ``_MAX_DEPTH``."""

    def __init__(self) -> None:
        self._tokens: list[Token] = []
        self._open: list[str] = []
        self._open_counts: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = 0
        self._is_in_link = False
        # Text is suppressed in boilerplate that emits no token. Track its tag, open count and depth.
        self._muted_tag = ""
        self._muted_count = 0
        self._muted_depth = 0

    def text(self, text: str) -> None:
        """Handle the character data between two tags."""
        if self._muted_count:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
        self._run.append(text)
        if self._is_in_link:
            self._link_chars += len(" ".join(text.split()))

    def start(self, tag: str, attributes: str) -> None:
        """Handle a start tag."""
        if tag in _BREAK_TAGS:
            self._end_run()
        elif tag in _BLOCK_TAGS:
            self._end_run()
            while self._open and self._open[-1] in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close()
            self._open.append(tag)
            self._open_counts[tag] += 1
            if len(self._open) <= _MAX_DEPTH:
                self._tokens.append(_parse_open_tag(tag, attributes))
            else:
                self._mute_if_furniture(tag, attributes)
        elif tag not in _VOID_TAGS and tag != "html":
            self._is_in_link |= tag == "a" and "href" in attributes.lower()
            if not attributes.endswith("/"):
                # Inside ``pre``, classes such as ``comment`` are syntax highlighting, not boilerplate.
                self._mute_if_furniture(
                    tag, "" if self._open_counts["pre"] else attributes
                )

    def end(self, tag: str) -> None:
        """Handle an end tag."""
        if self._muted_count and tag == self._muted_tag:
            self._muted_count -= 1
        if tag == "a":
            self._is_in_link = False
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_run()
            if self._open_counts[tag]:
                while self._close() != tag:
                    pass

    def finish(self) -> list[Token]:
        """Close any remaining open elements and return the tokens."""
        self._end_run()
        while self._open:
            self._close()
        return self._tokens

    def _mute_if_furniture(self, tag: str, attributes: str) -> None:
        if self._muted_count:
            self._muted_count += tag == self._muted_tag
        elif _parse_open_tag(tag, attributes).role == FURNITURE:
            self._muted_tag, self._muted_count, self._muted_depth = (
                tag,
                1,
                len(self._open),
            )

    def _close(self) -> str:
        if len(self._open) <= _MAX_DEPTH:
            self._tokens.append(CLOSE_TAG)
        if len(self._open) <= self._muted_depth:
            self._muted_count = 0
        self._is_in_link = False
        self._open_counts[self._open[-1]] -= 1
        return self._open.pop()

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._tokens.append(TextToken(text, min(self._link_chars, len(text))))
            self._run, self._link_chars = [], 0
