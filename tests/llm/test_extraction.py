"""Tests for wrapper induction and article extraction. All pages are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugelake.llm.article import mark_article
from gaugelake.llm.extraction import extract_article, extract_text, infer_wrappers
from gaugelake.llm.markup import tokenize_html
from gaugelake.llm.tables import PAGES_SCHEMA
from gaugelake.llm.wrappers import Term, generalise, build_page_wrapper
from tests.llm.corpus import to_multiset, generate_text, with_conflicting_columns
from tests.support import create_df

HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <h1> <nav> <article> <br> <b> </a> < <!-- x y &".split()
)
HTML_FRAGMENTS.append("<a href=x>")


def generate_line(seed: int, num_words: int = 25) -> str:
    return " ".join(generate_text(seed, num_words).split())


def story(number: int) -> list[str]:
    return [
        generate_line(number, 5),
        *(generate_line(100 * number + k + 1000) for k in range(1 + number % 5)),
    ]


def links(seed: int, count: int) -> str:
    return "".join(
        f'<li><a href="/{k}">{generate_line(seed + k, 3)}</a>' for k in range(count)
    )


def marked_page(n: int) -> str:
    title, *paragraphs = story(n)
    body = '<div class="inlineAd">Buy it</div>'.join(
        f"<p>{text}</p>" for text in paragraphs
    )
    comments = "".join(
        f"<article><p>{generate_line(n + k, 90)}</p></article>" for k in range(n % 4)
    )
    return (
        f'<title>{title}</title><body class="has-sidebar"><form id="all"><header><h1>Site</h1>'
        f'</header><div id="cookie-note">{generate_line(n + 7)}</div><nav><ul>{links(n, 4)}</ul></nav><main>'
        f"<article><header><h1>{title}</h1></header>{body}<form><label>Mail {n}</label></form>"
        f'<footer>Tags {n}</footer></article><section id="comments">{comments}</section></main>'
        f"<aside><p>{generate_line(n + 9, 200)}</p></aside><footer>{generate_line(n + 3)}</footer></form>"
    )


def unmarked_page(n: int) -> str:
    title, *paragraphs = story(n)
    body = "".join(f"<p>{text}" for text in paragraphs)
    promo = f'<div class="k">{generate_line(1, 40)}</div>' * (n % 2)
    return (
        f"<div><div><ul>{links(n, 3 + n % 3)}</ul></div><div><div><h1>{title}</h1>{promo}{body}"
        f"<ul>{links(n + 50, 2)}</ul></div><div><h3>About us</h3><p>{generate_line(2, 300)}</p></div></div>"
        f"<div>Page made in {n} ms</div></div>"
    )


def induce_wrapper(*pages: str) -> Term:
    return reduce(
        generalise, (build_page_wrapper(tokenize_html(page))[0] for page in pages)
    )


def test_mismatches_generalise_to_slots_optionals_and_repeats():
    page_a = "<h1>A</h1><ul><li>1</ul><dl><dt>k<dd>v</dl>"
    page_b = (
        "<h1>B</h1><h2>sub</h2><ul><li>1<li>2<li>3</ul><dl><dt>k<dd>v<dt>l<dd>w</dl>"
    )
    expected = (
        "<h1>#text</h1>(<h2>#text</h2>)?<ul>(<li>#text</li>)+</ul>"
        "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>"
    )
    assert (
        induce_wrapper(page_a, page_b).pattern()
        == induce_wrapper(page_b, page_a).pattern()
        == expected
    )
    assert (
        Term.from_json(induce_wrapper(page_a, page_b).to_json()).pattern() == expected
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp;amp; &#x1F642;\n b&nbsp;c<p>d<b>e</b> <i>f<br>g",
            "a &amp; 🙂 b c\nde f\ng",
        ),
        (
            '<script>"</p><p>no"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            "<p>1 < 2 <span hidden>no</span>and <button>no</button>so</p></div></p>",
            "1 < 2 and so",
        ),
        (
            '<article><h1><a href="/">Top</a></h1><p>See <a href="/">it</a> now',
            "Top\nSee it now",
        ),
        ("<article><table><tr><td>a<td>b<tr><td>c</table></article>out", "a\nb\nc"),
        ("<div>" * 5000 + "deep<nav>no</nav>", "deep"),
        ("<p>cut <a href='x", "cut"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<nav>only a menu</nav>", ""),
        (
            '<pre>x = 1 <i class="comment"># one</i><button>Copy</button></pre>',
            "x = 1 # one",
        ),
        (
            '<main><h2 id="social-life">A</h2><h2 class="part-header">B</h2><h2 class=ad>C',
            "A\nB",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_extraction_without_wrapper_falls_back_to_markup(html, text):
    assert extract_article(html.encode(), None) == text


def extract_host_articles(pages: list[str]) -> list[list[str]]:
    wrapper = mark_article(induce_wrapper(*pages))
    return [extract_article(page.encode(), wrapper).splitlines() for page in pages]


LAYOUTS = {
    "comments beside": "<div><h1>{title}</h1>{body}</div><div><h3>{n} views</h3>{comments}</div>",
    "comments in main": "<main><h1>{title}</h1><div>{body}</div><div>{comments}</div></main>",
    "comments inside": "<article><h1>{title}</h1>{body}<div><h3>Talk</h3>{comments}</article>",
    "teasers": "<div><h1>Site</h1></div><div><h2>{title}</h2>{body}</div><div>{teasers}</div>",
    "topic classes": '<article class="tag-social has-comments"><h2>{title}</h2>{body}</article>',
    "layout class": '<div class="with-sidebar"><h2>{title}</h2>{body}</div>',
    "lesser headline": "<article><header><h2>{title}</h2></header>{body}</article>",
    "form around all": "<form><div><h2>{title}</h2>{body}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_despite_missing_or_misleading_markup(layout):
    def render_page(n: int) -> str:
        title, *paragraphs = story(n)
        posts = [
            (generate_line(n + k, 2), generate_line(9000 + 7 * n + k, 40))
            for k in range(n % 7)
        ]
        content = LAYOUTS[layout].format(
            n=n,
            title=title,
            body="".join(f"<p>{text}</p>" for text in paragraphs),
            comments="".join(
                f"<div><b>{name}</b><p>{text}</div>" for name, text in posts
            ),
            teasers="".join(
                f"<article><h3><a href=x>{name}</a></h3><p>{text}</article>"
                for name, text in posts
            ),
        )
        return f"<ul>{links(0, 5)}</ul>{content}<div class=end><p>{generate_line(3, 12)}</div>"

    page_ids = range(10, 40)
    assert extract_host_articles([*map(render_page, page_ids)]) == [
        *map(story, page_ids)
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=s><h1>{}</h1><p>{}<p>{}<p>{}</div><hr><div class=s><p>{}<p>{}</div>",
        "<article><h1>{}</h1><p>{}<div><div>{}<p>{}</div><div>{}<p>{}</div></div></article>",
        "<article><h1>{}</h1><p>{}<ul><li>{}<p>{}<li>{}<p>{}</ul></article>",
    ],
    ids=["in two parts", "labelled sections", "labelled items"],
)
def test_extracts_multi_section_article_in_full(layout):
    blocks = [
        [generate_line(10 * n + k, 25 if k % 2 else 2) for k in range(6)]
        for n in range(9)
    ]
    assert extract_host_articles([layout.format(*page) for page in blocks]) == blocks


def test_extracts_articles_from_host_with_multiple_templates():
    pages = [(unmarked_page if n % 3 else marked_page)(n) for n in range(30)]
    boilerplate_page = (
        f"<div><div><ul>{links(1, 3)}</ul></div><div>Page made in 1 ms</div></div>"
    )
    assert extract_host_articles([*pages, boilerplate_page]) == [
        *map(story, range(30)),
        [],
    ]


def test_extracts_free_form_articles_in_full_with_compact_wrapper():
    tags = ["p", "h2", "pre", "blockquote", "h3", "ul><li"]
    blocks = [
        [
            (tags[(k * k + n * k + k // 7) % 6], generate_line(n + k, 6))
            for k in range(40 * n)
        ]
        for n in range(9)
    ]
    pages = [
        "<article>"
        + "".join(f"<{tag}>{text}</{tag.partition('>')[0]}>" for tag, text in page)
        for page in blocks
    ]
    wrapper = mark_article(induce_wrapper(*pages))
    assert len(list(wrapper.slots())) < 100
    for page, expected in zip(pages, blocks):
        assert extract_article(page.encode(), wrapper) == "\n".join(
            text for _, text in expected
        )


def make_listing_page(
    n: int, extra_blocks: Sequence[tuple[str, str]] = ()
) -> tuple[str, list[str]]:
    """Return the HTML and expected text blocks of an article with a bullet list.

    The page also has a boilerplate notice and a link list, neither marked with a CSS class.
    """
    title, *paragraphs = story(n)
    items = [generate_line(7000 + 3 * n + k, 6) for k in range(3)]
    html = (
        f"<article><h1>{title}</h1>{''.join(f'<p>{text}</p>' for text in paragraphs)}"
        + "".join(f"<{tag}>{text}</{tag.split()[0]}>" for tag, text in extra_blocks)
        + f"<ul>{''.join(f'<li>{text}' for text in items)}</ul><p>{generate_line(1, 15)}</p>"
        + f"<ul>{links(n, 4)}</ul></article>"
    )
    return html, [title, *paragraphs, *(text for _, text in extra_blocks), *items]


def make_mixed_blocks(seed: int, count: int) -> list[tuple[str, str]]:
    rng, tags = random.Random(seed), ["p"]
    for _ in range(count):
        tags.append(
            rng.choice(sorted({"p", "h2", "h3", "pre", "blockquote"} - {tags[-1]}))
        )
    return [(tag, generate_line(1000 * seed + k, 9)) for k, tag in enumerate(tags[1:])]


def make_blocks_with_ids(tag: str, indices: Iterable[int]) -> list[tuple[str, str]]:
    return [
        (f"{tag} id=x{chr(97 + n // 26)}{chr(97 + n % 26)}", generate_line(-n - 500))
        for n in indices
    ]


WIDE_PAGES = {
    "one long page": [make_mixed_blocks(50, 60)],
    "mostly long pages": [make_mixed_blocks(50 + n, 90) for n in range(20)],
    "many mixed pages": [make_mixed_blocks(50 + n, 30) for n in range(40)],
    "heading ids on one page": [make_blocks_with_ids("h2", range(50))],
    "a heading id on each page": [make_blocks_with_ids("h2", [n]) for n in range(50)],
    "a paragraph id on each page": [make_blocks_with_ids("p", [n]) for n in range(150)],
}


@pytest.mark.parametrize("place", [0, 1, 12])
@pytest.mark.parametrize("added", WIDE_PAGES)
def test_wide_pages_do_not_affect_extraction_for_host(added, place):
    pages = [make_listing_page(n) for n in range(10, 22)]
    pages[place:place] = [
        make_listing_page(30 + n, extra_blocks)
        for n, extra_blocks in enumerate(WIDE_PAGES[added])
    ]
    assert extract_host_articles([html for html, _ in pages]) == [
        blocks for _, blocks in pages
    ]


def test_removes_boilerplate_when_host_has_only_long_pages():
    pages = [make_listing_page(n, make_mixed_blocks(n, 90)) for n in range(50, 56)]
    assert extract_host_articles([html for html, _ in pages]) == [
        blocks for _, blocks in pages
    ]


def test_long_passage_shared_by_few_pages_is_not_boilerplate():
    pages = [
        make_listing_page(n, make_mixed_blocks(50, 90) if n < 13 else ())
        for n in range(10, 22)
    ]
    assert extract_host_articles([html for html, _ in pages]) == [
        blocks for _, blocks in pages
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map(" ".join),
        min_size=1,
        max_size=4,
    )
)
def test_malformed_html_yields_subsequence_of_page_blocks(pages):
    wrapper = mark_article(induce_wrapper(*pages))
    for page in pages:
        blocks = iter(build_page_wrapper(tokenize_html(page))[1])
        assert all(
            block in blocks
            for block in extract_article(page.encode(), wrapper).splitlines()
        )


def test_per_host_wrappers_extract_only_article_text(spark, as_if_large):
    rows = [(n, f"https://marked.example/{n}", marked_page(n)) for n in range(30)]
    rows += [
        (n, f"http://UNMARKED.example:80/{n}", unmarked_page(n)) for n in range(30, 130)
    ]
    rows += [(130, "http://alone.example", marked_page(130))]
    rows += [(131, "http://copies.example", marked_page(131))] * 4
    expected = Counter((n, url, "\n".join(story(n))) for n, url, _ in rows)
    long_text = generate_line(0, 100_000)
    edge_cases = [
        (None, None, None, ""),
        (1, "", "", ""),
        (2, "/x", f"<p>{long_text}", long_text),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, rows + [row[:3] for row in edge_cases], PAGES_SCHEMA)
    )
    expected += Counter((page_id, url, text) for page_id, url, _, text in edge_cases)
    assert to_multiset(extract_text(pages_df.repartition(5))) == expected
    assert extract_article(unmarked_page(31).encode(), None) != "\n".join(story(31))
    assert to_multiset(infer_wrappers(pages_df.repartition(2))) == to_multiset(
        infer_wrappers(pages_df.repartition(7))
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_text(create_df(spark, [], PAGES_SCHEMA)).count() == 0
