"""Tests for wrapper inference and main-text extraction on synthetic sites."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm import html_extraction
from lotwise.llm.html_tokens import StartTag, tokenize
from lotwise.llm.main_text import find_main_blocks
from lotwise.llm.wrappers import build_page_wrapper
from tests.llm.support import (
    assert_colliding_columns_preserved,
    to_multiset,
    generate_text,
    create_df,
    with_colliding_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = (
    "<div> </div> <p> </p> <li> <td> <tr> <article> <h1> x y < <!-- '".split()
)
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
        "<aside>{other}</aside><footer>{other}</footer></article><section id=comments>{comments}</section></main>"
        "<form><label>{other}</label></form><footer>{notice}</footer>"
    ),
    "named": (
        "<div class='page has-sidebar'><div id=cookieBar>{notice}</div><div class='post post-{number}'><h1>{title}</h1>"
        "<div class=entry>{body}<div class=ad-slot>{other}</div></div></div><div class=sidebar><p>{other}</div>"
        "<div class=comment-list>{comments}</div></div>"
    ),
    "meaningless names": (
        "<div class=a>{menu}</div><div class=b>{notice}</div><div class=c><div class=d><h1>{title}</h1>{body}"
        "<div class=e>Print this page</div><div class=f>{menu}</div></div><div class=g>{comments}</div></div>"
    ),
    "no names": "<div>{menu}</div><div><h2>{title}</h2>{body}</div><div>{other}</div><div>{notice}</div>",
    "table": "<table><tr><td>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>{other}</table>",
    "all in a form": "<form><div class=menu>{menu}</div><div class=text><h1>{title}</h1>{body}</div></form>",
}


def make_site_page(layout, page_number):
    """Return a page's HTML and article text. The site notice and comments are longer than most articles."""
    title = generate_text(page_number, 4)
    paragraphs = [
        generate_text(100 * page_number + i, 30) for i in range(1 + page_number % 4)
    ]
    page = LAYOUTS[layout].format(
        number=page_number,
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="<ul>"
        + "".join(
            f"<li><a href=/>{generate_text(page_number + i, 9)}</a>" for i in range(8)
        )
        + "</ul>",
        notice=generate_text(0, 200),
        other=generate_text(-page_number, 8),
        comments="".join(
            f"<div class=r><h4>Reader</h4><p>{generate_text(page_number + i, 20)}</div>"
            for i in range(page_number % 7)
        ),
    )
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{page}",
        " ".join([title, *paragraphs]),
    )


def learn_site_wrapper(*pages):
    wrapper, *other_wrappers = (build_page_wrapper(tokenize(page))[0] for page in pages)
    for other_wrapper in other_wrappers:
        wrapper.generalise(other_wrapper)
    return wrapper


def get_main_text(page, site_wrapper=None):
    page_wrapper, blocks = build_page_wrapper(tokenize(page))
    return " ".join(blocks[i] for i in find_main_blocks(page_wrapper, site_wrapper))


def test_mismatches_become_slots_optionals_and_repeats():
    first_page = "<h1>Shop</h1><ul><li>a</ul>"
    second_page = "<h1>Shop</h1><p class=sale>now</p><ul><li>b<li>c</ul>"
    assert (
        learn_site_wrapper(first_page).expression()
        == "<body><h1>CONSTANT</h1><ul><li>CONSTANT</li></ul></body>"
    )
    expected = (
        "<body><h1>CONSTANT</h1>(<p sale>CONSTANT</p>)?<ul>(<li>SLOT</li>)+</ul></body>"
    )
    assert (
        learn_site_wrapper(first_page, second_page).expression()
        == learn_site_wrapper(second_page, first_page).expression()
        == expected
    )
    definition_list_wrapper = learn_site_wrapper(
        "<dl><dt>a<dd>b<dt>c<dd>d", "<dl><dt>e<dd>f"
    )
    assert (
        "<dl>((<dt>SLOT</dt>)?(<dd>SLOT</dd>)?)+</dl>"
        in definition_list_wrapper.expression()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_articles_from_training_and_unseen_pages(layout):
    pages = [make_site_page(layout, page_number) for page_number in range(1, 15)]
    wrapper = learn_site_wrapper(*(page for page, _ in pages[:10]))
    assert [get_main_text(page, wrapper) for page, _ in pages] == [
        article for _, article in pages
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>un<b>bro</b>ken<br>line &amp;lt; &#233;&eacute;\n\t x < y</P>next",
            "unbroken line &lt; éé x < y next",
        ),
        (
            "<script>a='</p>'</script><style>p{}</style><!-- <p>no --><p title='a>b'>yes",
            "yes",
        ),
        (
            "<article><p>see <a href=/>this link</a><p hidden>no<table><tr><td>1<td>2</table>",
            "see this link 1 2",
        ),
        (
            "<article><p>a<div class=ad>no</div><p>b<ul><li>c</ul><p>d</article></div></div>",
            "a b c d",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only a menu", ""),
        ("<p>cut off<a href='x", "cut off"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=[
        "inline",
        "invisible",
        "table",
        "order",
        "deep",
        "menu",
        "truncated",
        "huge reference",
    ],
)
def test_extracts_main_text_without_site_wrapper(page, text):
    assert get_main_text(page) == text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)), min_size=1))
def test_malformed_html_yields_balanced_tokens_and_can_be_aligned(fragment_lists):
    pages = ["".join(fragments) for fragments in fragment_lists]
    wrapper = learn_site_wrapper(*pages)
    for page in pages:
        tokens = list(tokenize(page))
        assert sum(isinstance(token, StartTag) for token in tokens) == tokens.count(
            None
        )
        assert len(get_main_text(page, wrapper)) <= len(page)
    assert all(
        len({child.key for child in term.children}) == len(term.children)
        for term in wrapper.walk()
    )


def test_uses_separate_wrapper_per_host(spark, either_join):
    site_pages = [
        (f"http://{layout}/{page_number}", *make_site_page(layout, page_number))
        for layout in LAYOUTS
        for page_number in range(1, 11)
    ]
    long_text = generate_text(1, 100_000)
    edge_case_pages = [
        (None, None, ""),
        ("", "", ""),
        ("x", "plain", "plain"),
        ("http://long/", f"<p>{long_text}", long_text),
    ]
    pages = [
        *site_pages,
        *edge_case_pages,
        *[("http://copies/", *make_site_page("semantic", 3))] * 5,
    ]
    pages_df = with_colliding_columns(
        create_df(spark, [(None, url, page) for url, page, _ in pages], PAGE_SCHEMA)
    )
    rows = html_extraction.extract_main_text(
        pages_df.selectExpr("*", "0 AS text", "0 AS host")
    ).collect()
    assert to_multiset((row.url, row.html, row.text) for row in rows) == to_multiset(
        pages
    )
    assert_colliding_columns_preserved(rows)


def test_wrappers_are_bounded_and_independent_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "MAX_WRAPPER_TERMS", 60)
    unique_divs = [
        f"<div class={generate_text(seed, 3).replace(' ', '')}>" for seed in range(200)
    ]
    pages = [
        (page_id, "http://a/", make_site_page("named", page_id)[0] + div)
        for page_id, div in enumerate(unique_divs)
    ]
    forward_result, reversed_result = (
        html_extraction.infer_wrappers(create_df(spark, rows, PAGE_SCHEMA)).first()
        for rows in (pages, pages[::-1])
    )
    wrapper = html_extraction.read_wrapper(forward_result.wrapper)
    assert forward_result == reversed_result
    assert wrapper.pages == len(pages)
    assert len(list(wrapper.walk())) <= 60


def test_empty_input_returns_no_rows(spark):
    assert (
        html_extraction.extract_main_text(create_df(spark, [], PAGE_SCHEMA)).collect()
        == []
    )
