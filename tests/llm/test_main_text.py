"""Tests for wrapper induction and article extraction.

All sites, pages and comments are synthetic, and some are intentionally malformed.
"""

from functools import reduce
from html import escape

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.payloads import create_df
from tillstream.llm import wrappers
from tillstream.llm.html_tokens import parse_page
from tillstream.llm.main_text import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>
        {body}<div class="share">Share this</div><footer>{teaser}</footer></article>
        <section id="comments">{comments}</section></main><aside><p>{teaser}</p></aside><footer>{legal}</footer>""",
    "classes": """<div class="cookie-bar">{legal}</div><div class="page with-sidebar"><div class="mainMenu">{menu}</div>
        <div class="post"><h1>{title}</h1><div class="entry">{body}<div class="ad-slot">{teaser}</div></div></div>
        <div class="comment-list">{comments}</div></div><form><label>Mail</label><button>Go</button></form>""",
    "meaningless": """<div class="qx">{menu}</div><div class="zk"><p>{legal}</p></div><div class="wv"><div class="mm">
        <h1>{title}</h1>{body}<div class="tt">Subscribe today</div></div><div class="rr">{comments}</div></div>
        <div class="yy"><p>{teaser}</p>{menu}</div>""",
    "bare": "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div><div><p>{legal}</p></div>",
    "table": """<form><table><tr><td colspan=2>{legal}<tr><td>{menu}<td><h1>{title}</h1>{body}
        <tr><td colspan=2>{teaser}</table></form>""",
    "boxes": """<div id=top>{menu}</div><div id=text><h1>{title}</h1>{boxes}</div><div id=more>{comments}</div>
        <div id=end>{legal}</div>""",
    "flat": "<div>{menu}</div><h1>{title}</h1>{body}<div class=k>{comments}</div><div class=z>{legal}</div>",
}


def generate_line(seed, num_words):
    return " ".join(generate_prose(seed, num_words).split())


def generate_page(layout, seed):
    """Return a page's HTML and expected article text. On some pages the comments are much longer than the article."""
    blocks = [
        ("p", generate_line(10 * seed + n, 15 + 25 * (seed % 5)))
        for n in range(1 + seed % 6)
    ]
    blocks[2:2] = [("h2", f"Part {seed} <&> more")] * (len(blocks) > 3)
    comment_template = "<div><div>Reader {}</div><p>{}</p></div>"
    html = LAYOUTS[layout].format(
        title=generate_line(-seed, 5),
        body="\n".join(
            f"<{tag}>{escape(text).replace(' ', ' <b> ', 1)}</{tag}>"
            for tag, text in blocks
        ),
        boxes="".join(f"<div>{escape(text)}</div>" for _, text in blocks),
        menu=f"<ul>{''.join(f'<li><a href=/{n}>{generate_line(seed + n, 3)}</a>' for n in range(4 + seed % 3))}</ul>",
        comments="".join(
            comment_template.format(n, generate_line(999 * seed + n, 40))
            for n in range(seed % 4 * 2)
        ),
        teaser=generate_line(5000 + seed, 12),
        legal=generate_line(0, 150),
    )
    head = f'<!DOCTYPE html><head><title>{seed}</title><style>p{{}}</style><script>s="<p>no</p>"</script></head>'
    return head + html, "\n".join(
        [generate_line(-seed, 5), *(text for _, text in blocks)]
    )


def induce_wrapper(*pages):
    return reduce(wrappers.generalise, (parse_page(html)[0] for html in pages))


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<ul><li>a</ul>", "<ul><li>a<li>b<li>c</ul>"], "<ul>(<li>#text</li>)+</ul>"),
        (
            ["<h1>a</h1><p>b", "<h1>c</h1><div class=x>d</div><p>e"],
            "<h1>#text</h1>(<div.x>#text</div>)?<p>#text</p>",
        ),
        (
            ["<div>a</div><div>b</div>", "<div>a</div><div>c</div>"],
            "<div>#text</div><div>#text</div>",
        ),
        (
            ["<div>a</div>", "<div>b</div><div>c</div><div>d</div>"],
            "(<div>#text</div>)+",
        ),
        (
            ["<dt>a<dd>b", "<dt>a<dd>b<dt>c<dd>d<dd>e<dt>f<dd>g"],
            "(<dt>#text</dt>(<dd>#text</dd>)+)+",
        ),
    ],
)
def test_mismatches_become_optional_or_repeated_groups(pages, expression):
    for ordered_pages in (pages, pages[::-1]):
        assert str(induce_wrapper(*ordered_pages)) == f"<body>{expression}</body>"


def test_text_slot_keeps_digest_only_if_constant_across_pages():
    wrapper = induce_wrapper(
        "<h1>a</h1><p>same", "<h1>b</h1><p>same", "<h1>a</h1><p>same"
    )
    title, paragraph = (
        element.children[0]
        for element in wrappers.Node.from_json(wrapper.to_json()).children
    )
    assert (title.digest, title.pages, paragraph.characters) == (
        None,
        3,
        12,
    ) and paragraph.digest


def test_prune_keeps_most_frequent_nodes_of_non_converging_wrapper():
    wrapper = induce_wrapper(
        *(f"<div class={'x' * length}>a</div><p>b" for length in range(1, 50))
    )
    assert str(wrappers.prune(wrapper, 3)) == "<body><p>#text</p></body>"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_exact_article_text(layout):
    pages = [generate_page(layout, seed) for seed in range(1, 25)]
    wrapper = induce_wrapper(*(html for html, _ in pages))
    assert [extract_page_text(html, wrapper) for html, _ in pages] == [
        article for _, article in pages
    ]


def test_article_includes_sections_and_blocks_found_only_in_duplicate_pages():
    def generate_article(seed):
        blocks = [
            (tag, generate_line(seed + n, size))
            for n in range(3)
            for tag, size in [("h2", 2), ("p", 90), ("pre", 15)]
        ]
        blocks = [
            ("h1", "One title"),
            *blocks,
            *[("figcaption", "Only here")] * (seed == 1),
        ]
        markup = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
        markup = markup.replace("<h2>", "<section><h2>").replace(
            "</pre>", "</pre></section>"
        )
        return f"<article>{markup}</article>", "\n".join(text for _, text in blocks)

    pages = [generate_article(seed) for seed in (1, 1, 1, 2, 3, 4, 5)]
    wrapper = induce_wrapper(*(html for html, _ in pages))
    assert [extract_page_text(html, wrapper) for html, _ in pages] == [
        text for _, text in pages
    ]


def test_wrapper_handles_mixed_layouts_on_one_host():
    pages = [generate_page(layout, seed) for seed in range(1, 25) for layout in LAYOUTS]
    wrapper = induce_wrapper(*(html for html, _ in pages))
    assert [extract_page_text(html, wrapper) for html, _ in pages] == [
        article for _, article in pages
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extraction_without_wrapper_keeps_full_article_and_unmarked_boilerplate(layout):
    html, article = generate_page(layout, 3)
    unmarked_boilerplate = {
        "meaningless": "\nSubscribe today",
        "flat": f"\n{generate_line(0, 150)}",
    }
    assert extract_page_text(html, None) == article + unmarked_boilerplate.get(
        layout, ""
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  text", "just text"),
        (
            "<P title='a>b'>1 &lt; 2 < 3&nbsp;&#233;&#x1F600;\n<i>x</i>y<!-- <p>no --><br>z",
            "1 < 2 < 3 é😀 xy\nz",
        ),
        (
            "</div><p>a <span class=ad>no</span>b</section><p hidden>no</p><p>c<script>no",
            "a b\nc",
        ),
        ("<nav>menu</nav><footer>end</footer>", ""),
        pytest.param("<div>" * 5000 + "deep" + "</div>" * 5000, "deep", id="deep"),
        pytest.param("<p>a" + "<a b='" * 100_000, "a", id="unclosed"),
        pytest.param(
            "<h2>t</h2><p>a</p><div>b</div>" * 10_000,
            "\n".join("tab" * 10_000),
            id="long",
        ),
    ],
)
def test_handles_malformed_and_edge_case_html(html, text):
    assert (
        extract_page_text(html, None)
        == extract_page_text(html, induce_wrapper(html, html))
        == text
    )


def test_infers_wrappers_per_host_and_preserves_edge_case_rows(spark):
    cases = [
        (n, f"https://{layout}.example/{n}", *generate_page(layout, n))
        for layout in LAYOUTS
        for n in range(1, 25)
    ]
    cases += [
        (None, "HTTP://Bare.example?q", *generate_page("bare", 30)),
        cases[0],
        (1, "https://bare.example/", None, ""),
    ]
    cases += [
        (2, None, *generate_page("semantic", 3)),
        (3, "no address", "", ""),
        (None, None, None, ""),
    ]
    cases += [(4, "https://copies.example/", *generate_page("semantic", 4))] * 5
    pages_df = with_conflicting_columns(
        create_df(
            spark, [(*case[:3], "old") for case in cases], f"{PAGE_SCHEMA}, text STRING"
        )
    )
    assert_rows_equal(
        extract_main_text(pages_df).select("page_id", "url", "html", "text"), cases
    )
    assert sorted(infer_wrappers(pages_df.repartition(1)).collect()) == sorted(
        infer_wrappers(pages_df).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, [], PAGE_SCHEMA)).collect() == []
