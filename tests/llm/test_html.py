"""Tests for HTML text extraction. All pages are synthetic, and many are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenhand.llm import html_text, jobs
from tests.compare import assert_rows
from tests.llm.corpus import make_df, load_rows, with_conflicting_columns

LAYOUT_CASES = {
    "<h1>T</h1><p>a\n  <b>b</b>c <p>d<br>e<br><br>f": "T\n\na bc\n\nd\ne\n\nf",
    "<div>a<div><div>b</div></div></div>c": "a\nb\nc",
    "<head><title>t</title><style>p{}</style><script>'</p>'</script>a<!-- <p>b -->c": "ac",
    "<p hidden>a<p>b<i style='color:red; DISPLAY : none'>c</i><template>d</template>": "b",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>": "b",
    "a<span style='display:block'>b</span><div style='display:inline'>c</div>d": "a\nb\ncd",
    "<dialog>a</dialog><dialog open>b</dialog><svg><title/><text>c</text></svg>": "b\nc",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li><li>f</ul>g": (
        "- a\n- b\n  9. c\n     d\n  10. e\n- f\n\ng"
    ),
    "<style>li{display:inline}p{display:inline-block}</style><li>a<li>b<p>c<p>d": "a b c d",
    "<ol><li hidden>a<li><p>b<li value=5>c</ol>": "1. b\n\n5. c",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n  b\nc\n\n  d",
    "a<pre>\n b  c\n\n\td</pre>": "a\n\n b  c\n\n\td",
    "<table><td>name<td>n<tr><td>漢字é<td>22<tr><td><td>3</table>": "name   n\n漢字é  22\n       3",
    "<table><caption>t<tr><td rowspan=2>a<td>b<br>c<td>d<tr><td colspan=2>eeeeee</table>": (
        "t\na  b  d\n   c\n   eeeeee"
    ),
    "<table><tr><td>a</td>b<tr hidden><td>c</table>": "b\na",
    "<table><td>a<td><table><td>b<td>c</table></table>": "a  b  c",
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f<tr><td>ggg<td>h<td>i": (
        "a    b   c  f\n     dd  e\nggg  h      i"
    ),
    "<table><td colspan='100%' align=right>t<tr><td>a<td>b<tr><td>c<td>d": "   t\na  b\nc  d",
    "<a style='display:none'><div>skip</a></div><p>Visible article</p>": "Visible article",
    "<b hidden><i><div>a<p>b</b>c</p>d</div>e": "c\n\nd\ne",
    "<b><i hidden><div>a</b>b</i>c</div>": "c",
    "<p><b hidden>a<p>b</b>c<p>d": "c\n\nd",
    "<a hidden>a<div><a>b": "b",
    "<table><td><b hidden>a<td>b</table>c": "b\n\nc",
    "<div hidden><button>a</div>b": "b",
    "<svg><defs><path d='x'><p>Visible</p>": "Visible",
    "<svg><title>a</svg>b<svg><script><![CDATA[ '<p>c' ]]></script></svg>": "b",
    "<svg><defs><foreignObject><p>a</p></foreignObject></defs><text>b": "b",
    "<math><semantics><mi>x</mi><annotation>\\chi</annotation></semantics></math>": "x",
    "<script><!-- write('<script>a</script>'); b //--></script>c": "c",
    "<script><!-- a </script>b<script>'<script>'</script>c": "bc",
    "<a title='>' href=x>1 < 2 &amp;&nbsp;&#233;&bogus;</a></i><td>!<b": "1 < 2 & é&bogus;!",
    "<b><p>a</b>b</p></p>c</br>d": "ab\n\nc\nd",
    "<pre>a\rb\r\nc</pre>": "a\nb\nc",
    "<ol reversed><li>a<li>b<li>c</ol>": "3. a\n2. b\n1. c",
    "<ol type=a start=0><li>a<li>b<li value=26>c<li>d</ol>": "0. a\na. b\nz. c\naa. d",
    "<ol type=I start=4><li>a<li value=1999>b<li value=4000>c</ol>": "IV. a\nMCMXCIX. b\n4000. c",
    "<table><tfoot><td>c<tbody><td>b<thead><td>a</table>": "a\nb\nc",
    "<table><td rowspan=0>a<td>b<tr><td>c<tr><td>d<tbody><td>e</table>": "a  b\n   c\n   d\ne",
    "<table><td>items<td>1000<tr align=right><td align=center>a<td>5</table>": (
        "items  1000\n  a       5"
    ),
    "<style>.n{text-align:right}</style><table><td class=n align=left>1<tr><td>22": " 1\n22",
    "a<input value='b &amp; c'><button>d</button><button>e</button>": "a b & c d e",
    "<input type=HIDDEN value=a><input type=radio value=b><input hidden value=c>d": "d",
}


def render_text(page):
    return html_text.render(page.encode())[1]


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_layout(page):
    assert render_text(page) == LAYOUT_CASES[page]


STYLESHEET_CASES = {
    "p { margin: 0 }": "a b c",
    "/* i{display:none} */ .ad, .other { color: red; DISPLAY: none }": "a c",
    "@import 'x'; I#last { visibility: hidden }": "a b",
    ".Ad, i.ad, #ad { display: none }": "a b c",
    ".ad { display: block } b { display: none }": "a\nb\nc",
    ".ad { display: none } .wide { display: inline }": "a b c",
    "b { display: none !important; display: block } .wide { display: inline }": "a c",
    "u { display: none }": "a b c",
    "u { display: none !important }": "b c",
    "@media print { .ad { display: none } } i { display: none }": "a b",
    ".ad { display: none } @media (min-width: 9px) { .wide { display: inline } }": "a b c",
    ".ad, i { display: none } p > b:not(.x, i) { display: inline }": "a b",
    "p b { display: none } body { display: none }": "a b c",
    "} { display: none } .ad { display: none } i { display": "a c",
}


@pytest.mark.parametrize("sheet", STYLESHEET_CASES)
def test_stylesheets_drop_only_unambiguously_hidden_text(sheet):
    body = "<p><u style='display:inline'>a</u> <b class='ad wide'>b</b> <i id=last>c</i></p>"
    assert render_text(f"{body}<style>{sheet}</style>") == STYLESHEET_CASES[sheet]
    assert render_text(f"<style media=print>{sheet}</style>{body}") == "a b c"
    assert render_text(f"<template><style>{sheet}</style></template>{body}") == "a b c"


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"{}()[],;.#*:> p", "/*", "display:none", "display:block"])
    )
)
def test_malformed_stylesheet_does_not_raise(fragments):
    assert render_text(f"<style>{''.join(fragments)}</style><div>a</div>") == "a"


TAGS = "p b a div ul li table tr td tbody caption pre br dd select option h1 button svg".split()


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")])
    )
)
def test_tag_soup_does_not_drop_or_duplicate_visible_text(tags):
    page = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render_text(page)))) == list(
        range(len(tags))
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "em", "font", "div", "/div"]), st.booleans()
        )
    )
)
def test_misnested_formatting_tags_hide_only_enclosed_text(steps):
    page = ""
    open_formatting = {}
    open_blocks = []
    visible_words = []
    for i, (tag, is_hidden) in enumerate(steps):
        if tag == "/div":
            page = f"{page}</div>"
            open_blocks = open_blocks[:-1]
        elif tag in open_formatting:
            page += f"</{tag}>"
            del open_formatting[tag]
        else:
            page += f"<{tag} hidden>" if is_hidden else f"<{tag}>"
            if tag == "div":
                open_blocks.append(is_hidden)
            else:
                open_formatting[tag] = is_hidden
        page += f" w{i} "
        if not any([*open_formatting.values(), *open_blocks]):
            visible_words.append(f"w{i}")
    assert render_text(page).split() == visible_words


def test_wide_table_preserves_rows():
    rows = [[f"{letter * (1 + n % 3)}{n}" for n in range(100)] for letter in "ab"]
    page = "<table>" + "".join("<tr><td>" + "<td>".join(row) for row in rows)
    assert render_text(page) == "\n".join("  ".join(row) for row in rows)


PATHOLOGICAL_PAGES = {
    "wide gaps": "<table>" + f"<td>{'x' * 80}" * 63 + "<td>" + "y<br>" * 20_000,
    "stairs": "<table>" + "<tr><td rowspan=0 colspan=999999999>y" * 20_000,
    "deep indents": ("<table><td>" + "<dl><dd>" * 20) * 30 + "<pre>" + "y\n" * 20_000,
    "long numerals": "<ol type=i start=2000>" + "<li>y" * 20_000,
    "never closed": "".join(f"<p><b id={n}>y" for n in range(20_000)),
}


@pytest.mark.parametrize("name", PATHOLOGICAL_PAGES)
def test_output_size_is_bounded_by_12x_input_size(name):
    text = render_text(PATHOLOGICAL_PAGES[name])
    assert text.count("y") == 20_000
    assert len(text) <= 12 * len(PATHOLOGICAL_PAGES[name]) + html_text.MIN_PADDING


def test_exceeding_layout_limits_drops_only_padding():
    page = b"<table><td>long<td>b<tr><td>c<td>d</table>"
    assert (
        html_text.render(page, html_text.Layout(max_table_depth=0))[1] == "long b\nc d"
    )
    assert (
        html_text.render(page, html_text.Layout(max_column_width=2))[1]
        == "long  b\nc   d"
    )


FRAGMENTS = """< </ > /> <!-- --> = " ' & &#x ; \xa0 title script textarea template ol th thead body
    hidden colspan=0 rowspan=-1 start=x style=display:none style=white-space:pre""".split(
    " "
)
MARKUP_PREFIXES = [
    "<title>",
    "</title",
    "<table>",
    "<td ",
    "<svg>",
    "<style>",
    "<![CDATA[",
    "<b>",
    "</b>",
]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from([*FRAGMENTS, *TAGS, *MARKUP_PREFIXES, " "])))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(render_text("".join(fragments)), str)


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<ul><li>",
        "<table><td>",
        "<b></i>",
        "<td rowspan=9999>",
        "&#" + "9" * 5000,
    ],
)
def test_deep_or_wide_pages_preserve_text_with_bounded_output(unit):
    repeats = min(20_000, 10**6 // len(unit))
    text = render_text("<table>" + f"{unit}x" * repeats)
    assert text.count("x") == repeats and len(text) < 50 * repeats


def test_extract_text_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<title> A\n&lt; </title>b"),
        (4, "<p>c"),
        (4, "<p>c"),
    ]
    pages = with_conflicting_columns(
        make_df(spark, rows, "page_id long, html string"), "text title record"
    )
    expected = [
        (1, None, ""),
        (2, None, ""),
        (None, "A <", "b"),
        (4, None, "c"),
        (4, None, "c"),
    ]
    result = html_text.extract_text(pages).select("page_id", "title", "text", "record")
    assert_rows(result, [(*row, "decoy") for row in expected])
    assert html_text.extract_text(pages.limit(0)).collect() == []


def test_job_preserves_visible_characters_in_sample_pages(spark, small):
    texts = {row.page_id: row.text for row in jobs.page_texts(spark, small).collect()}
    for page in load_rows(small, "pages"):
        stripped = html.unescape(
            re.sub(r"(?s)<head>.*</head>|<[^>]*>", "", page["html"])
        )
        assert re.sub(r"[\s-]", "", texts[page["page_id"]]) == re.sub(
            r"[\s-]", "", stripped
        )
