import pytest

from tallyhouse.llm.main_text import extract_page_text, extract_main_text
from tallyhouse.operators.frames import literal_frame

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town, the market and the mill were under water."
SECOND_PARAGRAPH = "Volunteers filled sandbags, moved books upstairs, and waited. By noon, the level had begun to fall."
NOISE = (
    "Buy now, save more, and tell your friends, family, neighbours and colleagues about it, today, twice. "
    * 3
)
LINKS = "".join(
    f'<li><a href="/{n}">Another story, number {n}, that you might enjoy.</a>'
    for n in range(8)
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>Yes.<h2>Later</h2><ul><li>one<li>two</ul><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = "\n\n".join(
    ["Flood", FIRST_PARAGRAPH, "Yes.", "Later", "one", "two", SECOND_PARAGRAPH]
)

BOILERPLATE_HTML = [
    f"<nav><ul>{LINKS}</ul></nav>",
    f"<header><p>{NOISE}</p></header>",
    f"<footer>{NOISE}</footer>",
    f"<aside><article><p>{NOISE}</p></article></aside>",
    f'<div class="ad">{NOISE}</div>',
    f'<div id="cookieNotice"><p>{NOISE}</p></div>',
    f'<div role="complementary">{NOISE}</div>',
    f'<section class="post-comments"><article><h3>Ann</h3><p>{NOISE}</p></article></section>',
    f"<form><p>{NOISE}</p><textarea>{NOISE}</textarea></form>",
    f'<script>var end = "</p>{NOISE}";</script><style>p {{ margin: 0 }}</style><!-- <p>{NOISE} -->',
    f'<p hidden>{NOISE}</p><div style="display: none">{NOISE}</div>',
    f"<div><ul>{LINKS}</ul></div>",
]
LAYOUTS = [
    "<html><head><title>Site</title></head><body>{around}<article>{story}</article>{around}</body></html>",
    "<main><article>{story}{around}</article></main>",
    '<body class="has-sidebar"><div>{around}</div><div class="content">{story}</div><div>Imprint</div>{around}',
    '<form><div class="layout-sidebar"><main>{story}</main>{around}</div></form>',
    '<table><tr><td class="left">{around}<td>{story}</table>',
    '<div class="sidebar-layout"><div id="content-sidebar"><article>{story}</article>{around}</div></div>Imprint',
    '<div class="menu-push">{around}<div class="post comments-open">{story}</div>{around}</div>',
]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("around", BOILERPLATE_HTML, ids=range(len(BOILERPLATE_HTML)))
def test_removes_boilerplate(layout, around):
    assert (
        extract_page_text(layout.format(around=around, story=ARTICLE_HTML))
        == ARTICLE_TEXT
    )


def test_finds_article_without_semantic_markup():
    widgets = "".join(
        f'<div class="x{n}"><div>Weather today</div><div>Sports results</div></div>'
        for n in range(5)
    )
    assert (
        extract_page_text(
            f'{widgets}<div class="y"><div class="z">{ARTICLE_HTML}</div></div>{widgets}'
        )
        == ARTICLE_TEXT
    )


def test_prefers_sibling_paragraphs_over_unlabeled_comments_and_teasers():
    comments = f'<div class="b"><div>Ann</div><p>{FIRST_PARAGRAPH}</p></div>' * 12
    teasers = f"<article><p>{SECOND_PARAGRAPH}</p></article>" * 3
    page = f'<div class="a">{ARTICLE_HTML * 3}</div><div class="c">{comments}</div><div class="d">{teasers}</div>'
    assert (
        extract_page_text(page)
        == extract_page_text(f"<main>{page}</main>")
        == "\n\n".join([ARTICLE_TEXT] * 3)
    )


def test_prefers_short_article_element_over_long_unlabeled_text():
    page = f"<div>{NOISE}</div><article><h1>Flood</h1><p>It rained.</p></article>"
    assert extract_page_text(page) == "Flood\n\nIt rained."


def test_keeps_only_headline_from_article_header():
    page = f'<article><header><h1><a href="/">Flood</a></h1><p>Share this</p></header><div><p>{FIRST_PARAGRAPH}</div></article>'
    assert extract_page_text(page) == f"Flood\n\n{FIRST_PARAGRAPH}"


@pytest.mark.parametrize(
    "name", ["sidebar", "sidebar-left", "cookie-wall", "ad-banner"]
)
def test_boilerplate_with_heading_is_not_treated_as_content_wrapper(name):
    boilerplate = (
        f'<div class="{name}"><h1>Our site</h1><p>Buy now, and save.</p></div>'
    )
    assert (
        extract_page_text(
            f"{boilerplate}<div><h2>Flood</h2><p>{FIRST_PARAGRAPH}</p></div>"
        )
        == f"Flood\n\n{FIRST_PARAGRAPH}"
    )
    assert (
        extract_page_text(
            f'<div class="{name}"><h1>Our site</h1><ul>{LINKS}</ul></div>'
        )
        == ""
    )


def test_detects_charset_of_binary_html(spark):
    cases = [
        ('<meta charset="ISO-8859-1"><p>“Café”'.encode("cp1252"), "“Café”"),
        (
            "<META http-equiv=Content-Type content='text/html; charset=Shift_JIS'><p>洪水".encode(
                "cp932"
            ),
            "洪水",
        ),
        ("<p>Café".encode("utf-16"), "Café"),
        ("<meta charset=windows-1251><p>Café".encode(), "Café"),
        *(
            (b"<meta charset=%b><p>Caf\xe9" % charset, "Caf\ufffd")
            for charset in (b"unheard-of", b"hex", b"utf-16", b"")
        ),
    ]
    pages_df = literal_frame(
        spark, [(page.hex(),) for page, _ in cases], "html string"
    ).selectExpr("unhex(html) as html")
    assert [
        text for (text,) in pages_df.select(extract_main_text("html")).collect()
    ] == [text for _, text in cases]


def test_decodes_entities_and_normalizes_whitespace():
    page = (
        "<p> a&amp;b &lt;p&gt; &#233;&copy;\n\t<b>un<i>closed<br>line&nbsp; end <p>next"
    )
    assert extract_page_text(page) == "a&b <p> é© unclosed line end\n\nnext"


@pytest.mark.parametrize(
    "markup",
    ["<![odd[ x ]]>", "</div></p></li>", "<div>" * 20_000, "<b><p>" * 20_000, "<x =>"],
)
def test_tolerates_malformed_markup(markup):
    assert extract_page_text(f"{markup}<p>{FIRST_PARAGRAPH}") == FIRST_PARAGRAPH


def test_handles_edge_case_pages(spark):
    long_page = f"<p>{FIRST_PARAGRAPH}</p>" * 20_000
    cases = [
        (None, ""),
        ("", ""),
        (BOILERPLATE_HTML[0] + BOILERPLATE_HTML[2], ""),
        (BOILERPLATE_HTML[-1], ""),
        ("bare text", "bare text"),
        ("bare text", "bare text"),
        (f"&#{'9' * 5000};", "\ufffd"),
        (long_page, "\n\n".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    pages_df = literal_frame(spark, cases, "html string, text string")
    assert all(
        actual == expected
        for actual, expected in pages_df.select(
            extract_main_text("html"), "text"
        ).collect()
    )
    assert pages_df.limit(0).select(extract_main_text("html")).collect() == []
