"""Main text extraction tests. All pages are synthetic, and some are intentionally malformed."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import jobs
from meterflow.llm.main_text import extract_main_text, html_to_main_text
from tests.llm.corpus import index_by_id, pages


def prose(subject):
    return " ".join(
        [
            f"The {subject} is one of the things that we had to write about in this part of the page."
        ]
        * 3
    )


MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport"))
    + "</ul>"
)


def test_removes_boilerplate_that_resembles_prose():
    page = f"""<html><head><title>Title</title><style>p {{}}</style><script>a = "</p>";</script></head>
        <body class="sidebar-left"><header><h1>Site</h1></header><nav>{MENU}</nav>
        <div class="cookieNotice"><p>{prose("notice")}</p></div>
        <main><article class="tag-cookies"><header><h1>The title</h1><p>By someone</p></header>
        <p>{prose("river")}</p><div class="ad-slot">{prose("advert")}</div><p>Short.</p>
        <aside>{prose("aside")}</aside><p hidden>{prose("secret")}</p><form><label>Mail</label><input></form>
        <p>Last<span class="share"> Share</span> line.</p>
        <section id="comments"><article><p>{prose("comment")}</p></article></section></article>
        <div class="x1"><p>{prose("teaser")}</p></div></main><footer>{prose("footer")}</footer>"""
    assert html_to_main_text(page).split("\n") == [
        "The title",
        prose("river"),
        "Short.",
        "Last line.",
    ]


def test_short_blocks_without_hints_use_nearest_classified_neighbours():
    page = f"""<div>{MENU}<div>Log in</div>{MENU}</div>
        <div><h2>A heading</h2><p>{prose("river")}</p><p>Between.</p><p>{prose("sea")}</p><p>The end.</p></div>
        <div><h3>More</h3><div>Most read</div>{MENU}</div><div>&copy; Someone</div>"""
    assert html_to_main_text(page).split("\n") == [
        "A heading",
        prose("river"),
        "Between.",
        prose("sea"),
        "The end.",
    ]


def test_extracts_unmarked_article_from_title_to_last_section():
    sections = "".join(
        f'<div class="c"><p>{prose(name)}</p><p>{prose(name)}</p></div>'
        for name in ("river", "sea")
    )
    page = f"""<div class="a"><p>{prose("notice")}</p></div>
        <div class="b"><h1>The title</h1><p>{prose("lead")}</p>{sections}</div>
        <div class="d"><div><b>A reader</b><p>{prose("comment")}</p></div><div><p>{prose("answer")}</p></div></div>"""
    assert html_to_main_text(page).split("\n") == [
        "The title",
        *map(prose, ["lead", "river", "river", "sea", "sea"]),
    ]


def test_keeps_main_element_inside_form_or_layout_wrapper():
    assert html_to_main_text(
        f'<form><div class="content-sidebar-wrap"><main><p>{prose("river")}'
    ) == prose("river")


@pytest.mark.parametrize(
    "opening",
    [
        '<form id="page"><div>',
        '<form><div class="layout-sidebar-right"><article>',
        '<div id="top"><h1>Site</h1></div><div class="content-sidebar-wrap"><article>',
        '<main><article class="post comments-open">',
    ],
)
def test_wrapper_containing_title_and_prose_is_not_boilerplate(opening):
    page = f"""{opening}<h1>The title</h1><p>{prose("river")}<a class="share"> Share</a></p>
        <div class="advert">{prose("advert")}</div><p>{prose("sea")}</p><div id="comments">{prose("comment")}</div>"""
    assert html_to_main_text(page).split("\n") == [
        "The title",
        prose("river"),
        prose("sea"),
    ]


@pytest.mark.parametrize("tag", ["div", "article"])
def test_prefers_shorter_article_over_titled_cookie_notice(tag):
    notice = f'<div class="cookie-modal"><h1>Your privacy</h1><p>{prose("notice") * 5}</p></div>'
    assert (
        html_to_main_text(f"{notice}<{tag}><h1>The title</h1><p>{prose('river')}")
        == f"The title\n{prose('river')}"
    )


def test_page_with_only_comments_or_sidebars_returns_empty_text():
    assert (
        html_to_main_text(
            f'<div id="comments"><article><p>{prose("comment")}</p></article></div>'
        )
        == ""
    )
    assert (
        html_to_main_text(
            f'<aside><div class="widget"><h1>About us</h1><p>{prose("site")}</p></div></aside>'
        )
        == ""
    )


def test_excludes_nested_comment_and_sibling_teaser_articles():
    page = f"""<article><h2>Earlier</h2><p>{prose("teaser")}</p></article>
        <article><h1>The title</h1><div class="entry-content"><p>{prose("river")}</p></div>
        <section><article><p>{prose("comment") * 3}</p></article></section></article>"""
    assert html_to_main_text(page).split("\n") == ["The title", prose("river")]
    nested_body_page = f"<article><h1>The title</h1><article><p>{prose('river')}</p></article></article>"
    assert html_to_main_text(nested_body_page).split("\n") == [
        "The title",
        prose("river"),
    ]


@pytest.mark.parametrize(
    "heading",
    ["12 Comments", "Kommentare (3)", "Laisser un commentaire", "Comentarios:"],
)
def test_detects_comments_and_ads_from_captions_alone(heading):
    page = f"""<article><h1>The title</h1><p>{prose("river")}</p><p>Advertisement</p><h2>Comments on the sea</h2>
        <p>{prose("sea")}</p><div><h3>{heading}</h3><div><h4>A reader</h4><p>{prose("comment")}</p></div></div>
        <p>{prose("lake")}</p><h2>{heading}</h2><p>{prose("answer")}</p><h2>Later</h2><p>{prose("pond")}</p>"""
    expected = [
        "The title",
        prose("river"),
        "Comments on the sea",
        prose("sea"),
        prose("lake"),
        "Later",
        prose("pond"),
    ]
    assert html_to_main_text(page).split("\n") == expected


def test_long_blocks_require_stop_words_and_low_link_density():
    keywords = "cheap shoes boots sandals " * 12
    link_heavy = f'<a href="/">{prose("link")}</a> and more'
    page = f"<div><p>{prose('river')}</p></div><div><p>{link_heavy}</p><p>{keywords}</p></div>"
    assert html_to_main_text(page) == prose("river")


def test_article_keeps_non_prose_blocks_and_drops_link_lists():
    code = "x = f(y); " * 30
    page = f"<article><h1>Title</h1>{MENU}<p>{prose('river')}</p><pre>{code}</pre><h2>See also</h2>{MENU}</article>"
    assert html_to_main_text(page).split("\n") == [
        "Title",
        prose("river"),
        code.strip(),
    ]


@pytest.mark.parametrize(
    ("body", "text"),
    [
        ("<p> a &amp;amp; &lt;b&gt;\n\t&#233;&#x4e2d; </p>", "a &amp; <b> é中"),
        (
            "<p><b>un</b>broken<br>line<p>next <!-- note --><i>one",
            "unbroken line\nnext one",
        ),
        (
            "<ul><li>one<li>two</ul>rest</span></div> of it<![odd section]>",
            "one\ntwo\nrest\nof it",
        ),
        ("<table><tr><td>1 < 2<td>b</table><svg><text>drawn</text></svg>", "1 < 2\nb"),
    ],
)
def test_strips_markup_and_decodes_character_references(body, text):
    assert html_to_main_text(f"<article>{body}</article>") == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;![]- a\x00\xa0",
                "<p>",
                "</p>",
                "<a href>",
                "<article>",
                "<nav>",
                "CDATA",
            ]
        )
    )
)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_corpus):
    extracted = index_by_id(jobs.page_texts(spark, sample_corpus), "page_id")
    for page in spark.read.parquet(f"{sample_corpus}/pages.parquet").collect():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        expected = "\n".join(filter(None, lines))
        assert extracted[page.page_id] == (
            page.page_id,
            page.url,
            expected,
            len(expected),
        )


@pytest.mark.parametrize("keeps_classes", [True, False])
def test_sample_page_text_is_unchanged_without_semantic_tags(
    sample_data, keeps_classes
):
    for page in pq.read_table(sample_data / "sf0.1" / "pages.parquet")[
        "html"
    ].to_pylist():
        plain = re.sub(r"<(/?)(?:article|nav|footer)>", r"<\1div>", page)
        assert html_to_main_text(
            plain if keeps_classes else re.sub(' class="[^"]*"', "", plain)
        ) == html_to_main_text(page)


@pytest.mark.parametrize("tag", ["div", "main"])
@pytest.mark.parametrize(
    "other", ["<p>Nice post!</p>", f"<h2>Read next</h2><p>{prose('teaser') * 3}</p>"]
)
def test_prefers_titled_content_over_unrelated_article_element(tag, other):
    content = f"<h1>The title</h1><p>{prose('river')}</p>"
    expected = f"The title\n{prose('river')}"
    assert (
        html_to_main_text(f"<{tag}>{content}</{tag}><article>{other}</article>")
        == expected
    )
    assert (
        html_to_main_text(
            f"<article>{other}</article><{tag}>{content}<article>{other}</article></{tag}>"
        )
        == expected
    )


@pytest.mark.parametrize("tag", ["div", "article"])
def test_keeps_sections_code_and_tables_with_boilerplate_like_attributes(tag):
    page = f"""<{tag}><h1>The title</h1><p>{prose("river")}</p>
        <section id="related-work"><h2>Earlier studies</h2><p>{prose("work")}</p></section>
        <section id="social-history"><p>{prose("history")}</p></section><h2 id="market-share">Sales</h2>
        <pre><code>x = 1 <span class="hljs-comment"># one</span> <span class="comment"># two</span></code></pre>
        <table><tr class="header"><th>Year<td class="header">Price</table>
        <section id="cookie-recipes"><h2>Cookie recipes</h2><p>Bake them.</p></section>
        <div class="related-posts"><p>{prose("teaser")}</p></div><div class="ad-leaderboard">{prose("advert")}</div>
        <div class="share-this">Tell your friends</div><p>{prose("sea")}</p>"""
    assert html_to_main_text(page).split("\n") == [
        *[
            "The title",
            prose("river"),
            "Earlier studies",
            prose("work"),
            prose("history"),
            "Sales",
        ],
        *[
            "x = 1 # one # two",
            "Year",
            "Price",
            "Cookie recipes",
            "Bake them.",
            prose("sea"),
        ],
    ]


@pytest.mark.parametrize(
    "paragraph",
    [
        "Река медленно течёт через старый город. " * 6,
        "河水缓缓流过古老的城市。" * 3,
        "Joki virtaa hitaasti kaupungin läpi. " * 6,
    ],
)
def test_keeps_unmarked_article_in_language_without_known_stop_words(paragraph):
    page = f"<div>{MENU}</div><div><p>{paragraph}</p><p>?</p><p>{paragraph}</p></div><div>{MENU}<p>Log in</p></div>"
    assert html_to_main_text(page).split("\n") == [
        paragraph.strip(),
        "?",
        paragraph.strip(),
    ]


def test_decodes_arbitrarily_long_character_references():
    assert (
        html_to_main_text(
            f"<article title='&#{'9' * 5000}'>&#{'9' * 5000}; &#{'0' * 5000}65;"
        )
        == "\ufffd A"
    )


def generate_page(rng):
    """Return a page with a random layout, with or without semantic markup, and its expected article lines."""

    def random_element(choices, content):
        opening_tag = rng.choice(choices)
        return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"

    def optional(choices, content):
        return random_element(choices, content) * rng.randrange(2)

    lines = [
        prose("river"),
        *rng.sample([prose("sea"), "Short.", "1 2 3", prose("lake")], 3),
        prose("pond"),
    ]
    paragraphs = [f"<p>{line}</p>" for line in lines]
    paragraphs.insert(
        2, optional(["aside", "div class='ad-slot'", "form"], prose("advert"))
    )
    body = random_element(
        ["div", "section", "div class='entry-content'", "span"], "".join(paragraphs)
    )
    article = random_element(
        ["div class='a'", "article", "main", "div class='post'"],
        f"<h1>The title</h1>{body}",
    )
    comments = "".join(
        random_element(["div", "article", "li"], f"<p>{prose('comment')}</p>")
        for _ in range(9)
    )
    before = [
        optional(["div", "div id='consent'"], prose("notice")),
        optional(["div", "header"], f"<h1>Site</h1>{MENU}"),
    ]
    after = [
        optional(["div", "section", "div id='comments'"], comments),
        optional(["div", "aside"], prose("blurb") + MENU),
    ]
    parts = [
        *before,
        article,
        *rng.sample(after, 2),
        optional(["div", "footer"], "© Someone"),
    ]
    return random_element(
        ["body", "div", "form", "div class='has-sidebar'"], "".join(parts)
    ), ["The title", *lines]


def test_extracts_full_articles_from_random_layouts():
    for seed in range(500):
        page, expected_lines = generate_page(random.Random(seed))
        assert html_to_main_text(page).split("\n") == expected_lines, page


def test_handles_edge_case_rows(spark):
    deeply_nested_html = "<article>" + "<div><b>😀" * 30_000
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", MENU),
        (3, "u", deeply_nested_html),
    ]
    extracted = extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    assert extracted[:4] == [
        (None, "u", "", 0),
        (1, None, "", 0),
        (1, None, "", 0),
        (2, "u", "", 0),
    ]
    assert extracted[4].n_chars == 59_999
    assert extract_main_text(pages(spark, [])).collect() == []
