"""All pages in this file, including the malformed ones, are synthetic test data."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemend.llm.html_extraction import LineBlocks, extract_main_text
from tablemend.llm.queries import get_page_texts
from tests.llm.support import (
    assert_colliding_columns_preserved,
    get_final_plan,
    generate_text,
    read_parquet_rows,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows

main_text = LineBlocks().main_text

LAYOUTS = {
    "semantic": """<header><h1>{site}</h1><nav>{menu}</nav></header><div role=dialog>{notice}<button>OK</button></div>
        <main><article><header><h1>{title}</h1></header>{first}<div class="inlineAd">{advert}</div>{rest}
        <footer>{site}</footer></article><section id="comments"><article>{comment}</article></section></main>
        <aside>{sidebar}</aside><form>{notice}<input></form><footer>{footer}</footer>""",
    "classes": """<div class="page has-sidebar"><div id=masthead>{site}{menu}</div><p class="cookie-bar">{notice}
        <div class="post"><h1>{title}</h1>{first}<div class="ad_slot">{advert}</div>{rest}</div>
        <div class="comment-list">{comment}{comment}{comment}</div><div id=sidebar>{sidebar}</div>
        <div class=siteFooter>{footer}</div></div>""",
    "no hints": """<div class=a1>{menu}</div><div class=b2>{notice}</div><div class=c3><div class=x4ad9>
        <h1>{title}</h1>{first}<div class=e5>{menu}</div>{rest}</div><div class=f6>{sidebar}{menu}</div>
        <div class=g7>{thread}</div></div><div class=i9>{footer}</div>""",
    "table in a form": """<form><table><tr><td colspan=3>{site}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}
        <td>{advert}<tr><td>{footer}</table></form>""",
    "ids": """<div id=top><h1>{site}</h1></div><div id=left><h2>{title}</h2>{first}{rest}</div>
        <div id=right>{sidebar}</div><div id=bottom>{footer}</div>""",
    "nameless": """<div>{menu}</div><div>{notice}</div><div><h1>{title}</h1>{first}{rest}</div>
        <div><h3>{site}</h3>{sidebar}</div><div><p>{footer}</div>""",
    "split article": """<div>{menu}</div><div class=t><h1>{title}</h1></div><div class=x>{first}</div>
        <div>{advert}</div><div class=x>{rest}</div><div>{footer}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text_from_every_layout(layout):
    rng = random.Random(layout)
    for _ in range(40):
        title = generate_text(rng, rng.randint(1, 8))
        sizes = [
            rng.randint(30, 90),
            2,
            rng.randint(30, 90),
            *rng.choices([1, 5, 60], k=rng.randint(0, 6)),
        ]
        paragraphs = [generate_text(rng, size) for size in sizes]
        blocks = [f"<p>{text}</p>" for text in paragraphs]
        parts = {
            name: generate_text(rng, rng.randint(2, 25))
            for name in ("site", "notice", "advert", "footer")
        }
        parts |= {
            name: f"<p>{generate_text(rng, rng.randint(5, 80))}</p>"
            for name in ("comment", "sidebar")
        }
        parts["thread"] = f"<div class=h8>{parts['comment']}</div>" * rng.randint(0, 60)
        menu = (
            "<ul>"
            + "".join(f'<li><a href="/">{generate_text(rng, 6)}</a>' for _ in range(12))
            + "</ul>"
        )
        parts |= {
            "title": title,
            "first": "".join(blocks[:2]),
            "rest": "\n".join(blocks[2:]),
            "menu": menu,
        }
        assert main_text(LAYOUTS[layout].format(**parts)) == " ".join(
            [title, *paragraphs]
        )


def test_text_density_determines_content_boundaries():
    lines = ["a", "b", "c", "d" * 50, "e", "f" * 60, "g"]
    page = (
        "".join(f"<div>{line}</div>" for line in lines)
        + "<div><a href=x>link</a></div>" * 2
        + "<div>after</div>"
    )
    assert LineBlocks(surge=50).main_text(page).split() == lines[2:]
    assert LineBlocks(surge=55).main_text(page).split() == lines[4:]
    assert LineBlocks(window=9, surge=55).main_text(page).split() == [
        *lines[1:],
        "after",
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a&amp;lt; &lt;b&gt; &#233;&#x1F642;&nbsp;\n\t&copy; &unknown; 1 < 2",
            "a&lt; <b> é🙂 © &unknown; 1 < 2",
        ),
        ("<P>un<B>bro</B>ken<BR>next<p>block</p>end", "unbroken next block end"),
        (
            '<title>t</title><script>s="</p><p>x"</script><style>p{}</style><p title="a > b">a<!-- <p>c -->b',
            "ab",
        ),
        (
            "<p>See <a href=x>this</a>.<p><a href=x>One link</a><p><a name=x>An anchor",
            "See this. One link An anchor",
        ),
        (
            "<article><p>a<table><tr><th>b<td>c</table><ul><li>d<li>e</ul><p hidden>x<p>f</article>",
            "a b c d e f",
        ),
        (
            "<nav><a href=x>menu</a><main><p>after a menu that never ends",
            "after a menu that never ends",
        ),
        ("<article><h1>Hi</h1></article><div>" + "a long unmarked footer " * 20, "Hi"),
        ("<pre><span class=comment># code</span></pre>", "# code"),
        ('<p>cut off<a href="x', "cut off"),
        ("<p>kept<script>never closed", "kept"),
        ("<div class=a>tie</div><div class=b>too</div>", "tie"),
        ("<nav>menu</nav><a href=x>link</a><footer>only furniture</footer>", ""),
        ("no markup", "no markup"),
        ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", "A\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(14),
)
def test_markup_edge_cases(markup, text):
    assert main_text(markup) == text


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            '<article class="tag-cookies category-social-life"><h2>Bake</h2><p>Mix.</article><footer>x',
            "Bake Mix.",
        ),
        (
            '<div class="post-7 tag-ads"><h2>On adverts</h2><p>Text.</div><div class=footer>x</div>',
            "On adverts Text.",
        ),
        (
            '<article><p>a<h2 id="related-work">Related work</h2><p>b</article>',
            "a Related work b",
        ),
        (
            '<main><p>a<h2><span id="Discussion">Discussion</span></h2><p>b</main>',
            "a Discussion b",
        ),
        (
            '<article><p>a<h2 class="comments-title">3 replies</h2><div class="category-menu">x</div></article>',
            "a",
        ),
        ('<div><p>a<h3 id="comments">3 replies</h3></div>', "a"),
    ],
    ids=[
        "article topics",
        "post topics",
        "anchor",
        "inner anchor",
        "furniture inside",
        "furniture outside",
    ],
)
def test_topic_keywords_do_not_mark_content_as_boilerplate(markup, text):
    assert main_text(markup) == text


def make_sections(*titles: str) -> str:
    return "".join(
        f"<section id={title.lower().replace(' ', '-')}><h2>{title}</h2><p>t</section>"
        for title in titles
    )


POSITION_CASES = {
    "chapters": (
        f"<article>{make_sections('Aim', 'Related work', 'Discussion')}",
        "Aim t Related work t Discussion t",
    ),
    "comments after chapters": (
        f"<article>{make_sections('Aim', 'Comments', 'Sponsored')}",
        "Aim t",
    ),
    "a lone discussion": (f"<article><p>a{make_sections('Discussion')}", "a"),
    "phrases": (
        "<p>At <span class=share-price>12</span> or <a class=related href=x>more</a>.",
        "At 12 or more.",
    ),
    "inline furniture": (
        "<p>a <span class=ad>x</span> b <i hidden>x</i> c. <i class=share>x</i> d",
        "a b c. d",
    ),
    "table head": (
        "<div><p>a<table><tr class=header><th>b<tr><td>c</table><p>d</div>",
        "a b c d",
    ),
    "layout row": ("<table><tr class=header><td>x<tr><td>a</table>", "a"),
    "citation": (
        "<article><blockquote>a<footer>b</footer></blockquote><footer>x</footer>",
        "a b",
    ),
    "title of the main area": (
        "<header>x</header><main><header><h1>a</h1></header><p>b</main>",
        "a b",
    ),
    "site title in the main area": (
        "<main><header><h1>x</h1></header><article><p>a</article></main>",
        "a",
    ),
    "nested comments": (
        "<article><h1>a</h1><p>the text<article>x</article><article>x</article>",
        "a the text",
    ),
    "nested entries": (
        "<article><h1>a</h1><article>first</article><article>second</article>",
        "a first second",
    ),
    "roles": (
        "<article>a<p itemprop=comment>x<p role=search>x<p id=disqus_thread>x<p class=search>b",
        "a b",
    ),
    "fallbacks": (
        "<p>a<canvas>x</canvas><noembed>x</noembed><ins class=adsbygoogle>x</ins>",
        "a",
    ),
    "wrapper": (
        "<div class=content-sidebar-wrap><div>the text</div><div class=sidebar>x</div></div>",
        "the text",
    ),
    "state of a post": (
        "<article class='post comments-open'>a</article><footer>x",
        "a",
    ),
    "empty elements": (
        "<script src='x'/><p>a <svg/> b <svg class='icon'/> c<iframe/> d",
        "a b c d",
    ),
    "odd endings": ("<p>a<!-->b<!-- x --!>c<script>x</script y>d", "abcd"),
}


@pytest.mark.parametrize("case", POSITION_CASES)
def test_element_position_distinguishes_content_from_boilerplate(case):
    markup, text = POSITION_CASES[case]
    assert main_text(markup) == text


HTML_FRAGMENTS = "<p> </p> <div> </div> <td> <tr> <article> <h1> <nav> <a\nhref> </a> <b> < > x y \n".split(
    " "
)
HTML_FRAGMENTS += [
    "<main>",
    "<header>",
    "<th>",
    "<section id=x>",
    "<b class=share>",
    "</b>",
    "<div class=sidebar>",
]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_output_is_whitespace_normalized_subsequence_of_input(fragments):
    text = main_text("".join(fragments))
    input_chars = iter("".join(fragments))
    assert text == " ".join(text.split()) and all(
        char in input_chars for char in text.replace(" ", "")
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<b>x</i>", "<!--", '<a b="', "<script ", "<", "<p>a", "<li><ul>", "= "],
)
def test_malformed_markup_is_parsed_in_linear_time(piece):
    start = time.process_time()
    main_text("<p " * piece.startswith("=") + piece * 50_000)
    assert time.process_time() - start < 10


def test_null_blank_duplicate_and_long_pages(spark):
    long_text = generate_text(random.Random(1), 900_000)
    pages = [None, "", " ", "<p>same", "<p>same", f"<nav>x</nav><p>{long_text}<p>end"]
    df = with_colliding_columns(
        spark.createDataFrame(enumerate(pages), "page_id long, html string")
    )
    rows = extract_main_text(df).orderBy("page_id").collect()
    assert [row.text for row in rows] == [
        "",
        "",
        "",
        "same",
        "same",
        f"{long_text} end",
    ]
    assert_colliding_columns_preserved(rows)
    assert extract_main_text(df.limit(0)).collect() == []


def test_query_returns_each_pages_article_without_a_shuffle(spark, medium_tables):
    def extract_article_text(markup):
        element = re.search("(?s)<article>.*</article>", markup)[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", element)).split())

    texts = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_parquet_rows(medium_tables, "pages")
    ]
    result_df = get_page_texts(spark, medium_tables)
    assert collect_sorted_rows(result_df) == sorted(
        (*row, len(row[2])) for row in texts
    )
    assert (
        "Exchange" not in get_final_plan(result_df)
        and get_final_plan(result_df).count("apply(") == 1
    )
