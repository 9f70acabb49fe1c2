"""Text density extraction finds the article across many page layouts. All pages are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cubeloom.llm.html_text import composite_density, extract_main_text, main_text
from cubeloom.llm.html_tree import Node
from cubeloom.llm.queries import page_texts, read_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_dataframe, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 45),
    generate_text(3, 50),
    generate_text(4, 55),
    generate_text(5, 40),
]
TITLE, *PARAGRAPHS = [
    f"<h1>{BLOCKS[0]}</h1>",
    *[f"<p>{block}</p>" for block in BLOCKS[1:]],
]
BODY = "".join(PARAGRAPHS)
SUBTITLE = TITLE.replace("h1", "h2")
ARTICLE = TITLE + BODY
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 2)}</a>" for n in range(8))
    + "</ul>"
)
NOTE = f"<p>{generate_text('note', 14)}</p>"
COMMENTS = "".join(
    f"<div><a href='/u'>reader</a><p>{generate_text(n, 70)}</p></div>"
    for n in range(20, 32)
)
REPLIES = "".join(
    f"<article><p>{generate_text(n, 300)}</p></article>" for n in range(20, 23)
)

LAYOUTS = {
    "bare divs": f"<div>{LINKS}</div><div>{NOTE}</div><div>{ARTICLE}</div><div>{NOTE}{LINKS}</div>",
    "meaningless classes": f"""<div class=c1>{LINKS}</div><div class=c2><div class=c3>{ARTICLE}</div>
        <div class=c4>{NOTE}{NOTE}{LINKS}</div></div><div class=c5>{NOTE}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{NOTE}{LINKS}<tr><td>{NOTE}</table>",
    "semantic": f"""<header><h1>Site</h1>{NOTE}</header><main><article><header>{TITLE}</header>
        {"".join(PARAGRAPHS)}<footer>{NOTE}</footer></article><aside>{NOTE}</aside></main>""",
    "long comments": f"<div class=post>{ARTICLE}</div><div id='userComments'>{COMMENTS}</div>",
    "unmarked comments": f"<div>{ARTICLE}</div><div>{COMMENTS}</div>",
    "heavy frame": f"<div>{NOTE}</div>" * 20
    + f"<div>{ARTICLE}</div>"
    + f"<div>{NOTE}</div>" * 20,
    "interruptions": f"""<div>{TITLE}{PARAGRAPHS[0]}<div class='ad-slot'>{NOTE}</div>{LINKS}
        <form>{NOTE}<input></form><p hidden>no<p style='display: none'>no</p>
        <script>var a = '</p>'</script><!-- no -->{"".join(PARAGRAPHS[1:])}</div>""",
    "split article": f"""{LINKS}<div>{TITLE}<div class=part>{"".join(PARAGRAPHS[:-1])}</div>
        <div class=other>{NOTE}</div><div class=part>{PARAGRAPHS[-1]}</div></div>""",
    "wrappers": f"<form><div class='has-sidebar'>{LINKS}<div>{ARTICLE}</div></div></form>",
    "no container": f"<title>no</title><nav>{LINKS}</nav>{ARTICLE.replace('</p>', '')}<footer>{NOTE}",
    "topics as classes": f"<div class='tag-social category-ads'>{SUBTITLE}{BODY}</div>",
    "layout as a class": f"<div class='with-sidebar'>{SUBTITLE}{BODY}</div><aside>{NOTE}</aside>",
    "wrapper and long comments": f"<form><div>{ARTICLE}</div></form><div id=comments>{COMMENTS}</div>",
    "wrapper without headline": f"<form><nav>{LINKS}</nav><div>{SUBTITLE}{BODY}</div></form>",
    "wrapper under a site name": f"<header><h1>Site</h1></header><form><div>{ARTICLE}</div></form>",
    "inline adverts": f"""<div>{TITLE}<span class=ad>no</span><ins class=advert>no</ins>{BODY}
        <a class=share href=x>no</a></div>""",
    "custom elements": f"<div>{ARTICLE}<cookie-banner>{NOTE}</cookie-banner><x-ad>no</x-ad></div>",
    "named story header": f"{LINKS}<div><div class=post-header>{TITLE}</div>{BODY}</div>",
    "header in a story": f"{LINKS}<div class=post><header>{TITLE}</header><div>{BODY}</div></div>",
    "nested replies": f"<article>{ARTICLE}<section><h2>Three answers</h2>{REPLIES}</section>",
    "replies beside": f"<div>{ARTICLE}</div><section>{REPLIES}</section>",
    "lesser title beside": f"{LINKS}<div>{SUBTITLE}<div>{BODY}</div></div>",
    "short last part": f"""{LINKS}<main>{TITLE}<div>{"".join(PARAGRAPHS[:-1])}</div>
        <div>{PARAGRAPHS[-1]}</div><div>{COMMENTS}</div></main>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(f"<html><body>{LAYOUTS[layout]}").split("\n") == BLOCKS


def test_density_matches_published_formula():
    body = Node("body", None, 0, 2, chars=1000, link_chars=200)
    node = Node("div", body, 1, 2, chars=400, link_chars=40, tags=8, links=2)
    base = math.log(400 / 360 * 40 + 200 / 1000 * 400 + math.e)
    assert composite_density(node, body) == pytest.approx(50 * math.log(10 * 4, base))


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a\n\t<b>b</b>c &amp;amp; &#233;&lt; <a href=x>d</a><br>e",
            "a bc &amp; é< d\ne",
        ),
        ("plain text, 1 < 2", "plain text, 1 < 2"),
        ("<P title='a>b'>x<svg/>y<![odd]><!-->z" + "<a " * 100_000, "xyz"),
        ("<div><p>one<ul><li>two<li>three</ul></span></div>", "one\ntwo\nthree"),
        (f"<nav>{LINKS}</nav><footer>{NOTE}</footer>", ""),
        (f"<form><h2>Sign in</h2>{NOTE}</form><div class=sidebar>{BODY}</div>", ""),
        ("<pre>a <span class=comment># b</span></pre>", "a # b"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + "; &#000000000065;", "\N{REPLACEMENT CHARACTER} A"),
    ],
    ids=range(9),
)
def test_extracts_text_from_html_fragments(page, text):
    assert main_text(page) == text


MARKUP = "<p> </p> <a> </a> <div> </div> <li> <nav> <h1> <svg> <![x <!-- < > & word <br/>".split()


@given(
    st.lists(st.sampled_from([*MARKUP, " ", "<p hidden>"]), max_size=30).map("".join)
)
def test_malformed_html_yields_normalized_nonempty_lines(page):
    text = main_text(page)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in fragments))
        )

    pages = read_table(spark, sample_dir, "pages").collect()
    expected = [(page.page_id, extract_article(page.html)) for page in pages]
    assert collect_sorted_rows(
        page_texts(spark, sample_dir).select("page_id", "text")
    ) == collect_sorted_rows(expected)


def test_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>🙂"),
        (None, "u", "<p>🙂"),
        (3, "u", long_text),
    ]
    texts = extract_main_text(
        with_conflicting_columns(
            make_dataframe(spark, rows, PAGE_SCHEMA), "text n_chars"
        )
    )
    expected = [(1, None, "", 0), (2, "u", "", 0), (3, "u", long_text, len(long_text))]
    assert collect_sorted_rows(texts) == expected + [(None, "u", "🙂", 1)] * 2
    assert extract_main_text(make_dataframe(spark, [], PAGE_SCHEMA)).count() == 0
