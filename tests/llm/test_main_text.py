"""Tests for main text extraction. All HTML pages are synthetic."""

import random
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_text,
    add_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_rows
from tillhouse.llm.main_text import extract_main_text, main_text

PAGE_SCHEMA = "page_id long, html string"

LAYOUTS = {
    "semantic tags": """<!DOCTYPE html><html><head><title>{noise}</title><style>p{{margin:0}}</style>
        <script>var t="</p><p>{noise}";</script></head><body class="has-sidebar"><header><h1>Site</h1><nav>{menu}</nav>
        </header><!-- <p>{noise}</p> --><main><article><header><h1>{title}</h1></header>{first}
        <aside>{noise}</aside>{rest}<footer>{noise}</footer></article>
        <section id="comments"><article><p>{noise}</p></article></section></main><footer><p>{noise}""",
    "telling classes": """<div class="cookieNotice"><p>{noise}</p></div><div class="layout sidebar-left">
        <div id="menu">{menu}</div><div class="post"><h1>{title}</h1><div class="post-body">{first}
        <div class="ad-slot"><p>{noise}</p></div>{rest}</div><div class="share">{noise}</div></div>
        <div class="comment-list">{comments}</div><div class="sidebar"><p>{noise}</p></div></div>""",
    "meaningless classes": """<div class="c1">{menu}</div><div class="c2"><p>{noise}</p></div><div class="c3">
        <div class="c4"><h1>{title}</h1>{first}<div class="c5">{noise}</div>{rest}<div class="c9">{comments}</div></div>
        <div class="c6"><h3>More</h3><p>{noise}</p>{menu}</div></div><div class="c8"><p>{noise}</p></div>""",
    "no classes": """<div>{menu}</div><div><p>{noise}</p></div><div><div><h1>{title}</h1>{first}{rest}</div>
        <div><p>{noise}</p><p>{noise}</p></div></div><div>{comments}</div><div><p>{noise}</p></div>""",
    "split body": """<div class="k">{menu}</div><div class="w"><h1>{title}</h1><div class="t">{first}</div>
        <div class="z">{noise}</div><div class="t">{rest}</div></div><div class="r">{comments}</div>""",
    "lead before the body": """<div class="k">{noise}</div><div class="w"><h1>{title}</h1><div class="l">{first}</div>
        <div class="entry">{rest}</div></div><div class="r">{comments}</div>""",
    "smaller title": """<div id="main"><div class="story"><h2>{title}</h2>{first}{rest}</div>
        <div class="talk"><h3>Talk</h3>{comments}{comments}{comments}</div></div>""",
    "layout table": """<table><tr><td colspan=2>{noise}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}
        <td><p>{noise}<tr><td><form><p>{noise}<input><button>Send</button></form></table>""",
    "form around the page": """<form><nav>{menu}</nav><div><h1>{title}</h1>{first}{rest}</div></form>""",
    "bare body": """<BODY>{menu}<H1>{title}</H1>{first}{rest}<div class=x>{noise}</div><div hidden>{comments}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("seed", range(5))
def test_extracts_full_article_without_boilerplate(layout, seed):
    rng = random.Random(seed)

    def make_paragraph(num_sentences: int) -> str:
        return " ".join(
            f"{random_text(rng, 5)}, {random_text(rng, 6)}."
            for _ in range(num_sentences)
        )

    title = random_text(rng, 4)
    texts = [make_paragraph(rng.randint(2, 6)) for _ in range(3)]
    page = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{texts[0]}<p>Short.</p><h2>Part two</h2><ul><li>one<li>two</ul>",
        rest=f"<p><b>{texts[1]}<br><blockquote><p>Quote</p></blockquote><p>{texts[2]} <a href='#'>See</a>.<p>End",
        menu="<ul>"
        + "".join(f'<li><a href="/{i}">{random_text(rng, 2)}</a>' for i in range(12))
        + "</ul>",
        comments="".join(
            f"<div><span>Reader</span><p>{make_paragraph(2)}</p></div>"
            for _ in range(8)
        ),
        noise=make_paragraph(1),
    )
    assert (
        main_text(page)
        == f"{title} {texts[0]} Short. Part two one two {texts[1]} Quote {texts[2]} See. End"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x1F600;&#233; &copy &nosuch;</p>",
            "a &lt; b 😀é © &nosuch;",
        ),
        (
            "<p> in<i>line</i>\n\t<b>tags</b><br>join </p><p>blocks</p>",
            "inline tags join blocks",
        ),
        ('<p title="a > b">1 < 2 <!-- x --> <3</p></div></b>', "1 < 2 <3"),
        (
            "<p>Text <span class='ad'>Buy</span>goes on.<button>Click</button><p>Cut off <a hre",
            "Text goes on. Cut off",
        ),
        (
            "<article><h1><a href=/>Title</a></h1><table><tr><th>a<td>b</table></article>",
            "Title a b",
        ),
        (
            "<nav>Home</nav><div class=ad>Buy this, now.</div><article></article><footer>Us</footer>",
            "",
        ),
        ("<p>&#" + "9" * 5000 + "; &#0000000065;", "\N{REPLACEMENT CHARACTER} A"),
        ("plain text", "plain text"),
        (
            "<article><h1>A</h1>Long, this one.</article><article><h1>B</h1>No</article>",
            "A Long, this one.",
        ),
        (
            "<div><p>One paragraph, and then</p>a<p>bare word.</div>",
            "One paragraph, and then a bare word.",
        ),
    ],
    ids="entities spaces brackets inline linked_title no_article long_numbers no_markup teaser bare_text".split(),
)
def test_handles_html_edge_cases(html, text):
    assert main_text(html) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/\"'= &;!-x",
                *"<p> </p> <div> </div> <td> <tr> <h1> </a>".split(),
                "<a href>",
            ]
        )
    )
)
def test_malformed_html_yields_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<b>x",
        "<p><b>x</i>",
        "<a x='",
        "<!--",
        "<script>",
        "<i><div></i>x",
        "<",
    ],
)
def test_parses_large_malformed_pages_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 30_000)
    assert time.process_time() - start_time < 10


def test_extracts_edge_case_rows_without_shuffle(spark):
    rows = [
        *[(None, "<p>Twice")] * 2,
        (1, None),
        (2, ""),
        (3, "<p>Long, long." * 20_000),
    ]
    extracted_df = extract_main_text(
        add_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows), "text")
    )
    expected = [
        *[(None, "Twice")] * 2,
        (1, ""),
        (2, ""),
        (3, " ".join(["Long, long."] * 20_000)),
    ]
    assert collect_rows(extracted_df, "page_id", "text") == expected
    assert_conflicting_columns_preserved(extracted_df)
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert extract_main_text(create_df(spark, PAGE_SCHEMA, [])).isEmpty()
