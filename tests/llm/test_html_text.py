"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from airgauge.llm import queries
from airgauge.llm.html_text import extract_main_text, extract_article_text
from tests.compare import assert_rows, read_table
from tests.llm.texts import generate_text, table

A, B, C, OTHER = (generate_text(count, count) for count in (60, 45, 30, 25))
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(30)) + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{OTHER}</header><nav>{MENU}</nav><div role="dialog">{OTHER}</div><main>
        <article><header><h1>Title</h1>By us</header><p>{A}<div class="ad-slot">{OTHER}</div><h2>Ok</h2><p>{B}<p>{C}
        <footer>{OTHER}</footer></article><section id="comments"><article>{OTHER * 20}</article></section></main>
        <aside>{OTHER}</aside><form><label>{OTHER}</label></form><footer>{OTHER}</footer>""",
    "unnamed boxes": f"""<div class=a>{MENU}</div><div class=b>{OTHER}</div><div class=c><h1>Title</h1><p>{A}</p>
        <h2>Ok</h2><p>{B}</p><p>{C}</p></div><div class=d><div class=e>{OTHER}</div><div class=e>{OTHER}</div></div>""",
    "one box per paragraph": f"""<div class=x>{OTHER}</div><div class=t><h1><a href=/>Title</a></h1></div>
        <div class=p>{A}</div><div class=q>Buy now</div><div class=p>Ok</div>
        <div class=p>{B}</div><div class=p>{C}</div>
        <div class=y>{OTHER}</div>""",
    "all inside a form": f"""<form><div class="has-sidebar"><div id=x><h1>Title</h1>{A}<br>Ok<br><br>{B}<hr>{C}</div>
        <div class="rightSidebar">{OTHER * 9}</div></div></form>""",
    "layout table": f"""<table><tr><td colspan=3>Welcome to our site</td></tr><tr><td>{MENU}</td><td><h1>Title</h1>
        <p>{A}<p>Ok<p>{B}<p>{C}</td><td>{OTHER}</td></tr><tr><td>Imprint</td></tr></table>""",
    "teasers": f"""<article><h1>Title</h1><p>{A}<p>Ok<p>{B}<p>{C}</article>
        <article><h3>More</h3>{OTHER * 30}</article>""",
    "boxes without attributes": f"""<div>{MENU}</div><div>{OTHER}</div><div><h1>Title</h1><p>{A}<p>Ok<p>{B}<p>{C}</div>
        <div><p>{OTHER}</p></div><div>Imprint</div>""",
    "comments in the article's box": f"""<div class=post><h1>Title</h1><p>{A}<p>Ok<p>{B}<p>{C}<h3>3 Comments</h3>
        <p>{OTHER}<p>{OTHER}</div>""",
    "classes that only describe the article": f"""<div class=t><h1>Title</h1></div>
        <div class="text has-comments category-social layout--with-sidebar"><p>{A}<p>Ok<p>{B}<p>{C}</div>
        <div class="comments is-open"><p>{OTHER * 20}</div>""",
    "a lesser headline inside a form": f"""<form><nav>{MENU}</nav><div class=c><h2>Title</h2><p>{A}<p>Ok<p>{B}<p>{C}
        </div><footer>{OTHER}</footer></form>""",
    "a lesser headline in the article's header": f"""<header><h1>Site</h1></header><article><header><h2>Title</h2>
        By us</header><p>{A}<p>Ok<p>{B}<p>{C}</article>""",
    "top headings in the furniture": f"""<div class=sidebar><h1>About</h1><p>{OTHER * 9}</div>
        <div class=c><h1>Title</h1><p>{A}<div class=promo><h1>Buy</h1><p>{OTHER}</div><p>Ok<p>{B}<p>{C}</div>
        <div id=comments><h1>Opinions</h1><p>{OTHER * 20}</div>""",
    "ids made from headings": f"""<article><h1>Title</h1><p>{A}<section id=side-effects-of-the-drug>
        <h2 id=social>Ok</h2><p>{B}</section><p>{C}</article>""",
    "names written as one word": f"""<div class=c><h1>Title</h1><p>{A}<p class=adsbygoogle>{OTHER}<p>Ok<p>{B}<p>{C}
        <div class=sharebar><p>{OTHER}</div><ol class=usercomments><li>{OTHER}<li>{OTHER}</ol></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>T</title><script>var a = '</p>{OTHER}'</script><body><!-- {OTHER} -->{LAYOUTS[layout]}"
    assert extract_article_text(page).split("\n") == ["Title", A, "Ok", B, C]


FULL_ARTICLE_CASES = {
    "a counter before the body": (f"<div class=meta>12 comments</div><p>{A}", [A]),
    "a counter after the lead": (
        f"<p>{C}<div class=meta>12 comments</div><div class=b><p>{A}<p>{B}</div>",
        [C, A, B],
    ),
    "a counting heading after the lead": (
        f"<p>{C}<h4>12 comments</h4><p>{A}<p>{B}",
        [C, A, B],
    ),
    "a section on responses": (
        f"<p>{A}<p>{B}<h2>Responses</h2><p>{C}",
        [A, B, "Responses", C],
    ),
    "named sections": (
        f"<section id=a><p>{A}<p>{B}</section><section id=b><h2>Responses</h2><p>{C}</section>",
        [A, B, "Responses", C],
    ),
    "comments after a section on responses": (
        f"<p>{A}<h2>Responses</h2><p>{B}<h2>Comments</h2><div class=c><p>{OTHER * 9}</div>",
        [A, "Responses", B],
    ),
    "links between paragraphs": (
        f"<p>{A}<p><a href=x>{C}</a><ul><li><a href=y>Manual</a></ul><p>{B}</p>{MENU}",
        [A, C, "Manual", B],
    ),
    "a link as the last paragraph": (f"<p>{A}<p><a href=x>{C}</a>", [A, C]),
}


@pytest.mark.parametrize("case", FULL_ARTICLE_CASES)
def test_comment_keywords_and_links_do_not_truncate_article(case):
    body, expected = FULL_ARTICLE_CASES[case]
    assert extract_article_text(
        f"{MENU}<article><h1>Title</h1>{body}</article>{MENU}"
    ).split("\n") == ["Title", *expected]


def test_falls_back_to_text_density_without_markup_hints():
    page = f"<div class=a>Hello</div><div class=b><p>{A}<p>Ok<p>{B}</div><div class=c><p>Imprint<p>Jobs</div>"
    assert extract_article_text(page) == f"{A}\nOk\n{B}"


def test_entities_are_decoded_and_inline_markup_does_not_split_words():
    page = "<p> Caf&eacute;\n&amp;\t<b>t</b>ea &lt;b&gt; &#x1F600; <a href=x>see</a> <span hidden>no</span></p><p> </p>"
    assert extract_article_text(page) == "Café & tea <b> 😀 see"


def test_preserves_comments_in_highlighted_code():
    page = f"<article><p>{A}<pre>x = 1 <span class='token comment'># one</span></pre></article>"
    assert extract_article_text(page) == f"{A}\nx = 1 # one"


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_article_text("<article>" + f"<p>{C}" * 20_000) == "\n".join(
        [C] * 20_000
    )
    assert extract_article_text("<div><b>" * 20_000 + A + "</i>" * 20_000) == A


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- &# & p a div h1 article script td = ' x".split()
            + [" "]
        )
    )
)
def test_malformed_html_yields_normalized_lines(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (1, None, None, "x"),
        (None, "u", "<p>é😀", "x"),
        *[(2, "v", "<nav>menu</nav>", None)] * 2,
        (3, "w", "", ""),
    ]
    pages = table(spark, rows, "page_id long, url string, html string, text string")
    expected = [
        (1, None, "", 0),
        (None, "u", "é😀", 2),
        (2, "v", "", 0),
        (2, "v", "", 0),
        (3, "w", "", 0),
    ]
    assert_rows(extract_main_text(pages), expected)
    assert_rows(extract_main_text(pages.limit(0)), [])


def test_extracts_article_blocks_from_sample_pages(spark, sample_data):
    def extract_expected_text(page):
        blocks = re.split(
            "</?p>|</?h1>|<br>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = read_table(sample_data / "sf0.01", "pages")
    result_df = queries.page_texts(spark, str(sample_data / "sf0.01")).select(
        "page_id", "text"
    )
    assert_rows(result_df, zip(pages.page_id, map(extract_expected_text, pages.html)))
