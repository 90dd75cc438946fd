"""Tests for main text extraction with and without semantic markup, using synthetic pages."""

import html
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmate.llm import html_text, queries
from shelfmate.llm.html_text import (
    extract,
    gaussian_smooth,
    main_text,
    two_means_threshold,
)
from tests.helpers import rows
from tests.llm.helpers import made_up_prose, sample, make_df_with_conflicting_columns

A, B, C, NOISE = (made_up_prose(seed, 36) for seed in range(4))
BLOCKS = ["The title", A, "Yes.", "A subheading", B, "one", "two", C, "The end."]
BODY = (
    f"<p>{A}</p><p>Yes.<h2>A subheading</h2><p>{B}</p><ul><li>one<li>two</ul>"
    f"<blockquote><p>{C}</p></blockquote><p>The end.</p>"
)
TITLE = "<h1>The title</h1>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
COMMENTS = f"<div><div><a href=/u>user</a> today</div><p>{NOISE}</p></div>" * 2

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{TITLE}{BODY}"
    f"</article><section>{COMMENTS}</section></main><aside>{NOISE}</aside><footer>{NOISE}</footer>",
    "named": f'<div id="topMenu">{LINKS}</div><div class="cookie-notice">{NOISE}</div>'
    f'<div class="post">{TITLE}{BODY}</div><div id="comments">{COMMENTS * 9}</div>',
    "nameless": f"<div>{LINKS}</div><div><div>{TITLE}{BODY}</div><div>{LINKS}<p>About us</p></div>"
    f"</div><div>{COMMENTS}</div><div>&copy; 2024 <a href=/t>Terms</a></div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<td>{LINKS}<tr><td>&copy; 2024</table>",
    "bare": f"{LINKS}{TITLE}{BODY}",
    "in a form": f'<form><div class="has-sidebar"><nav>{LINKS}</nav><div>{TITLE}{BODY}</div>'
    "</div><button>Send</button></form>",
    "title apart": f"<div>{LINKS}</div><div><div>{TITLE}</div><div>{BODY}</div></div>",
    "boxed paragraphs": f"<div>{LINKS}</div><div>{TITLE}"
    + "".join(f"<div><p>{block}</p></div>" for block in BLOCKS[1:])
    + "</div><div>Imprint</div>",
    "in sections": f"<div>{LINKS}</div><div><div>{TITLE}{BODY.replace('<h2>', '</div><div><h2>')}"
    "</div></div>",
    "long nameless thread": f"<div><div>{TITLE}{BODY}</div>{LINKS}</div><div>{COMMENTS * 9}",
    "thread in the article": f"<article>{TITLE}{BODY}<div>{COMMENTS * 3}</div></article>",
    "teasers": f"<div>{TITLE}{BODY}</div><div><article><a href=/x>Other</a> story</article></div>",
    "clutter inside": f"<article><header>{TITLE}<p>By somebody</p></header>"
    f'<div class="ad">{NOISE}</div>{BODY}<form><label>Mail</label><input></form>{LINKS}'
    f'<p hidden>{NOISE}</p><p style="display: none">x</p><script>var t="</p>";</script>'
    f"<footer>Tags</footer><article><p>{NOISE}</p></article></article>",
}
FRAGMENTS = re.findall("<[^>]*>|[^<]{1,9}", "".join(LAYOUTS.values()))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&#x1F642;&nbsp;d<br>e </p>",
            "a bc &lt; é🙂 d e",
        ),
        ("<div>one<br> <br>two</div>", "one\n\ntwo"),
        ("plain text", "plain text"),
        (f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", ""),
        (f"<div>{LINKS}</div>", ""),
        (f"<div>{NOISE}</div><article><h1>Hi</h1><p>Hi</p></article>", "Hi\n\nHi"),
        ("<![odd[ x ]]><p>a &#" + "9" * 5000 + ";</p></div></b>", "a \ufffd"),
    ],
    ids=range(7),
)
def test_extracts_expected_text_from_small_pages(page, text):
    assert extract(page) == text


@pytest.mark.parametrize(
    "page",
    [
        f'<article>{TITLE}<p>{A}<section id="related-work"><h2>Related work</h2><p>{B}</section>'
        f'<section id="discussion"><h2>Discussion</h2><p>{C}</section></article>',
        f'{TITLE}<article id="chocolate-chip-cookies">{BODY}</article>',
        f'{TITLE}<article class="post comments-open">{BODY}</article>',
        f'<article>{TITLE}<p>{A}<h2 id="binary-search">Binary search</h2><p>{B}</article>',
        f'<article>{TITLE}<p>Do <strong class="alert">not</strong> mix <i class=ad>it</i>',
        f'{TITLE}<div class="lead"><p>{A}<p>{B}</div><div class="body">{f"<p>{C}" * 10}</div>',
        f'<div>{TITLE}{f"<p>{A}" * 200}</div><hr><div><p>{B}<p>{C}</div>',
    ],
    ids=range(7),
)
def test_keeps_content_despite_misleading_id_class_or_container_size(page):
    assert extract(page).split() == re.sub("<[^>]*>", " ", page).split()


def test_keeps_dense_regions_separated_by_link_list():
    page = f"<div><div>{TITLE}{BODY}</div>{LINKS}</div><div>{f'<p>{NOISE}' * 9}"
    assert extract(page).split("\n\n") == [*BLOCKS, *[NOISE] * 9]


def test_smoothing_keeps_link_in_prose_and_drops_slogan_in_menu(monkeypatch):
    menu = f"<div>{LINKS}<p>The best stories from all over the world</p>{LINKS}</div>"
    page = f"{menu}<div><p>{A}<p><a href=/paper>The paper</a><p>{B}</div>"
    assert extract(page).split("\n\n") == [A, "The paper", B]
    monkeypatch.setattr(html_text, "gaussian_smooth", lambda ratios: ratios)
    assert "best stories" in extract(page) and "The paper" not in extract(page)


@pytest.mark.parametrize("fixed", [0, 3, 10])
def test_clustering_outperforms_fixed_threshold(monkeypatch, fixed):
    pages = [
        "".join(
            f"<div>{f'<p>{word}</p>' * 9}</div>" for word in ("Violet", "Rose", "1")
        ),
        f"<div>{f'<p>{A}' * 5}</div>{LINKS}<div>{'<p>Imprint</p>' * 9}</div>",
    ]
    expected = ["\n\n".join(["Violet"] * 9 + ["Rose"] * 9), "\n\n".join([A] * 5)]
    assert list(map(extract, pages)) == expected
    monkeypatch.setattr(html_text, "two_means_threshold", lambda smoothed: fixed)
    assert list(map(extract, pages)) != expected


def test_tag_ratios_drop_unlabelled_boilerplate_inside_article_element():
    counters = "<div>" + "<div><span><i></i><b>12</b></span></div>" * 4 + "</div>"
    page = f"<article>{TITLE}{BODY}<p>{A}</p>{counters}</article>"
    assert extract(page).split("\n\n") == [*BLOCKS, A]


@pytest.mark.parametrize(
    ("box", "blocks"),
    [
        ("<table><tr><td>1<td>2<tr><td>3<td>4</table>", ["1", "2", "3", "4"]),
        ("<ul><li>a<li>b</ul>", ["a", "b"]),
        ("<div>Roses are red</div>" * 6, ["Roses are red"] * 6),
    ],
)
def test_keeps_short_trailing_lines_in_article_element(box, blocks):
    page = f"<article>{TITLE}<p>{A}<p>{B}</p><div>{box}</div></article>"
    assert extract(page).split("\n\n") == ["The title", A, B, *blocks]


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract(f"<article>{f'<p><b>{A}' * 5000}</article>") == "\n\n".join(
        [A] * 5000
    )
    assert extract("<div>" * 20_000 + A) == A


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text("<>/!&#[-x")))
def test_malformed_html_does_not_raise(parts):
    extract("<html>" * (len(parts) % 2) + "".join(parts) + "</html></body>x")


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(3, 5.0)) == pytest.approx([5, 5, 5])
    impulse_response = gaussian_smooth(np.eye(15)[7])
    assert impulse_response[6] / impulse_response[7] == pytest.approx(np.exp(-0.5))
    assert two_means_threshold(np.array([9.0, 1, 2, 8, 0, 10])) == 8


def test_main_text_handles_null_empty_and_duplicate_rows(spark):
    records = [(1, None), (2, ""), (None, "<p>a</p>"), (3, "<p>b"), (3, "<p>b")]

    def extract_texts(records):
        pages = make_df_with_conflicting_columns(
            spark, records, "page_id bigint, html string"
        )
        return rows(pages.select("page_id", main_text("html")))

    assert extract_texts(records) == Counter(
        [(1, ""), (2, ""), (None, "a"), (3, "b"), (3, "b")]
    )
    assert not extract_texts([])


def test_query_extracts_article_from_every_sample_page(spark, data_root):
    def expected_row(page_id, url, page):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", " ", block) for block in re.split("<p>", article))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return page_id, url, text, len(text)

    pages = sample(data_root, "pages", "page_id", "url", "html", scale="sf0.1")
    result = queries.extract_main_text(spark, f"{data_root}/sf0.1")
    assert rows(result) == Counter(expected_row(*page) for page in pages)


@pytest.mark.parametrize(
    "opening", ['<a b="', "<a ", "<!--", "<!-- >", "</", "<?", "<!", "<!["]
)
def test_drops_unterminated_markup_in_linear_time(opening):
    text = made_up_prose(1, 30)
    start_time = time.process_time()
    assert extract(f"<article><p>{text}</p>{opening * 50_000}") == text
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "comment", ["<!-->", "<!--->", "<!---->", "<!-- a --!>", "<!-- <p>b -->"]
)
def test_comment_termination_matches_browsers(comment):
    assert (
        extract(f"<p>Before {comment}and after, 1 < 2 &amp")
        == "Before and after, 1 < 2 &"
    )


@pytest.mark.parametrize("n_paragraphs", [2, 5, 3000])
@pytest.mark.parametrize("box", ["<div>", '<div class="text">'])
def test_keeps_all_paragraphs_in_unclosed_divs(box, n_paragraphs):
    paragraphs = [made_up_prose(n, 30) for n in range(n_paragraphs)]
    divs = "".join(box + paragraph for paragraph in paragraphs)
    page = f'<body><nav><a href="/">Home</a></nav>{divs}<footer>Small print</footer></body>'
    assert extract(page) == "\n\n".join(paragraphs)


@pytest.mark.parametrize(
    "before",
    [
        "<textarea><!-- a note</textarea>",
        '<TITLE>if a <b c="d</TITLE >',
        "<iframe><?</iframe>",
        "<head><title>Never closed</head>",
        "<font><nav><a>Home</a></font> and the many other words of a rather long menu</nav>",
    ],
)
def test_ignores_malformed_markup_before_article(before):
    assert extract(f"{before}<p>{A}</p>") == A


@pytest.mark.parametrize(
    "paragraph",
    [
        "<b><p>{} </b>{}</p>",
        "<span><div><p>{} </span>{}</p></div>",
        "<p>{} <button><div>Click here</div></button> {}</p>",
    ],
)
def test_misnested_tags_do_not_split_paragraph(paragraph):
    assert (
        extract(f"<article>{paragraph.format(A, B)}<p>{C}</article>")
        == f"{A} {B}\n\n{C}"
    )


def test_ignores_unmatched_end_tag_in_hidden_block():
    assert extract(f"{A} <div hidden></p>unseen</div>{B}") == f"{A} {B}"


def test_preserves_word_order_for_random_tag_sequences():
    rng = random.Random(0)
    names = "a article b body br button div form h1 header li main nav p span td title tr".split()
    templates = [
        "<{}>",
        "<{}>",
        "</{}>",
        "</{}>",
        "<{}/>",
        "<{} class=ad>",
        "<{} hidden>",
    ]
    for _ in range(5000):
        tags = (rng.choice(templates).format(rng.choice(names)) for _ in range(25))
        page = "".join(
            tag + f" {n} " * rng.choice([0, 0, 1, 20]) for n, tag in enumerate(tags)
        )
        numbers = list(map(int, extract(page).split()))
        assert numbers == sorted(numbers)
