"""Tests for main text extraction. All inline pages are synthetic, and some are intentionally malformed."""

import html
import re

import pytest
from corpus_builder import generate_prose, read_stored_rows, with_conflicting_columns

from tillflow.llm import jobs
from tillflow.llm.html_blocks import parse_page
from tillflow.llm.site_templates import extract_main_text


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)],
        "page_id long, url string, html string",
    )
    result = sorted(
        extract_main_text(
            with_conflicting_columns(pages_df, "text", "host", "blocks", "template")
        ).collect()
    )
    assert [(row.url, row.n_chars) for row in result] == [
        (url, len(row.text)) for (url, _), row in zip(pages, result)
    ]
    return [row.text for row in result]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a\n <b>b</b>c &amp;amp; &#x1F642;&nbsp;<p>d<br>e",
            ["a bc &amp; 🙂", "d", "e"],
        ),
        (
            '<title>t</title><style>p{}</style><script>"</p>"</script><!-- c -->x<![odd]>y',
            ["xy"],
        ),
        (
            "<header>h</header><nav>n</nav><div>body</div><aside>s</aside><form>f</form><footer>e</footer>",
            ["body"],
        ),
        (
            '<div>x</div><article><header><h1>T</h1></header><p>a<span class="adSlot">buy</span></article>',
            ["T", "a"],
        ),
        (
            '<main><p>a</p><section id="comments"><article>me too</article></section></main>',
            ["a"],
        ),
        (
            '<form><div class="with-sidebar"><h1>T</h1><p>text<div class="sidebar">s</div></div></form>',
            ["T", "text"],
        ),
        (
            "<article><h1>T</h1>a</article><article><h2>Teaser</h2></article>",
            ["T", "a"],
        ),
        (
            "<div><a>Home</a> | <a>News</a></div><p>see <a>this</a></p><p hidden>x</p>",
            ["see this"],
        ),
        (
            '<ul><li class="share">x<li>one<li>two</ul><table><tr><td>a<td>b</table>',
            ["one", "two", "a", "b"],
        ),
        (
            '<div class="post-header"><h1><a>T</a></h1></div>some text<ol class="commentlist">c</ol>',
            ["T", "some text"],
        ),
        (
            "<div>buy</div><div><div><h1>T</h1>by</div><p>the story</div><div>nice</div>",
            ["T", "by", "the story"],
        ),
        ("</p></b></div>1 < 2", ["1 < 2"]),
        pytest.param("<div><i>" * 20_000 + "deep", ["deep"], id="deep"),
        pytest.param("<p>cut off" + "<a " * 20_000, ["cut off"], id="unfinished"),
        pytest.param(f"a&#{'9' * 5000};b <!-- open", ["a\ufffdb"], id="huge reference"),
    ],
)
def test_parse_page_removes_boilerplate_identified_by_markup(page, blocks):
    assert parse_page(page).blocks == blocks


def test_unmarked_boilerplate_is_removed_only_when_repeated_within_host(
    spark, as_on_a_cluster
):
    def make_page(n: int) -> str:
        return f'<div><div id="k{n}"><p>Welcome</p><p>Sale now on</p></div><div><p>Story {n}</p></div>Imprint</div>'

    urls = [
        "http://a.example/0",
        "https://A.example:8080/1",
        "//me@a.example?2",
        "http://b.example/3",
        None,
        "?",
    ]
    texts = extract_texts(spark, [(url, make_page(n)) for n, url in enumerate(urls)])
    assert texts == [
        f"Story {n}" if n < 3 else f"Welcome\nSale now on\nStory {n}\nImprint"
        for n in range(6)
    ]


def test_removes_site_wide_notice_but_keeps_frequently_quoted_passage(spark):
    stories = [[f"Story {n}", *["A famous line"] * (n < 4)] for n in range(10)]
    pages = [
        ("http://a.example", f"<article><p>{'<p>'.join(story)}<p>Follow us</article>")
        for story in stories
    ]
    assert extract_texts(spark, pages) == ["\n".join(story) for story in stories]


def test_duplicate_pages_are_not_templates_and_edge_cases_are_handled(spark):
    long_text = generate_prose(1, 100_000)
    pages = [
        ("http://a.example", page)
        for page in [*["<p>Same</p>"] * 5, None, "", f"<p>{long_text}"]
    ]
    assert extract_texts(spark, pages) == [*["Same"] * 5, "", "", long_text]
    assert extract_texts(spark, []) == []


def test_sample_page_texts_match_article_content(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_stored_rows(sample_dir, "pages")
    }
    assert {
        row.page_id: row.text for row in jobs.page_texts(spark, sample_dir).collect()
    } == expected
