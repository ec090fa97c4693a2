"""Test main-text extraction on single pages and with per-host consensus. All pages are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from bidsift.llm.extraction import extract_main_text, select_host_paths
from bidsift.llm.html_page import Page
from tests.compare import to_multiset
from tests.llm.corpora import generate_prose, with_clashing_columns

LONG_TEXT = "A sentence that goes on for a while. " * 10


def make_pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("bare  text", "bare text"),
        (
            "<P>a\n <B>b</b>c &amp;lt; &#233;&#x41;&nbsp;d<br>e<p>1 < 2",
            "a bc &lt; éA d\ne\n1 < 2",
        ),
        (
            '<title>t</title><script>x="</p><p>y"</script><style>p{}</style><!-- <p>c --><p title="a>b">kept',
            "kept",
        ),
        (
            "<article><h1>Title</h1><p><b>open<br><p>next</article><footer>foot</footer>",
            "Title\nopen\nnext",
        ),
        (
            f"<article><h1>Title</h1><div class=body><p>{LONG_TEXT}</p></div></article>",
            f"Title\n{LONG_TEXT.strip()}",
        ),
        (
            f"<nav>{LONG_TEXT}</nav><aside>{LONG_TEXT}</aside><div id=cookieNotice>{LONG_TEXT}</div><p>short",
            "short",
        ),
        (
            f"<main><p>short</p><section id=comments><article>{LONG_TEXT}</article></section></main>",
            "short",
        ),
        (
            "<article><p>one<div class='ad-slot'>buy</div><p>two<form><label>mail</label></form></article>",
            "one\ntwo",
        ),
        ("<article><p hidden>no<p style='display: none'>no<p>yes</article>", "yes"),
        (
            "<form><div class=layout-sidebar><main><p>wrapped</main></div>no</form>",
            "wrapped",
        ),
        (
            "<div class=page-sidebar><div id=content>wrapped</div><div class=sidebar>no</div></div>",
            "wrapped",
        ),
        (
            "<nav>left open<article><header><div class=post-meta>by</div></header><p>text</article>",
            "text",
        ),
        (
            "<div class='post has-comments tag-social ads-enabled'><p>tagged</div>",
            "tagged",
        ),
        (
            "<div><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul><ul><li>one<li>two</ul></div>",
            "one\ntwo",
        ),
        ("<article><p><a href=x>All of it a link</a></article>", "All of it a link"),
        ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", "a\nb\nc"),
        (
            "</div></p><p>stray &#99999999999999999999; <a href='cut",
            "stray \N{REPLACEMENT CHARACTER}",
        ),
        (f"<p>&#{'0' * 5_000}65;&#{'9' * 5_000};", "A\N{REPLACEMENT CHARACTER}"),
        (
            f"<main><p>{LONG_TEXT}</p><div class=related><article>teaser</article></div></main>",
            LONG_TEXT.strip(),
        ),
        (
            f"<article><p>short</p><section id=comments>{LONG_TEXT}</section><article id=comment-7>no</article>",
            "short",
        ),
        ("<div class=cookie-content>We use cookies</div>", ""),
        ("<nav>menu</nav><div class=ad>buy</div><footer>foot</footer>", ""),
        ("<div>" * 30_000 + "deep" + "<a " * 30_000, "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_from_single_page(html, text):
    page = Page(html)
    assert page.text([page.best()] if page.best() else []) == text


def test_host_consensus_selects_article_over_longer_comment_section(either_plan):
    rng, rows, expected = random.Random(1), [], {}
    for page_id in range(90):
        # The same CSS class marks the article on one host and the comment section on the other.
        host, article_class, comments_class = (
            ("a.test", "x7", "q2") if page_id % 3 else ("B.test", "q2", "x7")
        )
        paragraphs = [
            generate_prose(rng, 5 if page_id % 7 == 0 else 80) for _ in range(3)
        ]
        article = f"<div class='{article_class} item-{page_id}'><p>{'<p>'.join(paragraphs)}</div>"
        rows.append(
            (
                page_id,
                f"https://{host}/{page_id}",
                f"<div id=w>{article}<div class={comments_class}>{LONG_TEXT}</div></div>",
            )
        )
        expected[page_id] = "\n".join(paragraphs)
    single_page = Page(rows[0][2])
    assert single_page.text([single_page.best()]) == LONG_TEXT.strip()

    pages = make_pages(
        either_plan,
        [*rows, (90, "https://a.test/new", "<section><p>another template</section>")],
    )
    actual = extract_main_text(pages).collect()
    assert {row.page_id: row.text for row in actual} == {
        **expected,
        90: "another template",
    }
    assert [row.page_id for row in actual if not row.by_consensus] == [90]
    assert (
        dict(select_host_paths(pages).collect())["b.test"][0]
        == "body>div.w>div.item-#.q2"
    )


def test_preserves_full_article_and_removes_menus_and_comments(spark):
    articles = {
        f"<article><h1>Title</h1><div class=entry-content><p>{LONG_TEXT}</div></article>": "Title",
        f"<article><header class=entry-header><h1>Title</h1><p>Lead</p></header><p>{LONG_TEXT}</article>": "Title\nLead",
        f"<article id='share-price-falls'><h1>Title</h1><p>{LONG_TEXT}</article>": "Title",
        f"<article id='no-10-declines-comment' class='social-affairs'><h1>Title</h1><p>{LONG_TEXT}</article>": "Title",
        f"<article><h2 id=related-work>Others</h2><section id=discussion><p>Views</section><p>{LONG_TEXT}": "Others\nViews",
        f"<article><table><tr><td><a href=/f>France</a><td>67</table><ul><li><a href=/s>Spain</a></ul><p>{LONG_TEXT}": (
            "France\n67\nSpain"
        ),
    }
    template = "<header>Site</header><ul><li><a href=/>Home</a></ul>{}</article><div id=comments><p>Nice</div><footer>End"
    rows = [
        (page_id, f"https://{page_id}.test/", template.format(html))
        for page_id, html in enumerate(articles)
    ] * 3
    actual = extract_main_text(make_pages(spark, rows)).select(
        "page_id", "text", "by_consensus"
    )
    assert to_multiset(actual) == {
        (n, f"{prefix}\n{LONG_TEXT.strip()}", True): 3
        for n, prefix in enumerate(articles.values())
    }


def test_teaser_on_top_ranked_path_does_not_replace_article(spark):
    plain_html = f"<div class=lead>{LONG_TEXT}</div>"
    teaser_html = f"<div class=lead>teaser</div><article>{LONG_TEXT}</article>"
    html_by_host = {
        "several": [plain_html] * 5 + [teaser_html] * 4,
        "one": [plain_html] * 5 + [teaser_html],
    }
    rows = [
        (0, f"https://{host}.test/", html)
        for host in html_by_host
        for html in html_by_host[host]
    ]
    assert {
        row.text for row in extract_main_text(make_pages(spark, rows)).collect()
    } == {LONG_TEXT.strip()}


def test_host_paths_match_brute_force_vote_count_with_multiple_templates_and_ties(
    spark,
):
    rng = random.Random(2)
    rows = []
    votes = Counter()
    occurrences = Counter()
    layouts = [
        (f"h{rng.randrange(12)}", rng.sample("abcdef", rng.randint(1, 3)))
        for _ in range(200)
    ]
    for host, classes in [*layouts, *(("even", [name]) for name in "edcba" * 2)]:
        html = "".join(
            f"<div class={name}>{'x' if position else LONG_TEXT}</div>"
            for position, name in enumerate(classes)
        )
        rows.append((0, f"https://{host}/", html))
        votes[host, classes[0]] += 1
        occurrences.update((host, name) for name in classes)
    expected = {}
    for (host, name), n_votes in sorted(
        votes.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        if n_votes >= max(2, occurrences[host, name] / 2):
            expected.setdefault(host, []).append(f"body>div.{name}")
    assert dict(select_host_paths(make_pages(spark, rows)).collect()) == expected
    assert len(expected["even"]) == 5


def test_handles_nulls_duplicates_large_pages_and_empty_input(spark):
    large_text = "é" * 2_000_000
    rows = [
        (1, None, "<p>a"),
        (2, "x", None),
        (None, "http://h/", ""),
        *[(3, "http://h/", f"<p>{large_text}")] * 2,
    ]
    expected = [
        (1, None, "a", 1),
        (2, "x", "", 0),
        (None, "http://h/", "", 0),
        *[(3, "http://h/", large_text, len(large_text))] * 2,
    ]
    assert to_multiset(
        extract_main_text(make_pages(spark, rows)).drop("path", "by_consensus")
    ) == Counter(expected)
    assert extract_main_text(make_pages(spark, [])).collect() == []
