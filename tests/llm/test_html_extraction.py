"""Test main text extraction using markup and neighbouring pages. All pages are synthetic."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termtally.llm.alignment import longest_common_subsequence
from termtally.llm.html_extraction import extract_main_text
from termtally.llm.html_lines import FURNITURE, parse_lines
from termtally.operators.joins import BROADCAST_SETTING
from tests.comparing import assert_rows
from tests.llm.corpora import prose, table

SEQUENCES = st.lists(st.integers(0, 5), max_size=14)
LONG_PARAGRAPH = " ".join(["A long paragraph."] * 20)
MARKUP = "< > </ /> <! <![ <? <!-- --> p div li b a script svg article &# &amp x ; = ' \0".split()


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_alignment_is_longest_common_subsequence(a, b):
    @cache
    def lcs_length(i, j):
        if i == len(a) or j == len(b):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            lcs_length(i + 1, j + 1) + (a[i] == b[j]),
        )

    indices = longest_common_subsequence(a, b)
    b_iter = iter(b)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(a[index] in b_iter for index in indices)


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "plain &amp;\n  sim<b>ple</b> &#233;&nbsp;&lt;b&gt;",
            ["plain & simple é <b>"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c --><p>a<br>b",
            ["a b"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            "<p>out<article><header><h1>T</h1></header><p><b>a<p>b</article>out",
            ["T", "a", "b"],
        ),
        ("<article>a<div class='x ad-slot'>ad</div>b<p hidden>h</article>", ["a", "b"]),
        (
            "<article><p>a</article><div id=userComments><article><p>c</article></div>",
            ["a"],
        ),
        (
            "<body class=menu-open><div class=has-sidebar><p class=notice>n<p>a</div>",
            ["a"],
        ),
        ("<form><main><p>a</main></form>", ["a"]),
        (
            "<ul><li><a href=/>Home</a><li class=promo>p<li>see <a>it</a> too</ul>",
            ["see it too"],
        ),
        ("<table><tr><td class=menu>m<td>a<tr><td>b</table>", ["a", "b"]),
        ("<pre>x <span class=comment># why</span></pre></div></b>", ["x # why"]),
        ("<p>a <span class=sponsored>buy</span> b<![if x]>", ["a b"]),
        (
            "<div class=content-sidebar-wrap><article><p>a</article><p class=sidebar>long",
            ["a"],
        ),
        (
            "<article class='post comments-open'><p>a<div id=comments><p>c</div></article>",
            ["a"],
        ),
        (
            "<form id=aspnetForm><nav>n</nav><div><article><p>a</article></div></form>",
            ["a"],
        ),
        (
            f"<form><div class=menu>m</div><p>{LONG_PARAGRAPH}<div class=ad>ad</div></form>",
            [LONG_PARAGRAPH],
        ),
        (f"<article><p>a</article><form><p>{LONG_PARAGRAPH}</form>", ["a"]),
        (
            f"<article><p>a</article><div class=comments><article><p>{LONG_PARAGRAPH}</article></div>",
            ["a"],
        ),
        (
            f"<article><p>{LONG_PARAGRAPH}</article><div class=sidebar><article><p>t</article></div>",
            [LONG_PARAGRAPH],
        ),
        (
            f"<p>{LONG_PARAGRAPH}<div class=sidebar><article><p>teaser</article></div>",
            [LONG_PARAGRAPH],
        ),
        ("<form><p>Name<p>Password</form>", []),
        (
            "<article><section id=market-share><p>a</section><h2 id=related-work>b",
            ["a", "b"],
        ),
        (
            "<article><h2 id=comments>On comments</h2><p>a</article>",
            ["On comments", "a"],
        ),
        (
            "<p>out<main><p>the real text<article><p>teaser</article>",
            ["the real text", "teaser"],
        ),
        ("<p>a<p>See <a href=x>the whole report</a>", ["a", "See the whole report"]),
    ],
)
def test_detects_boilerplate_from_markup(html, expected):
    assert [
        line.text for line in parse_lines(html) if line.role != FURNITURE
    ] == expected


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from([*MARKUP, " ", "9" * 5000])).map("".join))
def test_malformed_markup_yields_normalized_lines(html):
    assert all(
        line.text == " ".join(line.text.split()) != "" for line in parse_lines(html)
    )


def make_non_semantic_page(section, paragraphs):
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return f"<div>Welcome</div><div>More {section}</div><div>{body}</div><p>All rights reserved</p>"


@pytest.mark.parametrize("budget", [0, 1 << 20])
def test_removes_non_semantic_template_across_range_partitions(
    spark, configure, budget
):
    configure(
        {
            BROADCAST_SETTING: budget,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng, rows, expected = random.Random(1), [], []
    for i in range(90):
        section = ["news", "sport", "travel"][i % 3]
        paragraphs = [prose(rng, 20) for _ in range(3)]
        rows.append(
            (
                i,
                f"https://example.org/{section}/{i}",
                make_non_semantic_page(section, paragraphs),
            )
        )
        expected.append((i, "\n\n".join(paragraphs), 3))
    result_df = extract_main_text(table(spark, "pages", rows))
    assert_rows(result_df.select("page_id", "text", "n_template_lines"), expected)


def test_page_pairing_and_template_removal_match_reference(spark):
    """Template lines keep their relative order, so the alignment includes every shared line."""
    rng, pages = random.Random(2), {}
    template = [(rng.choice(["div", "p"]), f"shared {n}") for n in range(12)]
    for i in range(120):
        lines = [line for line in template if rng.random() < 0.5]
        lines.insert(rng.randint(0, len(lines)), ("p", f"only in {i}"))
        pages[f"host{rng.choice([0, 0, 1, i])}", f"/{rng.randrange(10**6)}"] = lines

    def expected_lines(host, path):
        paths = sorted(page_path for page_host, page_path in pages if page_host == host)
        index = paths.index(path)
        neighbours = [
            pages[host, p] for p in paths[max(index - 1, 0) : index + 2] if p != path
        ]
        for line in pages[host, path]:
            quantifier = all if line[0] == "p" else any
            if not (
                neighbours and quantifier(line in neighbour for neighbour in neighbours)
            ):
                yield line[1]

    urls = {address: "https://{}{}".format(*address) for address in pages}
    rows = [
        (0, urls[a], "".join(f"<{t}>{text}</{t}>" for t, text in pages[a]))
        for a in pages
    ]
    result_df = extract_main_text(table(spark, "pages", rows))
    assert_rows(
        result_df.select("url", "text"),
        [(urls[a], "\n\n".join(expected_lines(*a))) for a in pages],
    )
    assert sum(row.n_template_lines for row in result_df.collect()) > 100


def test_page_diff_resolves_ambiguous_markup(spark):
    ambiguous_html = (
        "<p><a>Follow us</a><article><p>A teaser</article><div id=top-share><p>Tell all"
    )
    rows = [
        (
            i,
            f"//h/{i}",
            f"<main><p>{i} {LONG_PARAGRAPH}<p><a>Source {i}</a>{ambiguous_html}",
        )
        for i in (1, 2)
    ]
    result_df = extract_main_text(table(spark, "pages", rows)).select(
        "text", "n_template_lines"
    )
    assert_rows(result_df, [(f"{i} {LONG_PARAGRAPH}\n\nSource {i}", 3) for i in (1, 2)])


def test_preserves_articles_for_duplicate_pages_and_edge_cases(spark):
    def make_article(*paragraphs):
        return f"<article><p>{'<p>'.join(paragraphs)}<div>Tell a friend</div></article>"

    many_lines = [f"line {n}" for n in range(20_000)]
    cases = [
        (1, "http://a.example/1", make_article("one", "quoted"), "one\n\nquoted"),
        (1, "http://a.example/1", make_article("one", "quoted"), "one\n\nquoted"),
        (2, "https://A.example/1#top", make_article("one", "quoted"), "one\n\nquoted"),
        (
            3,
            "http://a.example/2",
            make_article("quoted", *many_lines),
            "\n\n".join(["quoted", *many_lines]),
        ),
        (4, "http://b.example/1", "<div>published twice</div>", "published twice"),
        (5, "http://b.example/2", "<div>published twice</div>", "published twice"),
        (6, "http://alone.example/", make_article("é"), "é\n\nTell a friend"),
        (None, None, "<p>no address", "no address"),
        (7, "not a url", "<div>" * 5000 + "deep", "deep"),
        (8, "http://c.example/1", None, ""),
        (9, "http://c.example/2", "", ""),
    ]
    result_df = extract_main_text(table(spark, "pages", [case[:3] for case in cases]))
    assert_rows(
        result_df.drop("n_template_lines"),
        [(i, url, t, len(t)) for i, url, _, t in cases],
    )
