import html
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockflow.llm import arrays
from stockflow.llm.html_blocks import extract_text_blocks
from stockflow.llm.main_text import BoilerplateConfig, extract_main_text
from stockflow.llm.queries import page_articles, read_table
from stockflow.llm.suffix_array import Repeats, build_suffix_array
from tests.llm.corpus import column, generate_text, with_conflicting_columns
from tests.test_scale import find_executed_nodes, metric

SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, pages, **options):
    pages_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)], SCHEMA
    ).coalesce(2)
    return column(
        extract_main_text(pages_df, BoilerplateConfig(**options)), "text", "page_id"
    )


def to_html_paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 45))
def test_suffix_array_matches_naive_sort(tokens, depth):
    order, lcp = build_suffix_array(np.array(tokens, np.int64), depth)
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda pos: tokens[pos : pos + depth]
    )
    prefixes = [tokens[pos : pos + depth] for pos in order]
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip([[], *prefixes], prefixes, strict=False)
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.text("bd", max_size=12), min_size=1, max_size=5), st.integers(1, 6))
def test_cover_counts_streams_sharing_long_substring(streams, length):
    tokens = np.array([ord(c) for c in "".join(streams)], np.uint64)
    repeats = Repeats.find(
        tokens, np.array([len(stream) for stream in streams]), length
    )

    def count_matching_streams(stream, pos):
        starts = range(max(0, pos - length + 1), min(pos, len(stream) - length) + 1)
        return max(
            (sum(stream[s : s + length] in other for other in streams) for s in starts),
            default=1,
        )

    assert repeats.cover(repeats.streams).tolist() == [
        count_matching_streams(s, pos) for s in streams for pos in range(len(s))
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<P>a&amp;lt; <b>b</b>c&nbsp;\n d<p>&#233;&eacute;<br>e",
            ["a&lt; bc d", "éé", "e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no -->1 < 2',
            ["1 < 2"],
        ),
        (
            '<div title="a>b">x</div><p hidden>no<p>y <span class="ad">no</span>z',
            ["x", "y z"],
        ),
        (
            "<nav><ul><li>no<li>no</nav></div>x<div id=userComments><div>no</div>no</div>y",
            ["x", "y"],
        ),
        (
            "<header>no</header><article><header><h1>x</h1><p>no</header>y<footer>no",
            ["x", "y"],
        ),
        (
            "<form>no<main>&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";",
            ["A\N{REPLACEMENT CHARACTER}"],
        ),
        ('<div class="has-sidebar">x<form>no</form></div><script>no', ["x"]),
        ('<p>x <span class="ad">no <span>no</span> no</span> y</ no></>z', ["x yz"]),
        (
            '<article><p title="a header">x<table><tr class="header"><th>y<tr><td headers="h">z',
            ["x", "y", "z"],
        ),
        (
            '<table><tr><td class="header">no</table><article><div class="header"><h1>x</h1>no</div>y',
            ["x", "y"],
        ),
        (
            "<p>x <svg><g><text>no</text></g></svg><svg/> y <button><div>no</div></button>z",
            ["x y z"],
        ),
        ("<div>x<video><source><p>no</video> y<select><option>no</div>z", ["x y", "z"]),
        (
            "<p>x <acronym>y</acronym> <math><mi>z</mi><mo>=</mo><mn>1</mn></math> <input> w",
            ["x y z=1 w"],
        ),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_content_blocks(page, expected):
    assert [
        block.text for block in extract_text_blocks(page) if not block.furniture
    ] == expected


@pytest.mark.parametrize("slice_bytes", [4_000_000, 1500])
def test_detects_unmarked_boilerplate_by_repetition(spark, slice_bytes):
    menu = generate_text("menu", 12)
    rare_advert = generate_text("advert", 10)
    articles = [(generate_text(n, 30), generate_text(-n, 40)) for n in range(1, 21)]
    articles[5], articles[7] = articles[4], (articles[6][0], articles[7][1])
    bodies = [
        f"<div>{menu}</div><div>{to_html_paragraphs(*article)}</div>"
        for article in articles
    ]
    pages = [
        (f"https://A.example:80/{n}", body + rare_advert * (n in (2, 11)))
        for n, body in enumerate(bodies)
    ]
    pages.append(("https://b.example/", pages[0][1]))
    expected = ["\n".join(article) for article in [*articles, (menu, *articles[0])]]
    assert extract_texts(spark, pages, slice_bytes=slice_bytes) == expected


def test_removes_repeated_notice_but_keeps_duplicate_articles(spark):
    notice = generate_text("notice", 9)
    notice_pages = [
        (
            "http://a.example/",
            f"<article>{to_html_paragraphs(generate_text(n), notice)}</article>",
        )
        for n in range(5)
    ]
    duplicate_pages = [
        (
            "http://b.example/",
            f"<nav>home</nav><article>{to_html_paragraphs(generate_text(9))}</article>",
        )
    ] * 4
    assert (
        extract_texts(spark, notice_pages + duplicate_pages)
        == [generate_text(n) for n in range(5)] + [generate_text(9)] * 4
    )


def test_boilerplate_only_page_is_empty_but_duplicate_pages_keep_text(spark):
    menu = f"<div>{generate_text('menu', 9)}</div>"
    story = generate_text("story")
    distinct_pages = [
        ("http://a.example/", f"{menu}<div>{text}</div>")
        for text in (generate_text(1), generate_text(2), "")
    ]
    duplicate_pages = [("http://b.example/", f"{menu}<div>{story}</div>")] * 3
    near_duplicate_pages = [
        ("http://c.example/", f"<article>{to_html_paragraphs(story, n)}</article>")
        for n in range(3)
    ]
    expected = [
        generate_text(1),
        generate_text(2),
        "",
        story,
        story,
        story,
        *(f"{story}\n{n}" for n in range(3)),
    ]
    assert (
        extract_texts(spark, distinct_pages + duplicate_pages + near_duplicate_pages)
        == expected
    )


@pytest.mark.parametrize("slice_bytes", [10, 1500])
def test_result_is_independent_of_slice_size(spark, slice_bytes):
    notice = generate_text("notice", 9)
    menu = f"<div>{generate_text('menu', 9)}</div>"
    story = generate_text("story")
    aside = f"<aside>{generate_text('aside', 9)}</aside>"
    pages_by_host = {
        "noticed": [
            f"<article>{to_html_paragraphs(generate_text(n), notice)}{aside * (n < 2)}</article>"
            for n in range(5)
        ],
        "varied": [
            f"{menu}<div>{text}</div>"
            for text in (generate_text(1), generate_text(2), generate_text(3), "", "")
        ],
        "copies": [
            f"<div>{to_html_paragraphs(story, extra_text)}</div>"
            for extra_text in ("", "", "", generate_text(4, 9), generate_text(5, 9))
        ],
    }
    pages = [
        (f"http://{host}.example/", page)
        for host, host_pages in pages_by_host.items()
        for page in host_pages
    ]
    pages_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)], SCHEMA
    ).coalesce(2)
    sliced_rows = sorted(
        extract_main_text(
            pages_df, BoilerplateConfig(slice_bytes=slice_bytes)
        ).collect()
    )
    assert sliced_rows == sorted(extract_main_text(pages_df).collect())
    assert [sliced_rows[n][2:] for n in (0, 9, 14)] == [
        (generate_text(0), 2),
        ("", 1),
        (f"{story}\n{generate_text(5, 9)}", 0),
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_integer_compression_round_trips(numbers):
    assert (
        arrays.decompress_integers(
            arrays.compress_integers(np.array(numbers, np.uint64))
        ).tolist()
        == numbers
    )


def test_slicing_shuffles_few_bytes_per_substring_without_false_positives(spark):
    def make_aside(name):
        """Build a block of exactly one substring, so a single false match would flag it as repeated."""
        return f"<aside>{' '.join(f'{name}{letter}' for letter in 'abcde')}</aside>"

    def make_page(n):
        return f"<p>{generate_text(n)}</p>{make_aside(f'pair{n // 2}')}" + "".join(
            make_aside(f"{n}-{k}") for k in range(500)
        )

    pages_df = spark.createDataFrame(
        [(n, "http://a.example/", make_page(n)) for n in range(40)], SCHEMA
    ).coalesce(2)
    result_df = extract_main_text(pages_df, BoilerplateConfig(slice_bytes=200_000))
    assert [row[2:] for row in sorted(result_df.collect())] == [
        (generate_text(n), 1) for n in range(40)
    ]
    merge_shuffles = [
        node
        for node in find_executed_nodes(result_df, "ShuffleExchange")
        if "blocks" not in node.schema().fieldNames()
    ]
    assert (
        0
        < sum(metric(node, "shuffleBytesWritten") for node in merge_shuffles)
        < 3 * (40 * 500 * 6)
    )


def test_keeps_unique_text_only_near_main_content(spark):
    title, first, table, lead, second, comment = (
        generate_text(n, num_words) for n, num_words in enumerate((5, 60, 4, 9, 20, 30))
    )
    body = f'<div class="a"><p>{first}<table><tr><td>{table}</table></div><div class="b">{lead}</div>'
    page = f'<h1>{title}</h1><div>{body}</div><div><div class="a">{second}</div></div><div><div class="c">{comment}'
    assert extract_texts(spark, [(None, page)]) == [
        "\n".join((title, first, table, lead, second))
    ]


def test_extracts_article_from_page_wrapped_in_boilerplate_element(spark):
    title = generate_text("title", 5)
    story = generate_text("story")
    content = f'<nav>home</nav><article><h1>{title}</h1><p>{story}</article><div class="comments">{generate_text(1, 9)}</div>'
    wrapped_pages = [
        f'<a href="#top">Skip</a><form>{content}</form>',
        f'<form><div class="sidebar-left">{content}',
    ]
    boilerplate_pages = [
        f"<form>{to_html_paragraphs(story)}</form>",
        f"<aside><form>{content}",
        f'<div class="comments">{story}</div>',
    ]
    page_with_comments = f'<p>{title}</p><div class="comments"><h1>Replies</h1>{to_html_paragraphs(story)}</div>'
    pages = [
        (None, page)
        for page in (*wrapped_pages, *boilerplate_pages, page_with_comments)
    ]
    assert extract_texts(spark, pages) == [f"{title}\n{story}"] * 2 + [""] * 3 + [title]


def test_uses_outer_heading_only_when_article_has_no_title(spark):
    pages = [
        (
            None,
            f"<div><h1>Outer</h1></div><article>{inner_heading}<p>{generate_text(1)}",
        )
        for inner_heading in ("<h1>Own</h1>", "")
    ]
    assert extract_texts(spark, pages) == [
        f"Own\n{generate_text(1)}",
        f"Outer\n{generate_text(1)}",
    ]


def test_handles_edge_case_rows(spark):
    long_text = "long road " * 40_000 + "end"
    rows = [
        (0, None, None),
        (1, "", ""),
        (2, None, generate_text(1)),
        (3, "::", "<p>x"),
        (None, "http://a/", "<p>y"),
    ]
    rows += [
        (5, "http://b/", long_text),
        (6, "http://c/", "<div>" * 20_000 + "deep"),
        (7, "http://d/", "<a " * 50_000),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(
            spark.createDataFrame([*rows, rows[3]], SCHEMA), "host", "text", "blocks"
        )
    )
    assert sorted(row.text for row in result_df.collect()) == sorted(
        ["", "", generate_text(1), "x", "x", "y", long_text, "deep", ""]
    )
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_extracted_text_matches_article_elements_on_sample_data(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(b.replace("<b>", "")).split()) for b in blocks),
            )
        )

    pages = column(read_table(spark, sample_dir, "pages"), "html", "page_id")
    assert column(page_articles(spark, sample_dir), "text", "page_id") == [
        extract_article(page) for page in pages
    ]
