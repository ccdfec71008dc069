"""Tests for HTML block extraction, suffix arrays and boilerplate removal, using synthetic pages."""

import numpy as np
import pyarrow as pa
import pytest

from shelfgauge.llm import main_text
from shelfgauge.llm.arrays import from_binary_array, span_hashes
from shelfgauge.llm.html_blocks import extract_blocks
from shelfgauge.llm.main_text import (
    extract_main_text,
    count_pages_sharing_substring,
    build_suffix_array,
)
from shelfgauge.llm.queries import page_main_text
from shelfgauge.llm.texts import Words, get_utf8_buffers
from tests.helpers import read_table, to_records, to_sorted_tuples
from tests.llm.corpus import replace_words, make_prose, with_clashing_columns

NOTICES = [make_prose(f"notice{i}", 14) for i in range(4)]


def make_article(seed) -> list[str]:
    return [
        make_prose(f"title{seed}", 5),
        *(make_prose(f"{seed}/{i}", 60) for i in range(3)),
    ]


def blocks_to_html(blocks) -> str:
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])


def make_non_semantic_page(page_number: int, blocks) -> str:
    """Build a page whose tags and class names do not distinguish content from boilerplate."""
    return f"""<body><div class=k><div>Home</div><div>Our story</div></div>
        <div class=m>{NOTICES[page_number % 3]}</div><div class=q>{blocks_to_html(blocks)}</div>
        <div class=r>Readers say</div><div class=s>{make_prose(f"remark{page_number}", 15)}</div>
        <div class=t>{NOTICES[3]} Page {page_number}</div>"""


def run_extraction(spark, pages, **options) -> list[str]:
    rows = [(page_id, url, html) for page_id, (url, html) in enumerate(pages)]
    pages_df = spark.createDataFrame(
        rows, "page_id BIGINT, url STRING, html STRING"
    ).coalesce(2)
    return [
        row.text for row in sorted(extract_main_text(pages_df, **options).collect())
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p><b>bo</b>ld\n\t&amp;&nbsp;&#233; &lt;p&gt; 1 < 2<p>b",
            ["bold & é <p> 1 < 2", "b"],
        ),
        (
            "<title>t</title><script>'</p>x'</script><!-- <p>c --><STYLE>p{}</STYLE>kept",
            ["kept"],
        ),
        ("<p title='a>b'>x<br>y<br> <br>z</i></div><p>cut <a hr", ["x y", "z", "cut"]),
        (
            "<ul><li>a<li class=ad>b<li>c</ul><table><tr><td>d<td>e",
            ["a", "c", "d", "e"],
        ),
        (
            "<header>h</header><nav>n</nav><p>text<aside>s</aside><form>f</form><footer>x",
            ["text"],
        ),
        (
            "<div id=cookieNotice>c</div><p hidden>h<p>text<div role=search>s</div>",
            ["text"],
        ),
        (
            "<div class='text-with-sidebar shadow'><h2 id=social-life>Life</h2></div>",
            ["Life"],
        ),
        (
            "<div><a href=/>Home</a> <a href=/x>News</a></div>see <a href=/>it</a>",
            ["see it"],
        ),
        (
            "out<article><header><h1>T</h1></header><p>in<footer>f</footer></article>",
            ["T", "in"],
        ),
        (
            "<form>f<article>in<div class=comments><article>remark</article></div></article>",
            ["in"],
        ),
        ("<p>&#" + "9" * 5_000 + ";", ["�"]),
    ],
    ids=range(11),
)
def test_extract_blocks_handles_edge_case_markup(html, expected):
    assert [block.text for block in extract_blocks(html)[0]] == expected


@pytest.mark.parametrize(
    "piece", ["<div>", "</p>", "<b>", "<a x='", "<", "<!", "<p><i>", "&"]
)
def test_pathological_markup_takes_linear_time(piece):
    assert extract_blocks("<p>first</p>" + piece * 100_000)[0][0].text == "first"


@pytest.mark.parametrize("length", [2, 4, 8])
def test_suffix_array_matches_brute_force_substring_search(length):
    tokens = np.random.default_rng(1).integers(2, size=400)
    page_ids = np.arange(400) // 50
    ngrams = [tuple(tokens[start : start + length]) for start in range(400)]
    assert build_suffix_array(tokens, length)[0].tolist() == sorted(
        range(400), key=ngrams.__getitem__
    )
    page_counts = [
        len({page_id for page_id, other in zip(page_ids, ngrams) if other == ngram})
        for ngram in ngrams
    ]
    expected = [
        max(page_counts[max(pos - length + 1, 0) : pos + 1]) for pos in range(400)
    ]
    assert count_pages_sharing_substring(tokens, page_ids, length).tolist() == expected


@pytest.mark.parametrize(("n_pages", "group_bytes"), [(6, 10**7), (120, 60_000)])
def test_removes_repeated_boilerplate_from_non_semantic_pages(
    spark, n_pages, group_bytes
):
    articles = [make_article(i) for i in range(n_pages)]
    articles[1] = articles[0]
    articles[2][2] = articles[3][2]
    pages = [
        (f"https://Site.example:80/{i}", make_non_semantic_page(i, blocks))
        for i, blocks in enumerate(articles)
    ]
    actual = run_extraction(spark, pages, group_bytes=group_bytes)
    assert actual == ["\n".join(blocks) for blocks in articles]


def test_removes_rotating_boilerplate_that_is_only_frequent_across_groups(spark):
    def make_page(seed):
        boilerplate = f"<div class=z>{make_prose(f'box{seed % 20}', 14)}</div>"
        return (
            "a.example",
            f"<article>{blocks_to_html(make_article(seed))}{boilerplate}</article>",
        )

    actual = run_extraction(spark, map(make_page, range(60)), group_pages=6)
    assert actual == ["\n".join(make_article(i)) for i in range(60)]


def test_result_is_independent_of_group_size(spark, as_if_huge):
    pages = [
        ("a.example", make_non_semantic_page(i % 25, make_article(i % 20)))
        for i in range(40)
    ]
    for i in range(20):
        blocks = make_article(i) + [NOTICES[0]] * (i > 1) + [NOTICES[1]] * (i > 2)
        pages.append(("b.example", f"<article>{blocks_to_html(blocks)}</article>"))
    pages += [pages[-1]] * 30 + [("b.example", None), ("c.example", pages[0][1])]
    pages += [("d.example", "")] * 3 + [(None, "<p>same</p>")] * 3
    assert run_extraction(spark, pages, group_pages=2) == run_extraction(
        spark, pages, group_pages=1_000
    )


def test_word_hash_covers_exactly_the_bytes_in_its_span():
    words = [
        f"{'a' * length}{suffix}"
        for length in range(20)
        for suffix in ("a", "b", "\0", "é")
    ]
    words += ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    data, offsets = get_utf8_buffers(pa.array(words + words[::-1]))
    hashes = span_hashes(data, offsets[:-1], offsets[1:]).tolist()
    assert hashes == hashes[::-1] and len(set(hashes)) == len(words)


def test_groups_are_compressed_for_shuffle_and_counted_without_vocabulary(monkeypatch):
    texts = ["\n".join(make_article(i)) for i in range(3)]
    rows = [
        {"host": 1, "groups": 5, "html": blocks_to_html(make_article(i % 3))}
        for i in range(4)
    ]
    schema = pa.schema(
        dict.fromkeys(("host", "groups"), pa.int64())
        | {"blocks": pa.binary(), "layout": pa.list_(pa.int32()), "marked": pa.bool_()}
        | {"digest": pa.binary(), "size": pa.int32()}
    )
    (parsed_batch,) = main_text._parse_distinct_pages(
        schema, [pa.RecordBatch.from_pylist(rows)]
    )
    assert parsed_batch["blocks"].nbytes < 0.7 * sum(map(len, texts))

    group = main_text._serialize_group(
        pa.table(parsed_batch).append_column("group_no", [[0] * 3])
    )
    pages = main_text._deserialize_pages(group["pages"][0])
    assert pages["blocks"].to_pylist() == texts
    monkeypatch.delattr(Words, "split")
    passes = (
        main_text._count_substrings(i, group.to_batches())
        for i in range(main_text._NUM_PASSES)
    )
    hash_arrays = [
        from_binary_array(batch["hashes"], np.uint64)
        for batches in passes
        for batch in batches
    ]
    expected = np.unique(main_text._TokenStream(pages).substring_hashes())
    assert np.concatenate(hash_arrays).tolist() == expected.tolist()


def test_single_non_semantic_page_keeps_article_and_drops_comments(spark):
    title, *body = make_article(0)
    comments = "".join(
        f"<div class=c><p>{make_prose(seed, 45)}</p></div>" for seed in range(5)
    )
    html = f"""<div class=a>{NOTICES[0]}</div><div><h1>{title}</h1></div>
        <div class=b><p>{"<p>".join(body)}<ul><li>last point</ul></div><div>{comments}</div>"""
    assert run_extraction(spark, [("a.example", html)]) == [
        "\n".join([title, *body, "last point"])
    ]


def test_title_identifies_article_without_class_names(spark):
    before, after = (f"<div><p>{notice}</p></div>" for notice in NOTICES[:2])
    html = f"{before}<div>{blocks_to_html(make_article(0))}</div>{after}"
    assert run_extraction(spark, [("a.example", html)]) == ["\n".join(make_article(0))]


@pytest.mark.parametrize("wrapper", ["form", "div class=sidebar-layout"])
def test_extracts_article_from_boilerplate_like_wrapper(wrapper):
    inner_html = f"<div class=ad>{NOTICES[0]}</div>{blocks_to_html(make_article(0))}"
    html = f"<div class=masthead><h1>Site</h1></div><{wrapper}>{inner_html}"
    assert [block.text for block in extract_blocks(html)[0]] == make_article(0)


def test_removes_only_same_host_template_text_inside_articles(spark):
    def make_html(blocks):
        return f"<article>{blocks_to_html(blocks)}<p>{NOTICES[0]}</p></article>"

    articles = [make_article(i) + [NOTICES[1]] * (i % 2) for i in range(8)]
    pages = [
        (f"http://a.example/{i}", make_html(blocks))
        for i, blocks in enumerate(articles)
    ]
    actual = run_extraction(
        spark, [*pages, ("http://b.example/", make_html(articles[0]))]
    )
    assert actual == [
        "\n".join(blocks) for blocks in (*articles, [*articles[0], NOTICES[0]])
    ]


@pytest.mark.parametrize("tag", ["main", "article"])
def test_removes_comments_inside_main_content_tags(spark, tag):
    def make_page(seed):
        comments = (
            f"<div><h3>Readers say</h3><div><p>{make_prose(seed, 20)}</div></div>"
        )
        return (
            "a.example",
            f"<{tag}><div>{blocks_to_html(make_article(seed))}</div>{comments}</{tag}>",
        )

    assert run_extraction(spark, map(make_page, range(6))) == [
        "\n".join(make_article(i)) for i in range(6)
    ]


def test_preserves_text_of_near_duplicate_articles(spark):
    versions = [
        [*make_article(0)[:3], replace_words(make_article(0)[3], 1, seed)]
        for seed in range(7)
    ]
    pages = [
        ("//a.example", f"<main>{blocks_to_html(blocks)}</main>") for blocks in versions
    ]
    assert run_extraction(spark, pages) == ["\n".join(blocks) for blocks in versions]


def test_returns_one_row_per_edge_case_input(spark):
    long_text = make_prose("long", 40_000)
    rows = [(None, None, None), (1, "", ""), (2, "::", "<nav>x</nav>")]
    rows += [(3, "http://c.example", long_text), *[(4, None, "<p>same</p>")] * 2]
    pages_df = spark.createDataFrame(
        rows, "page_id BIGINT, url STRING, html STRING"
    ).coalesce(2)
    result_df = extract_main_text(
        with_clashing_columns(pages_df, "text", "host", "groups")
    )
    assert to_sorted_tuples(result_df, "page_id", "url", "text") == [
        (1, "", ""),
        (2, "::", ""),
        (3, "http://c.example", long_text),
        *[(4, None, "same")] * 2,
        (None, None, ""),
    ]
    assert extract_main_text(pages_df.where("false")).isEmpty()


def test_sample_page_text_matches_article_content(spark, medium_tables):
    rows_by_id = {
        row["page_id"]: row for row in to_records(page_main_text(spark, medium_tables))
    }
    for page in read_table(medium_tables, "pages"):
        article_html = page["html"].partition("<article>")[2].partition("</article>")[0]
        text = "\n".join(block.text for block in extract_blocks(article_html)[0])
        row = rows_by_id[page["page_id"]]
        assert (row["text"], row["n_chars"]) == (text, len(text))
