"""The pages here, broken ones included, are made up for the tests."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faremart.llm import extraction
from faremart.llm.arrays import lengths_to_offsets, rice_encode, rice_decode
from faremart.llm.corpus import read_corpus
from faremart.llm.extraction import extract_text
from faremart.llm.queries import page_texts
from faremart.llm.suffix_arrays import compute_document_frequencies
from tests.llm.texts import generate_text


@pytest.fixture
def extract(corpus_table):
    def run_extraction(pages, **options):
        rows = extract_text(
            corpus_table("pages", [(n, *page) for n, page in enumerate(pages)]),
            **options,
        ).collect()
        return [row.text for row in sorted(rows)]

    return run_extraction


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=20), min_size=1, max_size=6),
    st.integers(1, 7),
)
def test_suffix_array_document_frequencies_match_brute_force(texts, depth):
    symbols = np.array(list("".join(texts).encode()))
    offsets = lengths_to_offsets([len(text) for text in texts])
    windows = [
        text[start : start + depth] for text in texts for start in range(len(text))
    ]
    expected = [
        sum(window in text for text in texts) * (len(window) == depth)
        for window in windows
    ]
    assert (
        compute_document_frequencies(
            symbols, offsets, np.arange(len(texts)), depth
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("size", [1000, 2**21])
def test_suffix_array_finds_shared_passage_with_large_alphabet(size):
    text = np.random.default_rng(1).permutation(size)
    symbols = np.append(text, text[100:110])
    offsets = lengths_to_offsets([size, 10])
    expected = np.repeat([1, 2, 1, 0, 2, 0], [100, 5, size - 110, 5, 5, 5])
    assert np.array_equal(
        compute_document_frequencies(symbols, offsets, np.arange(2), 6), expected
    )


@pytest.mark.parametrize("group_bytes", [2**22, 30_000])
def test_removes_repeated_boilerplate_without_semantic_markup(extract, group_bytes):
    rng = random.Random(1)
    header, notice, quote, *adverts = (generate_text(rng, 12) for _ in range(8))
    articles = [
        [generate_text(rng, 40), quote if i < 9 else generate_text(rng, 3)]
        for i in range(120)
    ]
    pages = [
        f"<div>{header} day {i}</div><div class=k7>{rng.choice(adverts)}</div>"
        f"<div class=k8><p>{first}<p>{notice}<p>{second}</div>"
        for i, (first, second) in enumerate(articles)
    ]
    other_host_page = ("http://other/", f"<p>{notice}")
    texts = extract(
        [*(("http://one/", page) for page in pages), other_host_page, other_host_page],
        group_bytes=group_bytes,
    )
    assert texts == [*map("\n".join, articles), notice, notice]


@pytest.mark.parametrize(
    ("count", "group_bytes"), [(200, 2**22), (200, 5000), (1500, 2**22)]
)
def test_removes_large_advert_pool_regardless_of_group_size(
    extract, count, group_bytes
):
    rng = random.Random(4)
    adverts = [generate_text(rng, 12) for _ in range(count // 2)]
    articles = [(generate_text(rng, 30), generate_text(rng, 30)) for _ in range(count)]
    pages = [
        (
            "//one",
            f"<div class=k1><p>{first}</p><div class=k2>{adverts[i // 2]}</div><p>{second}</p></div>",
        )
        for i, (first, second) in enumerate(articles)
    ]
    assert extract(pages, group_bytes=group_bytes) == list(map("\n".join, articles))


def test_detects_duplicates_boilerplate_and_main_content_across_host_groups(
    corpus_table,
):
    rng = random.Random(5)
    notice, lead, duplicate_body, *bodies = generate_text(rng, 8), *(
        generate_text(rng, 50) for _ in range(14)
    )
    pages = [
        ("//notice", f"<article><p>{body}<p>{notice}</article>", body)
        for body in bodies
    ]
    pages += [
        (
            "//copies",
            f"<nav>{generate_text(rng, 9)}</nav><p>{lead}<p>{duplicate_body}",
            f"{lead}\n{duplicate_body}",
        )
        for _ in range(20)
    ]
    pages += [("//copies", f"<p>{body}<p>{notice}", body) for body in bodies]
    pages += [("//same", f"<p>{lead}", lead)] * 9 + [("//same", None, "")] * 9
    for body in ["very short", *bodies]:
        pages.append(
            (
                "//slots",
                f"<div class=k1>{body}</div><div class=k2>{generate_text(rng, 20)}</div>",
                body,
            )
        )
    pages_df = corpus_table(
        "pages", [(page_id, url, page) for page_id, (url, page, _) in enumerate(pages)]
    )
    baseline_rows = sorted(extract_text(pages_df).collect())
    assert [row.text for row in baseline_rows] == [text for *_, text in pages]
    assert sorted(extract_text(pages_df, group_bytes=200).collect()) == baseline_rows


def get_shuffle_write_bytes(plan):
    """Return the total shuffle bytes written by an executed plan, counting reused exchanges once."""
    node_bytes = (
        plan.metrics().apply("shuffleBytesWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_bytes + sum(
        get_shuffle_write_bytes(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_unique_substrings_add_little_shuffle_overhead_for_large_host(
    corpus_table, configure
):
    configure("spark.sql.adaptive.enabled", False)
    rng = random.Random(6)
    articles = [generate_text(rng, 600) for _ in range(1000)]
    pages_df = corpus_table(
        "pages",
        [
            (page_id, "//one", f"<p>{article}")
            for page_id, article in enumerate(articles)
        ],
    )
    texts_df = extract_text(pages_df)
    assert [row.text for row in sorted(texts_df.collect())] == articles
    assert (
        0
        < get_shuffle_write_bytes(texts_df._jdf.queryExecution().executedPlan())
        < 0.75 * sum(map(len, articles))
    )


def test_fingerprint_collisions_are_not_treated_as_duplicates(
    corpus_table, monkeypatch
):
    monkeypatch.setattr(extraction, "_CELLS_PER_BYTE", 0.001)
    rng = random.Random(7)
    adverts = [generate_text(rng, 12) for _ in range(30)]
    articles = [
        (generate_text(rng, 30), generate_text(rng, 12), generate_text(rng, 30))
        for _ in range(60)
    ]
    template = "<div class=k1><p>{}</p><div class=k2>{advert}</div><div class=k3>{}</div><p>{}</p></div>"
    pages = [
        (n, "//one", template.format(*article, advert=adverts[n // 2]))
        for n, article in enumerate(articles)
    ]
    rows = sorted(
        extract_text(corpus_table("pages", pages), group_bytes=2000).collect()
    )
    assert [(row.text, row.n_template_words) for row in rows] == [
        ("\n".join(article), 12) for article in articles
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 20) | st.integers(0, 2**63 - 1), min_size=1).map(sorted))
def test_rice_coding_round_trips_sorted_integers(values):
    assert rice_decode(rice_encode(np.array(values))).tolist() == values


def test_excludes_unique_text_around_untagged_article(extract):
    rng, pages, expected = random.Random(3), [], []
    for i in range(12):
        teaser, headline, quote, *comments = (generate_text(rng, 15) for _ in range(10))
        body = generate_text(rng, 60 if i else 2)
        comments_html = "".join(
            f"<div class=k4><p>{comment}</div>" for comment in comments
        )
        article_html = f"<div id=k2-{i}><p>{body}</p><div class=k3>{quote}</div></div>"
        pages.append(
            (
                "//one",
                f"<div class=k1><p>{teaser}</div><h1>{headline}</h1>{article_html}<div>{comments_html}</div>",
            )
        )
        expected.append(f"{headline}\n{body}\n{quote}")
    assert extract(pages) == expected


def test_removes_boilerplate_inside_articles_but_keeps_near_duplicates(extract):
    rng = random.Random(2)
    notice, shared_body, *bodies = generate_text(rng, 8), *(
        generate_text(rng, 50) for _ in range(11)
    )
    pages = [("//one", f"<article><p>{body}<p>{notice}</article>") for body in bodies]
    pages += [("//two", f"<article><p>{shared_body} {i}</article>") for i in range(10)]
    assert extract(pages) == [*bodies, *(f"{shared_body} {i}" for i in range(10))]


def test_parses_malformed_html(extract):
    expected = {
        "<title>t</title><script>a='</p>'</script><!-- <p>x --><P title='a>b'>1 < 2 &amp;&nbsp;&#x41;": "1 < 2 & A",
        "<header><h1>site</h1></header><article><header><h1>Head</h1>by me</header><p>a<b>b\n c<br>d<p>e</article>"
        "<div id=comments><article>a much longer comment</article></div><aside>side</aside>": "Head\nab c d\ne",
        "<div class='has-sidebar'><p class=ad>buy<p>text <span hidden>x</span>more</div><form>in</form>": "text more",
        "<p>outside<main><ul><li>one<li>two <a href=x>l</a><li><a href=y>only a link</a></ul></main>": "one\ntwo l",
        "<div>" * 20_000
        + "deep " * 50_000
        + "</span>" * 20_000
        + "<a href='cut": ("deep " * 50_000).strip(),
        "<p>&#" + "9" * 5000 + ";<style>cut": "\N{REPLACEMENT CHARACTER}",
        "": "",
        None: "",
    }
    assert extract((f"//host{i}", page) for i, page in enumerate(expected)) == list(
        expected.values()
    )


def test_handles_nulls_duplicate_ids_and_empty_input(corpus_table):
    pages_df = corpus_table(
        "pages",
        [
            (1, None, "<p>é😀"),
            (1, None, "<p>é😀"),
            (1, "x", None),
            (None, "x", "<p>lost"),
        ],
    )
    assert extract_text(pages_df).collect() == [(1, None, "é😀", 2, 0)]
    assert extract_text(pages_df.limit(0)).collect() == []


def test_extracts_article_text_from_sample(spark, training_dir):
    def parse_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = {
        page.page_id: parse_article(page.html)
        for page in read_corpus(spark, training_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in page_texts(spark, training_dir).collect()
    } == expected
