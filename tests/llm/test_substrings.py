import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from faremart.llm.arrays import mix64, expand_ranges
from faremart.llm.corpus import read_corpus
from faremart.llm.queries import substring_dedup
from faremart.llm.queries_sql import SUBSTRING_DEDUP
from faremart.llm.recompression import compute_anchors
from faremart.llm.substrings import deduplicate_substrings
from faremart.llm.words import Words
from tests.comparing import to_sorted_tuples
from tests.llm.texts import query_documents, apply_random_edits, generate_text


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a", "é", "\0", "b" * 7, " ", "\n", " "])).map(
            "".join
        )
    )
)
def test_words_match_bytes_split_and_hash_without_collisions(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [(text or "").encode().split() for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.joined(np.ones(len(words), bool)).to_pylist() == [
        b" ".join(doc_words).decode() for doc_words in expected
    ]
    assert (
        len(set(all_words))
        == len(set(words.hashes()))
        == len(set(zip(all_words, words.hashes(), strict=True)))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(1, 9)), max_size=60),
    st.integers(1, 12),
    st.integers(1, 5),
)
def test_each_window_has_one_content_defined_anchor(runs, width, min_words):
    sequence = [symbol for symbol, length in runs for _ in range(length)] * 2
    starts = np.arange(max(len(sequence) - width + 1, 0))
    anchors, range_starts, counts = compute_anchors(
        mix64(np.array(sequence, int)), starts, width, min_words
    )
    assert sorted(expand_ranges(range_starts, counts)) == list(starts)
    anchor_by_window = {}
    for start, anchor in zip(
        expand_ranges(range_starts, counts), np.repeat(anchors, counts), strict=True
    ):
        assert (
            anchor_by_window.setdefault(tuple(sequence[start : start + width]), anchor)
            == anchor
        )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = query_documents(
        read_corpus(spark, sample_dir, "documents"), SUBSTRING_DEDUP
    )
    assert to_sorted_tuples(substring_dedup(spark, sample_dir).collect()) == expected


def test_skewed_periodic_and_edge_case_texts_match_brute_force_across_partitions(
    documents,
):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [
        f"{generate_text(rng, rng.randrange(30))}\n{apply_random_edits(rng, passage, rng.randrange(3))} end"
        for _ in range(100)
    ]
    texts += [
        generate_text(rng, 3000, vocabulary=2),
        "a " * 500,
        "a b c " * 90,
        "a " * 19,
        passage.upper(),
        None,
        "",
        "\t",
    ]
    texts += [long_text, long_text]
    rng.shuffle(texts)
    docs_df = documents(enumerate(texts, -50))
    deduplicated_df = deduplicate_substrings(docs_df, part_bytes=30_000).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256)"
    )
    assert to_sorted_tuples(deduplicated_df.collect()) == query_documents(
        docs_df, SUBSTRING_DEDUP
    )


def test_reports_removed_spans_and_handles_duplicate_and_null_ids(documents):
    rows = [
        (2, "x a  b c y b c d"),
        (1, "a b c d"),
        (1, "a b c d"),
        (1, ""),
        (None, "x a b"),
        (3, None),
    ]
    assert sorted(
        deduplicate_substrings(documents(rows), window_words=3).collect()
    ) == [
        (1, 4, 0, "a b c d", []),
        (2, 8, 6, "x y", [(1, 3), (5, 3)]),
        (3, 0, 0, "", []),
    ]


def test_empty_input_returns_no_rows(documents):
    assert deduplicate_substrings(documents([])).collect() == []
