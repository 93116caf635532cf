import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faremart.llm.corpus import read_corpus
from faremart.llm.decontamination import find_closest_passage, drop_leaks, find_leaks
from faremart.llm.queries import benchmark_contamination
from tests.comparing import to_sorted_tuples
from tests.llm.texts import apply_random_edits, generate_text, words


def reference_closest_match(item, text):
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (word != item_word))
            )
    return min(row), row.index(min(row))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
)
def test_edit_distance_matches_dynamic_programming_reference(item, text):
    assert find_closest_passage(item, text) == reference_closest_match(item, text)


def test_edited_items_meet_target_recall_without_false_positives(
    corpus_table, documents
):
    rng = random.Random(1)
    items = [generate_text(rng, length, vocabulary=300) for length in range(14, 74)]
    injected = [(i % 60, len(items[i % 60].split()) * 15 // 100) for i in range(900)]
    texts = [
        f"{generate_text(rng, rng.randrange(40), 300)} {apply_random_edits(rng, items[item_id], max_edits + 4 * (n >= 600))} {generate_text(rng, 9, 300)}"
        for n, (item_id, max_edits) in enumerate(injected)
    ]
    distances = [
        reference_closest_match(items[item_id].split(), text.split())[0]
        for (item_id, _), text in zip(injected, texts)
    ]
    expected = {
        (n, item_id, distances[n])
        for n, (item_id, max_edits) in enumerate(injected)
        if distances[n] <= max_edits
    }
    leaks_df = find_leaks(
        documents(enumerate(texts)), corpus_table("benchmark", list(enumerate(items)))
    )
    actual = {row[:3] for row in leaks_df.collect()}
    assert (
        actual <= expected
        and len(actual) >= 0.97 * len(expected)
        and 600 <= len(expected) < 700
    )


@pytest.mark.parametrize("as_phrase", [False, True], ids=["scattered", "phrase"])
@pytest.mark.parametrize(
    ("removed", "added"),
    [(1, 0), (0, 1), (1, 1)],
    ids=["dropped", "inserted", "replaced"],
)
def test_each_edit_pattern_meets_target_recall(
    corpus_table, documents, removed, added, as_phrase
):
    rng, texts = random.Random(3), []
    items = [words(rng, length) for length in range(14, 64)]
    for doc_id in range(1000):
        edited = list(items[doc_id % 50])
        max_edits = len(edited) * 15 // 100
        start = rng.randrange(1, len(edited) - max_edits)
        positions = (
            [start + n * removed for n in range(max_edits)]
            if as_phrase
            else rng.sample(range(len(edited)), max_edits)
        )
        for position in sorted(positions, reverse=True):
            edited[position : position + removed] = [f"x{rng.randrange(10**6)}"] * added
        texts.append(
            " ".join(
                words(rng, rng.choice([0, 9])) + edited + words(rng, rng.choice([0, 9]))
            )
        )
    leaks_df = find_leaks(
        documents(enumerate(texts)),
        corpus_table("benchmark", list(enumerate(map(" ".join, items)))),
    )
    actual = {row[:2] for row in leaks_df.collect()}
    assert actual <= {(doc_id, doc_id % 50) for doc_id in range(1000)}
    assert len(actual) >= 990


def test_long_items_are_verified_in_full(corpus_table, documents):
    rng = random.Random(2)
    item = generate_text(rng, 5000)
    texts = [apply_random_edits(rng, item, 700), item[: len(item) // 2], "la " * 20_000]
    leaks_df = find_leaks(
        documents(enumerate(texts)),
        corpus_table("benchmark", [(1, item), (2, "la " * 10_000)]),
    )
    assert sorted(row[:2] for row in leaks_df.collect()) == [(0, 1), (2, 2)]


def test_handles_edge_case_rows_and_multiple_blocks(corpus_table, documents):
    item = "Wie heißt der größte Fluss Österreichs, in Metern gemessen?"
    filler = "la " * 100_000
    items = [
        (1, item),
        (1, item),
        (None, "lone"),
        (2, None),
        (3, "?!"),
        (4, "a b c d e f g h"),
    ]
    rows = [
        (1, f"{filler}WIE heißt der größte\nFluss österreichs in Metern gemessen"),
        (None, "lone"),
        (2, None),
    ]
    docs_df = documents(
        [
            *rows,
            (3, ""),
            (4, "a b c d"),
            (4, "e f g h"),
            (5, "lone lone"),
            (5, "clean"),
            (None, "clean"),
        ]
    )
    benchmark_df = corpus_table("benchmark", items)
    expected_leaks = [(1, 1, 0, 100_000, 9), (5, None, 0, 0, 1), (None, None, 0, 0, 1)]
    assert (
        to_sorted_tuples(find_leaks(docs_df, benchmark_df, block_bytes=40).collect())
        == expected_leaks
    )
    expected_clean = to_sorted_tuples(
        docs_df.filter("doc_id IN (2, 3, 4) OR text = 'clean'").collect()
    )
    for clean_df in (
        drop_leaks(docs_df, benchmark_df),
        drop_leaks(docs_df, benchmark_df, block_bytes=40),
    ):
        assert (
            clean_df.columns == docs_df.columns
            and to_sorted_tuples(clean_df.collect()) == expected_clean
        )
    assert drop_leaks(docs_df, corpus_table("benchmark", [])).count() == docs_df.count()
    assert drop_leaks(documents([]), benchmark_df, block_bytes=40).collect() == []
    assert find_leaks(docs_df, corpus_table("benchmark", [])).collect() == []
    assert find_leaks(documents([]), benchmark_df).collect() == []


def test_drop_leaks_uses_single_scan_without_shuffle(
    spark, sample_dir, configure, capsys
):
    configure("spark.sql.adaptive.enabled", False)
    drop_leaks(
        *(read_corpus(spark, sample_dir, name) for name in ("documents", "benchmark"))
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )


def test_finds_all_exact_matches_in_sample(spark, training_dir):
    docs, items = (
        read_corpus(spark, training_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    exact_match_ids = {
        doc.doc_id
        for doc in docs
        for item in items
        if item.text.lower() in doc.text.lower()
    }
    rows = benchmark_contamination(spark, training_dir).collect()
    assert len(rows) == len(docs) and exact_match_ids
    assert {
        row.doc_id for row in rows if row.contaminated and row.least_edits == 0
    } == exact_match_ids
