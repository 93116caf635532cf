"""Tests that grouped text operators scale their shuffle partitions with corpus size."""

import random
import re

import pytest

from faremart.llm import corpus, neighbours, shingles
from faremart.llm.extraction import extract_text
from faremart.llm.queries_sql import SUBSTRING_DEDUP
from faremart.llm.substrings import deduplicate_substrings
from tests.comparing import to_sorted_tuples
from tests.llm.texts import query_documents, generate_text


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    monkeypatch.setattr(corpus, "TASK_BYTES", 4000)
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture(scope="module")
def texts():
    """Generate enough texts for five tasks, all ending with the same passage."""
    rng = random.Random(1)
    passage = generate_text(rng, 25)
    return [f"{generate_text(rng, 50)} {passage}" for _ in range(40)]


@pytest.mark.parametrize(
    ("corpus_bytes", "tasks"), [(0, 2), (8000, 2), (8001, 3), (40_000, 10)]
)
def test_partition_count_scales_with_corpus_size(spark, configure, corpus_bytes, tasks):
    configure("spark.sql.adaptive.enabled", False)
    counts_df = corpus.group_by_sized(
        spark.range(500).selectExpr("id % 200 AS part"), corpus_bytes, "part"
    ).count()
    assert len(set(counts_df.selectExpr("spark_partition_id()").collect())) == tasks


def test_substring_dedup_scales_partitions_and_shuffles_text_once(
    documents, texts, configure, capsys
):
    docs_df = documents(enumerate(texts))
    deduped_df = deduplicate_substrings(docs_df, part_bytes=2000).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256)"
    )
    assert to_sorted_tuples(deduped_df.collect()) == query_documents(
        docs_df, SUBSTRING_DEDUP
    )

    configure("spark.sql.adaptive.enabled", False)
    deduped_df.select("*").explain()
    plan = capsys.readouterr().out
    assert set(re.findall(r"hashpartitioning\(part#\w+, (\d+)\)", plan)) == {"5"}
    assert plan.count("Scan ExistingRDD") == 1


def test_shingle_counts_are_unchanged_with_more_partitions(
    documents, texts, monkeypatch
):
    monkeypatch.setattr(shingles, "_PART_BYTES", 2000)
    sets_df, tokens_df = shingles.build_shingle_sets(documents(enumerate(texts)), 5)
    assert to_sorted_tuples(
        sets_df.select("doc_id", "size").collect()
    ) == to_sorted_tuples((doc_id, 71) for doc_id in range(40))
    assert tokens_df.filter("frequency = 40").select("weight").distinct().collect() == [
        (21,)
    ]


def test_text_extraction_scales_partitions(corpus_table, texts):
    pages_df = corpus_table(
        "pages", [(i, f"//host{i}", f"<p>{text}") for i, text in enumerate(texts)]
    )
    rows = sorted(
        extract_text(pages_df)
        .selectExpr("page_id", "text", "spark_partition_id() AS task")
        .collect()
    )
    assert [row.text for row in rows] == texts
    assert len({row.task for row in rows}) == 5


def test_neighbour_search_scales_partitions(corpus_table, monkeypatch, capsys):
    rng = random.Random(1)
    vectors_df = corpus_table(
        "embeddings",
        [(vec_id, [rng.gauss() for _ in range(10)]) for vec_id in range(100)],
    )
    monkeypatch.setattr(neighbours, "materialize", lambda df: df)
    neighbours_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df, k=3, block_values=500
    )
    neighbours_df.explain()
    assert "4" in re.findall(
        r"hashpartitioning\(down#\w+, across#\w+, (\d+)\)", capsys.readouterr().out
    )
    assert neighbours_df.count() == 300
