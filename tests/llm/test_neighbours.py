from math import inf, nan

import numpy as np
import pytest

from faremart.llm.corpus import read_corpus
from faremart.llm.multiprobe import BucketIndex, PStableLSH
from faremart.llm.neighbours import find_nearest_neighbours
from faremart.llm.queries import embedding_neighbours


def compute_recall(neighbours_df, vectors_df, k):
    """Return mean recall@k, asserting that each query has exact scores and ranks 1..k in descending score order."""
    matrix = np.array([row.embedding for row in vectors_df.orderBy("vec_id").collect()])
    recalls = []
    for query_id, rows in (
        neighbours_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        scores = matrix @ matrix[query_id]
        scores[query_id] = -inf
        assert (
            list(rows["rank"]) == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert list(rows.score) == pytest.approx(list(scores[rows.vec_id]), abs=1e-12)
        recalls.append(np.mean(rows.score >= np.sort(scores)[-k] - 1e-12))
    return np.mean(recalls)


def test_recall_on_sample(spark, training_dir):
    neighbours_df = embedding_neighbours(spark, training_dir)
    assert (
        compute_recall(
            neighbours_df, read_corpus(spark, training_dir, "embeddings"), 20
        )
        >= 0.9
    )
    assert neighbours_df.count() == 25 * 20


def test_recall_with_varying_norms_duplicates_and_multiple_blocks(corpus_table):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((1500, 16)) * rng.uniform(0.2, 3, (1500, 1))
    matrix[1000:] = matrix[0]
    vectors_df = corpus_table("embeddings", list(enumerate(matrix.tolist())))
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 4 = 0"),
        k=5,
        sample_size=400,
        block_values=16 * 300,
    )
    assert compute_recall(neighbours_df, vectors_df, 5) >= 0.9


def test_early_probes_find_near_vectors_and_exclude_distant_ones():
    rng = np.random.default_rng(2)
    query = rng.standard_normal(32)
    lsh = PStableLSH(32, width=2)
    vectors = np.vstack(
        [query + 0.15 * rng.standard_normal((200, 32)), rng.standard_normal((2000, 32))]
    )
    index = BucketIndex(lsh.buckets(vectors))
    probes = lsh.probes(query)
    initial_hits, extended_hits, tail_hits = (
        index.merged(subset) for subset in (probes[:24], probes[:2000], probes[-2000:])
    )
    assert (
        initial_hits[:200].mean() < 0.9 < extended_hits[:200].mean()
        and tail_hits[:200].mean() < 0.9
    )
    assert extended_hits[200:].mean() < 0.01


def test_handles_edge_case_vectors_and_ties(corpus_table):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0]),
    ]
    invalid_vectors = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0]]
    vectors_df = corpus_table(
        "embeddings", [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 4)]
    )
    queries_df = vectors_df.where("vec_id NOT IN (1, 2, 3)")
    assert sorted(find_nearest_neighbours(vectors_df, queries_df).collect()) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 1, -1),
    ]
    assert find_nearest_neighbours(queries_df, queries_df).collect() == []
    assert (
        find_nearest_neighbours(corpus_table("embeddings", []), queries_df).collect()
        == []
    )
