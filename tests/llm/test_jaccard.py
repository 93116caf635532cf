import random
from itertools import combinations

import pytest

from faremart.errors import BadParameter
from faremart.llm import jaccard, shingles
from faremart.llm.components import find_connected_components
from faremart.llm.corpus import read_corpus
from faremart.llm.jaccard import JaccardJoin
from faremart.llm.queries import jaccard_components
from faremart.llm.queries_sql import JACCARD_COMPONENTS
from tests.comparing import to_sorted_tuples
from tests.llm.texts import query_documents, apply_random_edits, generate_text


def test_sample_components_match_brute_force(spark, sample_dir):
    expected = query_documents(
        read_corpus(spark, sample_dir, "documents"), JACCARD_COMPONENTS
    )
    assert to_sorted_tuples(jaccard_components(spark, sample_dir).collect()) == expected


def test_clusters_chains_and_edge_cases_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(shingles, "_PART_BYTES", 50_000)
    monkeypatch.setattr(jaccard, "_TILE", 16)
    rng = random.Random(1)
    base_text = generate_text(rng, 100)
    long_text = generate_text(rng, 30_000)
    chain = [generate_text(rng, 80)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = (
        [apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(120)]
        + chain
        + [long_text, f"{long_text} more"]
    )
    texts += [
        None,
        None,
        "",
        " \t\n",
        "a b",
        "A\tB",
        "a b c",
        "É b",
        "é b",
        "a a a a a",
        "a a a a a a a",
        "a b",
    ]
    rng.shuffle(texts)
    docs_df = documents(enumerate(texts, -20))
    assert to_sorted_tuples(
        JaccardJoin(docs_df).components().collect()
    ) == query_documents(docs_df, JACCARD_COMPONENTS)


def test_finds_all_pairs_at_custom_threshold_with_extended_prefixes(documents):
    rng = random.Random(2)
    token_sets = list(
        {
            frozenset(generate_text(rng, rng.randrange(3, 14), vocabulary=22).split())
            for _ in range(150)
        }
    )
    join = JaccardJoin(
        documents(
            (doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(token_sets)
        ),
        0.5,
        shingle_words=1,
    )
    pairs = combinations(enumerate(token_sets), 2)
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in pairs
        if 2 * len(a & b) >= len(a | b)
    ]
    assert to_sorted_tuples(join.links().collect()) == to_sorted_tuples(expected)
    required_matches = {
        row[0] for row in join._profiles.selectExpr("ceil(size / 2) - suffix").collect()
    }
    assert min(required_matches) >= 1 and len(required_matches) > 2


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(documents):
    four_shingles = "a b c d e f g h"
    five_shingles = "a b c d e f g h i"
    six_shingles = "z y a b c d e f g h"
    rows = [
        (1, four_shingles),
        (2, five_shingles),
        (2, five_shingles),
        (2, None),
        (3, six_shingles),
        (None, five_shingles),
    ]
    assert to_sorted_tuples(JaccardJoin(documents(rows)).components().collect()) == [
        (1, 4, 1),
        (2, 5, 1),
        (3, 6, 3),
    ]


def test_handles_empty_input_and_rejects_zero_threshold(documents):
    assert JaccardJoin(documents([])).components().collect() == []
    with pytest.raises(BadParameter):
        JaccardJoin(documents([]), threshold=0)


def test_finds_connected_components_of_shuffled_chain(spark):
    nodes = random.Random(3).sample(range(10, 40), 30)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (2, 1), (1, 2), (5, 5)], "a bigint, b bigint"
    )
    assert dict(find_connected_components(edges_df).collect()) == {
        2: 1,
        **dict.fromkeys(range(11, 40), 10),
    }
