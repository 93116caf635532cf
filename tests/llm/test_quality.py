"""The junk texts here are made up for the tests."""

import random
import zlib
from types import SimpleNamespace

import numpy as np
import pytest

from faremart.llm.corpus import read_corpus
from faremart.llm.quality import QualityClassifier, _predict_knn_scores
from faremart.llm.queries import quality_scores
from tests.llm.texts import generate_text


def test_held_out_recall_is_high_for_both_classes(spark, training_dir):
    scores = quality_scores(spark, training_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    assert (
        list(scores.predicted) == list(scores.score >= 0.7)
        and scores.score.between(0, 1).all()
    )
    held_out = scores[scores.held_out].merge(
        read_corpus(spark, training_dir, "labels").toPandas()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flip_labels_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    read_corpus(spark, sample_dir, "labels").selectExpr(
        "doc_id", flip_labels_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(
        quality_scores(spark, sample_dir).collect()
    )


def test_blockwise_knn_scores_match_brute_force():
    rng = np.random.default_rng(1)
    examples = rng.random((3000, 6))
    labels = rng.integers(2, size=3000)
    counts = rng.integers(1, 50, size=(400, 6))
    examples /= np.linalg.norm(examples, axis=1, keepdims=True)
    model = SimpleNamespace(
        projection=np.eye(6), examples=examples, labels=labels, prior=0.5, neighbours=7
    )
    similarities = np.sqrt(counts / counts.sum(axis=1, keepdims=True)) @ examples.T
    expected = [
        np.average(labels[np.argsort(row)[-7:]], weights=np.sort(row)[-7:] ** 8)
        for row in similarities
    ]
    assert _predict_knn_scores(model, counts) == pytest.approx(expected)


def test_classifier_handles_edge_cases(corpus_table, documents):
    rng = random.Random(1)
    texts = [
        (
            generate_text(rng, 60)
            if doc_id % 4
            else generate_text(rng, 60).replace(" ", "$$$ ")
        )
        for doc_id in range(80)
    ]
    train_df = documents([*enumerate(texts), (1, texts[1]), (None, "lost"), (80, None)])
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)] + [
        (1, 1),
        (2, None),
        (80, 7),
        (None, 0),
        (99, 0),
    ]
    test_df = documents(
        (None, text)
        for text in [
            generate_text(rng, 50_000, 10**9),
            "a$$$ b1$$$ " + texts[0],
            None,
            "",
            " ",
        ]
    )

    def collect_scores(classifier, df=test_df):
        return [row[0] for row in df.select(classifier.score()).collect()]

    classifier = QualityClassifier(train_df, corpus_table("labels", labels))
    assert collect_scores(classifier) == [1, 0, 0.75, 0.75, 0.75]
    assert collect_scores(classifier, documents([])) == []
    assert (
        collect_scores(QualityClassifier(train_df, corpus_table("labels", [])))
        == [1] * 5
    )
    tied_classifier = QualityClassifier(
        documents((n, texts[0]) for n in range(4)),
        corpus_table("labels", labels),
        neighbours=1,
    )
    assert collect_scores(tied_classifier)[1] == 0.75
