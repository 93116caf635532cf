"""The personal data and the junk here are made up for the tests."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from faremart.llm.corpus import read_corpus
from faremart.sources.scratch import materialize


def test_applies_each_stage_and_handles_edge_case_rows(spark, training_dir, documents):
    sample_df, labels_df, benchmark_df = (
        read_corpus(spark, training_dir, t)
        for t in ("documents", "labels", "benchmark")
    )
    high_quality_df = sample_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND lang = 'en' AND NOT text RLIKE '[0-9]'"
    )
    vocabulary = " ".join(sorted(row.text for row in high_quality_df.collect())).split()
    rng = random.Random(1)
    clean_text, pii_text, leak_text, long_text = (
        " ".join(rng.choices(vocabulary, k=count)) for count in (300, 300, 300, 9000)
    )
    docs_df = documents(
        [
            *[(1, clean_text)] * 2,
            (2, f"{clean_text} again"),
            (3, clean_text.replace(" ", " | ")),
            (4, f"{leak_text} {benchmark_df.first().text}"),
            (5, f"{pii_text} 4111111111111111"),
            (6, None),
            (7, ""),
            (8, long_text),
            (None, leak_text),
        ]
    )
    columns, doc_ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, training_dir))
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 4, 5, 6, 7, 8],
        [1, 4, 5, 6, 7, 8],
        *[[1, 5, 6, 7, 8]] * 3,
    ]

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    texts = {row.doc_id: tokenizer.decode(row.token_ids) for row in docs_df.collect()}
    assert (texts[1], texts[6], texts[8], texts[5][:-15]) == (
        clean_text,
        "",
        long_text,
        f"{pii_text} 4",
    )
    assert "4111111111111111" not in texts[5]


def test_empty_input_returns_no_rows(spark, corpus_table, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        corpus_table(name, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
