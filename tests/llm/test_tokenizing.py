import hashlib
import os
import random
import struct
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faremart.errors import BadParameter
from faremart.llm.byte_pairs import (
    encode,
    load_encoding,
    merge_chunk_tokens,
    token_byte_lengths,
)
from faremart.llm.corpus import read_corpus
from faremart.llm.queries import bpe_round_trip
from faremart.llm.tokenizing import CorpusTokenizer
from tests.llm.texts import generate_text

TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
ENCODING = load_encoding(TOKENIZER_PATH)
TOKEN_SIZES = token_byte_lengths(ENCODING)
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85  　'sé1.\0",
    "  ",
    "ll",
    " the",
    "ing",
    "漢字",
    "😀",
    "<|endoftext|>",
    "…",
]


def plain_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=30, max_size=150).map("".join),
    st.sets(st.integers(0, 300)),
)
def test_merged_chunk_tokens_match_full_text_for_any_boundaries(text, boundaries):
    boundaries = sorted(
        {0, len(text), *(offset for offset in boundaries if offset < len(text))}
    )
    chunk_tokens = [
        encode(ENCODING, text[start:end].encode())
        for start, end in pairwise(boundaries)
    ]
    assert merge_chunk_tokens(
        ENCODING, TOKEN_SIZES, text.encode(), chunk_tokens
    ).tolist() == plain_ids(text)


def test_encodes_very_long_whitespace_run():
    text = "\n" * 1_100_001 + "x"
    assert encode(ENCODING, text.encode()).tolist() == plain_ids(text)


def test_reuses_shared_chunks_and_round_trips_texts(spark, documents):
    rng = random.Random(1)
    passage = "".join(rng.choices(TEXT_FRAGMENTS, k=600))
    texts = [
        f"{generate_text(rng, count)}{passage}{generate_text(rng, 5)}"
        for count in range(20)
    ]
    texts += [
        None,
        "",
        "a" * 50_000,
        "a" * 50_000,
        "漢字" * 3000,
        generate_text(rng, 30_000, 10**9),
    ]
    tokenizer = CorpusTokenizer(spark, TOKENIZER_PATH, chunk_bytes=64)
    encoded_df = tokenizer.encode(
        documents([*enumerate(texts), (0, texts[0]), (1, None), (None, "lost")])
    )
    rows = (
        encoded_df.withColumn("text", tokenizer.decode("token_ids"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in rows] == list(map(plain_ids, texts))
    assert [row.text for row in rows] == [text or "" for text in texts]
    assert all(row.reused_bytes > len(passage) for row in rows[:20])


def test_decoding_invalid_utf8_matches_reference_tokenizer(spark):
    sequences = [plain_ids("😀")[:1] + plain_ids("a"), [50256], []]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, None]], "ids array<int>"
    ).coalesce(1)
    decoded = [
        row[0]
        for row in ids_df.select(
            CorpusTokenizer(spark, TOKENIZER_PATH).decode("ids")
        ).collect()
    ]
    assert decoded == [
        *(LIBRARY.decode(ids, skip_special_tokens=False) for ids in sequences),
        None,
    ]


def test_sample_digests_match_reference_tokenizer(spark, sample_dir):
    def compute_digests(doc_id, text):
        ids = plain_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    docs = (
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert {row[:4] for row in bpe_round_trip(spark, sample_dir).collect()} == {
        compute_digests(*doc) for doc in docs
    }


def test_empty_input_returns_no_rows_and_unsupported_tokenizer_is_rejected(
    spark, documents
):
    assert CorpusTokenizer(spark, TOKENIZER_PATH).encode(documents([])).collect() == []
    with pytest.raises(BadParameter):
        load_encoding(TOKENIZER_PATH.replace("byte_bpe_50k", "word_bpe_49k"))


@pytest.mark.parametrize("adaptive", [False, True])
def test_texts_are_shuffled_once_regardless_of_shared_chunks(
    spark, sample_dir, configure, capsys, adaptive
):
    configure("spark.sql.adaptive.enabled", adaptive)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    encoded_df = bpe_round_trip(spark, sample_dir)
    assert sum(row.reused_bytes for row in encoded_df.collect()) > 0
    encoded_df.explain()
    plan, _, _ = capsys.readouterr().out.partition("== Initial Plan ==")
    shuffles = [node for node in plan.splitlines() if "REPARTITION_BY_COL" in node]
    assert (
        sorted("ReusedExchange" in node for node in shuffles) == [False, True]
        and "Broadcast" not in plan
    )
