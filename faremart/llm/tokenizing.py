"""BPE encoding and decoding, with duplicated text encoded only once.

Content-defined chunking with a rolling hash splits a passage the same way wherever it occurs. Each chunk that occurs
more than once in the corpus is encoded once. For each document, those token ids are reused, the gaps between them
are encoded, and the chunk boundaries are repaired. The result is identical to encoding the full text.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, count, expr

from faremart.errors import BadParameter
from faremart.llm import arrays
from faremart.llm.byte_pairs import (
    decode,
    encode,
    load_encoding,
    merge_chunk_tokens,
    token_byte_lengths,
)
from faremart.llm.corpus import deduplicate_by_key
from faremart.sources.scratch import materialize

_ROLLING_WINDOW_BYTES = 16
_BYTE_HASHES = arrays.mix64(np.arange(256)).astype(np.uint32)


class CorpusTokenizer:
    """Encodes and decodes with a byte-level BPE ``tokenizer.json``, which only needs to exist on the driver.

    ``chunk_bytes`` is the approximate chunk size. Smaller chunks give more reuse but more boundaries to repair;
    the token ids are the same.
    """

    def __init__(self, spark: SparkSession, path: str, chunk_bytes: int = 1024):
        if chunk_bytes < 2:
            raise BadParameter("chunk_bytes must be at least 2")
        encoding = load_encoding(path)
        self._vocabulary = spark.sparkContext.broadcast(
            (encoding, token_byte_lengths(encoding))
        )
        self._chunk_bytes = chunk_bytes

    def encode(self, docs: DataFrame, digests: bool = False) -> DataFrame:
        """Tokenize each ``text`` and return ``doc_id``, ``token_ids`` and ``reused_bytes`` (bytes in shared chunks).

        ``digests`` adds checksums for downstream verification: ``ids_sha256``, over the ids as little-endian 32-bit
        integers, and ``decoded_sha256``, over the decoded text.

        A null or empty text has no tokens. Special tokens are not added, but are recognized in the text. Rows with
        a null id are dropped, and only the greatest text is kept for a duplicate id. Other columns are
        ignored.
        """
        vocabulary = self._vocabulary
        chunk_bytes = self._chunk_bytes
        docs = deduplicate_by_key(docs, "doc_id", "text").selectExpr(
            "doc_id", "binary(coalesce(text, '')) AS text"
        )
        schema = "doc_id bigint, start int, size int, digest binary"
        chunks = materialize(
            docs.mapInArrow(
                lambda batches: _split_into_chunks(batches, chunk_bytes), schema
            )
        )

        # Compress texts before the shuffle, which makes it a third smaller than with Spark's own codec. With a
        # non-nullable id, neither join pushes a null filter below that shuffle, so both reuse the same exchange.
        compressed_docs = docs.mapInArrow(
            _compress_texts, "doc_id bigint NOT NULL, text binary"
        ).repartition("doc_id")

        chunk_stats = chunks.groupBy("digest").agg(
            count("*").alias("uses"), expr("min((doc_id, start, size)) AS at")
        )
        source_chunks = chunk_stats.filter("uses > 1").groupBy("at.doc_id")
        source_chunks = source_chunks.agg(
            expr("collect_list(struct(digest, at.start, at.size)) AS wanted")
        )
        encoded_chunks = compressed_docs.join(source_chunks, "doc_id").mapInArrow(
            lambda batches: _encode_chunks(batches, vocabulary),
            "digest binary, ids binary",
        )
        reused_chunks = chunks.join(encoded_chunks, "digest").groupBy("doc_id")
        reused_chunks = reused_chunks.agg(
            expr("collect_list(struct(start, size, ids)) AS reused")
        )

        joined = compressed_docs.join(reused_chunks, "doc_id", "left")
        schema = "doc_id bigint, token_ids array<int>, reused_bytes bigint"
        if not digests:
            return joined.mapInArrow(
                lambda batches: _assemble_token_ids(batches, vocabulary), schema
            )
        schema += ", ids_sha256 string, decoded_sha256 string"
        return joined.mapInArrow(
            lambda batches: _with_digests(
                _assemble_token_ids(batches, vocabulary), vocabulary
            ),
            schema,
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. Invalid UTF-8 becomes U+FFFD, and null stays null."""
        vocabulary = self._vocabulary

        def decoded(id_lists: pa.Array) -> pa.Array:
            encoding, _ = vocabulary.value
            texts = (
                None if ids is None else decode(encoding, ids)
                for ids in np.asarray(id_lists)
            )
            return pa.array(texts, pa.string(), size=len(id_lists))

        return arrow_udf(decoded, "string")(token_ids)


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into content-defined chunks, skipping those too short to be worth reusing."""
    for batch in arrays.split_batches(batches):
        text_bytes = b"".join(batch["text"].to_pylist())
        data = np.frombuffer(text_bytes, np.uint8)
        offsets = arrays.lengths_to_offsets(arrays.byte_lengths(batch["text"]))
        window_hashes = arrays.rolling_hashes(
            _BYTE_HASHES.take(data[:-1]), _ROLLING_WINDOW_BYTES
        )
        boundaries = (
            np.flatnonzero(window_hashes < 2**32 // chunk_bytes) + _ROLLING_WINDOW_BYTES
        )
        in_one_text = (
            boundaries - offsets[offsets.searchsorted(boundaries, "right") - 1]
            >= _ROLLING_WINDOW_BYTES
        )
        is_char_boundary = data[boundaries] & 0xC0 != 0x80
        boundaries = np.union1d(boundaries[in_one_text & is_char_boundary], offsets)

        exceeds_min_size = np.diff(boundaries) > chunk_bytes // 8
        starts, ends = (
            boundaries[:-1][exceeds_min_size],
            boundaries[1:][exceeds_min_size],
        )
        doc_indices = offsets.searchsorted(starts, "right") - 1
        digests = [
            xxhash.xxh3_128_digest(text_bytes[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": pa.array(starts - offsets[doc_indices], pa.int32()),
                "size": pa.array(ends - starts, pa.int32()),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _encode_chunks(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    encoding, token_lengths = vocabulary.value
    decompress = zstandard.ZstdDecompressor().decompress
    id_dtype = np.min_scalar_type(len(token_lengths))
    for batch in arrays.split_batches(batches):
        digests, ids = [], []
        for text, chunks in zip(
            map(decompress, batch["text"].to_pylist()),
            batch["wanted"].to_pylist(),
            strict=True,
        ):
            for chunk in chunks:
                digests.append(chunk["digest"])
                content = text[chunk["start"] : chunk["start"] + chunk["size"]]
                ids.append(encode(encoding, content).astype(id_dtype).tobytes())
        yield pa.record_batch(
            {
                "digest": pa.array(digests, pa.binary()),
                "ids": pa.array(ids, pa.binary()),
            }
        )


def _compress_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor().compress
    for batch in arrays.split_batches(batches):
        texts = pa.array(map(compress, batch["text"].to_pylist()), pa.binary())
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})


def _assemble_token_ids(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    encoding, token_lengths = vocabulary.value
    decompress = zstandard.ZstdDecompressor().decompress
    id_dtype = np.min_scalar_type(len(token_lengths))

    def encode_document(text: bytes, chunks: list[dict]) -> np.ndarray:
        if not chunks:
            return encode(encoding, text)
        ids_by_start = {
            chunk["start"]: np.frombuffer(chunk["ids"], id_dtype) for chunk in chunks
        }
        boundaries = sorted(
            {
                0,
                len(text),
                *ids_by_start,
                *(chunk["start"] + chunk["size"] for chunk in chunks),
            }
        )
        chunk_tokens = [
            (
                ids_by_start[start]
                if start in ids_by_start
                else encode(encoding, text[start:end])
            )
            for start, end in pairwise(boundaries)
        ]
        return merge_chunk_tokens(encoding, token_lengths, text, chunk_tokens)

    for batch in arrays.split_batches(batches):
        reused_chunks = [chunks or [] for chunks in batch["reused"].to_pylist()]
        id_lists = list(
            map(
                encode_document,
                map(decompress, batch["text"].to_pylist()),
                reused_chunks,
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": arrays.to_list_array(
                    arrays.lengths_to_offsets([len(ids) for ids in id_lists]),
                    np.concatenate(id_lists),
                ),
                "reused_bytes": [
                    sum(chunk["size"] for chunk in chunks) for chunks in reused_chunks
                ],
            }
        )


def _with_digests(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    encoding, _ = vocabulary.value
    for batch in batches:
        id_lists = np.asarray(batch["token_ids"])
        id_digests = pa.array(
            [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in id_lists]
        )
        text_digests = pa.array(
            [hashlib.sha256(decode(encoding, ids)).hexdigest() for ids in id_lists]
        )
        yield batch.append_column("ids_sha256", id_digests).append_column(
            "decoded_sha256", text_digests
        )
