"""Score document quality with a weighted k-nearest-neighbours classifier over latent semantic analysis (LSA) vectors.

Each text is a bag of hashed terms: its words and their *word shapes*, which encode case, punctuation, length and
repetition. Terms are weighted by TF-IDF and projected onto the top singular vectors of the training examples.
"""

import string
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, xxhash64

from faremart.errors import BadParameter
from faremart.llm import arrays
from faremart.llm.corpus import deduplicate_by_key
from faremart.llm.words import Words

_NUM_WORD_TERMS = 512
_NUM_SHAPE_TERMS = 512
_NUM_TERMS = _NUM_WORD_TERMS + _NUM_SHAPE_TERMS

# Byte classes for word shapes: uppercase letters, lowercase letters, digits and non-ASCII bytes each form one class.
_BYTE_CLASSES = np.arange(256).clip(max=128)
for _alike in (string.ascii_uppercase, string.ascii_lowercase, string.digits):
    _BYTE_CLASSES[list(_alike.encode())] = ord(_alike[0])

# Weight votes by cosine similarity to this power, so two close examples of a rare kind outweigh many distant ones.
_SHARPNESS = 8
# Number of cosine similarities held in memory at a time.
_BLOCK_PRODUCTS = 2**19
# Number of training examples decompressed at a time while fitting.
_BLOCK_EXAMPLES = 512


class QualityClassifier:
    """A k-NN classifier trained on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    The model is fitted on at most ``max_examples`` documents, sampled by a hash of their id, and then broadcast.
    Invalid labels and rows with a null id are ignored. Duplicate ids use their mean label and their maximum text.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8192,
        dimensions: int = 32,
        neighbours: int = 15,
    ):
        if min(max_examples, dimensions, neighbours) < 1:
            raise BadParameter(
                "max_examples, dimensions and neighbours must be positive"
            )
        docs = deduplicate_by_key(docs, "doc_id", "text")
        labels = (
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(avg("quality").alias("quality"))
        )
        sampled_labels = (
            labels.join(docs, "doc_id", "left_semi")
            .orderBy(xxhash64("doc_id"))
            .limit(max_examples)
        )
        terms = arrow_udf(_pack_term_counts, "binary")("text").alias("terms")
        examples = (
            docs.join(broadcast(sampled_labels), "doc_id")
            .select("doc_id", "quality", terms)
            .toArrow()
        )
        self._model = docs.sparkSession.sparkContext.broadcast(
            _fit(examples.sort_by("doc_id"), dimensions, neighbours)
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1: the mean label of the nearest neighbours, weighted by cosine similarity.

        The score depends only on the text. All ties for the k-th neighbour are included. A text with no similar
        example, such as a null or blank one, gets the mean of all labels. With no examples, every text scores 1.
        """
        model = self._model

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            _predict_knn_scores(model.value, counts)
                            for counts in _count_terms(texts)
                        ),
                    ]
                )
            )

        return arrow_udf(score_batch, "double")(text)


def _count_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a document-term count matrix for each size-bounded batch of texts."""
    for rows in arrays.slice_by_size(arrays.byte_lengths(texts) + _NUM_TERMS):
        words = Words(texts[rows])
        hashes = words.hashes()
        doc_indices = words.owners()
        bigrams = arrays.rolling_hashes(hashes, 2) + arrays.mix64(
            doc_indices[1:] + doc_indices[:-1]
        )
        order = np.argsort(bigrams)
        _, occurrences = arrays.find_runs(bigrams[order])
        # Bit flags: 2 if the word ends a bigram that repeats within its text, plus 1 if it equals the previous word.
        repeat_flags = np.zeros(len(words), int)
        repeat_flags[1:][order] = 2 * np.repeat(occurrences > 1, occurrences)
        repeat_flags[1:] += (hashes[1:] == hashes[:-1]) & (
            doc_indices[1:] == doc_indices[:-1]
        )

        first_class = _BYTE_CLASSES[words.data[words.starts]]
        last_class = _BYTE_CLASSES[words.data[words.starts + words.lengths - 1]]
        shapes = arrays.mix64(
            first_class << 16
            | last_class << 8
            | np.minimum(words.lengths // 4, 4) << 2
            | repeat_flags
        )
        terms = (
            np.stack(
                [hashes % _NUM_WORD_TERMS, shapes % _NUM_SHAPE_TERMS + _NUM_WORD_TERMS]
            ).view(np.int64)
            + doc_indices * _NUM_TERMS
        )
        yield np.bincount(
            terms.ravel(), minlength=len(words.counts) * _NUM_TERMS
        ).reshape(-1, _NUM_TERMS).astype(np.int32)


def _pack_term_counts(texts: pa.Array) -> pa.Array:
    """Return each text's term counts, compressed because they are sparse."""
    compress = zstandard.ZstdCompressor().compress
    return pa.array(
        [compress(row.tobytes()) for counts in _count_terms(texts) for row in counts],
        pa.binary(),
    )


def _unpack_term_counts(packed: pa.ChunkedArray) -> Iterator[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    for start in range(0, len(packed), _BLOCK_EXAMPLES):
        rows = map(decompress, packed.slice(start, _BLOCK_EXAMPLES).to_pylist())
        yield np.frombuffer(b"".join(rows), np.int32).reshape(-1, _NUM_TERMS)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(min=1e-12)[:, None]
    return vectors


def _fit(examples: pa.Table, dimensions: int, neighbours: int) -> SimpleNamespace:
    terms = examples["terms"]
    labels = np.asarray(examples["quality"])
    doc_freqs = sum(
        (np.count_nonzero(counts, axis=0) for counts in _unpack_term_counts(terms)),
        np.zeros(_NUM_TERMS),
    )
    idf = 1 + np.log((1 + len(labels)) / (1 + doc_freqs))

    def iter_tfidf_blocks() -> Iterator[np.ndarray]:
        return (
            _l2_normalize(np.sqrt(counts) * idf)
            for counts in _unpack_term_counts(terms)
        )

    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(
            (block.T @ block for block in iter_tfidf_blocks()),
            np.zeros((_NUM_TERMS, _NUM_TERMS)),
        )
    )
    eigenvectors = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
    latent_vectors = np.concatenate(
        [eigenvectors[:0], *(block @ eigenvectors for block in iter_tfidf_blocks())]
    )
    return SimpleNamespace(
        projection=idf[:, None] * eigenvectors,
        examples=_l2_normalize(latent_vectors),
        labels=labels,
        prior=labels.mean() if len(labels) else 1.0,
        neighbours=min(neighbours, len(labels)),
    )


def _predict_knn_scores(model: SimpleNamespace, counts: np.ndarray) -> np.ndarray:
    vectors = _l2_normalize(np.sqrt(counts) @ model.projection)
    scores = np.full(len(vectors), model.prior)
    for block in (
        arrays.slice_by_size(np.full(len(vectors), len(model.labels)), _BLOCK_PRODUCTS)
        if model.neighbours
        else ()
    ):
        similarities = vectors[block] @ model.examples.T
        # The tolerance prevents floating-point error from breaking ties between equally similar examples.
        thresholds = (
            np.partition(similarities, -model.neighbours, axis=1)[
                :, [-model.neighbours]
            ]
            - 1e-12
        )
        doc_indices, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= thresholds.clip(min=1e-9)), len(model.labels)
        )
        weights = similarities[doc_indices, neighbour_indices] ** _SHARPNESS
        weighted_sums, total_weights = (
            np.bincount(doc_indices, values, len(similarities))
            for values in (weights * model.labels[neighbour_indices], weights)
        )
        np.divide(
            weighted_sums, total_weights, out=scores[block], where=total_weights > 0
        )
    return scores.round(12)
