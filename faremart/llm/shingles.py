"""Compute exact word shingle counts for a corpus and reduce each document to the shingles it shares with others.

Shingles that occur in exactly the same documents are interchangeable in every comparison. They are merged into one
*token*, weighted by the number of shingles, so a duplicated passage needs one token regardless of its length.

Each task pre-aggregates locally: a *clique* is the set of documents in one input chunk that contain a shingle. Each
shingle is therefore shuffled once per chunk, even if it occurs in a third of the corpus. A token's id is the sum of
its clique ids.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faremart.llm import arrays
from faremart.llm.corpus import (
    group_by_sized,
    deduplicate_by_key,
    estimate_num_partitions,
)
from faremart.llm.words import LOWER_CASE, Words
from faremart.sources.scratch import materialize

# Target bytes of input text per shingle-counting partition.
_PART_BYTES = 4 * 1024 * 1024

_LONGS = pa.list_(pa.int64())
_INTS = pa.list_(pa.int32())
_DOCUMENT = pa.struct(
    {"doc_id": pa.int64(), "size": pa.int64(), "fingerprint": _LONGS, "cliques": _LONGS}
)

# In both schemas, a row populates either ``document`` or the columns after it, so one pass over the texts yields both.
_SENT = pa.schema(
    {
        "part": pa.int64(),
        "document": _DOCUMENT,
        "origin": pa.int64(),
        "shingles": _LONGS,
        "cliques": _INTS,
        "holders": _INTS,
    }
)
_COUNTED = pa.schema(
    {
        "document": _DOCUMENT,
        **dict.fromkeys(("clique", "token", "frequency", "weight"), pa.int64()),
    }
)


def build_shingle_sets(docs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return the shingle sets (``doc_id``, ``size``, a 128-bit ``fingerprint``, ``cliques``) and the shared tokens.

    The tokens DataFrame has one row per ``token`` and ``clique``, with the token's ``weight`` and its document
    ``frequency``, which is at least two.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    parts = estimate_num_partitions(docs, "text", _PART_BYTES)
    # Sort so that a retried task produces the same chunks and clique ids.
    partitioned = docs.sortWithinPartitions("doc_id").mapInArrow(
        lambda batches: _partition_shingles(batches, width, parts),
        from_arrow_schema(_SENT),
    )
    counted = materialize(
        group_by_sized(partitioned, parts * _PART_BYTES, "part").applyInArrow(
            _count, from_arrow_schema(_COUNTED)
        )
    )
    tokens = counted.where("token IS NOT NULL").groupBy("clique", "token", "frequency")
    return counted.where("document IS NOT NULL").select("document.*"), tokens.agg(
        F.sum("weight").alias("weight")
    )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles and its index, sorted by shingle. Short texts are padded to one shingle."""
    words = Words(texts, LOWER_CASE)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = arrays.lengths_to_offsets(counts + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.expand_ranges(starts[:-1], words.counts)] = words.hashes()
    shingles = arrays.mix64(
        arrays.rolling_hashes(padded, width)[arrays.expand_ranges(starts[:-1], counts)]
    )

    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    doc_indices = np.repeat(np.arange(len(texts)), counts)[order]
    run_starts, _ = arrays.find_runs(shingles, doc_indices)
    return shingles[run_starts], doc_indices[run_starts]


def _compute_clique_ids(
    chunk_ids: np.ndarray, clique_indices: np.ndarray
) -> np.ndarray:
    return arrays.mix64(arrays.mix64(chunk_ids) + clique_indices.astype(np.uint64))


def _partition_shingles(
    batches: Iterable[pa.RecordBatch], width: int, parts: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches):
        doc_ids = np.asarray(chunk["doc_id"])
        shingles, doc_indices = _distinct_shingles(chunk["text"], width)
        starts, doc_freqs = arrays.find_runs(shingles)
        signatures = arrays.segment_sums(
            arrays.mix64(doc_indices), arrays.lengths_to_offsets(doc_freqs)
        )
        _, representatives, clique_indices = np.unique(
            signatures, return_index=True, return_inverse=True
        )

        members = doc_indices[
            arrays.expand_ranges(starts[representatives], doc_freqs[representatives])
        ]
        clique_ids = np.repeat(
            _compute_clique_ids(doc_ids[:1], np.arange(len(representatives))),
            doc_freqs[representatives],
        )
        member_offsets = arrays.lengths_to_offsets(
            np.bincount(members, minlength=len(doc_ids))
        )
        fingerprints = np.zeros((2, len(doc_ids)), np.uint64)
        np.add.at(fingerprints[0], doc_indices, shingles)
        np.add.at(fingerprints[1], doc_indices, arrays.mix64(shingles))
        fields = (
            doc_ids,
            np.bincount(doc_indices, minlength=len(doc_ids)),
            arrays.to_list_array(
                2 * np.arange(len(doc_ids) + 1), fingerprints.T.ravel()
            ),
            arrays.to_list_array(member_offsets, clique_ids[np.argsort(members)]),
        )
        documents = {
            "part": (arrays.mix64(doc_ids) % parts).view(np.int64),
            "document": pa.StructArray.from_arrays(fields, type=_DOCUMENT),
        }
        yield from arrays.conform_to_schema(pa.table(documents), _SENT).to_batches()

        # Sorting by clique makes the two metadata columns highly compressible.
        order = np.argsort(clique_indices, kind="stable")
        unique_shingles = shingles[starts[order]]
        metadata = {
            "cliques": clique_indices[order].astype(np.int32),
            "holders": doc_freqs[order].astype(np.int32),
        }
        yield from arrays.conform_to_schema(
            arrays.parcels(
                unique_shingles % parts,
                doc_ids[0],
                shingles=unique_shingles,
                **metadata
            ),
            _SENT,
        ).to_batches()


def _count(part: pa.Table) -> pa.Table:
    shingles = arrays.flatten_lists(part["shingles"])
    order = np.argsort(shingles)
    _, run_lengths = arrays.find_runs(shingles[order])
    doc_freqs = arrays.segment_sums(
        arrays.flatten_lists(part["holders"])[order],
        arrays.lengths_to_offsets(run_lengths),
    )
    is_shared = doc_freqs > 1
    order = order[np.repeat(is_shared, run_lengths)]
    run_lengths = run_lengths[is_shared]

    chunk_ids = np.repeat(
        np.asarray(part["origin"].fill_null(0)), arrays.list_lengths(part["shingles"])
    )
    clique_ids = _compute_clique_ids(
        chunk_ids[order], arrays.flatten_lists(part["cliques"])[order]
    ).view(np.int64)
    token_columns = {
        "clique": clique_ids,
        "token": np.repeat(
            arrays.segment_sums(clique_ids, arrays.lengths_to_offsets(run_lengths)),
            run_lengths,
        ),
        "frequency": np.repeat(doc_freqs[is_shared], run_lengths),
    }
    tokens = (
        pa.table(token_columns)
        .group_by(list(token_columns), use_threads=False)
        .aggregate([([], "count_all")])
    )
    tables = (
        part.select(["document"]).drop_null(),
        tokens.rename_columns({"count_all": "weight"}),
    )
    return pa.concat_tables(
        arrays.conform_to_schema(table, _COUNTED) for table in tables
    )
