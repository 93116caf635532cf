"""Exact substring deduplication: remove every later occurrence of a long passage, within and across documents.

The corpus is hash-partitioned once into partitions of bounded size. Later stages shuffle only hashes and positions:

1. Recompression assigns each window an anchor of high-level symbols. A window whose anchor occurs nowhere else in
   the corpus is unique, which rules out most of the text.
2. Windows with a shared anchor are verified by a fingerprint of all their words, and all but the first are removed.

A partition sends each key to its target partition only once, and resolves local duplicates in a dedicated group.
This avoids skew: even a passage that makes up a third of the corpus does not overload a single task.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from faremart.errors import BadParameter
from faremart.llm import arrays
from faremart.llm.corpus import (
    group_by_sized,
    deduplicate_by_key,
    estimate_num_partitions,
)
from faremart.llm.recompression import compute_anchors
from faremart.llm.words import Words

_MESSAGE_SCHEMA = "part bigint, origin bigint, starts binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, text string,"
    " removed array<struct<first_word: bigint, n_words: bigint>>"
)

# A shorter anchor length produces fewer anchors, but more chance matches.
_ANCHOR_WORDS = 5
# Fingerprints are routed by a second hash with this base, so their effective length grows with the partition count.
_ROUTING_BASE = 0xA0761D6478BD642F


def deduplicate_substrings(
    docs: DataFrame, window_words: int = 20, part_bytes: int = 4 * 1024 * 1024
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier in the input.

    Occurrences are ordered by ``doc_id``, then by position in the text. Words are split on ASCII whitespace and
    compared exactly. Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, the remaining words
    joined by single spaces as ``text``, and the ``removed`` spans, with zero-based word positions.

    A null text has no words, and a text shorter than a window keeps all of its words. Rows with a null id are
    dropped, and only the greatest text is kept for a duplicate id. Other columns are ignored.
    """
    if not 0 < window_words < 2**15:
        raise BadParameter("window_words must be from 1 to 32767")
    docs = deduplicate_by_key(docs, "doc_id", "text")
    parts = estimate_num_partitions(docs, "text", part_bytes)
    partitioned_docs = docs.withColumn("part", pmod(xxhash64("doc_id"), lit(parts)))

    def group_by_partition(df: DataFrame) -> GroupedData:
        return group_by_sized(df, parts * part_bytes, "part")

    def cogroup_with_docs(
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        return (
            group_by_partition(partitioned_docs.toDF(*partitioned_docs.columns))
            .cogroup(group_by_partition(responses))
            .applyInArrow(func, schema)
        )

    anchors = group_by_partition(partitioned_docs).applyInArrow(
        lambda partition: _emit_anchors(partition, window_words, parts),
        f"{_MESSAGE_SCHEMA}, windows binary, keys array<int>",
    )
    candidates = group_by_partition(anchors).applyInArrow(
        _find_shared_anchors, f"{_MESSAGE_SCHEMA}, windows binary"
    )
    fingerprints = cogroup_with_docs(
        candidates,
        lambda partition, responses: _fingerprint_candidates(
            partition, responses, window_words, parts
        ),
        f"{_MESSAGE_SCHEMA}, doc_ids binary, keys array<bigint>",
    )
    duplicates = group_by_partition(fingerprints).applyInArrow(
        _find_duplicate_windows, _MESSAGE_SCHEMA
    )
    return cogroup_with_docs(
        duplicates,
        lambda partition, responses: _remove_duplicate_spans(
            partition, responses, window_words
        ),
        _RESULT_SCHEMA,
    )


def _read_partition(partition: pa.Table) -> tuple[np.ndarray, Words]:
    """Return a partition's document ids and words, sorted by id so that word positions are stable across stages."""
    partition = partition.sort_by("doc_id")
    return np.asarray(partition["doc_id"]), Words(partition["text"])


def _build_requests(
    partition: pa.Table,
    target_partitions: np.ndarray,
    keys: np.ndarray,
    **columns: np.ndarray,
) -> pa.Table:
    """Route each key's first entry to its target partition, and all entries of duplicate keys to a local group."""
    origin = partition["part"][0].as_py()
    order = np.argsort(
        arrays.mix64(target_partitions) + keys.astype(np.uint64), kind="stable"
    )
    run_starts, run_lengths = arrays.find_runs(target_partitions[order], keys[order])
    first_indices = np.sort(order[run_starts])
    duplicate_indices = np.sort(order[np.repeat(run_lengths > 1, run_lengths)])
    indices = np.concatenate([first_indices, duplicate_indices])
    group_ids = np.concatenate(
        [
            target_partitions[first_indices].view(np.int64),
            np.full(len(duplicate_indices), -1 - origin),
        ]
    )
    entries = {
        name: values[indices] for name, values in {**columns, "keys": keys}.items()
    }
    return _pack_messages(group_ids, origin, **entries)


def _pack_messages(parts: np.ndarray, origin: int, **entries: np.ndarray) -> pa.Table:
    """Pack entries into messages. Entries are sorted by position, so every column except the keys compresses well."""
    messages = arrays.parcels(parts, origin, **entries)
    columns = dict(zip(messages.schema.names, messages.columns, strict=True))
    return pa.table(
        columns
        | {name: arrays.packed(columns[name]) for name in entries if name != "keys"}
    )


def _build_responses(group: pa.Table, indices: np.ndarray, *columns: str) -> pa.Table:
    """Route the entries at ``indices`` back to their source partitions."""
    indices = np.sort(indices)
    origins = np.repeat(np.asarray(group["origin"]), arrays.list_lengths(group["keys"]))
    entries = {name: arrays.unpack_lists(group[name])[indices] for name in columns}
    return _pack_messages(origins[indices], group["part"][0].as_py(), **entries)


def _emit_anchors(partition: pa.Table, window_words: int, parts: int) -> pa.Table:
    _, words = _read_partition(partition)
    anchor_hashes, starts, window_counts = compute_anchors(
        words.hashes(), words.window_starts(window_words), window_words, _ANCHOR_WORDS
    )
    target_partitions = (anchor_hashes >> np.uint64(32)) % parts
    keys = anchor_hashes.astype(np.int32)
    return _build_requests(
        partition, target_partitions, keys, starts=starts, windows=window_counts
    )


def _find_shared_anchors(group: pa.Table) -> pa.Table:
    keys = arrays.flatten_lists(group["keys"])
    order = np.argsort(keys)
    _, run_lengths = arrays.find_runs(keys[order])
    return _build_responses(
        group, order[np.repeat(run_lengths > 1, run_lengths)], "starts", "windows"
    )


def _fingerprint_candidates(
    partition: pa.Table, candidates: pa.Table, window_words: int, parts: int
) -> pa.Table:
    doc_ids, words = _read_partition(partition)
    is_candidate = np.zeros(len(words), bool)
    is_candidate[
        arrays.expand_ranges(
            arrays.unpack_lists(candidates["starts"]),
            arrays.unpack_lists(candidates["windows"]),
        )
    ] = True
    starts = np.flatnonzero(is_candidate)
    hashes = words.hashes()
    target_partitions = (
        arrays.mix64(arrays.rolling_hashes(hashes, window_words, _ROUTING_BASE)[starts])
        % parts
    )
    keys = arrays.rolling_hashes(hashes, window_words)[starts].view(np.int64)
    return _build_requests(
        partition,
        target_partitions,
        keys,
        starts=starts,
        doc_ids=doc_ids[words.owners()[starts]],
    )


def _find_duplicate_windows(group: pa.Table) -> pa.Table:
    keys = arrays.flatten_lists(group["keys"])
    order = np.lexsort(
        (
            arrays.unpack_lists(group["starts"]),
            arrays.unpack_lists(group["doc_ids"]),
            keys,
        )
    )
    run_starts, _ = arrays.find_runs(keys[order])
    return _build_responses(group, np.delete(order, run_starts), "starts")


def _remove_duplicate_spans(
    partition: pa.Table, duplicates: pa.Table, window_words: int
) -> pa.Table:
    doc_ids, words = _read_partition(partition)
    is_removed = arrays.covered(
        arrays.unpack_lists(duplicates["starts"]), window_words, len(words)
    )
    doc_indices = words.owners()
    starts, lengths = arrays.find_runs(is_removed, doc_indices)
    starts, lengths = starts[is_removed[starts]], lengths[is_removed[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[doc_indices[starts]], lengths],
        ["first_word", "n_words"],
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.counts,
            "n_removed": arrays.segment_sums(is_removed, words.offsets),
            "text": words.joined(~is_removed),
            "removed": arrays.to_list_array(
                np.searchsorted(starts, words.offsets), spans
            ),
        }
    )
