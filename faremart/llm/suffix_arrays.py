"""Find substrings shared by many texts, using a suffix array over their concatenation."""

import numpy as np
import pyarrow as pa

from faremart.llm.arrays import find_runs


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes by their first ``depth`` symbols, using prefix doubling (Manber and Myers, 1993).

    Returns the sorted start positions and the lengths of the intervals of suffixes that share such a prefix.
    Each sort key packs as many ranks as fit, and only suffixes that are still tied are re-sorted.
    """
    encoded = pa.array(symbols).dictionary_encode()
    _, symbol_ranks = np.unique(encoded.dictionary, return_inverse=True)
    ranks = (symbol_ranks + 1)[np.asarray(encoded.indices)]
    max_rank = len(symbol_ranks)
    sorted_depth = 1
    order = np.arange(len(symbols))
    tied_indices = slice(None)
    while True:
        keys = ranks.copy()
        rank_bits = max(max_rank.bit_length(), 1)
        step = 0
        for _ in range(min(63 // rank_bits - 1, (depth - 1) // sorted_depth)):
            step = min(step + sorted_depth, depth - sorted_depth)
            keys <<= rank_bits
            keys[:-step] += ranks[step:]
        order[tied_indices] = order[tied_indices][np.argsort(keys[order[tied_indices]])]
        _, lengths = find_runs(keys[order])
        max_rank = len(lengths)
        sorted_depth = sorted_depth + step
        if sorted_depth >= depth or max_rank == len(symbols):
            return order, lengths
        interval_ids = np.repeat(np.arange(max_rank), lengths)
        ranks[order], tied_indices = interval_ids + 1, np.flatnonzero(
            (lengths > 1)[interval_ids]
        )


def compute_document_frequencies(
    symbols: np.ndarray, offsets: np.ndarray, text_ids: np.ndarray, depth: int
) -> np.ndarray:
    """For each position, count the distinct texts that contain the ``depth`` symbols starting there.

    ``offsets`` gives the boundaries of the concatenated texts. Texts with the same value in ``text_ids`` count once.
    The count is 0 where the substring would extend past the end of its text.
    """
    text_lengths = np.diff(offsets)
    in_bounds = np.arange(depth, len(symbols) + depth) <= np.repeat(
        offsets[1:], text_lengths
    )
    order, lengths = build_suffix_array(symbols, depth)
    order = order[np.repeat(lengths > 1, lengths)]
    lengths = lengths[lengths > 1]
    interval_ids = np.repeat(np.arange(len(lengths)), lengths)
    order, interval_ids = order[in_bounds[order]], interval_ids[in_bounds[order]]
    interval_text_keys = np.sort(
        interval_ids * len(text_ids) + np.repeat(text_ids, text_lengths)[order]
    )
    distinct_indices, _ = find_runs(interval_text_keys)
    counts = in_bounds.astype(np.int64)
    counts[order] = np.bincount(
        interval_text_keys[distinct_indices] // len(text_ids), minlength=len(lengths)
    )[interval_ids]
    return counts
