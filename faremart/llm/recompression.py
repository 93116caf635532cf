"""Recompression (Jez, 2013): parse word sequences so that identical passages get identical interior symbols.

At each level, a symbol's hash determines its role: left of a pair, right of a pair, or member of a run. Runs of the
same symbol and left-right pairs are then merged into new symbols. Each new symbol is a hash of those it replaces,
so symbols and roles are consistent across the corpus without a shared dictionary.

Only the first and last symbols of a window can merge with symbols outside it. Dropping them when their role allows
such a merge gives the window's *core*, which does not depend on the surrounding text.
"""

from itertools import count

import numpy as np

from faremart.llm.arrays import mix64, lengths_to_offsets, find_runs

_LEFT, _RIGHT, _RUN = range(3)
_ROLES = np.array([_LEFT] * 7 + [_RIGHT] * 7 + [_RUN] * 2, np.int8)


def compute_anchors(
    symbols: np.ndarray, starts: np.ndarray, width: int, min_words: int
) -> tuple[np.ndarray, ...]:
    """Hash each window of ``width`` symbols at ``starts`` by its last core that spans at least ``min_words`` words.

    Adjacent windows usually reduce to the same core, called an *anchor*. The result has one entry per anchor: its
    hash, the start of its first window, and the number of consecutive windows that share it.
    """
    word_offsets = np.arange(len(symbols) + 1)
    first = starts
    last = starts + width - 1
    window_counts = np.ones(len(starts), np.int64)
    anchors = [(symbols[:0], starts[:0], window_counts[:0])]
    for level in count():
        if not len(starts):
            return tuple(
                np.concatenate(column) for column in zip(*anchors, strict=True)
            )
        roles = _ROLES[
            (mix64(symbols + np.uint64(level)) >> np.uint64(60)).view(np.int64)
        ]
        is_group_start, next_symbols = _compress_level(symbols, roles)
        parents = np.cumsum(is_group_start) - 1
        new_first = parents[first] + (roles[first] != _LEFT)
        new_last = parents[last] - (roles[last] != _RIGHT)
        word_offsets = word_offsets[np.append(is_group_start, True)]

        spans_min_words = (
            word_offsets[new_last + 1] - word_offsets[new_first] >= min_words
        )
        finished = np.flatnonzero(~spans_min_words)
        active = np.flatnonzero(spans_min_words)
        prefix_sums = lengths_to_offsets(symbols.view(np.int64))
        anchors.append(
            (
                mix64(prefix_sums[last[finished] + 1] - prefix_sums[first[finished]]),
                starts[finished],
                window_counts[finished],
            )
        )

        run_starts, _ = find_runs(new_first[active], new_last[active])
        window_counts = np.add.reduceat(window_counts[active], run_starts)
        active = active[run_starts]
        symbols = next_symbols
        starts = starts[active]
        first = new_first[active]
        last = new_last[active]


def _compress_level(
    symbols: np.ndarray, roles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge pairs and runs, returning a mask of where each group starts and the next level's symbols."""
    is_pair = (roles[:-1] == _LEFT) & (roles[1:] == _RIGHT)
    is_repeat = (roles[1:] == _RUN) & (symbols[1:] == symbols[:-1])
    is_group_start = np.append(True, ~(is_pair | is_repeat))
    group_starts = np.flatnonzero(is_group_start)
    lengths = np.diff(group_starts, append=len(symbols))
    next_symbols = symbols[group_starts]
    merged_groups = np.flatnonzero(lengths > 1)
    lengths = lengths[merged_groups]
    next_symbols[merged_groups] = mix64(
        mix64(next_symbols[merged_groups] + lengths.view(np.uint64))
        + symbols[group_starts[merged_groups] + lengths - 1]
    )
    return is_group_start, next_symbols
