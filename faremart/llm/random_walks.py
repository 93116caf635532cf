"""Locality-sensitive hashing for edit distance using the CGK embedding (Chakraborty, Goldenberg and Koucky, 2016).

At each step, a random walk emits its current word, and a random bit derived from the word and the step decides whether
it advances. Walks over two sequences misaligned by an edit drift until they realign, so a small edit distance gives a
small Hamming distance between the outputs. Sampling output positions then gives an LSH for that Hamming distance.

Words are 64-bit hashes. The word 0 terminates a text: walks never advance past it, so it also pads the embedding.
"""

from collections.abc import Sequence

import numpy as np

from faremart.llm.arrays import mix64, lengths_to_offsets, expand_ranges

# One random multiplier per step, split into segments that each end at a sampled position.
Walk = list[np.ndarray]
# The items' sorted hash keys after each sample, and the item indices ordered by final key.
WalkHashTable = tuple[list[np.ndarray], np.ndarray]

_SAMPLES_PER_WALK = 5
_NUM_TRIALS = 500

# (words removed, words added) for an insertion, a deletion and a substitution.
_EDIT_TYPES = (0, 1), (1, 0), (1, 1)
# (edit types, whether the edits are contiguous). Shifts from mixed edit types mostly cancel out; others accumulate.
_EDIT_PATTERNS = [
    (_EDIT_TYPES, False),
    *(
        ((edit_type,), contiguous)
        for edit_type in _EDIT_TYPES
        for contiguous in (False, True)
    ),
]


def append_terminators(
    words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a 0 terminator to each of the concatenated texts and return the words and updated offsets."""
    return np.insert(words, offsets[1:], 0), offsets + np.arange(len(offsets))


def build_table(
    walk: Walk, words: np.ndarray, starts: np.ndarray, width: int
) -> WalkHashTable:
    """Build an LSH table from the first ``width`` words of the items beginning at ``starts``."""
    positions = starts.copy()
    keys = np.zeros(len(starts), np.uint64)
    sorted_keys = []
    for multipliers in walk:
        keys = mix64(keys + _advance(words, positions, multipliers, starts + width))
        sorted_keys.append(np.sort(keys))
    return sorted_keys, np.argsort(keys)


def find_collisions(
    walk: Walk, table: WalkHashTable, words: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the item index and window start of each hash collision. A window is pruned once no item can match it."""
    sorted_keys, item_indices = table
    positions = starts.copy()
    keys = np.zeros(len(starts), np.uint64)
    for multipliers, item_keys in zip(walk, sorted_keys, strict=True):
        if not len(starts):
            break
        keys = mix64(keys + _advance(words, positions, multipliers, starts + width))
        matched = np.flatnonzero(
            item_keys.take(item_keys.searchsorted(keys), mode="clip") == keys
        )
        starts = starts[matched]
        positions = positions[matched]
        keys = keys[matched]
    bucket_starts = sorted_keys[-1].searchsorted(keys)
    bucket_sizes = sorted_keys[-1].searchsorted(keys, "right") - bucket_starts
    return item_indices[expand_ranges(bucket_starts, bucket_sizes)], np.repeat(
        starts, bucket_sizes
    )


def generate_walks(
    width: int, length: int, num_edits: int, recall: float
) -> list[Walk]:
    """Generate enough walks to reach ``recall`` for ``length``-word items with ``num_edits`` edits of each pattern.

    Recall is estimated on random sequences because the proven bounds on the embedding's distortion are far too loose.
    Each edited copy starts its text and adds only unseen words, which minimizes the number of candidate windows.
    """
    rng = np.random.default_rng([width, length, num_edits])
    pattern_ids = np.repeat(np.arange(len(_EDIT_PATTERNS)), _NUM_TRIALS)
    items = _random_words(rng, len(pattern_ids), length)
    copies = [
        _apply_random_edits(rng, item, num_edits, *_EDIT_PATTERNS[pattern_id])
        for item, pattern_id in zip(items.tolist(), pattern_ids, strict=True)
    ]
    item_words, item_offsets = append_terminators(
        items.ravel(), np.arange(len(items) + 1) * length
    )
    words, offsets = append_terminators(
        np.concatenate(copies), lengths_to_offsets([len(copy) for copy in copies])
    )

    window_starts = offsets[:-1, None] + np.arange(num_edits + 1)
    known_word_cumsum = lengths_to_offsets(np.isin(words, items))
    is_candidate = (
        known_word_cumsum[np.minimum(window_starts + width, offsets[1:, None])]
        - known_word_cumsum[window_starts]
        >= width - num_edits
    )

    walks, missed = [], np.arange(len(items))
    while (
        np.bincount(pattern_ids[missed], minlength=1).max() > (1 - recall) * _NUM_TRIALS
    ):
        walks.append(_random_walk(rng, width))
        table = build_table(walks[-1], item_words, item_offsets[missed], width)
        missed = np.delete(
            missed,
            find_collisions(
                walks[-1],
                table,
                words,
                window_starts[missed][is_candidate[missed]],
                width,
            )[0],
        )
    return walks


def _advance(
    words: np.ndarray, positions: np.ndarray, multipliers: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Run one walk step per multiplier, updating ``positions`` in place, and return the words emitted at the end."""
    for multiplier in multipliers:
        positions += (words[positions] * multiplier).view(np.int64) < 0
    return words[positions] * (positions < ends)


def _random_walk(rng: np.random.Generator, width: int) -> Walk:
    """Generate a walk of about two steps per word, sampling one position from each equal-length interval."""
    sample_positions = (
        (np.arange(_SAMPLES_PER_WALK) + rng.random(_SAMPLES_PER_WALK))
        * (2 * width - 1)
        / _SAMPLES_PER_WALK
    ).astype(int)
    return [
        _random_words(rng, num_steps) | np.uint64(1)
        for num_steps in np.diff(sample_positions, prepend=0)
    ]


def _random_words(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(1, 2**64, shape, np.uint64)


def _apply_random_edits(
    rng: np.random.Generator,
    item: Sequence[int],
    num_edits: int,
    edit_types: Sequence[tuple[int, int]],
    contiguous: bool,
) -> np.ndarray:
    """Copy the item with random edits, contiguous or at distinct positions, and append ``num_edits`` random words."""
    new_words, suffix = _random_words(rng, 2, num_edits).tolist()
    if contiguous:
        positions = (
            rng.integers(len(item) - num_edits + 1)
            + np.arange(num_edits) * edit_types[0][0]
        )
    else:
        positions = np.sort(rng.permutation(len(item))[:num_edits])
    copy = list(item)
    for new_word, position, type_index in zip(
        new_words,
        positions[::-1],
        rng.integers(len(edit_types), size=num_edits),
        strict=True,
    ):
        num_removed, num_added = edit_types[type_index]
        copy[position : position + num_removed] = [new_word] * num_added
    return np.array(copy + suffix, np.uint64)
