"""Vectorized word splitting for a batch of texts within a task, without allocating a Python object per word."""

import string

import numpy as np
import pyarrow as pa
import xxhash

from faremart.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    segment_sums,
)

_WHITE_SPACE = b"\t\n\v\f\r "
_PUNCTUATION = string.punctuation.encode()

# Byte translation tables, applied before a text is split on spaces.
PRESERVE_CASE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
LOWER_CASE = PRESERVE_CASE.lower()
NO_PUNCTUATION = LOWER_CASE.translate(
    bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
)

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words:
    """The words of a batch of texts, indexed consecutively across the batch. A null text has no words.

    Word ``i`` is ``data[starts[i]:starts[i] + lengths[i]]``, and the words of text ``t`` start at index ``offsets[t]``.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, translation: bytes = PRESERVE_CASE
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad with trailing spaces so that an 8-byte read from any word stays in bounds.
        self.data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(translation), np.uint8
        )
        is_space = self.data == ord(" ")
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        self.starts = boundaries[0::2] + 1
        self.lengths = boundaries[1::2] - boundaries[0::2]
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        )
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] :][: self.lengths[index]]
            )
        return mix64(hashes + self.lengths.view(np.uint64))

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        return expand_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``mask``, joined by single spaces."""
        selected_bytes = self.data[
            expand_ranges(self.starts[mask], self.lengths[mask] + 1)
        ]
        texts = to_list_array(
            lengths_to_offsets(segment_sums((self.lengths + 1) * mask, self.offsets)),
            selected_bytes,
        )
        return pa.array(
            [text[:-1].tobytes() for text in np.asarray(texts)], pa.string()
        )
