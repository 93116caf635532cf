"""The blocks of many parsed pages as columns, inside a task, without making a Python object per block."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from faremart.llm import arrays
from faremart.llm.markup import Block
from faremart.llm.words import Words

_FURNITURE, _MAIN, _LINKS = 1, 2, 4
_LAYOUT_COLUMNS = 5
_DICTIONARY_BYTES = 64 * 1024


def train_compression_dictionary(pages: list[list[Block]]) -> bytes:
    """Common pieces of such pages, with which a single page compresses better. Too little text gives none."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(map(_serialize_text, pages)), k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _serialize_text(page: list[Block]) -> bytes:
    return "\n".join([f"{block.tag} {block.text}" for block in page]).encode()


def pack_pages(
    pages: list[list[Block]], compressor: zstandard.ZstdCompressor
) -> dict[str, pa.Array]:
    """Three binary columns with a row per page: each block's tag and text as a line, its slots, and its layout."""
    lines = list(map(_serialize_text, pages))
    slots, layouts = zip(*map(_serialize_layout, pages), strict=True)
    columns = {
        "lines": map(compressor.compress, lines),
        "slots": slots,
        "layout": layouts,
    }
    return {name: pa.array(values, pa.binary()) for name, values in columns.items()}


def _serialize_layout(page: list[Block]) -> tuple[bytes, bytes]:
    """Each of the page's slots once, and where its blocks lie."""
    slots: dict[int, int] = {}
    layout = []
    for _, within, _, is_links in page:
        _, furniture, _, is_main, article, slot, (box, box_slot) = within
        flags = _FURNITURE * bool(furniture) + _MAIN * is_main + _LINKS * is_links
        layout += (
            slots.setdefault(slot, len(slots)),
            slots.setdefault(box_slot, len(slots)),
            box,
            article,
            flags,
        )
    return (
        np.array(list(slots), np.int64).tobytes(),
        np.array(layout, np.min_scalar_type(max(layout)))
        .reshape(-1, _LAYOUT_COLUMNS)
        .tobytes("F"),
    )


class Blocks:
    """The blocks of some packed pages, numbered through all of them. Page ``p`` has those from ``offsets[p]`` on.

    Boxes and articles are numbered through all pages too, in page order. Article 0 stands for none.
    """

    def __init__(self, rows: pa.Table, decompressor: zstandard.ZstdDecompressor):
        texts = list(map(decompressor.decompress, rows["lines"].to_pylist()))
        self._texts = pa.array(texts, pa.binary()).view(pa.string())
        lines = pc.split_pattern(self._texts, "\n")
        counts = arrays.list_lengths(lines)
        self._lines = lines.flatten()
        self.offsets = arrays.lengths_to_offsets(counts)
        self.page = np.repeat(np.arange(len(rows)), counts)

        layouts = [
            np.frombuffer(
                layout, f"u{len(layout) // (_LAYOUT_COLUMNS * count)}"
            ).reshape(_LAYOUT_COLUMNS, count)
            for layout, count in zip(
                rows["layout"].to_pylist(), counts.tolist(), strict=True
            )
        ]
        slot, box_slot, box, article, flags = np.concatenate(
            layouts, axis=1, dtype=np.int64
        )
        slots = np.frombuffer(b"".join(rows["slots"].to_pylist()), np.int64)
        first_slot = arrays.lengths_to_offsets(
            arrays.byte_lengths(rows["slots"]) // slots.itemsize
        )[self.page]
        self.slot = slots[first_slot + slot]
        self.box_slot = slots[first_slot + box_slot]
        # Every box begins a block, so a page has fewer boxes than blocks.
        first_box = self.offsets[self.page]
        self.box = first_box + box
        self.article = np.where(article > 0, first_box + article, 0)
        self.is_furniture, self.is_main, self.is_links = (
            flags & flag > 0 for flag in (_FURNITURE, _MAIN, _LINKS)
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The characters in each block's text."""
        return (
            np.asarray(pc.utf8_length(self._lines))
            - np.asarray(pc.find_substring(self._lines, " "))
            - 1
        )

    @cached_property
    def words(self) -> np.ndarray:
        """The words in each block's text."""
        return np.asarray(pc.count_substring(self._lines, " ")) - np.asarray(
            pc.ends_with(self._lines, " ")
        )

    def has_tag(self, tag: str) -> np.ndarray:
        """Which blocks begin with that tag."""
        return np.asarray(pc.starts_with(self._lines, tag))

    @cached_property
    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of each block's tag and words, and the offsets at which the blocks begin among them."""
        words = Words(self._texts)
        return words.hashes(), words.starts.searchsorted(
            arrays.lengths_to_offsets(arrays.byte_lengths(self._lines) + 1)
        )

    def joined(self, chosen: np.ndarray) -> pa.Array:
        """Each page's text, as one line per chosen block."""
        texts = pc.list_element(
            pc.split_pattern(self._lines.filter(chosen), " ", max_splits=1), 1
        )
        return pc.binary_join(
            arrays.to_list_array(
                arrays.lengths_to_offsets(arrays.segment_sums(chosen, self.offsets)),
                texts,
            ),
            "\n",
        )
