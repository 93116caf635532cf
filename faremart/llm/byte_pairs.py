"""Byte-level BPE tokenization of text chunks, with boundary repair between separately encoded chunks."""

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import tiktoken

from faremart.errors import BadParameter
from faremart.llm.arrays import lengths_to_offsets

# Pre-tokenization pattern for byte-level BPE. Long whitespace runs are matched in blocks to avoid
# overflowing the regex engine's stack.
_PRETOKENIZE_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256}(?=\s\s))*+\s+(?!\S)|\s"

# Matches ASCII whitespace after a non-whitespace character. No token spans such a boundary, and the two sides
# tokenize independently. The last two lookbehinds exclude multi-byte UTF-8 whitespace.
_SAFE_BOUNDARY_PATTERN = re.compile(
    rb"(?<=[^\x00-\x20])(?<!\xc2[\x85\xa0])(?<![\xe1-\xe3][\x80\x81\x9a].)[\t-\r ]"
)


def load_encoding(path: str) -> tiktoken.Encoding:
    """Load a plain byte-level BPE ``tokenizer.json``. Its token IDs must be in merge order."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_supported(spec):
        raise BadParameter(
            f"{path} is not a plain byte-level BPE tokenizer with ids in the order of its merges"
        )
    # The file stores printable bytes as their own characters and maps the rest to code points from U+0100 up.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        bytes(map(char_to_byte.get, text)): id_
        for text, id_ in spec["model"]["vocab"].items()
        if text not in special
    }
    return tiktoken.Encoding(
        Path(path).name,
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported = [spec["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            re.search(r"\s", token["content"]),
        ]
    if any(unsupported):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))


def token_byte_lengths(encoding: tiktoken.Encoding) -> np.ndarray:
    """Return the byte length of each token, indexed by token ID."""
    return np.array(
        [len(token) for token in encoding.decode_tokens_bytes(range(encoding.n_vocab))]
    )


def encode(encoding: tiktoken.Encoding, text: bytes) -> np.ndarray:
    """Encode UTF-8 text as token IDs. Special token strings are encoded as special tokens."""
    return encoding.encode_to_numpy(
        text.decode(), allowed_special="all", disallowed_special=()
    ).view(np.int32)


def decode(encoding: tiktoken.Encoding, ids: np.ndarray) -> bytes:
    """Decode token IDs to UTF-8 text, including special tokens. Invalid byte sequences become U+FFFD."""
    return encoding.decode(ids.tolist()).encode()


def merge_chunk_tokens(
    encoding: tiktoken.Encoding,
    token_lengths: np.ndarray,
    text: bytes,
    chunks: Sequence[np.ndarray],
) -> np.ndarray:
    """Merge the token IDs of consecutive ``chunks`` into the token IDs of the full text.

    An expanding window around each chunk boundary is re-encoded until the new IDs match the original ones at both
    ends. The window starts and ends at safe token boundaries, so the result is exact rather than heuristic.
    """
    ids = np.concatenate(chunks, dtype=np.int32)
    offsets = lengths_to_offsets(token_lengths[ids])
    segments, token_pos = [], 0
    for boundary in offsets[
        lengths_to_offsets([len(chunk) for chunk in chunks])[1:-1]
    ].tolist():
        byte_pos, radius = int(offsets[token_pos]), 16
        while byte_pos < boundary < len(text):
            left_match = boundary - radius > byte_pos and _SAFE_BOUNDARY_PATTERN.search(
                text, boundary - radius, boundary
            )
            if left_match or boundary - radius <= byte_pos:
                right_match = _SAFE_BOUNDARY_PATTERN.search(
                    text, boundary + radius // 2
                )
                start = left_match.start() if left_match else byte_pos
                end = right_match.start() if right_match else len(text)
                start_idx, end_idx = offsets.searchsorted((start, end))
                new_ids = encode(encoding, text[start:end])
                if (start == byte_pos or new_ids[0] == ids[start_idx]) and (
                    not right_match or new_ids[-1] == ids[end_idx - 1]
                ):
                    segments += [ids[token_pos:start_idx], new_ids]
                    token_pos, byte_pos = end_idx, end
            radius *= 2
    return np.concatenate([*segments, ids[token_pos:]])
