"""NumPy and Arrow helpers that run inside Spark tasks. Hashes are unsigned 64-bit integers that wrap on overflow."""

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Target amount of text that a task processes per batch. A single longer text is not split.
MAX_BATCH_BYTES = 2 * 1024 * 1024

# Rice code header: the value count and the Rice parameter (the number of low bits stored verbatim per delta).
_RICE_HEADER = "<IB"


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(
    symbols: np.ndarray, width: int, base: int = 0xD6E8FEB86659FD93
) -> np.ndarray:
    """Compute the polynomial hash of each window of ``width`` symbols from its halves. Symbols must be well mixed."""
    if width == 1:
        return symbols
    count = max(len(symbols) - width + 1, 0)
    half = width // 2
    modulus = 256**symbols.itemsize
    half_hashes = rolling_hashes(symbols, half, base)
    hashes = (
        half_hashes[:count] * pow(base, half, modulus)
        + half_hashes[half : half + count]
    )
    return hashes * (base % modulus) + symbols[width - 1 :] if width % 2 else hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of adjacent offsets. Empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in any window ``[start, start + width)``."""
    ends = np.zeros(size, np.int64)
    ends[starts] = starts + width
    return np.maximum.accumulate(ends) > np.arange(size)


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a mask of the values present in ``value_set``. Unlike ``np.isin``, this never sorts."""
    return np.asarray(pc.is_in(values, pa.array(value_set)))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array. Hashes are reinterpreted as signed because Spark has no unsigned integers."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate all lists into a single NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return np.asarray(pc.list_value_length(lists).fill_null(0))


def parcels(parts: np.ndarray, origin: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Group entries into one row of list columns per target partition (``part``), tagged with their ``origin``.

    A shuffle then incurs row overhead once per group, and each entry adds only its raw values.
    """
    order = np.argsort(parts, kind="stable")
    starts, lengths = find_runs(parts[order])
    list_columns = {
        name: to_list_array(lengths_to_offsets(lengths), values[order])
        for name, values in columns.items()
    }
    key_columns = {
        "part": parts[order[starts]].astype(np.int64),
        "origin": np.full(len(starts), origin, np.int64),
    }
    return pa.record_batch({**key_columns, **list_columns})


def packed(lists: pa.ListArray) -> pa.Array:
    """Compress integer lists with delta encoding, byte-plane splitting and Zstandard. Suited to small deltas."""
    compress = zstandard.ZstdCompressor(1).compress
    deltas = (
        np.ediff1d(values, to_begin=values[:1])
        for values in np.asarray(lists.cast(pa.list_(pa.int64())))
    )
    return pa.array(
        [compress(row.view(np.uint8).reshape(-1, 8).tobytes("F")) for row in deltas],
        pa.binary(),
    )


def unpack_lists(blobs: pa.ChunkedArray) -> np.ndarray:
    """Decompress lists encoded by ``packed`` and concatenate their values."""
    byte_planes = map(zstandard.ZstdDecompressor().decompress, blobs.to_pylist())
    lists = [
        np.frombuffer(buffer, np.uint8).reshape(8, -1).T.copy().view(np.int64).cumsum()
        for buffer in byte_planes
    ]
    return np.concatenate([np.zeros(0, np.int64), *lists])


def rice_encode(values: np.ndarray) -> bytes:
    """Rice-encode the deltas of a non-empty, sorted array of non-negative 64-bit integers.

    Uses about log2(mean delta) + 1.5 bits per value, near optimal for random values. High bits are unary-coded.
    """
    deltas = np.diff(values, prepend=0)
    bit_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    low_bits = np.unpackbits(
        deltas.view(np.uint8).reshape(-1, 8), axis=1, count=bit_width, bitorder="little"
    )
    unary_ends = np.cumsum((deltas >> bit_width) + 1)
    unary_bits = np.zeros(unary_ends[-1], np.uint8)
    unary_bits[unary_ends - 1] = 1
    return (
        struct.pack(_RICE_HEADER, len(values), bit_width)
        + np.packbits(np.append(low_bits, unary_bits)).tobytes()
    )


def rice_decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``rice_encode`` back to the original values."""
    count, bit_width = struct.unpack_from(_RICE_HEADER, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_RICE_HEADER))
    )
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    cumulative_quotients = np.flatnonzero(
        bits[count * bit_width :].view(bool)
    ) - np.arange(count)
    return (cumulative_quotients << bit_width) + np.cumsum(remainders)


def conform_to_schema(batch: pa.RecordBatch | pa.Table, schema: pa.Schema) -> pa.Table:
    """Select the schema's columns, filling missing ones with nulls."""
    columns = [
        batch[c.name] if c.name in batch.schema.names else pa.nulls(len(batch), c.type)
        for c in schema
    ]
    return pa.table(columns, schema=schema)


def slice_by_size(
    sizes: np.ndarray, target_size: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Split rows of the given sizes into contiguous slices totalling about ``target_size`` each."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // target_size)
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return np.asarray(pc.binary_length(texts).fill_null(0))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the amount of text in each."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[column])):
            yield batch[row_slice]
