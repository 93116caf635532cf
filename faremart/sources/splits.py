"""Detect record boundaries in CSV input splits. Runs on the executors, over Arrow batches.

A task cannot tell whether its split starts outside a quoted field (state 0) or inside one (state 1), so results
are computed for both start states. Arrays in this module have one row per start state and one column per line.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# A quote only opens a quoted field when it is the field's first character; elsewhere it is a literal.
_QUOTED_TAIL_PATTERN = r'(?:[^"]|"")*"(?:[^",][^,]*)?'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TAIL_PATTERN}|[^",][^,]*)?'
_ENDS_OUTSIDE_QUOTES_PATTERNS = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*$",
    rf"^{_QUOTED_TAIL_PATTERN}(?:,{_FIELD_PATTERN})*$",
)


def _expand_by_start_state(**columns) -> dict:
    return {
        f"{name}_{state}": values[state]
        for name, values in columns.items()
        for state in (0, 1)
    }


_COUNTS = [pa.int64()] * 2
_FLAGS = [pa.bool_()] * 2

# A split's location, the number of records that start in it, and whether it ends inside quotes.
_SPLIT_SUMMARY_TYPE = pa.struct(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "first_line": pa.binary(),
        **_expand_by_start_state(records=_COUNTS, open=_FLAGS),
    }
)

# ``record`` is the running count of records started in the split, or null for an empty line between records.
# ``fragment`` is true if the line is part of a multiline record.
ANNOTATED_LINES_SCHEMA = pa.schema(
    {
        "split": pa.int64(),
        "position": pa.int64(),
        "line": pa.binary(),
        **_expand_by_start_state(record=_COUNTS, fragment=_FLAGS),
        "summary": _SPLIT_SUMMARY_TYPE,
    }
)


def mark_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Annotate a partition's lines with record numbers and fragment flags.

    Lines must arrive in order, with their ``path``, split ``start`` and a unique ``position``.
    Each split is identified by its first position and followed by an extra row containing its ``summary``.
    """
    for _, split_batches in groupby(
        _slice_at_split_boundaries(batches),
        key=lambda batch: (batch["path"][0], batch["start"][0]),
    ):
        yield from _annotate_split(split_batches)


def _annotate_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_row = None
    in_quotes = np.array([[False], [True]])
    record_counts = np.array([[0], [0]])
    for batch in batches:
        ends_inside = _ends_inside_quotes(batch["line"], in_quotes)
        if first_row is None:
            [first_row] = batch[:1].to_pylist()
            # Keep the newline if the header continues on the next line, so its truncated last name fails validation.
            first_row["first_line"] = first_row["line"] + (
                b"\n" if ends_inside[0, 0] else b""
            )
        begins_inside = np.hstack([in_quotes, ends_inside[:, :-1]])
        is_empty = np.asarray(pc.is_in(batch["line"], pa.array([b"", b"\r"])))
        record_nums = record_counts + np.cumsum(~begins_inside & ~is_empty, axis=1)
        in_quotes = ends_inside[:, -1:]
        record_counts = record_nums[:, -1:]

        columns = {
            "split": np.full(len(batch), first_row["position"]),
            "position": batch["position"],
            "line": batch["line"],
        }
        annotations = _expand_by_start_state(
            record=np.ma.array(record_nums, mask=~begins_inside & is_empty),
            fragment=begins_inside | ends_inside,
        )
        yield pa.record_batch(
            {
                **columns,
                **annotations,
                "summary": pa.nulls(len(batch), _SPLIT_SUMMARY_TYPE),
            },
            ANNOTATED_LINES_SCHEMA,
        )
    summary = {
        **first_row,
        **_expand_by_start_state(records=record_counts[:, 0], open=in_quotes[:, 0]),
    }
    yield pa.RecordBatch.from_pylist(
        [{"split": first_row["position"], "summary": summary}], ANNOTATED_LINES_SCHEMA
    )


def _slice_at_split_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = {
            end
            for name in ("path", "start")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(boundaries)]):
            yield batch[start:end]


def _ends_inside_quotes(lines: pa.Array, initial_state: np.ndarray) -> np.ndarray:
    """Return whether each line ends inside a quoted field.

    Each line preserves the quote state, toggles it or resets it to a fixed value. The state after a line is
    therefore the most recent reset value (or the initial state) XOR the parity of the toggles since then.
    """
    open_0, open_1 = (
        ~np.asarray(pc.match_substring_regex(lines, pattern))
        for pattern in _ENDS_OUTSIDE_QUOTES_PATTERNS
    )
    toggle_parity = np.logical_xor.accumulate(open_0 & ~open_1)
    last_reset_index = np.maximum.accumulate(
        np.where(open_0 == open_1, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset_index >= 0,
            (open_0 ^ toggle_parity)[last_reset_index],
            initial_state,
        )
        ^ toggle_parity
    )


# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
