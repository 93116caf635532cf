"""Benchmark decontamination with fuzzy matching that tolerates word substitutions, insertions and deletions.

Items are bucketed into length classes. For each class, every sliding window of that many words in a document is hashed
with repeated random walks (see ``random_walks``), and collisions with an item are verified by exact edit distance.
Document text is never shuffled.

Walks rarely resynchronize after several insertions or deletions. Each item is therefore indexed as short segments,
at least one of which has no more than its proportional share of the edits. Verification uses the full item.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from faremart.errors import BadParameter
from faremart.llm import arrays
from faremart.llm.corpus import estimate_num_partitions
from faremart.llm.random_walks import (
    build_table,
    find_collisions,
    append_terminators,
    generate_walks,
)
from faremart.llm.words import NO_PUNCTUATION, Words
from faremart.sources.scratch import IterationStore

_LEAKS_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "item_id", "edits", "first_word", "n_words"), pa.int64())
)

# At the default edit rate, a segment of this length allows at most one edit.
_SEGMENT_WORDS = 13
# Maximum ratio of the longest to the shortest segment in a length class.
_LENGTH_CLASS_RATIO = 1.25
_VOCABULARY_SLOTS = 2**20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.15,
    recall: float = 0.99,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return each (``doc_id``, ``item_id``) pair where a passage matches within ``edit_rate`` word edits per item word.

    Matching ignores case and ASCII punctuation. Each row describes the closest passage found: its ``edits``, zero-based
    ``first_word`` and ``n_words``. Ties go to the earliest passage. Every match is verified, and exact matches are
    always found. ``recall`` is the target for passages with the maximum allowed edits, whether those are insertions,
    deletions or substitutions, scattered or contiguous.

    The benchmark is indexed and broadcast in blocks of about ``block_bytes``, with one document scan per block.
    Documents and items without words never match, but there is no other minimum item length. Rows are searched
    independently, even if their IDs are null or duplicated. Items are deduplicated. Other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")

    def search(index: Broadcast) -> DataFrame:
        return docs.mapInArrow(
            lambda batches: _search_batches(batches, index),
            from_arrow_schema(_LEAKS_SCHEMA),
        )

    block_matches = map(
        search, _broadcast_indexes(benchmark, edit_rate, recall, block_bytes)
    )
    return reduce(lambda acc, df: acc.union(df), block_matches)


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.15,
    recall: float = 0.99,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Drop the rows whose ``text`` matches a benchmark item (see ``find_leaks``), preserving all columns.

    Rows are filtered on text alone, without a shuffle, so a clean row is kept even if its ID is null or shared with
    a contaminated row. If the benchmark spans several blocks, the remaining rows are materialized between passes.
    """
    first_index, *remaining_indexes = _broadcast_indexes(
        benchmark, edit_rate, recall, block_bytes
    )
    clean_docs = docs.where(_is_clean(first_index))
    iteration_store = IterationStore(docs.sparkSession)
    for index in remaining_indexes:
        materialized, _ = iteration_store.store(clean_docs, rows=count("*"))
        clean_docs = materialized.where(_is_clean(index))
    return clean_docs


def _broadcast_indexes(
    benchmark: DataFrame, edit_rate: float, recall: float, block_bytes: int
) -> Iterator[Broadcast]:
    if not 0 <= edit_rate <= 0.3 or not 0 < recall < 1:
        raise BadParameter(
            "edit_rate must be from 0 to 0.3, and recall between 0 and 1"
        )
    items = benchmark.select(col("item_id").cast("bigint"), "text").distinct()
    num_blocks = estimate_num_partitions(items, "text", block_bytes)
    for block in range(num_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(
            _build_index(block_items, edit_rate, recall)
        )


def _is_clean(index: Broadcast) -> Column:
    def is_clean(texts: pa.Array) -> pa.Array:
        clean_mask = np.ones(len(texts), bool)
        for row_slice in arrays.slice_by_size(arrays.byte_lengths(texts)):
            clean_mask[
                [
                    row_slice.start + doc
                    for doc, _ in _match_passages(index.value, texts[row_slice])
                ]
            ] = False
        return pa.array(clean_mask)

    return arrow_udf(is_clean, "boolean")("text")


def find_closest_passage(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``item`` to any passage of ``text``, and the first such passage's end.

    Uses the bit-parallel algorithm of Myers (1999), which stores a DP column as bit masks of its +1 and -1 deltas.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    v_pos = full_mask
    v_neg = 0
    edits = len(item)
    best = (len(item), 0)
    for end, word in enumerate(text, 1):
        matches = match_masks.get(word, 0)
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        edits += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if edits < best[0]:
            best = edits, end
    return best


def _hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.utf8_lower(texts), NO_PUNCTUATION)
    return append_terminators(words.hashes(), words.offsets)


def _vocabulary_slots(words: np.ndarray) -> np.ndarray:
    return words.view(np.int64) & _VOCABULARY_SLOTS - 1


def _allowed_edits(lengths: np.ndarray, edit_rate: float) -> np.ndarray:
    return np.floor(lengths * edit_rate + 1e-9).astype(int)


def _build_index(items: pa.Table, edit_rate: float, recall: float) -> SimpleNamespace:
    words, offsets = _hash_words(items["text"])
    lengths = np.diff(offsets) - 1
    vocabulary = np.zeros(_VOCABULARY_SLOTS, bool)
    vocabulary[_vocabulary_slots(words[words != 0])] = True
    return SimpleNamespace(
        ids=items["item_id"].to_pylist(),
        words=words,
        offsets=offsets,
        lengths=lengths,
        allowed=_allowed_edits(lengths, edit_rate),
        vocabulary=vocabulary,
        classes=list(
            _build_length_classes(
                words, *_split_into_segments(offsets[:-1], lengths), edit_rate, recall
            )
        ),
    )


def _split_into_segments(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split items evenly into as few segments as possible, and return each segment's item index, start and length."""
    counts = -(-lengths // _SEGMENT_WORDS)
    items = np.repeat(np.arange(len(counts)), counts)
    ordinals = arrays.expand_ranges(np.zeros_like(counts), counts)
    begins, ends = (
        lengths[items] * boundary // counts[items]
        for boundary in (ordinals, ordinals + 1)
    )
    return items, starts[items] + begins, ends - begins


def _build_length_classes(
    words: np.ndarray,
    items: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    edit_rate: float,
    recall: float,
) -> Iterator[SimpleNamespace]:
    allowed = _allowed_edits(lengths, edit_rate)
    remaining = np.arange(len(items))
    while len(remaining):
        width = int(lengths[remaining].min())
        in_class = lengths[remaining] <= width * _LENGTH_CLASS_RATIO
        members = remaining[in_class]
        remaining = remaining[~in_class]
        max_edits = int(allowed[members].max())
        # Worst case: the shortest segment that allows this many edits has the most of them inside the window.
        walks = generate_walks(
            width,
            int(lengths[members][allowed[members] == max_edits].min()),
            max_edits,
            recall,
        )

        dedup_keys = arrays.rolling_hashes(words, width)[
            starts[members]
        ] + arrays.mix64(items[members])
        distinct = members[np.unique(dedup_keys, return_index=True)[1]]
        tables = [
            (walk, build_table(walk, words, starts[distinct], width)) for walk in walks
        ]
        yield SimpleNamespace(
            width=width, edits=max_edits, items=items[distinct], tables=tables
        )


def _candidates(
    index: SimpleNamespace, words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (item index, window start) pairs with a hash collision, sorted by item and then start."""
    vocab_cumsum = arrays.lengths_to_offsets(
        index.vocabulary[_vocabulary_slots(words)]
    ).astype(np.int32)
    pairs = [np.zeros(0, np.int64)]
    for bucket in index.classes:
        # Each out-of-vocabulary word costs an edit, so a window with too many would fail verification anyway.
        padded = np.pad(vocab_cumsum, (0, bucket.width), "edge")
        starts = np.flatnonzero(
            padded[bucket.width :] - vocab_cumsum >= bucket.width - bucket.edits
        )
        ends = np.minimum(
            starts + bucket.width, offsets[offsets.searchsorted(starts, "right")]
        )
        starts = starts[
            vocab_cumsum[ends] - vocab_cumsum[starts] >= bucket.width - bucket.edits
        ]
        for walk, table in bucket.tables if len(starts) else ():
            segments, windows = find_collisions(
                walk, table, words, starts, bucket.width
            )
            pairs.append(bucket.items[segments] * len(words) + windows)
    return np.divmod(np.unique(np.concatenate(pairs)), len(words))


def _match_passages(
    index: SimpleNamespace, texts: pa.Array
) -> dict[tuple[int, int], tuple[int, int, int]]:
    """Map each matching (document index, item index) pair to its closest passage's (edits, first word, word count)."""
    words, offsets = _hash_words(texts)
    items, starts = _candidates(index, words, offsets)

    # A colliding window may be offset from its passage, so search a span around it. Merge spans that touch or overlap.
    docs = offsets.searchsorted(starts, "right") - 1
    lengths = index.lengths[items]
    begins = np.maximum(starts - lengths - index.allowed[items], offsets[docs])
    ends = np.minimum(starts + 2 * lengths, offsets[docs + 1] - 1)
    run_starts, run_lengths = arrays.find_runs(
        items, docs, np.cumsum(begins > np.roll(ends, 1))
    )

    best_matches = {}
    spans = np.column_stack(
        [
            docs[run_starts],
            items[run_starts],
            begins[run_starts],
            ends[run_starts + run_lengths - 1],
        ]
    )
    for doc, item, begin, end in spans.tolist():
        item_words = index.words[
            index.offsets[item] : index.offsets[item + 1] - 1
        ].tolist()
        span_words = words[begin:end].tolist()
        edits, match_end = find_closest_passage(item_words, span_words)
        if edits <= index.allowed[item]:
            _, match_length = find_closest_passage(
                item_words[::-1], span_words[:match_end][::-1]
            )
            passage = (
                edits,
                begin + match_end - match_length - offsets[doc],
                match_length,
            )
            best_matches[doc, item] = min(
                passage, best_matches.get((doc, item), passage)
            )
    return best_matches


def _search_batches(
    batches: Iterable[pa.RecordBatch], broadcast: Broadcast
) -> Iterator[pa.RecordBatch]:
    index = broadcast.value
    for batch in arrays.split_batches(batches):
        matches = _match_passages(index, batch["text"])
        rows = [
            (batch["doc_id"][doc].as_py(), index.ids[item], *passage)
            for (doc, item), passage in matches.items()
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_LEAKS_SCHEMA)))
