"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host.

A host's pages are tokenized into one stream of tags and words, and a suffix array finds the long substrings shared by
distinct pages. A slot (a position in the host's layout) mostly covered by these substrings is boilerplate, even if its
content rotates, as ads do. So is any block that appears on most pages. This leaves the unique runs of text. Markup
heuristics then handle what repetition cannot detect, such as user comments or the menu of a single-page host.

Large hosts are partitioned into groups of pages. Per-group counts are aggregated by host before thresholds are applied:
first the document frequency of each substring, then the covered words per slot, then the remaining text per slot.

Most substrings occur only once, and their hashes would be larger than the pages. Groups therefore first exchange
fingerprints of a few bits (Sanders, Schlag and Mueller, 2013). Equal substrings have equal fingerprints, so a substring
with no fingerprint collision occurs in no other group. Only colliding substrings and those repeated within a group are
aggregated by their full hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    lower,
    octet_length,
    regexp_extract,
    struct,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from faremart.errors import BadParameter
from faremart.llm import arrays
from faremart.llm.blocks import Blocks, train_compression_dictionary, pack_pages
from faremart.llm.corpus import group_by_sized, deduplicate_by_key
from faremart.llm.markup import parse_blocks
from faremart.llm.suffix_arrays import compute_document_frequencies
from faremart.operators.joins import join_summary
from faremart.sources.scratch import materialize_measured

_PARSED = (
    "host string, group bigint, groups bigint, owners bigint, cells bigint, page_id bigint, url string,"
    " content bigint, lines binary, slots binary, layout binary"
)
_ADDRESS = {"host": pa.string(), "group": pa.int64()}
_CONTENTS = pa.schema(_ADDRESS | {"content": pa.int64()})
_FINGERPRINTS = pa.schema(
    _ADDRESS | {"owner": pa.int64(), "first_rank": pa.int64(), "cells": pa.binary()}
)
_PARCEL_LISTS = ("keys", "ranks", "counts", "copied", "copies")
_PARCELS = pa.schema(
    _ADDRESS
    | {"owner": pa.int64(), "pages": pa.int64()}
    | dict.fromkeys(_PARCEL_LISTS, pa.binary())
)
_COVERAGE = pa.schema(
    _ADDRESS
    | dict.fromkeys(("slot", "words", "covered"), pa.int64())
    | {"ranks": pa.binary()}
)
_FULLNESS = pa.schema(_ADDRESS | dict.fromkeys(("slot", "size"), pa.int64()))
# Host-level aggregates sent back to each group. Long lists use ``ranks``: a substring's index in the group's sorted
# hashes, or a block's index in the group's sorted pages.
_TOTAL_LISTS = ("ranks", "keys", "counts")
_TOTALS = pa.schema(
    _ADDRESS
    | {"kind": pa.string(), "key": pa.int64(), "count": pa.int64()}
    | dict.fromkeys(_TOTAL_LISTS, pa.binary())
)
_RESULT = (
    "page_id bigint, url string, text string, n_chars bigint, n_template_words bigint"
)

# Articles quote and copy each other, so a passage inside one is template text only if it is on nearly all pages.
_ARTICLE_SHARE = 0.9
_ARTICLE_PAGES = 8
# A block or slot is covered when more than this fraction of its words repeat, which allows for varying dates and names.
_COVERED_SHARE = 0.6
# These limit per-task memory use and do not affect the result.
_GROUP_PAGES = 256
_GROUPS_PER_OWNER = 4
# Fingerprint cells (hash buckets) per byte of the host's HTML. The false positive rate is about 1 in 30 on plain prose.
_CELLS_PER_BYTE = 4
# Pages are losslessly compressed for the shuffle, using a dictionary trained on the prefixes of a small sample.
_DICTIONARY_PAGES = 256
_DICTIONARY_PAGE_CHARS = 32 * 1024


def extract_text(
    pages: DataFrame,
    repeat_tokens: int = 6,
    template_share: float = 0.5,
    group_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Return each ``page_id`` and ``url`` with the main ``text`` of its ``html`` (one line per block) and ``n_chars``.

    A repeat is a shared sequence of at least ``repeat_tokens`` tags and words. Within a page's main content, it is
    removed only if it occurs on ``template_share`` of the host's distinct pages. ``n_template_words`` counts the words
    removed as repeats. Large hosts are hash-partitioned into groups of a few hundred pages or ``group_bytes``, which
    compare substrings by 64-bit hash. All counts are host-level, so the result does not depend on the partitioning.

    Null or empty HTML yields empty text. Pages without a parsable host are treated as one host. Rows with a null ID
    are dropped, and duplicate IDs keep the row with the greatest ``html``. Other columns are ignored.
    """
    if repeat_tokens < 1 or not 0 < template_share <= 1:
        raise BadParameter(
            "repeat_tokens must be positive, and template_share above 0 and at most 1"
        )
    host = lower(
        regexp_extract(coalesce("url", lit("")), r"//(?:[^/?#@]*@)?([^/?#]*)", 1)
    )
    pages = deduplicate_by_key(pages, "page_id", "html", "url").withColumn("host", host)
    host_stats = pages.groupBy("host").agg(
        F.sum(octet_length("html")).alias("bytes"), F.count("*").alias("pages")
    )
    num_groups = ceil(greatest(col("bytes") / group_bytes, col("pages") / _GROUP_PAGES))
    host_stats, corpus_stats = materialize_measured(
        host_stats, bytes=F.sum("bytes"), large=count_if(num_groups > 1)
    )
    host_bytes = greatest("bytes", lit(1))
    num_owners = ceil(host_bytes / (_GROUPS_PER_OWNER * group_bytes))
    num_cells = ceil(host_bytes * _CELLS_PER_BYTE / num_owners)
    sizing = host_stats.select(
        "host",
        num_groups.alias("groups"),
        num_owners.alias("owners"),
        num_cells.alias("cells"),
    )
    html_samples = pages.select(substring("html", 1, _DICTIONARY_PAGE_CHARS)).take(
        _DICTIONARY_PAGES
    )
    dictionary = train_compression_dictionary(
        [parse_blocks(html or "") for (html,) in html_samples]
    )
    make_group = partial(
        _PageGroup,
        dictionary=dictionary,
        repeat_tokens=repeat_tokens,
        template_share=template_share,
    )
    parsed_pages = (
        join_summary(pages, sizing.where("groups > 1"), ["host"], "left")
        .withColumn("groups", coalesce("groups", lit(1)))
        .withColumn("group", expr("pmod(xxhash64(page_id), groups)"))
        .select("host", "group", "groups", "owners", "cells", "page_id", "url", "html")
        .mapInArrow(lambda batches: _parse_pages(batches, dictionary), _PARSED)
    )

    def group_by(rows: DataFrame, key: str = "group") -> GroupedData:
        return group_by_sized(
            rows.toDF(*rows.columns), corpus_stats["bytes"] or 0, "host", key
        )

    def compute_stats(
        totals: DataFrame | None,
        stats_fn: Callable[[_PageGroup], dict],
        schema: pa.Schema,
    ) -> DataFrame:
        def emit_stats(rows: pa.Table, group_totals: pa.Table) -> pa.Table:
            return _emit_group_stats(
                rows, schema, lambda: stats_fn(make_group(rows, group_totals))
            )

        return apply_to_groups(totals, emit_stats, from_arrow_schema(schema))

    def apply_to_groups(
        totals: DataFrame | None, func: Callable, schema: StructType | str
    ) -> DataFrame:
        if totals is None:
            return group_by(parsed_pages).applyInArrow(
                lambda rows: func(rows, _TOTALS.empty_table()), schema
            )
        return (
            group_by(parsed_pages).cogroup(group_by(totals)).applyInArrow(func, schema)
        )

    def extract(rows: pa.Table, group_totals: pa.Table) -> pa.Table:
        return make_group(rows, group_totals).texts()

    if not corpus_stats["large"]:
        return apply_to_groups(None, extract, _RESULT)
    fingerprints = compute_stats(None, _PageGroup.fingerprints, _FINGERPRINTS)
    collisions = group_by(fingerprints, "owner").applyInArrow(
        _find_fingerprint_collisions, from_arrow_schema(_TOTALS)
    )
    duplicates = _find_cross_group_duplicates(
        group_by(parsed_pages).applyInArrow(
            _emit_content_hashes, from_arrow_schema(_CONTENTS)
        )
    )
    partial_counts = compute_stats(
        collisions.unionByName(duplicates), _PageGroup.parcels, _PARCELS
    )
    substring_totals = group_by(partial_counts, "owner").applyInArrow(
        lambda rows: _count_shared_substrings(
            rows, min(template_share, _ARTICLE_SHARE)
        ),
        from_arrow_schema(_TOTALS),
    )
    slot_coverage = _aggregate_slot_coverage(
        compute_stats(substring_totals, _PageGroup.coverage, _COVERAGE)
    )
    slot_scores = _aggregate_slot_scores(
        compute_stats(slot_coverage, _PageGroup.fullness, _FULLNESS)
    )
    return apply_to_groups(slot_coverage.unionByName(slot_scores), extract, _RESULT)


def _parse_pages(
    batches: Iterable[pa.RecordBatch], dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Replace the ``html`` column with its parsed blocks and a content hash that identifies duplicate pages."""
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    for batch in arrays.split_batches(batches, "html"):
        pages = [parse_blocks(html or "") for html in batch["html"].to_pylist()]
        content_texts = (
            [block.text for block in page if block.text and not block.within.furniture]
            for page in pages
        )
        content_hashes = [
            xxhash.xxh3_64_intdigest("\n".join(texts).encode()) - 2**63
            for texts in content_texts
        ]
        parsed = batch.drop_columns("html").append_column(
            "content", pa.array(content_hashes, pa.int64())
        )
        for name, column in pack_pages(pages, compressor).items():
            parsed = parsed.append_column(name, column)
        yield parsed


class _PageGroup:
    """A partition of a host's pages with the host-level ``totals`` so far. Single-group hosts compute totals locally."""

    def __init__(
        self,
        rows: pa.Table,
        totals: pa.Table,
        dictionary: bytes,
        repeat_tokens: int,
        template_share: float,
    ):
        rows = rows.sort_by("page_id")
        self.rows = rows
        self.totals = totals
        self.width = repeat_tokens
        self.template_share = template_share
        self.groups, self.owners, self.cells = (
            rows[name][0].as_py() for name in ("groups", "owners", "cells")
        )
        self.blocks = Blocks(
            rows, zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
        )
        self.in_article = (
            (self.blocks.article > 0) | self.blocks.is_main
        ) & ~self.blocks.is_furniture
        # Count duplicate pages once, otherwise all their text would look like a template.
        self.contents, self.identities = np.unique(
            np.asarray(rows["content"]), return_inverse=True
        )

    @property
    def symbols(self) -> np.ndarray:
        return self.blocks.tokens[0]

    @property
    def block_offsets(self) -> np.ndarray:
        return self.blocks.tokens[1]

    @property
    def token_offsets(self) -> np.ndarray:
        return self.block_offsets[self.blocks.offsets]

    def fingerprints(self) -> dict:
        """Return Rice-encoded fingerprints of the group's distinct substrings, split by owner (hash range partition)."""
        owners, cells = self._fingerprints(self._ranked)
        owner_starts, _ = arrays.find_runs(owners)
        encoded = [
            arrays.rice_encode(owner_cells)
            for owner_cells in np.split(cells, owner_starts[1:])
        ]
        return {
            "owner": owners[owner_starts],
            "first_rank": owner_starts,
            "cells": encoded,
        }

    def parcels(self) -> dict:
        """Return partial counts per owner: the hash and local document frequency of each potentially shared substring.

        Key 0 represents the empty substring, so its count is the number of pages. A page with duplicates in other
        groups also lists its key indices in ``copied`` and its content hash in ``copies``, so that the owner can
        deduplicate it. ``pages`` counts the pages without cross-group duplicates.
        """
        starts, keys = self._substrings
        counts = self._sharing[starts]
        colliding_keys = self._ranked[arrays.unpack_lists(self._told("met")["ranks"])]
        candidates = np.flatnonzero((counts > 1) | arrays.is_in(keys, colliding_keys))
        content_idx = self.identities[
            self.token_offsets.searchsorted(starts[candidates], "right") - 1
        ]
        num_pages = len(self.contents)
        keys = np.pad(keys[candidates], (0, num_pages))
        counts = np.append(counts[candidates], [num_pages] * num_pages)
        content_idx = np.append(content_idx, np.arange(num_pages))

        keys, key_idx = np.unique(keys, return_inverse=True)
        key_counts = np.zeros(len(keys), np.int64)
        key_counts[key_idx] = counts
        owners, _ = self._fingerprints(keys)
        owner_starts, _ = arrays.find_runs(owners)
        entries = {
            "keys": keys,
            "ranks": self._ranked.searchsorted(keys),
            "counts": key_counts,
        }

        is_duplicate = np.isin(self.contents, self._told("spread")["key"])
        key_idx = key_idx[is_duplicate[content_idx]]
        content_idx = content_idx[is_duplicate[content_idx]]
        owner_idx = owner_starts.searchsorted(key_idx, "right") - 1
        order = np.lexsort((key_idx, content_idx, owner_idx))
        order = order[arrays.find_runs(key_idx[order], content_idx[order])[0]]
        duplicates = {
            "copied": (key_idx - owner_starts[owner_idx])[order],
            "copies": self.contents[content_idx[order]],
        }
        dup_offsets = arrays.lengths_to_offsets(
            np.bincount(owner_idx[order], minlength=len(owner_starts))
        )
        header = {
            "owner": owners[owner_starts],
            "pages": np.full(len(owner_starts), num_pages - is_duplicate.sum()),
        }
        return (
            header
            | _pack_entries(np.append(owner_starts, len(keys)), entries)
            | _pack_entries(dup_offsets, duplicates)
        )

    def coverage(self) -> dict:
        """Return each slot's local word count and how many of those words are repeated on another page of the host.

        The slot's frequent block indices are passed through the aggregation, so later stages do not need substrings.
        """
        slots, slot_idx = np.unique(self.blocks.slot, return_inverse=True)
        counts = {"words": self.blocks.words, "covered": self._repeated_words()}
        counts = {
            name: np.bincount(slot_idx, weights).astype(np.int64)
            for name, weights in counts.items()
        }
        frequent_blocks = np.flatnonzero(self._standing())
        offsets = arrays.lengths_to_offsets(
            np.bincount(slot_idx[frequent_blocks], minlength=len(slots))
        )
        ranks = frequent_blocks[np.argsort(slot_idx[frequent_blocks], kind="stable")]
        return {"slot": slots} | counts | _pack_entries(offsets, {"ranks": ranks})

    def fullness(self) -> dict:
        """Return each slot's local content score after boilerplate removal."""
        slots, scores = _score_slots(
            self.blocks, _non_boilerplate_mask(self.blocks, self._template())
        )
        return {"slot": slots, "size": scores}

    def texts(self) -> pa.Table:
        is_template = self._template()
        is_content = _non_boilerplate_mask(self.blocks, is_template)
        if self.groups == 1:
            slots, scores = _score_slots(self.blocks, is_content)
        else:
            host_scores = self._told("fullness").sort_by("key")
            slots = np.asarray(host_scores["key"])
            scores = np.asarray(host_scores["count"])
        article_mask = _longest_article_mask(self.blocks, is_content)
        fallback_mask = is_content & ~_on_pages_with(self.blocks, article_mask)
        texts = self.blocks.joined(
            article_mask
            | _best_slot_run_mask(self.blocks, fallback_mask, slots, scores)
        )
        return pa.table(
            {
                "page_id": self.rows["page_id"],
                "url": self.rows["url"],
                "text": texts,
                "n_chars": pc.utf8_length(texts).cast(pa.int64()),
                "n_template_words": self._words_per_page(is_template),
            }
        )

    def _told(self, kind: str) -> pa.Table:
        return self.totals.filter(pc.equal(self.totals["kind"], kind))

    @cached_property
    def _substrings(self) -> tuple[np.ndarray, np.ndarray]:
        """The start offset and hash of each ``repeat_tokens``-long substring within a page."""
        starts = arrays.expand_ranges(
            self.token_offsets[:-1],
            np.maximum(np.diff(self.token_offsets) - self.width + 1, 0),
        )
        return starts, arrays.rolling_hashes(self.symbols, self.width)[starts]

    @cached_property
    def _ranked(self) -> np.ndarray:
        """The group's sorted distinct hashes, starting with key 0. Their ranks are independent of page order."""
        keys = np.sort(np.pad(self._substrings[1], (1, 0)))
        return keys[np.append(True, keys[1:] != keys[:-1])]

    def _fingerprints(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each hash to its owner partition and its cell within that partition, preserving hash order."""
        global_cells = (
            keys // np.uint64(2**64 // (self.owners * self.cells) + 1)
        ).view(np.int64)
        owners = global_cells // self.cells
        return owners, global_cells - owners * self.cells

    @cached_property
    def _sharing(self) -> np.ndarray:
        """The local document frequency (distinct pages in this group) of the substring starting at each token."""
        return compute_document_frequencies(
            self.symbols, self.token_offsets, self.identities, self.width
        )

    @cached_property
    def _frequent(self) -> tuple[np.ndarray, np.ndarray]:
        """The group's keys that may reach the template threshold, and their host-level document frequencies."""
        frequent = self._told("frequent")
        return arrays.unpack_lists(frequent["keys"]).view(
            np.uint64
        ), arrays.unpack_lists(frequent["counts"])

    def _starts_of(self, target_keys: np.ndarray) -> np.ndarray:
        starts, keys = self._substrings
        return starts[arrays.is_in(keys, target_keys)]

    def _covered_words(self, starts: np.ndarray) -> np.ndarray:
        """Count the words in each block covered by the substrings at ``starts``, which must be sorted."""
        covered = arrays.expand_ranges(
            starts, np.minimum(np.diff(starts, append=len(self.symbols)), self.width)
        )
        return covered.searchsorted(self.block_offsets[1:]) - covered.searchsorted(
            self.block_offsets[:-1] + 1
        )

    def _repeated_words(self) -> np.ndarray:
        """Count the words in each block that are repeated on another page of the host."""
        if self.groups == 1:
            return self._covered_words(np.flatnonzero(self._sharing > 1))
        return self._covered_words(
            self._starts_of(
                self._ranked[arrays.unpack_lists(self._told("shared")["ranks"])]
            )
        )

    def _covered_blocks(self, min_pages: float) -> np.ndarray:
        if self.groups == 1:
            starts = np.flatnonzero(self._sharing >= min_pages)
        else:
            keys, counts = self._frequent
            starts = self._starts_of(keys[counts >= min_pages])
        return self._covered_words(starts) > _COVERED_SHARE * self.blocks.words

    def _words_per_page(self, block_mask: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(self.blocks.words * block_mask, self.blocks.offsets)

    def _standing(self) -> np.ndarray:
        """Return a mask of blocks frequent enough across the host to count as template text in any slot."""
        if self.groups == 1:
            num_pages = len(self.contents)
        else:
            keys, counts = self._frequent
            num_pages = counts[keys == 0].max(initial=1)
        is_article_template = self.in_article & self._covered_blocks(
            max(_ARTICLE_PAGES, _ARTICLE_SHARE * num_pages)
        )
        # A mostly covered article is a near-duplicate of the others and is kept intact.
        is_original = 2 * self._words_per_page(
            is_article_template
        ) < self._words_per_page(self.in_article)
        is_frequent = self._covered_blocks(max(2, self.template_share * num_pages))
        return np.where(
            self.in_article,
            is_article_template & is_original[self.blocks.page],
            is_frequent,
        )

    def _template(self) -> np.ndarray:
        """Return a mask of template blocks: frequent blocks, plus non-article blocks in covered slots."""
        slots = self.blocks.slot
        if self.groups == 1:
            is_frequent = self._standing()
            in_covered_slot = _in_covered_slots(
                slots, self.blocks.words, self._repeated_words()
            )
        else:
            coverage = self._told("layout")
            is_frequent = np.zeros(len(slots), bool)
            is_frequent[arrays.unpack_lists(coverage["ranks"])] = True
            in_covered_slot = np.isin(
                slots, np.asarray(coverage["key"])[np.asarray(coverage["count"]) > 0]
            )
        return is_frequent | (in_covered_slot & ~self.in_article)


def _emit_group_stats(
    rows: pa.Table, schema: pa.Schema, count: Callable[[], dict]
) -> pa.Table:
    """Return the statistics from ``count`` keyed by host and group, or an empty table for a single-group host."""
    if rows["groups"][0].as_py() == 1:
        return schema.empty_table()
    columns = count()
    num_rows = len(columns[schema.names[-1]])
    return pa.table(
        {name: pa.repeat(rows[name][0], num_rows) for name in _ADDRESS} | columns,
        schema,
    )


def _emit_content_hashes(rows: pa.Table) -> pa.Table:
    return _emit_group_stats(
        rows, _CONTENTS, lambda: {"content": rows["content"].unique()}
    )


def _find_cross_group_duplicates(content_hashes: DataFrame) -> DataFrame:
    """Return, for each group, the content hashes of its pages that have duplicates in other groups."""
    groups_by_content = content_hashes.groupBy("host", "content").agg(
        collect_list("group").alias("groups")
    )
    return _route_totals_to_groups(
        groups_by_content.where("size(groups) > 1"), "spread", "content", "size(groups)"
    )


def _find_fingerprint_collisions(parcels: pa.Table) -> pa.Table:
    """Return, for each group, the ranks of its substrings whose fingerprints collide within one owner partition."""
    cell_lists = [
        arrays.rice_decode(encoded) for encoded in parcels["cells"].to_pylist()
    ]
    offsets = arrays.lengths_to_offsets([len(cell_list) for cell_list in cell_lists])
    cells = np.concatenate(cell_lists)
    sorted_cells = np.sort(cells)
    collisions = np.flatnonzero(
        arrays.is_in(cells, sorted_cells[1:][sorted_cells[1:] == sorted_cells[:-1]])
    )
    collision_offsets = collisions.searchsorted(offsets)
    ranks = collisions + np.repeat(
        np.asarray(parcels["first_rank"]) - offsets[:-1], np.diff(collision_offsets)
    )
    return _build_responses(parcels, "met", collision_offsets, ranks=ranks)


def _count_shared_substrings(parcels: pa.Table, min_share: float) -> pa.Table:
    """Sum one owner partition's partial counts, and return each group's keys that are ``shared`` by multiple pages.

    Totals are returned only for ``frequent`` keys, which include all keys on at least ``min_share`` of the host's pages.
    """
    (offsets, keys), (dup_offsets, dup_idx) = _unpack_with_offsets(
        parcels["keys"]
    ), _unpack_with_offsets(parcels["copied"])
    ranks, counts, dup_pages = (
        arrays.unpack_lists(parcels[name]) for name in ("ranks", "counts", "copies")
    )
    distinct_keys, key_idx = np.unique(keys, return_inverse=True)
    content_hashes, dup_pages = np.unique(dup_pages, return_inverse=True)
    pairs = np.sort(
        key_idx[dup_idx + np.repeat(offsets[:-1], np.diff(dup_offsets))]
        * len(content_hashes)
        + dup_pages
    )
    overcounted = pairs[1:][pairs[1:] == pairs[:-1]] // len(content_hashes)
    doc_freqs = np.bincount(key_idx, counts).astype(np.int64) - np.bincount(
        overcounted, minlength=len(distinct_keys)
    )

    totals = doc_freqs[key_idx]
    shared = np.flatnonzero(totals > 1)
    frequent = shared[totals[shared] >= min_share * pc.sum(parcels["pages"]).as_py()]
    return pa.concat_tables(
        [
            _build_responses(
                parcels, "shared", shared.searchsorted(offsets), ranks=ranks[shared]
            ),
            _build_responses(
                parcels,
                "frequent",
                frequent.searchsorted(offsets),
                keys=keys[frequent],
                counts=totals[frequent],
            ),
        ]
    )


def _pack_entries(
    offsets: np.ndarray, entries: dict[str, np.ndarray]
) -> dict[str, pa.Array]:
    return {
        name: arrays.packed(arrays.to_list_array(offsets, values))
        for name, values in entries.items()
    }


def _unpack_with_offsets(blobs: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column of packed lists into offsets and flattened values."""
    lists = [arrays.unpack_lists(blobs[row : row + 1]) for row in range(len(blobs))]
    return arrays.lengths_to_offsets([len(values) for values in lists]), np.concatenate(
        lists
    )


def _build_responses(
    parcels: pa.Table, kind: str, offsets: np.ndarray, **entries: np.ndarray
) -> pa.Table:
    """Split ``entries`` at ``offsets`` into totals rows keyed by the source group of each row in ``parcels``."""
    header = {name: parcels[name] for name in _ADDRESS} | {
        "kind": pa.repeat(kind, len(parcels))
    }
    return arrays.conform_to_schema(
        pa.table(header | _pack_entries(offsets, entries)), _TOTALS
    ).filter(np.diff(offsets) > 0)


def _aggregate_slot_coverage(coverage: DataFrame) -> DataFrame:
    """Apply the ``_in_covered_slots`` rule across a host's groups. ``count`` is 1 for covered slots and 0 otherwise."""
    slots = coverage.groupBy("host", "slot").agg(
        F.sum("words").alias("words"),
        F.sum("covered").alias("covered"),
        collect_list(struct("group", "ranks")).alias("groups"),
    )
    slots = slots.withColumn(
        "most", expr("max(words - covered) OVER (PARTITION BY host)")
    )
    is_covered = (col("covered") > _COVERED_SHARE * col("words")) & expr(
        "words - covered < most"
    )
    slot_flags = slots.select(
        "host", "slot", is_covered.alias("is_covered"), inline("groups")
    )
    return _route_totals_to_groups(
        slot_flags, "layout", "slot", "is_covered", group="group"
    )


def _aggregate_slot_scores(scores: DataFrame) -> DataFrame:
    """Sum slot scores by host and route the totals to the groups that contain each slot."""
    slots = scores.groupBy("host", "slot").agg(
        F.sum("size").alias("size"), collect_list("group").alias("groups")
    )
    return _route_totals_to_groups(slots, "fullness", "slot", "size")


def _route_totals_to_groups(
    rows: DataFrame, kind: str, key: str, count: str, group: str = "explode(groups)"
) -> DataFrame:
    """Project rows and any list columns to the totals schema, keyed by ``group`` (by default, each of ``groups``)."""
    scalar_exprs = f"'{kind}' AS kind", f"{key} AS key", f"bigint({count}) AS count"
    list_exprs = [
        name if name in rows.columns else f"binary(NULL) AS {name}"
        for name in _TOTAL_LISTS
    ]
    return rows.selectExpr("host", f"{group} AS group", *scalar_exprs, *list_exprs)


def _in_covered_slots(
    slots: np.ndarray, words: np.ndarray, covered: np.ndarray
) -> np.ndarray:
    """Return a mask of blocks in slots covered across all pages, excluding the slot with the most unique words."""
    _, slot_idx = np.unique(slots, return_inverse=True)
    words = np.bincount(slot_idx, words)
    covered = np.bincount(slot_idx, covered)
    return (
        (covered > _COVERED_SHARE * words) & (words - covered < (words - covered).max())
    )[slot_idx]


def _on_pages_with(blocks: Blocks, block_mask: np.ndarray) -> np.ndarray:
    """Return a mask of blocks whose page has at least one block in ``block_mask``."""
    return arrays.segment_sums(block_mask, blocks.offsets)[blocks.page] > 0


def _argmax_by_key(values: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum value for each combination of ``keys``."""
    order = np.lexsort((-values, *keys))
    return order[arrays.find_runs(*(key[order] for key in keys))[0]]


def _non_boilerplate_mask(blocks: Blocks, is_template: np.ndarray) -> np.ndarray:
    """Return a mask of content blocks, excluding templates, page chrome and text around a declared main section."""
    is_content = (blocks.sizes > 0) & ~is_template & ~blocks.is_furniture
    is_main_content = is_content & blocks.is_main
    in_main_article = np.isin(
        blocks.article, blocks.article[is_main_content & (blocks.article > 0)]
    )
    return is_content & (
        blocks.is_main | in_main_article | ~_on_pages_with(blocks, is_main_content)
    )


def _score_slots(blocks: Blocks, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted slots and scores that sum each slot's largest container per page, so short comments score low."""
    prose = np.flatnonzero(kept & ~blocks.is_links)
    box_sizes = np.bincount(blocks.box[prose], blocks.sizes[prose])[blocks.box[prose]]
    largest_idx = _argmax_by_key(box_sizes, blocks.page[prose], blocks.box_slot[prose])
    slots, slot_idx = np.unique(
        blocks.box_slot[prose[largest_idx]], return_inverse=True
    )
    return slots, np.bincount(slot_idx, box_sizes[largest_idx]).astype(np.int64)


def _longest_article_mask(blocks: Blocks, kept: np.ndarray) -> np.ndarray:
    """Return a mask of the ``kept`` blocks in each page's longest marked-up article."""
    article_blocks = np.flatnonzero(kept & (blocks.article > 0))
    article_ids = blocks.article[article_blocks]
    article_sizes = np.bincount(article_ids, blocks.sizes[article_blocks])[article_ids]
    return kept & np.isin(
        blocks.article,
        article_ids[_argmax_by_key(article_sizes, blocks.page[article_blocks])],
    )


def _best_slot_run_mask(
    blocks: Blocks, kept: np.ndarray, slots: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``kept`` prose spanned by each page's top-scoring slot, plus the last headline before it."""
    is_prose = kept & ~blocks.is_links
    prose = np.flatnonzero(is_prose)
    is_headline = kept & blocks.has_tag("<h1>")
    is_selected = np.zeros(len(kept), bool)
    for best_block in prose[
        _argmax_by_key(
            scores[slots.searchsorted(blocks.box_slot[prose])], blocks.page[prose]
        )
    ]:
        begin, end = blocks.offsets[blocks.page[best_block] :][:2]
        first, last = (
            begin
            + np.flatnonzero(blocks.box_slot[begin:end] == blocks.box_slot[best_block])[
                [0, -1]
            ]
        )
        is_selected[first : last + 1] = is_prose[first : last + 1]
        is_selected[begin + np.flatnonzero(is_headline[begin:first])[-1:]] = True
    return is_selected
