"""Exact substring deduplication with a distributed, sparse suffix array.

A *window* is any ``length`` consecutive bytes of a document. Its *anchor* is its minimizer: the
position whose next few bytes have the lowest hash. Equal windows have their anchors at the same
offset, and about a dozen consecutive windows, called a *segment*, share one anchor. Sorting only
the suffixes that start at anchors is therefore enough to group all equal windows:

1. Blocks send one hash per anchor to the shards, which flag the anchors found in multiple documents.
   No other anchor can be part of a duplicate, so most text is never shuffled.
2. Blocks sort the suffixes at the flagged anchors and send each shard a front-coded run.
3. Shards merge their runs with a loser tree. The longest common prefix (LCP) lengths of the suffixes,
   and of the few bytes before each anchor, identify exactly which windows are equal.
4. Blocks remove the windows that also occur in an earlier document.

Hashes only select candidates; every removal is verified by byte comparison. Identical segments are
deduplicated within a block before the shuffle. A hot anchor that occurs in many different contexts
would still skew one shard, so its windows are sent as separate suffixes, partitioned by a hash of
the whole window.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from newsdwell.llm import arrays
from newsdwell.llm.arrays import (
    Minimizers,
    find_row_indices,
    concat_ranges,
    run_offsets,
    assign_shards,
)
from newsdwell.llm.blocks import BLOCK_BYTES, Block, Blocks
from newsdwell.llm.memory import releasing
from newsdwell.llm.parcels import RecordLayout, Records, apply_per_shard
from newsdwell.llm.string_runs import (
    common_prefix_lengths,
    front_code,
    merge_runs,
    substrings,
)
from newsdwell.llm.texts import uint64_windows, flatten_strings, hash_ranges, without

ANCHORS = RecordLayout("anchors", mark=np.uint32, weight=np.int32)
ANCHOR_FLAGS = RecordLayout("anchor spreads", repeated=np.bool_, hot=np.bool_)
SUFFIXES = RecordLayout(
    "suffixes",
    doc=np.int64,
    position=np.int32,
    shared=np.int32,
    tail=bytes,
    before=bytes,
)
LOCAL_DUPLICATES = RecordLayout(
    "copies within a block", first=np.int32, original=np.int32, count=np.int32
)
DUPLICATE_WINDOWS = RecordLayout("repeated windows", first=np.int32, count=np.int32)

_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
_SEGMENT_BYTES = 8 << 20


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 50,
    whole_characters: bool = False,
    hot_anchor: int = 10_000,
    block_bytes: int = BLOCK_BYTES // 2,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs in a document with a smaller id.

    ``text`` is replaced by ``n_bytes``, ``n_removed``, the removed byte ``spans`` and the remaining bytes
    in ``kept``. With ``whole_characters``, spans expand to character boundaries, so ``kept`` stays valid
    UTF-8. Anchors that occur more than ``hot_anchor`` times are spread across shards to reduce skew;
    this does not affect the result.

    Substrings are matched against the original input, may overlap, and never cross document boundaries.
    Null text is treated as empty, and long text is not truncated. Each input row produces one output row.
    Rows with the same ``doc_id`` are not deduplicated against each other, and null ids sort last.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    blocks = Blocks(documents, block_bytes)
    anchor_flags = apply_per_shard(
        blocks.count,
        partial(_count_anchors, hot_anchor),
        blocks.send(partial(_send_anchors, length)),
    )
    runs = blocks.respond(partial(_send_suffix_runs, length), anchor_flags)
    duplicates = apply_per_shard(blocks.count, partial(_merge_shard, length), runs)
    return blocks.finish(
        partial(_remove_duplicate_spans, length, whole_characters),
        _RESULT_SCHEMA,
        duplicates,
    )


def _anchor_bytes(length: int) -> int:
    return 8 * max(1, length // 16)


class _Anchors(NamedTuple):
    """A block's anchors, their distinct hashes, and each anchor's index into those hashes."""

    found: Minimizers
    hashes: np.ndarray
    numbers: np.ndarray
    in_several_documents: np.ndarray


def _find_anchors(block: Block, length: int) -> _Anchors:
    data, offsets = flatten_strings(block.texts)
    limbs = uint64_windows(data)
    multipliers = arrays.hash_multipliers(_anchor_bytes(length) // 8)

    def hash_positions(start: int, stop: int) -> np.ndarray:
        chunk = limbs[start : stop + 8 * (len(multipliers) - 1)].copy()
        chunk ^= chunk >> 29
        return sum(
            chunk[8 * step :][: stop - start] * multiplier
            for step, multiplier in enumerate(multipliers)
        )

    minimizers = arrays.minimizers(
        hash_positions, offsets, length, length - _anchor_bytes(length) + 1
    )
    minimizers = minimizers._replace(value=arrays.mix64(minimizers.value))
    first_indices, inverse = arrays.distinct(minimizers.value)
    row_indices = find_row_indices(offsets, minimizers.position)
    in_several_documents = (
        np.bincount(
            inverse,
            row_indices != row_indices[first_indices][inverse],
            len(first_indices),
        )
        > 0
    )
    return _Anchors(
        minimizers, minimizers.value[first_indices], inverse, in_several_documents
    )


@releasing
def _send_anchors(length: int, block: Block) -> pa.Table:
    anchors = _find_anchors(block, length)
    weights = np.where(anchors.in_several_documents, np.bincount(anchors.numbers), 1)
    return ANCHORS.pack(
        block.number,
        assign_shards(anchors.hashes, block.count),
        mark=anchors.hashes,
        weight=weights,
    )


def _count_anchors(hot_anchor: int, shard: int, inbox: pa.Table) -> pa.Table:
    anchors = ANCHORS.unpack(inbox)
    _, inverse = arrays.distinct(anchors["mark"])
    totals = np.bincount(inverse, anchors["weight"])[inverse]
    return ANCHOR_FLAGS.pack(
        shard, anchors["source"], repeated=totals > 1, hot=totals > hot_anchor
    )


def _find_first_occurrences(
    data: np.ndarray, segments: Minimizers, length: int
) -> np.ndarray:
    """Return, for each segment, the index of the first segment with the same bytes."""

    def find_first_in_subset(subset: np.ndarray) -> np.ndarray:
        encoded = substrings(
            data, segments.first[subset], segments.count[subset] + length - 1
        ).dictionary_encode()
        first_indices, inverse = arrays.distinct(encoded.indices.to_numpy())
        return subset[first_indices[inverse]]

    # Deduplicate per chunk first, since text that repeats one character has a segment at every byte.
    indices = np.arange(len(segments.first))
    chunks = arrays.chunk_slices(segments.count + length, _SEGMENT_BYTES)
    originals = np.concatenate(
        [find_first_in_subset(indices[chunk]) for chunk in chunks]
    )
    remaining = np.flatnonzero(originals == indices)
    indices[remaining] = find_first_in_subset(remaining)
    return indices[originals]


def _deduplicate_segments(
    block: Block, segments: Minimizers, length: int
) -> tuple[Minimizers, pa.Table]:
    """Return the distinct segments, and records addressed to this block that map each duplicate to its original."""
    originals = _find_first_occurrences(
        flatten_strings(block.texts)[0], segments, length
    )
    is_duplicate = originals != np.arange(len(originals))
    duplicates = segments.take(is_duplicate)
    original_starts = segments.first[originals[is_duplicate]]
    local_duplicates = LOCAL_DUPLICATES.note(
        block.number,
        first=duplicates.first,
        original=original_starts,
        count=duplicates.count,
    )
    return segments.take(~is_duplicate), local_duplicates


@releasing
def _send_suffix_runs(length: int, block: Block, inbox: pa.Table) -> pa.Table:
    data, offsets = flatten_strings(block.texts)
    anchors = _find_anchors(block, length)
    anchor_flags = ANCHOR_FLAGS.answers(
        inbox, assign_shards(anchors.hashes, block.count)
    )
    is_repeated = anchor_flags["repeated"][anchors.numbers]
    is_hot = anchor_flags["hot"][anchors.numbers]

    regular_segments, regular_duplicates = _deduplicate_segments(
        block, anchors.found.take(is_repeated & ~is_hot), length
    )
    hot_segments, hot_duplicates = _deduplicate_segments(
        block, anchors.found.take(is_hot), length
    )
    starts = concat_ranges(hot_segments.first, hot_segments.count)
    windows = Minimizers(
        starts, np.zeros(len(starts), np.uint64), starts, np.ones_like(starts)
    )
    windows, window_duplicates = _deduplicate_segments(block, windows, length)
    windows = windows._replace(
        value=hash_ranges(data, windows.first, windows.first + length)
    )

    candidates = Minimizers(*map(np.concatenate, zip(regular_segments, windows)))
    suffixes = substrings(
        data,
        candidates.position,
        candidates.first + candidates.count - 1 + length - candidates.position,
    )
    order = pc.sort_indices(suffixes).to_numpy()
    order = order[
        np.argsort(assign_shards(candidates.value[order], block.count), kind="stable")
    ]
    candidates = candidates.take(order)
    shards = assign_shards(candidates.value, block.count)
    lcps, tails = front_code(suffixes.take(order), run_offsets(shards))
    runs = SUFFIXES.pack(
        block.number,
        shards,
        doc=block.ids[find_row_indices(offsets, candidates.position)],
        position=candidates.position,
        shared=lcps,
        tail=tails,
        before=substrings(
            data[::-1],
            len(data) - candidates.position,
            candidates.position - candidates.first,
        ),
    )
    return pa.concat_tables(
        [runs, regular_duplicates, hot_duplicates, window_duplicates]
    )


@releasing
def _merge_shard(length: int, shard: int, inbox: pa.Table) -> pa.Table:
    runs = SUFFIXES.unpack(inbox)
    order, forward_lcps = merge_runs(
        run_offsets(runs["source"]).tolist(),
        runs["shared"].tolist(),
        runs["tail"].to_pylist(),
    )
    suffixes = {name: values.take(order) for name, values in runs.items()}
    forward_sizes = suffixes["shared"] + pc.binary_length(suffixes["tail"]).to_numpy()
    backward_sizes = pc.binary_length(suffixes["before"]).to_numpy()
    backward_order = pc.sort_indices(suffixes["before"]).to_numpy()
    backward_lcps = common_prefix_lengths(suffixes["before"].take(backward_order))
    backward_rank = np.argsort(backward_order)

    # All windows of a segment overlap at its anchor, so the first and last duplicate define the span to remove.
    min_offsets = np.full(len(order), length)
    max_offsets = np.full(len(order), -1)
    for anchor_offset in range(length - _anchor_bytes(length) + 1):
        rows = np.flatnonzero(
            (backward_sizes >= anchor_offset)
            & (forward_sizes >= length - anchor_offset)
        )
        forward_groups = np.cumsum(forward_lcps < length - anchor_offset)
        backward_groups = np.cumsum(backward_lcps < anchor_offset)
        window_keys = (
            forward_groups[rows] * (len(order) + 1)
            + backward_groups[backward_rank[rows]]
        )
        key_order = np.argsort(window_keys, kind="stable")
        rows = rows[key_order]
        bounds = run_offsets(window_keys[key_order])
        doc_ids = suffixes["doc"][rows]
        duplicate_rows = rows[
            doc_ids
            > np.repeat(np.minimum.reduceat(doc_ids, bounds[:-1]), np.diff(bounds))
        ]
        min_offsets[duplicate_rows], max_offsets[duplicate_rows] = (
            np.minimum(min_offsets[duplicate_rows], anchor_offset),
            anchor_offset,
        )

    has_duplicate = max_offsets >= 0
    first = (suffixes["position"] - max_offsets)[has_duplicate]
    count = (max_offsets - min_offsets + 1)[has_duplicate]
    duplicates = DUPLICATE_WINDOWS.pack(
        shard, suffixes["source"][has_duplicate], first=first, count=count
    )
    return pa.concat_tables([duplicates, LOCAL_DUPLICATES.among(inbox)])


def _duplicate_window_mask(block: Block, inbox: pa.Table) -> np.ndarray:
    """Return a mask over the block's bytes that marks the start of each window to remove."""
    data, offsets = flatten_strings(block.texts)
    duplicates = DUPLICATE_WINDOWS.unpack(inbox)
    local_duplicates = LOCAL_DUPLICATES.unpack(inbox)
    in_later_doc = (
        block.ids[find_row_indices(offsets, local_duplicates["first"])]
        > block.ids[find_row_indices(offsets, local_duplicates["original"])]
    )
    mask = np.zeros(len(data), bool)
    mask[concat_ranges(duplicates["first"], duplicates["count"])] = True
    mask[
        concat_ranges(
            local_duplicates["first"][in_later_doc],
            local_duplicates["count"][in_later_doc],
        )
    ] = True

    # A duplicate with the same id inherits its original's flag. That may be a duplicate too, hence two passes.
    duplicate_starts = concat_ranges(
        local_duplicates["first"][~in_later_doc],
        local_duplicates["count"][~in_later_doc],
    )
    original_starts = concat_ranges(
        local_duplicates["original"][~in_later_doc],
        local_duplicates["count"][~in_later_doc],
    )
    for _ in range(2):
        mask[duplicate_starts] = mask[original_starts]
    return mask


@releasing
def _remove_duplicate_spans(
    length: int, whole_characters: bool, block: Block, inbox: pa.Table
) -> Records:
    data, offsets = flatten_strings(block.texts)
    edges = np.flatnonzero(
        np.diff(_duplicate_window_mask(block, inbox), prepend=False, append=False)
    )
    starts = edges[::2]
    ends = edges[1::2] - 1 + length
    row_indices = find_row_indices(offsets, starts)
    if whole_characters:
        is_continuation = np.append(data >> 6 == 0b10, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]

    spans = arrays.merge_intervals(row_indices, starts, ends)
    relative_spans = arrays.struct_array(
        start=spans.start - offsets[spans.group], end=spans.end - offsets[spans.group]
    )
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": arrays.sum_by_group(
            spans.group, spans.end - spans.start, len(block.ids)
        ),
        "spans": arrays.group_into_lists(spans.group, relative_spans, len(block.ids)),
        "kept": without(block.texts, spans),
    }
