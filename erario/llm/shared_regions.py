"""Prefilter a corpus to the candidate regions that may contain duplicate text windows.

Each window gets a content-defined anchor, so identical windows have identical anchors, and a window
whose anchor occurs nowhere else is unique. Adjacent windows usually share an anchor, so each run of
them is stored as a single segment row. The filter has no false negatives, but the caller must
verify which candidates are true duplicates.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    sort_array,
    struct,
)

from erario.llm.arrays import (
    MAX_BATCH_BYTES,
    arrow_schema,
    chunked,
    map_records,
    lengths_to_offsets,
    rows_in,
    flag_run_starts,
)
from erario.llm.rows import DOCUMENT_KEY_COLUMNS, to_utf8
from erario.operators.staging import RollingCheckpointer
from erario.session import get_shuffle_partitions

Span = tuple[int, int]

_WINDOWS_PER_BATCH = 1 << 16

_SEGMENTS_SCHEMA = "doc long, text_hash long, start int, end int, anchor long, shared boolean, salt int"
_REGIONS_SCHEMA = (
    "doc long, text_hash long, start int, size int, cluster long, content binary"
)


@dataclass(frozen=True)
class AnchorStrategy:
    """Strategy for converting text to symbols and anchoring each window of `window` symbols."""

    window: int
    symbols: Callable[[bytes], np.ndarray]
    # Maps (symbols, window size) to each segment's first window index and unsigned anchor.
    anchors: Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]
    # Maps (text, symbol spans) to the text of each span.
    excerpts: Callable[[bytes, Sequence[Span]], list[bytes]]
    within_documents: bool


def find_shared_regions(
    keyed_df: DataFrame, strategy: AnchorStrategy, checkpointer: RollingCheckpointer
) -> DataFrame:
    """Find and checkpoint the regions of keyed documents covering all windows with a shared anchor.

    Each region has its document key, its `start` and `size` in symbols, and its `content`. Long
    regions are split into chunks, with no window in more than one. Similar regions tend to have
    the same `cluster`.
    """
    segment_schema = arrow_schema(_SEGMENTS_SCHEMA)

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunked(
            rows_in(batches), MAX_BATCH_BYTES, lambda row: len(row[-1])
        ):
            if columns := _compute_segments(*zip(*chunk, strict=True), strategy):
                yield pa.record_batch(columns, segment_schema)

    def extract_regions(documents: Iterator[tuple]) -> Iterator[tuple]:
        for document in documents:
            yield from _build_regions(*document, strategy)

    texts_df = keyed_df.select(*DOCUMENT_KEY_COLUMNS, to_utf8().alias("utf8"))
    anchor_window = Window.partitionBy("anchor", "salt")
    if strategy.within_documents:
        is_shared = count("*").over(anchor_window) > 1
    else:
        is_shared = F.min("doc").over(anchor_window) < F.max("doc").over(anchor_window)
    shared_segments_df = (
        texts_df.mapInArrow(segment_batches, _SEGMENTS_SCHEMA)
        .withColumn("shared", col("shared") | is_shared)
        .filter("shared")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            sort_array(collect_set(struct("start", "end", "anchor"))).alias("stretches")
        )
    )
    segment_columns = ("stretches.start", "stretches.end", "stretches.anchor")
    candidates_df = texts_df.join(shared_segments_df, DOCUMENT_KEY_COLUMNS).select(
        *texts_df.columns, *segment_columns
    )
    return checkpointer.save(
        map_records(candidates_df, extract_regions, _REGIONS_SCHEMA)
    )


def partition_by_cluster(regions_df: DataFrame) -> DataFrame:
    """Range-partition regions by cluster so that similar regions can be merged within a task.

    Returns each region's document key, `start` and `content`. A cluster too large for one task
    spans consecutive partitions.
    """
    sort_columns = ["cluster", *DOCUMENT_KEY_COLUMNS, "start"]
    partitioned_df = regions_df.repartitionByRange(
        get_shuffle_partitions(regions_df.sparkSession), *sort_columns
    )
    return partitioned_df.sortWithinPartitions(*sort_columns).select(
        *DOCUMENT_KEY_COLUMNS, "start", "content"
    )


def with_spans(keyed_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add a sorted `spans` column to keyed documents, merging adjacent or overlapping spans."""
    merged_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

    @arrow_udf("array<struct<start: int, end: int>>")
    def merge_span_lists(starts: pa.Array, ends: pa.Array) -> pa.Array:
        span_lists = zip(starts.to_pylist(), ends.to_pylist(), strict=True)
        return pa.array(
            [merge_spans(zip(*pair, strict=True)) for pair in span_lists], merged_type
        )

    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    doc_spans_df = spans_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(sorted_spans)
    doc_spans_df = doc_spans_df.withColumn(
        "spans", merge_span_lists("spans.start", "spans.end")
    )
    joined_df = keyed_df.join(doc_spans_df, DOCUMENT_KEY_COLUMNS, "left")
    return joined_df.withColumn("spans", coalesce("spans", array()))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge adjacent or overlapping spans. The input must be sorted by start offset."""
    merged: list[Span] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def split_around_spans(
    data: bytes, starts: Sequence[int], ends: Sequence[int]
) -> list[bytes]:
    """Return the slices of `data` before, between and after the given sorted byte spans."""
    return [
        data[start:end] for start, end in zip([0, *ends], [*starts, None], strict=True)
    ]


def _compute_segments(
    doc_ids: Sequence[int],
    text_hashes: Sequence[int],
    texts: Sequence[bytes],
    strategy: AnchorStrategy,
) -> list[np.ndarray] | None:
    """Compute the `_SEGMENTS_SCHEMA` columns for a batch of documents, anchored as one sequence."""
    window_size = strategy.window
    sequences = list(map(strategy.symbols, texts))
    if max(map(len, sequences)) < window_size:
        return None
    offsets = lengths_to_offsets(map(len, sequences))
    symbols = np.concatenate(sequences)
    slice_starts = range(0, len(symbols) - window_size + 1, _WINDOWS_PER_BATCH)
    slice_segments = (
        _anchor_slice(symbols, offsets, start, strategy) for start in slice_starts
    )
    row_indices, starts, ends, anchors = map(
        np.concatenate, zip(*slice_segments, strict=True)
    )

    # If an anchor is already shared within this batch, only one of its segments needs to be matched
    # against other tasks. The rest are merged with their neighbours and salted to avoid hot keys.
    source_ids = (
        np.arange(len(row_indices)) if strategy.within_documents else row_indices
    )
    _, first_indices, group_ids = np.unique(
        anchors, return_index=True, return_inverse=True
    )
    is_shared = (
        np.bincount(group_ids, source_ids != source_ids[first_indices][group_ids]) > 0
    )[group_ids]
    needs_salt = is_shared.copy()
    needs_salt[first_indices] = False
    output_indices = np.flatnonzero(
        flag_run_starts(row_indices, needs_salt) | ~needs_salt
    )
    row_indices = row_indices[output_indices]
    return [
        np.array(doc_ids)[row_indices],
        np.array(text_hashes)[row_indices],
        starts[output_indices] - offsets[row_indices],
        np.maximum.reduceat(ends, output_indices) - offsets[row_indices],
        np.minimum.reduceat(anchors.view(np.int64), output_indices),
        is_shared[output_indices],
        (output_indices + 1) * needs_salt[output_indices],
    ]


def _anchor_slice(
    symbols: np.ndarray, offsets: np.ndarray, slice_start: int, strategy: AnchorStrategy
) -> tuple[np.ndarray, ...]:
    """Return the document row index, start, end and anchor of each segment in a slice of windows."""
    window_size = strategy.window
    slice_end = min(slice_start + _WINDOWS_PER_BATCH + window_size - 1, len(symbols))
    local_starts, anchors = strategy.anchors(
        symbols[slice_start:slice_end], window_size
    )
    starts = np.sort(
        np.append(
            local_starts + slice_start,
            offsets[(offsets > slice_start) & (offsets <= slice_end - window_size)],
        )
    )
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:] + window_size - 1, slice_end), offsets[row_indices + 1]
    )
    has_full_window = ends - starts >= window_size
    row_indices = row_indices[has_full_window]
    starts = starts[has_full_window]
    ends = ends[has_full_window]
    anchors = anchors[
        np.searchsorted(local_starts + slice_start, starts, side="right") - 1
    ]

    # Periodic text produces long runs of one anchor. Two segments per run suffice to detect that.
    is_run_start = flag_run_starts(row_indices, anchors)
    output_indices = np.flatnonzero(is_run_start | np.roll(is_run_start, 1))
    return (
        row_indices[output_indices],
        starts[output_indices],
        np.maximum.reduceat(ends, output_indices),
        anchors[output_indices],
    )


def _build_regions(
    doc_id: int,
    text_hash: int,
    text: bytes,
    starts: list[int],
    ends: list[int],
    anchors: list[int],
    strategy: AnchorStrategy,
) -> Iterator[tuple]:
    spans = merge_spans(zip(starts, ends, strict=True))
    first_segment_indices = np.searchsorted(starts, [start for start, _ in spans])
    clusters = np.minimum.reduceat(anchors, first_segment_indices).tolist()
    overlap = strategy.window - 1
    chunk_clusters = {
        (chunk_start, min(chunk_start + _WINDOWS_PER_BATCH + overlap, end)): cluster
        ^ chunk_idx
        for (start, end), cluster in zip(spans, clusters, strict=True)
        for chunk_idx, chunk_start in enumerate(
            range(start, end - overlap, _WINDOWS_PER_BATCH)
        )
    }
    for (start, end), content in zip(
        chunk_clusters, strategy.excerpts(text, list(chunk_clusters)), strict=True
    ):
        yield doc_id, text_hash, start, end - start, chunk_clusters[start, end], content
