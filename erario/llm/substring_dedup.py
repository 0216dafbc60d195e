"""Deduplicate passages across documents, keeping the copy in the earliest document.

Recompression maps identical passages to the same high-level symbols. A single shuffle of those
symbols identifies candidate shared regions. Only the windows in those regions are compared
individually, using 128-bit fingerprints of their word hashes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, size, when

from erario.llm.arrays import (
    MAX_BATCH_BYTES,
    arrow_schema,
    chunked,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    rows_in,
    flag_run_starts,
    iter_column_rows,
)
from erario.llm.recompression import window_anchors
from erario.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    with_document_key,
    unnest_rows,
    to_utf8,
    refresh_char_count,
)
from erario.llm.shared_regions import (
    AnchorStrategy,
    Span,
    partition_by_cluster,
    split_around_spans,
    find_shared_regions,
    with_spans,
)
from erario.operators.staging import RollingCheckpointer

MIN_WORDS = 50

_WINDOWS_SCHEMA = (
    "doc long, text_hash long, start int, end int, high long, low long, removed boolean"
)


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, and duplicates are detected on the original input. Adds
    `removed_spans`, the merged spans of removed word positions. Each removed word is deleted from
    `text` with its trailing whitespace; the remaining text is unchanged, and `n_chars` is updated.
    Duplicates within a document, or among rows with the same id, are kept. Documents with a null
    id are treated as a single document that sorts last.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    keyed_df = with_document_key(docs)
    checkpointer = RollingCheckpointer()
    strategy = AnchorStrategy(
        min_words,
        hash_words,
        window_anchors,
        _extract_word_spans,
        within_documents=False,
    )
    regions_df = find_shared_regions(keyed_df, strategy, checkpointer)
    annotated_df = with_spans(
        keyed_df, checkpointer.save(_find_duplicate_spans(regions_df, min_words))
    )

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = iter_column_rows(texts, starts, ends)
        return pa.array(
            [row[0] and _remove_word_spans(*row) for row in rows], pa.string()
        )

    # Pass null for texts with no spans to avoid serializing them from the JVM to Python.
    text = remove_spans(when(size("spans") > 0, to_utf8()), "spans.start", "spans.end")
    return refresh_char_count(
        unnest_rows(
            annotated_df, text=coalesce(text, "row.text"), removed_spans=col("spans")
        )
    )


def hash_words(text: bytes) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def _find_duplicate_spans(regions_df: DataFrame, window_size: int) -> DataFrame:
    """Return spans covering the regions' windows that also occur under a smaller `doc` id."""
    schema = arrow_schema(_WINDOWS_SCHEMA)

    def fingerprint_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunked(
            rows_in(batches), MAX_BATCH_BYTES, lambda region: len(region[-1])
        ):
            yield pa.record_batch(
                _deduplicate_windows_locally(*zip(*chunk, strict=True), window_size),
                schema,
            )

    min_doc_id = F.min("doc").over(Window.partitionBy("high", "low"))
    return (
        partition_by_cluster(regions_df)
        .mapInArrow(fingerprint_windows, _WINDOWS_SCHEMA)
        .withColumn("removed", col("removed") | (col("doc") > min_doc_id))
        .filter("removed")
        .select(*DOCUMENT_KEY_COLUMNS, "start", "end")
    )


def _deduplicate_windows_locally(
    region_doc_ids: Sequence[int],
    text_hashes: Sequence[int],
    region_starts: Sequence[int],
    contents: Sequence[bytes],
    window_size: int,
) -> list[np.ndarray]:
    """Deduplicate windows within a batch of regions and return the `_WINDOWS_SCHEMA` columns.

    Only the earliest document's copy of a window still needs a global comparison. The other copies
    are flagged as removed, merged into runs and emitted under salted keys, so even a passage that
    appears in a third of the corpus does not create a hot key.
    """
    word_hashes = list(map(hash_words, contents))
    offsets = lengths_to_offsets(map(len, word_hashes))
    window_counts = np.diff(offsets) - window_size + 1
    positions = concat_ranges(offsets[:-1], window_counts)
    region_indices = np.repeat(np.arange(len(region_doc_ids)), window_counts)
    high, low = (
        _hash_windows(np.concatenate(word_hashes), window_size, seed)[positions]
        for seed in (1, 2)
    )
    doc_ids = np.array(region_doc_ids)[region_indices]

    order = np.argsort(high)
    group_starts = np.flatnonzero(flag_run_starts(high[order], low[order]))
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids[order], group_starts),
        np.diff(group_starts, append=len(doc_ids)),
    )
    is_removed = np.empty(len(doc_ids), bool)
    is_removed[order] = doc_ids[order] > min_doc_ids

    output_indices = np.flatnonzero(
        flag_run_starts(region_indices, is_removed) | ~is_removed
    )
    region_indices = region_indices[output_indices]
    doc_ids = doc_ids[output_indices]
    is_removed = is_removed[output_indices]
    starts = (
        positions[output_indices]
        + (np.array(region_starts) - offsets[:-1])[region_indices]
    )
    ends = starts + np.diff(output_indices, append=len(positions)) + window_size - 1
    high = high[output_indices].view(np.int64)
    low = np.where(is_removed, doc_ids, low[output_indices].view(np.int64))
    return [
        doc_ids,
        np.array(text_hashes)[region_indices],
        starts,
        ends,
        high,
        low,
        is_removed,
    ]


def _hash_windows(word_hashes: np.ndarray, window_size: int, seed: int) -> np.ndarray:
    hashes = combine_hashes(word_hashes, np.uint64(seed))
    width = 1
    while width < window_size:
        offset = min(width, window_size - width)
        hashes = combine_hashes(hashes[:-offset], hashes[offset:])
        width = width + offset
    return hashes


def _extract_word_spans(text: bytes, spans: Sequence[Span]) -> list[bytes]:
    words = text.split()
    return [b" ".join(words[start:end]) for start, end in spans]


def _remove_word_spans(text: bytes, starts: list[int], ends: list[int]) -> str:
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | (byte_values >= 0x09) & (byte_values <= 0x0D)
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    return b"".join(split_around_spans(text, offsets[starts], offsets[ends])).decode(
        errors="replace"
    )
