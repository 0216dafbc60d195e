"""Remove all long byte substrings that occur more than once in a corpus (Lee et al. 2022).

Suffixes are ranked by distributed prefix doubling. Winnowing (Schleimer et al. 2003) first filters
out suffixes that are guaranteed to be unique, so most of the corpus does not need to be sorted.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, size, when

from erario.llm.arrays import flag_run_starts, iter_column_rows
from erario.llm.prefix_doubling import BLOCK_POSITIONS, find_repeated_spans
from erario.llm.rows import with_document_key, unnest_rows, to_utf8, refresh_char_count
from erario.llm.shared_regions import (
    AnchorStrategy,
    Span,
    split_around_spans,
    find_shared_regions,
    with_spans,
)
from erario.operators.staging import RollingCheckpointer

MIN_BYTES = 400

# Any odd base works for a rolling hash modulo 2 ** 64. Collisions only add suffixes to the sort.
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_positions: int = BLOCK_POSITIONS
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also occurs at another position.

    Occurrences may be in the same document and may overlap. All copies are removed, so a duplicate
    row loses all its text unless it is shorter than `min_bytes`. Ids do not affect the result and
    may be null.

    Adds `n_bytes` (the original length), `removed_spans` (the merged byte spans) and `kept_bytes`
    (the exact remaining bytes). `text` is set to the remaining bytes, minus any characters split
    by a span boundary, and `n_chars` is updated. A larger `block_positions` uses more memory per
    task but sends fewer, larger messages; increase it with cluster size.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    keyed_df = with_document_key(docs)
    checkpointer = RollingCheckpointer()
    strategy = AnchorStrategy(
        min_bytes,
        _to_byte_array,
        Minimizers(),
        _extract_byte_spans,
        within_documents=True,
    )
    regions_df = find_shared_regions(keyed_df, strategy, checkpointer)
    annotated_df = with_spans(
        keyed_df,
        find_repeated_spans(regions_df, min_bytes, checkpointer, block_positions),
    )

    @arrow_udf("binary")
    def get_remaining_bytes(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        rows = iter_column_rows(texts, starts, ends)
        return pa.array(
            [row[0] and b"".join(split_around_spans(*row)) for row in rows], pa.binary()
        )

    @arrow_udf("string")
    def get_remaining_text(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        rows = iter_column_rows(texts, starts, ends)
        return pa.array(
            [row[0] and _decode_parts(split_around_spans(*row)) for row in rows],
            pa.string(),
        )

    # Pass null for texts with no spans to avoid serializing them from the JVM to Python.
    udf_args = (when(size("spans") > 0, to_utf8()), "spans.start", "spans.end")
    deduplicated_df = unnest_rows(
        annotated_df,
        text=coalesce(get_remaining_text(*udf_args), "row.text"),
        n_bytes=F.length(to_utf8()).cast("long"),
        removed_spans=col("spans"),
        kept_bytes=coalesce(get_remaining_bytes(*udf_args), to_utf8()),
    )
    return refresh_char_count(deduplicated_df)


class Minimizers:
    """Anchors each window at its minimizer, the leftmost k-gram with the smallest hash."""

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(
        self, data: np.ndarray, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # The number of candidate k-grams per window is a power of two near a third of its size.
        num_candidates = 1 << max(window_size // 3, 1).bit_length() - 1
        hashes = self._rolling_hashes(data, window_size - num_candidates + 1)
        position_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        for step in range(num_candidates.bit_length() - 1):
            minimizers = np.minimum(minimizers[: -(1 << step)], minimizers[1 << step :])
        segment_starts = np.flatnonzero(flag_run_starts(minimizers))
        return segment_starts, hashes[minimizers[segment_starts] & position_mask]

    def _rolling_hashes(self, data: np.ndarray, length: int) -> np.ndarray:
        if len(self._powers) < len(data):
            self._powers, self._inverse_powers = (
                np.cumprod(
                    np.full(len(data), pow(_HASH_BASE, exponent, 2**64), np.uint64)
                )
                for exponent in (1, -1)
            )
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._inverse_powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[length:] - prefix_sums[:-length]
        return hashes * self._powers[: len(hashes)]


def _to_byte_array(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _extract_byte_spans(text: bytes, spans: Sequence[Span]) -> list[bytes]:
    return [text[start:end] for start, end in spans]


def _decode_parts(parts: list[bytes]) -> str:
    return "".join(part.decode(errors="ignore") for part in parts)
