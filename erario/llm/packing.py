"""Sorting and compression utilities for large integer arrays."""

import numpy as np
import zstandard

from erario.llm.arrays import flag_run_starts


def radix_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by unsigned columns, most significant column first.

    Uses a radix sort that packs each digit and its row index into one 64-bit word, because sorting
    the words directly is several times faster than an argsort.
    """
    row_indices = np.arange(len(columns[0]), dtype=np.uint64)
    index_bits = max(len(row_indices) - 1, 1).bit_length()
    order = None
    for column in reversed(columns):
        for shift in range(0, int(column.max(initial=1)).bit_length(), 64 - index_bits):
            words = (column if order is None else column[order]) >> np.uint64(shift)
            words <<= np.uint64(index_bits)
            words |= row_indices
            words.sort()
            words &= np.uint64(2**index_bits - 1)
            order = (
                words.view(np.int64) if order is None else order[words.view(np.int64)]
            )
    return order


def delta_encode(values: np.ndarray, restarts: np.ndarray | int = 0) -> np.ndarray:
    """Delta-encode `values`, keeping absolute values at `restarts`. Decode with `np.cumsum`."""
    deltas = values.copy()
    deltas[1:] -= values[:-1]
    deltas[restarts] = values[restarts]
    return deltas


def sort_pairs(
    primary: np.ndarray, secondary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `radix_argsort` order of the pairs, and both columns in that order.

    The primary key determines most of the order, so only runs it leaves unsorted are re-sorted.
    """
    order = radix_argsort(primary)
    primary = primary[order]
    secondary = secondary[order]
    is_run_start = flag_run_starts(primary)
    run_ids = np.cumsum(is_run_start)
    is_unsorted = np.zeros(len(primary) + 1, bool)
    is_unsorted[run_ids[1:][(secondary[1:] < secondary[:-1]) & ~is_run_start[1:]]] = (
        True
    )
    rows = np.flatnonzero(is_unsorted[run_ids])
    sorted_rows = rows[radix_argsort(run_ids[rows].view(np.uint64), secondary[rows])]
    order[rows], secondary[rows] = order[sorted_rows], secondary[sorted_rows]
    return order, primary, secondary


class Packer:
    """Packs integer arrays into compressed bytes.

    Each array is stored as byte planes, omitting high-order planes that are all zero.
    """

    def __init__(self) -> None:
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, *arrays: np.ndarray) -> bytes:
        """Serialize and compress the arrays. Signed values are stored as raw bit patterns."""
        header, planes = [len(arrays)], []
        for values in arrays:
            unsigned = values.view(f"u{values.itemsize}")
            width = (int(unsigned.max(initial=0)).bit_length() + 7) // 8
            header += [len(values), width]
            planes.append(
                values.view(np.uint8).reshape(-1, values.itemsize).T[:width].copy()
            )
        return self._compressor.compress(b"".join([np.array(header, "<u4"), *planes]))

    def unpack(self, packed: bytes) -> list[np.ndarray]:
        """Decompress and deserialize the arrays, returning each as uint64."""
        data = self._decompressor.decompress(packed)
        num_arrays = int.from_bytes(data[:4], "little")
        arrays, offset = [], 4 + 8 * num_arrays
        for size, width in (
            np.frombuffer(data, "<u4", 2 * num_arrays, 4).reshape(-1, 2).tolist()
        ):
            values = np.zeros((size, 8), np.uint8)
            for plane in range(width):
                values[:, plane] = np.frombuffer(
                    data, np.uint8, size, offset + plane * size
                )
            arrays.append(values.view("<u8").ravel())
            offset += size * width
        return arrays
