"""Recompression (Jeż 2015): a locally consistent parse of word sequences.

Each round compresses every run of a symbol, partitions the symbols into left and right sets, and
compresses every left symbol followed by a right one. A new symbol is named by the hash of what it
replaces and its side is one bit of that hash, so all tasks agree without a shared dictionary.

How a step compresses a window's first and last symbols can depend on the surrounding text, so the
step excludes them from the window's interior. The remaining interior is the same sequence of
symbols wherever the window occurs.
"""

import math
from typing import NamedTuple

import numpy as np

from erario.llm.arrays import combine_hashes, lengths_to_offsets, flag_run_starts

# Approximate fraction of symbols remaining after each round.
_SHRINKAGE = 0.75

# Stop when a window has about this many symbols; further rounds would leave its interior empty.
_SYMBOLS_PER_WINDOW = 16

# An anchor spans at least this fraction of a window, so that common phrases do not match.
_ANCHOR_SHARE = 0.2


class Level(NamedTuple):
    """A parse level: symbol hashes (`names`), their `bounds` in words, and window interiors."""

    names: np.ndarray
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def name_runs(self) -> "Level":
        """Compress each maximal run into one symbol. A window's outer runs may extend beyond it."""
        is_start = flag_run_starts(self.names)
        starts = np.flatnonzero(is_start)
        run_ids = np.cumsum(is_start) - 1
        names = self.names[starts]
        lengths = np.diff(starts, append=len(is_start))
        runs = np.flatnonzero(lengths > 1)
        names[runs] = combine_hashes(names[runs], lengths[runs].astype(np.uint64))
        low = run_ids.take(self.low, mode="clip") + 1
        high = run_ids.take(self.high - 1, mode="clip")
        return Level(names, self.bounds[np.append(starts, -1)], low, high)

    def name_pairs(self, bit: int) -> "Level":
        """Compress each left-right pair into one symbol. A pair may cross a window boundary."""
        is_left = self.names >> np.uint64(bit) & np.uint64(1) > 0
        is_start = np.append(True, ~is_left[:-1] | is_left[1:])
        starts = np.flatnonzero(is_start)
        num_starts_before = lengths_to_offsets(is_start)
        names = self.names[starts]
        right_indices = np.flatnonzero(~is_start)
        names[num_starts_before[right_indices] - 1] = combine_hashes(
            self.names[right_indices - 1], self.names[right_indices]
        )
        low = num_starts_before.take(
            self.low + ~is_left.take(self.low, mode="clip"), mode="clip"
        )
        high = num_starts_before.take(
            self.high - is_left.take(self.high - 1, mode="clip"), mode="clip"
        )
        return Level(names, self.bounds[np.append(starts, -1)], low, high)

    def phrases(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and end of the shortest phrase covering `words` words at each symbol."""
        ends = np.searchsorted(self.bounds, self.bounds[:-1] + words)
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(combine_hashes(self.names[:-1], self.names[1:]))
        )
        return (
            combine_hashes(
                self.names, prefix_sums.take(ends - 1, mode="clip") - prefix_sums
            ),
            ends,
        )


def recompress(words: np.ndarray, window: int) -> list[Level]:
    """Return the parse of the hashed words before the first round and after each round."""
    starts = np.arange(len(words) - window + 1)
    levels = [Level(words, np.arange(len(words) + 1), starts, starts + window)]
    for bit in range(max(1, round(math.log(_SYMBOLS_PER_WINDOW / window, _SHRINKAGE)))):
        levels.append(levels[-1].name_runs().name_pairs(bit))
    return levels


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the new anchor at each.

    A window's anchor is the minimum phrase hash in its interior, at the highest level where a
    phrase fits. One always fits at word level, so even a window inside one long run has an anchor.
    """
    anchors = np.empty(len(words) - window + 1, np.uint64)
    pending = np.arange(len(anchors))
    for level in reversed(recompress(words, window)):
        phrase_hashes, ends = level.phrases(math.ceil(_ANCHOR_SHARE * window))
        low = level.low[pending]
        high = level.high[pending]
        run_starts = np.flatnonzero(flag_run_starts(low, high))
        window_counts = np.diff(run_starts, append=len(pending))
        range_starts = low[run_starts]
        range_ends = np.searchsorted(ends, high[run_starts], side="right")
        range_bounds = np.column_stack([range_starts, range_ends]).ravel()
        min_hashes = np.minimum.reduceat(
            np.append(phrase_hashes, np.uint64(0)), range_bounds
        )[::2]
        anchors[pending] = np.repeat(min_hashes, window_counts)
        pending = pending[np.repeat(range_starts >= range_ends, window_counts)]
        if not len(pending):
            break
    change_positions = np.flatnonzero(flag_run_starts(anchors))
    return change_positions, anchors[change_positions]
