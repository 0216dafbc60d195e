"""The lattice of all segmentations of words into pieces from a SentencePiece vocabulary.

The forward Viterbi pass computes the best score for reaching each position. That score is an exact
heuristic for a backward A* search, which therefore enumerates complete paths in score order
(Nagata 1994; Kudo 2018). Scores are fixed-point integers, so ties are exact.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from erario.llm.arrays import lengths_to_offsets, concat_ranges

# Fixed-point scale: the integer score for one unit of log-probability.
SCORE_UNIT = 1 << 20

_SPACE_MARKER = "▁"
_CODE_POINTS = 0x110001
_SEPARATOR = _CODE_POINTS - 1

# Character pairs are hashed into a table. This odd multiplier avoids collisions within alphabets.
_PAIR_FACTOR = 2047
_PAIR_SLOTS = 1 << 22

# An out-of-vocabulary character scores this much below the rarest piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10
_NO_PIECE = -1


def to_code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points as a uint32 array."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_char_pairs(code_points: np.ndarray) -> np.ndarray:
    return (code_points[:-1] * _PAIR_FACTOR + code_points[1:]) & (_PAIR_SLOTS - 1)


class Vocabulary:
    """The pieces and scores of a SentencePiece model, with a trie for matching them in text.

    A unigram model stores log-probabilities. A BPE model stores only its merge order, so each
    piece's probability is derived from its rank using Zipf's law.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        texts = [model.id_to_piece(i).replace(_SPACE_MARKER, " ") for i in ids]
        scores = [model.get_score(i) for i in ids]
        if all(score.is_integer() for score in scores):
            harmonic = sum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-math.log(rank * harmonic) for rank in range(1, len(ids) + 1)]
        int_scores = [round(score * SCORE_UNIT) for score in scores]

        self.pieces = dict(zip(texts, zip(ids, int_scores, strict=True), strict=True))
        self.longest = max(map(len, texts))
        self.unknown_score = min(int_scores) - _UNKNOWN_PENALTY * SCORE_UNIT
        # `_NO_PIECE` (-1) indexes the extra last entry, which holds the unknown score.
        self.scores = np.full(len(model) + 1, self.unknown_score)
        self.scores[ids] = int_scores

        self._unknown_id = model.unk_id()
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._byte_ids = (
            np.array(byte_ids, np.int32) if all(map(model.is_byte, byte_ids)) else None
        )
        surfaces = dict(zip(ids, map(str.encode, texts), strict=True))
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces[self._unknown_id] = model.decode([self._unknown_id]).encode()
        self.surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(model))], pa.binary()
        )
        self._build_trie()

        code_points = to_code_points("".join(texts))
        lengths = map(len, texts)
        self._within_a_piece = np.zeros(_PAIR_SLOTS, bool)
        self._within_a_piece[
            np.delete(
                _hash_char_pairs(code_points), lengths_to_offsets(lengths)[1:-1] - 1
            )
        ] = True

    def separates(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of adjacent character pairs guaranteed not to occur within any piece."""
        return ~self._within_a_piece.take(_hash_char_pairs(code_points))

    def _build_trie(self) -> None:
        """Build the trie. `_steps[n]` encodes the (parent, code point) transition to node n + 1."""
        transitions, piece_by_node = {}, {}
        for text, (piece_id, _) in self.pieces.items():
            node = 0
            for char in text:
                node = transitions.setdefault(
                    node * _CODE_POINTS + ord(char), len(transitions) + 1
                )
            piece_by_node[node] = piece_id
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        nodes = range(len(transitions) + 1)
        self._piece_at = np.array(
            [piece_by_node.get(node, _NO_PIECE) for node in nodes], np.int32
        )

    def edges(self, code_points: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece matched in separator-delimited words.

        Every character gets an edge, even if it is out of vocabulary.
        """
        starts = np.flatnonzero(code_points != _SEPARATOR).astype(np.int32)
        nodes = np.zeros(len(starts), np.int64)
        matches = []
        for length in range(1, self.longest + 1):
            nodes = (
                self._steps.get_indexer(
                    nodes * _CODE_POINTS + code_points[length - 1 :][starts]
                )
                + 1
            )
            pieces = self._piece_at[nodes]
            terminal = (
                slice(None) if length == 1 else np.flatnonzero(pieces != _NO_PIECE)
            )
            matches.append(
                (starts[terminal], starts[terminal] + length, pieces[terminal])
            )
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    def fallback(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids for out-of-vocabulary characters and the number of ids per character.

        Uses byte fallback if the model supports it, and the unknown id otherwise.
        """
        if self._byte_ids is None:
            return np.full(len(code_points), self._unknown_id), np.ones(
                len(code_points), np.int64
            )
        utf8 = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        byte_counts = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        return self._byte_ids[np.frombuffer(utf8, np.uint8)], byte_counts


class Lattice:
    """The concatenated lattices of a batch of words, scored in one vectorized forward pass.

    `best_ids` and `best_scores` describe each word's best path, and `regrets` holds the score gap
    between its best and second-best paths.
    """

    def __init__(
        self, vocabulary: Vocabulary, code_points: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._vocabulary = vocabulary
        self._firsts = lengths_to_offsets(lengths + 1)[:-1]
        self._lasts = self._firsts + lengths
        self._codes = np.full(len(code_points) + len(lengths), _SEPARATOR, np.int32)
        self._codes[concat_ranges(self._firsts, lengths)] = code_points

        starts, ends, pieces, path_scores = self._run_forward(lengths)
        self.best_scores = self._forward[self._lasts]
        losses = self._forward[ends] - path_scores
        optimal_edges = np.flatnonzero(losses == 0)
        backpointers = np.zeros(len(self._codes), np.int64)
        np.maximum.at(backpointers, ends[optimal_edges], optimal_edges)
        path = self._trace_back(starts, backpointers)
        self.best_ids = self._ids(path, pieces[backpointers[path]])

        # A second-best path takes exactly one alternative edge into a node on the best path.
        losses[backpointers[path]] = np.iinfo(np.int64).max
        min_alt_losses = np.full(len(self._codes), np.iinfo(np.int64).max)
        np.minimum.at(min_alt_losses, ends, losses)
        self.regrets = np.minimum.reduceat(
            min_alt_losses[path], np.searchsorted(path, self._firsts)
        )

    def _run_forward(self, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Populate `_forward` and return the edges with the best score of a path ending in each."""
        edges = self._vocabulary.edges(self._codes)
        depths = np.arange(len(self._codes)) - np.repeat(self._firsts, lengths + 1)
        depths = depths.astype(np.min_scalar_type(lengths.max()))[edges[1]]
        order = np.argsort(depths, kind="stable")
        starts, ends, pieces = (column[order] for column in edges)
        path_scores = self._vocabulary.scores[pieces]
        self._forward = np.full(len(self._codes), np.iinfo(np.int64).min)
        self._forward[self._firsts] = 0
        bounds = np.cumsum(np.bincount(depths)).tolist()
        for depth_slice in map(slice, bounds, bounds[1:]):
            path_scores[depth_slice] += self._forward[starts[depth_slice]]
            np.maximum.at(self._forward, ends[depth_slice], path_scores[depth_slice])
        return starts, ends, pieces, path_scores

    def _trace_back(self, starts: np.ndarray, backpointers: np.ndarray) -> np.ndarray:
        """Return the end node of every piece on the best paths, in ascending order."""
        is_word_start, on_path = np.zeros((2, len(self._codes)), bool)
        is_word_start[self._firsts] = True
        nodes = self._lasts
        while len(nodes):
            on_path[nodes] = True
            nodes = starts[backpointers[nodes]]
            nodes = nodes[~is_word_start[nodes]]
        return np.flatnonzero(on_path)

    def _ids(self, path: np.ndarray, pieces: np.ndarray) -> pa.LargeListArray:
        is_unknown = pieces == _NO_PIECE
        id_counts = np.ones(len(pieces), np.int64)
        fallback_ids, id_counts[is_unknown] = self._vocabulary.fallback(
            self._codes[path[is_unknown] - 1]
        )
        ids = np.repeat(pieces, id_counts)
        ids[ids == _NO_PIECE] = fallback_ids
        word_bounds = np.append(np.searchsorted(path, self._firsts), len(path))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(id_counts)[word_bounds], ids
        )

    def ranked_paths(
        self, word_indices: Sequence[int]
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield paths through the given word sequence, best first, using backward A* search.

        Each result holds the path's loss relative to the best path and its piece ids per word.
        """
        incoming = [
            _IncomingEdges(self._vocabulary, *self._word(i)) for i in word_indices
        ]
        tiebreaker = count()
        # On equal loss, expand the node nearest the start so that ties do not blow up the frontier.
        frontier = [(0, len(word_indices), 0, next(tiebreaker), None)]
        while frontier:
            loss, word_pos, node, _, tail = heapq.heappop(frontier)
            if node == 0 and word_pos > 0:
                word_pos, node = word_pos - 1, incoming[word_pos - 1].last_node
            if node == 0:
                ids = [[] for _ in word_indices]
                while tail:
                    word_pos, piece_ids, tail = tail
                    ids[word_pos] += piece_ids
                yield loss, ids
                continue
            for start, edge_loss, piece_ids in incoming[word_pos][node]:
                new_tail = (word_pos, piece_ids, tail)
                heapq.heappush(
                    frontier,
                    (loss + edge_loss, word_pos, start, next(tiebreaker), new_tail),
                )

    def _word(self, word_idx: int) -> tuple[str, list[int]]:
        start = self._firsts[word_idx]
        end = self._lasts[word_idx]
        text = self._codes[start:end].tobytes().decode("utf-32-le")
        return text, self._forward[start : end + 1].tolist()


class _IncomingEdges(dict):
    """Lazily maps each node of one word to its incoming edges, as (start, loss, ids) tuples.

    An edge's loss is the node's forward score minus the score of the best path via that edge.
    """

    def __init__(
        self, vocabulary: Vocabulary, text: str, forward_scores: list[int]
    ) -> None:
        self._vocabulary = vocabulary
        self._text = text
        self._forward = forward_scores
        self.last_node = len(text)

    def __missing__(self, node: int) -> list[tuple[int, int, list[int]]]:
        vocabulary = self._vocabulary
        forward_scores = self._forward
        edges = []
        for start in range(max(node - vocabulary.longest, 0), node):
            if entry := vocabulary.pieces.get(self._text[start:node]):
                ids, score = [entry[0]], entry[1]
            elif start == node - 1:
                ids = vocabulary.fallback(np.array([ord(self._text[start])]))[
                    0
                ].tolist()
                score = vocabulary.unknown_score
            else:
                continue
            edges.append(
                (start, forward_scores[node] - forward_scores[start] - score, ids)
            )
        self[node] = edges
        return edges
