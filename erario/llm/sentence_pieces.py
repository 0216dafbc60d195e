"""Encode whole documents into their N-best SentencePiece segmentations, and decode token ids.

Text is split into words at boundaries that no piece can cross, which also works for scripts without
spaces. A document's lattice is therefore a chain of word lattices. Its N-best paths can differ from
the best path only in the N - 1 words with the smallest score gap to their second-best path, so the
backward search is limited to those words. Alternative segmentations are stored as edits to the best
one and take a few bytes each, regardless of document length. No shuffle is required.

For a unigram model, the best path matches SentencePiece's own encoding. For a BPE model, it is a
valid encoding that decodes to the same text, but may differ from the result of the BPE merges.
"""

import os
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    reverse,
    size,
)

from erario.functions.columns import as_column
from erario.llm.arrays import arrow_schema, chunked, lengths_to_offsets
from erario.llm.piece_lattice import SCORE_UNIT, Lattice, Vocabulary, to_code_points
from erario.llm.rows import nest_rows, text_or_empty, unnest_rows

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_CHARS_PER_BATCH = 1 << 20
_ENCODING_SCHEMA = (
    "ids array<int>, score double, alternatives array<struct<score: double, "
    "edits: array<struct<at: int, replaced: int, ids: array<int>>>>>, round_trips boolean"
)


def read_model(path: str | None = None) -> bytes:
    """Read a serialized model, defaulting to `DEFAULT_MODEL_FILE` under `$TOKENIZER_DIR`.

    The model is shipped to executors with the tasks, so only the driver needs the file.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE), "rb"
    ) as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, n_best: int = 4) -> DataFrame:
    """Add the best segmentation of `text` as `ids`, along with its log-probability `score`.

    `alternatives` holds up to `n_best` - 1 next-best segmentations in descending `score` order,
    with deterministic tie-breaking. Each of their `edits` substitutes its `ids` for `replaced`
    tokens of the best segmentation, starting at index `at`; `explode_segmentations` applies them.
    `round_trips` indicates whether `ids` decode to exactly the original text. Null or empty text
    yields no ids and a score of 0.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    schema = arrow_schema(_ENCODING_SCHEMA)

    @arrow_udf(_ENCODING_SCHEMA)
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = PieceTokenizer(model)
        for texts in batches:
            for chunk in chunked((text.as_py() for text in texts), _CHARS_PER_BATCH):
                yield pa.record_batch(
                    tokenizer.encode(chunk, n_best), schema
                ).to_struct_array()

    encoded_df = nest_rows(docs).withColumn("encoded", encode_batches(text_or_empty()))
    return unnest_rows(
        encoded_df, **{name: col("encoded")[name] for name in schema.names}
    )


def explode_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Explode the output of `encode_documents` into one row per segmentation.

    Each row has the segmentation's one-based `rank`, its `ids` and its `score`.
    """

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["at"] + edit["replaced"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["at"]), edit["ids"], suffix)

    segmentations = posexplode(array_prepend("row.alternatives", lit(None)))
    exploded_df = nest_rows(encoded_df).select(
        "row", segmentations.alias("place", "other")
    )
    ids = aggregate(reverse("other.edits"), col("row.ids"), apply_edit)
    return unnest_rows(
        exploded_df,
        rank=col("place") + 1,
        ids=coalesce(ids, "row.ids"),
        score=coalesce("other.score", "row.score"),
    ).drop("alternatives")


def decode_ids(ids: Column | str, model: bytes) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control ids, null elements and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes decode to
    the replacement character.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = PieceTokenizer(model)
        for id_lists in batches:
            yield pa.array(tokenizer.decode(id_lists), pa.string())

    return decode_batches(as_column(ids))


class PieceTokenizer:
    """Batch encoder and decoder for a SentencePiece model, instantiated once per task."""

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._vocabulary = Vocabulary(self._model)
        self._prefix = self._by_model("a").removesuffix("a")
        probe = " A  ﬁ\t\n"
        self._alters_text = self._by_model(probe) != self._prefix + probe

    def _by_model(self, text: str) -> str:
        return self._model.normalize(text).replace("▁", " ")

    def _normalized(self, text: str) -> str:
        """Normalize text, bypassing the model's normalizer if it is a no-op.

        The bypass also keeps a literal whitespace marker (U+2581) distinct from a space.
        """
        if self._alters_text:
            return self._by_model(text)
        return self._prefix + text if text else ""

    def encode(self, texts: Sequence[str], n_best: int) -> list:
        """Encode a batch of texts into the columns added by `encode_documents`."""
        normalized = list(map(self._normalized, texts))
        if not any(normalized):
            empty_lists = [[] for _ in texts]
            return [
                empty_lists,
                [0.0] * len(texts),
                empty_lists,
                [not text for text in texts],
            ]
        lattice, word_indices, doc_offsets = self._lattice(normalized)

        ids_per_word = lattice.best_ids.take(word_indices)
        id_offsets = ids_per_word.offsets.to_numpy()
        flat_ids = ids_per_word.values.to_numpy()
        ids = pa.ListArray.from_arrays(
            id_offsets[doc_offsets].astype(np.int32), flat_ids
        )
        scores = np.diff(
            lengths_to_offsets(lattice.best_scores[word_indices])[doc_offsets]
        )
        score_gaps = lattice.regrets[word_indices]

        def iter_alternatives(start: int, end: int, best_score: int) -> Iterator[tuple]:
            smallest_gap_indices = np.argsort(score_gaps[start:end], kind="stable")[
                : n_best - 1
            ]
            candidate_words = start + np.sort(smallest_gap_indices)
            edit_positions = (id_offsets[candidate_words] - id_offsets[start]).tolist()
            best_ids = [
                flat_ids[id_offsets[i] : id_offsets[i + 1]].tolist()
                for i in candidate_words
            ]
            for loss, path in lattice.ranked_paths(
                word_indices[candidate_words].tolist()
            ):
                candidate_edits = zip(edit_positions, best_ids, path, strict=True)
                if edits := [
                    (pos, len(old), new)
                    for pos, old, new in candidate_edits
                    if old != new
                ]:
                    yield (best_score - loss) / SCORE_UNIT, edits

        documents = zip(
            doc_offsets[:-1].tolist(),
            doc_offsets[1:].tolist(),
            scores.tolist(),
            strict=True,
        )
        alternatives = [
            list(islice(iter_alternatives(*document), n_best - 1))
            for document in documents
        ]
        round_trips = [
            decoded == text
            for decoded, text in zip(self.decode(ids), texts, strict=True)
        ]
        return [ids, scores / SCORE_UNIT, alternatives, round_trips]

    def _lattice(self, texts: Sequence[str]) -> tuple[Lattice, np.ndarray, np.ndarray]:
        """Return a lattice of distinct words, each word's index in it, and per-text word offsets."""
        code_points = to_code_points("".join(texts))
        is_boundary = np.pad(self._vocabulary.separates(code_points), 1)
        text_offsets = lengths_to_offsets(map(len, texts))
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(code_points)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        lengths = pc.binary_length(words.dictionary).to_numpy() // 4
        word_code_points = np.frombuffer(
            words.dictionary.buffers()[2], "<i4", lengths.sum()
        )
        lattice = Lattice(self._vocabulary, word_code_points, lengths)
        return (
            lattice,
            words.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def decode(self, id_lists: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids to text."""
        surfaces = self._vocabulary.surfaces
        ids = id_lists.flatten()
        in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(surfaces)))
        pieces = surfaces.take(pc.if_else(in_vocabulary, ids, None)).fill_null(b"")
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, pieces), b"")
        return [
            (
                data.decode(errors="replace").removeprefix(self._prefix)
                if is_valid
                else None
            )
            for data, is_valid in zip(
                joined.to_pylist(), id_lists.is_valid().to_pylist(), strict=True
            )
        ]
