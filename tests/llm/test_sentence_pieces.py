"""Tests for n-best segmentation against brute force and SentencePiece, and for round trips."""

import pyarrow as pa
import pytest
import sentencepiece

from erario.llm.piece_lattice import SCORE_UNIT, Vocabulary, to_code_points
from erario.llm.sentence_pieces import (
    PieceTokenizer,
    decode_ids,
    encode_documents,
    explode_segmentations,
    read_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.llm.unigram_model import build_unigram_model
from tests.support import evaluate, plan_of


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_model()


def best_segmentation_scores(
    text: str, vocabulary: Vocabulary, n_best: int
) -> list[int]:
    """Return the top `n_best` segmentation scores, using dynamic programming over prefixes."""
    prefix_scores = [[0]]
    for end in range(1, len(text) + 1):
        scores = []
        for start in range(max(0, end - vocabulary.longest), end):
            fallback = (0, vocabulary.unknown_score) if start == end - 1 else None
            if piece := vocabulary.pieces.get(text[start:end], fallback):
                scores += [score + piece[1] for score in prefix_scores[start]]
        prefix_scores.append(sorted(scores, reverse=True)[:n_best])
    return prefix_scores[-1]


@pytest.mark.parametrize("n_best", [1, 2, 4, 25])
def test_n_best_scores_match_reference(model, n_best):
    texts = [text for text in EDGE_CASE_TEXTS if text] + [
        generate_text(seed, 30) for seed in range(20)
    ]
    texts += [
        "the the the the",
        "a" * 300,
        "if x:\n        return    y",
        "internationalisation",
    ]
    texts += ["".join(generate_text(seed, 60).split()) for seed in range(3)] + [
        "привет,мир漢字です。" * 9
    ]
    vocabulary = Vocabulary(sentencepiece.SentencePieceProcessor(model_proto=model))
    _, best_scores, alternatives_per_text, _ = PieceTokenizer(model).encode(
        texts, n_best
    )
    for text, best_score, alternatives in zip(
        texts, best_scores, alternatives_per_text, strict=True
    ):
        actual = [
            round(SCORE_UNIT * score)
            for score in (best_score, *(alt[0] for alt in alternatives))
        ]
        assert actual == best_segmentation_scores(f" {text}", vocabulary, n_best), text


def test_splits_text_without_spaces_but_never_inside_a_piece(model):
    vocabulary = Vocabulary(sentencepiece.SentencePieceProcessor(model_proto=model))
    assert not any(
        vocabulary.separates(to_code_points(piece)).any() for piece in vocabulary.pieces
    )
    assert vocabulary.separates(to_code_points("漢字語😀")).all()
    assert vocabulary.separates(to_code_points("to be")).tolist() == [
        False,
        True,
        False,
        False,
    ]


def test_piece_can_span_a_space():
    model = build_unigram_model({"▁": -1.5, "a": -2.5, "b": -2.25, "a▁b": -1.25})
    ids = PieceTokenizer(model).encode(["b a b a"], 1)[0].to_pylist()
    assert ids == sentencepiece.SentencePieceProcessor(model_proto=model).encode(
        ["b a b a"]
    )


def test_unigram_segmentations_match_sentencepiece(spark):
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "ab",
        "bc",
        "▁ab",
        "abc",
        "ca",
        "▁c",
        "cab",
        "bb",
    ]
    model = build_unigram_model(
        {piece: -(1.37**rank) for rank, piece in enumerate(pieces, start=1)}
    )
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["abc", "  cab   bb ", "abbca", "a", "bca c"]
    encoded_df = encode_documents(
        create_documents_df(spark, enumerate(texts)), model, n_best=5
    )
    rows = explode_segmentations(encoded_df).orderBy("rank").collect()
    for text in texts:
        assert [
            row.ids for row in rows if row.text == text
        ] == processor.nbest_encode_as_ids(text, 5)


def test_segmentations_are_distinct_and_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200),
        "<s> <0x41> </s>",
        generate_text(2, 200_000),
        "漢" * 5000,
        "one",
    ]
    encoded_df = encode_documents(
        create_documents_df(spark, enumerate(texts)), model, n_best=3
    )
    assert "Exchange" not in plan_of(encoded_df)
    rows = (
        explode_segmentations(encoded_df)
        .withColumn("back", decode_ids("ids", model))
        .collect()
    )
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    for doc_id, text in enumerate(texts):
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        assert 1 <= len({tuple(row.ids) for row in doc_rows}) == len(doc_rows) <= 3
        assert all(row.round_trips and row.back == (text or "") for row in doc_rows)
        assert all(processor.decode(row.ids) == text for row in doc_rows if text)


def test_empty_texts_produce_no_token_ids(model):
    assert PieceTokenizer(model).encode(["", ""], 4) == [
        [[], []],
        [0.0, 0.0],
        [[], []],
        [True, True],
    ]


def test_decoding_skips_control_and_invalid_ids(spark, model):
    word_ids = sentencepiece.SentencePieceProcessor(model_proto=model).encode("word")
    id_lists = [None, [], [1, *word_ids, None, -5, 10**6, 2], [3 + 0xFF]]
    decoded = evaluate(spark, decode_ids("ids", model), "ids array<int>", id_lists)
    assert decoded == [None, "", "word", "\N{REPLACEMENT CHARACTER}"]


def test_decodes_ids_encoded_by_sentencepiece(model):
    texts = [generate_text(seed, 40) for seed in range(5)]
    ids = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert PieceTokenizer(model).decode(pa.array(ids)) == texts
