"""Tests for recompression, and for passage deduplication against a brute-force window lookup."""

import numpy as np
import pytest

from erario.llm.recompression import recompress, window_anchors
from erario.llm.substring_dedup import hash_words, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("window", [1, 2, 9, 50])
@pytest.mark.parametrize("letters", ["a", "ab", "abcdefghijklmnop"])
def test_equal_windows_have_equal_interiors_and_anchors(window, letters):
    word_hashes = hash_words(
        " ".join(generate_overlapping_texts(window, 25, 120, letters)).encode()
    )
    levels = recompress(word_hashes, window)
    window_starts, anchors = window_anchors(word_hashes, window)
    parse_by_window = {}
    for start in range(len(word_hashes) - window + 1):
        interiors = [
            level.names[level.low[start] : level.high[start]].tolist()
            for level in levels
        ]
        parse = (
            interiors,
            anchors[np.searchsorted(window_starts, start, side="right") - 1],
        )
        assert (
            parse_by_window.setdefault(
                word_hashes[start : start + window].tobytes(), parse
            )
            == parse
        )
    assert len(parse_by_window) < len(word_hashes) - window + 1


def test_recompression_shortens_prose_and_yields_sparse_anchors():
    word_hashes = hash_words(generate_text(0, 20_000).encode())
    assert len(recompress(word_hashes, 50)[-1].names) < len(word_hashes) / 3
    assert len(window_anchors(word_hashes, 50)[0]) < len(word_hashes) / 10


@pytest.mark.parametrize(("min_words", "vocabulary"), [(3, 4), (50, 2), (50, 500)])
def test_removed_passages_match_brute_force(spark, min_words, vocabulary):
    vocabulary_words = brute_force.split_words(generate_text(0, vocabulary))
    passage = generate_text(1, 60)
    long_text = generate_text(2, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(vocabulary, 150, 3 * min_words, vocabulary_words),
    ]
    texts += [
        f"{generate_text(seed, 20)} {passage}\t{generate_text(seed + 500, 20)}"
        for seed in range(10, 70)
    ]
    texts += [
        f"{delimiter} {generate_text(size, size)} {delimiter}"
        for size in (49, 50)
        for delimiter in "AB"
    ]
    texts += [long_text, "\n".join(brute_force.split_words(long_text)[65_400:65_700])]
    rows = [(i * 37 % 251 - 100, text) for i, text in enumerate(texts)]

    result_df = remove_repeated_passages(create_documents_df(spark, rows), min_words)
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    expected = brute_force.find_duplicate_passage_spans(rows, min_words)
    for (doc_id, text), spans in zip(rows, expected, strict=True):
        assert list(map(tuple, results_by_id[doc_id].removed_spans)) == spans
        kept_words = brute_force.remove_spans(brute_force.split_words(text), spans)
        assert brute_force.split_words(results_by_id[doc_id].text) == kept_words
        assert spans or results_by_id[doc_id].text == text


def test_handles_whitespace_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a b a b"), (1, "a b a b"), (2, " x\n\na\tb  y\n")]
    rows += [(None, "b a z"), (None, "z z z")]
    result_df = remove_repeated_passages(create_documents_df(spark, rows), min_words=2)
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_chars") == [
        (None, "z", 1),
        (None, "z z z", 5),
        (1, "a b a b", 7),
        (1, "a b a b", 7),
        (2, " x\n\ny\n", 6),
    ]


def test_duplicate_split_across_regions_is_removed_as_one_span(spark):
    passage = generate_text(0, 150_000)
    result_df = remove_repeated_passages(
        create_documents_df(spark, [(1, passage), (2, f"a {passage} z")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "removed_spans", "text") == [
        (1, [], passage),
        (2, [(1, 150_001)], "a z"),
    ]
