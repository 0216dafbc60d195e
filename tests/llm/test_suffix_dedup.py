"""Tests for prefix-doubling deduplication against brute-force counting of byte substrings."""

import numpy as np
import pytest

from erario.llm.packing import Packer, radix_argsort, sort_pairs
from erario.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
)
from tests.support import collect_sorted_rows


def assert_matches_brute_force(spark, texts, min_bytes, **settings):
    result_df = remove_repeated_bytes(
        create_documents_df(spark, enumerate(texts)), min_bytes, **settings
    )
    actual = collect_sorted_rows(
        result_df, "doc_id", "removed_spans", "kept_bytes", "n_bytes"
    )
    expected = brute_force.find_duplicate_byte_spans(texts, min_bytes)
    for text, expected_spans, (_, removed_spans, kept_bytes, n_bytes) in zip(
        texts, expected, actual, strict=True
    ):
        text_bytes = (text or "").encode()
        assert list(map(tuple, removed_spans)) == expected_spans
        assert (kept_bytes, n_bytes) == (
            bytes(brute_force.remove_spans(text_bytes, expected_spans)),
            len(text_bytes),
        )
    assert any(expected) and not all(expected)


@pytest.mark.parametrize("min_bytes", [1, 7, 14, 23])
def test_removes_short_duplicates_over_a_small_alphabet(spark, min_bytes):
    texts = generate_overlapping_texts(
        min_bytes, 150, 25, ["a", "b", "\x00", "é", "ab"]
    )
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, *texts], min_bytes, block_positions=500
    )


def test_removes_duplicates_of_at_least_400_bytes(spark):
    def generate_ascii_text(seed: int, size: int) -> str:
        return generate_text(seed, size).encode("ascii", "ignore").decode()[:size]

    passage = generate_text(1, 90)
    long_text = generate_text(2, 30_000)
    texts = [
        *generate_overlapping_texts(
            0, 120, 150, brute_force.split_words(generate_text(0, 300))
        ),
        *(
            f"{generate_text(seed, 30)}{passage}{generate_text(-seed - 500, 30)}"
            for seed in range(10, 70)
        ),
        *(
            f"{left}{generate_ascii_text(3, 400)}{right}"
            for left, right in ("AB", "CD")
        ),
        *(
            f"{left}{generate_ascii_text(4, 399)}{right}"
            for left, right in ("AB", "CD")
        ),
        *(
            generate_ascii_text(5, 500),
            generate_ascii_text(5, 500)[:250],
            generate_ascii_text(5, 500)[250:],
        ),
        *("x" * 400, "y" * 401, "z" * 200_000),
        f"{long_text} {long_text[55_000:56_000]}",
    ]
    assert_matches_brute_force(spark, texts, 400, block_positions=20_000)


def test_deduplicates_regardless_of_id_and_drops_partial_utf8_characters_from_text(
    spark,
):
    rows = [
        (1, "repeated"),
        (1, "repeated"),
        (None, "1 sharedé"),
        (None, "2 sharedè"),
        (2, None),
    ]
    result_df = remove_repeated_bytes(create_documents_df(spark, rows), min_bytes=7)
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_chars", "kept_bytes"
    ) == [
        (None, "1", 1, b"1\xa9"),
        (None, "2", 1, b"2\xa8"),
        (1, "", 0, b""),
        (1, "", 0, b""),
        (2, None, None, b""),
    ]


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_radix_sort_is_lexicographic_and_stable(size):
    rng = np.random.default_rng(size)
    values = np.array([0, 1, 2**40, 2**63, 2**64 - 1], np.uint64)
    first, second = rng.choice(values, (2, size))
    assert np.array_equal(radix_argsort(first, second), np.lexsort((second, first)))
    assert np.array_equal(sort_pairs(first, second)[0], np.lexsort((second, first)))


def test_arrays_round_trip_through_pack_and_unpack():
    arrays = [
        np.array(values, np.int64) for values in ([], [0, 0], [255, 256], [-1, 2**62])
    ]
    unpacked = Packer().unpack(Packer().pack(*arrays))
    assert [array.view(np.int64).tolist() for array in unpacked] == [
        array.tolist() for array in arrays
    ]
