"""Tests for PII detection and masking. All addresses, numbers and logins are synthetic."""

import random

import pytest

from erario.llm.pii import BASE_KINDS, PiiScanner, find_pii, mask_pii
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import plan_of, collect_sorted_rows

_TEXT_FRAGMENTS = [
    *(
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "_",
        "%",
        "\n",
        "é",
        "a",
        "Zz",
        "example.org",
    ),
    *("0", "1", "25", "255", "256", "007", "1.2", "10.0.", "+1", "555", "4111", "1111"),
    *("4111111111111111", "4111 1111-1111 1111"),
]


def test_parsers_agree_with_leftmost_regex_matching():
    rng = random.Random(2)
    scanner = PiiScanner(BASE_KINDS)
    seen_kinds = set()
    for _ in range(30_000):
        text = "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(1, 18)))
        assert scanner.spans(text) == brute_force.personal_data(text), text
        seen_kinds |= {kind for kind, _, _ in scanner.spans(text)}
    assert seen_kinds == {"email", "ip", "card", "phone"}


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("Écrire à A.b+c@mail.example.org.", "Écrire à [EMAIL]."),
        ("from 10.0.0.255, not 10.0.0.256", "from [IP], not 10.0.0.256"),
        ("pay 4111-1111-1111-1111", "pay [CARD]"),
        ("+1 (202) 555-0100.", "[PHONE]."),
        ("4111111111111111@example.org", "[EMAIL]"),
        ("10.0.0.1 4111111111111111", "[IP] [ADJACENT_CARD]"),
        ("+1 (202) 555-0100. 4111111111111112", "[ADJACENT_PHONE]. 4111111111111112"),
        ("ftp://ann:pw@host/x", "ftp://[URL_LOGIN]@host/x"),
        ("Tel: (202) 555-0100.", "Tel: [LOCAL_PHONE]."),
        ("IBAN: GB82 WEST 1234 5698 7654 32 now", "IBAN: [IBAN] now"),
        ("Account No. 12-345678 is open", "Account No. [ACCOUNT] is open"),
        ("SSN 000-12-3456", "SSN [PERSONAL_ID]"),
        ("passport number: X1234567,", "passport number: [PERSONAL_ID],"),
    ],
)
def test_masks_exact_span_of_each_pii_kind(text, masked):
    assert PiiScanner().mask(text) == masked


@pytest.mark.parametrize(
    "text",
    [
        "see https://example.org/a@b and write to me@home",
        "IBAN GB83 WEST 1234 5698 7654 32",
        "the hotel: 1234567 guests, an account now 1234567",
        "4111111111111112 in version 1.2.3, +1 2",
        generate_text(0, 500),
    ],
    ids=range(5),
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert PiiScanner().spans(text) == []


@pytest.mark.parametrize("unit", ["1", "1 ", "1.", "a@", "+1", "iban ", "ssn-", "://"])
def test_scans_repeated_anchors_in_linear_time(unit):
    spans = PiiScanner().spans(unit * 100_000)
    assert len(spans) == (25_000 if unit == "1." else 0)


def test_find_pii_adds_spans_without_a_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 a@b.example 1.2.3.4",
        generate_text(1, 50_000) + " +44 20 7946 0000",
    ]
    result_df = find_pii(create_documents_df(spark, enumerate(texts)))
    assert [
        list(map(tuple, spans))
        for _, spans in collect_sorted_rows(result_df, "doc_id", "pii")
    ] == list(map(brute_force.personal_data, texts))
    assert "Exchange" not in plan_of(result_df)


def test_masking_preserves_row_alignment_when_output_batch_is_split(spark):
    filler = "word " * 500_000
    texts = [f"{doc_id}{filler}{'a@b.example' * (doc_id % 2)}" for doc_id in range(5)]
    masked_df = mask_pii(create_documents_df(spark, enumerate(texts)).coalesce(1))
    assert collect_sorted_rows(
        masked_df.selectExpr("doc_id", "left(text, 1)", "right(text, 7)")
    ) == [
        (doc_id, str(doc_id), "[EMAIL]" if doc_id % 2 else "d word ")
        for doc_id in range(5)
    ]


def test_masking_keeps_every_row_and_updates_n_chars(spark):
    rows = [(1, "to a@b.example"), (1, "to a@b.example"), (2, None), (None, "clean")]
    assert collect_sorted_rows(
        mask_pii(create_documents_df(spark, rows)), "doc_id", "text", "n_chars"
    ) == [
        (None, "clean", 5),
        (1, "to [EMAIL]", 10),
        (1, "to [EMAIL]", 10),
        (2, None, None),
    ]
