"""Tests for secret scanning and the trigram index. All credentials are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm.secret_scan import BASE_RULES, PREFIX_RULES, SecretRule, find_secrets
from erario.llm.trigram_index import (
    MATCH_ALL,
    TrigramQuery,
    build_index,
    search_index,
    build_trigram_query,
)
from erario.operators.staging import BROADCAST_LIMIT_SETTING, stage
from erario.session import session_setting
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.support import plan_of, collect_sorted_rows

_TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "SECRET",
        "token",
        "api_key",
        "APIKEY",
        "toKen",
        "AKIA",
        "akia",
    ),
    *(
        "=",
        " = ",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "é😀",
        "short",
        "ABCD1234",
        "0123456789abcdef",
    ),
]


def matches_query(query: TrigramQuery | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.encode("ascii", "replace").lower().decode()
    return (any if query.either else all)(
        matches_query(term, text) for term in query.terms
    )


def collect_spans_by_text(df) -> dict:
    return {row.text: [tuple(span) for span in row.secrets] for row in df.collect()}


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_spans_match_brute_force_regex_search(spark, broadcast_limit):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(600)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=a token:=12345678",
        "x" * 2046 + "token=across_two_pieces",
    ]
    rows = [(3 * i - 700, text) for i, text in enumerate(texts)]
    with session_setting(spark, BROADCAST_LIMIT_SETTING, broadcast_limit):
        result_df = find_secrets(create_documents_df(spark, rows), BASE_RULES)
    assert collect_spans_by_text(result_df) == {
        text: brute_force.secrets(text) for text in texts
    }
    assert not re.search("Python|Pandas|InArrow", plan_of(result_df))


def test_finds_thousands_of_secrets_in_long_text(spark):
    text = "ñ secret: 'abcdefgh' token=no " * 20_000
    result_df = find_secrets(create_documents_df(spark, [(1, text)]), BASE_RULES)
    assert collect_spans_by_text(result_df) == {text: brute_force.secrets(text)}


def test_finds_secrets_in_rows_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "token=12345678"),
        (5, "token=12345678"),
        (5, "token=12345678"),
        (5, "clean"),
    ]
    result_df = find_secrets(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "size(secrets)"
    )
    assert collect_sorted_rows(result_df) == [(None, 1), (5, 0), (5, 1), (5, 1)]


def test_each_prefix_rule_detects_its_secret_kind_using_the_index(spark):
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "web_token": f"eyJ{'x' * 10}.eyJ{'y' * 10}.{'z' * 20}",
        "bearer": f"Authorization: Bearer {'Z' * 24}",
        "repository_token": f"ghp_{'X' * 36}",
        "chat_token": f"xoxb-{'X' * 12}",
        "payment_key": f"sk_live_{'X' * 20}",
    }
    result_df = find_secrets(
        create_documents_df(
            spark, enumerate(f"→ {text} ←" for text in examples.values())
        )
    )
    assert collect_spans_by_text(result_df) == {
        f"→ {text} ←": [(kind, 2, 2 + len(text))] for kind, text in examples.items()
    }
    assert MATCH_ALL not in [build_trigram_query(rule.pattern) for rule in PREFIX_RULES]


def test_only_candidates_are_verified_unless_a_rule_has_no_trigram(spark):
    index = stage(
        build_index(create_documents_df(spark, [(1, "key=1"), (2, "nothing yet")]))
    )
    rules = [SecretRule("key", "key=[0-9]"), SecretRule("digit", "[0-9]")]
    result_df = find_secrets(
        create_documents_df(spark, [(1, "key=1"), (2, "key=2")]), rules, index
    )
    assert collect_sorted_rows(result_df, "doc_id", "secrets.kind") == [
        (1, ["key", "digit"]),
        (2, ["digit"]),
    ]


def test_postings_are_intersected_within_each_block(spark):
    rows = [
        (0, "ABCD"),
        (1, "abc"),
        (2, "bcd"),
        (63, "bcd abc"),
        (64, "xyz"),
        (200, "ab"),
    ]
    blocks_df = search_index(
        build_index(create_documents_df(spark, rows)), [build_trigram_query("abcd|xyz")]
    )
    assert collect_sorted_rows(blocks_df) == [(0, [1 - 2**63]), (1, [1])]


@pytest.mark.parametrize(
    "pattern",
    [
        "[0-9a-f]{32,}",
        "ab.cd",
        "abc|de",
        "(abc)?",
        "[^a]bc",
        r"\p{L}abc",
        "[a[b]]cde",
        "(?iu:key)",
    ],
)
def test_patterns_without_a_required_trigram_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_rejects_partial_keywords():
    query = build_trigram_query(BASE_RULES[0].pattern)
    assert matches_query(query, "API_KEY") and matches_query(query, "apikey")
    assert not matches_query(query, "a pass, a word, an api and a toke")


_PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "é", "[ab]", "[a-c]", "[^a]", ".", r"\b", "(?=a)"]
    ),
    lambda inner: st.one_of(
        st.builds("{}{}{}".format, inner, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{2,5}"])
        ),
        st.builds("(?i:{})".format, inner),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None)
@given(_PATTERNS, st.integers(0, 1000))
def test_trigram_query_has_no_false_negatives(pattern, seed):
    rng = random.Random(seed)
    query = build_trigram_query(pattern)
    for _ in range(30):
        text = "".join(rng.choices(["a", "b", "B", "c", "abc", "cab", "é"], k=6))
        assert all(
            matches_query(query, match[0])
            for match in re.finditer(pattern, text, re.ASCII)
        )


def test_private_key_span_includes_key_body(spark):
    # These keys are synthetic test data.
    header, footer = (f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END"))
    line = "\n" + "Made/Up+" * 8
    keys = [
        header,
        header + line * 2,
        header + line * 20_000,
        f"{header}{line * 3}\nxy==\n{footer}",
        f"{header}{line * 3}\nxy==\n{footer}".replace("\n", "\\n"),
        f"{header}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n{line}\n{footer}",
    ]
    docs_df = create_documents_df(
        spark, enumerate(f"see {key}\nand then prose." for key in keys)
    )
    actual = [row.secrets for row in find_secrets(docs_df).orderBy("doc_id").collect()]
    assert actual == [[("private_key", 4, 4 + len(key))] for key in keys]
