"""Tests for quality signals, the empirical prior and host-level filtering."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from erario.llm.quality import drop_rejected, fit_prior, extract_host, judge_documents
from erario.operators.staging import BROADCAST_LIMIT_SETTING
from erario.session import session_setting
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
)
from tests.support import evaluate, create_df, collect_sorted_rows

SIGNAL_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_signals_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(
            3, 150, 30, ["a", "b", "é#", "<c>\n", "d\r\n", "\n \n", "😀"]
        ),
        *("x " * size for size in (7, 8, 9)),
        "\n".join([generate_text(1, 60_000)] * 2),
    ]
    quality_df = judge_documents(create_documents_df(spark, enumerate(texts)))
    expected = [
        (doc_id, *brute_force.compute_text_signals(text))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(quality_df, "doc_id", *SIGNAL_COLUMNS) == expected


def test_each_rule_rejects_just_past_its_threshold(spark):
    def make_numbered_words(start: int, count: int) -> str:
        return " ".join(f"w{i}" for i in range(start, start + count))

    repeated_text = f"{make_numbered_words(0, 15)} middle {make_numbered_words(0, 15)} "
    texts = [
        make_numbered_words(0, 20),
        make_numbered_words(0, 19),
        repeated_text + make_numbered_words(100, 69),
        repeated_text + make_numbered_words(100, 68),
        make_numbered_words(0, 30).replace(" ", "## "),
        make_numbered_words(0, 30) + "\nmenu" * 4,
    ]
    quality_df = judge_documents(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(quality_df, "doc_id", "base_failed", "kept") == [
        (0, False, True),
        (1, True, False),
        (2, False, True),
        (3, True, False),
        (4, False, False),
        (5, False, False),
    ]


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_drops_clean_pages_from_spam_host_but_not_from_small_sample_host(
    spark, broadcast_limit
):
    counts_by_host = {f"site{i}": (18, 2) for i in range(30)}
    counts_by_host |= {
        "https://www.Spam.example/page": (10, 30),
        "unlucky": (1, 3),
        None: (2, 20),
    }
    pages = [
        (generate_text(page, 40) if page < pass_count else "buy now", host)
        for host, (pass_count, fail_count) in counts_by_host.items()
        for page in range(pass_count + fail_count)
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, *page) for doc_id, page in enumerate(pages)]
    )
    with session_setting(spark, BROADCAST_LIMIT_SETTING, broadcast_limit):
        quality_df = judge_documents(docs_df)
        filtered_df = drop_rejected(docs_df)
    expected = {
        host: pass_count
        for host, (pass_count, _) in counts_by_host.items()
        if "Spam" not in str(host)
    }
    assert dict(filtered_df.groupBy("source").count().collect()) == expected
    assert collect_sorted_rows(
        quality_df.filter("kept"), "doc_id"
    ) == collect_sorted_rows(filtered_df, "doc_id")
    assert set(collect_sorted_rows(quality_df.filter("host_rejected"), "host")) == {
        ("spam.example",)
    }


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    valid_text = generate_text(0, 40)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (1, "bad"),
        (None, valid_text),
        (None, None),
    ]
    assert collect_sorted_rows(
        drop_rejected(create_documents_df(spark, rows)), "doc_id", "text"
    ) == [
        (None, valid_text),
        (1, valid_text),
        (1, valid_text),
    ]


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    counts = zip(sizes.tolist(), failures.tolist(), strict=True)
    prior = fit_prior(create_df(spark, "documents long, failures long", counts))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    "counts", [[(10, 9)], [(5, 5), (7, 7)], [(1, 0), (1, 1)], [(9, 3)] * 4]
)
def test_prior_dominates_when_host_counts_are_uninformative(spark, counts):
    assert (
        fit_prior(create_df(spark, "documents long, failures long", counts)).strength
        >= 1e9
    )


def test_extracts_host_from_urls_and_plain_names(spark):
    sources = [
        "HTTPS://u@WWW.Example.org:80/a?b",
        "http://a.example#x",
        " Books ",
        "",
        None,
    ]
    hosts = evaluate(spark, extract_host(col("source")), "source string", sources)
    assert hosts == ["example.org", "a.example", "books", None, None]
