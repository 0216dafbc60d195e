"""Test source mixing with proportionate-fair (Pfair) scheduling."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, spark_partition_id

from erario.llm import deadlines
from erario.llm.mixing import (
    earliest_deadline_first,
    mix_sources,
    schedule_sources,
    compute_tempered_weights,
    to_integer_weights,
)
from erario.operators.staging import BROADCAST_LIMIT_SETTING
from erario.session import session_setting
from tests.llm.corpora import create_documents_df
from tests.support import plan_of, collect_sorted_rows


def create_corpus_df(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    random.Random(0).shuffle(sources)
    return create_documents_df(
        spark, [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_each_source_deviates_from_target_share_by_less_than_one_block(weights):
    period = sum(weights)
    slots_by_source = earliest_deadline_first(weights)
    assert sorted(slot for slots in slots_by_source for slot in slots) == list(
        range(period)
    )
    for weight, slots in zip(weights, slots_by_source, strict=True):
        for time in range(period + 1):
            assert (
                abs(sum(slot < time for slot in slots) * period - weight * time)
                < period
            )


def test_integer_weights_preserve_ratios():
    assert to_integer_weights([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_weights([600, 300]) == [2, 1]
    assert to_integer_weights([1, 1e-9]) == [10**9, 1]


def test_mixture_follows_weights_until_a_source_is_exhausted(spark):
    weights = {"web": 0.5, "books": 0.3, "code": 0.2}
    docs_df = create_corpus_df(
        spark, {"web": 900, "books": 90, "code": 200, "spam": 5, None: 3}
    )
    scheduled_df = schedule_sources(
        docs_df, {**weights, "absent": 1, "spam": 0}, block_documents=3
    )
    rows = scheduled_df.collect()
    assert len(rows) == 1198 and not re.search(
        "Python|Pandas|InArrow", plan_of(scheduled_df)
    )
    assert all((row.slot is None) == (row.source not in weights) for row in rows)

    mixture = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert [row.position for row in mixture] == list(range(len(mixture)))
    assert all(row.release <= row.slot < row.deadline for row in mixture)
    source_counts = Counter()
    for count, row in enumerate(mixture, start=1):
        source_counts[row.source] += 1
        assert all(
            abs(source_counts[source] - share * count) < 3
            for source, share in weights.items()
        )
    assert source_counts["books"] == 90


def test_order_depends_on_seed_but_not_partitioning(spark):
    def collect_mixed_ids(docs_df, seed):
        return [
            row.doc_id
            for row in mix_sources(docs_df, {"a": 2, None: 1}, seed=seed).collect()
        ]

    docs_df = create_corpus_df(spark, {"a": 80, "b": 30, None: 10})
    baseline_ids = collect_mixed_ids(docs_df, seed=1)
    with session_setting(spark, "spark.sql.shuffle.partitions", "1"):
        assert collect_mixed_ids(docs_df.repartition(5), seed=1) == baseline_ids
    assert (
        sorted(baseline_ids) == list(range(120))
        and collect_mixed_ids(docs_df, seed=2) != baseline_ids
    )


@pytest.mark.parametrize("copies", [1, 7])
def test_mixture_matches_schedule_even_when_duplicates_span_partitions(spark, copies):
    docs_df = create_corpus_df(spark, {"a": 700, "b": 150, "c": 9, None: 60})
    docs_df = docs_df.withColumn("doc_id", floor(col("doc_id") / copies))
    weights = {"a": 5, "b": 2, "c": 0, None: 1}
    with session_setting(spark, "spark.sql.shuffle.partitions", "23"):
        mixture = mix_sources(docs_df, weights, block_documents=3).collect()
    scheduled_df = schedule_sources(docs_df, weights, block_documents=3).where(
        "selected"
    )
    assert mixture == scheduled_df.orderBy("position").select(docs_df.columns).collect()
    assert len(mixture) > 400


def test_texts_are_shuffled_once_into_balanced_partitions(spark):
    mixture_df = mix_sources(
        create_corpus_df(spark, {"a": 480, "b": 160}), {"a": 3, "b": 1}
    )
    assert len(re.findall(r"\bExchange", plan_of(mixture_df))) == 1
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in mixture_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes == dict.fromkeys(range(8), 80)


def test_tempering_downweights_only_the_large_source(spark):
    docs_df = create_corpus_df(spark, {"web": 400, "a": 40, "b": 40, "c": 19, None: 1})
    assert compute_tempered_weights(docs_df) == {
        "web": 200,
        "a": 40,
        "b": 40,
        "c": 19,
        None: 1,
    }
    # "web" also gets the first two slots of the next period, before any other source is scheduled.
    source_counts = dict(
        mix_sources(docs_df, block_documents=1).groupBy("source").count().collect()
    )
    assert source_counts == {"web": 202, "a": 40, "b": 40, "c": 19, None: 1}


def test_smallest_sources_keep_individual_weights(spark):
    sizes = {"a": 10_001, "b": 30, "c": 18, "d": 1, "e": 1}
    assert compute_tempered_weights(create_corpus_df(spark, sizes), exponent=1) == sizes


def test_long_tail_sources_are_not_downsampled(spark):
    small_source_sizes = {f"site{i}": 1 + i % 11 for i in range(3000)}
    mixture_df = mix_sources(
        create_corpus_df(spark, {"web": 20_000, **small_source_sizes})
    )
    source_counts = dict(mixture_df.groupBy("source").count().collect())
    assert 500 < source_counts.pop("web") < 1000
    assert source_counts == small_source_sizes


@pytest.mark.parametrize("range_bits", [3, 6])
def test_range_partitioned_schedule_matches_single_queue_schedule(
    spark, monkeypatch, range_bits
):
    monkeypatch.setattr(deadlines, "_RANGE_BITS", range_bits)
    weights = [
        6007,
        1501,
        *random.Random(1).choices([1, 2, 3, 5, 8, 21, 55, 144], k=150),
    ]
    sizes = {f"site{i}": weight for i, weight in enumerate(weights)}
    scheduled_df = schedule_sources(
        create_corpus_df(spark, sizes), sizes, block_documents=1
    )
    assert collect_sorted_rows(
        scheduled_df.where("selected"), "source", "block", "slot"
    ) == sorted(
        (source, block, slot)
        for source, slots in zip(sizes, earliest_deadline_first(weights), strict=True)
        for block, slot in enumerate(slots)
    )


def test_tiny_weight_is_not_rounded(spark):
    rows = schedule_sources(
        create_corpus_df(spark, {"a": 4000, "b": 9}), {"a": 1 / 3, "b": 1e-7}
    ).collect()
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert min(row.target_share for row in rows) == pytest.approx(3e-7, rel=1e-6)


def test_mixture_is_unchanged_with_broadcast_disabled(spark):
    docs_df = create_corpus_df(spark, {"web": 400, "a": 41, "b": 6, None: 1})
    expected = mix_sources(docs_df).collect()
    with (
        session_setting(spark, BROADCAST_LIMIT_SETTING, "0"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        assert mix_sources(docs_df).collect() == expected


def test_duplicate_rows_and_null_ids_get_unique_positions(spark):
    docs_df = create_documents_df(
        spark, [(1, "x"), (1, "x"), (None, "y"), (None, None), (None, None)]
    )
    assert collect_sorted_rows(schedule_sources(docs_df), "position") == [
        (position,) for position in range(5)
    ]


@pytest.mark.parametrize("weight", [-1, float("nan"), float("inf")])
def test_rejects_negative_or_non_finite_weights(spark, weight):
    with pytest.raises(ValueError):
        schedule_sources(create_corpus_df(spark, {"a": 1}), {"a": weight})
