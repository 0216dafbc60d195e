"""Tests for distributed row numbering, compared with enumerating a sorted list."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, desc

from erario.operators import numbering
from erario.operators.staging import stage
from tests.support import create_df, collect_sorted_rows

KEYED_SCHEMA = "id bigint, k string"

_rng = random.Random(1)
ROW_IDS = {
    "dense": _rng.sample(range(-500, 2000), 400),
    "scattered": [_rng.getrandbits(63) - 2**62 for _ in range(400)],
    "with strays": [*range(397), -(2**63), 2**63 - 2, 2**63 - 1],
}


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE coalescing disabled, so small shuffles keep multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("spacing", ROW_IDS)
def test_hot_key_duplicates_are_numbered_across_buckets(uncoalesced, spacing):
    rng = random.Random(1)
    keys = ["hot"] * 100 + [None] * 5 + [str(number) for number in range(200)]
    rows = [(row_id, rng.choice(keys)) for row_id in ROW_IDS[spacing]]
    ids_by_key = defaultdict(list)
    for row_id, key in sorted(rows):
        ids_by_key[key].append(row_id)
    expected = [
        (row_id, len(ids), ids[0], occurrence)
        for ids in ids_by_key.values()
        for occurrence, row_id in enumerate(ids, start=1)
        if len(ids) > 1
    ]
    numbered_df = numbering.number_duplicates(
        create_df(uncoalesced, KEYED_SCHEMA, rows), ["k"], "id"
    )
    assert collect_sorted_rows(
        numbered_df, "id", "key_rows", "first_id", "occurrence"
    ) == sorted(expected)


@pytest.mark.parametrize("spacing", ROW_IDS)
def test_range_buckets_are_balanced_for_any_id_distribution(spark, spacing):
    df = create_df(spark, "id bigint", zip(ROW_IDS[spacing]))
    bucketed_df = numbering.with_range_bucket(
        df, "id", numbering.compute_range_bounds(df, "id"), "range"
    )
    assert (
        max(row["count"] for row in bucketed_df.groupBy("range").count().collect())
        <= 20
    )


@pytest.mark.parametrize(
    "ids", [*ROW_IDS.values(), [7], []], ids=[*ROW_IDS, "single", "none"]
)
def test_rows_are_numbered_in_id_order(uncoalesced, ids):
    df = create_df(uncoalesced, "id bigint", zip(ids)).repartition(3)
    numbered_df = numbering.add_row_numbers(df, ["id"], "n")
    assert numbered_df.dtypes == [("id", "bigint"), ("n", "bigint")]
    assert collect_sorted_rows(numbered_df, "n", "id") == list(
        enumerate(sorted(ids), start=1)
    )


def test_rows_are_numbered_without_gaps_across_partitions(spark, uncoalesced):
    numbered_df = numbering.add_row_numbers(
        uncoalesced.range(0, 3000, 3), [desc("id")], "n", start=10
    )
    assert collect_sorted_rows(numbered_df, "n", "id") == list(
        enumerate(range(2997, -1, -3), start=10)
    )
    assert (
        collect_sorted_rows(numbering.add_row_numbers(spark.range(0), ["id"], "n"))
        == []
    )


def test_numbering_by_file_has_no_gaps_and_rejects_filtered_input(spark):
    staged_df = stage(spark.range(100, numPartitions=7))
    assert collect_sorted_rows(
        numbering.add_row_numbers_by_file(staged_df, "n"), "n"
    ) == list(zip(range(1, 101)))
    with pytest.raises(ValueError, match="unbroken"):
        numbering.add_row_numbers_by_file(staged_df.filter("id % 2 = 0"), "n")


def test_top_rows_are_ranked(spark):
    rows = [(5, "a"), (2, "a"), (9, "a"), (3, "b"), (8, None), (4, None)]
    top_df = numbering.get_top_rows(
        create_df(spark, KEYED_SCHEMA, rows), [-col("id")], 2, "rank"
    )
    assert collect_sorted_rows(top_df) == [(8, None, 2), (9, "a", 1)]
