"""Tests for bitmap-based ID membership and deduplication."""

from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from erario.operators import repairs
from erario.operators.cleaning import clean, dropped_rows, step_report
from erario.operators.groups import pack_key_columns
from erario.operators.id_sets import with_membership
from erario.operators.staging import BROADCAST_LIMIT_SETTING
from erario.session import session_setting
from tests.support import create_df, plan_of, collect_sorted_rows

IDS = [-(2**63), -513, -512, -65, -64, -1, *range(1100), 2**32, 2**32 + 63, 2**63 - 1]


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
@pytest.mark.parametrize("chosen", [[], IDS[::3], IDS[1::2]])
def test_membership_is_exact_across_bigint_range(spark, chosen, broadcast_limit):
    df = create_df(spark, "id bigint", zip([None, *IDS]))
    members_df = create_df(spark, "id bigint", zip([None, *chosen, *chosen]))
    with session_setting(spark, BROADCAST_LIMIT_SETTING, broadcast_limit):
        actual = collect_sorted_rows(with_membership(df, members_df, "id", "is_member"))
    assert actual == [(row_id, row_id in chosen) for row_id in [None, *IDS]]


def test_in_place_dedup_matches_shuffle_dedup_rows_and_reports(spark):
    rows = [
        (9, "a", 1),
        (2, "a", None),
        (700, "a", 1),
        (5, None, 1),
        (-4, None, 1),
        (6, "", 1),
    ]
    df = create_df(spark, "id int, k string, v int", rows)
    shuffle_result, in_place_result = (
        clean(
            df,
            [
                repairs.drop_nulls("v"),
                repairs.dedup_keys("k", ["k"], "id", in_place=in_place),
            ],
        )
        for in_place in (False, True)
    )
    assert collect_sorted_rows(in_place_result.rows) == [
        (-4, None, 1),
        (6, "", 1),
        (9, "a", 1),
    ]
    assert "hashpartitioning" not in plan_of(in_place_result.rows)
    assert collect_sorted_rows(step_report(in_place_result)) == collect_sorted_rows(
        step_report(shuffle_result)
    )
    assert collect_sorted_rows(
        dropped_rows(in_place_result, "id")
    ) == collect_sorted_rows(dropped_rows(shuffle_result, "id"))


def test_packed_keys_do_not_collide(spark):
    strings = [None, "", ",", "1", "1,", "0:", "1:1", "1,1:1", "ñ"]
    rows = list(
        product([None, 1, 11], [None, -1, 1, 11], strings, strings, [None, 0.5])
    )
    df = create_df(spark, "a int, b bigint, c string, d string, e double", rows)
    keys_df = df.select(*pack_key_columns(df, df.columns))
    assert len(keys_df.columns) == 2
    assert keys_df.distinct().count() == len(rows)


@pytest.mark.parametrize(
    ("change", "flagged"),
    [("another column", [5, 6]), ("the values", []), ("the rows", [])],
)
def test_extract_step_does_not_change_outlier_flags_or_report(spark, change, flagged):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 90.0, 100.0, 2.0, 3.0, 4.0]
    original_rows = [(key, key, value) for key, value in enumerate(values)]
    duplicate_rows = [(key + 10, key, 100.0) for key in range(10)]
    df = create_df(spark, "id int, k int, v double", original_rows + duplicate_rows)
    steps_by_change = {
        "another column": repairs.derive(k=lit(0)),
        "the values": repairs.derive(v=col("id") + 50.0),
        "the rows": repairs.drop_invalid("small", "validity", col("v") < 5),
    }
    steps = [
        repairs.dedup_keys("repeats", ["k"], "id", in_place=True),
        steps_by_change[change],
        repairs.flag_outliers("v", spread=3),
    ]
    baseline_result = clean(df, steps)
    extract_result = clean(df, [repairs.extract("id", "k", "v"), *steps])
    assert collect_sorted_rows(
        extract_result.rows.filter("outlier_v = 1"), "id"
    ) == list(zip(flagged))
    assert collect_sorted_rows(extract_result.rows) == collect_sorted_rows(
        baseline_result.rows
    )
    assert collect_sorted_rows(step_report(extract_result)) == collect_sorted_rows(
        step_report(baseline_result)
    )
