"""Bitmap-encoded sets of row ids, for filtering wide rows without shuffling them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, expr, get, when

from erario.functions.columns import quoted
from erario.operators.joins import join_prepared_lookup
from erario.operators.staging import prepare_lookup

# Each block of 512 consecutive ids is stored as one row of eight 64-bit words.
_BITMAP_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]


def with_membership(
    df: DataFrame, members: DataFrame, row_id: str, output_col: str
) -> DataFrame:
    """Add a boolean `output_col` indicating whether the integer `row_id` is in `members`.

    The result is exact for any ids. Dense ids take just over one bit each, so 400 million fit
    within the default broadcast threshold and `df` is not shuffled. Above the threshold, `df` is
    shuffled once, by block.
    """
    return build_membership_transform(members, row_id, output_col)(df)


def build_membership_transform(
    members: DataFrame, row_id: str, output_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `with_membership` transform, building the bitmaps only once."""
    id_sql = f"bigint({quoted(row_id)})"
    block_id = expr(f"shiftright({id_sql}, 9)").alias("_block")
    word_index = expr(f"int(shiftright({id_sql}, 6) & 7)")
    bit_mask = expr(f"shiftleft(1L, int({id_sql} & 63))")
    word_aggs = (
        bit_or(when(word_index == i, bit_mask)).alias(column)
        for i, column in enumerate(_BITMAP_WORD_COLUMNS)
    )
    bitmaps = prepare_lookup(
        members.groupBy(block_id).agg(*word_aggs).dropna(subset="_block")
    )
    is_member = get(array(*_BITMAP_WORD_COLUMNS), word_index).bitwiseAND(bit_mask) != 0

    def add_membership_flag(df: DataFrame) -> DataFrame:
        joined_df = join_prepared_lookup(df.select("*", block_id), bitmaps, ["_block"])
        return joined_df.withColumn(output_col, is_member.eqNullSafe(True)).drop(
            "_block", *_BITMAP_WORD_COLUMNS
        )

    return add_membership_flag
