"""Maintain the current revenue table: one row per business key, upserted from later downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from erario.operators.groups import keep_first, keep_latest
from erario.operators.id_sets import with_membership
from erario.operators.numbering import add_row_numbers_by_file
from erario.operators.staging import stage
from erario.plans.datasets import (
    AMOUNTS,
    BUSINESS_KEY,
    DELIVERY_ORDER,
    ROW_NO,
    filter_municipal,
    read_reissues,
    read_revenue,
)
from erario.sources.folders import Location, resolve_output_root
from erario.sources.inputs import DETAIL_CODE_COLUMNS
from erario.sources.tables import get_current_version, publish, read_published


def build_initial_lines(raw: DataFrame) -> DataFrame:
    """Keep the first municipal row per key. `first_amounts` preserves its amounts across merges."""
    lines = filter_municipal(raw).drop(*DETAIL_CODE_COLUMNS)
    first_rows = keep_first(lines.select(*BUSINESS_KEY, ROW_NO), BUSINESS_KEY, [ROW_NO])
    return (
        with_membership(lines, first_rows, ROW_NO, "is_first")
        .filter("is_first")
        .drop(ROW_NO, "is_first")
        .withColumns(
            {
                "reissue_no": lit(None).cast("bigint"),
                "fecha_descarga": lit(None).cast("timestamp_ntz"),
                "first_amounts": struct(*AMOUNTS),
            }
        )
    )


def merge_reissues(target: DataFrame, reissues: DataFrame) -> DataFrame:
    """Upsert the latest reissue per business key, unless the stored row is at least as recent.

    The result is therefore independent of how the reissues are ordered or batched.
    `target` must be a complete stored table. Only its keys, versions and original amounts are
    shuffled; unchanged rows are selected by row position.
    """
    # Struct equality is null-safe. The leading hash is only there to speed up the join's sorts.
    join_keys = {"hash": xxhash64(*BUSINESS_KEY), "key": struct(*BUSINESS_KEY)}
    version = struct(*DELIVERY_ORDER)
    columns = [name for name in target.columns if name != "first_amounts"]
    latest_reissues = keep_latest(
        filter_municipal(reissues), BUSINESS_KEY, DELIVERY_ORDER
    )
    changes = latest_reissues.withColumns(join_keys).select(
        *join_keys, version.alias("new_version"), struct(*columns).alias("new_line")
    )
    numbered = add_row_numbers_by_file(target, "place")
    target_versions = numbered.withColumns(join_keys).select(
        *join_keys, *DELIVERY_ORDER, "first_amounts", "place"
    )
    upserts = stage(
        changes.join(target_versions, list(join_keys), "left")
        .filter(col("new_version") > version)
        .select("new_line.*", "first_amounts", "place")
    )
    unchanged = with_membership(numbered, upserts, "place", "is_replaced").filter(
        "NOT is_replaced"
    )
    return unchanged.select(*columns, "first_amounts").unionByName(
        upserts.drop("place")
    )


def upsert_reissues(table: Location, reissues: DataFrame) -> DataFrame:
    """Atomically upsert reissues into the stored table. A failure leaves the old version intact."""
    return publish(merge_reissues(read_published(table), reissues), table)


def revenue_reissue_upsert(
    spark: SparkSession, input_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert later downloads into the current revenue table and report each row's merge status."""
    table = resolve_output_root(spark, root) / "current" / "revenue"
    if get_current_version(table) is None:
        publish(build_initial_lines(read_revenue(spark, input_dir)), table)
    status = (
        when(col("reissue_no").isNull(), "untouched")
        .when(col("first_amounts").isNull(), "inserted")
        .when(col("first_amounts") == struct(*AMOUNTS), "confirmed")
        .otherwise("restated")
    )
    merged = upsert_reissues(table, read_reissues(spark, input_dir))
    version_columns = ("reissue_no", "fecha_descarga")
    return merged.select(
        *BUSINESS_KEY, *AMOUNTS, *version_columns, status.alias("status")
    )
