"""Executing unit dimension with stable surrogate keys, and each unit's name history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, nullif, struct, when

from erario.functions.text import normalize_text
from erario.operators.dimensions import (
    attribute_history,
    surrogate_keys,
    with_unknown_member,
)
from erario.operators.frames import union_all
from erario.operators.groups import count_rows_by_key, most_frequent
from erario.operators.staging import checkpoint
from erario.plans.datasets import (
    DELIVERY_ORDER,
    REVENUE_YEARS,
    ROW_NO,
    UNSPECIFIED,
    filter_municipal,
    read_reissues,
    read_revenue,
)
from erario.sources.folders import resolve_output_root
from erario.sources.tables import get_current_version, publish, read_published

KEY, NAME = "id_entidad", "ejecutora_nombre"

_DELIVERY_SCHEMA = "struct<fecha_descarga: timestamp_ntz, reissue_no: bigint>"


def normalized_unit_name() -> Column:
    """Return the trimmed, uppercased unit name, or null if it is blank."""
    return nullif(normalize_text(NAME), lit(""))


def _get_latest_names(lines: DataFrame, version: Column) -> DataFrame:
    """Return each municipal unit's latest non-blank `name`, with its `version` as `seen`."""
    unit_lines = filter_municipal(lines).dropna(subset="sec_ejec")
    name_variants = unit_lines.groupBy("sec_ejec", NAME).agg(
        F.max(version).alias("seen")
    )
    last_seen = when(normalized_unit_name().isNotNull(), col("seen"))
    return name_variants.groupBy("sec_ejec").agg(
        max_by(normalized_unit_name(), last_seen).alias("name"),
        F.max(last_seen).alias("seen"),
    )


def build_initial_dimension(raw: DataFrame) -> DataFrame:
    """Build the dimension from each unit's latest name in raw revenue, plus the unknown member."""
    members = _get_latest_names(raw, col(ROW_NO)).select(
        "sec_ejec",
        col("name").alias(NAME),
        col("name").alias("previous_name"),
        lit(False).alias("inserted"),
        lit(None).cast(_DELIVERY_SCHEMA).alias("named_by"),
    )
    unknown_member = {
        NAME: UNSPECIFIED,
        "previous_name": UNSPECIFIED,
        "inserted": False,
    }
    return with_unknown_member(
        surrogate_keys(members, KEY, ["sec_ejec"]), KEY, unknown_member
    )


def merge_units(dimension: DataFrame, reissues: DataFrame) -> DataFrame:
    """Upsert unit names, preserving surrogate keys and assigning new ones above the maximum.

    `named_by` records the delivery that set each name, so an older delivery cannot overwrite it.
    """
    updates = checkpoint(_get_latest_names(reissues, struct(*DELIVERY_ORDER)))
    latest_version = greatest("seen", "named_by")
    latest_name = when(latest_version.eqNullSafe(col("named_by")), col(NAME)).otherwise(
        col("name")
    )
    joined = dimension.join(updates, "sec_ejec", "left")
    existing_units = joined.withColumns({NAME: latest_name, "named_by": latest_version})
    new_units = updates.join(dimension, "sec_ejec", "left_anti").toDF(
        "sec_ejec", NAME, "named_by"
    )
    next_id = max(dimension.agg(F.max(KEY)).first()[0], 0) + 1
    inserts = surrogate_keys(new_units, KEY, ["sec_ejec"], next_id).withColumn(
        "inserted", lit(True)
    )
    return union_all([existing_units, inserts]).select(*dimension.columns)


def entity_dimension_merge(
    spark: SparkSession, input_dir: str, root: str | None = None
) -> DataFrame:
    """Merge later downloads into the stored unit dimension, preserving keys referenced by facts."""
    table = resolve_output_root(spark, root) / "current" / "entities"
    if get_current_version(table) is None:
        publish(build_initial_dimension(read_revenue(spark, input_dir)), table)
    merged = publish(
        merge_units(read_published(table), read_reissues(spark, input_dir)), table
    )
    status = (
        when(col("inserted"), "inserted")
        .when(col(NAME).eqNullSafe(col("previous_name")), "unchanged")
        .otherwise("updated")
    )
    return merged.select(KEY, "sec_ejec", NAME, "previous_name", status.alias("status"))


def entity_name_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of unit names from each unit's most frequent name per year."""
    lines = read_revenue(spark, input_dir).filter(
        col("ano_doc").between(*REVENUE_YEARS)
    )
    yearly_names = (
        count_rows_by_key(
            lines.dropna(subset="sec_ejec"), ["sec_ejec", "ano_doc", NAME]
        )
        .groupBy("sec_ejec", "ano_doc", normalized_unit_name().alias("name"))
        .agg(F.sum("row_count").alias("row_count"))
        .groupBy("sec_ejec", "ano_doc")
        .agg(most_frequent("name").alias(NAME))
        .dropna(subset=NAME)
    )
    return attribute_history(yearly_names, "sec_ejec", "ano_doc", NAME).select(
        "sec_ejec",
        "version",
        NAME,
        col("valid_from").alias("from_year"),
        col("valid_to").alias("to_year"),
        col("valid_to").isNull().alias("is_current"),
        col("periods_seen").alias("years_seen"),
    )
