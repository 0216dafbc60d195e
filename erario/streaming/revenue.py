"""Streaming jobs for revenue deliveries: validation, and yearly totals that reflect restatements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from erario.functions.numbers import money_sum
from erario.operators.checks import (
    check_allowed,
    check_not_negative,
    check_range,
    check_required,
)
from erario.operators.frames import union_all
from erario.operators.groups import keep_latest
from erario.operators.joins import lookup_join
from erario.plans.datasets import (
    AMOUNTS,
    BUSINESS_KEY,
    COLLECTED,
    DELIVERY_ORDER,
    FUNDING_SOURCES,
    MONTHS,
    MUNICIPAL_LEVEL,
    PIM,
    REVENUE_YEARS,
    UNIT_YEAR,
    geo_key,
    filter_municipal,
    padded_geo_key,
    read_registry,
)
from erario.sources.folders import resolve_output_root
from erario.sources.inputs import stream_input
from erario.streaming.sinks import (
    append_batch,
    deduplicate_batch,
    maintain_summary,
    read_batches,
    run_available_now,
)

ACCEPTED = "accepted"


def validate_deliveries(deliveries: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Add each row's `ubigeo` and `outcome`: its first rejection reason, or `accepted`."""
    ubigeos_df = registry_df.select(
        padded_geo_key().alias("ubigeo"), lit(True).alias("registered")
    )
    keyed_df = deliveries.withColumn("ubigeo", geo_key())
    joined_df = lookup_join(keyed_df, ubigeos_df.distinct(), ["ubigeo"], validate=False)
    invalid_year = check_range("ano_doc", *REVENUE_YEARS, null_fails=True)
    outcome = (
        when(check_allowed("nivel_gobierno", [MUNICIPAL_LEVEL]), "out_of_scope")
        .when(check_required("sec_ejec", *AMOUNTS), "missing_field")
        .when(
            invalid_year | check_range("mes_doc", *MONTHS, null_fails=True),
            "bad_period",
        )
        .when(check_not_negative(*AMOUNTS), "negative_amount")
        .when(check_allowed("fuente_financiamiento", FUNDING_SOURCES), "bad_source")
        .when(check_required("registered"), "unknown_place")
        .otherwise(ACCEPTED)
    )
    return joined_df.withColumn("outcome", outcome).drop("registered")


def stream_revenue_quality_gate(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each delivery once, to silver if valid or else to quarantine; return all outcomes."""
    output_root = resolve_output_root(spark, root)
    silver_dir = output_root / "silver" / "revenue_deliveries"
    quarantine_dir = output_root / "quarantine" / "revenue_deliveries"
    stream_df = stream_input(spark, input_dir, "revenue_reissues", files_per_batch)
    validated_df = validate_deliveries(stream_df, read_registry(spark, input_dir))

    def read_processed() -> DataFrame:
        return union_all(
            read_batches(table, validated_df.schema)
            for table in (silver_dir, quarantine_dir)
        )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_batch(
            batch_df, "reissue_no", read_processed() if batch_id > 0 else None
        )
        append_batch(new_df.filter(col("outcome") == ACCEPTED), silver_dir, batch_id)
        append_batch(
            new_df.filter(col("outcome") != ACCEPTED), quarantine_dir, batch_id
        )

    run_available_now(
        validated_df,
        output_root / "streams" / "quality_gate" / "checkpoint",
        route_batch,
    )
    delivery_cols = ("reissue_no", "fecha_descarga")
    return read_processed().select(
        *delivery_cols, "sec_ejec", "ubigeo", *AMOUNTS, "outcome"
    )


def _get_latest_lines(deliveries: DataFrame) -> DataFrame:
    return keep_latest(deliveries, BUSINESS_KEY, DELIVERY_ORDER)


def current_totals(deliveries: DataFrame) -> DataFrame:
    """Compute each unit's yearly totals from the latest version of each revenue line."""
    return (
        _get_latest_lines(deliveries)
        .groupBy(*UNIT_YEAR)
        .agg(
            count("*").alias("line_count"),
            money_sum(PIM).alias("total_pim"),
            money_sum(COLLECTED).alias("total_recaudado"),
            F.max("fecha_descarga").alias("last_descarga"),
        )
    )


def stream_reissue_current_totals(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each unit's yearly totals, handling out-of-order restatements."""
    deliveries = (
        filter_municipal(
            stream_input(spark, input_dir, "revenue_reissues", files_per_batch)
        )
        .filter(col("sec_ejec").isNotNull() & col("ano_doc").between(*REVENUE_YEARS))
        .select(*BUSINESS_KEY, *DELIVERY_ORDER, PIM, COLLECTED)
    )
    stream_dir = resolve_output_root(spark, root) / "streams" / "current_totals"
    return maintain_summary(
        deliveries,
        stream_dir,
        UNIT_YEAR,
        _get_latest_lines,
        current_totals,
        period="ano_doc",
    )
