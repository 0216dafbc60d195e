"""Validate a batch of revenue lines against the star schema's constraints before loading."""

from pyspark.sql import DataFrame, SparkSession

from erario.operators.checks import check_not_negative, check_range, check_required
from erario.operators.constraints import ForeignKey, check_constraints, check_widths
from erario.plans.datasets import (
    AMOUNTS,
    CLASSIFIER_CODES,
    geo_key,
    padded_geo_key,
    read_registry,
    read_reissues,
    read_revenue,
)
from erario.plans.mart.dimensions import ENTITY, FINANCIAL
from erario.plans.mart.refresh import STAR_MONTHS


def check_delivery(
    batch: DataFrame, existing_lines: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count the rows that violate each constraint, checking foreign keys against existing data."""
    max_lengths = {**ENTITY.widths, **FINANCIAL.widths}
    max_name_lengths = {
        name: length for name, length in max_lengths.items() if name.endswith("_nombre")
    }
    checks = {
        "not_null": check_required("ano_doc", "mes_doc", "sec_ejec"),
        "max_length": check_widths(max_name_lengths),
        "chk_mes": check_range("mes_doc", *STAR_MONTHS, null_fails=False),
        **{f"chk_{amount}": check_not_negative(amount) for amount in AMOUNTS},
    }
    foreign_keys = {
        "fk_tiempo": ForeignKey(["ano_doc", "mes_doc"], existing_lines),
        "fk_ubicacion": ForeignKey(
            ["ubigeo"], registry.select(padded_geo_key().alias("ubigeo"))
        ),
        "fk_entidad": ForeignKey(["sec_ejec"], existing_lines),
        "fk_financiera": ForeignKey(CLASSIFIER_CODES, existing_lines),
    }
    with_geo_key = batch.withColumn("ubigeo", geo_key())
    results = check_constraints(with_geo_key, "reissue_no", checks, foreign_keys)
    return results.withColumnRenamed("first_id", "first_reissue_no")


def mart_constraint_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows in later downloads that violate the star schema's constraints."""
    batch = read_reissues(spark, input_dir)
    return check_delivery(
        batch, read_revenue(spark, input_dir), read_registry(spark, input_dir)
    )
