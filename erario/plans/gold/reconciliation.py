"""Reconcile revenue amounts from raw to gold to show which stages change the yearly totals."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from erario.functions.numbers import exact_sum
from erario.operators import repairs
from erario.operators.cleaning import clean
from erario.operators.frames import union_all, union_labelled
from erario.operators.staging import checkpoint
from erario.plans.datasets import (
    AMOUNTS,
    BUSINESS_KEY,
    MUNICIPAL_LEVEL,
    TOTAL_COLUMNS,
    Datasets,
    filter_municipal,
    read_raw,
)
from erario.plans.gold.build import publish_gold
from erario.plans.settings import STANDARD_SETTINGS, CleaningSettings
from erario.plans.silver import registry, revenue, survey
from erario.session import run_concurrently
from erario.sources.folders import resolve_output_root
from erario.sources.inputs import DETAIL_CODE_COLUMNS

# The standard settings, and a variant that adds detail codes to the key and keeps later years.
COMPARED_SETTINGS = {
    "standard": STANDARD_SETTINGS,
    "finer": CleaningSettings(
        (*BUSINESS_KEY, *DETAIL_CODE_COLUMNS), revenue_years=(2012, 2030)
    ),
}


def compute_yearly_totals(
    lines: DataFrame, amounts_by_stage: Mapping[str, Column]
) -> DataFrame:
    """Compute yearly row counts and amount totals for multiple stages in a single scan.

    Each stage maps to a struct of the row's amounts at that stage, or null if it was filtered out.
    """
    stage_aggregates = (
        struct(
            lit(stage).alias("stage"),
            count(amounts).alias("row_count"),
            *(
                exact_sum(amounts[name]).cast("double").alias(TOTAL_COLUMNS[name])
                for name in AMOUNTS
            ),
        )
        for stage, amounts in amounts_by_stage.items()
    )
    by_year = lines.groupBy("ano_doc").agg(array(*stage_aggregates).alias("stages"))
    exploded = by_year.select("ano_doc", inline("stages")).filter("row_count > 0")
    return exploded.select("stage", "ano_doc", "row_count", *TOTAL_COLUMNS.values())


def revenue_money_reconciliation(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings | None = None,
) -> DataFrame:
    """Compute yearly budget and collection totals after each repair stage and in published gold.

    Compares `COMPARED_SETTINGS` by default. If `settings` is given, its key and years are compared
    with the standard settings under the label `custom`. Each variant's gold table is published
    under `reconciliation/<setting>`. Amounts are imputed once and shared across variants.
    """
    variants = (
        {"standard": STANDARD_SETTINGS, "custom": settings}
        if settings
        else COMPARED_SETTINGS
    )
    output_dir = resolve_output_root(spark, root) / "reconciliation"
    raw = read_raw(spark, input_dir)
    amounts = struct(*AMOUNTS)
    municipal_amounts = when(col("nivel_gobierno") == MUNICIPAL_LEVEL, amounts)

    steps = [
        *revenue.fill_steps(),
        repairs.derive(filled=amounts),
        revenue.correction_step(),
    ]
    corrected = clean(filter_municipal(raw.revenue), steps).rows
    raw_totals = compute_yearly_totals(
        raw.revenue, {"raw": amounts, "scope": municipal_amounts}
    )
    imputed_totals = compute_yearly_totals(
        corrected, {"filled": col("filled"), "corrected": amounts}
    )
    shared_totals = checkpoint(raw_totals.unionByName(imputed_totals))

    def reconcile_variant(name: str, variant_settings: CleaningSettings) -> DataFrame:
        deduplicated = clean(
            corrected.drop("filled"), revenue.consolidation_steps(variant_settings)
        ).rows
        silver = Datasets(
            clean(deduplicated, [revenue.year_filter_step(variant_settings)]).rows,
            registry.clean_repair(raw.registry, variant_settings).rows,
            survey.clean_repair(
                raw.survey, flags=False, settings=variant_settings
            ).rows,
        )
        stage_tables = {
            "deduplicated": deduplicated,
            "silver": silver.revenue,
            "gold": publish_gold(silver, output_dir / name),
        }
        variant_totals = (
            compute_yearly_totals(df, {stage: amounts})
            for stage, df in stage_tables.items()
        )
        return union_all([shared_totals, *variant_totals])

    results = run_concurrently(
        spark, *(partial(reconcile_variant, *variant) for variant in variants.items())
    )
    return union_labelled("setting", dict(zip(variants, results, strict=True)))
