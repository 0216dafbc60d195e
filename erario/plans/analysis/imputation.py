"""Imputation of a revenue line's modified budget (PIM) from its other amounts.

The modified budget is roughly proportional to the opening budget (PIA) or, as a fallback, to the
collected amount. The model learns that ratio as a median in log space, grouped by the signs of
those two amounts and their ratio band. The median minimizes absolute error and is robust to 100x
data entry errors. It is computed exactly, so predictions are reproducible on any cluster.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    signum,
    when,
)

from erario.operators.quantiles import group_quantiles
from erario.operators.staging import prepare_lookup
from erario.plans.datasets import (
    AMOUNTS,
    COLLECTED,
    PIA,
    PIM,
    ROW_NO,
    read_municipal_revenue,
)
from erario.plans.reports import save_report
from erario.session import run_concurrently
from erario.sources.folders import resolve_output_root

TRAINING_YEARS = (2012, 2024)
HOLDOUT_YEARS = (2025, 2026)

# The ratio of collected amount to opening budget is binned into bands of this width in log space.
_BAND_WIDTH = 0.25
_MIN_LINES_PER_BAND = 5


def _log_magnitude(amount_col: str) -> Column:
    """Return log1p of the absolute amount (minus signs are entry errors); null for null or zero."""
    return when(col(amount_col) != 0, log1p(F.abs(amount_col)))


def _with_features(revenue_df: DataFrame) -> DataFrame:
    log_opening = _log_magnitude(PIA)
    log_collected = _log_magnitude(COLLECTED)
    # Encode each amount as one of four states: negative, zero, positive or missing.
    opening_sign, collected_sign = (
        coalesce(signum(amount_col).cast("int"), lit(2))
        for amount_col in (PIA, COLLECTED)
    )
    return revenue_df.withColumns(
        {
            "anchor": coalesce(log_opening, log_collected),
            "signs": 4 * opening_sign + collected_sign,
            "band": coalesce(
                floor((log_collected - log_opening) / _BAND_WIDTH), lit(0)
            ),
        }
    )


@dataclass(frozen=True)
class BudgetModel:
    """PIM model with a log ratio per band (`corrections`) and a median per `rubro` (`baselines`)."""

    corrections: DataFrame
    baselines: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> "BudgetModel":
        """Fit the model. Training rows must have a non-null, non-negative modified budget."""
        residual = log1p(PIM) - coalesce("anchor", lit(0.0))
        residuals_df = _with_features(training_df).withColumn("residual", residual)

        def fit_corrections() -> DataFrame:
            medians_df = group_quantiles(
                residuals_df, ["residual"], {"correction": 0.5}, ["signs", "band"]
            )
            eligible_bands_df = medians_df.filter(
                col("value_count") >= _MIN_LINES_PER_BAND
            )
            return prepare_lookup(
                eligible_bands_df.select("signs", "band", "correction")
            )

        def fit_baselines() -> DataFrame:
            medians_df = group_quantiles(
                training_df, [PIM], {"baseline_pim": 0.5}, ["rubro"]
            )
            return prepare_lookup(medians_df.select("rubro", "baseline_pim"))

        return cls(
            *run_concurrently(training_df.sparkSession, fit_corrections, fit_baselines)
        )

    def predict(self, revenue_df: DataFrame) -> DataFrame:
        """Add non-null, non-negative `predicted_pim` and `baseline_pim` columns.

        Unseen bands fall back to the uncorrected anchor amount, or to the baseline if that is null.
        """
        features_df = (
            _with_features(revenue_df)
            .join(self.corrections, ["signs", "band"], "left")
            .join(self.baselines, "rubro", "left")
            .fillna({"baseline_pim": 0.0})
        )
        log_prediction = coalesce(
            col("anchor") + col("correction"),
            "anchor",
            "correction",
            log1p("baseline_pim"),
        )
        prediction = expm1(greatest(log_prediction, lit(0.0)))
        return features_df.select(
            *revenue_df.columns, prediction.alias("predicted_pim"), "baseline_pim"
        )


def compute_holdout_errors(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and of the baseline."""

    def mean_absolute_log_error(prediction_col: str) -> Column:
        return avg(F.abs(log1p(prediction_col) - log1p(PIM)))

    return predictions_df.agg(
        count("*").alias("holdout_rows"),
        mean_absolute_log_error("predicted_pim").alias("model_error"),
        mean_absolute_log_error("baseline_pim").alias("baseline_error"),
    )


def estimate_budgets(revenue_df: DataFrame) -> DataFrame:
    """Fit on the training years and predict rows whose `role` is `missing` or `holdout`."""
    revenue_df = revenue_df.select(ROW_NO, "ano_doc", "rubro", *AMOUNTS)
    year, budget = col("ano_doc"), col(PIM)
    model = BudgetModel.fit(
        revenue_df.filter(year.between(*TRAINING_YEARS) & (budget >= 0))
    )
    is_holdout = year.between(*HOLDOUT_YEARS) & (budget >= 0)
    role = when(budget.isNull(), "missing").when(is_holdout, "holdout")
    return model.predict(revenue_df.withColumn("role", role).dropna(subset="role"))


def learned_amount_imputation(
    spark: SparkSession, input_dir: str, root: str | None = None
) -> DataFrame:
    """Impute missing modified budgets and predict the last two years as a holdout set.

    Also save a report comparing the model's holdout error with the per-`rubro` median baseline.
    """
    predictions_df = estimate_budgets(read_municipal_revenue(spark, input_dir))
    errors_df = compute_holdout_errors(predictions_df.filter(col("role") == "holdout"))
    save_report(errors_df, resolve_output_root(spark, root), "imputation_error")
    return predictions_df.select(ROW_NO, "role", PIM, "predicted_pim")
