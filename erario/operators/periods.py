"""Detection of missing and low-volume periods in year and month data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from erario.operators.frames import numbers_table, union_all
from erario.operators.groups import count_rows_by_key, sum_or_zero
from erario.operators.staging import checkpoint


def period_coverage(
    df: DataFrame,
    year_col: str,
    month_col: str,
    first_year: int,
    last_year: int,
    expected_months: int = 12,
    low_volume_ratio: float = 0.5,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per observed or expected year, with `row_count`, `months` and four flags.

    A year is `missing` if it has no rows and `out_of_range` if it is outside the bounds. A
    non-empty year is `incomplete` if it has too few distinct months (valid or not), and
    `low_volume` if its row count is below `low_volume_ratio` times the mean of the non-empty years.
    For pre-aggregated input, `weight` names the column of row counts.
    """
    monthly_counts = count_rows_by_key(
        df.filter(col(year_col).isNotNull()), [year_col, month_col], weight
    )
    expected_years = numbers_table(df.sparkSession, year_col, first_year, last_year)
    yearly_counts = checkpoint(
        union_all([monthly_counts, expected_years])
        .groupBy(year_col)
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            count(month_col).alias("months"),
        )
    )
    row_count = col("row_count")
    mean_row_count = yearly_counts.filter(row_count > 0).agg(avg(row_count)).scalar()
    return yearly_counts.withColumns(
        {
            "missing": row_count == 0,
            "out_of_range": ~col(year_col).between(first_year, last_year),
            "incomplete": (row_count > 0) & (col("months") < expected_months),
            "low_volume": (row_count > 0)
            & (row_count < mean_row_count * low_volume_ratio),
        }
    )
