"""Column expressions for numeric parsing, ratios, monetary sums and binning."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, substring_index, try_divide, when

from erario.functions.columns import ColumnOrName, as_column
from erario.functions.text import matches

NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
MONEY = "decimal(38,2)"

# Relative tolerance below which a difference between doubles is treated as rounding error.
FLOAT_TOLERANCE = 1e-14

# Amounts have two decimal places. A median of amounts can have three, and a median of medians four.
_MONEY_DECIMALS = 2
_REPAIRED_DECIMALS = 4


def to_number(
    column: ColumnOrName, data_type: str = "double", default: float | None = None
) -> Column:
    """Parse a plain decimal string, allowing surrounding spaces. Return `default` if invalid.

    Stricter than Spark's cast, which also accepts `nan`, `1e3` and `12d`. For an integer
    `data_type`, the value must be integral (such as `7` or `7.0`) and within the type's range.
    """
    text = as_column(column)
    if data_type == "double":
        # Reject 309 or more integer digits, which could overflow to infinity.
        is_finite = matches(text, f" *(?!-?[0-9]{{309}}){NUMBER_PATTERN} *")
        number = when(is_finite, text.try_cast("double"))
    else:
        integer_part = substring_index(text, ".", 1).try_cast(data_type)
        number = when(matches(text, r" *-?[0-9]+(?:\.0+)? *"), integer_part)
    return number if default is None else coalesce(number, lit(default).cast(data_type))


def exceeds(value: ColumnOrName, limit: ColumnOrName) -> Column:
    """Check `value > limit` with float tolerance, so 150.15 does not exceed 1.5 * 100.10."""
    value = as_column(value)
    return value - as_column(limit) > F.abs(value) * FLOAT_TOLERANCE


def percent(
    part: ColumnOrName, total: ColumnOrName, otherwise: float | None = 0.0
) -> Column:
    """Return 100 * part / total unrounded, or `otherwise` if `total` is zero or either is null."""
    pct = try_divide(
        as_column(part).cast("double") * 100, as_column(total).cast("double")
    )
    return coalesce(pct, lit(otherwise))


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the percentage for integer inputs, rounded half-even to two decimal places.

    Returns 0 if `total` is zero. Scaling before dividing keeps ties exact so they round correctly.
    """
    return rint(percent(as_column(part).cast("double") * 100, total)) / 100


def execution_rate(collected: ColumnOrName, budget: ColumnOrName) -> Column:
    """Return the unrounded percentage of budget collected, or null unless `budget` is positive."""
    collected = as_column(collected).cast("double")
    budget = as_column(budget).cast("double")
    return when(budget > 0, try_divide(collected, budget) * 100)


def rounded_execution_rate(collected: ColumnOrName, budget: ColumnOrName) -> Column:
    """Return the execution rate rounded half-even to two decimals, or 0 unless `budget` > 0."""
    part, total = (
        _to_minor_units(amount, _REPAIRED_DECIMALS) for amount in (collected, budget)
    )
    return when(total > 0, rounded_percent(part, total)).otherwise(0.0)


def _to_minor_units(amount: ColumnOrName, decimals: int) -> Column:
    """Scale a double by `10**decimals` and round to whole units to remove floating-point error."""
    return rint(as_column(amount) * 10**decimals)


def _to_decimal_minor_units(amount: ColumnOrName, decimals: int) -> Column:
    """Return `_to_minor_units` as a decimal. Only bigint overflows use the slow direct cast."""
    minor_units = _to_minor_units(amount, decimals)
    return coalesce(minor_units.try_cast("bigint"), minor_units.cast("decimal(28,0)"))


def to_cents(amount: ColumnOrName) -> Column:
    """Round half-up to cents, even if floating-point error puts the value just below the tie."""
    unit = Decimal(10) ** -_REPAIRED_DECIMALS
    return (_to_decimal_minor_units(amount, _REPAIRED_DECIMALS) * unit).cast(MONEY)


def exact_sum(amount: ColumnOrName, decimals: int = _REPAIRED_DECIMALS) -> Column:
    """Sum doubles as decimals so the result is independent of row order. Empty input sums to 0."""
    total_units = coalesce(F.sum(_to_decimal_minor_units(amount, decimals)), lit(0))
    return total_units * Decimal(10) ** -decimals


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate amounts with at most two decimal places using `exact_sum`."""
    return exact_sum(amount, _MONEY_DECIMALS).cast(MONEY)


@dataclass(frozen=True)
class BandScale:
    """Band labels in ascending order, and the edges between adjacent bands.

    A value equal to an edge falls in the lower band, or the upper band if `edge_goes_up` is set.
    """

    labels: Sequence[str]
    edges: Sequence[float]
    edge_goes_up: bool = False


def assign_band(column: ColumnOrName, scale: BandScale) -> Column:
    """Bin values using `scale` and return the band label. Nulls stay null."""
    value = as_column(column)
    band_expr = when(value.isNull(), None)
    for label, edge in zip(scale.labels[:-1], scale.edges, strict=True):
        band_expr = band_expr.when(
            value < edge if scale.edge_goes_up else value <= edge, label
        )
    return band_expr.otherwise(scale.labels[-1])
