"""Data quality rules: count violations in a single scan and list the violating rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    explode_outer,
    lit,
    posexplode,
    when,
)

from erario.functions.columns import ColumnOrName, sql_array, text_array
from erario.functions.numbers import percent
from erario.operators.frames import union_all
from erario.operators.groups import count_where, key_counts, repeated_rows, sum_or_zero

# The eight data quality dimensions, in reporting order.
COMPLETENESS = "completitud"
ACCURACY = "exactitud"
CONSISTENCY = "consistencia"
INTEGRITY = "integridad"
REASONABLENESS = "razonabilidad"
TIMELINESS = "oportunidad"
UNIQUENESS = "unicidad"
VALIDITY = "validez"
DIMENSIONS = (
    COMPLETENESS,
    ACCURACY,
    CONSISTENCY,
    INTEGRITY,
    REASONABLENESS,
    TIMELINESS,
    UNIQUENESS,
    VALIDITY,
)

# Rule severity levels, from lowest to highest.
LOW, MEDIUM, HIGH = SEVERITIES = ("BAJA", "MEDIA", "ALTA")


@dataclass(frozen=True, eq=False)
class Rule:
    """A row-level data quality rule. A null `violation` counts as passing."""

    name: str
    dimension: str
    violation: Column
    severity: str = MEDIUM
    scored: bool = True
    unit: str = "rows"


@dataclass(frozen=True, eq=False)
class TableRule:
    """A table-level data quality rule, such as a check for duplicate keys or missing years.

    Each row of `findings` counts as one violation, or as the value of its `weight` column if set.
    When the violations are individual rows, `offenders` returns them for listing.
    """

    name: str
    dimension: str
    findings: DataFrame
    weight: str | None = None
    severity: str = MEDIUM
    scored: bool = True
    unit: str = "rows"
    offenders: Callable[[], DataFrame] | None = None


def duplicate_key_rule(
    name: str,
    dimension: str,
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    **rule_options: object,
) -> TableRule:
    """Build a rule that flags every row with a duplicate key, treating nulls as equal."""
    duplicate_keys_df = key_counts(df, keys).filter(col("row_count") > 1)
    get_duplicate_rows = partial(repeated_rows, df, keys)
    return TableRule(
        name,
        dimension,
        duplicate_keys_df,
        "row_count",
        offenders=get_duplicate_rows,
        **rule_options,
    )


def evaluate_rules(df: DataFrame, rules: Sequence[Rule | TableRule]) -> DataFrame:
    """Count violations per rule, including zero counts. Row-level rules share a single scan of `df`.

    Output columns: `rule`, `dimension`, `severity`, `scored`, `unit`, `problems`, `total_rows`
    and the unrounded `percent`.
    """
    counts = [
        count_where(rule.violation) if isinstance(rule, Rule) else lit(0)
        for rule in rules
    ]
    results_df = df.agg(
        count("*").alias("total_rows"), array(*counts).alias("counts")
    ).select("total_rows", posexplode("counts").alias("_rule", "problems"))
    table_violation_dfs = [
        rule.findings.select(
            lit(0).alias("total_rows"),
            lit(index).alias("_rule"),
            (col(rule.weight) if rule.weight else lit(1)).alias("problems"),
        )
        for index, rule in enumerate(rules)
        if isinstance(rule, TableRule)
    ]
    if table_violation_dfs:
        results_df = (
            union_all([results_df, *table_violation_dfs])
            .groupBy("_rule")
            .agg(
                sum_or_zero("problems").alias("problems"),
                sum_or_zero("total_rows").alias("total_rows"),
            )
        )
    violation_percent = percent("problems", "total_rows").alias("percent")
    return results_df.select(
        *_rule_metadata_columns(rules), "problems", "total_rows", violation_percent
    )


def list_violations(
    df: DataFrame, rules: Sequence[Rule | TableRule], columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and violated rule, with `columns` followed by the rule metadata.

    Table-level rules whose violations are not individual rows, such as missing years, are skipped.
    """
    violated_indexes = [lit(-1)]
    table_violation_dfs = []
    for index, rule in enumerate(rules):
        if isinstance(rule, Rule):
            violated_indexes.append(when(rule.violation, index).otherwise(-1))
        elif rule.offenders:
            table_violation_dfs.append(
                rule.offenders().select(*columns, lit(index).alias("_rule"))
            )
    # A plain explode would make Spark add a filter that evaluates every rule a second time.
    row_violations_df = (
        df.select(*columns, array_remove(array(*violated_indexes), -1).alias("_broken"))
        .select(*columns, explode_outer("_broken").alias("_rule"))
        .filter(col("_rule").isNotNull())
    )
    return union_all([row_violations_df, *table_violation_dfs]).select(
        *columns, *_rule_metadata_columns(rules)
    )


def sample_violations(
    df: DataFrame,
    rules: Sequence[Rule | TableRule],
    order_by: str,
    limit: int,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the first `limit` violating rows per rule. Each task emits at most that many per rule."""
    row_number = F.row_number().over(Window.partitionBy("rule").orderBy(order_by))
    violations_df = list_violations(df, rules, [order_by, *columns])
    return violations_df.withColumn("place", row_number).filter(col("place") <= limit)


def _rule_metadata_columns(rules: Sequence[Rule | TableRule]) -> list[Column]:
    """Return the metadata columns for the rule indexed by the `_rule` column."""
    names = [rule.name for rule in rules]
    if len(set(names)) < len(names):
        raise ValueError(f"rule names must be unique: {names}")
    index = col("_rule")
    return [
        text_array(names)[index].alias("rule"),
        text_array(rule.dimension for rule in rules)[index].alias("dimension"),
        text_array(rule.severity for rule in rules)[index].alias("severity"),
        sql_array(str(rule.scored) for rule in rules)[index].alias("scored"),
        text_array(rule.unit for rule in rules)[index].alias("unit"),
    ]
