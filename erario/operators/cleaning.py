"""Ordered data cleaning steps with an audit log.

Steps flag the rows they affect instead of filtering, and dropped rows are only marked inactive.
However many steps there are, the clean table is then a single filter, which Spark pushes down, and
the audit log is a single aggregation. Only a deduplication that shuffles physically removes rows,
so that a hot key is never shuffled in full. It starts a new *cleaning stage* (see
`Cleaning.stretches`), and its affected row count is the difference between the two stages.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from erario.functions.columns import ColumnOrName, text_array
from erario.functions.numbers import percent
from erario.operators.frames import union_all
from erario.operators.groups import sum_or_zero
from erario.operators.rules import Rule
from erario.operators.staging import stage
from erario.session import run_concurrently

_ACTIVE_COLUMN = "_live"
_FLAG_PREFIX = "_mark_"


@dataclass(frozen=True, eq=False)
class AuditAction:
    """An audit log entry. `affected` computes its row count from the cleaning stage counts."""

    rule: str
    dimension: str
    action: str
    drops: bool
    affected: Column


@dataclass(frozen=True, eq=False)
class Cleaning:
    """The state of a cleaning pipeline: the flagged rows and the actions applied so far.

    `extract` is a materialized projection of `rows`. Steps that could make it stale discard it.
    """

    marked: DataFrame
    actions: tuple[AuditAction, ...] = ()
    earlier_stretches: tuple[DataFrame, ...] = ()
    extract: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The active rows, with their current values."""
        return self.marked.filter(_ACTIVE_COLUMN).drop(
            _ACTIVE_COLUMN, *_flag_columns(self.marked)
        )

    @property
    def stretches(self) -> tuple[DataFrame, ...]:
        """The flagged rows per cleaning stage: before each deduplication, and after the last."""
        return (*self.earlier_stretches, self.marked)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Cleaning":
        """Add, change or remove columns without an audit entry. `func` must preserve every row."""
        return replace(self, marked=func(self.marked), extract=None)

    def derive(self, columns: Mapping[str, Column]) -> "Cleaning":
        """Add or recompute columns without an audit entry. Other `extract` columns stay valid."""
        valid_extract = None if self.extract is None else self.extract.drop(*columns)
        return replace(
            self, marked=self.marked.withColumns(dict(columns)), extract=valid_extract
        )

    def with_extract(self, extract: DataFrame | None) -> "Cleaning":
        """Attach `extract` for later steps to read. It must be a projection of `rows`."""
        return replace(self, extract=extract)

    def has_extract(self, columns: Iterable[ColumnOrName]) -> bool:
        """Return whether all `columns` are names of columns in `extract`."""
        return self.extract is not None and all(
            isinstance(column, str) and column in self.extract.columns
            for column in columns
        )

    def saved(self) -> "Cleaning":
        """Materialize this cleaning stage so the preceding deduplication is not recomputed."""
        return self.transform(stage)

    def log(self, rule: Rule) -> "Cleaning":
        """Count the active rows that violate the rule, without changing them."""
        return self._act(rule, "log only", drops=False, values={})

    def drop(self, rule: Rule, action: str = "drop the row") -> "Cleaning":
        """Drop the active rows that violate the rule."""
        is_valid = ~coalesce(rule.violation, lit(False))
        return self._act(
            rule,
            action,
            drops=True,
            values={_ACTIVE_COLUMN: col(_ACTIVE_COLUMN) & is_valid},
        )

    def correct(
        self, rule: Rule, column: str, value: Column, action: str
    ) -> "Cleaning":
        """Set `column` to `value` in the rows that violate the rule."""
        corrected = when(rule.violation, value).otherwise(col(column))
        return self._act(rule, action, drops=False, values={column: corrected})

    def keep(
        self, retained_df: DataFrame, rule: str, dimension: str, action: str
    ) -> "Cleaning":
        """Continue with `retained_df`, a subset of `rows`, and log the other rows as dropped."""
        stage_index = len(self.earlier_stretches)
        dropped_count = col(f"left_{stage_index}") - col(f"entered_{stage_index + 1}")
        return Cleaning(
            _mark_all_active(retained_df),
            (
                *self.actions,
                AuditAction(
                    rule, dimension, action, drops=True, affected=dropped_count
                ),
            ),
            self.stretches,
        )

    def _act(
        self, rule: Rule, action: str, drops: bool, values: Mapping[str, Column]
    ) -> "Cleaning":
        flag = f"{_FLAG_PREFIX}{len(self.actions)}"
        flagged_df = self.marked.withColumns(
            {flag: col(_ACTIVE_COLUMN) & rule.violation, **values}
        )
        audit_action = AuditAction(
            rule.name, rule.dimension, action, drops, affected=col(flag)
        )
        return replace(
            self, marked=flagged_df, actions=(*self.actions, audit_action), extract=None
        )


Step = Callable[[Cleaning], Cleaning]


def clean(df: DataFrame, steps: Iterable[Step]) -> Cleaning:
    """Apply the steps in order. Each step sees the rows and values left by the previous steps."""
    cleaning = Cleaning(_mark_all_active(df))
    for step in steps:
        cleaning = step(cleaning)
    return cleaning


def step_report(cleaning: Cleaning) -> DataFrame:
    """Report affected and remaining row counts per action, including actions that affected none.

    Columns: `step`, `rule`, `dimension`, `action`, `affected_rows`, `rows_in`, `rows_removed`
    and `rows_left`, followed by the overall `initial_rows` and `final_rows`.
    """
    counts_df = union_all(_compute_stage_counts(cleaning.stretches))
    totals_df = counts_df.selectExpr(
        *(f"max({name}) AS {name}" for name in counts_df.columns)
    )
    return _build_step_report(cleaning.actions, totals_df)


def store_and_report(
    cleaning: Cleaning, write: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Call `write` on the active rows, and return its result along with the `step_report`.

    The write tasks also count the last cleaning stage, so it is computed once and not reread.
    `write` must not shuffle: only a job's final Spark stage counts retried tasks exactly once.
    """
    spark = cleaning.marked.sparkSession
    observation = Observation()
    count_exprs = _stage_count_exprs(cleaning.marked, len(cleaning.earlier_stretches))
    observed = cleaning.transform(lambda df: df.observe(observation, *count_exprs))
    stored_df, *earlier_counts = run_concurrently(
        spark,
        lambda: write(observed.rows),
        *(
            counts_df.first
            for counts_df in _compute_stage_counts(cleaning.earlier_stretches)
        ),
    )
    totals = (
        lit(count).cast("long").alias(name)
        for counts in (*(row.asDict() for row in earlier_counts), observation.get)
        for name, count in counts.items()
    )
    return stored_df, _build_step_report(
        cleaning.actions, spark.range(1, numPartitions=1).select(*totals)
    )


def _build_step_report(
    actions: Sequence[AuditAction], counts_df: DataFrame
) -> DataFrame:
    """Build the `step_report` from one row with the `_stage_count_exprs` of all cleaning stages."""
    funnel = [col("entered_0")]
    for action in actions:
        funnel.append(funnel[-1] - action.affected if action.drops else funnel[-1])

    affected = array(*(action.affected for action in actions))
    steps_df = counts_df.select(
        array(*funnel).alias("funnel"),
        posexplode(affected).alias("index", "affected_rows"),
    )
    index = col("index")
    rows_after = col("funnel")
    return steps_df.select(
        (index + 1).alias("step"),
        text_array(action.rule for action in actions)[index].alias("rule"),
        text_array(action.dimension for action in actions)[index].alias("dimension"),
        text_array(action.action for action in actions)[index].alias("action"),
        "affected_rows",
        rows_after[index].alias("rows_in"),
        (rows_after[index] - rows_after[index + 1]).alias("rows_removed"),
        rows_after[index + 1].alias("rows_left"),
        rows_after[0].alias("initial_rows"),
        rows_after[len(actions)].alias("final_rows"),
    )


def audit_log(report_df: DataFrame) -> DataFrame:
    """Return the `step_report` actions that affected at least one row, renumbered from 1."""
    entry = struct("step", "rule", "dimension", "affected_rows", "action")
    entries_df = report_df.filter(col("affected_rows") > 0).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    renumbered = F.transform(
        "entries", lambda item, index: item.withField("step", index + 1)
    )
    return entries_df.select(inline(renumbered))


def audit_summary(report_df: DataFrame) -> DataFrame:
    """Aggregate a `step_report` by quality dimension, including the overall row loss."""
    initial_rows = F.max("initial_rows")
    final_rows = F.max("final_rows")
    return (
        report_df.filter(col("affected_rows") > 0)
        .groupBy("dimension")
        .agg(
            F.count("*").alias("rules_fired"),
            sum_or_zero("affected_rows").alias("affected_rows"),
            sum_or_zero("rows_removed").alias("dropped_rows"),
            initial_rows.alias("initial_rows"),
            final_rows.alias("final_rows"),
            percent(initial_rows - final_rows, initial_rows).alias("loss_percent"),
        )
    )


def dropped_rows(cleaning: Cleaning, row_id: str) -> DataFrame:
    """Return the unique `row_id` of each dropped row, with the `rule` and its `dimension`.

    Each cleaning stage emits the index of the step that dropped a row, or else its own end index.
    Taking the maximum per row needs one shuffle of ids, whereas joining the stages needs several.
    """
    actions = cleaning.actions
    progress_dfs, start = [], 0
    for flagged_df in cleaning.stretches:
        end = start + len(_flag_columns(flagged_df))
        drop_steps = (
            when(col(f"{_FLAG_PREFIX}{n}"), n)
            for n in range(start, end)
            if actions[n].drops
        )
        progress_dfs.append(
            flagged_df.select(row_id, coalesce(*drop_steps, lit(end)).alias("reached"))
        )
        start = end + 1
    last_step = col("reached")
    return (
        union_all(progress_dfs)
        .groupBy(row_id)
        .agg(F.max(last_step).alias("reached"))
        .filter(last_step < len(actions))
        .select(
            row_id,
            text_array(action.rule for action in actions)[last_step].alias("rule"),
            text_array(action.dimension for action in actions)[last_step].alias(
                "dimension"
            ),
        )
    )


def _mark_all_active(df: DataFrame) -> DataFrame:
    return df.withColumn(_ACTIVE_COLUMN, lit(True))


def _flag_columns(flagged_df: DataFrame) -> list[str]:
    return [name for name in flagged_df.columns if name.startswith(_FLAG_PREFIX)]


def _stage_count_exprs(flagged_df: DataFrame, stage_index: int) -> list[Column]:
    """Build aggregates counting a cleaning stage's input rows, output rows and rows per flag."""
    return [
        F.count("*").alias(f"entered_{stage_index}"),
        count_if(_ACTIVE_COLUMN).alias(f"left_{stage_index}"),
        *(count_if(flag).alias(flag) for flag in _flag_columns(flagged_df)),
    ]


def _compute_stage_counts(stage_dfs: Sequence[DataFrame]) -> list[DataFrame]:
    return [
        df.select(*_stage_count_exprs(df, index)) for index, df in enumerate(stage_dfs)
    ]
