"""Helpers for building small inputs and comparing results."""

import contextlib
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as SessionFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from erario.sources.inputs import INPUT_SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def data_dir(dataset: str) -> str:
    """Return the directory of a test dataset, such as `sf0.001`."""
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


def read_fixture_table(dataset: str, table_name: str) -> pa.Table:
    """Read a Parquet table from a test dataset."""
    return pq.read_table(os.path.join(data_dir(dataset), f"{table_name}.parquet"))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(
    spark: SparkSession, expression: Column, schema: str, rows: Iterable
) -> list:
    """Evaluate the expression for each row, in order. Single-column rows may be given as scalars."""
    tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
    return [
        value
        for (value,) in create_df(spark, schema, tuples).select(expression).collect()
    ]


def plan_of(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`. Thread-safe, unlike capturing stdout."""
    return df._jdf.queryExecution().simpleString()


@contextlib.contextmanager
def watching_plans(inspect: Callable[[str], object]) -> Iterator[None]:
    """Call `inspect` with the plan of each write, checkpoint or collect within the context."""

    def wrap_action(action: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            inspect(
                plan_of(target._df if isinstance(target, DataFrameWriter) else target)
            )
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        DataFrameWriter: ("parquet", "json"),
        SessionFrame: ("checkpoint", "toArrow", "collect"),
    }
    with contextlib.ExitStack() as patches:
        for cls, method_names in actions.items():
            for name in method_names:
                patches.enter_context(
                    mock.patch.object(cls, name, wrap_action(getattr(cls, name)))
                )
        yield


def write_table(
    input_dir: Path, table_name: str, table: pa.Table, part: str = "part-0"
) -> None:
    """Write a Parquet part file to an input table's directory."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{part}.parquet")


def write_input(
    input_dir: Path,
    table_name: str,
    rows: Sequence[Mapping],
    part: str = "part-0",
    schema: pa.Schema | None = None,
) -> None:
    """Write dict rows via `write_table`. Missing fields are null; undeclared columns are doubles."""
    column_types = dict(INPUT_SCHEMAS[table_name])
    for row in rows:
        column_types |= {name: "double" for name in row if name not in column_types}
    schema = schema or pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    write_table(input_dir, table_name, pa.Table.from_pylist(list(rows), schema), part)


def run_sql(input_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over views of the input tables in `input_dir`."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(input_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that float rounding cannot change the order."""
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _element_type(dtype: pa.DataType) -> pa.DataType:
    return dtype.value_type if pa.types.is_list(dtype) else dtype
