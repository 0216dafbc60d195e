"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

from erario.functions.columns import as_column

# Join key that identifies a document after a shuffle, even with null or duplicate IDs. Rows that
# share a key have the same ID and text, and therefore the same result.
DOCUMENT_KEY_COLUMNS = ["doc", "text_hash"]

# Sentinel `doc` value for a null ID, chosen so that such documents sort last.
MISSING_ID = 2**63 - 1


def text_or_empty(column: str = "row.text") -> Column:
    """Return the column as a string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def to_utf8(column: str = "row.text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def nest_rows(df: DataFrame) -> DataFrame:
    """Nest all columns in a `row` struct so they cannot collide with intermediate columns."""
    return df.select(struct(*map(as_column, df.columns)).alias("row"))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Nest the documents with `nest_rows` and add the `DOCUMENT_KEY_COLUMNS`."""
    return nest_rows(docs).select(
        "row",
        coalesce(col("row.doc_id").cast("long"), lit(MISSING_ID)).alias("doc"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unnest_rows(df: DataFrame, **outputs: Column) -> DataFrame:
    """Flatten the `row` struct, with `outputs` replacing same-named columns or appended to them."""
    field_names = df.schema["row"].dataType.names
    columns = {name.lower(): (name, col("row")[name]) for name in field_names}
    columns |= {name: (name, output) for name, output in outputs.items()}
    names, values = zip(*columns.values(), strict=True)
    # Rename after the select, or an output could resolve an intermediate column to a new alias.
    return df.select(
        *(value.alias(f"_{index}") for index, value in enumerate(values))
    ).toDF(*names)


def refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the edited text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
