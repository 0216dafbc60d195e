"""Contract tests for all document operators: empty tables, null rows and column name collisions."""

import pytest
from pyspark.sql.functions import lit

from erario.llm.mixing import mix_sources, schedule_sources
from erario.llm.pii import find_pii, mask_pii
from erario.llm.quality import drop_rejected, judge_documents
from erario.llm.secret_scan import find_secrets
from erario.llm.sentence_pieces import encode_documents, read_model
from erario.llm.simhash import drop_near_duplicates, near_duplicate_groups
from erario.llm.substring_dedup import remove_repeated_passages
from erario.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text
from tests.support import create_df

# Each operator and its expected row count for an input of one valid row and two all-null rows.
OPERATORS = {
    "find_secrets": (find_secrets, 3),
    "find_pii": (find_pii, 3),
    "mask_pii": (mask_pii, 3),
    "judge_documents": (judge_documents, 3),
    "drop_rejected": (drop_rejected, 1),
    "near_duplicate_groups": (near_duplicate_groups, 3),
    "drop_near_duplicates": (drop_near_duplicates, 2),
    "schedule_sources": (schedule_sources, 3),
    "mix_sources": (mix_sources, 3),
    "encode_documents": (lambda docs_df: encode_documents(docs_df, read_model()), 3),
    "remove_repeated_bytes": (
        lambda docs_df: remove_repeated_bytes(docs_df, min_bytes=28),
        3,
    ),
    "remove_repeated_passages": (remove_repeated_passages, 3),
}

# Column names the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = [
    "row",
    "doc",
    "text_hash",
    "spans",
    "group",
    "stream",
    "count",
    "_salt",
    "a.`b`",
]
OUTPUT_COLUMN_NAMES = [
    "Secrets",
    "pii",
    "kept",
    "host",
    "fingerprint",
    "block",
    "ids",
    "removed_spans",
]


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_null_rows_column_collisions_and_empty_input(spark, name):
    operator, expected_count = OPERATORS[name]
    extra_columns = {
        column: lit("mine") for column in (*INTERNAL_COLUMN_NAMES, *OUTPUT_COLUMN_NAMES)
    }
    rows = [(1, generate_text(0, 60), "xx", "web", 1), (None,) * 5, (None,) * 5]
    result_df = operator(
        create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(extra_columns)
    )
    result_rows = [row.asDict() for row in result_df.collect()]
    assert len(result_rows) == expected_count
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    if "text" in result_df.columns:
        assert all(
            row[column] == "mine"
            for row in result_rows
            for column in INTERNAL_COLUMN_NAMES
        )

    empty_result_df = operator(
        create_df(spark, DOCUMENTS_SCHEMA, []).withColumns(extra_columns)
    )
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])
