"""Tests for parsing delimited files. All test data, including malformed data, is synthetic."""

import csv
import random

import pytest
from pyspark.sql.functions import spark_partition_id
from erario.sources.delimited import PARSE_LIMIT, FileLayout, parse_lines, read_headers
from tests.support import create_df, collect_sorted_rows

LAYOUT = FileLayout(
    {"year": "int", "code": "string", "amount": "double"}, required="year"
)


def parse_content(spark, content, layout=LAYOUT):
    with_headers_df = read_headers(
        create_df(spark, "bytes binary", [(content,)]), "bytes", layout
    )
    parsed_df, errors_df = parse_lines(with_headers_df, layout)
    return collect_sorted_rows(parsed_df), collect_sorted_rows(errors_df)


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "latin-1"])
def test_headers_match_regardless_of_case_order_and_encoding(spark, encoding):
    text = ' Code ,other,YEAR\r\n"07, ""Ñ""",x,2022\r\n\r\n"",,2021.0'
    assert parse_content(spark, text.encode(encoding)) == (
        [(2, 2022, '07, "Ñ"', None), (4, 2021, None, None)],
        [],
    )


def test_malformed_lines_are_rejected_and_invalid_numbers_reported(spark):
    rows, errors = parse_content(spark, b"year,amount\n1\n1,2,3\nx, \n1,\n")
    assert rows == [(4, None, None, None), (5, 1, None, None)]
    assert errors == [
        (2, "*", "field_count", "1"),
        (3, "*", "field_count", "1,2,3"),
        (4, "amount", "bad_number", " "),
        (4, "year", "bad_number", "x"),
    ]


@pytest.mark.parametrize(
    ("content", "first_line"), [(b"", ""), (b"<html>\r\nyear\n1", "<html>")]
)
def test_missing_required_header_rejects_entire_file(spark, content, first_line):
    assert parse_content(spark, content) == ([], [(1, "*", "no_header", first_line)])


def test_misencoded_header_is_matched_by_regex(spark):
    layout = FileLayout(
        LAYOUT.fields, "year", "|", {"year": "^a.+o$"}, blank_is_null=True
    )
    assert parse_content(spark, "code|AÃ±o\n |2022".encode(), layout) == (
        [(2, 2022, None, None)],
        [],
    )


def test_large_file_lines_are_distributed_across_partitions(spark):
    content = "\n".join(
        ["year,amount", *(f"{n},{n}.5" for n in range(400)), "1", "x,1"]
    ).encode()
    with_headers_df = read_headers(
        create_df(spark, "bytes binary", [(content,)]), "bytes", LAYOUT
    )
    parsed_df, errors_df = parse_lines(
        with_headers_df, LAYOUT, largest_bytes=PARSE_LIMIT + 1
    )
    assert (
        collect_sorted_rows(parsed_df),
        collect_sorted_rows(errors_df),
    ) == parse_content(spark, content)
    partition_counts_df = parsed_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts_df.collect()) < 100


@pytest.fixture
def small_splits(spark):
    """Return a session that reads even a small file as many input splits."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    isolated_session.conf.set("spark.sql.files.openCostInBytes", "1")
    return isolated_session
