"""Test that streams match batch results regardless of arrival order, batching or restarts."""

import random
from itertools import product
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.streaming import DataStreamWriter

from erario.jobs import JOBS
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import collect_sorted_rows

SOURCE_TABLE_BY_STREAM = {
    "stream_revenue_quality_gate": "revenue_reissues",
    "stream_reissue_current_totals": "revenue_reissues",
    "stream_survey_daily_quality": "survey_answers",
    "stream_download_changes": "source_downloads",
}


def fail_before_commit():
    """Return a patch that fails the stream after a micro-batch is written but before it commits."""
    foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, sink):
        def write_and_fail(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise InterruptedError

        return foreach_batch(writer, write_and_fail)

    return mock.patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def test_quality_gate_preserves_valid_rows_and_quarantines_invalid_rows(
    spark, odd_input, folder
):
    JOBS["stream_revenue_quality_gate"](spark, str(odd_input), folder.path)
    silver_df, quarantine_df = (
        spark.read.parquet((folder / layer / "revenue_deliveries").path)
        for layer in ("silver", "quarantine")
    )
    assert collect_sorted_rows(silver_df.select("outcome").distinct()) == [
        ("accepted",)
    ]
    assert ("accepted",) not in collect_sorted_rows(quarantine_df, "outcome")

    input_rows = EDGE_CASE_TABLES["revenue_reissues"]
    output_rows = collect_sorted_rows(
        silver_df.unionByName(quarantine_df), *input_rows[0]
    )
    assert len(output_rows) == len(set(output_rows))
    assert set(output_rows) == {tuple(row.values()) for row in input_rows}
