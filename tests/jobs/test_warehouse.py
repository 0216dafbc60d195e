"""Test the warehouse pipeline: interruption, resumption and published outputs."""

from unittest import mock

import pytest
from erario.plans import warehouse
from erario.sources.tables import read_published


def test_stage_is_skipped_only_if_last_attempt_completed_same_snapshot(folder):
    completed_runs = []
    for snapshot in "aaba":
        warehouse.run_stage(
            folder, snapshot, lambda name=snapshot: completed_runs.append(name)
        )
    with pytest.raises(InterruptedError):
        warehouse.run_stage(folder, "c", mock.Mock(side_effect=InterruptedError))
    warehouse.run_stage(folder, "a", lambda: completed_runs.append("a"))
    assert completed_runs == ["a", "b", "a", "a"]
