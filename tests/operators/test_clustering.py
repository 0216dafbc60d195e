"""Tests that k-means either converges or raises ConvergenceError."""

import pytest

from erario.operators.clustering import ConvergenceError, fit_centres
from tests.support import create_df


def test_fit_centres_raises_when_not_converged(spark):
    points_df = create_df(spark, "x double", zip([0.0, 1.0, 10.0, 13.0]))
    assert sorted(fit_centres(points_df, ["x"], 2)) == [[0.5], [11.5]]
    with pytest.raises(ConvergenceError):
        fit_centres(points_df, ["x"], 2, max_iterations=1)
