"""Each job against SQL that states its result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from kestrel.plans import learning, text

from .conftest import duck_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_regression_model_matches_closed_form(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    (intercept, slope, n) = learning.linear_regression_model(spark, data_dir).first()
    (e_intercept, e_slope, e_n) = duck_rows(data_dir, learning.LINEAR_REGRESSION_MODEL_SQL)[0]
    assert n == e_n
    assert slope == pytest.approx(e_slope, rel=1e-6, abs=1e-9)
    assert intercept == pytest.approx(e_intercept, rel=1e-6, abs=1e-9)
