"""Compare least-squares fits with dense-matrix solutions to the same problems."""

from __future__ import annotations

import numpy as np
import pytest

from chargemart.errors import ConvergenceError
from chargemart.learning import queries
from chargemart.learning.effects import fit_price_effects
from chargemart.learning.regression import rating_price_regression
from tests.support.brute_force import one_hot_encode
from tests.support.comparing import run_reference_sql


def log_charges(prices) -> np.ndarray:
    return np.log(np.array(prices["avg_submitted_charge"].to_pylist(), float))


def fit_ridge_factors(prices) -> dict[tuple[str, str, int], float]:
    hospitals, hospital_dummies = one_hot_encode(prices["provider_ccn"].to_pylist())
    drgs, drg_dummies = one_hot_encode(prices["drg_code"].to_pylist())
    design = np.hstack([hospital_dummies, drg_dummies])
    penalty = np.diag([1.0] * len(hospitals) + [0.0] * len(drgs))
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ log_charges(prices)
    )
    keys = [
        *(("hospital", code) for code in hospitals),
        *(("drg", code) for code in drgs),
    ]
    return {
        (*key, n_rows): factor
        for key, n_rows, factor in zip(
            keys, design.sum(0), np.exp(effects), strict=True
        )
    }


def collect_factors(factors_df) -> dict[tuple[str, str, int], float]:
    return {
        (row.kind, row.code, row.charge_rows): row.factor
        for row in factors_df.collect()
    }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_price_effects_match_dense_ridge_solution(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = fit_ridge_factors(run_reference_sql("current_prices", data_dir))
    assert collect_factors(
        queries.hospital_price_effects(spark, data_dir)
    ) == pytest.approx(expected, rel=1e-9)


def test_price_effects_raise_when_not_converged(spark, odd_dir):
    with pytest.raises(ConvergenceError, match="2 steps"):
        fit_price_effects(
            spark.createDataFrame(run_reference_sql("current_prices", odd_dir)),
            max_steps=2,
        )


def test_rating_regression_matches_dummy_variable_ols(spark, odd_dir):
    prices = run_reference_sql("current_prices", odd_dir)
    tiers = np.array(prices["rating_tier"].to_pylist())
    terms = {
        "tier_high": tiers == "High",
        "tier_low": tiers == "Low",
        "tier_not_rated": tiers == "Not Rated",
        "log_discharges": np.log1p(prices["total_discharges"].to_numpy()),
    }
    _, intercepts = one_hot_encode(
        [(row["drg_code"], row["state"]) for row in prices.to_pylist()]
    )
    solution = np.linalg.lstsq(
        np.column_stack([*terms.values(), intercepts]), log_charges(prices)
    )[0]
    expected = [
        (term, pytest.approx(value), prices.num_rows)
        for term, value in zip(terms, solution, strict=False)
    ]
    assert queries.rating_price_regression(spark, odd_dir).collect() == expected


@pytest.mark.parametrize("missing_tier", ["Low", "Average"])
def test_rating_regression_is_null_when_a_tier_is_missing(spark, odd_dir, missing_tier):
    prices_df = spark.createDataFrame(run_reference_sql("current_prices", odd_dir))
    coefficients_df = rating_price_regression(
        prices_df.filter(prices_df["rating_tier"] != missing_tier)
    )
    assert [row.coefficient for row in coefficients_df.collect()] == [None] * 4
