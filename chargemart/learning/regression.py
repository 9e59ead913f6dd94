"""Estimate the price premium of each rating tier within the same DRG and state."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, covar_pop, ln, log1p

from chargemart.functions.expressions import sum_or_zero
from chargemart.functions.labels import NOT_RATED
from chargemart.sources.lake import create_small_df
from chargemart.warehouse.clean import CHARGE

# Dummy variables for the rating tiers; 'Average' is the reference category.
_TIER_TERMS = {"tier_high": "High", "tier_low": "Low", "tier_not_rated": NOT_RATED}

# Variances and correlation matrix eigenvalues below these thresholds are treated as floating-point noise.
_VARIANCE_TOLERANCE = 1e-24
_COLLINEARITY_TOLERANCE = 1e-11


def _solve_least_squares(scatter: np.ndarray, row_count: int) -> list[float | None]:
    """Return least-squares coefficients for the last variable of a scatter matrix, or nulls if they are not unique."""
    xtx, xty = scatter[:-1, :-1], scatter[:-1, -1]
    if xtx.diagonal().min() > _VARIANCE_TOLERANCE * row_count:
        norms = np.sqrt(xtx.diagonal())
        if (
            np.linalg.eigvalsh(xtx / np.outer(norms, norms)).min()
            > _COLLINEARITY_TOLERANCE
        ):
            return np.linalg.solve(xtx, xty).tolist()
    return [None] * len(xty)


def rating_price_regression(prices: DataFrame) -> DataFrame:
    """Regress log charge on rating tier and volume, with a fixed effect for each DRG-state pair.

    The fixed effects are never estimated: by the Frisch-Waugh-Lovell theorem the coefficients follow from the
    within-group covariances, which one aggregation sums into a 5x5 scatter matrix.
    """
    terms = {
        term: (col("rating_tier") == tier).cast("double")
        for term, tier in _TIER_TERMS.items()
    }
    terms["log_discharges"] = log1p("total_discharges")
    variables = {**terms, "log_charge": ln(CHARGE)}
    pairs = combinations_with_replacement(variables, 2)
    products = ((count("*") * covar_pop(a, b)).alias(f"{a}_by_{b}") for a, b in pairs)
    groups = (
        prices.withColumns(variables)
        .groupBy("drg_code", "state")
        .agg(count("*").alias("rows"), *products)
    )
    row_count, *sums = groups.agg(
        *map(sum_or_zero, groups.drop("drg_code", "state").columns)
    ).first()
    upper_triangle = np.zeros((len(variables), len(variables)))
    upper_triangle[np.triu_indices_from(upper_triangle)] = sums
    coefficients = _solve_least_squares(
        upper_triangle + np.triu(upper_triangle, 1).T, row_count
    )
    result_rows = [
        (term, coefficient, row_count)
        for term, coefficient in zip(terms, coefficients, strict=True)
    ]
    return create_small_df(
        prices.sparkSession,
        result_rows,
        "term string, coefficient double, charge_rows bigint",
    )
