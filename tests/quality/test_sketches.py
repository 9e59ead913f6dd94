"""Tests for approximate distinct counts and quantiles against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from chargemart.analytics.queries import approx_charge_quantiles
from chargemart.quality.queries import approx_raw_profile
from tests.support.comparing import as_tuples, run_reference_sql, query_duckdb

EXACT_PROFILE_SQL = """
    SELECT _run_date, count(*), count(DISTINCT rndrng_prvdr_ccn), count(DISTINCT drg_cd),
        count(DISTINCT (rndrng_prvdr_ccn, drg_cd)) FILTER (rndrng_prvdr_ccn IS NOT NULL AND drg_cd IS NOT NULL)
    FROM raw_inpatient_charges GROUP BY ROLLUP (_run_date)
"""


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = {
        run_date: counts
        for run_date, *counts in approx_raw_profile(spark, data_dir).collect()
    }
    exact = {
        run_date: counts
        for run_date, *counts in as_tuples(query_duckdb(EXACT_PROFILE_SQL, data_dir))
    }
    assert estimates.keys() == exact.keys()
    for run_date, (row_count, *distinct_counts) in exact.items():
        assert estimates[run_date][0] == row_count
        assert estimates[run_date][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    charges_by_drg = defaultdict(list)
    for drg, amount in as_tuples(
        run_reference_sql("stage_charges", data_dir).select(
            ["drg_code", "avg_submitted_charge"]
        )
    ):
        if drg is not None and amount is not None and amount > 0:
            charges_by_drg[drg].append(amount)
    actual = approx_charge_quantiles(spark, data_dir).collect()
    assert sorted(row.drg_code for row in actual) == sorted(charges_by_drg)
    for drg, count, min_charge, *quantiles, max_charge in actual:
        amounts = sorted(charges_by_drg[drg])
        assert (count, min_charge, max_charge) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = count / 100 + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance
