"""Tests for the star schema and its four headline analyses, using hand-computed expected values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from chargemart.analytics import headlines
from chargemart.session import checkpoint
from chargemart.warehouse import marts, staging
from tests.support.rows import FEBRUARY, charge, facility, raw_charges, raw_hospitals

# Columns: hospital CCN, state, DRG, discharges, charge, total payment, Medicare payment.
CHARGES = """
010001 AL 003 10  100      50  40
010002 AL 003 20  100      50  25
010003 AL 003 30  200      80  50
010004 AL 003 11 1600     500 400
050001 CA 003 12  300.005 120 100
010001 AL 004 15   50      20  10
"""
RATINGS = [
    ("010001", "2"),
    ("010001", "5", FEBRUARY),
    ("010002", "4"),
    ("010003", "3"),
    ("010004", "Not Available"),
]


def build_star_schema(spark, charges, facilities=()):
    staged_df = staging.stage_charges(raw_charges(spark, *charges))
    hospitals_df = marts.dim_hospital(
        staged_df, staging.stage_hospitals(raw_hospitals(spark, *facilities))
    )
    return (
        marts.fact_charges(staged_df),
        checkpoint(hospitals_df),
        marts.dim_drg(staged_df),
    )


def collect_as_lines(df) -> list[str]:
    return [" ".join(map(str, row)) for row in df.drop("drg_description").collect()]


@pytest.fixture(scope="module")
def star(spark):
    def make_charge(
        ccn, state, drg, discharges, amount, total_payment, medicare_payment
    ):
        payments = {
            "avg_tot_pymt_amt": total_payment,
            "avg_mdcr_pymt_amt": medicare_payment,
        }
        return charge(
            ccn,
            drg,
            amount,
            rndrng_prvdr_state_abrvtn=state,
            tot_dschrgs=discharges,
            **payments,
        )

    charges = [make_charge(*line.split()) for line in CHARGES.strip().splitlines()]
    return build_star_schema(spark, charges, [facility(*rating) for rating in RATINGS])


@pytest.fixture(scope="module")
def report(star):
    return checkpoint(marts.charge_variation(*star))


def test_fact_table_measures(star):
    measures_df = star[0].select(
        "est_total_revenue", "charge_to_payment_gap", "medicare_pct_of_charge"
    )
    assert collect_as_lines(measures_df.orderBy("est_total_revenue")) == [
        "300.00 40.00 20.00",
        "500.00 60.00 40.00",
        "1000.00 75.00 25.00",
        "1440.00 200.01 33.33",
        "2400.00 150.00 25.00",
        "5500.00 1200.00 25.00",
    ]


def test_charge_variation_report(report):
    assert sorted(collect_as_lines(report)) == [
        "003 AL Average 1 30 200.00 200.00 200.00 0.00 50.00 25.00",
        "003 AL High 2 30 100.00 100.00 100.00 0.00 32.50 32.50",
        "003 AL Not Rated 1 11 1600.00 1600.00 1600.00 0.00 400.00 25.00",
        "003 CA Not Rated 1 12 300.01 300.01 300.01 0.00 100.00 33.33",
        "004 AL High 1 15 50.00 50.00 50.00 0.00 10.00 20.00",
    ]


def test_charge_spread_averages_report_rows_not_fact_rows(report):
    assert collect_as_lines(headlines.top_drgs_by_charge_spread(report)) == [
        "003 83 550 1500",
        "004 15 50 0",
    ]


def test_cost_by_rating(star):
    expected = [
        "Not Rated 2 950 250 29.2",
        "Average 1 200 50 25.0",
        "High 2 83 25 28.3",
    ]
    assert collect_as_lines(headlines.cost_by_rating(*star[:2])) == expected


def test_costliest_states_counts_distinct_hospitals(star, report):
    assert collect_as_lines(headlines.costliest_states(report, star[1])) == [
        "AL 4 488 25.6",
        "CA 1 300 33.3",
    ]


def test_charge_outliers(star):
    assert collect_as_lines(headlines.charge_outliers(*star)) == [
        "HOSPITAL 010004 Elmford AL None 003 1600.00 500 3.20"
    ]


def test_outlier_threshold_is_exclusive_and_negative_mean_reverses_order(spark):
    amounts = {
        "threefold": (100, 100, 100, 900),
        "wide": (-1, -19),
        "narrow": (-9, -11),
    }
    charges = [
        charge(str(n), drg, str(amount))
        for drg in amounts
        for n, amount in enumerate(amounts[drg])
    ]
    outliers_df = headlines.charge_outliers(*build_star_schema(spark, charges), n=1)
    assert outliers_df.select("drg_code", "ratio_to_state_avg").collect() == [
        ("wide", Decimal("1.90"))
    ]
