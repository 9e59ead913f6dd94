"""Tests for analytics queries on small inputs, using hand-computed expected values.

By default a charge has 10 discharges, a total payment of 50 and a Medicare payment of 40, and is in Elmford, AL.
"""

from __future__ import annotations

from tests.support.rows import FEBRUARY, JANUARY, MARCH, charge, facility
from tests.support.worked import run_query_on_tables, rows

STATE = "rndrng_prvdr_state_abrvtn"
CITY = "rndrng_prvdr_city"

# National average charges: (100 x 10 + 200 x 30) / 40 = 175 for DRG 1, and 50 for DRG 2. Medicare pays 70 and 40.
PRICE_INDEX_CHARGES = [
    charge("A", "1", "100"),
    charge("A", "2", "50"),
    charge("B", "1", "200", tot_dschrgs="30", avg_mdcr_pymt_amt="80", **{STATE: None}),
    charge("C", "1", "999", tot_dschrgs="0"),
]


def test_tier_price_premium(lake):
    charges = [
        *(
            charge(ccn, "1", amount)
            for ccn, amount in {
                "A": "100.00",
                "B": "100.01",
                "C": "150",
                "X": "7",
            }.items()
        ),
        charge("A", "2", "80"),
        charge("C", "2", "90", **{STATE: None}),
    ]
    hospitals = [facility("A", "4"), facility("B", "5"), facility("C", "2")]
    assert run_query_on_tables(
        lake, "tier_price_premium", charges=charges, hospitals=hospitals
    ) == rows(
        ("1", "AL", 4, "100.01", None, "150.00", "7.00", "-49.99"),
        ("2", "AL", 1, "80.00", None, None, None, None),
    )


def test_service_line_revenue(lake):
    charges = [
        charge("A", "1", drg_desc="HEART FAILURE"),
        charge("A", "2", drg_desc="HEARTS", avg_tot_pymt_amt="-10"),
        charge("A", "3", drg_desc=" LUNG", avg_tot_pymt_amt="10"),
        charge("B", "3", "30", drg_desc=None, avg_tot_pymt_amt=None),
    ]
    assert run_query_on_tables(lake, "service_line_revenue", charges=charges) == rows(
        ("HEART", 2, 1, 20, "400.00", "1200.00", 0.8),
        ("", 1, 1, 10, "100.00", "600.00", 0.2),
        (None, 1, 1, 10, "0.00", "-100.00", 0.0),
    )


def test_hospital_top_revenue_drgs(lake):
    payments = {
        "9": "30",
        "10": "30",
        "3": "10",
        "4": "10",
        "5": "10",
        "6": "10",
        "7": "0",
        "8": None,
    }
    charges = [
        charge("A", drg, avg_tot_pymt_amt=payment) for drg, payment in payments.items()
    ]
    charges.append(charge("B", "1", tot_dschrgs="0"))
    columns = [
        "provider_ccn",
        "revenue_rank",
        "drg_code",
        "est_total_revenue",
        "revenue_share",
    ]
    assert run_query_on_tables(
        lake, "hospital_top_revenue_drgs", *columns, charges=charges
    ) == rows(
        ("A", 1, "10", "300.00", 0.3),
        ("A", 2, "9", "300.00", 0.3),
        *(("A", rank, str(rank), "100.00", 0.1) for rank in (3, 4, 5)),
        ("B", 1, "1", "0.00", None),
    )


def test_markup_by_ownership_and_area(lake):
    ruca_codes = {"A": "1", "B": "3.1", "C": "10.2", "D": "01", "E": None}
    charges = [
        charge(ccn, "1", rndrng_prvdr_ruca=code) for ccn, code in ruca_codes.items()
    ]
    charges += [
        charge("A", "2", "40", rndrng_prvdr_ruca="1"),
        charge("F", "1", tot_dschrgs="0", rndrng_prvdr_ruca="7"),
    ]
    hospitals = [facility(ccn, hospital_ownership="Church") for ccn in "ABC"]
    assert run_query_on_tables(
        lake, "markup_by_ownership_and_area", charges=charges, hospitals=hospitals
    ) == rows(
        ("Church", "metro", 2, 30, "2400.00", "1200.00", 2.0),
        ("Church", "rural", 1, 10, "1000.00", "400.00", 2.5),
        (None, "unknown", 2, 20, "2000.00", "800.00", 2.5),
        (None, "small_town", 1, 0, "0.00", "0.00", None),
    )


def test_city_price_gaps(lake):
    charges = [
        charge("B", "1", "200"),
        charge("A", "1", "200", **{CITY: " elmford "}),
        *(charge(ccn, "1", "1999") for ccn in "DC"),
        charge("A", "2", "1"),
        charge("B", "2", "10"),
        charge("E", "1", **{STATE: "GA"}),
        *(
            charge(ccn, "1", **{CITY: city})
            for ccn, city in zip("FGHI", ["é", "É", " ", ""], strict=True)
        ),
    ]
    assert run_query_on_tables(lake, "city_price_gaps", charges=charges) == rows(
        ("AL", "ELMFORD", "1", 4, "200.00", "1999.00", "A", "C", "10.00", False),
        ("AL", "ELMFORD", "2", 2, "1.00", "10.00", "A", "B", "10.00", True),
    )


def test_hospital_price_index(lake):
    assert run_query_on_tables(
        lake, "hospital_price_index", charges=PRICE_INDEX_CHARGES
    ) == rows(
        ("A", 2, 20, "1500.00", 150 / 225, 80 / 110),
        ("B", 1, 30, "6000.00", 200 / 175, 80 / 70),
    )


def test_state_and_tier_price_index(lake):
    assert run_query_on_tables(
        lake,
        "state_and_tier_price_index",
        charges=PRICE_INDEX_CHARGES,
        hospitals=[facility("C", "5")],
    ) == rows(
        ("state", "AL", 1, 20, 75.0, 112.5, 75 / 112.5),
        ("state", None, 1, 30, 200.0, 175.0, 200 / 175),
        ("tier", "Not Rated", 2, 50, 150.0, 150.0, 1.0),
    )


def test_provider_match_coverage(lake):
    charges = [
        *(
            charge("rated", str(drg), run=MARCH, **{STATE: state})
            for drg, state in enumerate(["GA", "AL", None])
        ),
        charge("unrated", "1", run=MARCH),
        charge("rated ", "1", run=MARCH, **{STATE: None}),
        charge("closed", "1"),
    ]
    hospitals = [
        facility("rated"),
        facility("unrated", None),
        facility("closed", state="TX"),
        facility(None),
    ]
    assert run_query_on_tables(
        lake, "provider_match_coverage", charges=charges, hospitals=hospitals
    ) == rows(("AL", 2, 0, 0, 40, 10), (None, 0, 1, 0, 10, 10), ("TX", 0, 0, 1, 0, 0))


def test_rating_transitions(lake):
    histories = {
        "A": ["2", "3.5", "4"],
        "B": ["3", "3", None],
        "C": ["0", "1", "6"],
        None: ["1", "5", "1"],
    }
    run_dates = (JANUARY, FEBRUARY, MARCH)
    hospitals = [
        facility(ccn, *snapshot)
        for ccn, ratings in histories.items()
        for snapshot in zip(ratings, run_dates, strict=True)
    ]
    assert run_query_on_tables(
        lake, "rating_transitions", hospitals=[*hospitals, facility("B", "5", FEBRUARY)]
    ) == rows(
        (FEBRUARY, "Average", "Average", 1),
        (FEBRUARY, "Low", "Low", 1),
        (MARCH, "Average", "Not Rated", 1),
        (MARCH, "Low", "High", 2),
    )
