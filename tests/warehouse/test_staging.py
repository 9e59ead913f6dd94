"""Tests for staging views, quarantine tables and validated snapshots."""

from __future__ import annotations

from decimal import Decimal

import pytest

from chargemart.datasets import HOSPITAL_INFO, INPATIENT
from chargemart.errors import InvalidNumberError
from chargemart.session import overriding
from chargemart.warehouse import clean, queries, staging
from tests.support.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    add_file,
    charge,
    facility,
    raw_charges,
    raw_hospitals,
)
from tests.support.settings import LARGE_DATA_SETTINGS


def test_unparseable_charges_are_quarantined_intact_and_excluded_from_view(spark, lake):
    unparseable_row = charge("010001", "004", "$12", tot_dschrgs="11.5")
    add_file(
        lake.root,
        INPATIENT.table,
        [charge("010001", "003", " 1.005"), charge(None, "005", None), unparseable_row],
    )
    queries.stage_charges(spark, lake.root, lake.root)
    staged_rows = spark.sql(
        "SELECT drg_code, avg_submitted_charge FROM stage_charges"
    ).collect()
    assert dict(staged_rows) == {"003": Decimal("1.01"), "005": None}
    (quarantined_row,) = lake.read("stage_charges_quarantine").collect()
    assert quarantined_row.asDict() == unparseable_row | {
        "unreadable_columns": ["tot_dschrgs", "avg_submtd_cvrd_chrg"]
    }


def test_keeps_latest_parseable_row_per_facility(spark, lake):
    rows = [
        *(
            facility("rerated", rating, run)
            for rating, run in [("2", JANUARY), ("5", FEBRUARY), ("3.5", MARCH)]
        ),
        *(
            facility("unrated", rating, run)
            for rating, run in [("4", JANUARY), ("Not Available", MARCH)]
        ),
        facility("twice", "1", _source_file="page_0001.json"),
        facility("twice", "4", _source_file="page_0000.json"),
        facility(None, "6"),
    ]
    add_file(lake.root, HOSPITAL_INFO.table, rows)
    queries.stage_hospitals(spark, lake.root, lake.root)
    ratings = dict(
        spark.sql("SELECT provider_ccn, overall_rating FROM stage_hospitals").collect()
    )
    assert ratings == {"rerated": 5, "unrated": None, "twice": 4, None: 6}
    assert lake.read("stage_hospitals_quarantine").select(
        "facility_id", "_run_date"
    ).collect() == [("rerated", MARCH)]


def test_strict_staging_error_reports_value_and_source_file(spark):
    with pytest.raises(
        InvalidNumberError,
        match="avg_submtd_cvrd_chrg holds 'NaN' in page_0000.json of run 2026-01",
    ):
        staging.stage_charges(
            raw_charges(spark, charge("010001", "003", "NaN")), strict=True
        )
    with pytest.raises(InvalidNumberError, match="hospital_overall_rating holds 'N/A'"):
        staging.stage_hospitals(
            raw_hospitals(spark, facility("010001", "N/A")), strict=True
        )
    assert (
        staging.stage_charges(
            raw_charges(spark, charge("010001", "003", "-1")), strict=True
        ).count()
        == 1
    )


def test_every_rejected_row_has_a_reason(spark):
    reasons = {
        "*": "unreadable",
        None: "null_measure",
        "0.004": "out_of_range",
        "100": "surplus",
        "20": "surplus",
    }
    rows = [charge("010001", "003", amount) for amount in [*reasons, "20"]]
    charges = clean.split_charges(
        raw_charges(
            spark, *rows, charge(None, "003", "7"), charge("010001", "004", "9")
        )
    )
    assert sorted(charges.clean.select("drg_code", clean.CHARGE).collect()) == [
        ("003", 20),
        ("004", 9),
    ]
    rejected_rows = charges.set_aside.select("avg_submtd_cvrd_chrg", "reason").collect()
    assert len(rejected_rows) == 6
    assert dict(rejected_rows) == reasons | {"7": "null_key"}


def test_deduplication_keeps_lowest_valid_charge_for_skewed_key(spark):
    hot_key_rows = [charge("1", "003", str(amount % 50)) for amount in range(200)]
    raw_df = raw_charges(
        spark, *hot_key_rows, *(charge(str(ccn), "004") for ccn in range(400))
    )
    with overriding(spark, LARGE_DATA_SETTINGS):
        clean_df, rejected_df = clean.split_charges(raw_df)
    assert [
        row.avg_submitted_charge
        for row in clean_df.filter("drg_code = '003'").collect()
    ] == [1]
    assert clean_df.count() == 401
    assert dict(rejected_df.groupBy("reason").count().collect()) == {
        "out_of_range": 4,
        "surplus": 195,
    }
