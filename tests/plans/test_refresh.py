"""Tests for how the monthly refresh handles mid-run failures and source errors."""

from __future__ import annotations

from pathlib import Path

import pytest

from chargemart.datasets import API_RESPONSES, HOSPITAL_INFO, INPATIENT
from chargemart.plans import refresh as monthly
from chargemart.warehouse.marts import REPORT
from tests.support.rows import charge, complete_scan, facility, create_df, response

VALID_RESPONSES = [
    *complete_scan(1, [charge("010001", "003"), charge("010002", "003", "300")]),
    *complete_scan(1, [facility("010001", "5")], dataset=HOSPITAL_INFO.name),
]


def test_invalid_scans_in_one_dataset_block_loading_both(spark, lake):
    invalid_responses = [
        response(2, 0, "gone", 404),
        response(3, 0, "[]"),
        response(4, 0, '[{"Year": "2026"}]'),
    ]
    status = monthly.refresh(
        create_df(spark, API_RESPONSES, VALID_RESPONSES + invalid_responses),
        lake,
        lake.folder("archive"),
    ).status
    scan_error, folder_error = status.problems
    assert scan_error == "inpatient 2026-01-01: 1 scans failed and 1 have no records"
    assert "new_field in 1 folders, such as source 4" in folder_error
    assert not lake.exists(INPATIENT.table) and not lake.exists(HOSPITAL_INFO.table)


def test_failed_data_test_fails_refresh_but_keeps_rows(spark, lake):
    responses_df = create_df(
        spark,
        API_RESPONSES,
        VALID_RESPONSES
        + complete_scan(2, [charge("010003", "003", avg_mdcr_pymt_amt="0")]),
    )
    warehouse = monthly.refresh(
        responses_df, lake, lake.folder("archive"), latest_only=True
    )
    assert warehouse.status.problems == ("1 data tests failed",)
    assert sum(row.hospital_count for row in warehouse.tables[REPORT].collect()) == 3
