"""Tests for loading landed runs into the raw tables."""

from __future__ import annotations

import pytest

from chargemart.datasets import INPATIENT, LANDED_FILES
from chargemart.ingest import queries
from tests.support.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    add_file,
    charge,
    folder,
    landed_file,
)

CHARGES = [charge("010001", f"00{i}") for i in range(3)]


def test_rerun_preview_distinguishes_updates_from_duplicates(spark, lake):
    unchanged = charge("1", "001")
    duplicated = charge("2", "001")
    existing_rows = [
        unchanged,
        duplicated,
        charge("3", "001", "1.5", drg_desc=None),
        charge(None, None),
        charge("9", "001", run=MARCH),
    ]
    landed_rows = [
        unchanged,
        duplicated,
        duplicated,
        charge("3", "001", "1.50"),
        charge("4", None),
    ]
    add_file(lake.root, INPATIENT.table, existing_rows)
    add_file(
        lake.root,
        LANDED_FILES,
        [
            *folder(1, landed_rows, manifest_rows=9),
            *folder(1, CHARGES, run_date=FEBRUARY),
        ],
    )
    assert set(
        queries.preview_rerun_changes(spark, lake.root).drop("dataset").collect()
    ) == {
        (JANUARY, "2", "001", "changed", 1, 2, "", False),
        (JANUARY, "3", "001", "changed", 1, 1, "drg_desc,avg_submtd_cvrd_chrg", False),
        (JANUARY, None, None, "removed", 1, 0, None, False),
        (JANUARY, "4", None, "added", 0, 1, None, False),
    }
