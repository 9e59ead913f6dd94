"""Tests for audit and load queries on synthetic pages, using hand-computed expected values."""

from __future__ import annotations

from tests.support.rows import MARCH, charge, folder, landed_file, response
from tests.support.worked import run_query_on_tables, rows

PAGES = [
    landed_file(
        1, "page_0000.json", '[{"DRG_Cd": "1"}, {"DRG_Cd": 1}, {"DRG_Cd": null}, {}]'
    ),
    landed_file(
        1,
        "page_0000.json",
        '[{"DRG_Cd": "null", "Year": true}, {"drg_cd": "", "Zone": 1.5}]',
        run_date=MARCH,
    ),
    landed_file(2, "page_0001.json", '[{"Cut": "off"'),
    landed_file(2, "Page_0002.json", '[{"Stray": "1"}]'),
]


def test_scan_paged_hospitals(lake):
    full_page = '{"results": [{"Facility_ID": "001"}, {"facility_id": 2}]}'
    log_entries = [
        (1, 0, None, 503),
        (1, 0, full_page, 200, 2),
        (1, 1, "[{}]"),
        (1, 2, full_page),
        (2, 0, full_page),
        (2, 1, "<html>"),
    ]
    responses = [
        *(response(*entry, dataset="hospital_info") for entry in log_entries),
        response(3, 0, "[{}]"),
    ]
    columns = ["source_id", "page_no", "record_no", "facility_id"]
    assert run_query_on_tables(
        lake, "scan_paged_hospitals", *columns, responses=responses * 2
    ) == rows((1, 0, 0, "001"), (1, 0, 1, "2"), (1, 1, 0, None))
