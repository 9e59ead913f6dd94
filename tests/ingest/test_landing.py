"""Tests for the files and tables that ingestion writes to the raw zone."""

from __future__ import annotations

import json

from chargemart.datasets import API_RESPONSES, LANDED_FILES, RUN_MANIFESTS
from chargemart.ingest.landing import FAILED_SCANS, ingest
from tests.support.rows import (
    JANUARY,
    charge,
    complete_scan,
    facility,
    create_df,
    page_body,
    response,
)

CHARGES = [charge("010001", f"00{i}", "738478.63636") for i in range(5)]


def read_landed_pages(lake) -> dict[tuple[int, str], str]:
    files = lake.read(LANDED_FILES).collect()
    text_by_file = {(file.source_id, file.file_name): file.file_text for file in files}
    assert len(text_by_file) == len(files)
    return text_by_file


def test_ingest_writes_pages_and_manifests_and_overwrites_on_same_day_rerun(
    spark, lake
):
    failed_scan = [
        response(2, 0, page_body(CHARGES[:2])),
        response(2, 1, "denied", 403),
    ]
    initial_responses = [
        *complete_scan(1, CHARGES),
        *failed_scan,
        *complete_scan(3, CHARGES[:1]),
    ]
    ingest(create_df(spark, API_RESPONSES, initial_responses), lake)

    files = read_landed_pages(lake)
    assert [files[1, f"page_000{n}.json"] for n in range(3)] == [
        page_body(CHARGES[n : n + 2]) for n in (0, 2, 4)
    ]
    assert {name for source, name in files if source == 2} == {
        "page_0000.json",
        "_unfinished.json",
    }
    assert lake.read(FAILED_SCANS).select(
        "source_id", "failed_page", "reason"
    ).collect() == [(2, 1, "refused")]
    ingested_at_by_source = {
        row.source_id: row.ingested_at for row in lake.read(RUN_MANIFESTS).collect()
    }
    assert ingested_at_by_source.keys() == {1, 3}
    assert json.loads(files[1, "_manifest.json"]) == {
        "dataset": "inpatient",
        "run_date": JANUARY,
        "source_url": "https://charges.example/1",
        "pages": 3,
        "rows": 5,
        "ingested_at": ingested_at_by_source[1],
    }

    ingest(
        create_df(
            spark,
            API_RESPONSES,
            [*complete_scan(1, CHARGES[4:]), *complete_scan(2, [])],
        ),
        lake,
    )
    rerun_files = read_landed_pages(lake)
    assert set(rerun_files) == {(source, "_manifest.json") for source in (1, 2, 3)} | {
        (n, "page_0000.json") for n in (1, 3)
    }
    assert rerun_files[1, "page_0000.json"] == page_body(CHARGES[4:])
    assert rerun_files[3, "_manifest.json"] == files[3, "_manifest.json"]
    assert lake.read(FAILED_SCANS).isEmpty()
