"""Tests for batched page fetching, using a fake API service."""

from __future__ import annotations

from dataclasses import replace

import pytest

from chargemart.datasets import API_RESPONSES, INPATIENT, get_dataset
from chargemart.errors import IncompleteScanError
from chargemart.ingest.fetch import fetch_and_store, fetch_scans, plan_scans, read_paged
from chargemart.ingest.landing import ingest
from chargemart.ingest.scans import summarize_scans, resolve_scan_pages
from tests.support.rows import JANUARY, charge
from tests.support.service import make_fake_client

TWO_ROW_PAGE_DATASET = replace(INPATIENT, page_size=2)
SOURCES = {
    f"https://charges.example/{size}": [charge("010001", str(i)) for i in range(size)]
    for size in (0, 4, 5, 19)
}


def collect_scan_outcomes(responses_df, max_pages=0):
    summaries_df = summarize_scans(resolve_scan_pages(responses_df, max_pages))
    return (
        summaries_df.orderBy("status", "row_count")
        .select("status", "page_count", "row_count")
        .collect()
    )


def test_fetches_all_pages_of_each_source_despite_rate_limits(spark):
    scans_df = plan_scans(
        spark, TWO_ROW_PAGE_DATASET, [*SOURCES, "https://charges.example/gone"], JANUARY
    )
    responses_df = fetch_scans(scans_df, send=make_fake_client(SOURCES).send)
    expected_complete = [
        ("complete", 0, 0),
        ("complete", 2, 4),
        ("complete", 3, 5),
        ("complete", 10, 19),
    ]
    assert collect_scan_outcomes(responses_df) == [*expected_complete, ("failed", 0, 0)]
    assert responses_df.filter("page_offset >= 8").select(
        "source_url"
    ).distinct().collect() == [(list(SOURCES)[3],)]


def test_read_paged_loads_single_url_as_dataframe(spark):
    records_df = read_paged(
        spark,
        TWO_ROW_PAGE_DATASET,
        "https://charges.example/19",
        expected_rows=19,
        send=make_fake_client(SOURCES).send,
    )
    assert sorted(records_df.select("page_no", "record_no", "drg_cd").collect()) == [
        (*divmod(i, 2), str(i)) for i in range(19)
    ]


def test_read_paged_stops_at_max_pages(spark):
    records_df = read_paged(
        spark,
        TWO_ROW_PAGE_DATASET,
        "https://charges.example/19",
        max_pages=2,
        send=make_fake_client(SOURCES).send,
    )
    assert sorted(record.drg_cd for record in records_df.collect()) == [
        "0",
        "1",
        "2",
        "3",
    ]


@pytest.mark.parametrize(
    ("source", "complaint"),
    [("gone", "1 scans failed"), ("5", "read 5 records, but 6 were")],
)
def test_read_paged_raises_on_incomplete_scan(spark, source, complaint):
    with pytest.raises(IncompleteScanError, match=complaint):
        read_paged(
            spark,
            TWO_ROW_PAGE_DATASET,
            f"https://charges.example/{source}",
            expected_rows=6,
            send=make_fake_client(SOURCES).send,
        )


def test_page_limited_fetch_overwrites_previous_response_log(spark, lake):
    scans_df = plan_scans(spark, TWO_ROW_PAGE_DATASET, list(SOURCES)[-1:], JANUARY)
    for max_pages in (3, 2):
        fetch_and_store(lake, scans_df, max_pages, send=make_fake_client(SOURCES).send)
    log_df = lake.read(API_RESPONSES)
    assert sorted(log_df.select("page_offset", "http_status").collect()) == [
        (0, 200),
        (0, 429),
        (2, 200),
        (2, 429),
    ]
    assert collect_scan_outcomes(log_df, max_pages=2) == [("cut", 2, 4)]


def test_fetch_writes_nothing_when_row_count_is_below_expected(spark, lake):
    scans_df = plan_scans(spark, TWO_ROW_PAGE_DATASET, ["https://charges.example/5"])
    with pytest.raises(IncompleteScanError):
        fetch_and_store(
            lake, scans_df, expected_rows=6, send=make_fake_client(SOURCES).send
        )
    assert not lake.exists(API_RESPONSES)


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="is empty"):
        INPATIENT.url("")
    with pytest.raises(ValueError, match="choose from inpatient, hospital_info"):
        get_dataset("outpatient")
    with pytest.raises(ValueError, match="negative"):
        fetch_scans(plan_scans(spark, INPATIENT, []), max_pages=-1)
