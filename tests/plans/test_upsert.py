"""Tests for upserting runs into the fact table."""

from __future__ import annotations

from chargemart.operators.runs import select_run
from chargemart.plans.upsert import merge_runs, read_merged_fact
from chargemart.sources.lake import Lake
from chargemart.warehouse.clean import clean_charges
from tests.support.comparing import assert_same_rows, run_reference_sql
from tests.support.rows import FEBRUARY, JANUARY, MARCH, charge, raw_charges


def test_upsert_handles_out_of_order_and_duplicate_runs(spark, odd_dir, lake):
    raw_df = Lake(spark, odd_dir).raw_charges()
    for run_date in (MARCH, JANUARY, FEBRUARY, JANUARY):
        merge_runs(clean_charges(select_run(raw_df, run_date)), lake)
    assert_same_rows(
        read_merged_fact(lake), run_reference_sql("upsert_fact_by_run", odd_dir)
    )


def test_corrected_run_overwrites_its_previous_values(spark, lake):
    for amount in ("200", "100"):
        merge_runs(
            clean_charges(raw_charges(spark, charge("010001", "003", amount))), lake
        )
    assert read_merged_fact(lake).select(
        "avg_submitted_charge", "runs_seen"
    ).collect() == [(100, 1)]
