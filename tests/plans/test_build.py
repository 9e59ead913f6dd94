"""Tests for building, validating and publishing the marts."""

from __future__ import annotations

import pytest
from chargemart.plans.publish import publish_marts, get_published_marts
from chargemart.warehouse import marts
from chargemart.warehouse.marts import FACT, REPORT
from chargemart.warehouse.staging import stage_charges, stage_hospitals
from tests.support.rows import charge, facility, raw_charges, raw_hospitals


def test_publishes_only_marts_that_pass_data_tests(spark, lake):
    def publish(amount: str) -> bool:
        charges_df = stage_charges(raw_charges(spark, charge("010001", "003", amount)))
        return publish_marts(
            charges_df, stage_hospitals(raw_hospitals(spark)), lake
        ).passed

    assert publish("100")
    first_release = get_published_marts(lake)
    assert not publish("0")
    assert get_published_marts(lake) == first_release
    assert publish("200")
    assert get_published_marts(lake).read(REPORT).first().avg_charge == 200
    assert first_release.read(FACT).first().avg_submitted_charge == 100
