"""Tests for scoped Spark config overrides."""

from __future__ import annotations

from contextlib import ExitStack

from chargemart.session import overriding

SETTING_NAME = "spark.chargemart.example"


def test_override_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as first_context:
        first_context.enter_context(overriding(spark, {SETTING_NAME: "on"}))
        with overriding(spark, {SETTING_NAME: "on"}):
            first_context.close()
            assert spark.conf.get(SETTING_NAME, None) == "on"
    assert spark.conf.get(SETTING_NAME, None) is None


def test_nested_overrides_restore_previous_values(spark):
    with overriding(spark, {SETTING_NAME: "a"}):
        with overriding(spark, {SETTING_NAME: "b"}):
            with overriding(spark, {SETTING_NAME: "a"}):
                assert spark.conf.get(SETTING_NAME) == "a"
            assert spark.conf.get(SETTING_NAME) == "b"
        assert spark.conf.get(SETTING_NAME) == "a"
    assert spark.conf.get(SETTING_NAME, None) is None
