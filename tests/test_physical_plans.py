"""Tests for physical plan properties that matter at scale but have no visible effect on small tables."""

from __future__ import annotations

import re

import pytest
from chargemart.warehouse import clean
from chargemart.warehouse.models import Models
from tests.support.comparing import physical_plan

# The JVM interprets methods larger than this many bytes of bytecode instead of JIT-compiling them.
JIT_LIMIT = 8000


@pytest.fixture(scope="module")
def models(spark, odd_dir):
    return Models.of(spark, odd_dir)


def test_fact_plan_has_no_shuffle_or_python_udf(models):
    assert not re.search("Exchange|Python|Arrow", physical_plan(models.fact))


def test_dimension_scan_is_pruned_to_its_own_and_numeric_columns(models):
    read_schema = re.search(
        "ReadSchema: struct<(.*)>", physical_plan(models.dim_drg, "formatted")
    )[1]
    assert len(read_schema.split(",")) == 6


def test_partial_deduplication_runs_before_shuffle(models):
    pre_shuffle_plan = physical_plan(models.clean_charges).split("Exchange")[1]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_generated_code_for_raw_rows_stays_under_jit_limit(models):
    for df in (
        models.fact,
        clean.get_valid_charges(models.raw_charges),
        clean.get_invalid_charges(models.raw_charges),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", physical_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_LIMIT
