"""Tests for how often jobs scan the largest table and how much historical data streams shuffle."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chargemart.catalog import QUERIES
from chargemart.datasets import HOSPITAL_INFO, INPATIENT
from chargemart.operators.joins import BROADCAST_BYTES
from chargemart.warehouse.marts import FACT
from tests.support.rows import add_file, charge, complete_scan, facility
from tests.support.work import ExecutionMetrics

NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize(
    "name", ["stream_price_change_alerts", "stream_charge_variation"]
)
def test_single_row_increment_shuffles_under_one_percent_of_history(
    spark, large_dir, tmp_path, name
):
    for table in (INPATIENT.table, HOSPITAL_INFO.table):
        (tmp_path / f"{table}.parquet").mkdir()
        (tmp_path / f"{table}.parquet" / "history.parquet").symlink_to(
            Path(large_dir, f"{table}.parquet")
        )
    history = pq.read_table(tmp_path / f"{INPATIENT.table}.parquet")

    def run_stream():
        return QUERIES[name](spark, str(tmp_path), str(tmp_path / "out"))

    run_stream()
    add_file(
        str(tmp_path),
        INPATIENT.table,
        [history.slice(1000, 1).to_pylist()[0] | {"avg_submtd_cvrd_chrg": "7"}],
    )
    assert (
        0
        < ExecutionMetrics(spark, tmp_path / "events", run_stream).shuffled_rows()
        < history.num_rows / 100
    )
