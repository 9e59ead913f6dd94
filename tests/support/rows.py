"""Builders for test input rows. All hospitals, addresses and responses are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chargemart.datasets import HOSPITAL_INFO, INPATIENT, SCHEMAS

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (f"2026-0{month}-01" for month in range(1, 6))
NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_response_ids = count(1)


def _lineage(run: str) -> dict:
    return {
        "_source_file": "page_0000.json",
        "_run_date": run,
        "_loaded_at": f"{run}T06:00:00+00:00",
    }


def charge(
    ccn: str | None,
    drg: str | None,
    amount: str | None = "100",
    run: str = JANUARY,
    **columns,
) -> dict:
    """Build a raw charge row whose default values pass all data quality checks."""
    defaults = {
        "rndrng_prvdr_ccn": ccn,
        "rndrng_prvdr_org_name": f"Provider {ccn}",
        "rndrng_prvdr_city": "Elmford",
        "rndrng_prvdr_state_abrvtn": "AL",
        "drg_cd": drg,
        "drg_desc": f"PROCEDURE {drg}",
        "tot_dschrgs": "10",
        "avg_submtd_cvrd_chrg": amount,
        "avg_tot_pymt_amt": "50",
        "avg_mdcr_pymt_amt": "40",
    }
    return dict.fromkeys(INPATIENT.columns) | defaults | _lineage(run) | columns


def facility(
    ccn: str | None, rating: str | None = "3", run: str = JANUARY, **columns
) -> dict:
    """Build a raw hospital row."""
    defaults = {
        "facility_id": ccn,
        "facility_name": f"HOSPITAL {ccn}",
        "hospital_overall_rating": rating,
    }
    return dict.fromkeys(HOSPITAL_INFO.columns) | defaults | _lineage(run) | columns


def page_body(rows: Iterable[Mapping]) -> str:
    """Serialize raw rows as an API response body, with mixed-case field names and no lineage columns."""
    return json.dumps(
        [
            {name.title(): value for name, value in row.items() if name[:1] != "_"}
            for row in rows
        ]
    )


def response(
    source: int,
    page_no: int,
    body: str | None,
    status: int | None = 200,
    attempt: int = 1,
    **columns,
) -> dict:
    """Build an API response log row for a charge scan with a page size of two."""
    return {
        "response_id": next(_response_ids),
        "source_id": source,
        "dataset": INPATIENT.name,
        "run_date": JANUARY,
        "source_url": f"https://charges.example/{source}",
        "page_offset": 2 * page_no,
        "page_size": 2,
        "attempt": attempt,
        "http_status": status,
        "body": body,
        "received_at": NOON,
    } | columns


def complete_scan(source: int, rows: Sequence[Mapping], **columns) -> list[dict]:
    """Build the responses of a paginated scan that returns ``rows`` without retries and ends on a short page."""
    offsets = range(0, len(rows) + 1, 2)
    return [
        response(source, offset // 2, page_body(rows[offset : offset + 2]), **columns)
        for offset in offsets
    ]


def landed_file(source: int, name: str, text: str, **columns) -> dict:
    """Build a row representing one file in the raw zone."""
    folder_key = {"source_id": source, "dataset": INPATIENT.name, "run_date": JANUARY}
    return (
        folder_key
        | {"file_name": name, "file_text": text, "modified_at": NOON}
        | columns
    )


def folder(
    source: int, rows: Sequence[Mapping], manifest_rows: int | None = None, **columns
) -> list[dict]:
    """Build a landed folder: ``rows`` in pages of two, plus a manifest whose row count is correct by default."""
    manifest = json.dumps(
        {"rows": len(rows) if manifest_rows is None else manifest_rows}, indent=2
    )
    files = {
        f"page_{offset // 2:04d}.json": page_body(rows[offset : offset + 2])
        for offset in range(0, len(rows), 2)
    }
    return [
        landed_file(source, name, text, **columns)
        for name, text in (files | {"_manifest.json": manifest}).items()
    ]


def manifest_entry(run: str, dataset: str = INPATIENT.name, **columns) -> dict:
    """Build a manifest log row."""
    scan = {
        "source_id": 1,
        "dataset": dataset,
        "run_date": run,
        "source_url": "https://charges.example/1",
    }
    return (
        scan
        | {"page_count": 1, "row_count": 1, "ingested_at": f"{run}T05:00:00+00:00"}
        | columns
    )


def _to_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = (field_ddl.split() for field_ddl in SCHEMAS[table].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def create_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of ``table``."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def raw_charges(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_df(spark, INPATIENT.table, rows)


def raw_hospitals(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_df(spark, HOSPITAL_INFO.table, rows)


def add_file(data_dir: str, table: str, rows: Iterable[Mapping]) -> None:
    """Append ``rows`` to a table as a new Parquet file, timestamped so that streams read it after earlier files."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_no = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_no}.parquet"
    pq.write_table(_to_arrow_table(table, rows), path)
    os.utime(path, (NOON.timestamp() + file_no,) * 2)
