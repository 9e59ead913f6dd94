"""Tests for loading raw tables over JDBC, using an embedded database."""

from __future__ import annotations

import pytest

from chargemart.datasets import HOSPITAL_INFO
from chargemart.errors import RowCountMismatchError
from chargemart.session import overriding
from chargemart.sources.database import JDBC_SETTINGS, Database, open_database
from tests.support.comparing import assert_same_rows
from tests.support.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    charge,
    facility,
    folder,
    raw_hospitals,
)


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    with open_database(spark, str(tmp_path_factory.mktemp("database"))) as db:
        yield db


def test_replace_runs_preserves_text_and_other_runs(spark, database):
    names = [None, "", "trailing  ", "é\U0001f3e5'\"\\\t", "x" * 40_000, "", None]
    january_rows = [facility("1", facility_name=name) for name in names]
    february_rows = [facility(ccn, run=FEBRUARY) for ccn in "123"]
    assert database.replace_runs(
        HOSPITAL_INFO, raw_hospitals(spark, *january_rows, *february_rows)
    ) == {JANUARY: 7, FEBRUARY: 3}
    database.replace_runs(HOSPITAL_INFO, raw_hospitals(spark, february_rows[0]))
    stored_df = database.read(HOSPITAL_INFO)
    assert_same_rows(
        stored_df.filter(stored_df["_run_date"] < MARCH),
        raw_hospitals(spark, *january_rows, february_rows[0]),
    )


def test_duplicate_insert_is_retried_and_persistent_mismatch_raises(
    spark, database, monkeypatch
):
    march_df = raw_hospitals(spark, facility("1", run=MARCH))
    original_append = Database.append
    faults = [True, False, True, True, True]

    def flaky_append(self, dataset, raw_df):
        original_append(
            self, dataset, raw_df.union(raw_df) if faults.pop(0) else raw_df
        )

    monkeypatch.setattr(Database, "append", flaky_append)
    database.replace_runs(HOSPITAL_INFO, march_df)
    assert database.run_count(HOSPITAL_INFO, MARCH) == 1
    with pytest.raises(
        RowCountMismatchError, match="1 rows of run 2026-03-01 .* holds 2"
    ):
        database.replace_runs(HOSPITAL_INFO, march_df)


def test_schemas_are_created_once_and_isolate_tables(spark, database):
    for schema, ccn in (("north", "1"), ("south", "2"), ("NORTH", "3")):
        database.in_schema(schema).replace_runs(
            HOSPITAL_INFO, raw_hospitals(spark, facility(ccn))
        )
    stored_dfs = [
        database.in_schema(schema).read(HOSPITAL_INFO).select("facility_id")
        for schema in ("north", "south")
    ]
    assert [df.collect() for df in stored_dfs] == [[("3",)], [("2",)]]
    with pytest.raises(ValueError, match="not a plain schema name"):
        database.in_schema("raw; DROP TABLE x")


def test_replace_tables_is_atomic(spark, database):
    typed_df = spark.sql(
        "SELECT 1 AS n, 12345678901234567890.25 AS amount, DATE'2026-01-31' AS day, '' AS note"
    )
    database.replace_tables({"one": typed_df.limit(0), "two": typed_df.limit(0)})
    database.replace_tables({"one": typed_df, "two": typed_df})
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('stopped on purpose') AS int) AS n"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        database.replace_tables({"one": typed_df.limit(0), "two": failing_df})
    for table in ("one", "two"):
        assert_same_rows(database.read_table(table), typed_df)


def test_uses_session_jdbc_config_and_hides_password_in_repr(spark):
    # Dummy URL and credentials; no connection is opened.
    jdbc_options = {
        "url": "jdbc:postgresql://db.example/prices",
        "user": "loader",
        "password": "made-up",
    }
    settings = {
        f"{JDBC_SETTINGS}.{name}": value for name, value in jdbc_options.items()
    }
    with overriding(spark, settings), open_database(spark, "unused") as database:
        assert {"url": database.url, **database.properties} == jdbc_options
        assert "made-up" not in repr(database)
