"""Column renaming and strict type casting for the raw tables.

A row with an unparseable number is quarantined in full, with its raw text and lineage. The value is never coerced
to null, which would be indistinguishable from a value missing in the source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, struct, when

from chargemart.datasets import HOSPITAL_INFO, INPATIENT, Dataset
from chargemart.errors import InvalidNumberError
from chargemart.functions.expressions import all_of, reused
from chargemart.functions.numbers import (
    AMOUNT,
    INTEGER,
    NumberFormat,
    all_match_fast_path,
)
from chargemart.operators.per_key import first_per_key, latest_per_key
from chargemart.sources.lake import Lake

# Sentinel the publisher uses for missing values.
PLACEHOLDER = "Not Available"


@dataclass(frozen=True, eq=False)
class StagingSpec:
    """Specification for transforming a raw table into the staging view named ``view``.

    ``names`` maps each raw column to its staged name, ``numbers`` maps the numeric raw columns to their formats, and
    ``with_placeholder`` lists the columns in which the publisher's placeholder is treated as null.
    """

    view: str
    dataset: Dataset
    names: Mapping[str, str]
    numbers: Mapping[str, NumberFormat]
    with_placeholder: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The staged column names, in order."""
        return [*self.names.values(), "run_date"]

    @property
    def schema(self) -> str:
        """The staged schema as a DDL string."""
        types = {
            self.names[column]: fmt.data_type for column, fmt in self.numbers.items()
        } | {"run_date": "date"}
        return ", ".join(f"{name} {types.get(name, 'string')}" for name in self.columns)

    @property
    def quarantine(self) -> str:
        """The name of the quarantine table for unparseable raw rows."""
        return f"{self.view}_quarantine"

    def _text(self, column: str) -> Column:
        text = col(column)
        return (
            when(text != PLACEHOLDER, text) if column in self.with_placeholder else text
        )

    @reused
    def value(self, column: str) -> Column:
        """Return the expression that converts a raw column to its staged value. Only valid for parseable rows."""
        return (
            self.numbers[column].convert(self._text(column))
            if column in self.numbers
            else self._text(column)
        )

    @reused
    def number_tests(self) -> Mapping[str, Column]:
        """Map each numeric raw column to a predicate that checks whether its text is parseable."""
        return {
            column: fmt.is_readable(self._text(column))
            for column, fmt in self.numbers.items()
        }

    @reused
    def is_usual(self) -> Column:
        """Fast-path check that every number in a raw row is present and in the common format, and so is parseable."""
        return all_match_fast_path(
            [col(column) for column in self.numbers], list(self.numbers.values())
        )

    def is_readable(self) -> Column:
        """Check whether every number in a raw row is parseable. The result is never null."""
        return self.is_usual() | all_of(self.number_tests().values())

    def convert(self, valid_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Rename and cast raw rows already known to be parseable, appending ``extra_cols``."""
        converted_cols = {*self.numbers, *self.with_placeholder}
        values = (
            self.value(column) if column in converted_cols else column
            for column in self.names
        )
        return valid_df.select(
            *values, col("_run_date").cast("date"), *extra_cols
        ).toDF(*self.columns, *extra_cols)

    def typed(self, raw_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Filter to parseable rows, then rename and cast them, appending the raw columns in ``extra_cols``."""
        return self.convert(raw_df.filter(self.is_readable()), *extra_cols)

    def unreadable(self, raw_df: DataFrame) -> DataFrame:
        """Return the unparseable rows unchanged, with the invalid column names listed in ``unreadable_columns``."""
        checks = self.number_tests()
        invalid_cols = array_compact(
            array(*(when(~check, column) for column, check in checks.items()))
        )
        return raw_df.filter(~self.is_usual() & ~all_of(checks.values())).withColumn(
            "unreadable_columns", invalid_cols
        )

    def type_once(
        self, raw_df: DataFrame, materialize: Callable[..., DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Compute :meth:`typed` and :meth:`unreadable` in a single pass, written out with ``materialize``."""
        # Use explode to evaluate the flag once; a plain column would be recomputed by every expression that uses it.
        flagged_df = raw_df.withColumn(
            "_readable", explode(array(self.is_readable().cast("int")))
        )
        with_raw_df = flagged_df.withColumn(
            "_raw", when(col("_readable") == 0, struct(*raw_df.columns))
        )
        materialized_df = materialize(
            self.convert(with_raw_df, "_raw", "_readable"), "_readable"
        )
        invalid_df = self.unreadable(
            materialized_df.filter("_readable = 0").select("_raw.*")
        )
        return materialized_df.filter("_readable = 1").select(*self.columns), invalid_df

    def require_readable(self, raw_df: DataFrame) -> None:
        """Raise ``InvalidNumberError`` if any value is unparseable, reporting one example and its source file."""
        row = self.unreadable(raw_df).first()
        if row is not None:
            column = row.unreadable_columns[0]
            raise InvalidNumberError(
                f"{self.dataset.table}.{column} holds {row[column]!r} "
                f"in {row['_source_file']} of run {row['_run_date']}"
            )

    def expose(self, staged_df: DataFrame, raw_df: DataFrame, lake: Lake) -> DataFrame:
        """Register ``staged_df`` as the staging view, and write the unparseable rows to ``<view>_quarantine``."""
        lake.replace(self.quarantine, self.unreadable(raw_df))
        staged_df.createOrReplaceTempView(self.view)
        return staged_df


CHARGES = StagingSpec(
    view="stage_charges",
    dataset=INPATIENT,
    names={
        "rndrng_prvdr_ccn": "provider_ccn",
        "rndrng_prvdr_org_name": "provider_name",
        "rndrng_prvdr_city": "provider_city",
        "rndrng_prvdr_st": "provider_street",
        "rndrng_prvdr_state_abrvtn": "provider_state",
        "rndrng_prvdr_state_fips": "provider_state_fips",
        "rndrng_prvdr_zip5": "provider_zip",
        "rndrng_prvdr_ruca": "ruca_code",
        "rndrng_prvdr_ruca_desc": "ruca_description",
        "drg_cd": "drg_code",
        "drg_desc": "drg_description",
        "tot_dschrgs": "total_discharges",
        "avg_submtd_cvrd_chrg": "avg_submitted_charge",
        "avg_tot_pymt_amt": "avg_total_payment",
        "avg_mdcr_pymt_amt": "avg_medicare_payment",
    },
    numbers={
        "tot_dschrgs": INTEGER,
        "avg_submtd_cvrd_chrg": AMOUNT,
        "avg_tot_pymt_amt": AMOUNT,
        "avg_mdcr_pymt_amt": AMOUNT,
    },
)

HOSPITALS = StagingSpec(
    view="stage_hospitals",
    dataset=HOSPITAL_INFO,
    names={
        "facility_id": "provider_ccn",
        "facility_name": "hospital_name",
        "address": "street_address",
        "citytown": "city",
        "state": "state",
        "zip_code": "zip",
        "countyparish": "county",
        "telephone_number": "phone",
        "hospital_type": "hospital_type",
        "hospital_ownership": "ownership",
        "emergency_services": "emergency_services",
        "hospital_overall_rating": "overall_rating",
        "hospital_overall_rating_footnote": "rating_footnote",
    },
    numbers={"hospital_overall_rating": INTEGER},
    with_placeholder=("hospital_overall_rating", "hospital_overall_rating_footnote"),
)


def stage_charges(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the parseable charge rows of all runs, typed, keeping duplicates and nulls.

    If ``strict`` is set, any unparseable row raises an error.
    """
    if strict:
        CHARGES.require_readable(raw_df)
    return CHARGES.typed(raw_df)


def get_latest_hospital_rows(typed_df: DataFrame) -> DataFrame:
    """Return the latest row per facility, breaking ties by lowest ``_source_file``, then by lowest column values.

    ``typed_df`` must include ``_source_file``, which is dropped from the result.
    """
    return latest_per_key(
        typed_df, ["provider_ccn"], "run_date", then=["_source_file"]
    ).drop("_source_file")


def stage_hospitals(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the latest parseable row per facility, including facilities missing from later runs.

    If ``strict`` is set, any unparseable row raises an error.
    """
    if strict:
        HOSPITALS.require_readable(raw_df)
    return get_latest_hospital_rows(HOSPITALS.typed(raw_df, "_source_file"))


def hospital_snapshots(raw_df: DataFrame) -> DataFrame:
    """Return one parseable row per non-null facility ID and run, breaking ties as in :func:`stage_hospitals`."""
    typed_df = HOSPITALS.typed(raw_df, "_source_file").filter(
        "provider_ccn IS NOT NULL"
    )
    return first_per_key(typed_df, ["provider_ccn", "run_date"], ["_source_file"]).drop(
        "_source_file"
    )
