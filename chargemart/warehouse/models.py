"""Lazily built, cached warehouse models derived from the raw charges and hospitals tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chargemart.datasets import HOSPITAL_INFO, INPATIENT
from chargemart.sources.lake import Lake
from chargemart.warehouse import clean, marts, staging

_SHORT_NAMES = {
    INPATIENT.table: "raw_charges",
    HOSPITAL_INFO.table: "raw_hospitals",
    marts.FACT: "fact",
    marts.REPORT: "report",
}


@dataclass
class Models:
    """Warehouse models computed directly from the raw tables in ``lake`` rather than read from stored marts."""

    lake: Lake

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> Models:
        """Create the models for the raw tables in ``data_dir``."""
        return cls(Lake(spark, data_dir))

    def table(self, name: str) -> DataFrame:
        """Look up a raw table or model by its table name."""
        return getattr(self, _SHORT_NAMES.get(name, name))

    @cached_property
    def raw_charges(self) -> DataFrame:
        return self.lake.raw_charges()

    @cached_property
    def raw_hospitals(self) -> DataFrame:
        return self.lake.raw_hospitals()

    @cached_property
    def stage_charges(self) -> DataFrame:
        return staging.stage_charges(self.raw_charges)

    @cached_property
    def stage_hospitals(self) -> DataFrame:
        return staging.stage_hospitals(self.raw_hospitals)

    @cached_property
    def hospital_snapshots(self) -> DataFrame:
        return staging.hospital_snapshots(self.raw_hospitals)

    @cached_property
    def dim_hospital(self) -> DataFrame:
        return marts.dim_hospital(self.stage_charges, self.stage_hospitals)

    @cached_property
    def dim_drg(self) -> DataFrame:
        return marts.dim_drg(self.stage_charges)

    @cached_property
    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        """The hospital and DRG dimensions, built in a single pass over the charges."""
        return marts.dimensions(self.stage_charges, self.stage_hospitals)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.fact_charges(self.stage_charges)

    @cached_property
    def report(self) -> DataFrame:
        return marts.charge_variation(self.fact, *self.dimensions)

    @cached_property
    def clean_charges(self) -> DataFrame:
        return clean.clean_charges(self.raw_charges)

    @cached_property
    def clean_run_dates(self) -> list[str]:
        return clean.clean_run_dates(self.raw_charges)

    @cached_property
    def latest_charges(self) -> DataFrame:
        return clean.get_latest_clean_charges(self.raw_charges)

    @cached_property
    def current_prices(self) -> DataFrame:
        return clean.current_prices(self.latest_charges, self.stage_hospitals)
