"""Definitions of the two source datasets and the schemas of their ingestion tables.

A *run* is a daily snapshot of a dataset, fetched from many sources; a *scan* is the part of a run from one source.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

LINEAGE_COLUMNS = ("_source_file", "_run_date", "_loaded_at")

RUN_KEY = ("dataset", "run_date")
SCAN_KEY = ("dataset", "run_date", "source_id")
RAW_CHARGE_KEY = ("rndrng_prvdr_ccn", "drg_cd", "_run_date")


class Run(NamedTuple):
    """A snapshot, identified by dataset name and UTC fetch date (``YYYY-MM-DD``)."""

    dataset: str
    run_date: str


@dataclass(frozen=True)
class Dataset:
    """A source dataset's API endpoint, page size, columns and target raw table."""

    name: str
    table: str
    url_template: str
    page_size: int
    columns: tuple[str, ...]

    @property
    def provider_column(self) -> str:
        """The raw column that holds the hospital's CCN."""
        return self.columns[0]

    @property
    def raw_columns(self) -> tuple[str, ...]:
        """The source columns, followed by the lineage columns added at load time."""
        return self.columns + LINEAGE_COLUMNS

    def url(self, dataset_id: str) -> str:
        """Return the URL of the dataset version published under ``dataset_id``."""
        if not dataset_id:
            raise ValueError(f"the id of dataset {self.name!r} is empty")
        return self.url_template.format(id=dataset_id)


# URLs, page sizes and lowercase field names of the two public Medicare datasets.
INPATIENT = Dataset(
    name="inpatient",
    table="raw_inpatient_charges",
    url_template="https://data.cms.gov/data-api/v1/dataset/{id}/data",
    page_size=5000,
    columns=(
        "rndrng_prvdr_ccn",
        "rndrng_prvdr_org_name",
        "rndrng_prvdr_city",
        "rndrng_prvdr_st",
        "rndrng_prvdr_state_abrvtn",
        "rndrng_prvdr_state_fips",
        "rndrng_prvdr_zip5",
        "rndrng_prvdr_ruca",
        "rndrng_prvdr_ruca_desc",
        "drg_cd",
        "drg_desc",
        "tot_dschrgs",
        "avg_submtd_cvrd_chrg",
        "avg_tot_pymt_amt",
        "avg_mdcr_pymt_amt",
    ),
)
HOSPITAL_INFO = Dataset(
    name="hospital_info",
    table="raw_hospital_info",
    url_template="https://data.cms.gov/provider-data/api/1/datastore/query/{id}/0",
    page_size=500,
    columns=(
        "facility_id",
        "facility_name",
        "address",
        "citytown",
        "state",
        "zip_code",
        "countyparish",
        "telephone_number",
        "hospital_type",
        "hospital_ownership",
        "emergency_services",
        "hospital_overall_rating",
        "hospital_overall_rating_footnote",
    ),
)
DATASETS = {dataset.name: dataset for dataset in (INPATIENT, HOSPITAL_INFO)}

API_RESPONSES = "api_responses"
LANDED_FILES = "landed_files"
RUN_MANIFESTS = "run_manifests"

# Columns in which each value is a full JSON page.
PAGE_TEXT_COLUMNS = ("body", "file_text")

SCHEMAS = {
    API_RESPONSES: (
        "response_id bigint, source_id bigint, dataset string, run_date string, source_url string, "
        "page_offset bigint, page_size int, attempt int, http_status int, body string, received_at timestamp"
    ),
    LANDED_FILES: (
        "source_id bigint, dataset string, run_date string, file_name string, file_text string, modified_at timestamp"
    ),
    RUN_MANIFESTS: (
        "source_id bigint, dataset string, run_date string, source_url string, "
        "page_count bigint, row_count bigint, ingested_at string"
    ),
    **{
        dataset.table: ", ".join(f"{name} string" for name in dataset.raw_columns)
        for dataset in DATASETS.values()
    },
}


def get_dataset(name: str) -> Dataset:
    """Return the named dataset, or raise a ``ValueError`` that lists the valid names."""
    if name not in DATASETS:
        raise ValueError(f"unknown dataset {name!r}; choose from {', '.join(DATASETS)}")
    return DATASETS[name]
