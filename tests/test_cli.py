"""End-to-end CLI tests, from fetching data from a fake API to reporting findings."""

from __future__ import annotations

from chargemart import cli
from chargemart.catalog import QUERIES
from chargemart.datasets import HOSPITAL_INFO, INPATIENT
from tests.support.rows import charge, facility
from tests.support.service import make_fake_client

SOURCES = {
    INPATIENT.url("charges"): [
        charge("010001", "003", "100"),
        charge("010002", "003", "12445"),
    ],
    HOSPITAL_INFO.url("hospitals"): [
        facility("010001", "5", readmission_measures="11")
    ],
}


def test_monthly_pipeline_end_to_end(lake, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        cli, "PageClient", lambda connections: make_fake_client(SOURCES)
    )
    backup_dir = str(tmp_path / "backup")
    tiers_dir = tmp_path / "tiers"
    for command, *options in (
        ["fetch", "inpatient", "--id", "charges", "--expect-rows", "2"],
        ["fetch", "hospital_info", "--id", "hospitals"],
        ["archive", "hospital_info", backup_dir],
        ["load", "inpatient"],
        ["load", "hospital_info", "--folders", f"{backup_dir}/raw", "--all-fields"],
        ["build", "--latest"],
        ["findings"],
        [
            "archive",
            "hospital_info",
            f"{backup_dir}-of-folders",
            "--folders",
            f"{backup_dir}/raw",
        ],
        ["export-run", "inpatient", "--schema", "landing"],
        ["export-run", "hospital_info", "--all-fields"],
        ["export-marts"],
        ["findings", "--schema", "public_marts"],
        ["query", "profile_raw_charges"],
        [
            "sql",
            "SELECT min(rating_tier) || ' ' AS tier FROM dim_hospital",
            "--save",
            str(tiers_dir),
            "--format",
            "csv",
        ],
    ):
        assert cli.main([command, lake.root, *options]) == 0, command
    output = capsys.readouterr().out
    assert output.count("|12345 ") == 2 and "total_rows" in output
    assert (
        len(list(tmp_path.glob("backup-of-folders/raw/hospital_info/*/*/*.json"))) == 2
    )
    assert [part_file.read_text() for part_file in tiers_dir.glob("*.csv")] == [
        "tier\nHigh \n"
    ]


def test_refresh_without_fetched_data_exits_with_code_1(lake, caplog):
    assert cli.main(["refresh", lake.root, lake.folder("backup"), "--latest"]) == 1
    assert "inpatient has no run to load" in caplog.text


def test_failed_job_exits_with_code_1(lake, caplog):
    assert cli.main(["load", lake.root, "inpatient"]) == 1
    assert "there are no runs" in caplog.text


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
