"""Small input tables full of edge cases: nulls, ties, duplicates, hot keys, invalid numbers and malformed JSON.

All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

from datetime import timedelta
from random import Random

from chargemart.datasets import (
    API_RESPONSES,
    HOSPITAL_INFO,
    INPATIENT,
    LANDED_FILES,
    RUN_MANIFESTS,
)
from tests.support import rows
from tests.support.rows import APRIL, FEBRUARY, JANUARY, MARCH, MAY, NOON

HOT_PROVIDER = "010001"

_PROVIDERS = [f"0100{number:02d}" for number in range(1, 31)]
_EDGE_CASE_PROVIDERS = [None, "", "010002 ", "10003", "～", "\U0001f3e5"]
_EDGE_CASE_DESCRIPTIONS = [
    None,
    "",
    " LEADING",
    "SINGLE",
    "É",
    'tab\t"quote" \\ $1',
    "ends\U0001fa7a",
    "long " * 400,
]
_EDGE_CASE_COUNTS = [
    None,
    "",
    "0",
    "-3",
    " 7\t",
    "+5",
    "11.5",
    "1,204",
    "2147483647",
    "2147483648",
    "١٢",
]
_EDGE_CASE_AMOUNTS = [
    None,
    "",
    "0",
    "0.004",
    "-250",
    " 1.005 ",
    ".5",
    "5.",
    "1e2",
    "2E-9",
    "NaN",
    "$12",
    "10000000000",
]
_EDGE_CASE_RATINGS = [
    None,
    "",
    "Not Available",
    "not available",
    "0",
    "6",
    "-1",
    " 4 ",
    "3.5",
]


def _generate_charges(rng: Random, run: str, num_rows: int) -> list[dict]:
    def pick(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.1 else typical_values)

    amounts = [
        "100",
        "100",
        "100.00",
        "125",
        "75.005",
        "99.99",
        "310.5",
        "100",
        "120",
        "9000",
    ]
    return [
        rows.charge(
            (
                HOT_PROVIDER
                if rng.random() < 1 / 3
                else pick(_PROVIDERS, _EDGE_CASE_PROVIDERS)
            ),
            pick(["003", "003", "004", "005", "354"], [None, "", "3", "004 "]),
            pick(amounts, _EDGE_CASE_AMOUNTS),
            run,
            rndrng_prvdr_org_name=pick(["General"], [None, "Renamed"]),
            rndrng_prvdr_city=pick(
                ["Elmford", "ELMFORD ", "Oak Bay"], [None, " ", "élmford", "Élmford"]
            ),
            rndrng_prvdr_state_abrvtn=pick(["AL", "AL", "CA"], [None, "al", ""]),
            rndrng_prvdr_ruca=pick(["1"], [None, "4.1", "7", "10.2", "99", "01"]),
            drg_desc=pick(
                ["HEART REPAIR", "HEART REPAIR", "LUNG CARE"], _EDGE_CASE_DESCRIPTIONS
            ),
            tot_dschrgs=pick(["11", "11", "20", "35"], _EDGE_CASE_COUNTS),
            avg_tot_pymt_amt=pick(["50", "60.125"], _EDGE_CASE_AMOUNTS),
            avg_mdcr_pymt_amt=pick(
                ["40", "33.335", "9999999999.99"], _EDGE_CASE_AMOUNTS
            ),
            _loaded_at=pick(
                [f"{run}T06:00:00+00:00"],
                ["2026-04-02T23:59:59+00:00", "2025-12-31T00:00:00+00:00"],
            ),
        )
        for _ in range(num_rows)
    ]


def _generate_facilities(rng: Random, run: str, num_rows: int) -> list[dict]:
    return [
        rows.facility(
            rng.choice(
                [*_PROVIDERS[:24], *[HOT_PROVIDER] * 12, "090001", "090002", None, ""]
            ),
            rng.choice([*"123451234545", *_EDGE_CASE_RATINGS]),
            run,
            facility_name=rng.choice([None, "MERCY", "MERCY", "MERCY", "mercy"]),
            address=rng.choice(
                [
                    None,
                    " ",
                    f"{rng.randrange(90)} main st ",
                    f"{rng.randrange(90)} MAIN ST",
                ]
            ),
            zip_code=rng.choice([None, "", "35001", " 35001"]),
            state=rng.choice([None, "AL", "TX"]),
            telephone_number=rng.choice(
                [None, "0" * 10, "555-0100", f"(555) 010-{rng.randrange(150):04d}"]
            ),
            hospital_ownership=rng.choice([None, "Public", "Public", "Investor"]),
            hospital_overall_rating_footnote=rng.choice(
                [None, "", "16", "Not Available"]
            ),
            _source_file=rng.choice(["page_0000.json", "page_0001.json"]),
        )
        for _ in range(num_rows)
    ]


def _generate_responses(rng: Random) -> list[dict]:
    full_page = rows.page_body(_generate_charges(rng, MARCH, 2))
    short_page = rows.page_body(_generate_charges(rng, MARCH, 1))
    wrapped_page = f'{{"count": 9, "results": {full_page}}}'
    scans = [
        [(0, full_page), (1, wrapped_page), (2, short_page), (3, full_page)],
        [
            (0, None, None),
            (0, "busy", 429, 2),
            (0, full_page, 200, 3),
            (0, short_page, 200, 4),
            (1, "[]"),
        ],
        [(0, full_page), (2, short_page)],
        [(1, short_page)],
        [(0, full_page), (1, "forbidden", 403), (1, short_page, 200, 2)],
        [(0, full_page), (1, full_page[:-9])],
        [(0, "<html></html>")],
        [(0, None)],
        [(0, wrapped_page), (1, '{"Results": [{}]}')],
        [
            *((0, "down", 503, attempt) for attempt in range(1, 7)),
            (0, short_page, 200, 7),
        ],
        [(0, short_page), (0, full_page)],
        [
            (0, '[{"DRG_Cd": 3, "Extra": "x"}, {}, {"tot_dschrgs": -12}]'),
            (1, '{"results": null}'),
        ],
    ]
    edge_cases = [
        rows.response(source, *args)
        for source, scan in enumerate(scans)
        for args in scan
    ]
    latest_responses = [
        *rows.complete_scan(1, _generate_charges(rng, MARCH, 40), run_date=MARCH),
        *rows.complete_scan(2, _generate_charges(rng, MARCH, 3), run_date=MARCH),
        *rows.complete_scan(
            1,
            _generate_facilities(rng, MAY, 15),
            run_date=MAY,
            dataset=HOSPITAL_INFO.name,
        ),
    ]
    responses = [
        row | {"received_at": NOON + timedelta(seconds=150 * rng.randrange(9))}
        for row in edge_cases + latest_responses
    ]
    return responses + rng.sample(responses, 10) + responses[:1] * 30


def _generate_landed_files(rng: Random) -> list[dict]:
    valid_page = rows.page_body(_generate_charges(rng, JANUARY, 2))
    edge_case_folders = [
        {"notes.txt": "stray", "Page_0000.json": valid_page},
        {
            "page_0000.json": valid_page[:-3],
            "page_0001.json": valid_page,
            "_manifest.json": '{"rows": 2}',
        },
        {"page_0000.json": "[1]", "page_0001.json": "{}", "page_0002.json": ""},
        {
            "page_0000.json": '[{"Year": 2026, "Added": null, "DRG_CD": true}]',
            "_manifest.json": '{"rows": 1}',
        },
        {"page_0000.json": valid_page},
        {"page_0000.json": valid_page, "_manifest.json": '{"rows": "2"}'},
        {
            "page_0000.json": valid_page,
            "page_0007.json": valid_page,
            "_manifest.json": '{"rows": 2}',
        },
        {"page_.json": "[]", "_manifest.json": '{"rows": 0}'},
    ]
    files = [
        *(
            rows.landed_file(source, *file)
            for source, folder in enumerate(edge_case_folders)
            for file in folder.items()
        ),
        *rows.folder(1, _generate_charges(rng, FEBRUARY, 5), run_date=FEBRUARY),
        *rows.folder(1, _generate_charges(rng, MAY, 30), run_date=MAY),
        *rows.folder(2, _generate_charges(rng, MAY, 1), run_date=MAY),
        rows.landed_file(2, "résumé 100%.json", "", run_date=MAY),
        rows.landed_file(2, "page_0001.json.tmp", "[{", run_date=MAY),
        *rows.folder(
            1,
            _generate_facilities(rng, MARCH, 7),
            run_date=MARCH,
            dataset=HOSPITAL_INFO.name,
        ),
    ]
    return [
        row | {"modified_at": NOON + timedelta(minutes=rng.randrange(500))}
        for row in files
    ]


def generate_edge_case_rows() -> dict[str, list[dict]]:
    """Return the rows of each input table in random order. The latest charge run has no valid rows."""
    rng = Random(7)
    loaded_runs = (JANUARY, FEBRUARY, MARCH)
    charges = [row for run in loaded_runs for row in _generate_charges(rng, run, 300)]
    boundary_cases = [
        rows.charge("020001", "zero mean", "5", rndrng_prvdr_state_abrvtn="ZM"),
        rows.charge("020002", "zero mean", "-5", rndrng_prvdr_state_abrvtn="ZM"),
        rows.charge(
            "020003", "widest", "9999999999.99", MARCH, tot_dschrgs="2147483647"
        ),
        rows.charge(
            "020004", "widest", "0.01", MARCH, avg_mdcr_pymt_amt="9999999999.99"
        ),
        rows.charge("020005", "no charge", None, rndrng_prvdr_state_abrvtn="NC"),
        rows.charge(
            "020006",
            "no volume",
            "100",
            MARCH,
            tot_dschrgs="0",
            rndrng_prvdr_state_abrvtn="NV",
        ),
        rows.charge("020007", "003", "0", APRIL),
    ]
    tables = {
        INPATIENT.table: charges + rng.sample(charges, 40) + boundary_cases,
        HOSPITAL_INFO.table: [
            row for run in loaded_runs for row in _generate_facilities(rng, run, 70)
        ],
        API_RESPONSES: _generate_responses(rng),
        LANDED_FILES: _generate_landed_files(rng),
        RUN_MANIFESTS: [
            *(rows.manifest_entry(run) for run in (JANUARY, MARCH, APRIL, MAY, MAY)),
            *(
                rows.manifest_entry(MARCH, HOSPITAL_INFO.name, row_count=num_rows)
                for num_rows in (3, 70)
            ),
            rows.manifest_entry(
                MARCH,
                HOSPITAL_INFO.name,
                row_count=99,
                ingested_at="2026-03-01T01:00:00+00:00",
            ),
        ],
    }
    return {
        table: rng.sample(table_rows, len(table_rows))
        for table, table_rows in tables.items()
    }


def write_edge_case_tables(data_dir: str) -> None:
    """Write each edge-case table as two Parquet files."""
    for table, table_rows in generate_edge_case_rows().items():
        rows.add_file(data_dir, table, table_rows[::2])
        rows.add_file(data_dir, table, table_rows[1::2])
