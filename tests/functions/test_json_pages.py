"""Tests for page parsing, using Python's JSON parser as the reference. The malformed bodies are synthetic."""

from __future__ import annotations

import json
from random import Random

from pyspark.sql.functions import col, element_at

from chargemart.functions.json_pages import bare_page, body_outline, verbatim_records
from chargemart.sources.lake import create_small_df

RECORDS = r'[{"a": "003", "B": 1.50, "c": -0, "d": 1E5, "e": null}, {}, {"f": "x: 1.50 \" \\", "g": "é\n$1"}]'
WRAPPED_RECORDS = f'{{"meta": {{"results": 1}}, "results": {RECORDS}, "fault": 2.50}}'
BODIES = [
    *[
        RECORDS,
        WRAPPED_RECORDS,
        "[]",
        " \n[ {} ]\t",
        "{}",
        '{"results": null}',
        '{"Results": [{}]}',
        '{"results": []}',
    ],
    *[
        "",
        " ",
        "null",
        "3",
        '"text"',
        "<html>",
        "[1]",
        "[null]",
        '[""]',
        "[[]]",
        "[{},]",
        "[{}] x",
        "[{}] [{}]",
    ],
    *[
        "[{}],[{}]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        "[{a: 1}]",
        '[{"a": "\t"}]',
        '[{"a": "\\x"}]',
    ],
    *[
        '{"results": {}}',
        '{"results": ""}',
        '{"results": "[]"}',
        '{"results": 0}',
        '{"results": [{}, 1]}',
    ],
    # Injection attempts that close the enclosing JSON envelope, and a string that mimics the parser's internal marker.
    *[
        '[{"a":1}]],"x":[1',
        '[]],"end_of_envelope":true} junk',
        '1],"content":[[{}]',
        "[],[{}]]} junk",
        "{},{}]}",
    ],
    '{"results": [{"a": "<unquoted number>x"}, {"b": 1.50}]}',
    '[{"big": 123456789012345678901234567890, "yes": true, "unused": 1}]',
]


def generate_bodies() -> list[str]:
    """Return ``BODIES`` plus fuzzed inputs.

    These are truncations, single-character mutations and splices of valid bodies, and random JSON token sequences.
    """
    rng = Random(2)
    splits = [
        (body[:end], body[end + 1 :])
        for body in (RECORDS, WRAPPED_RECORDS)
        for end in range(len(body))
    ]
    mutated = [head + rng.choice('"[]{},: 1') + tail for head, tail in splits]
    spliced = [rng.choice(splits)[0] + rng.choice(splits)[1] for _ in range(500)]
    tokens = [
        "[",
        "]",
        "{",
        "}",
        ",",
        "[{}]",
        "{}",
        '"results":',
        '"fault":',
        '"x":',
        "null",
        "1",
    ]
    random_bodies = [
        "".join(rng.choices(tokens, k=rng.randrange(1, 8))) for _ in range(3000)
    ]
    return BODIES + [head for head, _ in splits] + mutated + spliced + random_bodies


def refuse(constant: str):
    raise ValueError(constant)


def parse_expected(body: str) -> tuple[str, list | None]:
    """Return the expected shape and records of a body, with each number as a 1-tuple of its original text."""
    try:
        value = json.loads(
            body,
            parse_constant=refuse,
            parse_int=lambda n: (n,),
            parse_float=lambda n: (n,),
        )
    except ValueError:
        return "invalid", None
    shape, records = (
        ("wrapped", value.get("results"))
        if isinstance(value, dict)
        else ("array", value)
    )
    if shape == "wrapped" and records is None:
        return "no_results", []
    if isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    ):
        return shape, records
    return "invalid", None


def apply_to_texts(spark, column_fn, texts):
    df = create_small_df(spark, [(text,) for text in texts], "text string").repartition(
        2
    )
    return df.select("text", column_fn(col("text"))).collect()


def test_body_shape_and_record_count_match_reference_parser(spark):
    for body, outline in apply_to_texts(
        spark, body_outline, [None, *generate_bodies()]
    ):
        shape, records = parse_expected(body or "")
        assert outline == (shape, None if records is None else len(records)), body


def test_unwrapping_preserves_original_values(spark):
    for body, page in apply_to_texts(
        spark,
        bare_page,
        [body for body in generate_bodies() if parse_expected(body)[1]],
    ):
        assert parse_expected(page) == ("array", parse_expected(body)[1]), body


def test_parses_values_as_strings_with_original_formatting(spark):
    records_by_body = dict(
        apply_to_texts(spark, verbatim_records, [RECORDS, BODIES[-1], WRAPPED_RECORDS])
    )
    assert records_by_body[RECORDS] == [
        {"a": "003", "B": "1.50", "c": "-0", "d": "1E5", "e": None},
        {},
        {"f": 'x: 1.50 " \\', "g": "é\n$1"},
    ]
    assert records_by_body[BODIES[-1]] == [
        {"big": "123456789012345678901234567890", "yes": "true", "unused": "1"}
    ]
    assert records_by_body[WRAPPED_RECORDS] is None


def test_preserves_decimal_at_end_of_multi_megabyte_page(spark):
    page = (
        json.dumps([{"name": 'a "quoted" name', "count": 12, "note": None}] * 50_000)[
            :-1
        ]
        + ', {"last": 2.50}]'
    )
    ((_, last_record),) = apply_to_texts(
        spark, lambda text: element_at(verbatim_records(text), -1), [page]
    )
    assert last_record == {"last": "2.50"}
