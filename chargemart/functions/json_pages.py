"""Strict, lossless parsing of JSON pages with ``from_json``.

By default, ``from_json`` accepts single quotes, ``NaN`` and trailing content after the first value, and it reformats
unquoted numbers (``1.50`` becomes ``1.5``). None of this is acceptable in the raw zone.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    when,
)

from chargemart.functions.expressions import evaluate_once

# Generated randomly at job start so that it cannot collide with page content.
_SENTINEL_TOKEN = f"x{secrets.token_hex(16)}"
_SENTINEL_JSON = f'{{"{_SENTINEL_TOKEN}":"{_SENTINEL_TOKEN}"}}'


def object_schema(*fields: str) -> str:
    """Build a struct schema that reads only ``fields`` (each ``name: type``) and the sentinel from a JSON object."""
    return f"struct<{', '.join([*fields, f'{_SENTINEL_TOKEN}: string'])}>"


# Record schemas: skip all fields (for counting), parse values as strings, or preserve their JSON types.
SKIPPED_RECORD_SCHEMA = object_schema()
STRING_RECORD_SCHEMA = "map<string, string>"
VARIANT_RECORD_SCHEMA = "map<string, variant>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Unquoted numbers that parsing would reformat: those with a fraction or an exponent, and negative zero.
_LOSSY_NUMBER = (
    r"(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)|-0)"
)
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Group 1 captures everything up to the next lossy number, consuming strings whole to avoid matching inside them.
_UP_TO_LOSSY_NUMBER = (
    rf'\G((?:{_JSON_STRING}|[^":]++|:(?!\s*+{_LOSSY_NUMBER}))*+:\s*+)({_LOSSY_NUMBER})'
)


def _quote_lossy_numbers(text: Column, prefix: str = "") -> Column:
    quoted = regexp_replace(text, _UP_TO_LOSSY_NUMBER, f'$1"{prefix}$2"')
    return when(text.rlike(rf":\s*+{_LOSSY_NUMBER}"), quoted).otherwise(text)


def _is_object(text: Column) -> Column:
    return text.rlike(r"\A\s*+\{")


def _has_only_objects(records: Column) -> Column:
    return forall(records, isnotnull)


def _parse_json_strict(
    text: Column,
    data_type: str,
    sentinel: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse ``text`` as exactly one JSON value of ``data_type``; return null for any other input.

    The text is wrapped in an array, followed by a ``sentinel`` of the same type. The array has exactly those two
    elements only if there is no trailing content, and the input cannot spoof the sentinel or the array's field name.
    """

    def unwrap(envelope: Column) -> Column:
        elements = envelope[_SENTINEL_TOKEN]
        has_sentinel = get_sentinel(get(elements, 1))[_SENTINEL_TOKEN].isNotNull()
        return when(
            envelope["fault"].isNull() & (array_size(elements) == 2) & has_sentinel,
            elements[0],
        )

    wrapped_json = concat(lit(f'{{"{_SENTINEL_TOKEN}":['), text, lit(f",{sentinel}]}}"))
    return evaluate_once(
        from_json(
            wrapped_json,
            f"{_SENTINEL_TOKEN} array<{data_type}>, fault string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def parse_object(text: Column, *fields: str) -> Column:
    """Parse ``fields`` (each ``name: type``) from ``text``; return null unless it is a single JSON object."""
    return _parse_json_strict(
        text, object_schema(*fields), _SENTINEL_JSON, lambda sentinel: sentinel
    )


def parse_page_records(
    text: Column, record_schema: str = STRING_RECORD_SCHEMA
) -> Column:
    """Parse the records of a page; return null unless ``text`` is a JSON array of objects."""
    parsed = _parse_json_strict(
        text,
        f"array<{record_schema}>",
        f"[{_SENTINEL_JSON}]",
        lambda sentinel: get(sentinel, 0),
    )
    return evaluate_once(
        parsed, lambda records: when(_has_only_objects(records), records)
    )


def verbatim_records(text: Column) -> Column:
    """Like :func:`parse_page_records`, but preserve the original formatting of unquoted numbers."""
    return parse_page_records(_quote_lossy_numbers(text))


def body_outline(body: Column) -> Column:
    """Return a struct with the ``shape`` and ``record_count`` of a response body.

    The shape is ``array`` for a top-level array of objects, ``wrapped`` for an object with one under ``results``,
    ``no_results`` for an object where that field is missing or null, and ``invalid`` (with a null count) otherwise.
    """

    def build_summary(shape: str, count: Column | int | None) -> Column:
        return struct(
            lit(shape).alias("shape"), lit(count).cast("bigint").alias("record_count")
        )

    def summarize_array(records: Column) -> Column:
        return when(records.isNotNull(), build_summary("array", array_size(records)))

    def summarize_object(wrapper: Column) -> Column:
        records = wrapper["results"]
        no_results_case = when(
            wrapper.isNotNull() & records.isNull(), build_summary("no_results", 0)
        )
        return no_results_case.when(
            _has_only_objects(records), build_summary("wrapped", array_size(records))
        )

    array_summary = evaluate_once(
        parse_page_records(body, SKIPPED_RECORD_SCHEMA), summarize_array
    )
    object_summary = evaluate_once(
        parse_object(body, f"results: array<{SKIPPED_RECORD_SCHEMA}>"), summarize_object
    )
    return coalesce(
        when(_is_object(body), object_summary).otherwise(array_summary),
        build_summary("invalid", None),
    )


def bare_page(body: Column) -> Column:
    """Extract the record array from a valid body as JSON text: the body itself, or its ``results`` field.

    Extracting ``results`` re-serializes it, so lossy numbers are temporarily quoted with a sentinel prefix to
    keep their values unchanged.
    """
    results = from_json(_quote_lossy_numbers(body, _SENTINEL_TOKEN), "results string")[
        "results"
    ]
    return when(
        _is_object(body), regexp_replace(results, f'"{_SENTINEL_TOKEN}([^"]++)"', "$1")
    ).otherwise(body)
