"""Tests for key and category label expressions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from chargemart.functions import labels
from chargemart.sources.lake import create_small_df

CASES = {
    labels.rating_tier: {
        None: "Not Rated",
        0: "Low",
        2: "Low",
        3: "Average",
        4: "High",
        6: "High",
    },
    labels.drg_prefix: {
        "AB CD": "AB",
        "ABC": "AB",
        " A": "",
        "": "",
        None: None,
        "A\tB": "A\t",
        "é\U0001fa7a": "é",
    },
    labels.area: {
        "3": "metro",
        "4.1": "large_town",
        "9": "small_town",
        "10.2": "rural",
        "01": "unknown",
    },
    labels.place_name: {
        " oak Bay ": "OAK BAY",
        "élm\t": "éLM\t",
        "  ": None,
        None: None,
    },
    labels.repaired_ccn: {
        "10001": "010001",
        "010001 ": "010001",
        "1010001": "1010001",
        None: None,
    },
}


@pytest.mark.parametrize("label", CASES)
def test_label_returns_expected_values(spark, label):
    data_type = "int" if label is labels.rating_tier else "string"
    df = create_small_df(
        spark, [(value,) for value in CASES[label]], f"value {data_type}"
    )
    assert dict(df.select("value", label(col("value"))).collect()) == CASES[label]


def test_surrogate_key_uses_placeholder_for_null_component(spark):
    df = create_small_df(
        spark, [("010001", "003"), ("010001", None)], "ccn string, drg string"
    )
    keys = df.select(labels.surrogate_key(col("ccn"), col("drg"))).collect()
    assert keys == [
        ("6157879f7889a688f8040a1193234e6e",),
        ("a0a42d30fdff8cbf4133dacf3b60383e",),
    ]
