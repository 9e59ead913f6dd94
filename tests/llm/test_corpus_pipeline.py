"""Test that each pipeline stage processes the output of the previous stage."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from chargemart.sources.lake import Lake
from tests.llm.brute_force import assert_rows, simhash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    benchmark_table,
    documents_table,
    generate_text,
    write_lake,
)

QUESTION = generate_text(500, 30)


def labels_table(labels: dict[int, int]) -> pa.Table:
    return pa.table(
        {
            "doc_id": pa.array(labels, pa.int64()),
            "toxic": pa.array(labels.values(), pa.int32()),
        }
    )


def test_injected_cases_are_handled_by_the_expected_stage(spark, tmp_path, encode):
    # The insult and the password are synthetic test data.
    clean = {doc_id: generate_text(doc_id, 80) for doc_id in range(20, 60)}
    toxic = {doc_id: f"{generate_text(doc_id, 80)} you vexhog" for doc_id in range(20)}
    injected = {
        60: clean[20].replace(" ", "\n"),
        61: f"{generate_text(61, 50)} {QUESTION}",
        62: "my password = hunter2hunter2",
    }
    table = documents_table([*(toxic | clean | injected).items()])
    labels = labels_table({doc_id: int(doc_id in toxic) for doc_id in range(5, 50)})
    lake = write_lake(
        tmp_path,
        documents=table,
        labels=labels,
        benchmark=benchmark_table([(1, QUESTION)]),
    )

    packed_df = corpus_pipeline.run(spark, lake, str(tmp_path / "out"))

    retained_ids_by_stage = [{60, 61, 62}, {61, 62}, {62}, {62}]
    for (name, _), expected in zip(
        corpus_pipeline.STAGES, retained_ids_by_stage, strict=False
    ):
        stage_df = Lake(spark, str(tmp_path / "out")).read(name)
        assert stage_df.columns == table.column_names
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(
            {*clean, *expected}
        )
    final_texts = clean | {62: "my password = [REDACTED]"}
    expected = [
        (doc_id, np.array([*encode(text), 1], "<u4").tobytes())
        for doc_id, text in final_texts.items()
    ]
    assert_rows(packed_df.select("doc_id", "ids"), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    lake = write_lake(
        tmp_path,
        documents=documents_table(rows),
        labels=labels_table({}),
        benchmark=benchmark_table([]),
    )
    assert corpus_pipeline.run(spark, lake).filter("start = 0").count() == len(
        {simhash(text) for _, text in rows}
    )
