"""Test that reports expressible in SQL return exactly the same rows as their reference queries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chargemart.llm import queries
from tests.llm.corpora import write_lake
from tests.support.comparing import assert_same_rows, run_reference_sql


@pytest.mark.parametrize("query", [queries.repeated_spans, queries.benchmark_overlap])
def test_document_reports_match_reference_sql(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir), run_reference_sql(query.__name__, sample_dir)
    )


def test_embedding_report_matches_reference_sql_with_near_duplicate_chains(
    spark, sample_dir, tmp_path
):
    vectors = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")["embedding"].to_pylist()
    )
    chains = vectors[:30] + np.random.default_rng(0).normal(
        0, 0.03, (5, 30, vectors.shape[1])
    ).cumsum(axis=0)
    all_vectors = [*vectors, *np.vstack(chains), None]
    lake = write_lake(
        tmp_path,
        embeddings=pa.table(
            {"vec_id": range(len(all_vectors)), "embedding": all_vectors}
        ),
    )
    assert_same_rows(
        queries.embedding_duplicates(spark, lake),
        run_reference_sql("embedding_duplicates", lake),
    )
