"""Compare positional index search with a brute-force sliding-window scan of every document."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from chargemart.llm import queries
from chargemart.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    measure_contamination,
)
from chargemart.llm.postings import build_postings
from chargemart.session import overriding
from chargemart.sources.scratch import stored
from tests.llm.brute_force import (
    assert_rows,
    compute_contamination,
    find_fuzzy_match_positions,
)
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    PASSAGE,
    benchmark_table,
    documents_df,
    documents_table,
    generate_text,
    write_lake,
)
from tests.support.comparing import as_tuples, physical_plan
from tests.support.settings import LARGE_DATA_SETTINGS

EDGE_CASE_ITEMS = [
    (900, None),
    (901, "?!"),
    (902, "WORD"),
    (903, "two, words"),
    (1000, "Two words"),
    (1000, "Two words"),
    (904, "École İstanbul"),
    (905, "école"),
    (906, PASSAGE),
    (907, "again " * 20),
    (None, generate_text(6, 13)),
]


def run_overlap_report(spark, folder, rows, items):
    lake = write_lake(
        folder, documents=documents_table(rows), benchmark=benchmark_table(items)
    )
    return queries.benchmark_overlap(spark, lake)


def test_report_matches_brute_force(spark, tmp_path, sample_dir, rows):
    items = EDGE_CASE_ITEMS + as_tuples(
        pq.read_table(f"{sample_dir}/benchmark.parquet")
    )
    assert_rows(
        run_overlap_report(spark, tmp_path, rows, items),
        compute_contamination(rows, items),
    )


def test_empty_benchmark_has_no_matches(spark, tmp_path):
    rows = [(1, "some words"), (2, None)]
    assert_rows(
        run_overlap_report(spark, tmp_path, rows, []), compute_contamination(rows, [])
    )


def test_ngrams_of_only_frequent_terms_without_broadcast_joins(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(200))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("ab", k=rng.randrange(8, 20))))
        for item_id in range(15)
    ]
    with overriding(spark, LARGE_DATA_SETTINGS):
        assert_rows(
            run_overlap_report(spark, tmp_path, rows, items),
            compute_contamination(rows, items),
        )


def test_contamination_threshold_is_five_percent_of_words(spark):
    item_text = generate_text(0, 13)
    rows = [
        (1, f"{item_text} {generate_text(1, 247)}"),
        (1, f"{item_text} {generate_text(2, 248)}"),
    ]
    rows += [(None, item_text), (None, None), (2, item_text[5:])]
    clean_df = drop_contaminated(
        documents_df(spark, rows),
        spark.createDataFrame(benchmark_table([(1, item_text)])),
    )
    assert_rows(
        clean_df.drop("n_chars"), [(*rows[i], *COLLIDING_COLUMNS) for i in (1, 3, 4)]
    )


@pytest.mark.parametrize(
    ("slop", "matching"), [(0, {1}), (1, {1, 2, 3}), (3, {1, 2, 3, 4})]
)
def test_proximity_search_respects_slop(spark, slop, matching):
    texts = [
        "so rare b c d",
        "rare b x c d",
        "rare c b d",
        "rare b c x x x d",
        "rare b d",
        "b c d b c d b c d",
    ]
    postings_df = stored(
        build_postings(documents_df(spark, list(enumerate(texts, start=1))))
    )
    matches_df = find_benchmark_matches(
        postings_df,
        spark.createDataFrame(benchmark_table([(7, "rare b c d")])),
        slop=slop,
    )
    assert {row.id_key for row in matches_df.collect()} == matching


def test_proximity_search_requires_distinct_positions_and_reports_only_matched_words(
    spark,
):
    rows = [
        (1, "very rare"),
        (2, "very very x rare"),
        (3, "so very very rare"),
        (4, "very very very"),
    ]
    benchmark_df = spark.createDataFrame(benchmark_table([(7, "very very rare")]))
    result = measure_contamination(
        documents_df(spark, rows), benchmark_df, slop=1
    ).collect()
    assert {row.doc_id: row.hit_words for row in result} == {
        1: [],
        2: [0, 1, 3],
        3: [1, 2, 3],
        4: [],
    }


@pytest.mark.parametrize("slop", [1, 2])
def test_proximity_search_matches_brute_force(spark, slop):
    rng = random.Random(slop)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefg", k=rng.randrange(40))))
        for doc_id in range(40)
    ]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randrange(3, 6))))
        for item_id in range(6)
    ]
    result_df = measure_contamination(
        documents_df(spark, rows),
        spark.createDataFrame(benchmark_table(items)),
        slop=slop,
    )
    assert {
        row.doc_id: row.hit_words for row in result_df.collect()
    } == find_fuzzy_match_positions(rows, items, slop)


def test_index_is_built_without_python_udfs_or_shuffle(spark, sample_dir):
    plan = physical_plan(
        build_postings(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
