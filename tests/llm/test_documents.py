"""Test that rows stay distinct and avoid partition skew even when many have duplicate or null ids."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    lit,
    lower,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from chargemart.llm.decontamination import drop_contaminated
from chargemart.llm.packing import pack_documents
from chargemart.llm.simhash import drop_near_duplicates
from chargemart.llm.substring_dedup import remove_repeated_spans
from chargemart.llm.token_shards import read_token_shards, write_token_shards
from chargemart.session import overriding
from tests.llm.brute_force import assert_rows
from tests.llm.corpora import benchmark_table, documents_df
from tests.support.settings import LARGE_DATA_SETTINGS, NO_COALESCE_SETTINGS

DUPLICATE_ROWS = [(None, "the same row")] * 600
MANY_TASKS_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    **NO_COALESCE_SETTINGS,
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="module")
def twins(spark) -> list[str]:
    """Return two unrelated four-word texts whose 32-bit hashes collide.

    Such collisions are expected in any corpus of a few hundred thousand texts.
    """
    text = concat_ws(" ", *(lower(F.hex(xxhash64("id", lit(i)))) for i in range(4)))
    hash_buckets_df = (
        spark.range(400_000)
        .groupBy(F.hash(text))
        .agg(sort_array(collect_list(text)).alias("texts"))
    )
    return hash_buckets_df.filter("size(texts) = 2").agg(F.min("texts")).first()[0]


def test_deduplication_keeps_hash_colliding_texts_with_null_ids(spark, twins):
    deduplicated_df = drop_near_duplicates(
        documents_df(spark, [(None, text) for text in twins])
    )
    assert_rows(deduplicated_df.select("text"), [(text,) for text in twins])


def test_decontamination_drops_only_matching_text_on_hash_collision(spark, twins):
    contaminated, clean = twins
    benchmark_df = spark.createDataFrame(benchmark_table([(1, contaminated)]))
    clean_df = drop_contaminated(
        documents_df(spark, [(None, contaminated), (None, clean)]), benchmark_df
    )
    assert_rows(clean_df.select("text"), [(clean,)])


def test_span_removal_affects_only_repeated_text_on_hash_collision(spark, twins):
    repeated, unique = twins
    deduplicated_df = remove_repeated_spans(
        documents_df(spark, [(1, repeated), (None, repeated), (None, unique)]), window=3
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(1, ""), (None, ""), (None, unique)]
    )


def test_packing_distributes_duplicate_rows_across_tasks(spark):
    with overriding(spark, MANY_TASKS_SETTINGS):
        packed_df = pack_documents(
            documents_df(spark, DUPLICATE_ROWS), window=16, group_docs=10
        )
        chunks = packed_df.withColumn("task", spark_partition_id()).collect()
    assert (
        len({(chunk.sequence_id, chunk.offset) for chunk in chunks})
        == len(chunks)
        == len(DUPLICATE_ROWS)
    )
    assert (
        max(Counter(chunk.task for chunk in chunks).values()) < len(DUPLICATE_ROWS) / 3
    )


def test_sharding_distributes_duplicate_rows_across_tasks(spark, tmp_path, encode):
    with overriding(spark, MANY_TASKS_SETTINGS):
        shards = write_token_shards(
            documents_df(spark, DUPLICATE_ROWS), str(tmp_path)
        ).collect()
    assert max(shard.n_docs for shard in shards) < len(DUPLICATE_ROWS) / 3
    n_tokens = len(encode(DUPLICATE_ROWS[0][1])) + 1
    expected = [(i * n_tokens, n_tokens) for i in range(len(DUPLICATE_ROWS))]
    assert_rows(
        read_token_shards(spark, str(tmp_path)).select("start", "n_tokens"), expected
    )
