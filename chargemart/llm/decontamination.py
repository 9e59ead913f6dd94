"""Detect and drop documents that overlap with a benchmark, using a positional index of the corpus.

A *window* is a word n-gram of a benchmark item, or the entire item if it has fewer than n words. A word in a document
is a *hit* if it is part of an occurrence of any window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from chargemart.llm.documents import ROW_KEY, to_keyed_rows, sanitize_text
from chargemart.llm.postings import (
    build_postings,
    document_lengths,
    find_phrases,
    term,
    split_words,
)
from chargemart.operators.joins import join_lookup
from chargemart.session import checkpoint
from chargemart.sources.scratch import scratch_tables


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct window: its ``phrase`` hash, its ``terms`` and the ``item_ids`` containing it."""
    items = benchmark.select(
        col("item_id").cast("string"),
        transform(split_words(sanitize_text()), term).alias("terms"),
    )
    starts = sequence(lit(1), greatest(lit(1), size("terms") - window + 1))
    exploded = items.filter(size("terms") > 0).withColumn("start", explode(starts))
    grouped = exploded.groupBy(F.slice("terms", "start", window).alias("terms"))
    return grouped.agg(collect_set("item_id").alias("item_ids")).withColumn(
        "phrase", xxhash64("terms")
    )


def find_benchmark_matches(
    postings: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 0
) -> DataFrame:
    """Return the row key, ``start``, ``positions`` and ``item_ids`` of each window match in the indexed documents."""
    windows = checkpoint(_windows(benchmark, window))
    phrase_items = windows.select("phrase", "item_ids")
    return join_lookup(
        find_phrases(postings, windows, slop), phrase_items, ["phrase"]
    ).drop("phrase")


def _flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int, min_percent: int, slop: int
) -> DataFrame:
    with scratch_tables(docs.sparkSession) as materialize:
        postings = materialize(build_postings(docs))
        matches = find_benchmark_matches(postings, benchmark, window, slop)
        matched_words = matches.withColumn("word", explode("positions"))
        hits_per_doc = matched_words.groupBy(*ROW_KEY).agg(
            sort_array(collect_set("word")).alias("hit_words")
        )
        matched_items = matches.withColumn("item_id", explode("item_ids"))
        items_per_doc = matched_items.groupBy(*ROW_KEY).agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )

        doc_stats = (
            document_lengths(postings)
            .join(hits_per_doc, ROW_KEY, "left")
            .join(items_per_doc, ROW_KEY, "left")
        )
        doc_stats = doc_stats.withColumns(
            {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
        )
        n_hit = size("hit_words").cast("bigint")
        is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
        return checkpoint(
            doc_stats.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})
        )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` (positions), ``item_ids``, ``n_hit`` and ``contaminated`` per row.

    A document is contaminated if it has at least one hit and hits make up at least ``min_percent`` of its words. A-Z
    are lowercased and ASCII punctuation separates words. ``slop`` lets a window match with a few words inserted or
    moved.

    A document or item with null or empty text has no words and matches nothing. Texts are never truncated. Duplicate
    items count once, and an item with a null id produces hits but is omitted from ``item_ids``. Every row of ``docs``
    gets its own result, even if its id is null or duplicated. Other columns are ignored. Empty ``docs`` produce an
    empty result, and an empty ``benchmark`` produces no hits.
    """
    return _flag_contaminated(docs, benchmark, window, min_percent, slop).drop(*ROW_KEY)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`measure_contamination` does not flag, preserving all columns."""
    contaminated_keys = (
        _flag_contaminated(docs, benchmark, window, min_percent, slop)
        .filter("contaminated")
        .select(*ROW_KEY)
    )
    return join_lookup(
        to_keyed_rows(docs), contaminated_keys.distinct(), ROW_KEY, "left_anti"
    ).select("row.*")
