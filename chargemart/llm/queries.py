"""Entry points that run each operator over a full lake table and return a compact per-row report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from chargemart.llm.decontamination import measure_contamination
from chargemart.llm.embedding_dedup import SearchConfig, embedding_components
from chargemart.llm.packing import pack_documents
from chargemart.llm.simhash import simhash_components
from chargemart.llm.substring_dedup import remove_repeated_spans
from chargemart.llm.token_counts import count_prefix_tokens, longest_prefix_within
from chargemart.llm.token_shards import read_token_shards, write_token_shards
from chargemart.llm.toxicity import score_toxicity, train_toxicity_model
from chargemart.llm.warc import read_warc, write_warc
from chargemart.sources.lake import Lake


def _filter_findings(*kinds: str) -> Column:
    return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))


def _format_findings(findings: Column) -> Column:
    return array_join(
        transform(findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])),
        ",",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.95, and flag the one to keep in each cluster."""
    components = embedding_components(
        Lake(spark, data_dir).read("embeddings"), SearchConfig(min_cosine=0.95)
    )
    return components.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def token_budgets(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Report each document's token count, whether it exceeds ``limit``, and how many characters fit the limit."""
    return count_prefix_tokens(
        Lake(spark, data_dir).read("documents"), tokenizer_path
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        longest_prefix_within(limit).alias("chars_within_limit"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word spans, and report each document's removed word count and a digest of the remaining words."""
    deduplicated = remove_repeated_spans(
        Lake(spark, data_dir).read("documents"), window=35
    )
    normalized_text = trim(regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over four-word shingles and its connected component at Hamming distance <= 4."""
    components = simhash_components(
        Lake(spark, data_dir).read("documents"), shingle_words=4, max_distance=4
    )
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def sharded_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as grammar-compressed token shards, then read them back and summarize each document."""
    output_root = Lake.for_output(spark, out_dir).root
    write_token_shards(
        Lake(spark, data_dir).read("documents"),
        output_root,
        end_id=2,
        tokenizer_path=tokenizer_path,
    )
    return read_token_shards(spark, output_root).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, then read them back and summarize each record."""
    output_root = Lake.for_output(spark, out_dir).root
    write_warc(Lake(spark, data_dir).read("pages"), output_root)
    return read_warc(spark, output_root).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences, and report the position of each document chunk."""
    docs = Lake(spark, data_dir).read("documents")
    return pack_documents(
        docs, window=2048, end_id=1, tokenizer_path=tokenizer_path, with_ids=False
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents, and predict an expected severity and class for every document."""
    lake = Lake(spark, data_dir)
    docs = lake.read("documents")
    return score_toxicity(docs, train_toxicity_model(docs, lake.read("labels")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark, and a count and digest of the matching items."""
    lake = Lake(spark, data_dir)
    return measure_contamination(
        lake.read("documents"), lake.read("benchmark"), window=13, min_percent=5
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
