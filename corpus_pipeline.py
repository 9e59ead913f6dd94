"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema, including any extra
columns. Null text is treated as empty but stays null, and every stage accepts an empty table. See the operators in
``chargemart.llm`` for how other edge cases are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from chargemart.llm.decontamination import drop_contaminated
from chargemart.llm.packing import pack_documents
from chargemart.llm.secret_scan import redact_secrets
from chargemart.llm.simhash import drop_near_duplicates
from chargemart.llm.toxicity import drop_toxic, train_toxicity_model
from chargemart.session import build_session
from chargemart.sources.lake import Lake


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop those with toxicity probability above 0.5."""
    lake = Lake(spark, sf_dir)
    return drop_toxic(
        docs, train_toxicity_model(lake.read("documents"), lake.read("labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Exact duplicate rows belong to the same cluster, as do all texts without words.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    return drop_contaminated(
        docs, Lake(spark, sf_dir).read("benchmark"), window=13, min_percent=5
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a mask. No documents are dropped, and those without secrets are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, pack them into 2,048-token sequences, and return the segments with their IDs."""
    return pack_documents(docs, window=2048, end_id=1)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, and return the packed segments.

    Each stage's output is written to ``out_dir`` as a Parquet table named after the stage, and read back by the next
    stage. ``out_dir`` defaults to a new directory under the cluster's shared checkpoint directory.
    """
    docs = Lake(spark, sf_dir).read("documents")
    output_lake = Lake.for_output(spark, out_dir)
    for name, stage in STAGES:
        docs = output_lake.replace(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("out", help="folder for the table of each stage")
    args = parser.parse_args()
    run(build_session(), args.corpus, args.out)


if __name__ == "__main__":
    main()
