"""Small test corpora. All texts and credentials are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = "id_key text_key row node least marks place group start length ids term position findings a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random words. Different seeds produce texts with no long word sequence in common."""
    rng = random.Random(seed)
    suffixes = ["a", "en", "ion", "é"]
    return " ".join(
        "".join(rng.choices("bdklmnrst", k=2)) + rng.choice(suffixes)
        for _ in range(n_words)
    )


PASSAGE = generate_text(0, 60)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "word"),
    (5, "Two WORDS"),
    (6, "two\nwords"),
    (
        7,
        "ÉCOLE İstanbul Straße 日本語　😀 a b \x00\x1c <|endoftext|> they're  here\n\nnow",
    ),
    (
        8,
        f"{generate_text(1, 30_000)} {PASSAGE}\n{generate_text(2, 10)} token = 'x1y2z3w4v5'",
    ),
    (9, f"  {PASSAGE}\t{generate_text(3, 40)} "),
    (10, "ab" * 20_000),
    (11, "again " * 500),
    (12, generate_text(4, 50)),
    (12, generate_text(4, 50)),
    (13, generate_text(5, 50)),
    (13, generate_text(6, 50)),
    (None, generate_text(7, 50)),
    (None, generate_text(5, 50)),
    (None, None),
    (-(2**62), PASSAGE),
    (2**62, PASSAGE.upper()),
]


def documents_table(rows: list[tuple]) -> pa.Table:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    lengths = pa.array(
        [None if text is None else len(text) for text in texts], pa.int64()
    )
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "n_chars": lengths,
    }
    return pa.table(
        columns | {name: pa.repeat(name, len(rows)) for name in COLLIDING_COLUMNS}
    )


def documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame that includes ``COLLIDING_COLUMNS``."""
    return spark.createDataFrame(documents_table(rows)).repartition(3)


def write_lake(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def benchmark_table(items: list[tuple]) -> pa.Table:
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, item, strict=True)) for item in items], schema
    )
