"""Score document toxicity with an ordinal regression trained on labelled documents.

The features are a text's lowercased words and their prefix stems, so the model generalizes across inflections of an
insult in any language. Spark counts these terms over the labelled sample and selects those that are significantly more
frequent above the lowest grade. Only the selected terms' counts are collected to the driver for fitting. Scoring is a
single pass with no shuffle. Counts are not normalized by length, so abuse in a long text is not diluted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    broadcast,
    col,
    element_at,
    lit,
    log,
    when,
    xxhash64,
)

from chargemart.llm.arrays import (
    Batches,
    Words,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    text_slices,
    release_memory_after,
)
from chargemart.llm.documents import select_texts, sanitize_text
from chargemart.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from chargemart.sources.scratch import scratch_tables

_STEM_LENGTHS = range(3, 9)
_LEAST_DOCUMENTS, _LEAST_LIFT = 3, 5
# Critical value of the G-test at p = 0.001.
_MIN_G_STATISTIC = 10.8
_L1, _L2 = 0.1, 0.1


def _extract_terms(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract the words and stems in ``tokens`` and return ``(token_indices, terms)``. Stems end in ``*``."""
    parts = pc.split_pattern_regex(
        pc.utf8_lower(tokens.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    words = pc.list_flatten(parts)
    parent_indices = pc.list_parent_indices(parts).to_numpy()
    word_lengths = pc.utf8_length(words).to_numpy()
    token_indices = [parent_indices[word_lengths > 0]]
    terms = [words.filter(word_lengths > 0)]
    for stem_length in _STEM_LENGTHS:
        token_indices.append(parent_indices[word_lengths > stem_length])
        terms.append(
            pc.utf8_replace_slice(
                words.filter(word_lengths > stem_length), stem_length, 2**31, "*"
            )
        )
    return np.concatenate(token_indices), pa.concat_arrays(terms)


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return the document-term count matrix and its vocabulary, which defaults to all terms in ``texts``."""
    words = Words(texts)
    encoded = words.array().dictionary_encode()
    source_token_ids, terms = _extract_terms(encoded.dictionary)
    vocabulary = pc.unique(terms) if vocabulary is None else vocabulary
    vocab_indices = pc.index_in(terms, vocabulary)
    source_token_ids = source_token_ids[
        pc.indices_nonzero(vocab_indices.is_valid()).to_numpy()
    ]
    term_ids_by_token = vocab_indices.drop_null().to_numpy()[
        np.argsort(source_token_ids, kind="stable")
    ]
    num_terms = np.bincount(source_token_ids, minlength=len(encoded.dictionary))
    token_ids = encoded.indices.to_numpy()

    term_ids = term_ids_by_token[
        concat_ranges(lengths_to_offsets(num_terms)[token_ids], num_terms[token_ids])
    ]
    text_indices = np.repeat(
        np.repeat(np.arange(len(texts)), words.counts), num_terms[token_ids]
    )
    packed_keys, counts = np.unique(text_indices << 32 | term_ids, return_counts=True)
    return (
        SparseRows(
            (len(texts), len(vocabulary)),
            packed_keys >> 32,
            packed_keys & 0xFFFFFFFF,
            counts,
        ),
        vocabulary,
    )


def _build_features(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    counts, _ = count_terms(texts, vocabulary)
    return SparseRows(
        counts.shape, counts.rows, counts.columns, np.log2(1 + counts.values)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The selected vocabulary and the ordinal regression fitted on it."""

    vocabulary: pa.Array
    regression: OrdinalModel

    def grade_probabilities(self, text: Column) -> Column:
        """Return an array column with the probability of each grade in ``regression.grades``."""

        @arrow_udf("array<double>")
        def grade_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in release_memory_after(batches):
                feature_slices = (
                    _build_features(texts[rows], self.vocabulary)
                    for rows in text_slices(texts)
                )
                probs = np.vstack(
                    [
                        self.regression.probabilities(features)
                        for features in feature_slices
                    ]
                )
                yield pa.FixedSizeListArray.from_arrays(
                    probs.ravel(), probs.shape[1]
                ).cast(pa.list_(pa.float64()))

        return grade_probabilities(text)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, grade: str, max_labelled: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them, so that repeated texts get no extra weight in training."""
    valid_labels = labels.select(
        "doc_id", col(grade).cast("double").alias("grade")
    ).dropna()
    max_grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sampled = max_grades.orderBy(xxhash64("doc_id")).limit(max_labelled)
    return (
        select_texts(docs)
        .join(broadcast(sampled), "doc_id")
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )


def _select_informative_terms(sample: DataFrame, max_terms: int) -> pa.Array:
    """Return the top terms by G statistic among those that are several times more frequent above the lowest grade."""
    grade_counts = dict(sample.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return pa.array([], pa.string())
    min_grade = min(grade_counts)
    total = sum(grade_counts.values())
    n_clean = grade_counts[min_grade]
    n_toxic = total - grade_counts[min_grade]

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            counts, terms = count_terms(batch["text"])
            is_toxic = batch["grade"].to_numpy()[counts.rows] > min_grade
            toxic, clean = (
                np.bincount(counts.columns[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch({"term": terms, "toxic": toxic, "clean": clean})

    partial_counts = sample.mapInArrow(
        count_doc_frequencies, "term string, toxic bigint, clean bigint"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    term_rate = (toxic + clean) / total
    contingency = (
        (toxic, n_toxic * term_rate),
        (clean, n_clean * term_rate),
        (n_toxic - toxic, n_toxic * (1 - term_rate)),
        (n_clean - clean, n_clean * (1 - term_rate)),
    )
    g_statistic = 2 * sum(
        when(obs > 0, obs * log(obs / expected)).otherwise(0)
        for obs, expected in contingency
    )
    candidates = term_counts.filter(
        (toxic >= _LEAST_DOCUMENTS) & (toxic / n_toxic >= _LEAST_LIFT * clean / n_clean)
    )
    top_terms = (
        candidates.filter(g_statistic >= _MIN_G_STATISTIC)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return top_terms.select("term").toArrow()["term"].combine_chunks()


def _derive_grades(
    features: SparseRows, flags: np.ndarray, toxic_grades: int
) -> np.ndarray:
    """Assign grade 0 to clean rows, and bin flagged rows into grades from 1 by quantile of their toxicity score."""
    scores = features.times(fit_ordinal(features, flags, _L1, _L2).weights)
    is_flagged = flags > flags.min()
    bin_edges = np.quantile(
        scores[is_flagged], np.arange(1, toxic_grades) / toxic_grades
    )
    return is_flagged * (1.0 + np.searchsorted(bin_edges, scores))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "toxic",
    toxic_grades: int = 3,
    max_labelled: int = 30_000,
    max_terms: int = 4_096,
) -> ToxicityModel:
    """Train on the ``docs`` found in ``labels`` (``doc_id`` and a numeric ``grade``). The lowest grade means clean.

    Labels with three or more grades are used as is. Binary labels carry no severity, so an initial fit scores the
    flagged documents and bins them into ``toxic_grades`` grades, from mild to severe. At most ``max_labelled`` labels
    are used, sampled by a hash of their ids, and the vocabulary is limited to ``max_terms`` terms.

    Labels with a null id or grade, or with no matching document, are ignored. An id or text with several grades gets
    the highest, and terms with the same G statistic are ordered alphabetically. With fewer than two distinct grades,
    the model classifies nothing as toxic.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        sample = materialize(_sample_labelled_texts(docs, labels, grade, max_labelled))
        vocabulary = _select_informative_terms(sample, max_terms)

        def featurize(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                matrix = _build_features(batch["text"], vocabulary)
                offsets = np.searchsorted(matrix.rows, np.arange(batch.num_rows + 1))
                terms, values = (
                    pa.ListArray.from_arrays(offsets, flat)
                    for flat in (matrix.columns, matrix.values)
                )
                yield batch.drop_columns("text").append_column(
                    "terms", terms
                ).append_column("values", values)

        schema = "grade double, order bigint, terms array<bigint>, values array<double>"
        table = (
            sample.withColumn("order", xxhash64("text"))
            .mapInArrow(featurize, schema)
            .toArrow()
            .sort_by("order")
        )

    terms = table["terms"].combine_chunks()
    values = table["values"].combine_chunks()
    coo_arrays = (
        array.to_numpy()
        for array in (pc.list_parent_indices(terms), terms.flatten(), values.flatten())
    )
    features = SparseRows((table.num_rows, len(vocabulary)), *coo_arrays)
    grades = table["grade"].to_numpy()
    if len(np.unique(grades)) == 2:
        grades = _derive_grades(features, grades, toxic_grades)
    return ToxicityModel(vocabulary, fit_ordinal(features, grades, _L1, _L2))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, expected ``severity``, most likely ``grade``, ``toxic_probability`` and ``toxic``.

    A document is toxic if its probability of being above the lowest grade exceeds ``max_probability``. Ties between
    grades resolve to the lowest. A null or empty text gets the model's minimum severity. Texts are never truncated.
    Rows with null or duplicate ids are scored like any other, extra columns are ignored, and empty input produces
    empty output.
    """
    scored = select_texts(docs).select(
        "doc_id", model.grade_probabilities(col("text")).alias("chances")
    )
    probs = col("chances")
    grades = model.regression.grades.tolist()
    return scored.select(
        "doc_id",
        sum(probs[level] * grade for level, grade in enumerate(grades)).alias(
            "severity"
        ),
        element_at(
            lit(grades), array_position(probs, array_max(probs)).cast("int")
        ).alias("grade"),
        (1 - probs[0]).alias("toxic_probability"),
        (1 - probs[0] > max_probability).alias("toxic"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, max_probability: float = 0.5
) -> DataFrame:
    """Filter out the rows of ``docs`` that :func:`score_toxicity` classifies as toxic, keeping all columns."""
    return docs.filter(
        1 - model.grade_probabilities(sanitize_text())[0] <= max_probability
    )
