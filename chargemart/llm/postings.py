"""A positional inverted index with phrase and proximity search, using only built-in Spark functions.

The index is a Parquet table of postings (``term``, document, ``position``). It is partitioned by document, so building
it needs no shuffle and no word can be a hot key. Each partition is sorted by term, the 64-bit hash of a word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from chargemart.llm.documents import ROW_KEY, id_key, row_key_columns, select_texts
from chargemart.operators.joins import join_lookup
from chargemart.session import checkpoint

_WORD_DELIMITER_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Words are never empty, so the empty term is a safe end-of-document sentinel. Its position is the document length.
_END_MARKER = ""
_MATCH_KEY = [*ROW_KEY, "phrase", "start"]


def split_words(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters."""
    return array_remove(split(text, _WORD_DELIMITER_PATTERN), "")


def term(word: Column) -> Column:
    """Hash a word after lowercasing its ASCII letters. Non-ASCII letters keep their case."""
    is_ascii = octet_length(word) == length(word)
    lowercase_fallback = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return xxhash64(when(is_ascii, lower(word)).otherwise(lowercase_fallback))


def build_postings(docs: DataFrame) -> DataFrame:
    """Build one posting per word for each row of ``docs``. Write the result to Parquet to reuse it across searches."""
    words_with_marker = array_append(split_words(col("text")), _END_MARKER)
    tokenized = select_texts(docs).select(
        "doc_id", row_key_columns()[1], words_with_marker.alias("words")
    )
    exploded = tokenized.select(
        "doc_id", "text_key", posexplode_outer("words").alias("position", "word")
    )
    postings = exploded.select(
        term(col("word")).alias("term"), "doc_id", "text_key", "position"
    )
    return postings.sortWithinPartitions("term")


def document_lengths(postings: DataFrame) -> DataFrame:
    """Return the ``doc_id``, row key and ``n_words`` of every indexed row."""
    end_markers = postings.filter(col("term") == xxhash64(lit(_END_MARKER)))
    return end_markers.select(
        "doc_id", id_key(), "text_key", col("position").cast("bigint").alias("n_words")
    )


def _lists(postings: DataFrame, terms: DataFrame) -> DataFrame:
    keyed = postings.select("term", id_key(), "text_key", "position")
    return join_lookup(keyed, terms.select("term").distinct(), ["term"], "left_semi")


def _rank_terms_by_rarity(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase term with its ``offset`` and ``rank`` (1 is rarest). Drop phrases with an unindexed term."""
    terms = phrases.select(
        "phrase",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    term_counts = join_lookup(
        terms, _lists(postings, terms).groupBy("term").count(), ["term"]
    )
    by_phrase = Window.partitionBy("phrase")
    ranked = term_counts.withColumns(
        {
            "rank": row_number().over(by_phrase.orderBy("count", "offset")),
            "present": count("*").over(by_phrase),
        }
    )
    return checkpoint(
        ranked.filter("present = length").select(
            "phrase", "length", "offset", "term", "rank"
        )
    )


def _match_term_positions(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return each ``position`` where ``postings`` has one of a candidate's ``terms`` within ``slop`` of its ``offset``."""
    phrase_terms = terms.groupBy("phrase", "length").agg(
        collect_list(struct("offset", "term")).alias("wanted")
    )
    with_terms = join_lookup(candidates.select(*_MATCH_KEY), phrase_terms, ["phrase"])
    probes = with_terms.select(
        *_MATCH_KEY, "length", size("wanted").alias("all"), inline("wanted")
    )
    expected_position = col("start") + col("offset")
    probes = probes.withColumn(
        "position",
        explode(sequence(expected_position - slop, expected_position + slop)),
    )
    return probes.join(postings, [*ROW_KEY, "position", "term"], "left_semi")


def _filter_all_terms_matched(matches: DataFrame) -> DataFrame:
    """Keep the candidates that match every probed term."""
    match_counts = matches.groupBy(*_MATCH_KEY, "length", "all").agg(
        count_distinct("offset").alias("found")
    )
    complete = checkpoint(
        match_counts.filter(col("found") == col("all")).select(*_MATCH_KEY, "length")
    )
    return complete.select(
        *_MATCH_KEY,
        sequence("start", col("start") + col("length") - 1).alias("positions"),
    )


def _filter_distinct_positions(matches: DataFrame) -> DataFrame:
    """Keep the candidates whose terms can each match a distinct word, with the ``positions`` of all matching words.

    All terms have the same slop, so greedily assigning each the first free position finds an assignment if one exists.
    """

    def assign(acc: Column, match: Column) -> Column:
        is_first_free = (size(acc) == match["offset"]) & ~array_contains(
            acc, match["position"]
        )
        return when(is_first_free, array_append(acc, match["position"])).otherwise(acc)

    sorted_matches = sort_array(collect_set(struct("offset", "position")))
    grouped = matches.groupBy(*_MATCH_KEY, "length").agg(sorted_matches.alias("fits"))
    complete = grouped.filter(
        size(aggregate("fits", array().cast("array<int>"), assign)) == col("length")
    )
    return checkpoint(
        complete.select(
            *_MATCH_KEY, sort_array(array_distinct("fits.position")).alias("positions")
        )
    )


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find every occurrence of ``phrases`` (a unique ``phrase`` and its array of ``terms``) in the indexed documents.

    Each result has a row key, ``phrase``, ``start`` and the ``positions`` of its words. Candidate start positions are
    the postings of the phrase's rarest term minus that term's offset. They are intersected with the posting list of
    the second rarest term, then with all remaining lists. Postings of common words are therefore needed only for the
    few documents that still have candidates.

    With ``slop``, each term may be up to that many words from the position implied by the rarest term, but must match
    a distinct word: the text "very rare" does not match "very very rare". Ties in rarity go to the earliest term.
    """
    if slop < 0:
        raise ValueError("the slop cannot be negative")
    terms = _rank_terms_by_rarity(postings, phrases)
    rank = col("rank")
    rarest = terms.filter(rank == 1).select("term", "phrase", "offset")
    seed_postings = join_lookup(_lists(postings, rarest), rarest, ["term"])
    candidates = seed_postings.withColumn("start", col("position") - col("offset"))

    second = terms.filter(rank == least(lit(2), "length"))
    candidates = _filter_all_terms_matched(
        _match_term_positions(candidates, second, _lists(postings, second), slop)
    )

    # With slop, the two rarest terms may match the same positions as other terms, so they are probed again.
    remaining = terms if slop else terms.filter(rank >= least(lit(3), "length"))
    pruned_postings = join_lookup(
        _lists(postings, remaining),
        candidates.select(*ROW_KEY).distinct(),
        ROW_KEY,
        "left_semi",
    )
    matches = _match_term_positions(candidates, remaining, pruned_postings, slop)
    return (
        _filter_distinct_positions(matches)
        if slop
        else _filter_all_terms_matched(matches)
    )
