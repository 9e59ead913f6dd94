"""Brute-force reference implementations that compute the operators' expected output."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations, product

import xxhash
from pyspark.sql import DataFrame

from tests.support.comparing import as_tuples

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    assert Counter(as_tuples(actual)) == Counter(expected)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def find_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def min_component_ids(ids: list, edges) -> list:
    """Return the minimum non-null id in each element's connected component. Edges are pairs of indices into ``ids``."""
    components = find_components(range(len(ids)), edges)
    return [
        min((ids[j] for j in components[i] if ids[j] is not None), default=None)
        for i in range(len(ids))
    ]


def simhash(text: str | None) -> int:
    words = split_on_whitespace((text or "").translate(_ASCII_LOWERCASE_TABLE))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def simhash_groups(rows: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [simhash(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return list(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            min_component_ids(ids, edges),
            strict=True,
        )
    )


def remove_repeated_windows(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's id, its word count, and the words not covered by any repeated n-gram of ``window`` words."""
    doc_words = [split_on_whitespace(text) for _, text in rows]
    doc_ngrams = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = []
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams, strict=True):
        covered = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        results.append(
            (
                doc_id,
                len(words),
                [word for i, word in enumerate(words) if i not in covered],
            )
        )
    return results


def compute_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = extract_terms(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            ngram_index[tuple(words[i : i + 13])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text in rows:
        words = extract_terms(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + length])):
                    hit_positions.update(range(i, i + length))
                    matched_ids.update(
                        str(item_id) for item_id in item_ids if item_id is not None
                    )
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest(",".join(sorted(matched_ids))),
                is_contaminated,
            )
        )
    return results


def find_fuzzy_match_positions(
    rows: list[tuple], items: list[tuple], slop: int
) -> dict:
    """Map each document id to the positions of words that are part of a proximity match of a whole item.

    A match is anchored on the item's rarest word, and every term must be within ``slop`` of its expected position.
    """
    counts = Counter(word for _, text in rows for word in extract_terms(text))
    hits = {doc_id: set() for doc_id, _ in rows}
    for (doc_id, text), (_, item) in product(rows, items):
        words, phrase = list(enumerate(extract_terms(text))), list(
            enumerate(extract_terms(item))
        )
        anchor_offset, rarest = min(phrase, key=lambda entry: counts[entry[1]])
        for start in (i - anchor_offset for i, word in words if word == rarest):
            candidates = [
                [
                    i
                    for i, word in words
                    if word == term and abs(i - start - offset) <= slop
                ]
                for offset, term in phrase
            ]
            if any(
                len(set(assignment)) == len(phrase)
                for assignment in product(*candidates)
            ):
                hits[doc_id].update(*candidates)
    return {doc_id: sorted(positions) for doc_id, positions in hits.items()}


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])
