"""Re-Pair compression of a sequence of token ids (Larsson and Moffat, "Off-line Dictionary-Based Compression", 2000).

The most frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass replaces thousands of
pairs at once. When two occurrences overlap, the more frequent pair takes precedence, as in sequential replacement.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from chargemart.llm.arrays import lengths_to_offsets

# Storing a rule costs as much as four symbols, and each use saves one symbol.
_MIN_PAIR_COUNT = 5
_RULES_PER_PASS = 16_383
_MIN_GAIN = 0.02
_SLOT_BITS = 19
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _frequent_pairs(pairs: np.ndarray, max_pairs: int) -> np.ndarray:
    """Return the top ``max_pairs`` pairs occurring at least ``_MIN_PAIR_COUNT`` times, in ascending frequency order."""
    sorted_pairs = np.sort(pairs)
    shifted = sorted_pairs[_MIN_PAIR_COUNT - 1 :]
    frequent, counts = np.unique(
        shifted[shifted == sorted_pairs[: len(shifted)]], return_counts=True
    )
    return frequent[np.argsort(counts, kind="stable")[-max_pairs:]]


def _lookup_pair_ranks(pairs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based index in ``candidates``, or 0 if it is absent.

    On a hash collision, the less frequent candidate is deferred to a later pass.
    """
    scalar_type = pairs.dtype.type
    n_bits = 8 * pairs.itemsize
    multiplier = scalar_type(_HASH_MULTIPLIER >> (64 - n_bits))
    shift = scalar_type(n_bits - _SLOT_BITS)
    hash_table = np.zeros(1 << _SLOT_BITS, np.uint16)
    np.maximum.at(
        hash_table,
        candidates * multiplier >> shift,
        np.arange(1, len(candidates) + 1, dtype=np.uint16),
    )
    ranks = hash_table.take(pairs * multiplier >> shift)
    return ranks * (np.append(scalar_type(0), candidates).take(ranks) == pairs)


def _select_replacements(ranks: np.ndarray) -> np.ndarray:
    """Return the positions to replace: local rank maxima, and every second position in a run of a repeated symbol."""
    padded = np.pad(ranks, 1)
    selected = (ranks > padded[:-2]) & (ranks >= padded[2:])
    run_indices = np.flatnonzero((ranks == padded[:-2]) & (ranks > 0))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(run_indices, prepend=-1) > 1, run_indices - 1, 0)
    )
    selected[run_indices] = ((run_indices - run_starts) % 2 == 0) & (
        ranks[run_indices] >= padded[run_indices + 2]
    )
    return np.flatnonzero(selected)


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass and return the compressed sequence and the new rules, numbered from ``next_symbol``."""
    pair_dtype = np.dtype(f"<u{2 * symbols.itemsize}")
    pairs = symbols[:-1] | symbols[1:].astype(pair_dtype) << pair_dtype.type(
        8 * symbols.itemsize
    )
    candidates = _frequent_pairs(pairs, max_rules)
    ranks = _lookup_pair_ranks(pairs, candidates)
    positions = _select_replacements(ranks)
    rule_ids = ranks.take(positions) - 1
    meets_min_count = (
        np.bincount(rule_ids, minlength=len(candidates)) >= _MIN_PAIR_COUNT
    )
    accepted_indices = np.flatnonzero(meets_min_count.take(rule_ids))
    positions = positions.take(accepted_indices)
    rule_ids = rule_ids.take(accepted_indices)
    replaced = symbols.copy()
    keep_mask = np.ones(len(symbols), bool)
    replaced[positions] = (
        (next_symbol - 1 + np.cumsum(meets_min_count))
        .astype(symbols.dtype)
        .take(rule_ids)
    )
    keep_mask[positions + 1] = False
    return replaced.compress(keep_mask), candidates[meets_min_count].view(
        symbols.dtype
    ).reshape(-1, 2)


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Symbol s is the token id ``terminals[s]`` if ``s < len(terminals)``, and otherwise a pair in ``rules``. It expands
    to ``lengths[s]`` ids.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Grammar:
        """Compress ``ids`` until a pass saves less than 2% or the symbol space is exhausted.

        Symbols are 16-bit unless the number of distinct ids requires 32 bits.
        """
        is_present = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_present).astype("<u4")
        symbol_dtype = np.dtype(
            "<u2" if len(terminals) <= 2**16 - _RULES_PER_PASS else "<u4"
        )
        sequence = (np.cumsum(is_present) - 1).astype(symbol_dtype).take(ids)
        rules = np.empty((0, 2), symbol_dtype)
        lengths = np.ones(len(terminals), "<u4")
        while max_rules := min(
            _RULES_PER_PASS, np.iinfo(symbol_dtype).max + 1 - len(lengths)
        ):
            previous_length = len(sequence)
            sequence, new_rules = _replace_pairs(sequence, len(lengths), max_rules)
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype="<u4")]
            )
            if len(sequence) >= previous_length * (1 - _MIN_GAIN):
                break
        return cls(terminals, rules, lengths, sequence)

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths.take(self.sequence))

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def expand(self, start: int, end: int) -> np.ndarray:
        """Decompress the ids in ``[start, end)``, expanding only the symbols that overlap that range."""
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, end)
        base = self._offsets[first]
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - base
        expanded = np.empty(self._offsets[last] - base, self.sequence.dtype)
        while len(symbols):
            expanded[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= len(self.terminals))
            left, right = self.rules.take(
                symbols.take(nonterminal_indices) - len(self.terminals), axis=0
            ).T
            positions = positions.take(nonterminal_indices)
            symbols = np.append(left, right)
            positions = np.append(positions, positions + self.lengths.take(left))
        return self.terminals.take(expanded[start - base : end - base])
