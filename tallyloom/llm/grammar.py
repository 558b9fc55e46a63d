"""Re-Pair compression of one shard's token ids (Larsson and Moffat, 2000).

Symbols below ``vocabulary_size`` are terminals (token ids). Nonterminal ``vocabulary_size + i``
represents the symbol pair ``rules[i]`` and expands to ``lengths[i]`` token ids.
"""

from dataclasses import dataclass

import numpy as np

from tallyloom.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets, find_run_offsets

# Storing a rule and its length takes as much space as up to four symbols.
_MIN_PAIR_FREQUENCY = 5
_UNRANKED = np.uint16(2**16 - 1)
_TABLE_BITS = 19


@dataclass(frozen=True)
class Grammar:
    vocabulary_size: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that cover them."""
        lengths = np.concatenate([np.ones(self.vocabulary_size, "<u4"), self.lengths])
        offsets = lengths_to_offsets(lengths.take(self.symbols))
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return np.empty(0, "<u4")
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        ids = np.empty(offsets[last] - offsets[first], "<u4")
        symbols = self.symbols[first:last]
        pos = offsets[first:last] - offsets[first]
        while len(symbols):
            ids[pos] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.vocabulary_size)
            pos = pos.take(nonterminal_idx)
            left, right = self.rules.take(
                symbols.take(nonterminal_idx) - self.vocabulary_size, axis=0
            ).T
            symbols = np.concatenate([left, right])
            pos = np.concatenate([pos, pos + lengths[left]])
        return ids[start - offsets[first] : stop - offsets[first]]


def compress(
    ids: np.ndarray, vocabulary_size: int, max_rules: int, passes: int
) -> Grammar:
    """Build a grammar by repeatedly replacing the most frequent pairs with new symbols.

    Standard Re-Pair recounts pairs after each rule. This version recounts once per pass and creates
    that pass's share of ``max_rules`` in one batch. If two pairs overlap, the more frequent one is
    replaced.
    """
    symbols = ids.astype("<u2" if vocabulary_size + max_rules < 2**16 else "<u4")
    rules = np.empty((0, 2), symbols.dtype)
    lengths = np.ones(vocabulary_size, "<u4")
    for passes_left in range(passes, 0, -1):
        rule_budget = min(-(-(max_rules - len(rules)) // passes_left), int(_UNRANKED))
        # Read each pair of adjacent symbols as a single integer of twice the width.
        width = symbols.itemsize
        pairs = np.ndarray(
            max(len(symbols) - 1, 0), f"<u{2 * width}", symbols, 0, (width,)
        ).copy()
        top_pairs = _find_most_frequent_pairs(pairs, rule_budget)
        if not len(top_pairs):
            break
        pos, ranks = _find_pair_occurrences(pairs, top_pairs)
        is_used = np.bincount(ranks, minlength=len(top_pairs)) > 0
        symbols[pos] = (
            (len(lengths) - 1 + np.cumsum(is_used)).astype(symbols.dtype).take(ranks)
        )
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[pos + 1] = False
        symbols = symbols.compress(keep_mask)
        new_rules = top_pairs[is_used].view(symbols.dtype).reshape(-1, 2)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1, dtype="<u4")])
    return Grammar(vocabulary_size, rules, lengths[vocabulary_size:], symbols)


def _find_most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    sorted_pairs = np.sort(pairs)
    # Drop infrequent pairs. The other counts all shrink equally, which preserves their ranking.
    shifted = sorted_pairs[_MIN_PAIR_FREQUENCY - 1 :]
    frequent = shifted[shifted == sorted_pairs[: len(shifted)]]
    runs = find_run_offsets(frequent)
    return frequent[runs[np.argsort(-np.diff(runs), kind="stable")[:limit]]]


def _find_pair_occurrences(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of non-overlapping occurrences of ``top_pairs``."""

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        bits = 8 * keys.itemsize
        return keys * keys.dtype.type(HASH_MULTIPLIER >> (64 - bits)) >> (
            bits - _TABLE_BITS
        )

    # On a hash collision, the less frequent pair is deferred to a later pass.
    rank_table = np.full(2**_TABLE_BITS, _UNRANKED)
    np.minimum.at(
        rank_table, hash_to_slots(top_pairs), np.arange(len(top_pairs), dtype=np.uint16)
    )
    ranks = rank_table.take(hash_to_slots(pairs))
    pos = np.flatnonzero(ranks != _UNRANKED)
    ranks[pos[top_pairs.take(ranks.take(pos)) != pairs.take(pos)]] = _UNRANKED

    # In a run of the same symbol, skip every second pair to avoid overlaps.
    repeats = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    runs = find_run_offsets(repeats - np.arange(len(repeats)))
    ranks[
        repeats[(repeats - np.repeat(repeats[runs[:-1]], np.diff(runs))) % 2 == 0]
    ] = _UNRANKED

    is_selected = ranks != _UNRANKED
    is_selected[1:] &= ranks[1:] < ranks[:-1]
    is_selected[:-1] &= ranks[:-1] < ranks[1:]
    pos = np.flatnonzero(is_selected)
    return pos, ranks.take(pos)
