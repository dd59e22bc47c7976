"""Vectorized byte-pair encoding (BPE) merges for batches of short sequences."""

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd

from windrow.llm.ragged import RaggedArray, run_offsets

ABSORBED = -1
NO_MERGE = 2**31 - 1
# The vectorized path takes one iteration per merge, so a heap is faster above this length.
MAX_LOCKSTEP_LENGTH = 128


class MergeTable:
    """BPE merge rules of the form (left symbol, right symbol, merged symbol, rank)."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]):
        rules_by_pair = {
            left << 32 | right: (merged, rank) for left, right, merged, rank in rules
        }
        self._pairs = pd.Index(np.fromiter(rules_by_pair, np.int64))
        # Looking up a pair with no rule returns -1, which selects the trailing sentinel entry.
        self._merged, self._ranks = np.array(
            [*rules_by_pair.values(), (ABSORBED, NO_MERGE)], np.int32
        ).T
        self._rule_of_pair: dict[int, tuple[int, int]] = {}

    def merge(self, sequences: RaggedArray) -> np.ndarray:
        """Repeatedly merge the leftmost lowest-rank pair in each sequence until no rule applies.

        Each merged symbol takes the position of its first part; the rest are set to ``ABSORBED``.
        """
        symbols = sequences.values.astype(np.int64)
        lengths = sequences.lengths
        is_long = lengths > MAX_LOCKSTEP_LENGTH
        places = np.flatnonzero(np.repeat(~is_long, lengths))
        self._merge_in_step(symbols, places, sequences.owners()[places])
        for start, end in zip(
            sequences.offsets[:-1][is_long], sequences.offsets[1:][is_long]
        ):
            symbols[start:end] = self._merge_by_heap(symbols[start:end].tolist())
        return symbols

    def _merge_in_step(
        self, symbols: np.ndarray, places: np.ndarray, sequence_ids: np.ndarray
    ) -> None:
        """Apply one in-place merge per active sequence per iteration, skipping finished ones."""

        def lookup_rules(left: np.ndarray) -> np.ndarray:
            right = np.minimum(left + 1, len(places) - 1)
            pair_indices = self._pairs.get_indexer(
                symbols[places[left]] << 32 | symbols[places[right]]
            )
            return np.where(
                (right > left) & (sequence_ids[left] == sequence_ids[right]),
                pair_indices,
                -1,
            )

        rule_ids = lookup_rules(np.arange(len(places)))
        while len(places):
            offsets = run_offsets(sequence_ids)
            rank_keys = self._ranks[rule_ids].astype(np.int64) << 32 | np.arange(
                len(places)
            )
            min_keys = np.minimum.reduceat(rank_keys, offsets[:-1])
            is_active = min_keys >> 32 != NO_MERGE
            merge_indices = min_keys[is_active] & 0xFFFFFFFF
            symbols[places[merge_indices]] = self._merged[rule_ids[merge_indices]]
            symbols[places[merge_indices + 1]] = ABSORBED

            keep_mask = np.repeat(is_active, np.diff(offsets))
            stale_mask = np.zeros(len(places), bool)
            keep_mask[merge_indices + 1] = False
            stale_mask[merge_indices] = stale_mask[merge_indices - 1] = True
            keep_indices = np.flatnonzero(keep_mask)
            places, sequence_ids, rule_ids = (
                places[keep_indices],
                sequence_ids[keep_indices],
                rule_ids[keep_indices],
            )
            stale_indices = np.flatnonzero(stale_mask[keep_indices])
            rule_ids[stale_indices] = lookup_rules(stale_indices)

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        if not self._rule_of_pair:
            rules = zip(self._ranks.tolist(), self._merged.tolist())
            self._rule_of_pair = dict(zip(self._pairs.tolist(), rules))
        end = len(symbols)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))

        def lookup_rule(left: int) -> tuple[int, int] | None:
            if left < 0 or next_index[left] == end:
                return None
            return self._rule_of_pair.get(
                symbols[left] << 32 | symbols[next_index[left]]
            )

        heap = [
            rule[0] << 32 | left for left in range(end) if (rule := lookup_rule(left))
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            rule = lookup_rule(left)
            if rule is None or rule[0] != rank:
                continue
            symbols[left], symbols[next_index[left]] = rule[1], ABSORBED
            next_index[left] = next_index[next_index[left]]
            prev_index[next_index[left]] = left
            for position in (prev_index[left], left):
                if rule := lookup_rule(position):
                    heapq.heappush(heap, rule[0] << 32 | position)
        return symbols
