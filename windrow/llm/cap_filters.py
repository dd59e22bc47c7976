"""Spherical locality-sensitive filters based on random product codes.

A vector passes a filter if its cosine similarity to the filter's direction meets a threshold, that
is, if it lies in a spherical cap. Each direction concatenates one codeword from each of three small
random subcodes. The number of directions is therefore cubic in the subcode size, and a vector's
caps can be listed without an exhaustive search
(Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching", 2016).
"""

import math

import numpy as np

from windrow.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from windrow.llm.vectors import l2_normalize

SUBCODES = 3
MIN_DIMENSIONS = 48
MIN_WORDS, MAX_WORDS = 64, 16_384
CAPS_PER_CODE = 3
# With this many directions per vector, an unrelated vector rarely shares a cap with any other.
DIRECTIONS_PER_VECTOR = 400
TRIAL_PAIRS = 2000
SCORES_AT_ONCE = 1 << 19


class SphericalCapFilters:
    """Filters for ``count`` vectors of dimension ``width``, tuned for ``recall`` at ``cosine``.

    The code size grows with ``count``. The code is repeated under different signed permutations of
    the coordinates, enough times for sampled pairs at exactly that similarity to reach the target
    recall. The random rotation makes the samples representative of any pair at that angle, and
    more similar pairs have higher recall.
    """

    def __init__(self, count: int, width: int, cosine: float, recall: float, seed: int):
        rng = np.random.default_rng(seed)
        subcode_dim = math.ceil(max(width, MIN_DIMENSIONS) / SUBCODES)
        dimensions = subcode_dim * SUBCODES
        num_codewords = math.ceil((count * DIRECTIONS_PER_VECTOR) ** (1 / SUBCODES))
        self._words = min(max(num_codewords, MIN_WORDS), MAX_WORDS)
        self._threshold = _cap_height(CAPS_PER_CODE / self._words**SUBCODES, dimensions)
        self._rotation = np.linalg.qr(rng.normal(size=(dimensions, width)))[0].T
        subcodes = l2_normalize(rng.normal(size=(SUBCODES, self._words, subcode_dim)))
        self._subcodes = (subcodes / math.sqrt(SUBCODES)).astype(np.float32)

        miss_rate = min(max(1 - self._hit_rate(cosine, dimensions, rng), 0.01), 0.999)
        self._shuffles = [
            (rng.permutation(dimensions), rng.choice(np.float32([-1, 1]), dimensions))
            for _ in range(math.ceil(math.log(1 - recall) / math.log(miss_rate)))
        ]

    def passed(self, unit_vectors: np.ndarray) -> RaggedArray:
        """Return the IDs of all filters that each unit vector passes."""
        rotated = (unit_vectors @ self._rotation).astype(np.float32)
        hits = [
            self.decode(rotated[:, order] * signs) for order, signs in self._shuffles
        ]
        rows = np.concatenate([rows for rows, _ in hits])
        filter_ids = np.concatenate(
            [caps * len(hits) + i for i, (_, caps) in enumerate(hits)]
        )
        counts = np.bincount(rows, minlength=len(unit_vectors))
        return RaggedArray(
            filter_ids[np.argsort(rows, kind="stable")], lengths_to_offsets(counts)
        )

    def decode(self, points: np.ndarray) -> np.ndarray:
        """List-decode with one code, returning a (row, direction) pair for each matching cap."""
        batch_size = max(SCORES_AT_ONCE // self._words, 1)
        hits = [
            self._decode(points[start : start + batch_size]) + [[start], [0]]
            for start in range(0, len(points), batch_size)
        ]
        return np.concatenate(hits, axis=1)

    def _decode(self, points: np.ndarray) -> np.ndarray:
        """Build directions one codeword at a time, pruning any that cannot reach the threshold."""
        subvectors = np.split(points, SUBCODES, axis=1)
        scores = [
            subvector @ subcode.T
            for subvector, subcode in zip(subvectors, self._subcodes)
        ]
        max_scores = [score.max(axis=1) for score in scores]
        slack = sum(max_scores) - np.float32(self._threshold)

        rows = np.flatnonzero(slack >= 0)
        directions = np.zeros(len(rows), np.int64)
        remaining_slack = slack[rows]
        for score, best in zip(scores, max_scores):
            point_idx, codewords = np.divmod(
                np.flatnonzero(score >= (best - slack)[:, None]), self._words
            )
            losses = best[point_idx] - score[point_idx, codewords]
            counts = np.bincount(point_idx, minlength=len(points))
            candidates = concat_ranges(lengths_to_offsets(counts)[rows], counts[rows])
            prefixes = np.repeat(np.arange(len(rows)), counts[rows])
            is_feasible = losses[candidates] <= remaining_slack[prefixes]
            prefixes = prefixes[is_feasible]
            candidates = candidates[is_feasible]
            directions = directions[prefixes] * self._words + codewords[candidates]
            rows = rows[prefixes]
            remaining_slack = remaining_slack[prefixes] - losses[candidates]
        return np.stack([rows, directions])

    def _hit_rate(
        self, cosine: float, dimensions: int, chance: np.random.Generator
    ) -> float:
        """Estimate one code's collision probability for random pairs at this cosine similarity."""
        anchors, orthogonal = chance.normal(size=(2, TRIAL_PAIRS, dimensions))
        anchors = l2_normalize(anchors)
        orthogonal = l2_normalize(
            orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbors = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        hits = (
            self.decode(points.astype(np.float32)) for points in (anchors, neighbors)
        )
        collisions = np.intersect1d(
            *(directions * TRIAL_PAIRS + rows for rows, directions in hits)
        )
        return len(np.unique(collisions % TRIAL_PAIRS)) / TRIAL_PAIRS


def _cap_height(area_fraction: float, dimensions: int) -> float:
    """Return the cosine threshold at which a cap covers ``area_fraction`` of the sphere."""
    heights = np.linspace(1, -1, 200_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )
