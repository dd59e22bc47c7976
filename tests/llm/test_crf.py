"""Test the conditional random field against brute-force enumeration of label sequences."""

from itertools import pairwise, product

import numpy as np
import pytest

from windrow.llm.crf import fit, marginals, viterbi
from windrow.llm.ragged import RaggedArray, lengths_to_offsets

OFFSETS = lengths_to_offsets([0, 4, 1, 0, 6, 2, 5, 0])


def all_paths(emissions, transitions):
    paths = np.array(list(product(range(len(transitions)), repeat=len(emissions))))
    scores = emissions[np.arange(len(emissions)), paths].sum(axis=1)
    return paths, scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(OFFSETS[-1], 3))
    transitions = rng.normal(size=(3, 3))
    emissions[:, 0] += rng.choice([0, 0, 3, 9], len(emissions))
    best_labels, probs = (
        infer(emissions, transitions, OFFSETS) for infer in (viterbi, marginals)
    )
    for start, end in pairwise(np.unique(OFFSETS)):
        paths, scores = all_paths(emissions[start:end], transitions)
        assert best_labels[start:end].tolist() == paths[scores.argmax()].tolist()
        expected = np.average(np.eye(3)[paths], axis=0, weights=np.exp(scores))
        assert probs[start:end] == pytest.approx(expected)


def test_long_sequence_with_extreme_scores_does_not_overflow():
    emissions = np.tile([[900.0, -900.0], [-900.0, 900.0]], (2000, 1))
    probs = marginals(emissions, np.eye(2) * 5, np.array([0, 4000]))
    assert probs[:, 1] == pytest.approx([0, 1] * 2000)


def test_fit_learns_transition_weights():
    # Labels alternate, and the features reveal only the first label of each sequence.
    labels = RaggedArray(
        np.array([0, 1, 0, 1, 1, 0, 1, 0] * 5), lengths_to_offsets([4] * 10)
    )
    features = np.eye(2)[labels.values] * (np.arange(40) % 4 == 0)[:, None]
    model = fit(features, labels, 2, penalty=0.1)
    predicted = viterbi(features @ model.weights, model.transitions, labels.offsets)
    assert predicted.tolist() == labels.values.tolist()
