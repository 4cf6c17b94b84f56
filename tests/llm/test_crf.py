"""Tests that CRF forward-backward matches exhaustive enumeration, is stable on long chains, and trains to the optimum."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from millwright.llm.arrays import pack_arrays
from millwright.llm.crf import ChainCRF, Examples, Lattice
from millwright.llm.optimization import minimize, sum_vectors
from tests.llm.corpus import reference_marginals
from tests.support import make_df


def test_lattice_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    potentials = rng.uniform(0.05, 1, (16, 3)).astype(np.float32)
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((16, 3))
    expected_transitions = np.zeros((3, 3))
    log_partition = 0
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        positions, label_seqs = list(range(start, end)), list(
            map(list, product(range(3), repeat=end - start))
        )
        weights = [
            potentials[positions, seq].prod()
            * np.exp(transitions[seq[:-1], seq[1:]].sum())
            for seq in label_seqs
        ]
        log_partition += np.log(sum(weights))
        for labels, prob in zip(label_seqs, np.array(weights) / sum(weights)):
            marginals[positions, labels] += prob
            for pair in pairwise(labels):
                expected_transitions[pair] += prob
    lattice = Lattice(potentials, lengths, transitions)
    assert lattice.marginals() == pytest.approx(marginals, abs=1e-5)
    assert lattice.expected_transitions() == pytest.approx(
        expected_transitions, abs=1e-4
    )
    assert lattice.log_total() == pytest.approx(log_partition, abs=1e-4)


def test_evidence_propagates_across_long_uninformative_sequences():
    scores = np.zeros((3000 + 512, 2), np.float32)
    transitions = np.array([[4.0, -4.5], [-5.0, 4.0]])
    scores[0, 1] = scores[2999, 0] = scores[3000, 0] = -3
    expected = np.vstack(
        [
            reference_marginals(seq_scores, transitions)
            for seq_scores in np.split(scores, [3000])
        ]
    )
    actual = ChainCRF(np.zeros(0), transitions).marginals(scores, np.array([3000, 512]))
    assert (
        actual == pytest.approx(expected, abs=1e-3)
        and actual[600, 0] > 0.6
        and actual[2400, 0] < 0.4
    )


def test_gradient_matches_finite_differences_and_vanishes_at_optimum():
    rng = np.random.default_rng(0)
    items = rng.integers(4, size=30)
    labels = rng.integers(3, size=30)
    examples = Examples(
        np.array([0, 1, 4, 6, 9]),
        rng.integers(8, size=9),
        items,
        labels,
        np.array([9, 1, 20]),
    )

    def loss_and_grad(params):
        likelihood_and_grad = ChainCRF.of(params, 3).likelihood(examples)
        return (
            params @ params / 2 - likelihood_and_grad[0],
            params - likelihood_and_grad[1:],
        )

    point = rng.normal(size=20)
    numeric_grad = [
        (loss_and_grad(point + step)[0] - loss_and_grad(point - step)[0]) / 0.02
        for step in 0.01 * np.eye(20)
    ]
    assert loss_and_grad(point)[1] == pytest.approx(numeric_grad, abs=0.01)
    assert (
        np.abs(loss_and_grad(minimize(loss_and_grad, np.ones(20), passes=50))[1]).max()
        < 0.05
    )


def test_sum_vectors_aggregates_across_many_partitions(spark):
    vectors_df = make_df(
        spark, "arrays binary", [(pack_arrays(np.array([1, i])),) for i in range(50)]
    )
    assert list(sum_vectors(vectors_df.repartition(20), np.square, 2)) == [
        50,
        sum(i**2 for i in range(50)),
    ]
