import itertools
import tracemalloc

import numpy as np
import pytest

from topicsieve.llm import choice_tree
from topicsieve.llm.batches import CHUNK_CELLS, sum_dense_array_in_chunks
from topicsieve.llm.choice_tree import ChoiceTree, Descent

N_CELLS = 100


def make_random_tree_inputs(n_outcomes: int, n_tokens: int) -> tuple:
    """Build an unbalanced tree with random weights, contexts and outcomes."""
    rng = np.random.default_rng(n_outcomes)
    tree = ChoiceTree(rng.zipf(1.5, n_outcomes) + 0.1)
    weights = tree.zero_weights(4, N_CELLS)
    weights += rng.normal(size=weights.shape)
    contexts = rng.integers(2**32, size=(n_tokens, 4), dtype=np.uint32)
    return tree, weights, contexts, rng.integers(n_outcomes, size=n_tokens)


def traverse_tree_naively(tree, weights, contexts, outcomes) -> tuple:
    """Compute log10 probabilities, depths and error sums by visiting one node at a time."""
    log_probs, depths = np.zeros((2, len(outcomes)))
    error_sums = np.zeros((*weights.shape, 2))
    for i, outcome in enumerate(outcomes):
        node = tree.children[0]
        while node:
            cells = np.arange(4), (contexts[i].astype(np.int64) * N_CELLS >> 32) + node
            log_odds = float(weights[cells].sum() + tree.log_odds[node])
            is_upper = outcome >= node
            loss = np.logaddexp(0, -log_odds if is_upper else log_odds)
            abs_error = -np.expm1(-loss)
            error_sums[cells] += abs_error if is_upper else -abs_error, abs_error / 2
            log_probs[i] -= loss / np.log(10)
            depths[i] += 1
            node = tree.children[2 * node + is_upper]
    return log_probs, depths, error_sums


@pytest.mark.parametrize(
    "size, n_tokens", [(1, 5), (2, 5), (50, 0), (50, 300), (3000, 300)]
)
def test_vectorized_traversal_matches_naive_in_any_order(size, n_tokens, monkeypatch):
    monkeypatch.setattr(choice_tree, "WALK_TOKENS", 64)
    monkeypatch.setattr(choice_tree, "SWEEP_CHOICES", 200)
    tree, weights, contexts, outcomes = make_random_tree_inputs(size, n_tokens)
    expected_log_probs, depths, expected_sums = traverse_tree_naively(
        tree, weights, contexts, outcomes
    )
    log_probs = tree.log10_probabilities(weights, contexts, outcomes)
    np.testing.assert_allclose(log_probs, expected_log_probs, rtol=1e-12)
    assert list(depths[tree.by_depth(outcomes)]) == sorted(depths)
    for order in (np.arange(n_tokens), tree.by_depth(outcomes)):
        error_sums = np.zeros_like(expected_sums)
        tree.add_errors(error_sums, weights, contexts[order], outcomes[order])
        np.testing.assert_allclose(error_sums, expected_sums, atol=1e-5)


def test_log_probability_does_not_underflow():
    tree = ChoiceTree(np.ones(2**12))
    weights = tree.zero_weights(4, N_CELLS) + 20
    contexts = np.zeros((1, 4), np.uint32)
    (log_prob,) = tree.log10_probabilities(weights, contexts, np.array([0]))
    assert log_prob == pytest.approx(-12 * 80 / np.log(10))


def test_computes_at_most_two_logarithms_per_token(monkeypatch):
    tree, *args = make_random_tree_inputs(50, 1000)
    call_sizes, original_log10 = [], np.log10
    monkeypatch.setattr(
        np,
        "log10",
        lambda values: call_sizes.append(len(values)) or original_log10(values),
    )
    tree.log10_probabilities(*args)
    assert sum(call_sizes) <= 2 * 1000


def test_reads_each_weight_table_for_all_depths_before_the_next():
    tree, weights, contexts, outcomes = make_random_tree_inputs(50, 1000)
    read_addresses = []

    class ReadTrackingArray(np.ndarray):
        def take(self, *args, **kwargs):
            read_addresses.append(self.ctypes.data)
            return np.asarray(self).take(*args, **kwargs)

    tree.add_errors(
        np.zeros((*weights.shape, 2)),
        weights.view(ReadTrackingArray),
        contexts,
        outcomes,
    )
    assert [address for address, _ in itertools.groupby(read_addresses)] == [
        row.ctypes.data for row in weights
    ]


def test_gradient_step_updates_all_weights_in_place():
    weights, curvature = np.ones((2, 4, 2**18 + 5), np.float32)
    error_sums = np.full((*weights.shape, 2), 3.0)
    tracemalloc.start()
    try:
        Descent(steps=4, learning_rate=0.5, prior=4.0).move(
            weights, curvature, error_sums
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (curvature == 4).all() and (weights == 1.125).all()
    assert peak_bytes < weights.nbytes / 2


def test_chunked_gradient_step_also_updates_weights_untouched_by_tasks(spark):
    def accumulate(sums, batch):
        sums[2, 7] += len(batch)

    weights, curvature = np.ones((2, 4, CHUNK_CELLS + 5), np.float32)
    chunks = sum_dense_array_in_chunks(
        spark.range(3, numPartitions=2), accumulate, (*weights.shape, 2), np.float32
    )
    Descent(steps=4, learning_rate=0.5, prior=4.0).move_by_pieces(
        weights, curvature, chunks
    )
    expected = np.full(weights.shape, 0.9)
    expected[2, 7] = 1.125
    np.testing.assert_allclose(weights, expected, rtol=1e-6)


def test_add_errors_treats_none_as_zero_weights():
    tree, weights, contexts, outcomes = make_random_tree_inputs(300, 1000)
    actual, expected = np.zeros((2, *weights.shape, 2), np.float32)
    tree.add_errors(actual, None, contexts, outcomes)
    tree.add_errors(expected, np.zeros_like(weights), contexts, outcomes)
    assert expected.any() and (actual == expected).all()


def test_fit_matches_manual_gradient_steps_with_bounded_memory():
    tree, _, contexts, outcomes = make_random_tree_inputs(300, 3000)
    batches = [
        (contexts[indices], outcomes[indices])
        for indices in np.split(np.arange(3000), [900, 900])
    ]
    optimizer = Descent(steps=3, learning_rate=0.5, prior=4.0)
    weights = tree.zero_weights(4, 2**18)
    curvature = tree.zero_weights(4, 2**18)
    for batch in batches:
        error_sums = np.zeros((*weights.shape, 2))
        tree.add_errors(error_sums, weights, *batch)
        optimizer.move(weights, curvature, error_sums)
    tracemalloc.start()
    try:
        fitted_weights = tree.fit(4, 2**18, batches, optimizer)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (fitted_weights == weights).all()
    assert peak_bytes < weights.nbytes + curvature.nbytes + error_sums.nbytes / 2
