"""Task-local hierarchical softmax, which factors any number of outcomes into binary decisions.

Each decision is a log-linear model over hashed contexts (Morin and Bengio, 2005). When all weights
are zero, an outcome's probability is its normalized prior mass.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

# Tokens per tree traversal, chosen so that their arrays roughly fit in CPU cache.
WALK_TOKENS = 2**14
# Decisions processed against one template's table before the next table evicts it from the cache.
SWEEP_CHOICES = 2**19
# Weights updated per chunk, to avoid copying entire tables.
UPDATE_CHUNK_CELLS = 2**14
# Decisions multiplied per token before taking a logarithm. A longer product could overflow.
CHOICES_PER_LOG = 8


@dataclass(frozen=True)
class _TreeLevel:
    """The tokens at one depth, with their context offsets, current nodes and upper-branch mask."""

    depth: int
    tokens: slice | np.ndarray
    firsts: np.ndarray
    nodes: np.ndarray
    upper: np.ndarray

    def cells(self, template: int) -> np.ndarray:
        return self.firsts[template] + self.nodes


def _accumulate_gradients(sums: np.ndarray, template: int, errors: list[tuple]) -> None:
    """Add gradients and curvatures to one template's ``sums[cell, 0 or 1]``."""
    # View each (gradient, curvature) pair as a complex number so one scatter-add updates both.
    complex_sums = sums.view(np.result_type(sums, np.complex64))[:, 0]
    for level, derivatives in errors:
        addends = derivatives.astype(sums.dtype, copy=False).view(complex_sums.dtype)
        np.add.at(complex_sums, level.cells(template), addends)


class ChoiceTree:
    """Binary tree that recursively bisects the outcomes by mass, with one outcome per leaf.

    A node's id is the first outcome in its upper half, and 0 means no node.
    ``contexts[token, template]`` are 32-bit hashes, and ``weights`` has one table per template.
    """

    def __init__(self, mass: np.ndarray):
        self.size = len(mass)
        self.log10_shares = np.log10(mass / mass.sum())
        self.log_odds = np.zeros(self.size, np.float32)
        # The children of node n are stored at indices 2n and 2n + 1. The root is stored at index 0.
        self.children = np.zeros(2 * self.size, np.int64)
        cum_mass = np.concatenate(([0], np.cumsum(mass)))
        midpoints = cum_mass[:-1] + mass / 2
        low, high, child_slot = np.array([[0], [self.size], [0]])
        depth_deltas = np.zeros(self.size + 1, np.int64)
        while (splittable := high - low > 1).any():
            low = low[splittable]
            high = high[splittable]
            child_slot = child_slot[splittable]
            depth_deltas[low] += 1
            depth_deltas[high] -= 1
            node = np.searchsorted(midpoints, (cum_mass[low] + cum_mass[high]) / 2)
            self.children[child_slot] = node = node.clip(low + 1, high - 1)
            lower_mass = cum_mass[node] - cum_mass[low]
            upper_mass = cum_mass[high] - cum_mass[node]
            self.log_odds[node] = np.log(upper_mass / lower_mass)
            low = np.r_[low, node]
            high = np.r_[node, high]
            child_slot = np.r_[2 * node, 2 * node + 1]
        self.depths = np.cumsum(depth_deltas[:-1]).astype(np.uint8)

    def zero_weights(self, n_templates: int, n_cells: int) -> np.ndarray:
        """Return zeroed weights, indexed by a context's hash bucket (of ``n_cells``) plus the node id."""
        return np.zeros((n_templates, n_cells + self.size), np.float32)

    def by_depth(self, outcomes: np.ndarray) -> np.ndarray:
        """Argsort tokens by leaf depth, so adjacent tokens finish together and traversal is fastest."""
        return np.argsort(self.depths.take(outcomes), kind="stable")

    def log10_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, outcomes: np.ndarray
    ) -> np.ndarray:
        order = self.by_depth(outcomes)
        inverse_path_probs = np.ones(len(order))
        log_probs = np.zeros(len(order))
        contexts = contexts.take(order, axis=0)
        outcomes = outcomes.take(order)
        for levels in self._sweeps(weights.shape[1], contexts, outcomes):
            for level, log_odds in zip(levels, self._log_odds(weights, levels)):
                log_odds *= 1 - 2 * level.upper.view(np.int8)
                inverse_branch_probs = np.exp(log_odds, dtype=np.float64)
                inverse_branch_probs += 1
                inverse_path_probs[level.tokens] *= inverse_branch_probs
                if level.depth % CHOICES_PER_LOG == 0:
                    log_probs[order[level.tokens]] -= np.log10(
                        inverse_path_probs[level.tokens]
                    )
                    inverse_path_probs[level.tokens] = 1
        log_probs[order] -= np.log10(inverse_path_probs)
        return log_probs

    def add_errors(
        self,
        sums: np.ndarray,
        weights: np.ndarray | None,
        contexts: np.ndarray,
        outcomes: np.ndarray,
    ) -> None:
        """Add each weight's gradient and curvature to ``sums[template, cell, 0 or 1]``.

        Pass None for all-zero ``weights`` to skip the weight lookups.
        """
        for levels in self._sweeps(sums.shape[1], contexts, outcomes):
            errors = self._errors(weights, levels)
            for template, template_sums in enumerate(sums):
                _accumulate_gradients(template_sums, template, errors)

    def fit(
        self,
        n_templates: int,
        n_cells: int,
        batches: Iterable[tuple],
        optimizer: "Descent",
    ) -> np.ndarray:
        """Run one optimizer step per (contexts, outcomes) batch and return the weights.

        Gradients are accumulated and applied one template at a time, reusing a single buffer.
        """
        weights = self.zero_weights(n_templates, n_cells)
        curvature = np.zeros_like(weights)
        sums = np.empty((weights.shape[1], 2))
        for step, (contexts, outcomes) in enumerate(batches):
            errors = []
            for levels in self._sweeps(len(sums), contexts, outcomes):
                errors += self._errors(weights if step else None, levels)
            for template in range(n_templates):
                sums.fill(0)
                _accumulate_gradients(sums, template, errors)
                optimizer.move(weights[template], curvature[template], sums)
        return weights

    def _errors(
        self, weights: np.ndarray | None, levels: list[_TreeLevel]
    ) -> list[tuple]:
        """Pair each level with its tokens' interleaved gradients and curvatures."""
        results = []
        for level, log_odds in zip(levels, self._log_odds(weights, levels)):
            errors = level.upper - 1 / (1 + np.exp(-log_odds))
            derivatives = np.empty(2 * len(errors), np.float32)
            derivatives[0::2], derivatives[1::2] = errors, np.abs(errors) / 2
            results.append((level, derivatives))
        return results

    def _log_odds(
        self, weights: np.ndarray | None, levels: list[_TreeLevel]
    ) -> list[np.ndarray]:
        """Return each token's log odds of taking the upper branch, per level."""
        # All indices are in range, and "wrap" is faster than the bounds-checking mode.
        if weights is None:
            return [self.log_odds.take(level.nodes, mode="wrap") for level in levels]
        sums = [weights[0].take(level.cells(0), mode="wrap") for level in levels]
        for template in range(1, len(weights)):
            for level, log_odds in zip(levels, sums):
                log_odds += weights[template].take(level.cells(template), mode="wrap")
        for level, log_odds in zip(levels, sums):
            log_odds += self.log_odds.take(level.nodes, mode="wrap")
        return sums

    def _sweeps(
        self, n_weights: int, contexts: np.ndarray, outcomes: np.ndarray
    ) -> Iterator[list[_TreeLevel]]:
        """Yield the levels for all tokens in batches of about ``SWEEP_CHOICES`` decisions."""
        levels, n_decisions = [], 0
        for level in self._levels(n_weights - self.size, contexts, outcomes):
            levels.append(level)
            if (n_decisions := n_decisions + len(level.nodes)) >= SWEEP_CHOICES:
                yield levels
                levels, n_decisions = [], 0
        yield levels

    def _levels(
        self, n_cells: int, contexts: np.ndarray, outcomes: np.ndarray
    ) -> Iterator[_TreeLevel]:
        """Traverse the tree level by level. A prefix of finished tokens is sliced off without a copy."""
        if self.size == 1:
            return
        # A batch of levels keeps all its node ids in memory, so use the smallest dtype that fits.
        node_dtype = np.min_scalar_type(self.size)
        for start in range(0, len(outcomes), WALK_TOKENS):
            tokens = slice(start, min(start + WALK_TOKENS, len(outcomes)))
            targets = outcomes[tokens]
            offsets = contexts[tokens].T.astype(np.int64, order="C")
            offsets *= n_cells
            offsets >>= 32
            nodes = np.full(len(targets), self.children[0])
            for depth in count(1):
                is_upper = targets >= nodes
                yield _TreeLevel(
                    depth, tokens, offsets, nodes.astype(node_dtype), is_upper
                )
                nodes = self.children.take(nodes + nodes + is_upper, mode="wrap")
                active = nodes > 0
                n_done = len(nodes) - np.count_nonzero(active)
                if n_done == len(nodes):
                    break
                if isinstance(tokens, slice) and active[n_done:].all():
                    tokens = slice(tokens.start + n_done, tokens.stop)
                    targets = targets[n_done:]
                    nodes = nodes[n_done:]
                    offsets = offsets[:, n_done:]
                elif n_done:
                    active = np.flatnonzero(active)
                    tokens = (
                        tokens.start + active
                        if isinstance(tokens, slice)
                        else tokens[active]
                    )
                    targets = targets[active]
                    nodes = nodes[active]
                    offsets = offsets.take(active, axis=1)


@dataclass(frozen=True)
class Descent:
    """Optimizer that divides gradients by accumulated curvature; ``prior`` is a Gaussian (L2) penalty."""

    steps: int
    learning_rate: float
    prior: float

    def move(
        self, weights: np.ndarray, curvature: np.ndarray, sums: np.ndarray
    ) -> None:
        """Apply one in-place update using the ``sums`` from ``ChoiceTree.add_errors``."""
        split_points = range(2 * UPDATE_CHUNK_CELLS, sums.size, 2 * UPDATE_CHUNK_CELLS)
        self.move_by_pieces(weights, curvature, np.split(sums.ravel(), split_points))

    def move_by_pieces(
        self, weights: np.ndarray, curvature: np.ndarray, chunks: Iterable[np.ndarray]
    ) -> None:
        """Like ``move``, but with the sums as consecutive flat chunks. The arrays must be contiguous."""
        cells = slice(0, 0)
        for sums in chunks:
            cells = slice(cells.stop, cells.stop + len(sums) // 2)
            chunk_weights = weights.ravel()[cells]
            chunk_curvature = curvature.ravel()[cells]
            chunk_curvature += sums[1::2]
            gradient = sums[0::2] - chunk_weights * (self.prior / self.steps)
            chunk_weights += (
                self.learning_rate * gradient / (chunk_curvature + self.prior)
            )
