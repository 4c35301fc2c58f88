"""Inside a task: exact distances between two blocks of vectors.

A matrix product estimates all distances quickly, but its last digits depend on how the blocks were
cut. So it only draws up a shortlist, wide enough to cover its worst error. The shortlisted pairs
are then measured one by one in double precision, which makes results and ties the same under any
partitioning.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from topicsieve.operators.arrow_blocks import deduplicate_vectors

METRICS = ("l2", "cosine", "inner_product")

# Where distances tie, every cell is shortlisted and then takes about a hundred bytes.
MAX_MATRIX_ELEMENTS = 2**18
EXACT_DISTANCE_CHUNK_ELEMENTS = 2**16
# In blocks of at least this size, finding copies costs less than their ties could.
MANY_QUERIES, MANY_TARGETS = 64, 1024
MIN_REGION_TARGETS = 256
# Bounds from the triangle inequality are loosened by this factor, for the rounding of their terms.
BOUND_TOLERANCE_FACTOR = 1 + 1e-9


class Distance(NamedTuple):
    """Squared Euclidean ('l2'), 1 - cosine or 1 - dot product, rounded before ranking if asked."""

    metric: str = "l2"
    decimals: int | None = None


class Pairs(NamedTuple):
    """Parallel arrays of row numbers and distances, ordered by query, distance and target."""

    query: np.ndarray
    target: np.ndarray
    distance: np.ndarray

    def take(self, rows: np.ndarray) -> "Pairs":
        return Pairs(self.query[rows], self.target[rows], self.distance[rows])

    def first(self, k: int) -> "Pairs":
        return self.take(_positions_within_label(self.query) < k)


def _positions_within_label(labels: np.ndarray) -> np.ndarray:
    """Each item's place, from 0, among the items that share its label. Labels are ascending."""
    counts = np.bincount(labels)
    return np.arange(len(labels)) - (np.cumsum(counts) - counts)[labels]


def _concat_pairs(chunks: list[Pairs]) -> Pairs:
    return Pairs(*map(np.concatenate, zip(*chunks)))


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def measure(
    left: np.ndarray, right: np.ndarray, distance: Distance = Distance()
) -> np.ndarray:
    """The distance from each row of ``left`` to the same row of ``right``."""
    if distance.metric == "l2":
        values = squared_norms(np.subtract(left, right, dtype=np.float64))
    else:
        products = np.einsum("ij,ij->i", left, right, dtype=np.float64)
        if distance.metric == "cosine":
            products /= np.sqrt(squared_norms(left)) * np.sqrt(squared_norms(right))
        values = 1 - products
    if distance.decimals is None:
        return values
    scale = 10.0**distance.decimals
    return np.trunc(values * scale + np.copysign(0.5, values)) / scale + 0.0


def estimate(
    queries: np.ndarray,
    targets: np.ndarray,
    metric: str = "l2",
    precision: type = np.float32,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield, for runs of queries: the first row number, all distances, and each row's error."""
    if metric == "cosine":
        queries, targets = (
            m / np.sqrt(squared_norms(m))[:, None] for m in (queries, targets)
        )
    query_norms = squared_norms(queries)
    target_norms = squared_norms(targets)
    magnitude = (np.sqrt(query_norms) + np.sqrt(target_norms.max())) ** 2 + (
        metric != "l2"
    )
    if not 1e-20 < magnitude.min() <= magnitude.max() < 1e30:
        precision = np.float64
    # Two further components carry the terms that are added to the dot product.
    left = np.ones((len(queries), queries.shape[1] + 2), precision)
    right = np.ones((len(targets), targets.shape[1] + 2), precision)
    left[:, :-2], right[:, :-2] = queries, targets
    if metric == "l2":
        left[:, :-2] *= -2
        left[:, -2], right[:, -1] = query_norms, target_norms
    else:
        left[:, :-2] *= -1
        left[:, -2] = 0
    errors = (left.shape[1] + 2) * np.finfo(precision).eps * magnitude
    step = max(32, MAX_MATRIX_ELEMENTS // len(targets))
    for start in range(0, len(queries), step):
        yield start, left[start : start + step] @ right.T, errors[start : start + step]


def _iter_candidate_pairs(
    queries: np.ndarray, targets: np.ndarray, distance: Distance, cut_off: Callable
) -> Iterator[Pairs]:
    """Yield the measured pairs that can lie within ``cut_off(estimates)`` of their query."""
    rounding = 0 if distance.decimals is None else 10.0**-distance.decimals
    step = max(1, EXACT_DISTANCE_CHUNK_ELEMENTS // queries.shape[1])
    for start, estimates, errors in estimate(queries, targets, distance.metric):
        limits = (cut_off(estimates) + 2 * errors + rounding).astype(estimates.dtype)
        query, target = np.divmod(
            np.flatnonzero(estimates <= limits[:, None]), len(targets)
        )
        query += start
        values = np.empty(len(query))
        for at in range(0, len(query), step):
            run = slice(at, at + step)
            values[run] = measure(queries[query[run]], targets[target[run]], distance)
        yield Pairs(query, target, values).take(np.lexsort((values, query)))


def _kth_smallest(estimates: np.ndarray, k: int) -> np.ndarray:
    """For each row, its k-th smallest value or a little more."""
    if k == 1:
        return estimates.min(axis=1)
    lanes = max(128, 16 * k)
    if (depth := estimates.shape[1] // lanes) > 1:
        estimates = estimates[:, : depth * lanes].reshape(-1, depth, lanes).min(axis=1)
    place = min(k, estimates.shape[1]) - 1
    return np.partition(estimates, place, axis=1)[:, place]


def _nearest(
    queries: np.ndarray, targets: np.ndarray, k: int, distance: Distance
) -> Pairs:
    chunks = _iter_candidate_pairs(
        queries, targets, distance, lambda rows: _kth_smallest(rows, k)
    )
    return _concat_pairs([pairs.first(k) for pairs in chunks])


def nearest(
    queries: np.ndarray, targets: np.ndarray, k: int, distance: Distance = Distance()
) -> Pairs:
    """The k nearest targets of each query; ties go to the earlier target."""
    if len(queries) < MANY_QUERIES or len(targets) < MANY_TARGETS:
        return _nearest(queries, targets, k, distance)
    # Equal queries are answered once, and only the first k copies of a target can be hits.
    distinct, query_vector = deduplicate_vectors(queries)
    _, target_vector = deduplicate_vectors(targets)
    by_vector = np.argsort(target_vector, kind="stable")
    kept = np.sort(by_vector[_positions_within_label(target_vector[by_vector]) < k])
    found = _nearest(queries[distinct], targets[kept], k, distance)
    each = min(k, len(kept))
    found = found.take((query_vector[:, None] * each + np.arange(each)).ravel())
    return Pairs(
        np.repeat(np.arange(len(queries)), each), kept[found.target], found.distance
    )


def balls_within_range(
    centre_distances: np.ndarray, radii: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """``[query, ball]``: whether a ball can hold a vector within the query's limit. All squared."""
    return (
        centre_distances
        <= BOUND_TOLERANCE_FACTOR * np.add.outer(np.sqrt(limits), np.sqrt(radii)) ** 2
    )


def nearest_by_pivots(queries: np.ndarray, targets: np.ndarray) -> Pairs:
    """Exactly ``nearest`` for k = 1, through a hierarchy that spares most of many targets.

    The targets are divided among far-apart pivots. A query searches the region of its nearest
    pivot, and then only those regions that can hold something as near.
    """
    n_regions = int(len(targets) / max(MIN_REGION_TARGETS, len(targets) ** 0.5))
    if n_regions < 2:
        return nearest(queries, targets, 1)
    pivots, region, gaps = (
        [],
        np.zeros(len(targets), np.int64),
        np.full(len(targets), np.inf),
    )
    while len(pivots) < n_regions and gaps.any():
        pivots.append(gaps.argmax())
        to_pivot = measure(targets, targets[pivots[-1]])
        region[to_pivot < gaps], gaps = len(pivots) - 1, np.minimum(gaps, to_pivot)
    members = [np.flatnonzero(region == number) for number in range(len(pivots))]
    radii = np.array([gaps[own].max() for own in members])
    best = np.zeros(len(queries), np.int64)
    least = np.full(len(queries), np.inf)

    def search(start: int, visits: np.ndarray) -> None:
        for number in np.flatnonzero(visits.any(axis=0)):
            rows = start + np.flatnonzero(visits[:, number])
            _, found, distance = nearest(queries[rows], targets[members[number]], 1)
            found = members[number][found]
            better = (distance < least[rows]) | (
                (distance == least[rows]) & (found < best[rows])
            )
            best[rows[better]], least[rows[better]] = found[better], distance[better]

    for start, to_pivots, errors in estimate(
        queries, targets[pivots], precision=np.float64
    ):
        own = to_pivots.argmin(axis=1)[:, None] == np.arange(len(pivots))
        search(start, own)
        limits = least[start : start + len(own)]
        search(
            start, balls_within_range(to_pivots - errors[:, None], radii, limits) & ~own
        )
    return Pairs(np.arange(len(queries)), best, least)


def nearest_owners(
    queries: np.ndarray,
    targets: np.ndarray,
    owners: np.ndarray,
    k: int,
    distance: Distance,
) -> Pairs:
    """The nearest target of each of a query's k nearest owners. ``owners`` is ascending."""
    starts = np.flatnonzero(np.diff(owners, prepend=-1))

    def cut_off(estimates: np.ndarray) -> np.ndarray:
        return _kth_smallest(np.minimum.reduceat(estimates, starts, axis=1), k)

    def best(pairs: Pairs) -> Pairs:
        _, firsts = np.unique(
            pairs.query * len(targets) + owners[pairs.target], return_index=True
        )
        return pairs.take(np.sort(firsts)).first(k)

    return _concat_pairs(
        [
            best(pairs)
            for pairs in _iter_candidate_pairs(queries, targets, distance, cut_off)
        ]
    )


def within_radius(
    queries: np.ndarray, targets: np.ndarray, radius: float, distance: Distance
) -> Pairs:
    """All pairs whose distance is at most ``radius``."""
    chunks = _iter_candidate_pairs(queries, targets, distance, lambda _: radius)
    return _concat_pairs([pairs.take(pairs.distance <= radius) for pairs in chunks])
