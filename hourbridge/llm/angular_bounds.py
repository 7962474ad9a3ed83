"""Top-k inner product search over integer vectors within score windows, pruned by the angular triangle inequality.

If two vectors are at angles a and b from a reference direction, the angle between them lies between |a - b|
and a + b. The cosines of those limits, times both norms, bound their inner product. A row is scored only if its
bounds overlap one of the anchor's windows. A window's floor rises as it fills, so each anchor first scans the
rows that share its nearest direction. The bounds are widened by more than any rounding error, so the result is
identical to a brute-force search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import pairwise, product

import numpy as np

from hourbridge.llm.arrays import changes

# Angle error is below 1e-6 after arccos and float32 storage, and cosine error never exceeds angle error.
ROUNDING_MARGIN = 1e-5
STRIP_ROWS = 512
ANCHORS_AT_ONCE = 512
# When more than 1 in N pairs are candidates, a dense matrix product is cheaper than gathering the pairs.
SPARSE_RATIO = 32
# With many candidates, insert every Nth one first. That raises the floors enough to prune most of the rest.
EARLY_RATIO = 6
KMEANS_ITERATIONS = 5


def fit_reference_directions(sample: np.ndarray, num_directions: int) -> np.ndarray:
    """Fit unit centroids to the sample with farthest-first initialization and a few spherical k-means iterations."""
    unit_vectors = _l2_normalize(sample[sample.any(axis=1)].astype(float))
    if not len(unit_vectors):
        return np.eye(1, sample.shape[1])
    seed_indices = [0]
    max_similarity = unit_vectors @ unit_vectors[0]
    while (
        len(seed_indices) < num_directions
        and max_similarity.min() < 1 - ROUNDING_MARGIN
    ):
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seed_indices[-1]]
        )
    directions = unit_vectors[seed_indices]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(directions)
        np.add.at(sums, (unit_vectors @ directions.T).argmax(axis=1), unit_vectors)
        is_nonzero = sums.any(axis=1)
        directions[is_nonzero] = _l2_normalize(sums[is_nonzero])
    return directions


def compute_norms_and_angles(
    vectors: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's L2 norm and its angle to each direction. Zero vectors are treated as orthogonal to all."""
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ directions.T / np.where(norms > 0, norms, 1)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)


@dataclass(frozen=True)
class VectorBounds:
    """Min/max norm and min/max angle to each direction for a set of rows."""

    norms: np.ndarray
    angles: np.ndarray

    def score_bounds(self, anchors: VectorBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return integer-valued bounds on each anchor's score against any row, using the tightest direction."""
        min_angles, max_angles = self.angles
        min_separation = np.maximum(
            anchors.angles - max_angles, min_angles - anchors.angles
        )
        max_separation = np.minimum(
            anchors.angles + max_angles, 2 * np.pi - anchors.angles - min_angles
        )
        min_cosine = np.cos(max_separation.min(axis=1, initial=np.pi)) - ROUNDING_MARGIN
        max_cosine = np.cos(min_separation.max(axis=1, initial=0)) + ROUNDING_MARGIN
        norm_products = np.outer(self.norms, anchors.norms)
        return np.floor((norm_products * min_cosine).min(axis=0)), np.ceil(
            (norm_products * max_cosine).max(axis=0)
        )

    def overlaps(
        self, anchors: VectorBatch, floors: np.ndarray, ceilings: np.ndarray
    ) -> np.ndarray:
        """Return a mask of each anchor's windows that overlap its score bounds."""
        lower, upper = self.score_bounds(anchors)
        return (
            (floors <= ceilings)
            & (floors <= upper[:, None])
            & (lower[:, None] <= ceilings)
        )


@dataclass(frozen=True)
class VectorBatch:
    """A batch of vector index rows within a task. Labels are encoded as integers."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> VectorBatch:
        return VectorBatch(*(getattr(self, field.name)[rows] for field in fields(self)))

    @cached_property
    def extent(self) -> VectorBounds:
        return VectorBounds(
            *(
                np.array([values.min(axis=0), values.max(axis=0)])
                for values in (self.norms, self.angles)
            )
        )

    def first_copies(self, max_copies: int) -> VectorBatch:
        """Drop rows that have at least ``max_copies`` duplicates (same label and vector) with smaller IDs."""
        # The hash only sorts duplicates together; equality is checked on the components.
        hashes = self.components @ np.random.default_rng(0).integers(
            2**62, size=self.components.shape[1]
        )
        order = np.lexsort((self.ids, self.labels, hashes))
        positions = np.arange(len(self))
        is_run_start = changes(self.labels[order], *self.components[order].T)
        return self[
            order[
                positions - np.maximum.accumulate(positions * is_run_start) < max_copies
            ]
        ]

    @cached_property
    def nearest(self) -> np.ndarray:
        """The index of each row's nearest reference direction."""
        return self.angles.argmin(axis=1)

    def strips(self) -> Iterator[tuple[int, VectorBatch]]:
        """Yield (direction, batch) pairs, with rows grouped by nearest direction and batched in order of angle."""
        nearest = self.nearest
        order = np.lexsort((self.ids, self.angles.min(axis=1), nearest))
        for group_start, group_end in pairwise(
            [*np.flatnonzero(changes(nearest[order])), len(order)]
        ):
            for start in range(group_start, group_end, STRIP_ROWS):
                yield nearest[order[start]], self[
                    order[start : min(start + STRIP_ROWS, group_end)]
                ]

    def in_plane_of(self, direction: int) -> np.ndarray:
        """Return each row's components parallel and perpendicular to the direction, followed by its norm."""
        angles = self.angles[:, direction]
        return self.norms[:, None] * np.column_stack(
            (np.cos(angles), np.sin(angles), np.ones(len(self)))
        )


def compute_score_bounds(
    anchors: VectorBatch, rows: VectorBatch, direction: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper score bounds for each pair, using the expansions of cos(a + b) and cos(a - b)."""
    anchor_coords = anchors.in_plane_of(direction)
    row_coords = rows.in_plane_of(direction).T
    return (
        anchor_coords * [1, -1, -ROUNDING_MARGIN] @ row_coords,
        anchor_coords * [1, 1, ROUNDING_MARGIN] @ row_coords,
    )


def find_top_k_in_windows(
    anchors: VectorBatch,
    floors: np.ndarray,
    ceilings: np.ndarray,
    rows: VectorBatch,
    k: int,
    same_label: bool,
) -> np.ndarray:
    """Return the top ``k`` rows per score window as four arrays: anchor ID, window index, row ID and score.

    Anchor i's windows span ``floors[i]`` to ``ceilings[i]``, inclusive. Rows rank by descending score, then ascending
    ID. Candidates are the other rows with the anchor's label if ``same_label``, otherwise rows with different labels.
    """
    # Duplicates tie, so only the first k can rank. Keep one extra because one of them may be the anchor itself.
    batches = list(rows.first_copies(k + 1).strips())
    results = [np.empty((4, 0), np.int64)]
    anchor_order = np.argsort(anchors.nearest, kind="stable")
    for start in range(0, len(anchors), ANCHORS_AT_ONCE):
        chunk = anchor_order[start : start + ANCHORS_AT_ONCE]
        top_k = _TopKAccumulator(anchors[chunk], floors[chunk], ceilings[chunk], k)
        nearest = anchors.nearest[chunk]
        for is_nearest_pass, (direction, batch) in product((True, False), batches):
            if (anchor_mask := (nearest == direction) == is_nearest_pass).any():
                top_k.meet(anchor_mask, batch, direction, same_label)
        results.append(top_k.result())
    return np.concatenate(results, axis=1)


class _TopKAccumulator:
    """Track the top k rows per window. Once a window is full, its k-th row sets the threshold for new candidates."""

    def __init__(
        self, anchors: VectorBatch, floors: np.ndarray, ceilings: np.ndarray, k: int
    ) -> None:
        self._anchors, self._count = anchors, k
        self._floors = floors.copy()
        self._ceilings = ceilings
        self._floor_ids = np.full(floors.shape, np.iinfo(np.int64).max)
        self._best = np.empty((3, 0), np.int64)

    def meet(
        self,
        anchor_mask: np.ndarray,
        batch: VectorBatch,
        direction: int,
        same_label: bool,
    ) -> None:
        """Update the selected anchors' top k, scoring only rows whose bounds overlap one of their windows."""
        has_overlap = batch.extent.overlaps(self._anchors, self._floors, self._ceilings)
        active_indices = np.flatnonzero(anchor_mask & has_overlap.any(axis=1))
        if not len(active_indices):
            return
        anchors = self._anchors[active_indices]
        limits = np.iinfo(np.int64)
        floor = self._floors.min(axis=1, where=has_overlap, initial=limits.max)[
            active_indices, None
        ]
        ceiling = self._ceilings.max(axis=1, where=has_overlap, initial=limits.min)[
            active_indices, None
        ]
        lower, upper = compute_score_bounds(anchors, batch, direction)
        is_candidate = (anchors.labels[:, None] == batch.labels) == same_label
        is_candidate &= (upper >= floor.astype(float)) & (
            lower <= ceiling.astype(float)
        )
        anchor_indices, row_indices, scores = scores_between(
            anchors, batch, is_candidate, floor, ceiling
        )
        matches = np.flatnonzero(anchors.ids[anchor_indices] != batch.ids[row_indices])
        sample = slice(None, None, EARLY_RATIO)
        should_sample = len(matches) > EARLY_RATIO * self._count * len(active_indices)
        for subset in (
            (matches[sample], np.delete(matches, sample))
            if should_sample
            else (matches,)
        ):
            self._offer(
                active_indices[anchor_indices[subset]],
                batch.ids[row_indices[subset]],
                scores[subset],
            )

    def result(self) -> np.ndarray:
        windows, ids, scores = self._best
        anchor_indices, window_indices = np.divmod(windows, self._floors.shape[1])
        return np.array(
            [self._anchors.ids[anchor_indices], window_indices, ids, scores]
        )

    def _offer(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        score = scores[:, None]
        floors = self._floors[anchors]
        passes_floor = (score > floors) | (score == floors) & (
            ids[:, None] <= self._floor_ids[anchors]
        )
        accepted, window_indices = np.nonzero(
            passes_floor & (score <= self._ceilings[anchors])
        )
        if not len(accepted):
            return
        windows = anchors[accepted] * self._floors.shape[1] + window_indices
        needs_rerank = (
            np.bincount(windows, minlength=self._floors.size)[self._best[0]] > 0
        )
        candidates = np.concatenate(
            (self._best[:, needs_rerank], [windows, ids[accepted], scores[accepted]]),
            axis=1,
        )
        candidates = candidates[
            :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
        ]
        ranks = np.arange(candidates.shape[1]) - np.searchsorted(
            candidates[0], candidates[0]
        )
        self._best = np.concatenate(
            (self._best[:, ~needs_rerank], candidates[:, ranks < self._count]), axis=1
        )
        full_windows, kth_ids, kth_scores = candidates[:, ranks == self._count - 1]
        self._floors.flat[full_windows], self._floor_ids.flat[full_windows] = (
            kth_scores,
            kth_ids,
        )


def scores_between(
    anchors: VectorBatch,
    rows: VectorBatch,
    wanted: np.ndarray,
    floor: np.ndarray,
    ceiling: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return anchor indices, row indices and exact inner products of ``wanted`` pairs scoring in [floor, ceiling]."""
    if np.count_nonzero(wanted) * SPARSE_RATIO < wanted.size:
        anchor_indices, row_indices = np.nonzero(wanted)
        scores = np.einsum(
            "pd,pd->p",
            anchors.components[anchor_indices],
            rows.components[row_indices],
            dtype=np.int64,
        )
        in_range = (floor[anchor_indices, 0] <= scores) & (
            scores <= ceiling[anchor_indices, 0]
        )
        return anchor_indices[in_range], row_indices[in_range], scores[in_range]
    # No partial sum exceeds the product of the norms, and float64 represents integers below 2**53 exactly.
    dtype = np.float64 if anchors.norms.max() * rows.norms.max() < 2**52 else np.int64
    scores = anchors.components.astype(dtype) @ rows.components.astype(dtype).T
    in_range = np.flatnonzero(
        wanted & (floor.astype(dtype) <= scores) & (scores <= ceiling.astype(dtype))
    )
    return *np.divmod(in_range, len(rows)), scores.take(in_range).astype(np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
