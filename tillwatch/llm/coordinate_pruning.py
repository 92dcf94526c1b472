"""Exact inner product search with length and coordinate pruning (LEMP, Teflioudi et al., 2015).

To score high against an anchor, a vector of a given length (L2 norm) must point in nearly the same
direction, which bounds each coordinate of its unit vector. Vectors of similar length are bucketed,
with one sorted list per coordinate. The feasible ranges for an anchor's largest coordinates (its
focus coordinates) are looked up in those lists and intersected, and only the remaining candidates
are scored.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm import arrays

# Below this squared length, doubles represent every integer score and partial sum exactly.
MAX_SQUARED_LENGTH = 1 << 53
NO_SCORE = -MAX_SQUARED_LENGTH

_FOCUS_COORDINATES = 4
# Rounding must never exclude a vector, so every bound is widened by this much.
_TOLERANCE = 1e-6
# Above this fraction of candidates, a dense matrix product is cheaper than gathering each pair.
_DENSE_SHARE = 1 / 32


class Vectors(NamedTuple):
    """Integer vectors, one per row, with their ``lengths`` (L2 norms) and unit ``directions``."""

    values: np.ndarray
    lengths: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, dimensions: int) -> "Vectors":
        """Build zero-padded vectors from a list column. A zero vector has a zero direction."""
        values = np.zeros((len(column), dimensions))
        values[arrays.expand_row_indices(pc.list_value_length(column).to_numpy())] = (
            column.flatten()
        )
        lengths = np.sqrt(np.einsum("ij,ij->i", values, values))
        return cls(values, lengths, values / np.maximum(lengths, 1)[:, None])

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        """Return the vectors at the given row indices."""
        return Vectors(*(field[indices] for field in self))

    def focus(self) -> np.ndarray:
        """Return the indices of each vector's largest-magnitude coordinates, which prune best."""
        return np.argsort(-np.abs(self.values), axis=1)[:, :_FOCUS_COORDINATES].copy()


class LengthBucket:
    """Vectors of similar length, indexed by one sorted list per coordinate of their directions."""

    def __init__(self, vectors: Vectors):
        self.vectors = vectors
        order = np.argsort(vectors.directions.T, axis=1)
        self._places = np.argsort(order, axis=1).astype(
            np.min_scalar_type(order.shape[1])
        )
        # Coordinates lie in [-1, 1], so offsetting each list lets all be searched as one array.
        self._shifts = 4.0 * np.arange(len(order))
        sorted_coords = np.take_along_axis(vectors.directions.T, order, axis=1)
        self._lists = (sorted_coords + self._shifts[:, None]).ravel()

    def least_cosines(
        self, anchor_lengths: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the minimum cosine to reach each threshold, or > 1 if no vector is long enough."""
        lengths = self.vectors.lengths
        best_case_lengths = np.where(thresholds > 0, lengths.max(), lengths.min())
        return (
            thresholds / np.maximum(anchor_lengths * best_case_lengths, _TOLERANCE)
            - _TOLERANCE
        )

    def candidates(
        self, anchors: Vectors, focus_coords: np.ndarray, min_cosines: np.ndarray
    ) -> np.ndarray:
        """Return a mask of anchor-vector pairs with all focus coordinates in the feasible range."""
        # A zero vector scores 0 regardless of the other's direction, so it gives no angle bound.
        has_zero = (anchors.lengths == 0) | (self.vectors.lengths.min() == 0)
        max_deviation = np.arccos(
            np.where(has_zero & (min_cosines <= 0), -1, min_cosines.clip(-1, 1))
        )[:, None]
        angles = np.arccos(
            np.take_along_axis(anchors.directions, focus_coords, axis=1).clip(-1, 1)
        )
        lower_bounds = np.cos(np.minimum(angles + max_deviation, np.pi)) - _TOLERANCE
        upper_bounds = np.cos(np.maximum(angles - max_deviation, 0)) + _TOLERANCE

        bucket_size = self._places.shape[1]
        rank_bounds = (
            np.searchsorted(
                self._lists, [lower_bounds, upper_bounds] + self._shifts[focus_coords]
            )
            - focus_coords * bucket_size
        )
        starts, ends = rank_bounds.astype(self._places.dtype)
        feasible = np.ones((len(focus_coords), bucket_size), bool)
        for coordinate, start, end in zip(focus_coords.T, starts.T, ends.T):
            ranks = self._places[coordinate]
            feasible &= (ranks >= start[:, None]) & (ranks < end[:, None])
        return feasible

    def verified(
        self,
        anchors: Vectors,
        candidates: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return anchor indices, vector indices and exact scores of candidates within bounds."""
        if np.count_nonzero(candidates) > _DENSE_SHARE * candidates.size:
            scores = anchors.values @ self.vectors.values.T
            in_range = (
                candidates
                & (scores >= min_scores[:, None])
                & (scores <= max_scores[:, None])
            )
            anchor_idx, vector_idx = np.divmod(
                np.flatnonzero(in_range), in_range.shape[1]
            )
            return (
                anchor_idx,
                vector_idx,
                scores[anchor_idx, vector_idx].astype(np.int64),
            )
        anchor_idx, vector_idx = np.divmod(
            np.flatnonzero(candidates), candidates.shape[1]
        )
        scores = np.einsum(
            "ij,ij->i", anchors.values[anchor_idx], self.vectors.values[vector_idx]
        )
        in_range = (scores >= min_scores[anchor_idx]) & (
            scores <= max_scores[anchor_idx]
        )
        return (
            anchor_idx[in_range],
            vector_idx[in_range],
            scores[in_range].astype(np.int64),
        )


class BandTopK:
    """Running top-k rows per anchor and score band, ordered by highest score, then lowest id.

    ``floors`` and ``ceilings`` are inclusive bounds, with a row per anchor and a column per band.
    """

    def __init__(self, floors: np.ndarray, ceilings: np.ndarray, count: int):
        self._floors, self._ceilings = floors, ceilings
        self.scores = np.full((*floors.shape, count), NO_SCORE)
        self.ids = np.zeros(self.scores.shape, np.int64)

    def limits(self, anchor_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's minimum and maximum score that can still enter any of its bands."""
        floors = np.maximum(self._floors[anchor_idx], self.scores[anchor_idx, :, -1])
        ceilings = self._ceilings[anchor_idx]
        is_feasible = floors <= ceilings
        return (
            floors.min(axis=1, where=is_feasible, initial=-NO_SCORE),
            ceilings.max(axis=1, where=is_feasible, initial=NO_SCORE),
        )

    def admit(
        self, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored rows into the top-k of every matching band of their anchor."""
        new_scores = scores[:, None]
        kth_scores = self.scores[anchor_idx, :, -1]
        is_better = (new_scores > kth_scores) | (new_scores == kth_scores) & (
            ids[:, None] < self.ids[anchor_idx, :, -1]
        )
        in_band = (new_scores >= self._floors[anchor_idx]) & (
            new_scores <= self._ceilings[anchor_idx]
        )
        row_idx, band_idx = np.nonzero(is_better & in_band)

        _, num_bands, k = self.scores.shape
        all_scores = self.scores.reshape(-1, k)
        all_ids = self.ids.reshape(-1, k)
        row_groups = anchor_idx[row_idx] * num_bands + band_idx
        affected_groups = np.unique(row_groups)
        groups = np.append(np.repeat(affected_groups, k), row_groups)
        scores = np.append(all_scores[affected_groups], scores[row_idx])
        ids = np.append(all_ids[affected_groups], ids[row_idx])
        order = np.lexsort((ids, -scores, groups))
        top_k_idx = order[
            np.searchsorted(groups[order], affected_groups)[:, None] + np.arange(k)
        ]
        all_scores[affected_groups], all_ids[affected_groups] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )
